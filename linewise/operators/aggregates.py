"""Keyed aggregates. All of them aggregate partially before the shuffle, so a hot
key costs one row per task on the wire, not one row per input row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions.metrics import safe_ratio


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def count_by_key(df: DataFrame, key: str | Sequence[str], name: str = "cnt") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*_keys(key)).agg(F.count(F.lit(1)).alias(name))


def merge_counts(counts: DataFrame, key: str | Sequence[str], cnt: str = "cnt") -> DataFrame:
    """Sum partial counts; the output is valid input again."""
    return counts.groupBy(*_keys(key)).agg(F.sum(cnt).cast("long").alias(cnt))


def mean_by_key(df: DataFrame, key: str | Sequence[str], value: str, name: str = "mean_value") -> DataFrame:
    """Arithmetic mean of raw values per key."""
    return df.groupBy(*_keys(key)).agg(F.avg(value).alias(name))


def mean_partials(df: DataFrame, key: str | Sequence[str], value: str) -> DataFrame:
    """Mergeable summary per key: total (sum of values) and cnt (their number)."""
    return df.groupBy(*_keys(key)).agg(
        F.sum(F.col(value).cast("double")).alias("total"),
        F.count(value).alias("cnt"),
    )


def merge_partials(partials: DataFrame, key: str | Sequence[str], on_empty: float | None = 0.0) -> DataFrame:
    """Merge summaries, then divide: the mean is weighted by count, never a mean of means."""
    merged = partials.groupBy(*_keys(key)).agg(
        F.sum("total").alias("total"),
        F.sum("cnt").cast("long").alias("cnt"),
    )
    return merged.withColumn("mean_value", safe_ratio("total", "cnt", on_empty))


def conditional_totals(df: DataFrame, key: str | Sequence[str], value: str, cond: Column) -> DataFrame:
    """Sum and count of ``value`` over the rows matching ``cond``, keeping every key."""
    return df.groupBy(*_keys(key)).agg(
        F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0)).alias("total"),
        F.count_if(cond & F.col(value).isNotNull()).alias("cnt"),
    )



def one_value_per_key(df: DataFrame, key: str | Sequence[str], value: str, order: str | None = None,
                      name: str | None = None) -> DataFrame:
    """One value per key: the largest, or with ``order`` the value of the row with the largest order.

    Rows with no value get no order, so a NULL value never wins over a real one.
    """
    name = name or value
    if order is None:
        return df.groupBy(*_keys(key)).agg(F.max(value).alias(name))
    ordered = F.when(F.col(value).isNotNull(), F.col(order))
    return df.groupBy(*_keys(key)).agg(F.max_by(F.col(value), ordered).alias(name))
