"""Sorting, top-k and ranking.

Global top-k uses ``orderBy(...).limit(k)``, which Spark runs as
TakeOrderedAndProject: each task keeps its own k best rows and only those are
merged. Per-group top-k uses a ``row_number`` filter, which Spark turns into a
per-partition group limit before the shuffle. Ranking a whole table uses a
range-partitioned sort and per-partition offsets, so no single task sees all
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.session import materialize


def sort_by_value(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows by value descending, ties by key ascending."""
    return df.orderBy(F.col(value).desc(), F.col(key).asc())


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows by key; strings compare by their UTF-8 bytes, so '10' precedes '2'."""
    return df.orderBy(F.col(key).asc())


def sort_by_time(df: DataFrame, time_col: str = "epoch_s", line_col: str = "line") -> DataFrame:
    """Records by request time ascending, ties by the raw line."""
    return df.orderBy(F.col(time_col).asc(), F.col(line_col).asc())


def first_n(df: DataFrame, order: Sequence[Column], n: int = 10) -> DataFrame:
    """The first n rows of an ordering (each task keeps its n best; only those are merged)."""
    return df.orderBy(*order).limit(n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with their position 1..k; ties never extend the list."""
    best = df.orderBy(*order).limit(k)
    # At most k rows remain, so a window without partitioning is cheap here.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with their position 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Every row with its position 1, 2, 3, ... in ``order``.

    The rows are range-partitioned and sorted, each row gets its index inside its
    partition, and the sorted table is written once under the checkpoint folder
    so the indexes are stable.
    Partition sizes (one row per partition) are turned into start offsets.

    Rows equal in ``order`` (identical copies) stay consecutive, but a hashed
    tiebreak lets the range partitioner split a long run of them over several
    tasks, so one hot key cannot land in a single partition.
    """
    tie = F.xxhash64(F.monotonically_increasing_id())
    keyed = df.withColumn("_tie", tie)
    sorted_rows = keyed.orderBy(*order, F.col("_tie")).drop("_tie").withColumn("_rid", F.monotonically_increasing_id())
    sorted_rows = materialize(sorted_rows, "ranked")
    part = F.shiftright(F.col("_rid"), 33)
    sizes = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a small table with a known bound.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
    ).fillna(0, subset=["_start"])
    ranked = sorted_rows.join(F.broadcast(offsets), part == F.col("_part"))
    local = F.col("_rid") - F.shiftleft(F.col("_part"), 33)
    return ranked.withColumn(rank_col, (F.col("_start") + local + 1).cast("long")).drop("_rid", "_part", "_start")


def exact_medians(df: DataFrame, key: str, value: str, name: str = "median") -> DataFrame:
    """(key, rows, ``name``): the exact median of each key's values; the mean of the two middle ones for an even number.

    Equal values are counted first. The counts are range-partitioned by key and
    value and written once, and the sums of the partitions (one row per key and
    partition) tell which of them hold a key's middle. Only those are searched, so
    no task sees all values of a key.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = materialize(counts.orderBy(key, value).withColumn("_part", F.spark_partition_id()), "value-counts")
    by_part = Window.partitionBy(key).orderBy("_part")
    parts = ordered.groupBy(key, "_part").agg(F.sum("_n").alias("_size")).select(
        key, "_part", "_size",
        F.coalesce(F.sum("_size").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_size").over(Window.partitionBy(key)).alias("rows"))
    low, high = F.floor((F.col("rows") + 1) / 2), F.floor((F.col("rows") + 2) / 2)
    middle = parts.where((F.col("_before") < high) & (F.col("_before") + F.col("_size") >= low)).drop("_size")
    inside = Window.partitionBy(key, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    last = F.col("_before") + F.sum("_n").over(inside)
    placed = ordered.join(middle, [key, "_part"]).withColumn("_last", last)

    def at(position: Column) -> Column:
        return F.max(F.when(position.between(F.col("_last") - F.col("_n") + 1, F.col("_last")), F.col(value)))

    return placed.groupBy(key, "rows").agg(((at(low) + at(high)) / 2).alias(name))
