"""Tagged unions, key-level outer joins and joins on few keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Shares that join_per_key deals the rows of one key into.
KEY_COPIES = 64


def tagged_union(source_col: str = "source", **frames: DataFrame) -> DataFrame:
    """UNION ALL of the frames, aligned by column name, each tagged with its keyword name."""
    out = None
    for name, df in frames.items():
        tagged = df.withColumn(source_col, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("tagged_union needs at least one frame")
    return out


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, spread_by: Sequence[str], how: str = "inner",
                 copies: int = KEY_COPIES) -> DataFrame:
    """Join many rows with a table of one row per key, spreading each key over ``copies`` tasks.

    The rows of a key are dealt by a hash of ``spread_by``, and every row of
    ``per_key`` is repeated for each share, so the join scales beyond the number
    of keys and a hot key does not end in one task.
    """
    dealt = rows.withColumn("_share", F.pmod(F.xxhash64(*spread_by), F.lit(copies)).cast("int"))
    repeated = per_key.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return dealt.join(repeated, [key, "_share"], how).drop("_share")


def as_of_join(rows: DataFrame, history: DataFrame, key: str, at: str, since: str) -> DataFrame:
    """Every row of ``rows`` beside the entry of ``history`` that was current for its key at its time ``at``.

    An entry is current from its time ``since`` until the key's next one; an
    entry that starts at the very time of the row counts. ``history`` has one
    entry per key and time. Without an entry its columns are NULL.

    Each row meets one entry at most, so nothing is ranked after the join, and
    adaptive execution can split a key that holds a large part of the rows.
    """
    until = F.lead(since).over(Window.partitionBy(key).orderBy(since))
    spans = history.select(F.col(key).alias("_key"), *[c for c in history.columns if c != key], until.alias("_until"))
    current = (F.col(since) <= F.col(at)) & (F.col("_until").isNull() | (F.col(at) < F.col("_until")))
    return rows.join(spans, (F.col(key) == F.col("_key")) & current, "left").drop("_key", "_until")


def full_outer_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer equi-join of two per-key tables; each side must already be unique per key.

    Both sides are aggregated before the join, so the join sees one row per key
    on each side and a hot key cannot blow up.
    """
    return left.join(right, on=key, how="full_outer")


def join_mean_score(users: DataFrame, posts: DataFrame, key: str = "user_id", value: str = "value") -> DataFrame:
    """(key, reputation, mean_score) from typed users and posts: the largest reputation
    beside the mean non-negative score; a missing side gives 0 or 0.0."""
    from linewise.operators.aggregates import one_value_per_key

    rep = one_value_per_key(users, key, value, name="reputation")
    nonneg = F.when(F.col(value) >= 0, F.col(value))
    means = posts.groupBy(key).agg(F.avg(nonneg).alias("mean_score"))
    return full_outer_on_key(rep, means, key).select(
        key,
        F.coalesce(F.col("reputation"), F.lit(0)).cast("long").alias("reputation"),
        F.coalesce(F.col("mean_score"), F.lit(0.0)).alias("mean_score"),
    )


def join_mixed_records(mixed: DataFrame, key: str = "user_id", value: str = "value", source: str = "source") -> DataFrame:
    """The same result as join_mean_score from one table holding both kinds of row; no join node."""
    is_user = F.col(source) == "user"
    is_post_nonneg = (F.col(source) == "post") & (F.col(value) >= 0)
    agg = mixed.groupBy(key).agg(
        F.max(F.when(is_user, F.col(value))).alias("reputation"),
        F.avg(F.when(is_post_nonneg, F.col(value))).alias("mean_score"),
    )
    return agg.select(
        key,
        F.coalesce(F.col("reputation"), F.lit(0)).cast("long").alias("reputation"),
        F.coalesce(F.col("mean_score"), F.lit(0.0)).alias("mean_score"),
    )


def join_score_stats(users: DataFrame, posts: DataFrame, key: str = "user_id", value: str = "value",
                     on_empty: float | None = float("nan")) -> DataFrame:
    """(key, reputation, cnt, score_sum, mean_score); negative scores count; no posts gives ``on_empty``."""
    from linewise.functions.metrics import safe_ratio
    from linewise.operators.aggregates import one_value_per_key

    rep = one_value_per_key(users, key, value, name="reputation")
    stats = posts.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"), F.sum(value).cast("long").alias("score_sum"))
    joined = full_outer_on_key(rep, stats, key)
    cnt = F.coalesce(F.col("cnt"), F.lit(0)).cast("long")
    total = F.coalesce(F.col("score_sum"), F.lit(0)).cast("long")
    return joined.select(
        key,
        F.coalesce(F.col("reputation"), F.lit(0)).cast("long").alias("reputation"),
        cnt.alias("cnt"),
        total.alias("score_sum"),
        safe_ratio(total, cnt, on_empty).alias("mean_score"),
    )
