"""Idempotent micro-batch outputs and their readers.

Three layouts are used, all keyed by the micro-batch id:

* changelog: each batch writes the keys whose value changed (update mode);
  the current table is, per key, what the latest batch wrote.
* snapshot: each batch writes the whole (small) published table; the current
  table is the latest batch's.
* increments: each batch writes mergeable partial rows; the current table is
  their merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows under ``path/batch_id=N``, replacing an earlier attempt."""
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COL}={batch_id}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


# A changelog is compacted into a base table every this many batches.
COMPACT_EVERY = 20


def _base_root(path: str) -> str:
    return f"{path.rstrip('/')}_base"


def _latest_base(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    try:
        bases = spark.read.parquet(_base_root(path)).select("upto").distinct()
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return None
    if before is not None:
        bases = bases.filter(F.col("upto") < before)
    row = bases.agg(F.max("upto")).first()
    return row[0] if row else None


def _live_rows(spark: SparkSession, path: str, upto: int | None) -> DataFrame:
    """Rows of the latest compacted base and of the batch folders after it, up to batch ``upto``.

    The batch id is a partition column, so older folders are pruned.
    """
    rows = read_batches(spark, path)
    if upto is not None:
        rows = rows.filter(F.col(BATCH_COL) <= upto)
    base_at = _latest_base(spark, path, None if upto is None else upto + 1)
    if base_at is None:
        return rows
    base = spark.read.parquet(f"{_base_root(path)}/upto={base_at}")
    return rows.filter(F.col(BATCH_COL) > base_at).unionByName(base.select(*rows.columns))


def read_changelog(spark: SparkSession, path: str, keys: Sequence[str], upto: int | None = None,
                   where: Column | None = None) -> DataFrame:
    """Current table of a changelog with one row per key: the row written by the latest batch.

    ``upto`` limits the view to batches up to that id. ``where`` limits the rows
    read; it must hold for the latest row of a key if it holds for an earlier one.
    """
    rows = _live_rows(spark, path, upto)
    if where is not None:
        rows = rows.filter(where)
    values = [c for c in rows.columns if c not in keys and c != BATCH_COL]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COL))
    return rows.groupBy(*keys).agg(latest.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact_changelog(spark: SparkSession, path: str, keys: Sequence[str], upto: int) -> None:
    """Write the current table as of batch ``upto`` as a base, so readers skip older batches."""
    current = read_changelog(spark, path, keys, upto=upto).withColumn(BATCH_COL, F.lit(upto))
    current.write.mode("overwrite").parquet(f"{_base_root(path)}/upto={upto}")


def changelog_writer(spark: SparkSession, path: str, keys: Sequence[str], every: int = COMPACT_EVERY):
    """foreachBatch function: write the batch's changed rows, compacting every ``every`` batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, path)
        if batch_id > 0 and batch_id % every == 0:
            compact_changelog(spark, path, keys, batch_id)

    return write


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Current table of a snapshot folder: the rows of the latest batch."""
    rows = read_batches(spark, path)
    last = rows.agg(F.max(BATCH_COL).alias("_last"))
    return rows.join(last, rows[BATCH_COL] == last["_last"]).drop("_last", BATCH_COL)


def latest_snapshot_before(spark: SparkSession, path: str, batch_id: int, schema) -> DataFrame:
    """The snapshot of the latest batch before ``batch_id``, or an empty table."""
    try:
        rows = read_batches(spark, path).filter(F.col(BATCH_COL) < batch_id)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    last = rows.agg(F.max(BATCH_COL).alias("_last"))
    return rows.join(last, rows[BATCH_COL] == last["_last"]).drop("_last", BATCH_COL)
