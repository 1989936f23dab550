"""Locating and scanning input tables and raw text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` (stored as ``name.parquet``) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a Parquet table; projections and filters on the result still reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, paths: str | Sequence[str], min_partitions: int | None = None) -> DataFrame:
    """(file_name, line): every line of the text files or directories in ``paths``, blank lines included.

    Any Hadoop filesystem URI works. ``min_partitions`` spreads the lines over at
    least that many tasks, as a job that must not run in one task may ask.
    """
    if isinstance(paths, str):
        paths = [paths]
    # The file is known only while its lines are read, before they are spread.
    df = spark.read.text(list(paths)).select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df


# Numbering many more splits than this joins by key instead of sending their offsets to every task.
MOST_SENT_SPLITS = 1_000_000


def read_numbered_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(file_name, line_no, line) and the columns named by partition folders: every line with its number in its file, from 1.

    A line ends at a line feed, a carriage return or both in this order. A large
    file is read by many tasks: the lines of each split are counted first, and
    their sums give the number of the first line of each split.
    """
    text = spark.read.text([paths] if isinstance(paths, str) else list(paths))
    folders = [c for c in text.columns if c != "value"]
    # Ids rise by one from line to line of a split.
    rows = text.select(
        *folders, F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    splits = rows.groupBy("file_name", "_split").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file_name", "_split", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    # Every task reads at least one split, and every file has one more than it has cuts.
    if len(text.inputFiles()) + text.rdd.getNumPartitions() <= MOST_SENT_SPLITS:
        starts = F.broadcast(starts)
    return rows.join(starts, ["file_name", "_split"]).select(*folders, "file_name", (F.col("_id") + F.col("_shift")).alias("line_no"), "line")
