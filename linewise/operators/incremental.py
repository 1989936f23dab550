"""Keeping a stored summary table current as files land, each file merged once.

A version of the store is a folder with the summary and the list of all files
merged into it. A run takes the files of one landing day that the current
version does not list, whenever they arrived and in whatever order the days are
run, merges them and writes the next version to a new folder. Only then is the
version published, by one row in ``published`` that names the folder: readers
see summary and file list change together, and a run that stops before leaves
the store as it was. Applying a day again without new files does nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date, datetime, time, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _published(spark: SparkSession, store: str) -> list[tuple[int, str]]:
    """Number and folder of every published version, oldest first; none for a store that does not exist yet."""
    try:
        rows = spark.read.schema("version int, folder string").parquet(f"{store.rstrip('/')}/published").collect()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return sorted((r["version"], r["folder"]) for r in rows)


def current_version(spark: SparkSession, store: str) -> tuple[int, str] | None:
    """Number and folder of the published version, or None for a store that does not exist yet."""
    return max(_published(spark, store), default=None)


def published_folders(spark: SparkSession, store: str) -> list[str]:
    """Folders of all published versions, oldest first."""
    return [folder for _, folder in _published(spark, store)]


def current_summary(spark: SparkSession, store: str) -> DataFrame | None:
    """The published summary, or None for an empty store."""
    version = current_version(spark, store)
    return spark.read.parquet(f"{version[1]}/summary") if version else None


def merged_files(spark: SparkSession, store: str) -> DataFrame | None:
    """(``file_name``) of all files in the published summary, or None for an empty store."""
    version = current_version(spark, store)
    return spark.read.parquet(f"{version[1]}/files") if version else None


def stored_rejects(spark: SparkSession, store: str) -> DataFrame:
    """Rejected lines of all files in the store, each once."""
    return spark.read.parquet(*[f"{folder}/rejects" for folder in published_folders(spark, store)])


def new_version_folder(store: str) -> str:
    return f"{store.rstrip('/')}/versions/{uuid.uuid4().hex}"


def publish(spark: SparkSession, store: str, folder: str) -> None:
    """Make ``folder``, which holds a complete ``summary``, the current version."""
    version = current_version(spark, store)
    number = (version[0] if version else 0) + 1
    row = spark.range(0, 1, 1, 1).select(F.lit(number).alias("version"), F.lit(folder).alias("folder"))
    row.write.mode("append").parquet(f"{store.rstrip('/')}/published")


def landed_on(lines: DataFrame, day: str, at: str = "landed_at") -> DataFrame:
    """Lines whose time ``at`` is on a UTC day, as a range that the scan can use to skip data."""
    start = datetime.combine(date.fromisoformat(day), time(), timezone.utc)
    return lines.where((F.col(at) >= F.lit(start)) & (F.col(at) < F.lit(start + timedelta(days=1))))


def utc_days(lines: DataFrame, at: str = "landed_at") -> list[str]:
    """The UTC days on which lines arrived, in order; there are at most as many as days in the calendar."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(at) / F.lit(86_400_000_000)).cast("int"))
    days = lines.select(day.cast("string").alias("day")).where("day is not null").distinct().collect()
    return sorted(row["day"] for row in days)


def apply_day(
    spark: SparkSession,
    lines: DataFrame,
    store: str,
    day: str,
    summarize: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    rejects: Callable[[DataFrame], DataFrame] | None = None,
) -> bool:
    """Merge the files landed on ``day`` that the store does not hold yet; False when there are none.

    With ``rejects``, the lines that it returns are written beside the version that adds them.

    ``lines`` has ``file_name`` and ``landed_at``. One run at a time may write to a store.
    """
    version = current_version(spark, store)
    todays = landed_on(lines, day)
    if version:
        todays = todays.join(spark.read.parquet(f"{version[1]}/files"), "file_name", "left_anti")
    folder = new_version_folder(store)
    todays.select("file_name").distinct().write.parquet(f"{folder}/new-files")
    new_files = spark.read.parquet(f"{folder}/new-files")
    if new_files.isEmpty():
        return False
    fresh, files = summarize(todays), new_files
    if version:
        fresh = merge(spark.read.parquet(f"{version[1]}/summary"), fresh)
        files = files.union(spark.read.parquet(f"{version[1]}/files"))
    if rejects:
        rejects(todays).write.parquet(f"{folder}/rejects")
    fresh.write.parquet(f"{folder}/summary")
    files.write.parquet(f"{folder}/files")
    publish(spark, store, folder)
    return True


def catch_up(
    spark: SparkSession,
    lines: DataFrame,
    store: str,
    summarize: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    rejects: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply every landing day of ``lines`` in date order, as daily runs would, and return the current table.

    While no file has landed, the table is the empty summary.
    """
    for day in utc_days(lines):
        apply_day(spark, lines, store, day, summarize, merge, rejects)
    current = current_summary(spark, store)
    return summarize(lines.limit(0)) if current is None else current
