"""Stored word counts with one version per landing day.

A version covers everything that landed up to its day. Only what each run adds is
stored (see ``linewise.operators.ledger``): ``counts`` holds the words of newly
landed files by landing day, ``files`` the files counted so far. A version is the
sum of the counts up to its day, so a file found after its day was finished enters
that and every later version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.operators.aggregates import merge_counts
from linewise.operators.incremental import landed_on, utc_days
from linewise.operators.ledger import add_rows, new_run, publish_run, published_runs, stored_rows
from linewise.plans.text import RAW_TOKENS_SQL, word_count
from linewise.session import fresh_folder
from linewise.sources.tables import read_table

COUNTS = "day date, word string, cnt bigint"
FILES = "day date, file_name string"


def count_landed_day(spark: SparkSession, lines: DataFrame, store: str, day: str) -> bool:
    """Count the files landed on the UTC date ``day`` that the store does not hold yet; False when there are none."""
    runs, run = published_runs(spark, store), new_run()
    counted = stored_rows(spark, store, "files", FILES, runs).select("file_name")
    new = landed_on(lines, day).join(counted, "file_name", "left_anti")
    date = F.lit(day).cast("date").alias("day")
    add_rows(new.select(date, "file_name").distinct(), store, "files", run)
    if stored_rows(spark, store, "files", FILES, [run]).isEmpty():
        return False
    add_rows(word_count(new).select(date, "word", "cnt"), store, "counts", run)
    publish_run(spark, store, run)
    return True


def word_counts_on(spark: SparkSession, store: str, day: str) -> DataFrame:
    """(word, cnt) over everything landed up to the end of ``day``."""
    counts = stored_rows(spark, store, "counts", COUNTS, published_runs(spark, store))
    return merge_counts(counts.where(F.col("day") <= F.lit(day).cast("date")), "word")


def word_count_versions(spark: SparkSession, store: str) -> DataFrame:
    """(day, word, cnt): the versions of all landing days.

    A word's count holds from a day that brought it until the next such day. The
    landing days in between are listed from one array of all days.
    """
    runs = published_runs(spark, store)
    counts = merge_counts(stored_rows(spark, store, "counts", COUNTS, runs), ["word", "day"])
    days = stored_rows(spark, store, "files", FILES, runs).agg(F.collect_set("day")).scalar()
    in_order = Window.partitionBy("word").orderBy("day")
    held = counts.select(
        "word", "day", days.alias("days"), F.lead("day").over(in_order).alias("until"),
        F.sum("cnt").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("cnt"))
    covered = F.filter("days", lambda d: (d >= F.col("day")) & (F.col("until").isNull() | (d < F.col("until"))))
    return held.select(F.explode(covered).alias("day"), "word", "cnt")


def word_count_by_day(spark: SparkSession, lines: DataFrame, store: str) -> DataFrame:
    """Count every landing day of ``lines`` in date order, as daily runs would, and return all versions."""
    lines = lines.select("file_name", "landed_at", "line")
    for day in utc_days(lines):
        count_landed_day(spark, lines, store, day)
    return word_count_versions(spark, store)


def word_count_by_day_at(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Counts into ``store`` (a new folder under the checkpoint folder by default)."""
    return word_count_by_day(spark, read_table(spark, data_dir, "text_lines"), store or fresh_folder(spark, "word-versions"))


# Reference SQL (DuckDB): every word joined with the landing days since it was first seen.
WORD_COUNT_BY_DAY_SQL = f"""
WITH c AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, word, count(*) AS n FROM ({RAW_TOKENS_SQL}) GROUP BY 1, 2),
     d AS (SELECT DISTINCT CAST(timezone('UTC', landed_at) AS DATE) AS day FROM text_lines)
SELECT d.day, word, CAST(sum(n) AS BIGINT) AS cnt FROM d JOIN c ON c.day <= d.day GROUP BY 1, 2
"""
