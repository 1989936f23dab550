"""A stored access log, loaded day by day as its lines are received.

A line is known by its log position, ``file_name`` and ``byte_offset``, and is
stored once, whichever run brings a copy of it. A run takes the lines received on
one UTC day and adds rows to four tables (see ``linewise.operators.ledger``):

* ``lines``: every new line. Valid records are typed and lie in folders by their
  local request ``day``; all others have no day but the raw line and a reason.
* ``files``: the log files of these lines. Copies are only looked for among the
  lines of runs that share a file with the new ones.
* ``clients``: the clients seen on a request day for the first time, by day.
* ``days``: what the run adds to the requests, bytes and response times of each day.

All of them only grow: a late line adds to the figures of its day, and no stored
line is read again but for its position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators.incremental import landed_on, utc_days
from linewise.operators.ledger import add_rows, new_run, publish_run, published_runs, stored_rows
from linewise.plans.access_log import TIMED_LOG_SQL, log_dedup
from linewise.session import fresh_folder
from linewise.sources.access_log import parse_access_lines
from linewise.sources.tables import read_table

POSITION = ["file_name", "byte_offset"]

LINES = (
    "file_name string, byte_offset bigint, host string, received_at timestamp, response_time double, client string, "
    "cache_type string, request_time timestamp, path string, size bigint, line string, reason string, day date"
)
FILES = "file_name string, run string"
CLIENTS = "client string, day date"
DAYS = "day date, requests bigint, bytes bigint, response_time double"


def _unknown_lines(spark: SparkSession, lines: DataFrame, store: str, runs: list[str]) -> DataFrame:
    """One row per log position of ``lines`` that no run has stored."""
    once = log_dedup(lines).drop("copies")
    if not runs:
        return once
    files = stored_rows(spark, store, "files", FILES, runs)
    sharing = files.join(lines.select("file_name").distinct(), "file_name", "left_semi").select("run").distinct()
    # At most one id per earlier run.
    known = stored_rows(spark, store, "lines", LINES, [r["run"] for r in sharing.collect()])
    return once.join(known.select(*POSITION), POSITION, "left_anti")


def load_received_day(spark: SparkSession, lines: DataFrame, store: str, day: str) -> bool:
    """Store the lines received on the UTC date ``day``; False when they are all stored already.

    ``lines`` has host, file_name, byte_offset, received_at and line.
    """
    runs, run = published_runs(spark, store), new_run()
    parsed = parse_access_lines(_unknown_lines(spark, landed_on(lines, day, "received_at"), store, runs))
    ok = F.col("reason") == "ok"
    typed = ["response_time", "client", "cache_type", "request_time", "path", "size"]
    add_rows(
        parsed.select(
            *POSITION, "host", "received_at", *[F.when(ok, F.col(c)).alias(c) for c in typed],
            F.when(~ok, F.col("line")).alias("line"), F.when(~ok, F.col("reason")).alias("reason"),
            F.when(ok, F.to_date("local_time")).alias("day")),
        store, "lines", run, partition_by=["day"])
    added = stored_rows(spark, store, "lines", LINES, [run])
    # One row per request day at most, and one for the quarantine: no more than the calendar has.
    figures = added.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("size").alias("bytes"), F.sum("response_time").alias("response_time")).collect()
    if not figures:
        return False
    touched = [f for f in figures if f["day"]]
    add_rows(added.select("file_name").distinct(), store, "files", run)
    seen = added.select("client", "day").where("day is not null").distinct()
    known = stored_rows(spark, store, "clients", CLIENTS, runs).where(F.col("day").isin([f["day"] for f in touched]))
    add_rows(seen.join(known, ["client", "day"], "left_anti"), store, "clients", run, partition_by=["day"])
    add_rows(spark.createDataFrame(touched, DAYS).coalesce(1), store, "days", run)
    publish_run(spark, store, run)
    return True


def daily_traffic(spark: SparkSession, store: str) -> DataFrame:
    """(day, requests, bytes, mean_response_time, clients) of every local request day in the store."""
    runs = published_runs(spark, store)
    days = stored_rows(spark, store, "days", DAYS, runs).groupBy("day").agg(
        F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"), F.sum("response_time").alias("response_time"))
    clients = stored_rows(spark, store, "clients", CLIENTS, runs).groupBy("day").agg(F.count(F.lit(1)).alias("clients"))
    return days.join(clients, "day").select(
        "day", "requests", "bytes", (F.col("response_time") / F.col("requests")).alias("mean_response_time"), "clients")


def stored_records(spark: SparkSession, store: str) -> DataFrame:
    """The typed valid records of all runs; a filter on ``day`` reads only the folders of these days."""
    return stored_rows(spark, store, "lines", LINES, published_runs(spark, store)).where("day is not null").drop("line", "reason")


def stored_rejects(spark: SparkSession, store: str) -> DataFrame:
    """The quarantine of all runs: (host, file_name, byte_offset, received_at, line, reason)."""
    lines = stored_rows(spark, store, "lines", LINES, published_runs(spark, store))
    return lines.where("day is null").select("host", *POSITION, "received_at", "line", "reason")


def load_received_days(spark: SparkSession, lines: DataFrame, store: str) -> DataFrame:
    """Load every receipt day of ``lines`` in date order, as daily runs would, and return the daily table."""
    lines = lines.select("host", *POSITION, "received_at", "line")
    for day in utc_days(lines, "received_at"):
        load_received_day(spark, lines, store, day)
    return daily_traffic(spark, store)


def access_log_daily_load_at(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Loads the log into ``store`` (a new folder under the checkpoint folder by default)."""
    return load_received_days(spark, read_table(spark, data_dir, "access_lines"), store or fresh_folder(spark, "log-store"))


# Reference SQL (DuckDB): the daily table after all runs.
ACCESS_LOG_DAILY_LOAD_SQL = f"""
SELECT CAST(lt AS DATE) AS day, count(*) AS requests, CAST(sum(sz) AS BIGINT) AS bytes, avg(rt) AS mean_response_time,
       count(DISTINCT client) AS clients
FROM (SELECT DISTINCT ON (file_name, byte_offset) * FROM ({TIMED_LOG_SQL})) GROUP BY 1
"""
