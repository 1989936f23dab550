"""Append-only stores, filled by repeated runs.

The rows that a run adds to a table ``name`` go to a folder of their own,
``store/name/run=ID``. Nothing is written again later. A run counts once its id is
listed in ``store/published``, the last thing it writes: readers see all of its
tables or none, and a run that stops before leaves the store as it was. One run
at a time may write to a store.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linewise.operators.incremental import published_folders, publish


def new_run() -> str:
    """The id of a new run; it reads as text, never as a number, in a folder name."""
    return f"run-{uuid.uuid4().hex}"


def published_runs(spark: SparkSession, store: str) -> list[str]:
    """Ids of all published runs, oldest first."""
    return published_folders(spark, store)


def publish_run(spark: SparkSession, store: str, run: str) -> None:
    publish(spark, store, run)


def add_rows(rows: DataFrame, store: str, name: str, run: str, partition_by: Sequence[str] = ()) -> None:
    """Write the rows that ``run`` adds to table ``name``."""
    rows.write.partitionBy(*partition_by).parquet(f"{store.rstrip('/')}/{name}/run={run}")


def stored_rows(spark: SparkSession, store: str, name: str, schema: str, runs: Sequence[str]) -> DataFrame:
    """The rows that ``runs`` added to table ``name``, with a column ``run`` if ``schema`` has one."""
    if not runs:
        return spark.createDataFrame([], schema)
    root = f"{store.rstrip('/')}/{name}"
    # The type of the folder column is stated as well, so that an id is never guessed to be a number.
    columns = schema if "run string" in schema else f"{schema}, run string"
    rows = spark.read.schema(columns).option("basePath", root).parquet(*[f"{root}/run={r}" for r in runs])
    return rows if columns == schema else rows.drop("run")
