"""Writers for job outputs.

Text outputs are ``key<TAB>value`` part files. A job refuses to write into an
existing output folder (``errorifexists``), and Spark's output committer only
publishes the folder when the whole job succeeds. ``single_file=True`` writes
one file in key order, for outputs that must be read in order; one task writes
it, so for large outputs prefer the default, a global sort whose part files,
read in name order, are in key order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions.metrics import format_values, pack_metrics


def _text_out(df: DataFrame, text: Column, path: str, order: Sequence[str] | None, single_file: bool, mode: str) -> None:
    out = df.select(text.alias("value"), *(order or []))
    if single_file:
        out = out.repartition(1)
        if order:
            out = out.sortWithinPartitions(*order)
    elif order:
        out = out.orderBy(*order)
    out.select("value").write.mode(mode).text(path)


def write_kv(
    df: DataFrame,
    path: str,
    key: str,
    values: Sequence[str],
    single_file: bool = False,
    order: Sequence[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``key<TAB>v1 v2 ...`` lines; several values are joined by a space."""
    text = F.concat(F.col(key).cast("string"), F.lit("\t"), format_values(list(values)))
    _text_out(df, text, path, order, single_file, mode)


def write_kv_map(
    df: DataFrame,
    path: str,
    key: str,
    fields: Sequence[tuple[str, str]],
    single_file: bool = False,
    order: Sequence[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``key<TAB>{name=value, ...}`` lines with entries in the order given."""
    text = F.concat(F.col(key).cast("string"), F.lit("\t"), pack_metrics([(n, F.col(c)) for n, c in fields]))
    _text_out(df, text, path, order, single_file, mode)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None, mode: str = "errorifexists") -> None:
    """Write a Parquet table to a new folder."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
