"""Ratios and packing of named measures into key/value text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(total: Column | str, cnt: Column | str, on_empty: float | None = 0.0) -> Column:
    """total / cnt as double; ``on_empty`` (0.0, NaN or None) when cnt is 0 or NULL."""
    t, c = _col(total), _col(cnt)
    empty = F.lit(on_empty).cast("double") if on_empty is not None else F.lit(None).cast("double")
    return F.when(c > 0, t.cast("double") / c.cast("double")).otherwise(empty)


def format_number(value: Column) -> Column:
    """Text of a number as a JVM prints it: integers plainly, doubles as 2.5, 1.0E-4 or NaN."""
    return value.cast("string")


def pack_metrics(fields: Sequence[tuple[str, Column | str]]) -> Column:
    """``{name=value, name=value}`` text with entries in the given order."""
    parts = [F.concat(F.lit(name + "="), F.coalesce(format_number(_col(c)), F.lit("null"))) for name, c in fields]
    return F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}"))


def format_values(cols: Sequence[Column | str]) -> Column:
    """Values joined by a single space, as in ``100 2.5``."""
    return F.concat_ws(" ", *[format_number(_col(c)) for c in cols])


def unpack_metric(text: Column | str, name: str, dtype: str) -> Column:
    """Read entry ``name`` out of ``{a=1, b=2.5}`` text as ``dtype``; NULL when missing."""
    pattern = r"[{ ,]" + name + r"=([^,}]*)"
    raw = F.regexp_extract(_col(text), pattern, 1)
    found = _col(text).rlike(pattern)
    return F.when(found, F.trim(raw).try_cast(dtype))
