"""Field picking and value parsing for delimited lines.

Two splitting conventions are used. Records of measurements and forum dumps
discard empty fields, so ``a,,b`` has two fields and the last field of
``x,1.0,`` is ``1.0``. Access-log records keep empty fields, so a doubled or
trailing space adds a field.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by digits only; no spaces.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# A decimal number with optional exponent, surrounded by optional spaces or tabs.
DECIMAL_TEXT = r"^[ \t]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_empty(line: Column | str, sep: str) -> Column:
    """Split on every occurrence of ``sep``; empty fields stay (an empty line has one field)."""
    return F.split(_col(line), re.escape(sep), -1)


def split_skip_empty(line: Column | str, sep: str) -> Column:
    """Split on ``sep`` and drop empty fields."""
    return F.array_remove(F.split(_col(line), re.escape(sep), -1), "")


def field(arr: Column, position: int) -> Column:
    """1-based field of an array, negative counts from the end; NULL when absent."""
    return F.try_element_at(arr, F.lit(position))


def unquote(value: Column | str) -> Column:
    """Drop the first and last character of a field that contains a double quote."""
    v = _col(value)
    stripped = v.substr(F.lit(2), F.greatest(F.length(v) - 2, F.lit(0)))
    return F.when(v.contains('"'), stripped).otherwise(v)


def parse_integer(text: Column | str) -> Column:
    """bigint of an optionally signed run of digits; NULL for anything else or overflow."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_decimal(text: Column | str) -> Column:
    """double of a decimal number (spaces and exponent allowed); NULL for NA, headers, etc."""
    t = _col(text)
    core = F.regexp_extract(t, DECIMAL_TEXT, 1)
    return F.when(t.rlike(DECIMAL_TEXT), core.try_cast("double"))


def parse_number(text: Column | str) -> Column:
    """double of a plain decimal number with no surrounding spaces (log fields)."""
    t = _col(text)
    return F.when(t.rlike(r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"), t.try_cast("double"))


def path_segment(path: Column | str, prefix: str) -> Column:
    """The part of ``path`` between ``prefix`` and the next ``/``."""
    return F.regexp_extract(_col(path), re.escape(prefix) + r"([^/]*)/", 1)
