"""Edge-cache access log.

A line is seven fields separated by single spaces:
``response_time client cache_type [dd/Mon/yyyy:HH:mm:ss +0700] path size``.
Empty fields are kept, so a doubled or trailing space changes the field count.

Every row gets one ``reason``, the first rule that applies:

* ``fields``       not exactly seven fields
* ``malformed``    field 0 is not a number or field 6 not an integer
* ``nonpositive``  field 0 or field 6 is <= 0
* ``no_cache``     field 2 is ``-``
* ``bad_time``     field 3 is not a real local time
* ``ok``           otherwise

A *valid record* has reason ``ok`` or ``bad_time``: the request time is only
checked by the jobs that need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions.fields import field, parse_integer, parse_number, split_keep_empty
from linewise.functions.logtime import with_request_time
from linewise.operators.columns import with_computed_once

# Number of space-separated fields in a well-formed record.
RECORD_FIELDS = 7

# Value of field 2 when the cache outcome is missing.
NO_CACHE_TYPE = "-"

# Reasons, in the order they are tested.
REASONS = ("fields", "malformed", "nonpositive", "no_cache", "bad_time", "ok")


def parse_access_lines(lines: DataFrame, times: bool = True) -> DataFrame:
    """Every input row plus n_fields, typed fields, request time, reason and valid.

    Added columns: n_fields, response_time, client, cache_type, ts_text, path,
    size, request_time (UTC instant), local_time (timestamp_ntz), epoch_s,
    reason and valid. Typed fields are NULL unless the line has seven fields.
    Without ``times`` the request time is not read: its columns are missing and
    a record with a bad one has reason ``ok``.
    """
    split = with_computed_once(lines, _f=split_keep_empty("line", " "))
    f = F.col("_f")
    seven = F.size(f) == RECORD_FIELDS
    with_fields = with_computed_once(
        split,
        n_fields=F.size(f).cast("int"),
        response_time=F.when(seven, parse_number(field(f, 1))),
        client=F.when(seven, field(f, 2)),
        cache_type=F.when(seven, field(f, 3)),
        ts_text=F.when(seven, field(f, 4)),
        path=F.when(seven, field(f, 6)),
        size=F.when(seven, parse_integer(field(f, 7))),
    ).drop("_f")
    with_time = with_request_time(with_fields, "ts_text") if times else with_fields
    rt, size = F.col("response_time"), F.col("size")
    reason = (
        F.when(F.col("n_fields") != RECORD_FIELDS, F.lit("fields"))
        .when(rt.isNull() | size.isNull(), F.lit("malformed"))
        .when(~(rt > 0) | (size <= 0), F.lit("nonpositive"))
        .when(F.col("cache_type") == NO_CACHE_TYPE, F.lit("no_cache"))
    )
    if times:
        reason = reason.when(F.col("request_time").isNull(), F.lit("bad_time"))
    reason = reason.otherwise(F.lit("ok"))
    with_reason = with_computed_once(with_time, reason=reason)
    return with_reason.withColumn("valid", F.col("reason").isin("ok", "bad_time"))


def fail_on_malformed(parsed: DataFrame) -> DataFrame:
    """Strict mode: fail the job on the first seven-field line with a non-numeric field 0 or 6."""
    message = F.concat(F.lit("malformed access-log record: "), F.col("line"))
    bad = F.col("reason") == "malformed"
    return parsed.filter(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


def valid_records(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Valid records, without their request time."""
    parsed = parse_access_lines(lines, times=False)
    if on_error == "fail":
        parsed = fail_on_malformed(parsed)
    return parsed.filter(F.col("valid"))


def timed_records(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Valid records whose request time is a real calendar time (reason 'ok')."""
    parsed = parse_access_lines(lines)
    if on_error == "fail":
        parsed = fail_on_malformed(parsed)
    return parsed.filter(F.col("reason") == "ok")


def seven_field_records(lines: DataFrame) -> DataFrame:
    """Rows that split into exactly seven fields, valid or not."""
    return parse_access_lines(lines).filter(F.col("n_fields") == RECORD_FIELDS)


def access_log_parsed(lines: DataFrame, with_day: bool = False) -> DataFrame:
    """Typed table with a validity flag and the reason (NULL for good records).

    ``with_day`` adds ``day``, the local request date, to partition the stored table by.
    """
    extra = [F.to_date("local_time").alias("day")] if with_day else []
    return parse_access_lines(lines).select(
        "file_name",
        "byte_offset",
        "n_fields",
        "response_time",
        "client",
        "cache_type",
        "request_time",
        "path",
        "size",
        "valid",
        F.when(F.col("reason") != "ok", F.col("reason")).alias("reason"),
        *extra,
    )
