"""Station readings: one CSV line per day, ``ddMMyyyy,min,max``, without a schema.

Fields are split at commas and empty fields are discarded, so a missing max
makes the min the last field. A line is kept when at least two fields remain,
the first has at least two characters and the last is a decimal number.
``period`` is the first field without its first two characters (``01012015``
gives ``012015``); it stays text and is never read as a date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions.fields import field, parse_decimal, path_segment, split_skip_empty
from linewise.operators.columns import with_computed_once

# Reasons a measurement line is rejected, in the order they are tested.
REJECT_REASONS = ("no_fields", "one_field", "short_date", "bad_value")

# Value that stands for a missing reading.
MISSING_VALUE = -999.9


def measurement_columns(fields: Column) -> dict[str, Column]:
    """Expressions for date_text, period, value and reason of a line split into ``fields``."""
    n = F.size(fields)
    date_text = field(fields, 1)
    value = parse_decimal(field(fields, -1))
    reason = (
        F.when(n == 0, F.lit("no_fields"))
        .when(n == 1, F.lit("one_field"))
        .when(F.length(date_text) < 2, F.lit("short_date"))
        .when(value.isNull(), F.lit("bad_value"))
    )
    return {
        "date_text": date_text,
        "period": date_text.substr(F.lit(3), F.length(date_text)),
        "value": value,
        "reason": reason,
    }


def parse_measure_lines(lines: DataFrame) -> DataFrame:
    """Every input row with date_text, period, value and reason (NULL when the line parses)."""
    split = with_computed_once(lines, _f=split_skip_empty("line", ","))
    cols = measurement_columns(F.col("_f"))
    parsed = with_computed_once(split, reason=cols["reason"], _value=cols["value"])
    kept = F.col("reason").isNull()
    return parsed.select(
        *[c for c in lines.columns],
        "reason",
        F.when(kept, cols["date_text"]).alias("date_text"),
        F.when(kept, cols["period"]).alias("period"),
        F.when(kept, F.col("_value")).alias("value"),
    )


def station_of(file_name: Column | str) -> Column:
    """Station directory of a ``readings/<station>/<file>`` path."""
    return path_segment(file_name, "readings/")


def fail_on_reject(parsed: DataFrame, what: str = "measurement") -> DataFrame:
    """Strict mode: the job fails on the first rejected line, naming it."""
    message = F.concat(
        F.lit(f"malformed {what} line "),
        F.coalesce(F.col("file_name"), F.lit("?")) if "file_name" in parsed.columns else F.lit("?"),
        F.lit(":"),
        F.coalesce(F.col("line_no").cast("string"), F.lit("?")) if "line_no" in parsed.columns else F.lit("?"),
        F.lit(" ("),
        F.col("reason"),
        F.lit("): "),
        F.col("line"),
    )
    return parsed.filter(F.when(F.col("reason").isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))


def measurements(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Kept lines as (file_name?, line_no?, period, value); ``on_error='fail'`` fails on a bad line."""
    parsed = parse_measure_lines(lines)
    if on_error == "fail":
        parsed = fail_on_reject(parsed)
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    return parsed.filter(F.col("reason").isNull())


def measurements_parsed(lines: DataFrame) -> DataFrame:
    """Typed table: file_name, line_no, station, date_text, period, value; one row per kept line."""
    return measurements(lines).select(
        "file_name",
        "line_no",
        station_of("file_name").alias("station"),
        "date_text",
        "period",
        "value",
    )


def measurement_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: file_name, line_no, raw line and reason of every line that does not parse."""
    return parse_measure_lines(lines).filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


def dated_measurements(lines: DataFrame) -> DataFrame:
    """Kept lines whose first field is a real ``ddMMyyyy`` date, with that ``day``."""
    d = F.col("date_text")
    real = F.try_make_timestamp_ntz(
        d.substr(5, 4).try_cast("int"), d.substr(3, 2).try_cast("int"), d.substr(1, 2).try_cast("int"), F.lit(0), F.lit(0), F.lit(0))
    day = F.when(d.rlike(r"^[0-9]{8}\z"), real.cast("date"))
    return with_computed_once(measurements(lines), day=day).filter(F.col("day").isNotNull())
