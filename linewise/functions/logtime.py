"""Access-log request times.

Field 3 of a log record is ``[dd/Mon/yyyy:HH:mm:ss`` (the closing ``+0700]`` is
field 4). It is local wall-clock time at UTC+07:00. The text is checked against
the layout with one regular expression, split into its six parts and built
with ``try_make_timestamp_ntz``; an impossible time (31/Nov, hour 24, second 60)
is NULL. Epoch seconds are the distance from 1970-01-01 minus the offset, so
nothing depends on the session time zone and no date formatter runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English month abbreviations in calendar order, as written in the log.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Layout of the field: [dd/Mon/yyyy:HH:mm:ss
LOG_TIME_PATTERN = r"^\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-5][0-9]\z"

# Offset of the log's wall clock from UTC, in seconds (+07:00).
LOG_UTC_OFFSET_SECONDS = 7 * 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _month_number(abbrev: Column) -> Column:
    lookup = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m.lower()), F.lit(i + 1))])
    return F.try_element_at(lookup, F.lower(abbrev))


def _epoch_ntz() -> Column:
    return F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def request_local(ts_text: Column | str) -> Column:
    """Local wall-clock time (timestamp_ntz) of the field; NULL when not a real time.

    ``try_make_timestamp_ntz`` rejects impossible dates; a 60th second, which it
    would roll into the next minute, is rejected by the layout check.
    """
    t = _col(ts_text)
    year, day, hour, minute, second = (t.substr(at, n).cast("int") for at, n in ((9, 4), (2, 2), (14, 2), (17, 2), (20, 2)))
    local = F.try_make_timestamp_ntz(year, _month_number(t.substr(5, 3)), day, hour, minute, second)
    return F.when(t.rlike(LOG_TIME_PATTERN), local)


def with_request_time(df: DataFrame, ts_text: str = "ts_text", offset_seconds: int = LOG_UTC_OFFSET_SECONDS) -> DataFrame:
    """Add local_time (timestamp_ntz), epoch_s and request_time (UTC instant) from a time field."""
    from linewise.operators.columns import with_computed_once

    with_local = with_computed_once(df, local_time=request_local(ts_text))
    with_epoch = with_local.withColumn(
        "epoch_s", F.timestamp_diff("SECOND", _epoch_ntz(), F.col("local_time")) - offset_seconds)
    return with_epoch.withColumn("request_time", F.timestamp_seconds("epoch_s"))


def request_instant(ts_text: Column | str, offset_seconds: int = LOG_UTC_OFFSET_SECONDS) -> Column:
    """UTC instant (timestamp) of a ``[dd/Mon/yyyy:HH:mm:ss`` field; NULL when not a real time."""
    return F.timestamp_seconds(F.timestamp_diff("SECOND", _epoch_ntz(), request_local(ts_text)) - offset_seconds)


def epoch_seconds(instant: Column | str) -> Column:
    """Whole seconds since 1970-01-01 UTC."""
    return F.unix_seconds(_col(instant))
