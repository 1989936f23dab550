"""Forum user dumps and post exports, tab-separated with optional double quotes.

Lines are split at tabs with empty fields discarded. A field that contains a
double quote loses its first and last character. Keys are the first field as
text, so ``0123`` and ``123`` are different users. Values must be an optional
sign followed by digits.

* user lines: skipped when the first field contains ``user_ptr_id``; the value
  (reputation) is the second field.
* post lines: skipped when the first field contains ``id`` anywhere (the header
  and legacy owners such as ``avid``); the value (score) is the last field, and
  a raw last field shorter than 3 characters (quotes included) is skipped.
* mixed lines: both kinds in one input; three or more fields is a user, exactly
  two a post; header and short tests apply to every line.

Each parser returns every input row with ``reason`` (NULL when kept); skipped
and malformed rows are the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions.fields import field, parse_integer, split_skip_empty, unquote
from linewise.operators.columns import with_computed_once
from linewise.operators.joins import tagged_union

# Header markers: a user line whose first field contains USER_HEADER, or a post
# line whose first field contains POST_HEADER, is a header and is skipped.
USER_HEADER = "user_ptr_id"
POST_HEADER = "id"

# Raw value fields shorter than this are skipped on post lines.
MIN_VALUE_LENGTH = 3

# Reasons, in the order they are tested.
USER_REASONS = ("header", "single_field", "bad_integer")
POST_REASONS = ("header", "single_field", "short", "bad_integer")


def dump_date(file_name: Column | str) -> Column:
    """The YYYY-MM-DD in a dump file name, as a date."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.try_to_date(F.regexp_extract(c, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def _parsed(lines: DataFrame, reason: Column, user_id: Column, value: Column, extra: dict[str, Column]) -> DataFrame:
    kept = F.col("reason").isNull()
    parsed = with_computed_once(lines, reason=reason, _key=user_id, _value=value, **extra)
    return parsed.select(
        *[c for c in parsed.columns if c not in ("_key", "_value", "_f")],
        F.when(kept, F.col("_key")).alias("user_id"),
        F.when(kept, F.col("_value")).alias("value"),
    )


def _fields(lines: DataFrame) -> DataFrame:
    return with_computed_once(lines, _f=split_skip_empty("line", "\t"))


def parse_user_lines(lines: DataFrame, marker: str = USER_HEADER) -> DataFrame:
    """Every row with reason, user_id and value (the reputation)."""
    split = _fields(lines)
    f = F.col("_f")
    first = field(f, 1)
    value = parse_integer(unquote(field(f, 2)))
    reason = (
        F.when(F.coalesce(first.contains(marker), F.lit(False)), F.lit("header"))
        .when(F.size(f) < 2, F.lit("single_field"))
        .when(value.isNull(), F.lit("bad_integer"))
    )
    return _parsed(split, reason, unquote(first), value, {})


def parse_post_lines(lines: DataFrame, marker: str = POST_HEADER, min_len: int = MIN_VALUE_LENGTH) -> DataFrame:
    """Every row with reason, user_id and value (the score)."""
    split = _fields(lines)
    f = F.col("_f")
    first = field(f, 1)
    last = field(f, -1)
    value = parse_integer(unquote(last))
    reason = (
        F.when(F.coalesce(first.contains(marker), F.lit(False)), F.lit("header"))
        .when(F.size(f) < 2, F.lit("single_field"))
        .when(F.length(last) < min_len, F.lit("short"))
        .when(value.isNull(), F.lit("bad_integer"))
    )
    return _parsed(split, reason, unquote(first), value, {})


def parse_mixed_lines(lines: DataFrame, marker: str = POST_HEADER, min_len: int = MIN_VALUE_LENGTH) -> DataFrame:
    """Every row with reason, source ('user' or 'post'), user_id and value (the second field)."""
    split = _fields(lines)
    f = F.col("_f")
    first = field(f, 1)
    second = field(f, 2)
    value = parse_integer(unquote(second))
    reason = (
        F.when(F.coalesce(first.contains(marker), F.lit(False)), F.lit("header"))
        .when(F.size(f) < 2, F.lit("single_field"))
        .when(F.length(second) < min_len, F.lit("short"))
        .when(value.isNull(), F.lit("bad_integer"))
    )
    source = F.when(F.size(f) >= 3, F.lit("user")).when(F.size(f) == 2, F.lit("post"))
    parsed = _parsed(split, reason, unquote(first), value, {"_source": source})
    return parsed.withColumn("source", F.when(F.col("reason").isNull(), F.col("_source"))).drop("_source")


def _strict(parsed: DataFrame, what: str, fatal: tuple[str, ...]) -> DataFrame:
    message = F.concat(F.lit(f"malformed {what} line ("), F.col("reason"), F.lit("): "), F.col("line"))
    bad = F.col("reason").isin(*fatal)
    return parsed.filter(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


def users(lines: DataFrame, on_error: str = "drop", marker: str = USER_HEADER) -> DataFrame:
    """Kept user rows; ``on_error='fail'`` fails on a single-field or non-integer line."""
    parsed = parse_user_lines(lines, marker)
    if on_error == "fail":
        parsed = _strict(parsed, "user", ("single_field", "bad_integer"))
    return parsed.filter(F.col("reason").isNull())


def posts(lines: DataFrame, on_error: str = "drop", marker: str = POST_HEADER, min_len: int = MIN_VALUE_LENGTH) -> DataFrame:
    """Kept post rows; ``on_error='fail'`` fails on a single-field or non-integer line."""
    parsed = parse_post_lines(lines, marker, min_len)
    if on_error == "fail":
        parsed = _strict(parsed, "post", ("single_field", "bad_integer"))
    return parsed.filter(F.col("reason").isNull())


def mixed(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Kept rows of a mixed user/post input with their source."""
    parsed = parse_mixed_lines(lines)
    if on_error == "fail":
        parsed = _strict(parsed, "record", ("bad_integer",))
    return parsed.filter(F.col("reason").isNull())


def users_parsed(user_lines: DataFrame) -> DataFrame:
    """Typed user rows: file_name, line_no, dump_date, user_id, reputation."""
    return users(user_lines).select(
        "file_name", "line_no", dump_date("file_name").alias("dump_date"), "user_id",
        F.col("value").alias("reputation"),
    )


def posts_parsed(post_lines: DataFrame) -> DataFrame:
    """Typed post rows: file_name, line_no, user_id, score."""
    return posts(post_lines).select("file_name", "line_no", "user_id", F.col("value").alias("score"))


def mixed_records_parsed(user_lines: DataFrame, post_lines: DataFrame) -> DataFrame:
    """One reader over both inputs: file_name, line_no, user_id, source, value."""
    cols = ["file_name", "line_no", "line"]
    both = user_lines.select(*cols).unionByName(post_lines.select(*cols))
    return mixed(both).select("file_name", "line_no", "user_id", "source", "value")


def mixed_line_rejects(**tables: DataFrame) -> DataFrame:
    """Lines that the mixed reader leaves out: source_table (the keyword name), line_id, file_name, line_no, line, reason."""
    columns = ["line_id", "file_name", "line_no", "line"]
    both = tagged_union("source_table", **{name: df.select(*columns) for name, df in tables.items()})
    return parse_mixed_lines(both).filter(F.col("reason").isNotNull()).select("source_table", *columns, "reason")


def user_line_rejects(user_lines: DataFrame) -> DataFrame:
    """User lines that are skipped or malformed: file_name, line_no, line, reason."""
    return parse_user_lines(user_lines).filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def post_line_rejects(post_lines: DataFrame) -> DataFrame:
    """Post lines that are skipped or malformed: file_name, line_no, line, reason."""
    return parse_post_lines(post_lines).filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def forum_line_rejects(user_lines: DataFrame, post_lines: DataFrame) -> DataFrame:
    """Quarantine of skipped and malformed lines: kind, file_name, line_no, line, reason."""
    rejects = tagged_union("kind", user=user_line_rejects(user_lines), post=post_line_rejects(post_lines))
    return rejects.select("kind", "file_name", "line_no", "line", "reason")
