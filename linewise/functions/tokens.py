"""Tokenizing lines into words.

A token is a maximal run of characters other than space, tab, line feed,
carriage return and form feed. Vertical tab, no-break space and other control
characters belong to tokens. Normalized words are lowercased first, seven
punctuation characters are treated as separators, and characters at or below
U+0020 are trimmed from both ends of each token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: space, tab, line feed, carriage return, form feed.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Characters replaced by a space before normalized tokenizing: _ | $ # < > and comma.
NORMALIZE_SEPARATORS = r"[_|$#<>,]"

# Leading or trailing characters at or below U+0020, removed from normalized tokens.
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """Array of the whitespace-separated tokens of ``line``, case and punctuation kept."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)


def normalize_line(line: Column | str) -> Column:
    """Lowercase a line and turn the seven separator characters into spaces."""
    return F.regexp_replace(F.lower(_col(line)), NORMALIZE_SEPARATORS, " ")


def normalized_tokens(line: Column | str) -> Column:
    """Array of normalized words of ``line``; a token of control characters only becomes ''."""
    return F.transform(
        tokens(normalize_line(line)),
        lambda t: F.regexp_replace(t, EDGE_CONTROL, ""),
    )


def token_count(line: Column | str) -> Column:
    """Number of tokens on a line (0 for an empty or blank line)."""
    return F.size(tokens(line)).cast("long")
