"""Property tests: the column expressions against plain-Python statements of the same rules.

Each example is a batch of random lines evaluated in one Spark job.
"""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linewise.functions.fields import parse_decimal, parse_integer, split_skip_empty, unquote
from linewise.functions.tokens import normalized_tokens, tokens

# Letters, digits, the separators and punctuation the rules treat specially, and a
# few control and non-ASCII characters.
ALPHABET = list("abcXYZ019 \t\r\f\x0b\x01\x1f_|$#<>,.'\"/()éÉñł ")
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=60)
FIELDS = st.lists(st.text(alphabet=list('0123456789+-. eE"xNA'), max_size=8), min_size=1, max_size=60)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_tokens(line):
    return re.findall(r"[^ \t\n\r\f]+", line)


def py_normalized(line):
    cleaned = re.sub(r"[_|$#<>,]", " ", line.lower())
    return [re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", t) for t in py_tokens(cleaned)]


@SETTINGS
@given(LINES)
def test_tokens_match_python(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [(r["t"], r["n"]) for r in df.select(tokens("line").alias("t"), normalized_tokens("line").alias("n")).collect()]
    assert got == [(py_tokens(s), py_normalized(s)) for s in lines]


def py_integer(s):
    return int(s) if re.fullmatch(r"[+-]?[0-9]+", s) and abs(int(s)) < 2**63 else None


def py_decimal(s):
    m = re.fullmatch(r"[ \t]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*", s)
    return float(m.group(1)) if m else None


def py_unquote(s):
    return s[1:-1] if '"' in s else s


@SETTINGS
@given(FIELDS)
def test_value_parsers_match_python(spark, values):
    df = spark.createDataFrame([(s,) for s in values], "v string")
    rows = df.select(parse_integer("v").alias("i"), parse_decimal("v").alias("d"), unquote("v").alias("u")).collect()
    assert [(r["i"], r["d"], r["u"]) for r in rows] == [(py_integer(s), py_decimal(s), py_unquote(s)) for s in values]


@SETTINGS
@given(st.lists(st.text(alphabet=list("ab\t,"), max_size=12), min_size=1, max_size=60))
def test_split_skip_empty_matches_python(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r["f"] for r in df.select(split_skip_empty("line", "\t").alias("f")).collect()]
    assert got == [[x for x in s.split("\t") if x] for s in lines]
    assert df.select(F.size(split_skip_empty("line", ",")).alias("n")).count() == len(lines)
