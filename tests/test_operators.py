"""Field, aggregate, join and ordering steps on small tables."""

import random
import statistics

from pyspark.sql import functions as F

from linewise.functions.fields import field, parse_decimal, parse_integer, split_keep_empty, split_skip_empty, unquote
from linewise.functions.logtime import with_request_time
from linewise.functions.metrics import format_values, pack_metrics, unpack_metric
from linewise.operators import aggregates as AG
from linewise.operators import ordering as O
from linewise.operators.joins import as_of_join, join_per_key, tagged_union
from linewise.operators.ordering import exact_medians
from linewise.plans.text import document_keywords
from linewise.sources.tables import read_numbered_lines


def test_fields_by_position_with_and_without_empty_ones(spark):
    df = spark.createDataFrame([("a,,b,",), ("x",)], "line string")
    skip, keep = split_skip_empty("line", ","), split_keep_empty("line", ",")
    got = df.select(F.size(skip), field(skip, 1), field(skip, -1), F.size(keep), field(keep, -1)).collect()
    assert [tuple(r) for r in got] == [(2, "a", "b", 4, ""), (1, "x", "x", 1, "x")]


def test_quotes_and_numbers(spark):
    df = spark.createDataFrame([("\"12\"", " 1.5"), ("+3", "2e1"), (" 4", "NA"), ("12\n", "x")], "a string, b string")
    got = df.select(parse_integer(unquote("a")), parse_decimal("b")).collect()
    assert [tuple(r) for r in got] == [(12, 1.5), (3, 20.0), (None, None), (None, None)]


def test_keys_with_only_negative_values_stay(spark):
    df = spark.createDataFrame([("k", -1), ("k", 3), ("j", -2)], "key string, v bigint")
    got = {r["key"]: (r["total"], r["cnt"]) for r in AG.conditional_totals(df, "key", "v", F.col("v") >= 0).collect()}
    assert got == {"k": (3, 1), "j": (0, 0)}


def test_one_value_per_key_never_picks_a_null(spark):
    df = spark.createDataFrame([("u", 5, 1), ("u", None, 9), ("w", 2, 1)], "k string, v bigint, t int")
    assert dict((r["k"], r["v"]) for r in AG.one_value_per_key(df, "k", "v", order="t").collect()) == {"u": 5, "w": 2}
    assert dict((r["k"], r["v"]) for r in AG.one_value_per_key(df, "k", "v").collect()) == {"u": 5, "w": 2}


def test_partials_merge_to_weighted_mean(spark):
    a = spark.createDataFrame([("p", 1.0), ("p", 2.0), ("p", 3.0)], "k string, v double")
    b = spark.createDataFrame([("p", 10.0)], "k string, v double")
    merged = AG.merge_partials(AG.mean_partials(a, "k", "v").unionByName(AG.mean_partials(b, "k", "v")), "k").first()
    assert (merged["total"], merged["cnt"], merged["mean_value"]) == (16.0, 4, 4.0)


def test_ordering_helpers(spark):
    df = spark.createDataFrame([("2", 5), ("10", 5), ("1", 7)], "k string, v int")
    assert [r["k"] for r in O.sort_by_value(df, "k", "v").collect()] == ["1", "10", "2"]
    assert [r["k"] for r in O.sort_by_key(df, "k").collect()] == ["1", "10", "2"]
    assert [r["k"] for r in O.first_n(df, [F.col("v").desc(), F.col("k")], 2).collect()] == ["1", "10"]


def test_tagged_union_aligns_columns(spark):
    u = spark.createDataFrame([("1", 5)], "user_id string, value bigint")
    p = spark.createDataFrame([("1",)], "user_id string")
    got = tagged_union(users=u, posts=p).orderBy("source").collect()
    assert [(r["source"], r["value"]) for r in got] == [("posts", None), ("users", 5)]


def test_metrics_round_trip(spark):
    df = spark.createDataFrame([("k", 3, 2.5)], "k string, cnt bigint, m double")
    packed = df.select(pack_metrics([("cnt", F.col("cnt")), ("avg", F.col("m"))]).alias("t"), format_values(["cnt", "m"]).alias("plain"))
    assert tuple(packed.first()) == ("{cnt=3, avg=2.5}", "3 2.5")
    assert tuple(packed.select(unpack_metric("t", "avg", "double"), unpack_metric("t", "cnt", "bigint")).first()) == (2.5, 3)


def test_request_time_is_local_to_the_log(spark):
    df = with_request_time(spark.createDataFrame([("[26/Nov/2018:00:03:03",)], "ts_text string"))
    assert df.first()["epoch_s"] == 1543165383


def test_joins_on_few_keys_are_dealt_by_more_than_the_key(spark):
    rows = spark.range(1000).select((F.col("id") % 2).cast("string").alias("k"), "id")
    per_key = spark.createDataFrame([("0", 10), ("1", 11)], "k string, v int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_per_key(rows, per_key, "k", ["id"])
        assert "hashpartitioning(k#" in (plan := joined._jdf.queryExecution().executedPlan().toString())
        assert all("_share" in line for line in plan.splitlines() if "hashpartitioning" in line)
        assert joined.groupBy("k", "v").count().orderBy("k").collect() == [("0", 10, 500), ("1", 11, 500)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_medians_across_partitions(spark):
    r = random.Random(2)
    values = {"one": [5.0], "even": [1.0, 2.0], "same": [3.0] * 50, "many": [r.random() for _ in range(4001)], "ties": [float(r.randint(0, 9)) for _ in range(3000)]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs] + [("one", None), ("none", None)], "k string, v double")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r["k"]: (r["rows"], r["median"]) for r in exact_medians(df, "k", "v").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert got == {k: (len(vs), statistics.median(vs)) for k, vs in values.items()}


def test_as_of_join_equals_a_scan_of_the_history(spark):
    r = random.Random(3)
    history = {(r.choice("ab"), r.randint(0, 20)): r.randint(0, 99) for _ in range(25)}
    rows = [(i, r.choice("abc"), r.randint(-2, 25)) for i in range(200)] + [(900, None, 3)]
    got = as_of_join(
        spark.createDataFrame(rows, "i int, k string, t int"),
        spark.createDataFrame([(k, s, v) for (k, s), v in history.items()], "k string, s int, v int"), "k", "t", "s").collect()
    want = {i: max(((s, v) for (key, s), v in history.items() if key == k and s <= t), default=(None, None)) for i, k, t in rows}
    assert {r["i"]: (r["s"], r["v"]) for r in got} == want and len(got) == len(rows)


def test_numbered_lines_do_not_depend_on_the_splits(spark, tmp_path):
    # Made-up text with every kind of line end.
    r = random.Random(4)
    parts = [r.choice(["a", "bb", "", " ", "\t\x0b", "\u00e9\u2028"]) + r.choice(["\n", "\r", "\r\n"]) for _ in range(3000)] + ["end"]
    text = "".join(parts)
    (tmp_path / "day=2024-01-01").mkdir()
    (tmp_path / "day=2024-01-01" / "a.txt").write_bytes(text.encode())
    (tmp_path / "day=2024-01-02").mkdir()
    (tmp_path / "day=2024-01-02" / "b.txt").write_bytes(b"one\n")
    want = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128m", "997b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = read_numbered_lines(spark, str(tmp_path)).orderBy("day", "line_no").collect()
            assert [r["line"] for r in rows] == [*want, "one"]
            assert [r["line_no"] for r in rows] == [*range(1, len(want) + 1), 1]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_keywords_split_and_shuffle_the_text_once(spark):
    rows = [("d1", "a b a"), ("d1", None), ("d2", "b c"), ("d2", "c"), ("d3", ""), (None, "x")]
    found = document_keywords(spark.createDataFrame(rows, "file_name string, line string"))
    got = {(r["file_name"], r["rank"], r["word"], r["cnt"]) for r in found.collect()}
    assert got == {("d1", 1, "a", 2), ("d1", 2, "b", 1), ("d2", 1, "c", 2), ("d2", 2, "b", 1), (None, 1, "x", 1)}
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
