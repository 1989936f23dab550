"""Laws and error bounds checked against brute-force versions computed in pandas/numpy."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from linewise.plans import access_log as A
from linewise.plans import forum as FO
from linewise.plans import measurements as M
from linewise.plans import text as T
from linewise.sources import access_log as AS
from linewise.sources import forum as S
from linewise.sources import measurements as MS
from linewise.sources.tables import read_table
from tests.compare import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(data_root, request):
    return str(data_root / request.param)


def _rank_ok(values: np.ndarray, v: float, q: float) -> bool:
    n = len(values)
    return (values < v).sum() <= (q + 0.01) * n and (values <= v).sum() >= (q - 0.01) * n


def test_period_mean_merged_equals_period_mean(spark, folder):
    a = M.period_mean_at(spark, folder).toPandas()
    b = M.period_mean_merged_at(spark, folder).select("period", "mean_value").toPandas()
    assert_same_rows(a, b)


def test_station_means_combine_to_period_mean(spark, folder):
    st = M.station_period_mean_at(spark, folder).toPandas()
    st["w"] = st["cnt"] * st["mean_value"]
    comb = st.groupby("period").apply(lambda g: g["w"].sum() / g["cnt"].sum(), include_groups=False).rename("mean_value")
    assert_same_rows(comb.reset_index(), M.period_mean_at(spark, folder).toPandas())


def test_clipped_mean_matches_brute_force(spark, folder):
    vals = MS.measurements_parsed(read_table(spark, folder, "measure_lines")).select("period", "value").toPandas()
    want = []
    for period, g in vals.groupby("period"):
        kept, rounds = g["value"].to_numpy(), 0
        while True:
            m, s = kept.mean(), kept.std()
            keep = np.abs(kept - m) <= 3 * s
            if keep.all():
                break
            kept, rounds = kept[keep], rounds + 1
        want.append((period, len(kept), len(g) - len(kept), rounds, kept.mean()))
    got = M.clipped_period_mean_at(spark, folder).toPandas()
    assert_same_rows(got, pd.DataFrame(want, columns=["period", "kept", "removed", "rounds", "mean_value"]))


def test_approx_period_quantiles_within_rank_error(spark, folder):
    vals = MS.measurements_parsed(read_table(spark, folder, "measure_lines")).select("period", "value").toPandas()
    got = M.approx_period_quantiles_at(spark, folder).toPandas().set_index("period")
    for period, g in vals.groupby("period"):
        v = g["value"].to_numpy()
        row = got.loc[period]
        assert row["cnt"] == len(v)
        for q, c in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert _rank_ok(v, row[c], q)
        assert row["p10"] <= row["p50"] <= row["p90"]


def test_sampled_mean_within_bounds(spark, folder):
    vals = MS.measurements_parsed(read_table(spark, folder, "measure_lines")).select("period", "value").toPandas()
    got = M.sampled_period_mean_at(spark, folder).toPandas().set_index("period")
    again = M.sampled_period_mean_at(spark, folder).toPandas().set_index("period")
    pd.testing.assert_frame_equal(got.sort_index(), again.sort_index())
    for period, g in vals.groupby("period"):
        n = len(g)
        k = got["sample_cnt"].get(period, 0)
        assert abs(k - 0.01 * n) <= 6 * math.sqrt(0.01 * n) + 1
        if k >= 30:
            assert abs(got.loc[period, "mean_value"] - g["value"].mean()) <= 6 * g["value"].std(ddof=0) / math.sqrt(k)


def test_sample_access_lines_size_and_membership(spark, folder):
    n = read_table(spark, folder, "access_lines").count()
    sample = A.sample_access_lines_at(spark, folder)
    k = sample.count()
    assert abs(k - 0.01 * n) <= 6 * math.sqrt(0.01 * n) + 1
    cols = ["host", "file_name", "byte_offset", "received_at", "line"]
    table = read_table(spark, folder, "access_lines").select(*cols)
    assert sample.select(*cols).exceptAll(table).count() == 0


def test_approx_distinct_words_within_error(spark, folder):
    words = T.words(read_table(spark, folder, "text_lines").select("file_name", "line"), ("file_name",)).toPandas()
    exact = words.groupby("file_name")["word"].nunique()
    got = T.approx_distinct_words_by_file_at(spark, folder).toPandas().set_index("file_name")
    err = (got["distinct_words"] - exact.reindex(got.index)).abs() / exact.reindex(got.index)
    assert (err <= 0.15).all() and (err <= 0.05).mean() >= 0.95
    assert (got["distinct_words"] <= got["tokens"]).all()


def test_approx_top_words_within_error(spark, folder):
    exact = T.normalized_word_count_at(spark, folder).toPandas().sort_values(["cnt", "word"], ascending=[False, True])
    n = exact["cnt"].sum()
    c20 = exact["cnt"].iloc[19]
    got = T.approx_top_words_at(spark, folder).toPandas()
    assert len(got) == 20
    truth = exact.set_index("word")["cnt"]
    assert ((got["cnt"] - truth.reindex(got["word"]).to_numpy()).abs() <= 0.001 * n).all()
    must = set(exact[exact["cnt"] > c20 + 0.002 * n]["word"])
    assert must <= set(got["word"])


def test_approx_distinct_clients_within_error(spark, folder):
    recs = AS.timed_records(read_table(spark, folder, "access_lines")).select(
        F.to_date("local_time").alias("day"), "client").toPandas()
    exact = recs.groupby("day")["client"].nunique()
    got = A.approx_distinct_clients_daily_at(spark, folder).toPandas().set_index("day")
    assert ((got["clients"] - exact.reindex(got.index)).abs() <= 0.05 * exact.reindex(got.index)).all()


def test_response_time_quantiles_within_rank_error(spark, folder):
    recs = AS.valid_records(read_table(spark, folder, "access_lines")).select("cache_type", "response_time").toPandas()
    got = A.approx_response_time_quantiles_at(spark, folder).toPandas().set_index("cache_type")
    for ct, g in recs.groupby("cache_type"):
        v = g["response_time"].to_numpy()
        for q, c in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(v, got.loc[ct, c], q)


def test_reputation_quantiles_within_rank_error(spark, folder):
    per_user = FO.user_reputation(read_table(spark, folder, "user_lines")).toPandas()["reputation"].to_numpy()
    got = FO.approx_reputation_quantiles_at(spark, folder).toPandas()
    assert list(got["q"]) == [round(0.1 * i, 1) for i in range(1, 10)]
    for q, v in zip(got["q"], got["reputation"]):
        assert _rank_ok(per_user, v, q)
    assert got["reputation"].is_monotonic_increasing


def test_correlation_matches_numpy(spark, folder):
    stats = FO.reputation_score_stats_at(spark, folder).toPandas()
    users = set(FO.user_reputation(read_table(spark, folder, "user_lines")).toPandas()["user_id"])
    keep = stats[stats["user_id"].isin(users) & (stats["cnt"] > 0)]
    got = FO.reputation_score_correlation_at(spark, folder).first()
    assert got["users"] == len(keep)
    assert math.isclose(got["pearson"], np.corrcoef(keep["reputation"], keep["mean_score"])[0, 1], rel_tol=1e-9)


def test_stats_mean_equals_mean_score_without_negatives(spark, folder):
    posts = S.posts_parsed(read_table(spark, folder, "post_lines")).toPandas()
    no_neg = set(posts.groupby("user_id")["score"].min().loc[lambda s: s >= 0].index)
    a = FO.reputation_score_stats_at(spark, folder).toPandas().set_index("user_id")
    b = FO.reputation_score_at(spark, folder).toPandas().set_index("user_id")
    for k in no_neg:
        assert math.isclose(a.loc[k, "mean_score"], b.loc[k, "mean_score"], rel_tol=1e-12)


def test_hot_key_report_matches_pandas(spark, folder):
    seven = AS.seven_field_records(read_table(spark, folder, "access_lines")).select("client", "path").toPandas()
    got = A.log_hot_key_report_at(spark, folder).toPandas()
    for kind, col in (("client", "client"), ("path", "path")):
        counts = seven.groupby(col).size().reset_index(name="rows").sort_values(["rows", col], ascending=[False, True]).head(5)
        mine = got[got["kind"] == kind].sort_values("rank")
        assert list(mine["value"]) == list(counts[col]) and list(mine["rows"]) == list(counts["rows"])
        assert np.allclose(mine["share"], counts["rows"].to_numpy() / len(seven))


def test_valid_log_sorted_begins_with_log_earliest(spark, folder):
    first = A.valid_log_sorted_at(spark, folder).filter(F.col("position") <= 10).orderBy("position").toPandas()
    earliest = A.log_earliest_at(spark, folder).orderBy("rank").toPandas()
    assert list(first["line"]) == list(earliest["line"]) and list(first["epoch_s"]) == list(earliest["epoch_s"])


def test_quarantine_and_valid_split_cover_the_log(spark, folder):
    lines = read_table(spark, folder, "access_lines")
    assert A.log_quarantine(lines).count() + A.log_valid_typed(lines).count() == lines.count()


def test_mixed_reader_equals_two_readers_on_clean_lines(spark):
    # Made-up clean lines: quoted numeric keys, two-field posts and wider users.
    users = ['"user_ptr_id"\t"reputation"\t"x"', '"11"\t"150"\t"a"', '"12"\t"240"\t"b"', '"11"\t"160"\t"c"']
    posts = ['"owner_id"\t"score"', '"11"\t"300"', '"13"\t"120"', '"12"\t"-400"']
    mk = lambda xs: spark.createDataFrame([(s,) for s in xs], "line string")
    a = FO.reputation_score(mk(users), mk(posts)).toPandas()
    b = FO.reputation_score_mixed(mk(users), mk(posts)).toPandas()
    assert_same_rows(a, b)


def test_plans_stay_in_the_jvm_and_prune_columns(spark, sf001):
    for job in (T.top_words_at, A.log_earliest_at, FO.reputation_score_at, M.period_mean_at):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    top = T.top_words_at(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in top
    scan = M.period_mean_at(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in scan


def test_global_rank_splits_a_hot_run_of_equal_keys(spark):
    from linewise.operators.ordering import global_rank

    # A third of the rows share one key; positions must still be 1..n in key order.
    rows = [(1, "hot")] * 3000 + [(i, f"k{i:05d}") for i in range(6000)]
    df = spark.createDataFrame(rows, "k int, v string").repartition(8)
    ranked = global_rank(df, [F.col("k").asc(), F.col("v").asc()], "pos").toPandas().sort_values("pos")
    assert list(ranked["pos"]) == list(range(1, len(rows) + 1))
    expected = sorted(rows)
    assert list(zip(ranked["k"], ranked["v"])) == expected


@pytest.mark.parametrize("parts", [1, 13])
def test_results_do_not_depend_on_partitioning(spark, sf001, parts):
    text = read_table(spark, sf001, "text_lines").select("file_name", "line")
    users = read_table(spark, sf001, "user_lines").select("file_name", "line_no", "line")
    posts = read_table(spark, sf001, "post_lines").select("file_name", "line_no", "line")
    readings = read_table(spark, sf001, "measure_lines").select("file_name", "line")
    pairs = [
        (T.word_count(text.repartition(parts)), T.word_count(text)),
        (T.top_words_by_file(text.repartition(parts)), T.top_words_by_file(text)),
        (FO.reputation_score(users.repartition(parts), posts.repartition(parts)), FO.reputation_score(users, posts)),
        (M.period_mean(readings.repartition(parts)), M.period_mean(readings)),
    ]
    for a, b in pairs:
        assert_same_rows(a.toPandas(), b.toPandas())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_merged_mean_is_independent_of_batching(spark, sf001, seed):
    readings = read_table(spark, sf001, "measure_lines").select("file_name", "line")
    batches = readings.withColumn("file_name", F.concat(F.lit("batch-"), (F.xxhash64("file_name", F.lit(seed)) % 3).cast("string")))
    merged = M.period_mean_merged(batches).select("period", "mean_value").toPandas()
    assert_same_rows(merged, M.period_mean(readings).toPandas())
    by_line = readings.withColumn("file_name", F.concat(F.lit("line-"), (F.xxhash64("line", F.lit(seed)) % 7).cast("string")))
    assert_same_rows(M.period_mean_merged(by_line).select("period", "mean_value").toPandas(), merged)


def test_client_latency_quantiles_within_rank_error(spark, folder):
    recs = AS.valid_records(read_table(spark, folder, "access_lines")).select("client", "response_time").toPandas()
    got = A.client_latency_quantiles_at(spark, folder).toPandas().set_index("client")
    sizes = recs.groupby("client").size()
    assert set(got.index) == set(sizes[sizes >= 100].index)
    for client, g in recs.groupby("client"):
        if client in got.index:
            v = g["response_time"].to_numpy()
            assert got.loc[client, "requests"] == len(v)
            assert _rank_ok(v, got.loc[client, "p50"], 0.5) and _rank_ok(v, got.loc[client, "p99"], 0.99)


def test_samples_do_not_depend_on_the_splits(spark, sf001):
    def both():
        log = A.sample_access_lines_at(spark, sf001).select("file_name", "byte_offset")
        return sorted(map(tuple, log.collect())), sorted(map(tuple, M.sampled_period_mean_at(spark, sf001).select("period", "sample_cnt").collect()))

    whole = both()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert both() == whole
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_hours_have_no_zone_and_ranks_come_in_order(spark, sf001):
    assert dict(A.hourly_traffic_at(spark, sf001).dtypes)["hour_start"] == "timestamp_ntz"
    ranks = [r["rank"] for r in T.word_frequency_ranked_at(spark, sf001).select("rank").collect()]
    assert ranks == list(range(1, len(ranks) + 1))


def test_a_line_break_is_no_part_of_a_number(spark):
    from linewise.functions.fields import parse_decimal, parse_integer, parse_number

    row = spark.sql("select '12\\n' as n, '12' as m").select(*[f(c) for f in (parse_integer, parse_decimal, parse_number) for c in ("n", "m")]).first()
    assert tuple(row) == (None, 12, None, 12.0, None, 12.0)


def test_flat_vocabulary_fills_the_approximate_list(spark):
    # Made-up words that all occur once.
    lines = spark.range(5000).selectExpr("concat('w', id) as line")
    assert T.approx_top_words(lines).count() == T.TOP_K


def test_a_task_of_the_word_index_keeps_its_share_as_the_text_grows(spark):
    def index(copies):
        rows = [(f"f{c}", n, f"w{n % 97} x{n % 89} w{n % 97}") for c in range(copies) for n in range(1, 1001)]
        lines = spark.createDataFrame(rows, "file_name string, line_no int, line string").coalesce(1)
        return rows, T.corpus_word_index(lines, task_chars=4_000).withColumn("task", F.spark_partition_id()).toPandas()

    rows, found = index(8)
    share = index(1)[1].groupby("task")["cnt"].sum().max()
    assert found.groupby("task")["cnt"].sum().max() <= 2 * share < found["cnt"].sum() / 4
    in_order = found.sort_values(["word", "file_name"])
    assert in_order["task"].is_monotonic_increasing
    want = {}
    for name, n, line in rows:
        for word in line.split():
            want.setdefault((word, name), []).append(n)
    got = {(r.word, r.file_name): (list(r.line_nos), r.cnt) for r in found.itertuples()}
    assert got == {key: (sorted(set(ns)), len(ns)) for key, ns in want.items()}
