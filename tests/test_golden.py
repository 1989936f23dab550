"""Small hand-derived inputs and outputs, odd lines included."""

import math

import pytest
from pyspark.sql import Row

from linewise.plans import access_log as A
from linewise.plans import forum as FO
from linewise.plans import measurements as M
from linewise.plans import text as T
from linewise.sources.measurements import measurement_rejects


def lines_df(spark, lines, file_name="f/0.txt"):
    rows = [Row(file_name=file_name, line_no=i + 1, line=s) for i, s in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def as_pairs(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


CORPUS = ["The cat, the_dog", "the  cat\t<b>cat</b> the", "", "dog. $5 #the"]


def test_word_count_keeps_case_and_punctuation(spark):
    got = as_pairs(T.word_count(lines_df(spark, CORPUS)), "word", "cnt")
    assert got == sorted([("#the", 1), ("$5", 1), ("<b>cat</b>", 1), ("The", 1), ("cat", 1), ("cat,", 1),
                          ("dog.", 1), ("the", 2), ("the_dog", 1)])


def test_top_words_normalizes_and_breaks_ties_by_word(spark):
    got = [(r["rank"], r["word"], r["cnt"]) for r in T.top_words(lines_df(spark, CORPUS)).orderBy("rank").collect()]
    assert got == [(1, "the", 5), (2, "cat", 3), (3, "/b", 1), (4, "5", 1), (5, "b", 1), (6, "dog", 1), (7, "dog.", 1)]


def test_tokens_keep_vertical_tab_and_no_break_space(spark):
    # Made-up lines with a vertical tab, a no-break space and a lone control character.
    got = dict(as_pairs(T.word_count(lines_df(spark, ["a\x0bb c d", "\x01 a\x0bb"])), "word", "cnt"))
    assert got == {"a\x0bb": 2, "c d": 1, "\x01": 1}
    norm = dict(as_pairs(T.normalized_word_count(lines_df(spark, ["\x01 X\x0b", "x"])), "word", "cnt"))
    assert norm == {"": 1, "x": 2}


def test_top_words_tie_at_the_cut_never_extends(spark):
    words = " ".join(f"w{i:02d}" for i in range(25))
    got = T.top_words(lines_df(spark, [words])).collect()
    assert [r["word"] for r in sorted(got, key=lambda r: r["rank"])] == [f"w{i:02d}" for i in range(20)]


def test_empty_corpus(spark):
    assert T.word_count(lines_df(spark, ["", "  "])).count() == 0
    assert T.top_words(lines_df(spark, [""])).count() == 0


READINGS = ["01012000,-4.0,5.0", "02012000, -5.0, 10.0", "03012000,3.0,", "01022000,,-1.5", "01012001,0,0,2e1"]
MALFORMED = ["", "01012000", "date,min,max", "1,2.0"]


def test_period_mean_and_merged_mean(spark):
    df = lines_df(spark, READINGS + MALFORMED)
    want = [("012000", 6.0), ("012001", 20.0), ("022000", -1.5)]
    assert as_pairs(M.period_mean(df), "period", "mean_value") == want
    batches = lines_df(spark, READINGS[:1], "a.csv").unionByName(lines_df(spark, READINGS[1:] + MALFORMED, "b.csv"))
    assert as_pairs(M.period_mean_merged(batches), "period", "mean_value") == want


def test_measurement_rejects_reasons(spark):
    rejects = measurement_rejects(lines_df(spark, MALFORMED + ["NA,x", "01012000,NA"]))
    got = as_pairs(rejects, "line", "reason")
    assert got == sorted([("", "no_fields"), ("01012000", "one_field"), ("date,min,max", "bad_value"),
                          ("1,2.0", "short_date"), ("NA,x", "bad_value"), ("01012000,NA", "bad_value")])


def test_strict_mode_names_the_bad_line(spark):
    with pytest.raises(Exception, match="date,min,max"):
        M.period_mean(lines_df(spark, READINGS + ["date,min,max"]), on_error="fail").collect()


USERS = ['"user_ptr_id"\t"reputation"\t"extra"', '"1"\t"100"\t"0"', '"2"\t"-5"\t"0"', '"3"\t"7"\t"1"',
         '"1"\t"90"\t"0"', "10\t42\t0"]
POSTS = ['"id"\t"score"', '"1"\t"4"', '"1"\t"1"', '"1"\t"-2"', '"2"\t"-3"', '"3"\t""', '"4"\t"6"', '"5"\t"9"\t"8"',
         '"6"\t"-1"', '"david"\t"5"', "10\t42", "10\t100"]


def test_reputation_score(spark):
    got = as_pairs(FO.reputation_score(lines_df(spark, USERS), lines_df(spark, POSTS)), "user_id", "reputation", "mean_score")
    assert got == [("1", 100, 2.5), ("10", 42, 100.0), ("2", -5, 0.0), ("3", 7, 0.0), ("4", 0, 6.0), ("5", 0, 8.0), ("6", 0, 0.0)]


def test_reputation_score_mixed(spark):
    got = as_pairs(FO.reputation_score_mixed(lines_df(spark, USERS), lines_df(spark, POSTS)), "user_id", "reputation", "mean_score")
    assert got == [("1", 100, 2.5), ("10", 0, 100.0), ("2", -5, 0.0), ("3", 7, 0.0), ("4", 0, 6.0), ("5", 9, 0.0), ("6", 0, 0.0)]


def test_reputation_score_stats(spark):
    got = as_pairs(FO.reputation_score_stats(lines_df(spark, USERS), lines_df(spark, POSTS)),
                   "user_id", "reputation", "cnt", "score_sum", "mean_score")
    want = [("1", 100, 3, 3, 1.0), ("10", 42, 1, 100, 100.0), ("2", -5, 1, -3, -3.0), ("3", 7, 0, 0, float("nan")),
            ("4", 0, 1, 6, 6.0), ("5", 0, 1, 8, 8.0), ("6", 0, 1, -1, -1.0)]
    assert [r[:4] for r in got] == [w[:4] for w in want]
    for r, w in zip(got, want):
        assert (math.isnan(r[4]) and math.isnan(w[4])) or r[4] == w[4]


def test_leading_zero_keys_stay_distinct(spark):
    users = lines_df(spark, ['"0123"\t"5"\t"x"', '"123"\t"6"\t"x"', '"7"\t" 12"\t"x"'])
    got = as_pairs(FO.user_reputation(users), "user_id", "reputation")
    assert got == [("0123", 5), ("123", 6)]


LOG = ["0.900 u1 HIT [02/Dec/2018:00:00:05 +0700] /a 100",
       "0.200 u2 MISS [02/Dec/2018:00:00:01 +0700] /b 200",
       "0.100 u3 HIT [02/Dec/2018:00:00:01 +0700] /c 300",
       "0.500 u4 HIT [30/Nov/2018:23:59:59 +0700] /d 400",
       "0.000 u5 HIT [02/Dec/2018:00:00:02 +0700] /e 100",
       "0.300 u6 HIT [02/Dec/2018:00:00:02 +0700] /f 0",
       "0.300 u7 - [02/Dec/2018:00:00:02 +0700] /g 100",
       "0.300 u8 HIT [02/Dec/2018:00:00:02 +0700] /h 100 ",
       "truncated line",
       ""]


def test_log_counts_and_earliest(spark):
    df = lines_df(spark, LOG)
    assert A.log_counts(df).first().asDict() == {"total_records": 10, "valid_records": 4}
    got = [(r["line"], r["epoch_s"]) for r in A.log_earliest(df).orderBy("rank").collect()]
    assert got == [(LOG[3], 1543597199), (LOG[2], 1543683601), (LOG[1], 1543683601), (LOG[0], 1543683605)]


def test_bad_size_fails_strict_counts_and_impossible_date_is_quarantined(spark):
    df = lines_df(spark, LOG + ["0.300 u9 HIT [02/Dec/2018:00:00:02 +0700] /i -"])
    with pytest.raises(Exception, match="/i -"):
        A.log_counts(df, on_error="fail").collect()
    bad_day = lines_df(spark, LOG + ["0.300 u9 HIT [31/Nov/2018:00:00:02 +0700] /j 100"])
    assert A.log_counts(bad_day).first()["valid_records"] == 5
    assert A.log_earliest(bad_day).count() == 4
    reasons = dict(as_pairs(A.log_validity_breakdown(bad_day), "reason", "records"))
    assert reasons == {"ok": 4, "bad_time": 1, "nonpositive": 2, "no_cache": 1, "fields": 3}


def test_sessions_split_only_on_gaps_over_thirty_minutes(spark):
    base = "0.100 c1 HIT [02/Dec/2018:{} +0700] /x 10"
    times = ["00:00:00", "00:30:00", "01:00:01", "01:00:01"]
    got = A.client_sessions(lines_df(spark, [base.format(t) for t in times])).orderBy("session_start").collect()
    assert [(r["requests"], r["bytes"]) for r in got] == [(2, 20), (2, 20)]


def test_user_dumps_upsert_in_date_order_and_reapply_changes_nothing(spark):
    from linewise.sources.forum import users_parsed

    dumps = {
        "dumps/users-2018-11-28.000.tsv": ['"user_ptr_id"\t"reputation"', '"1"\t"10"', '"2"\t"20"', '"2"\t"25"'],
        "dumps/users-2018-12-09.000.tsv": ["user_ptr_id\treputation", "1\t15", "3\t7"],
    }
    frames = {name: users_parsed(lines_df(spark, rows, name)) for name, rows in dumps.items()}
    empty = spark.createDataFrame([], "user_id string, reputation bigint, dump_date date, dumps bigint")
    table = empty
    for name in sorted(frames):
        table = FO.upsert_user_dump(table, frames[name])
    once = as_pairs(table, "user_id", "reputation", "dumps")
    again = as_pairs(FO.upsert_user_dump(table, frames[sorted(frames)[-1]]), "user_id", "reputation", "dumps")
    both = frames[sorted(frames)[0]].unionByName(frames[sorted(frames)[1]])
    direct = as_pairs(FO.user_reputation_latest_from_rows(both), "user_id", "reputation", "dumps")
    assert once == again == direct == [("1", 15, 2), ("2", 25, 1), ("3", 7, 1)]


def test_statistics_text_reads_back_in_any_entry_order(spark):
    text = spark.createDataFrame([
        ("1\t{reputation=100, cnt=3, score=3, res_score=1.0}",),
        ("2\t{res_score=1.0E-4, score=-3, cnt=1, reputation=-5}",),
        ("3\t{cnt=0, reputation=7, score=0, res_score=NaN}",),
        ("4\t{reputation=0, cnt=1}",),
    ], "line string")
    got = {r["user_id"]: r for r in FO.read_stats_text(text).collect()}
    assert (got["1"]["reputation"], got["1"]["cnt"], got["1"]["score_sum"], got["1"]["mean_score"]) == (100, 3, 3, 1.0)
    assert (got["2"]["reputation"], got["2"]["score_sum"], got["2"]["mean_score"]) == (-5, -3, 1.0e-4)
    assert math.isnan(got["3"]["mean_score"]) and got["3"]["cnt"] == 0
    assert got["4"]["score_sum"] is None and got["4"]["mean_score"] is None


def test_approx_top_words_on_a_flat_vocabulary_still_returns_k_rows(spark):
    # 2001 distinct words once each empty every counter of the frequent-items sketch.
    lines = [" ".join(f"w{i:04d}" for i in range(j, j + 87)) for j in range(0, 2001, 87)]
    df = lines_df(spark, lines)
    got = T.approx_top_words(df).orderBy("rank").collect()
    want = T.top_words(df).orderBy("rank").collect()
    assert [(r["word"], r["cnt"]) for r in got] == [(r["word"], r["cnt"]) for r in want]
    assert len(got) == 20
