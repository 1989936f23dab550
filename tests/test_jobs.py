"""Command-line jobs: text files in, part files out, read back and compared."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

from linewise import jobs
from linewise.operators.incremental import current_summary
from linewise.plans import access_log as A
from linewise.plans import forum as FO
from linewise.plans import measurements as M
from tests.compare import assert_same_rows, spark_frame
from tests.test_golden import CORPUS, LOG, POSTS, READINGS, USERS


def write_text(path: Path, lines) -> str:
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def read_parts(folder: Path) -> list[str]:
    out = []
    for part in sorted(folder.glob("part-*")):
        out.extend(part.read_text(encoding="utf-8").splitlines())
    return out


def test_word_count_writes_tab_separated_parts_and_refuses_existing_output(spark, tmp_path):
    src = write_text(tmp_path / "a.txt", CORPUS)
    out = tmp_path / "wc"
    jobs.word_count_job(spark, [src], str(out))
    assert (out / "_SUCCESS").exists()
    got = dict(line.split("\t") for line in read_parts(out))
    assert got["the"] == "2" and got["<b>cat</b>"] == "1" and got["The"] == "1"
    with pytest.raises(Exception, match="already exists"):
        jobs.word_count_job(spark, [src], str(out))


def test_top_words_single_file_in_rank_order(spark, tmp_path):
    src = write_text(tmp_path / "a.txt", CORPUS)
    out = tmp_path / "top"
    jobs.top_words_job(spark, [src], str(out))
    parts = list(out.glob("part-*"))
    assert len(parts) == 1
    assert read_parts(out)[:3] == ["the\t5", "cat\t3", "/b\t1"]


def test_period_mean_merged_writes_summaries_and_avg_map(spark, tmp_path):
    a = write_text(tmp_path / "a.csv", READINGS[:1])
    b = write_text(tmp_path / "b.csv", READINGS[1:] + ["date,min,max"])
    out, summaries, quarantine = tmp_path / "mean", tmp_path / "summaries", tmp_path / "rejects"
    jobs.period_mean_merged_job(spark, [a, b], str(out), str(summaries), quarantine=str(quarantine))
    assert sorted(read_parts(out)) == ["012000\t{avg=6.0}", "012001\t{avg=20.0}", "022000\t{avg=-1.5}"]
    assert spark.read.parquet(str(summaries)).count() == 4
    assert [r["reason"] for r in spark.read.parquet(str(quarantine)).collect()] == ["bad_value"]


def test_reputation_jobs_sorted_by_key_bytes(spark, tmp_path):
    users = write_text(tmp_path / "users.tsv", USERS)
    posts = write_text(tmp_path / "posts.tsv", POSTS)
    jobs.reputation_score_job(spark, users, posts, str(tmp_path / "rs"))
    got = read_parts(tmp_path / "rs")
    assert got[0] == "1\t{reputation=100, score=2.5}" and got[1].startswith("10\t")
    jobs.reputation_score_stats_job(spark, users, posts, str(tmp_path / "st"))
    assert "3\t{reputation=7, cnt=0, score=0, res_score=NaN}" in read_parts(tmp_path / "st")
    jobs.reputation_score_mixed_job(spark, [users, posts], str(tmp_path / "mx"))
    assert "5\t9 0.0" in read_parts(tmp_path / "mx")


def test_log_jobs_print_and_write_in_order(spark, tmp_path, capsys):
    log = write_text(tmp_path / "access.log", LOG)
    row = jobs.log_counts_job(spark, log)
    assert (row["total_records"], row["valid_records"]) == (10, 4)
    rows = jobs.log_earliest_job(spark, log)
    assert rows[0]["line"] == LOG[3]
    jobs.valid_log_sorted_job(spark, log, str(tmp_path / "sorted"))
    assert read_parts(tmp_path / "sorted") == [LOG[3], LOG[2], LOG[1], LOG[0]]
    assert "valid records: 4" in capsys.readouterr().out


def test_command_line_runs_a_job(tmp_path):
    src = write_text(tmp_path / "a.txt", CORPUS)
    env = dict(os.environ, PYTHONPATH=str(Path(__file__).resolve().parents[1]))
    cmd = [sys.executable, "-m", "linewise.jobs", "word_count", src, str(tmp_path / "out")]
    done = subprocess.run(cmd, env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "the\t2" in read_parts(tmp_path / "out")


def test_quarantines_are_written_beside_the_results(spark, tmp_path):
    users = write_text(tmp_path / "users.tsv", USERS + ['"8"\t"x1"\t"0"'])
    posts = write_text(tmp_path / "posts.tsv", POSTS)
    jobs.reputation_score_job(spark, users, posts, str(tmp_path / "rs"), quarantine=str(tmp_path / "rejects"))
    reasons = sorted(r["reason"] for r in spark.read.parquet(str(tmp_path / "rejects")).collect())
    assert reasons.count("bad_integer") == 1 and "header" in reasons and "short" in reasons
    log = write_text(tmp_path / "access.log", LOG + ["0.300 u9 HIT [02/Dec/2018:00:00:02 +0700] /i -"])
    jobs.log_counts_job(spark, log, quarantine=str(tmp_path / "log-rejects"))
    bad = spark.read.parquet(str(tmp_path / "log-rejects")).collect()
    assert [r["line"] for r in bad] == ["0.300 u9 HIT [02/Dec/2018:00:00:02 +0700] /i -"]
    with pytest.raises(Exception, match="/i -"):
        jobs.log_counts_job(spark, log, strict=True)


def test_tables_are_written_with_the_places_of_their_lines(spark, data_root, tmp_path):
    def table(name):
        return str(data_root / "odd" / f"{name}.parquet")

    wanted = {
        "users_parsed": ("user_lines", FO.users_parsed_at),
        "posts_parsed": ("post_lines", FO.posts_parsed_at),
        "measurements_parsed": ("measure_lines", M.measurements_parsed_at),
        "post_score_summaries": ("post_lines", FO.post_score_summaries_at),
        "user_reputation_history": ("user_lines", FO.user_reputation_history_at),
    }
    for job, (name, plain) in wanted.items():
        jobs.table_job(spark, job, [table(name)], str(tmp_path / job))
        assert_same_rows(spark_frame(spark.read.parquet(str(tmp_path / job))), spark_frame(plain(spark, str(data_root / "odd"))))
    jobs.log_dedup_job(spark, [table("access_lines")], str(tmp_path / "dedup"))
    assert_same_rows(spark_frame(spark.read.parquet(str(tmp_path / "dedup"))), spark_frame(A.log_dedup_at(spark, str(data_root / "odd"))))
    with pytest.raises(ValueError, match="byte offsets"):
        jobs.log_dedup_job(spark, ["access.log"], str(tmp_path / "other"))


def test_access_log_tables_keep_host_and_offset(spark, data_root, tmp_path):
    log = str(data_root / "odd" / "access_lines.parquet")
    for _ in range(2):  # a rerun replaces the table
        jobs.access_log_parsed_job(spark, log, str(tmp_path / "typed"))
        assert current_summary(spark, str(tmp_path / "typed")).count() == spark.read.parquet(log).count()
    jobs.log_quarantine_job(spark, log, str(tmp_path / "valid"), str(tmp_path / "rejects"))
    valid, rejects = (spark.read.parquet(str(tmp_path / name)) for name in ("valid", "rejects"))
    assert valid.count() + rejects.count() == spark.read.parquet(log).count()
    assert rejects.where("host is null or byte_offset is null or received_at is null").isEmpty()


def test_user_dumps_merge_into_a_stored_table(spark, data_root, tmp_path):
    dumps, store = str(data_root / "odd" / "user_lines.parquet"), str(tmp_path / "users")
    want = spark_frame(FO.user_reputation_latest_at(spark, str(data_root / "odd")))
    for _ in range(2):
        jobs.merge_user_dumps_job(spark, [dumps], store)
        assert_same_rows(spark_frame(current_summary(spark, store)), want)


def test_mixed_join_writes_named_values_and_its_quarantine(spark, tmp_path):
    users, posts = write_text(tmp_path / "users.tsv", USERS), write_text(tmp_path / "posts.tsv", POSTS)
    jobs.reputation_score_mixed_job(spark, [users, posts], str(tmp_path / "mx"), quarantine=str(tmp_path / "rejects"), named=True)
    assert "5\t{reputation=9, score=0.0}" in read_parts(tmp_path / "mx")
    rejects = spark.read.parquet(str(tmp_path / "rejects")).collect()
    assert "header" in {r["reason"] for r in rejects} and all(r["file_name"] for r in rejects)


def test_small_logs_keep_their_file_name(spark, tmp_path):
    log = write_text(tmp_path / "access.log", LOG + ["0.300 u9 HIT [02/Dec/2018:00:00:02 +0700] /i -"])
    jobs.log_counts_job(spark, log, quarantine=str(tmp_path / "rejects"))
    assert [r["file_name"].endswith("access.log") for r in spark.read.parquet(str(tmp_path / "rejects")).collect()] == [True]


def test_text_quarantines_name_the_line(spark, tmp_path):
    readings = write_text(tmp_path / "a.csv", ["date,min,max", *READINGS, "", "01012000,NA"])
    jobs.period_mean_job(spark, [readings], str(tmp_path / "mean"), quarantine=str(tmp_path / "rejects"))
    assert [r["line_no"] for r in spark.read.parquet(str(tmp_path / "rejects")).orderBy("line_no").collect()][::2] == [1, len(READINGS) + 3]
    with pytest.raises(Exception, match=r"a\.csv:1 \(bad_value\)"):
        jobs.period_mean_job(spark, [readings], str(tmp_path / "strict"), strict=True)
    users = write_text(tmp_path / "users.tsv", USERS)
    jobs.table_job(spark, "user_reputation_history", [users], str(tmp_path / "history"), str(tmp_path / "skipped"))
    assert spark.read.parquet(str(tmp_path / "skipped")).where("line_no is null").isEmpty()


def test_mixed_rejects_name_table_and_line(spark, data_root, tmp_path):
    tables = [str(data_root / "odd" / f"{name}.parquet") for name in ("user_lines", "post_lines")]
    jobs.mixed_line_rejects_job(spark, *tables, str(tmp_path / "out"))
    assert_same_rows(spark_frame(spark.read.parquet(str(tmp_path / "out"))), spark_frame(FO.mixed_line_rejects_at(spark, str(data_root / "odd"))))


def test_files_of_one_dump_merge_in_any_order(spark, tmp_path):
    old = tmp_path / "users-2020-01-01.000.tsv"
    parts = [write_text(old, ["1\t5\t0", "2\t7\t0"]), write_text(tmp_path / "users-2020-01-01.001.tsv", ["1\t900\t0"])]
    for order in (parts, parts[::-1]):
        store = str(tmp_path / f"store-{order[0][-5]}")
        for part in [*order, *order]:
            jobs.merge_user_dumps_job(spark, [part], store)
        assert {r["user_id"]: (r["reputation"], r["dumps"]) for r in current_summary(spark, store).collect()} == {"1": (900, 1), "2": (7, 1)}
