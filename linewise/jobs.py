"""Command-line jobs: raw text in, text or Parquet out.

    spark-submit -m linewise.jobs word_count IN [IN ...] OUT
    python -m linewise.jobs top_words IN OUT

Inputs are text files or folders (any Hadoop filesystem URI), one record per
line, blank lines included, or Parquet line tables, whose names end in
``.parquet`` and which keep line numbers, offsets and hosts. Outputs refuse to
overwrite an existing folder, and Spark's output committer publishes a folder
only when the whole job succeeds. Add ``--strict`` to fail on the first malformed record instead
of quarantining it.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators.incremental import new_version_folder, publish
from linewise.operators.ordering import sort_by_time
from linewise.plans import access_log as A
from linewise.plans import forum as FO
from linewise.plans import measurements as M
from linewise.plans import text as T
from linewise.plans.log_store import load_received_days
from linewise.sources import access_log as AS
from linewise.sources import forum as S
from linewise.sources import measurements as MS
from linewise.sources.sinks import write_kv, write_kv_map, write_table
from linewise.sources.tables import read_lines, read_numbered_lines

# Partitions the access log is spread over at least, so no single task reads it all.
LOG_MIN_PARTITIONS = 3


# Where a line comes from; Parquet line tables have some of these columns, plain text only the file and the line number.
PLACE = {"host": "string", "file_name": "string", "line_id": "bigint", "line_no": "bigint", "byte_offset": "bigint", "received_at": "timestamp"}


def _is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _lines(spark: SparkSession, paths: Sequence[str], min_partitions: int | None = None, numbered: bool = False) -> DataFrame:
    """Raw lines with the place they came from, NULL where that is unknown.

    Lines of text files are only ``numbered`` where the job names them, since their number takes one more pass.
    """
    tables, texts = [p for p in paths if _is_table(p)], [p for p in paths if not _is_table(p)]
    frames = [spark.read.parquet(p) for p in tables]
    if texts:
        frames.append(read_numbered_lines(spark, texts) if numbered else read_lines(spark, texts, min_partitions))
    placed = [
        df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(kind).alias(c) for c, kind in PLACE.items()], "line")
        for df in frames
    ]
    return reduce(DataFrame.unionByName, placed)


def word_count_job(spark, inputs, out):
    write_kv(T.word_count(_lines(spark, inputs)), out, "word", ["cnt"])


def top_words_job(spark, inputs, out):
    write_kv(T.top_words(_lines(spark, inputs)), out, "word", ["cnt"], single_file=True, order=["rank"])


def word_frequency_ranked_job(spark, inputs, out):
    counts = T.word_count(_lines(spark, inputs)).withColumn("rarity", -F.col("cnt"))
    write_kv(counts, out, "word", ["cnt"], order=["rarity", "word"])


def _quarantine(spark, rejects, inputs, quarantine):
    """Write what ``rejects`` finds in the inputs, with line numbers, to the folder ``quarantine`` if one is given."""
    if quarantine:
        write_table(rejects(_lines(spark, inputs, numbered=True)), quarantine)


def period_mean_job(spark, inputs, out, strict=False, quarantine=None):
    _quarantine(spark, MS.measurement_rejects, inputs, quarantine)
    lines = _lines(spark, inputs, numbered=strict)
    write_kv(M.period_mean(lines, "fail" if strict else "drop"), out, "period", ["mean_value"])


def period_mean_merged_job(spark, inputs, out, summaries, plain=False, quarantine=None):
    _quarantine(spark, MS.measurement_rejects, inputs, quarantine)
    write_table(M.period_summaries(_lines(spark, inputs)), summaries)
    merged = M.merge_period_summaries(spark.read.parquet(summaries))
    if plain:
        write_kv(merged, out, "period", ["mean_value"])
    else:
        write_kv_map(merged, out, "period", [("avg", "mean_value")])


def _forum_quarantine(spark, users, posts, quarantine):
    if quarantine:
        write_table(S.forum_line_rejects(*[_lines(spark, [path], numbered=True) for path in (users, posts)]), quarantine)


def reputation_score_job(spark, users, posts, out, strict=False, quarantine=None):
    _forum_quarantine(spark, users, posts, quarantine)
    joined = FO.reputation_score(_lines(spark, [users]), _lines(spark, [posts]), "fail" if strict else "drop")
    FO.write_score_file(joined, out)


def reputation_score_mixed_job(spark, inputs, out, strict=False, quarantine=None, named=False):
    _quarantine(spark, lambda lines: S.mixed_line_rejects(mixed=lines).drop("source_table"), inputs, quarantine)
    joined = FO.reputation_score_from_mixed(_lines(spark, inputs), "fail" if strict else "drop")
    if named:
        FO.write_score_file(joined, out)
    else:
        write_kv(joined, out, "user_id", ["reputation", "mean_score"], single_file=True, order=["user_id"])


def reputation_score_stats_job(spark, users, posts, out, strict=False, quarantine=None):
    _forum_quarantine(spark, users, posts, quarantine)
    stats = FO.reputation_score_stats(_lines(spark, [users]), _lines(spark, [posts]), on_error="fail" if strict else "drop")
    write_kv_map(stats, out, "user_id", list(FO.STATS_FIELDS), single_file=True, order=["user_id"])


def log_counts_job(spark, log, strict=False, quarantine=None):
    lines = _lines(spark, [log], LOG_MIN_PARTITIONS)
    if quarantine:
        malformed = AS.parse_access_lines(lines).filter(F.col("reason") == "malformed")
        write_table(malformed.select(*PLACE, "line", "reason"), quarantine)
    row = A.log_counts(lines, "fail" if strict else "drop").first()
    print(f"total records: {row['total_records']}")
    print(f"valid records: {row['valid_records']}")
    return row


def log_earliest_job(spark, log, quarantine=None):
    lines = _lines(spark, [log], LOG_MIN_PARTITIONS)
    if quarantine:
        bad_time = AS.parse_access_lines(lines).filter(F.col("reason") == "bad_time")
        write_table(bad_time.select(*PLACE, "line", "reason"), quarantine)
    rows = A.log_earliest(lines).orderBy("rank").collect()
    for r in rows:
        print(r["line"])
    return rows


def valid_log_sorted_job(spark, log, out):
    timed = AS.timed_records(_lines(spark, [log], LOG_MIN_PARTITIONS)).select("epoch_s", "line")
    sort_by_time(timed).select("line").write.mode("errorifexists").text(out)


def mixed_line_rejects_job(spark, users, posts, out):
    """Every user or post line that the mixed reader leaves out, with the table it is from."""
    write_table(S.mixed_line_rejects(user_lines=_lines(spark, [users], numbered=True), post_lines=_lines(spark, [posts], numbered=True)), out)


def access_log_parsed_job(spark, log, store):
    """Write the typed table as the new current version of ``store``; ``incremental.current_summary`` reads it.

    A rerun replaces what readers see. Earlier versions stay in the store.
    """
    folder = new_version_folder(store)
    typed = AS.access_log_parsed(_lines(spark, [log], LOG_MIN_PARTITIONS), with_day=True)
    write_table(typed, f"{folder}/summary", partition_by=["day"])
    publish(spark, store, folder)


def access_log_daily_load_job(spark, log, store):
    """Load a Parquet line table of the log into ``store``, one run per receipt day."""
    if not _is_table(log):
        raise ValueError("access_log_daily_load needs a Parquet line table: plain text has no offsets and receipt times")
    load_received_days(spark, _lines(spark, [log]), store)


def log_quarantine_job(spark, log, valid_out, quarantine_out):
    lines = _lines(spark, [log], LOG_MIN_PARTITIONS)
    write_table(A.log_valid_typed(lines), valid_out, partition_by=["day"])
    write_table(A.log_quarantine(lines), quarantine_out)


def log_dedup_job(spark, inputs, out):
    if not all(map(_is_table, inputs)):
        raise ValueError("log_dedup needs Parquet line tables: plain text has no byte offsets to tell copies by")
    write_table(A.log_dedup(_lines(spark, inputs)), out)


def merge_user_dumps_job(spark, inputs, store):
    """Merge dumps into the user table stored in ``store``, which may exist."""
    FO.merge_user_dumps(spark, _lines(spark, inputs, numbered=True), store)


def line_files_load_job(spark, inputs, out):
    """Write the lines of text files as a table that names each line's file and number."""
    write_table(read_numbered_lines(spark, inputs), out)


# Jobs that write a typed or partial table of the lines they read.
TABLES = {
    "users_parsed": S.users_parsed,
    "posts_parsed": S.posts_parsed,
    "measurements_parsed": MS.measurements_parsed,
    "post_score_summaries": FO.post_score_summaries,
    "user_reputation_history": FO.user_reputation_history,
    "station_daily_series": M.station_daily_series,
}

# What the quarantine of these jobs holds.
TABLE_REJECTS = {
    "users_parsed": S.user_line_rejects,
    "posts_parsed": S.post_line_rejects,
    "measurements_parsed": MS.measurement_rejects,
    "post_score_summaries": S.post_line_rejects,
    "user_reputation_history": S.user_line_rejects,
    "station_daily_series": MS.measurement_rejects,
}


def table_job(spark, name, inputs, out, quarantine=None):
    _quarantine(spark, TABLE_REJECTS[name], inputs, quarantine)
    write_table(TABLES[name](_lines(spark, inputs, numbered=True)), out)


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linewise.jobs", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("word_count", "top_words", "word_frequency_ranked", "log_dedup", "merge_user_dumps", "line_files_load", *TABLES):
        p = sub.add_parser(name)
        p.add_argument("paths", nargs="+", help="input paths, then the output folder")
        if name in TABLES:
            p.add_argument("--quarantine")
    p = sub.add_parser("period_mean")
    p.add_argument("paths", nargs="+")
    p.add_argument("--strict", action="store_true")
    p.add_argument("--quarantine")
    p = sub.add_parser("period_mean_merged")
    p.add_argument("paths", nargs="+")
    p.add_argument("--summaries", required=True)
    p.add_argument("--plain", action="store_true", help="write the mean as a plain number, not {avg=...}")
    p.add_argument("--quarantine")
    for name in ("reputation_score", "reputation_score_stats"):
        p = sub.add_parser(name)
        p.add_argument("users")
        p.add_argument("posts")
        p.add_argument("out")
        p.add_argument("--strict", action="store_true")
        p.add_argument("--quarantine")
    p = sub.add_parser("reputation_score_mixed")
    p.add_argument("paths", nargs="+")
    p.add_argument("--strict", action="store_true")
    p.add_argument("--quarantine")
    p.add_argument("--named", action="store_true", help="write {reputation=..., score=...} instead of plain numbers")
    p = sub.add_parser("log_counts")
    p.add_argument("log")
    p.add_argument("--strict", action="store_true")
    p.add_argument("--quarantine")
    p = sub.add_parser("log_earliest")
    p.add_argument("log")
    p.add_argument("--quarantine")
    p = sub.add_parser("mixed_line_rejects")
    p.add_argument("users")
    p.add_argument("posts")
    p.add_argument("out")
    for name in ("valid_log_sorted", "access_log_parsed", "access_log_daily_load"):
        p = sub.add_parser(name)
        p.add_argument("log")
        p.add_argument("out")
    p = sub.add_parser("log_quarantine")
    p.add_argument("log")
    p.add_argument("valid_out")
    p.add_argument("quarantine_out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"linewise-{args.job}").getOrCreate()
    job = args.job
    path_jobs = {"word_count": word_count_job, "top_words": top_words_job, "word_frequency_ranked": word_frequency_ranked_job,
                 "log_dedup": log_dedup_job, "merge_user_dumps": merge_user_dumps_job, "line_files_load": line_files_load_job}
    if job in path_jobs:
        path_jobs[job](spark, args.paths[:-1], args.paths[-1])
    elif job in TABLES:
        table_job(spark, job, args.paths[:-1], args.paths[-1], args.quarantine)
    elif job == "period_mean":
        period_mean_job(spark, args.paths[:-1], args.paths[-1], args.strict, args.quarantine)
    elif job == "period_mean_merged":
        period_mean_merged_job(spark, args.paths[:-1], args.paths[-1], args.summaries, args.plain, args.quarantine)
    elif job == "reputation_score":
        reputation_score_job(spark, args.users, args.posts, args.out, args.strict, args.quarantine)
    elif job == "reputation_score_stats":
        reputation_score_stats_job(spark, args.users, args.posts, args.out, args.strict, args.quarantine)
    elif job == "reputation_score_mixed":
        reputation_score_mixed_job(spark, args.paths[:-1], args.paths[-1], args.strict, args.quarantine, args.named)
    elif job == "log_counts":
        log_counts_job(spark, args.log, args.strict, args.quarantine)
    elif job == "log_earliest":
        log_earliest_job(spark, args.log, args.quarantine)
    elif job == "valid_log_sorted":
        valid_log_sorted_job(spark, args.log, args.out)
    elif job == "access_log_parsed":
        access_log_parsed_job(spark, args.log, args.out)
    elif job == "access_log_daily_load":
        access_log_daily_load_job(spark, args.log, args.out)
    elif job == "mixed_line_rejects":
        mixed_line_rejects_job(spark, args.users, args.posts, args.out)
    elif job == "log_quarantine":
        log_quarantine_job(spark, args.log, args.valid_out, args.quarantine_out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
