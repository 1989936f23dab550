"""Streaming jobs over landing folders of raw lines.

Every ``run_*`` function starts one query on ``source_dir`` with its state in
``work_dir/checkpoint`` and its result in ``work_dir/out``, processes what has
landed (``availableNow``), and returns the current result table. Running it
again with the same ``work_dir`` resumes from the checkpoint: files already
processed are not read again, and a micro-batch interrupted midway is
re-run and overwrites its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from linewise.functions.logtime import LOG_UTC_OFFSET_SECONDS
from linewise.functions.tokens import normalized_tokens, tokens
from linewise.operators.joins import tagged_union
from linewise.operators.ordering import top_k
from linewise.plans.access_log import SESSION_GAP_SECONDS, join_client_spans, request_spans, session_times
from linewise.plans.forum import user_reputation
from linewise.sources import access_log as A
from linewise.sources import forum as S
from linewise.sources import measurements as M
from linewise.streaming import sinks

TOP_K = 20
EARLIEST_N = 10

# What the quarantine tells of a log line beside the reason.
LOG_PLACE = ("host", "file_name", "byte_offset", "received_at", "line")

# Lateness accepted by the hourly traffic stream: far more than any line's delay.
HOURLY_LATENESS = "96 hours"

# Lateness of the watermarked hourly stream; later lines are dropped and counted.
STRICT_LATENESS_SECONDS = 3600


def line_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream of rows from Parquet files landing in ``source_dir``, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(stream: DataFrame, work_dir: str, mode: str, on_batch: Callable[[DataFrame, int], None],
         rejects: DataFrame | None = None) -> None:
    """Process what has landed. With ``rejects``, a second query beside the main one writes those lines to the quarantine."""
    query = stream.writeStream.outputMode(mode).option("checkpointLocation", f"{work_dir}/checkpoint").foreachBatch(on_batch)
    _finish(query, *([_table_writer(rejects, work_dir, "quarantine")] if rejects is not None else []))


def _table_writer(stream: DataFrame, work_dir: str, name: str, **options: str) -> DataStreamWriter:
    """A writer that appends ``stream`` to the table ``work_dir/name``, each row exactly once."""
    checkpoint = "checkpoint" if name == "out" else f"checkpoint-{name}"
    return stream.writeStream.format("parquet").options(
        checkpointLocation=f"{work_dir}/{checkpoint}", path=_out(work_dir, name), **options)


def _finish(*writers: DataStreamWriter) -> None:
    """Start all queries together and wait until each has processed what has landed; one that fails stops the others."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _out(work_dir: str, name: str = "out") -> str:
    return f"{work_dir.rstrip('/')}/{name}"


# ------------------------------------------------------------------ text


def run_word_count(spark: SparkSession, source_dir: str, schema: StructType, work_dir: str,
                   files_per_batch: int | None = None, compact_every: int = sinks.COMPACT_EVERY) -> DataFrame:
    """Running (word, cnt); each micro-batch upserts the counts it changed."""
    lines = line_stream(spark, source_dir, schema, files_per_batch)
    counts = lines.select(F.explode(tokens("line")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    out = _out(work_dir)
    _run(counts, work_dir, "update", sinks.changelog_writer(spark, out, ["word"], compact_every))
    return sinks.read_changelog(spark, out, ["word"])


def run_top_words(spark: SparkSession, source_dir: str, schema: StructType, work_dir: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Top-20 normalized words after each micro-batch, from per-word counts kept in state.

    Counts only grow, so the new list holds words of the previous one and words
    that the batch changed: only those leave the state.
    """
    lines = line_stream(spark, source_dir, schema, files_per_batch)
    counts = lines.select(F.explode(normalized_tokens("line")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt"))
    out = _out(work_dir)

    def publish(df: DataFrame, bid: int) -> None:
        before = sinks.latest_snapshot_before(spark, out, bid, "rank int, word string, cnt bigint").select("word", "cnt")
        counts = df.select("word", "cnt").unionByName(before).groupBy("word").agg(F.max("cnt").alias("cnt"))
        best = top_k(counts, [F.col("cnt").desc(), F.col("word").asc()], TOP_K)
        sinks.write_batch(best.select(F.col("rank").cast("int"), "word", "cnt"), bid, out)

    _run(counts, work_dir, "update", publish)
    return sinks.read_snapshot(spark, out)


# ------------------------------------------------------------- access log


def run_log_counts(spark: SparkSession, source_dir: str, schema: StructType, work_dir: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Running (total_records, valid_records); malformed records go to a quarantine folder."""
    lines = line_stream(spark, source_dir, schema, files_per_batch)
    parsed = A.parse_access_lines(lines)
    counts = parsed.groupBy().agg(
        F.count(F.lit(1)).alias("total_records"), F.count_if(F.col("valid")).alias("valid_records"))
    out = _out(work_dir)
    malformed = parsed.filter(F.col("reason") == "malformed").select(*LOG_PLACE, "reason")
    _run(counts, work_dir, "complete", lambda df, bid: sinks.write_batch(df, bid, out), malformed)
    return sinks.read_snapshot(spark, out)


def run_log_earliest(spark: SparkSession, source_dir: str, schema: StructType, work_dir: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """The ten earliest timed valid records so far; each batch merges its rows into the last ten.

    Valid records with an impossible time go to a quarantine folder.
    """
    parsed = A.parse_access_lines(line_stream(spark, source_dir, schema, files_per_batch))
    recs = parsed.filter(F.col("reason") == "ok").select("line", "epoch_s")
    out = _out(work_dir)
    order = [F.col("epoch_s").asc(), F.col("line").asc()]

    def merge(df: DataFrame, bid: int) -> None:
        previous = sinks.latest_snapshot_before(spark, out, bid, "rank int, line string, epoch_s bigint")
        pool = df.unionByName(previous.select("line", "epoch_s"))
        best = top_k(pool, order, EARLIEST_N).select(F.col("rank").cast("int"), "line", "epoch_s")
        sinks.write_batch(best, bid, out)

    _run(recs, work_dir, "append", merge, parsed.filter(F.col("reason") == "bad_time").select(*LOG_PLACE, "reason"))
    return sinks.read_snapshot(spark, out)


def run_client_sessions(spark: SparkSession, source_dir: str, schema: StructType, work_dir: str,
                        files_per_batch: int | None = None, compact_every: int = sinks.COMPACT_EVERY) -> DataFrame:
    """Client sessions kept current: a late line may extend a session, open one, or join two.

    Each batch joins its requests with the stored sessions of its own clients and
    times, and writes only these again, so a long history costs a batch nothing. A
    session that another took in is stored with no requests. No line is too late.
    Lines that are no valid record with a real time go to a quarantine folder.
    """
    parsed = A.parse_access_lines(line_stream(spark, source_dir, schema, files_per_batch))
    recs = parsed.filter(F.col("reason") == "ok").select("client", "epoch_s", "size")
    out, key = _out(work_dir), ["client", "s0"]
    write = sinks.changelog_writer(spark, out, key, compact_every)

    def merge(df: DataFrame, bid: int) -> None:
        fresh = join_client_spans(request_spans(df)).persist()
        try:
            first, last = fresh.agg(F.min("s0"), F.max("s1")).first()
            if bid == 0 or first is None:
                write(fresh, bid)
                return
            # A session's end never moves back, so its latest row is among those found.
            near = (F.col("s1") >= first - SESSION_GAP_SECONDS) & (F.col("s0") <= last + SESSION_GAP_SECONDS)
            # Kept like the fresh ones: they are joined with those, and emptied.
            stored = sinks.read_changelog(spark, out, key, upto=bid - 1, where=near).filter("requests > 0").join(
                fresh.select("client").distinct(), "client", "left_semi").persist()
            try:
                joined = join_client_spans(fresh.unionByName(stored))
                emptied = stored.withColumns({"requests": F.lit(0).cast("long"), "bytes": F.lit(0).cast("long")})
                write(joined.unionByName(emptied).groupBy(*key).agg(*[F.max(c).alias(c) for c in ("s1", "requests", "bytes")]), bid)
            finally:
                stored.unpersist()
        finally:
            fresh.unpersist()

    _run(recs, work_dir, "append", merge, parsed.filter(F.col("reason") != "ok").select(*LOG_PLACE, "reason"))
    return session_times(sinks.read_changelog(spark, out, key).filter("requests > 0"))


def _local_hour(window_start: str) -> F.Column:
    epoch0 = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.timestamp_add("SECOND", F.unix_seconds(F.col(window_start)) + LOG_UTC_OFFSET_SECONDS, epoch0)


def run_hourly_traffic(spark: SparkSession, source_dir: str, schema: StructType, work_dir: str,
                       files_per_batch: int | None = None, compact_every: int = sinks.COMPACT_EVERY) -> DataFrame:
    """Hourly figures by request time with a 96-hour watermark; late lines update their hour."""
    lines = line_stream(spark, source_dir, schema, files_per_batch)
    recs = A.timed_records(lines).select("request_time", "size", "response_time")
    hourly = (
        recs.withWatermark("request_time", HOURLY_LATENESS)
        .groupBy(F.window("request_time", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("size").cast("long").alias("bytes"),
            F.sum("response_time").alias("rt_sum"),
            F.max("response_time").alias("max_response_time"),
        )
        .select(F.col("w.start").alias("window_start"), "requests", "bytes", "rt_sum", "max_response_time")
    )
    out = _out(work_dir)
    _run(hourly, work_dir, "update", sinks.changelog_writer(spark, out, ["window_start"], compact_every))
    current = sinks.read_changelog(spark, out, ["window_start"])
    return current.select(
        _local_hour("window_start").alias("hour_start"), "requests", "bytes",
        (F.col("rt_sum") / F.col("requests")).alias("mean_response_time"), "max_response_time")


def run_hourly_traffic_watermarked(spark: SparkSession, source_dir: str, schema: StructType, work_dir: str,
                                   files_per_batch: int | None = None,
                                   lateness_seconds: int = STRICT_LATENESS_SECONDS) -> DataFrame:
    """Hourly figures with a strict lateness limit; lines behind the watermark are dropped and counted.

    The watermark of a micro-batch is the latest request time seen in earlier
    batches minus the limit. Each batch writes mergeable per-hour increments of
    its on-time lines, the number of late lines per hour, and its own latest
    request time, so a re-run batch replaces exactly its own rows.
    """
    lines = line_stream(spark, source_dir, schema, files_per_batch)
    recs = A.timed_records(lines).select("epoch_s", "size", "response_time")
    out, marks = _out(work_dir), _out(work_dir, "marks")

    def step(df: DataFrame, bid: int) -> None:
        seen = sinks.latest_snapshot_before(spark, marks, bid, "max_epoch_s bigint")
        # The watermark is one number per micro-batch, read on the driver.
        wm_base = seen.agg(F.max("max_epoch_s")).first()[0]
        if wm_base is None:
            late = F.lit(False)
        else:
            late = F.col("epoch_s") < F.lit(wm_base - lateness_seconds)
        hour = (F.floor((F.col("epoch_s") + LOG_UTC_OFFSET_SECONDS) / 3600) * 3600).cast("long")
        # The batch's lines are read and parsed once; what both writes need is one row per hour.
        hours = df.groupBy(hour.alias("local_hour_s")).agg(
            F.count_if(~late).alias("requests"),
            F.coalesce(F.sum(F.when(~late, F.col("size"))), F.lit(0)).cast("long").alias("bytes"),
            F.coalesce(F.sum(F.when(~late, F.col("response_time"))), F.lit(0.0)).alias("rt_sum"),
            F.max(F.when(~late, F.col("response_time"))).alias("max_response_time"),
            F.count_if(late).alias("dropped_late"),
            F.max("epoch_s").alias("newest"),
        ).persist()
        try:
            sinks.write_batch(hours.drop("newest"), bid, out)
            newest = hours.agg(F.max("newest").alias("b"))
            base = F.lit(wm_base).cast("long")
            sinks.write_batch(newest.select(F.coalesce(F.greatest("b", base), base).alias("max_epoch_s")), bid, marks)
        finally:
            hours.unpersist()

    _run(recs, work_dir, "append", step)
    inc = sinks.read_batches(spark, out)
    merged = inc.groupBy("local_hour_s").agg(
        F.sum("requests").cast("long").alias("requests"), F.sum("bytes").cast("long").alias("bytes"),
        F.sum("rt_sum").alias("rt_sum"), F.max("max_response_time").alias("max_response_time"),
        F.sum("dropped_late").cast("long").alias("dropped_late"))
    epoch0 = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return merged.select(
        F.timestamp_add("SECOND", F.col("local_hour_s"), epoch0).alias("hour_start"),
        "requests", "bytes",
        F.when(F.col("requests") > 0, F.col("rt_sum") / F.col("requests")).alias("mean_response_time"),
        "max_response_time", "dropped_late")


def run_log_dedup(spark: SparkSession, source_dir: str, schema: StructType, work_dir: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Each (file_name, byte_offset) passed on once, however late its copies come."""
    lines = line_stream(spark, source_dir, schema, files_per_batch)
    first = lines.select("file_name", "byte_offset", "host", "received_at", "line").dropDuplicates(
        ["file_name", "byte_offset"])
    _finish(_table_writer(first, work_dir, "out"))
    return spark.read.parquet(_out(work_dir))


def run_valid_log_sink(spark: SparkSession, source_dir: str, schema: StructType, work_dir: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Typed valid records appended to a table partitioned by local request day; the rest to a quarantine."""
    lines = line_stream(spark, source_dir, schema, files_per_batch)
    parsed = A.parse_access_lines(lines)
    valid = parsed.filter(F.col("reason") == "ok").select(
        "file_name", "byte_offset", "response_time", "client", "cache_type", "request_time", "path", "size",
        F.to_date("local_time").alias("day"))
    other = parsed.filter(F.col("reason") != "ok").select(*LOG_PLACE, "reason")
    _finish(_table_writer(valid, work_dir, "out").partitionBy("day"), _table_writer(other, work_dir, "quarantine"))
    return spark.read.parquet(_out(work_dir)).drop("day")


# ----------------------------------------------------------- measurements


def run_period_mean(spark: SparkSession, source_dir: str, schema: StructType, work_dir: str,
                    files_per_batch: int | None = None, compact_every: int = sinks.COMPACT_EVERY) -> DataFrame:
    """Running per-period sums and counts (never means) in state; mean = total / cnt."""
    lines = line_stream(spark, source_dir, schema, files_per_batch)
    parsed = M.parse_measure_lines(lines)
    sums = parsed.filter(F.col("reason").isNull()).groupBy("period").agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("cnt"))
    out = _out(work_dir)
    rejects = parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    _run(sums, work_dir, "update", sinks.changelog_writer(spark, out, ["period"], compact_every), rejects)
    current = sinks.read_changelog(spark, out, ["period"])
    return current.select("period", (F.col("total") / F.col("cnt")).alias("mean_value"))


# ------------------------------------------------------------------ forum


def _score_sums() -> list[Column]:
    """Sum and number of the non-negative post values of a key."""
    nonneg = F.when((F.col("source") == "post") & (F.col("value") >= 0), F.col("value"))
    return [F.coalesce(F.sum(nonneg), F.lit(0)).cast("long").alias("nonneg_sum"), F.count(nonneg).alias("nonneg_cnt")]


def _mean_score() -> Column:
    return F.when(F.col("nonneg_cnt") > 0, F.col("nonneg_sum") / F.col("nonneg_cnt")).otherwise(F.lit(0.0)).alias("mean_score")


def run_reputation_score(spark: SparkSession, source_dir: str, schema: StructType, work_dir: str,
                         user_lines: DataFrame, files_per_batch: int | None = None,
                         compact_every: int = sinks.COMPACT_EVERY) -> DataFrame:
    """Post lines streamed against the static user dumps; per-key sums and counts in state.

    Post lines that are skipped or malformed go to a quarantine folder.
    """
    posts = S.parse_post_lines(line_stream(spark, source_dir, schema, files_per_batch)).withColumn("source", F.lit("post"))
    sums = posts.filter(F.col("reason").isNull()).groupBy("user_id").agg(*_score_sums())
    out = _out(work_dir)
    rejects = posts.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    _run(sums, work_dir, "update", sinks.changelog_writer(spark, out, ["user_id"], compact_every), rejects)
    current = sinks.read_changelog(spark, out, ["user_id"])
    joined = user_reputation(user_lines).join(current, "user_id", "full_outer")
    return joined.select("user_id", F.coalesce(F.col("reputation"), F.lit(0)).cast("long").alias("reputation"), _mean_score())


def run_users_and_posts(spark: SparkSession, user_dir: str, post_dir: str, schema: StructType, work_dir: str,
                        files_per_batch: int | None = None, compact_every: int = sinks.COMPACT_EVERY) -> DataFrame:
    """Reputation and mean score while user dumps and post files both keep arriving.

    The state keeps one row per key with what both sides have brought so far, so
    a line on either side updates its user at once, whichever came first, and no
    line waits for a partner. Skipped and malformed lines of both kinds go to a
    quarantine folder.
    """
    users, posts = (line_stream(spark, folder, schema, files_per_batch) for folder in (user_dir, post_dir))
    lines = tagged_union(user=S.parse_user_lines(users), post=S.parse_post_lines(posts))
    reputation = F.max(F.when(F.col("source") == "user", F.col("value"))).alias("reputation")
    state = lines.filter(F.col("reason").isNull()).groupBy("user_id").agg(reputation, *_score_sums())
    out = _out(work_dir)
    rejects = lines.filter(F.col("reason").isNotNull()).select("source", "file_name", "line_no", "line", "reason")
    _run(state, work_dir, "update", sinks.changelog_writer(spark, out, ["user_id"], compact_every), rejects)
    current = sinks.read_changelog(spark, out, ["user_id"])
    return current.select("user_id", F.coalesce(F.col("reputation"), F.lit(0)).cast("long").alias("reputation"), _mean_score())
