"""Access-log reports (``access_lines``: host, file_name, byte_offset,
received_at, line). Parsing and the validity rules are in
``linewise.sources.access_log``.

The log is skewed: one health-probe client sends about a tenth of all lines
and hosts carry unequal shares. Every report below aggregates partially before
its shuffle, so a hot key costs one row per task on the wire; sessions
pre-aggregate a client's requests per second of request time before ordering
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.operators.ordering import exact_medians, global_rank, top_k, top_k_per_group
from linewise.operators.samples import sampled
from linewise.sources import access_log as A
from linewise.sources.tables import read_table

TOP_K = 20
EARLIEST_N = 10
HOT_KEY_TOP = 5

# Gap that ends a client session: a longer pause starts a new one.
SESSION_GAP_SECONDS = 30 * 60

# A line reaching the collector later than this after its request is late.
LATE_AFTER_SECONDS = 3600

# Quantiles of response time per cache type.
RESPONSE_QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000

# Cache outcome counted as served from cache.
HIT = "HIT"

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def _share(count_col: str) -> F.Column:
    # Used on small aggregated tables only (one row per reason or cache type).
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy())


def log_counts(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """(total_records, valid_records) in one scan and one aggregate."""
    parsed = A.parse_access_lines(lines, times=False)
    if on_error == "fail":
        parsed = A.fail_on_malformed(parsed)
    return parsed.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("valid")).alias("valid_records"),
    )


def log_earliest(lines: DataFrame, n: int = EARLIEST_N) -> DataFrame:
    """(rank, line, epoch_s): the n valid records with the earliest request time."""
    recs = A.timed_records(lines).select("line", "epoch_s")
    return top_k(recs, [F.col("epoch_s").asc(), F.col("line").asc()], n).select(
        F.col("rank").cast("int"), "line", "epoch_s")


def slowest_requests(lines: DataFrame, n: int = EARLIEST_N) -> DataFrame:
    """(rank, line, response_time): the n valid records with the longest response time."""
    recs = A.valid_records(lines).select("line", "response_time")
    return top_k(recs, [F.col("response_time").desc(), F.col("line").asc()], n).select(
        F.col("rank").cast("int"), "line", "response_time")


def valid_log_sorted(lines: DataFrame) -> DataFrame:
    """(position, line, epoch_s): every timed valid record in request-time order."""
    recs = A.timed_records(lines).select("line", "epoch_s")
    ranked = global_rank(recs, [F.col("epoch_s").asc(), F.col("line").asc()], "position")
    return ranked.select("position", "line", "epoch_s")


def log_validity_breakdown(lines: DataFrame) -> DataFrame:
    """(reason, records, share): rows per validity reason."""
    counts = A.parse_access_lines(lines).groupBy("reason").agg(F.count(F.lit(1)).alias("records"))
    return counts.select("reason", "records", _share("records").alias("share"))


def log_quarantine(lines: DataFrame) -> DataFrame:
    """Every row whose reason is not 'ok', with its identity, raw line and reason."""
    return A.parse_access_lines(lines).filter(F.col("reason") != "ok").select(
        "host", "file_name", "byte_offset", "received_at", "line", "reason")


def log_valid_typed(lines: DataFrame) -> DataFrame:
    """The valid side of the quarantine split: typed records with reason 'ok'."""
    return A.parse_access_lines(lines).filter(F.col("reason") == "ok").select(
        "host", "file_name", "byte_offset", "received_at", "response_time", "client", "cache_type",
        "request_time", "path", "size", F.to_date("local_time").alias("day"))


def host_daily_traffic(lines: DataFrame) -> DataFrame:
    """(host, day, requests, bytes, mean_response_time, hits) of timed valid records per cache host and local day."""
    recs = A.timed_records(lines).select("host", F.to_date("local_time").alias("day"), "size", "response_time", "cache_type")
    return recs.groupBy("host", "day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("size").cast("long").alias("bytes"),
        F.avg("response_time").alias("mean_response_time"),
        F.count_if(F.col("cache_type") == HIT).alias("hits"),
    )


def _hour_of(local_time: str) -> Column:
    """The start of the hour, as wall-clock time without a zone like its input (``date_trunc`` would add one)."""
    t = F.col(local_time)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.day(t), F.hour(t), F.lit(0), F.lit(0))


def hourly_traffic(lines: DataFrame) -> DataFrame:
    """(hour_start, requests, bytes, mean_response_time, max_response_time) per local hour."""
    recs = A.timed_records(lines).select(
        _hour_of("local_time").alias("hour_start"), "size", "response_time")
    return recs.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("size").cast("long").alias("bytes"),
        F.avg("response_time").alias("mean_response_time"),
        F.max("response_time").alias("max_response_time"),
    )


def cache_hit_ratio_daily(lines: DataFrame) -> DataFrame:
    """(day, requests, hits, hit_ratio, hit_bytes, bytes) per local day."""
    recs = A.timed_records(lines).select(F.to_date("local_time").alias("day"), "cache_type", "size")
    hit = F.col("cache_type") == HIT
    agg = recs.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(hit).alias("hits"),
        F.coalesce(F.sum(F.when(hit, F.col("size"))), F.lit(0)).cast("long").alias("hit_bytes"),
        F.sum("size").cast("long").alias("bytes"),
    )
    return agg.select("day", "requests", "hits", (F.col("hits") / F.col("requests")).alias("hit_ratio"), "hit_bytes", "bytes")


def cache_type_summary(lines: DataFrame) -> DataFrame:
    """(cache_type, requests, bytes, mean/max response time, share) over valid records."""
    agg = A.valid_records(lines).groupBy("cache_type").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("size").cast("long").alias("bytes"),
        F.avg("response_time").alias("mean_response_time"),
        F.max("response_time").alias("max_response_time"),
    )
    return agg.select("cache_type", "requests", "bytes", "mean_response_time", "max_response_time",
                      _share("requests").alias("share"))


def top_paths(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """(rank, path, requests, bytes): the k most requested paths."""
    agg = A.valid_records(lines).groupBy("path").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("size").cast("long").alias("bytes"))
    return top_k(agg, [F.col("requests").desc(), F.col("path").asc()], k).select(
        F.col("rank").cast("int"), "path", "requests", "bytes")


def top_clients(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """(rank, client, requests, bytes, mean_response_time): the k busiest clients."""
    agg = A.valid_records(lines).groupBy("client").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("size").cast("long").alias("bytes"),
        F.avg("response_time").alias("mean_response_time"),
    )
    return top_k(agg, [F.col("requests").desc(), F.col("client").asc()], k).select(
        F.col("rank").cast("int"), "client", "requests", "bytes", "mean_response_time")


def _join_spans(spans: DataFrame, group: list[str], gap_seconds: int) -> DataFrame:
    """Join the spans (s0, s1, requests, bytes) of a group that lie at most ``gap_seconds`` apart or overlap."""
    w = Window.partitionBy(*group).orderBy("s0")
    reached = F.max("s1").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn("start", F.when(F.col("s0") - reached <= gap_seconds, 0).otherwise(1))
    numbered = starts.withColumn("session", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*group, "session").agg(
        F.min("s0").alias("s0"), F.max("s1").alias("s1"),
        F.sum("requests").cast("long").alias("requests"), F.sum("bytes").cast("long").alias("bytes")).drop("session")


def request_spans(recs: DataFrame) -> DataFrame:
    """(client, s0, s1, requests, bytes): timed records summed per client and second, the log's resolution."""
    per_second = recs.groupBy("client", "epoch_s").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("size").cast("long").alias("bytes"))
    return per_second.select("client", F.col("epoch_s").alias("s0"), F.col("epoch_s").alias("s1"), "requests", "bytes")


def join_client_spans(spans: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions (client, s0, s1, requests, bytes) from the spans of any number of requests each.

    Spans are joined within each client's days, then those of neighbouring days:
    a task orders the seconds of one day at most, and a client's whole history
    only as a few sessions.
    """
    dated = spans.withColumn("day", F.floor(F.col("s0") / 86_400))
    return _join_spans(_join_spans(dated, ["client", "day"], gap_seconds), ["client"], gap_seconds)


def session_times(sessions: DataFrame) -> DataFrame:
    """(client, session_start, session_end, requests, bytes) with times as UTC instants."""
    return sessions.select(
        "client", F.timestamp_seconds("s0").alias("session_start"), F.timestamp_seconds("s1").alias("session_end"), "requests", "bytes")


def client_sessions(lines: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """(client, session_start, session_end, requests, bytes) with sessions split by gaps > gap."""
    recs = A.timed_records(lines).select("client", "epoch_s", "size")
    return session_times(join_client_spans(request_spans(recs), gap_seconds))


def client_retention(lines: DataFrame) -> DataFrame:
    """(first_day, days_later, clients, new_clients, share): how many clients first seen on a day come back later.

    A client is reduced to the days it was seen on before its days are compared.
    """
    seen = A.timed_records(lines).select("client", F.to_date("local_time").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("client"))
    returns = seen.select(first.alias("first_day"), "day").groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(
        F.count(F.lit(1)).alias("clients"))
    # Every client is seen on its first day, so the row 0 days later counts them all.
    new = F.max(F.when(F.col("days_later") == 0, F.col("clients"))).over(Window.partitionBy("first_day"))
    return returns.select("*", new.alias("new_clients")).select("*", (F.col("clients") / F.col("new_clients")).alias("share"))


def log_dedup(lines: DataFrame) -> DataFrame:
    """One row per (file_name, byte_offset) from its earliest received copy, with copies."""
    earliest = F.min(F.struct("received_at", "host", "line"))
    agg = lines.groupBy("file_name", "byte_offset").agg(earliest.alias("e"), F.count(F.lit(1)).alias("copies"))
    return agg.select("file_name", "byte_offset", F.col("e.host").alias("host"),
                      F.col("e.received_at").alias("received_at"), F.col("e.line").alias("line"), "copies")


def late_arrivals(lines: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """(host, day, lines, late, late_share, max_delay_s) over seven-field lines with a real time."""
    recs = A.seven_field_records(lines).filter(F.col("request_time").isNotNull())
    delay = (F.unix_micros("received_at") - F.unix_micros("request_time")) / F.lit(1_000_000)
    per = recs.select("host", F.to_date("local_time").alias("day"), delay.alias("delay"))
    agg = per.groupBy("host", "day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("delay") > late_after).alias("late"),
        F.floor(F.max("delay")).cast("long").alias("max_delay_s"),
    )
    return agg.select("host", "day", "lines", "late", (F.col("late") / F.col("lines")).alias("late_share"), "max_delay_s")


def approx_response_time_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(cache_type, requests, p50, p90, p99) from mergeable quantile sketches."""
    q = F.percentile_approx("response_time", list(RESPONSE_QUANTILES), accuracy)
    agg = A.valid_records(lines).groupBy("cache_type").agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
    return agg.select("cache_type", "requests", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def response_time_medians(lines: DataFrame) -> DataFrame:
    """(cache_type, requests, median_response_time) over valid records; the median is exact."""
    recs = A.valid_records(lines).select("cache_type", "response_time")
    return exact_medians(recs, "cache_type", "response_time", "median_response_time").withColumnRenamed("rows", "requests")


def client_latency_quantiles(lines: DataFrame, min_requests: int = 100, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(client, requests, p50, p99) for clients with at least ``min_requests`` valid requests.

    Quantile sketches merge across tasks, so a client sending a tenth of the log
    costs one sketch per task.
    """
    q = F.percentile_approx("response_time", [0.5, 0.99], accuracy)
    agg = A.valid_records(lines).groupBy("client").agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
    return agg.filter(F.col("requests") >= min_requests).select(
        "client", "requests", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))


def approx_distinct_clients_daily(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(day, requests, clients): exact requests and a HyperLogLog++ estimate of distinct clients."""
    recs = A.timed_records(lines).select(F.to_date("local_time").alias("day"), "client")
    return recs.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"), F.approx_count_distinct("client", rsd).alias("clients"))


def sample_access_lines(lines: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """A seeded Bernoulli sample of the rows of a file scan, all columns unchanged.

    A row is chosen by its file, its place there and the seed, however the scan is split.
    """
    places = ["_metadata.file_name", "_metadata.row_index"]
    return lines.where(sampled(places, fraction, seed))


def log_hot_key_report(lines: DataFrame, k: int = HOT_KEY_TOP) -> DataFrame:
    """(kind, rank, value, rows, share): the top clients and paths of seven-field lines."""
    seven = A.parse_access_lines(lines, times=False).filter(F.col("n_fields") == A.RECORD_FIELDS)
    # Keys and the total are counted together, in one pass over the log.
    entries = seven.select(F.inline(F.array(
        *[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value")) for kind in ("client", "path")],
        F.struct(F.lit("total").alias("kind"), F.lit(None).cast("string").alias("value")),
    )))
    counts = entries.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("rows"))
    best = top_k_per_group(counts, ["kind"], [F.col("rows").desc(), F.col("value").asc()], k)
    # At most 2k + 1 rows remain, so one window spreads the total.
    total = F.max(F.when(F.col("kind") == "total", F.col("rows"))).over(Window.partitionBy())
    return best.select("*", total.alias("total")).filter(F.col("kind") != "total").select(
        "kind", F.col("rank").cast("int"), "value", "rows", (F.col("rows") / F.col("total")).alias("share"))


# ------------------------------------------------------------- jobs on tables


def _log(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    all_cols = ("host", "file_name", "byte_offset", "received_at", "line")
    return read_table(spark, data_dir, "access_lines").select(*(cols or all_cols))


def log_counts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_counts(_log(spark, data_dir, "line"))


def log_earliest_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_earliest(_log(spark, data_dir, "line"))


def slowest_requests_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return slowest_requests(_log(spark, data_dir, "line"))


def valid_log_sorted_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_log_sorted(_log(spark, data_dir, "line"))


def access_log_parsed_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.access_log_parsed(_log(spark, data_dir, "file_name", "byte_offset", "line"))


def log_validity_breakdown_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_validity_breakdown(_log(spark, data_dir, "line"))


def log_quarantine_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_quarantine(_log(spark, data_dir))


def log_valid_typed_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_valid_typed(_log(spark, data_dir))


def host_daily_traffic_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_daily_traffic(_log(spark, data_dir, "host", "line"))


def hourly_traffic_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_traffic(_log(spark, data_dir, "line"))


def cache_hit_ratio_daily_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return cache_hit_ratio_daily(_log(spark, data_dir, "line"))


def cache_type_summary_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return cache_type_summary(_log(spark, data_dir, "line"))


def top_paths_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_paths(_log(spark, data_dir, "line"))


def top_clients_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_clients(_log(spark, data_dir, "line"))


def client_sessions_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_sessions(_log(spark, data_dir, "line"))


def client_retention_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_retention(_log(spark, data_dir, "line"))


def log_dedup_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_dedup(_log(spark, data_dir))


def late_arrivals_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals(_log(spark, data_dir, "host", "received_at", "line"))


def approx_response_time_quantiles_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_response_time_quantiles(_log(spark, data_dir, "line"))


def response_time_medians_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return response_time_medians(_log(spark, data_dir, "line"))


def client_latency_quantiles_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_latency_quantiles(_log(spark, data_dir, "line"))


def approx_distinct_clients_daily_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_clients_daily(_log(spark, data_dir, "line"))


def sample_access_lines_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_access_lines(read_table(spark, data_dir, "access_lines"))


def log_hot_key_report_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_hot_key_report(_log(spark, data_dir, "line"))


# --------------------------------------------------- reference SQL (DuckDB)
# Each statement computes the same table as the job of the same name.

LOG_REASONS_SQL = r"""
SELECT *, CASE WHEN n <> 7 THEN 'fields' WHEN rt IS NULL OR sz IS NULL THEN 'malformed'
               WHEN rt <= 0 OR sz <= 0 THEN 'nonpositive' WHEN f[3] = '-' THEN 'no_cache'
               WHEN lt IS NULL THEN 'bad_time' ELSE 'ok' END AS reason
FROM (
  SELECT *, len(f) AS n,
         CASE WHEN len(f) = 7 AND regexp_full_match(f[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(f[1] AS DOUBLE) END AS rt,
         CASE WHEN len(f) = 7 AND regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS sz,
         CASE WHEN len(f) = 7 AND regexp_full_match(f[4], '\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(substr(f[4], 2), '%d/%b/%Y:%H:%M:%S') END AS lt
  FROM (SELECT *, string_split(line, ' ') AS f FROM access_lines))
"""

VALID_LOG_SQL = f"SELECT *, f[2] AS client, f[3] AS cache_type, f[6] AS path FROM ({LOG_REASONS_SQL}) WHERE reason IN ('ok', 'bad_time')"

TIMED_LOG_SQL = (
    f"SELECT *, CAST(epoch(lt) AS BIGINT) - 7 * 3600 AS epoch_s FROM ({VALID_LOG_SQL}) WHERE reason = 'ok'"
)

LOG_COUNTS_SQL = f"SELECT count(*) AS total_records, count(*) FILTER (WHERE reason IN ('ok', 'bad_time')) AS valid_records FROM ({LOG_REASONS_SQL})"

LOG_EARLIEST_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY epoch_s, line) AS INTEGER) AS rank, line, epoch_s "
    f"FROM ({TIMED_LOG_SQL}) ORDER BY epoch_s, line LIMIT 10"
)

SLOWEST_REQUESTS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY rt DESC, line) AS INTEGER) AS rank, line, rt AS response_time "
    f"FROM ({VALID_LOG_SQL}) ORDER BY rt DESC, line LIMIT 10"
)

VALID_LOG_SORTED_SQL = f"SELECT row_number() OVER (ORDER BY epoch_s, line) AS position, line, epoch_s FROM ({TIMED_LOG_SQL})"

LOG_VALIDITY_BREAKDOWN_SQL = (
    f"SELECT reason, count(*) AS records, count(*) / sum(count(*)) OVER () AS share FROM ({LOG_REASONS_SQL}) GROUP BY reason"
)

LOG_QUARANTINE_SQL = f"SELECT host, file_name, byte_offset, received_at, line, reason FROM ({LOG_REASONS_SQL}) WHERE reason <> 'ok'"

HOURLY_TRAFFIC_SQL = f"""
SELECT date_trunc('hour', lt) AS hour_start, count(*) AS requests, CAST(sum(sz) AS BIGINT) AS bytes,
       avg(rt) AS mean_response_time, max(rt) AS max_response_time
FROM ({TIMED_LOG_SQL}) GROUP BY 1
"""

CACHE_HIT_RATIO_DAILY_SQL = f"""
SELECT CAST(lt AS DATE) AS day, count(*) AS requests, count(*) FILTER (WHERE cache_type = 'HIT') AS hits,
       count(*) FILTER (WHERE cache_type = 'HIT') / count(*) AS hit_ratio,
       CAST(coalesce(sum(sz) FILTER (WHERE cache_type = 'HIT'), 0) AS BIGINT) AS hit_bytes, CAST(sum(sz) AS BIGINT) AS bytes
FROM ({TIMED_LOG_SQL}) GROUP BY 1
"""

CACHE_TYPE_SUMMARY_SQL = f"""
SELECT cache_type, count(*) AS requests, CAST(sum(sz) AS BIGINT) AS bytes, avg(rt) AS mean_response_time,
       max(rt) AS max_response_time, count(*) / sum(count(*)) OVER () AS share
FROM ({VALID_LOG_SQL}) GROUP BY cache_type
"""

RESPONSE_TIME_MEDIANS_SQL = f"SELECT cache_type, count(*) AS requests, median(rt) AS median_response_time FROM ({VALID_LOG_SQL}) GROUP BY cache_type"

TOP_PATHS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, path) AS INTEGER) AS rank, path, requests, bytes FROM (
  SELECT path, count(*) AS requests, CAST(sum(sz) AS BIGINT) AS bytes FROM ({VALID_LOG_SQL}) GROUP BY path)
ORDER BY requests DESC, path LIMIT 20
"""

TOP_CLIENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, client) AS INTEGER) AS rank, client, requests, bytes, mean_response_time FROM (
  SELECT client, count(*) AS requests, CAST(sum(sz) AS BIGINT) AS bytes, avg(rt) AS mean_response_time
  FROM ({VALID_LOG_SQL}) GROUP BY client)
ORDER BY requests DESC, client LIMIT 20
"""

CLIENT_SESSIONS_SQL = f"""
WITH t AS (SELECT client, epoch_s, sz FROM ({TIMED_LOG_SQL})),
     g AS (SELECT *, CASE WHEN epoch_s - lag(epoch_s) OVER (PARTITION BY client ORDER BY epoch_s) <= 1800 THEN 0 ELSE 1 END AS st FROM t),
     s AS (SELECT *, sum(st) OVER (PARTITION BY client ORDER BY epoch_s ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT client, make_timestamp(min(epoch_s) * 1000000) AS session_start, make_timestamp(max(epoch_s) * 1000000) AS session_end,
       count(*) AS requests, CAST(sum(sz) AS BIGINT) AS bytes
FROM s GROUP BY client, sid
"""

CLIENT_RETENTION_SQL = f"""
WITH seen AS (SELECT DISTINCT client, CAST(lt AS DATE) AS day FROM ({TIMED_LOG_SQL})),
     firsts AS (SELECT client, min(day) AS first_day FROM seen GROUP BY client),
     cohorts AS (SELECT first_day, count(*) AS new_clients FROM firsts GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS clients, any_value(new_clients) AS new_clients,
       count(*) / any_value(new_clients) AS share
FROM seen JOIN firsts USING (client) JOIN cohorts USING (first_day) GROUP BY 1, 2
"""

LOG_DEDUP_SQL = """
SELECT file_name, byte_offset, arg_min(host, received_at) AS host, min(received_at) AS received_at,
       arg_min(line, received_at) AS line, count(*) AS copies
FROM access_lines GROUP BY file_name, byte_offset
"""

LATE_ARRIVALS_SQL = f"""
WITH t AS (SELECT host, CAST(lt AS DATE) AS day,
                  (epoch_us(received_at) - (epoch_us(lt) - CAST(7 * 3600 AS BIGINT) * 1000000)) / 1e6 AS delay
           FROM ({LOG_REASONS_SQL}) WHERE n = 7 AND lt IS NOT NULL)
SELECT host, day, count(*) AS lines, count(*) FILTER (WHERE delay > 3600) AS late,
       count(*) FILTER (WHERE delay > 3600) / count(*) AS late_share, CAST(floor(max(delay)) AS BIGINT) AS max_delay_s
FROM t GROUP BY host, day
"""

LOG_VALID_TYPED_SQL = f"""
SELECT host, file_name, byte_offset, received_at, rt AS response_time, client, cache_type,
       make_timestamp((epoch_s) * 1000000) AS request_time, path, sz AS size, CAST(lt AS DATE) AS day
FROM ({TIMED_LOG_SQL})
"""

HOST_DAILY_TRAFFIC_SQL = f"""
SELECT host, CAST(lt AS DATE) AS day, count(*) AS requests, CAST(sum(sz) AS BIGINT) AS bytes,
       avg(rt) AS mean_response_time, count(*) FILTER (WHERE cache_type = 'HIT') AS hits
FROM ({TIMED_LOG_SQL}) GROUP BY 1, 2
"""

ACCESS_LOG_PARSED_SQL = f"""
SELECT file_name, byte_offset, CAST(n AS INTEGER) AS n_fields, rt AS response_time,
       CASE WHEN n = 7 THEN f[2] END AS client, CASE WHEN n = 7 THEN f[3] END AS cache_type,
       CASE WHEN lt IS NOT NULL THEN make_timestamp((CAST(epoch(lt) AS BIGINT) - 7 * 3600) * 1000000) END AS request_time,
       CASE WHEN n = 7 THEN f[6] END AS path, sz AS size,
       reason IN ('ok', 'bad_time') AS valid, CASE WHEN reason <> 'ok' THEN reason END AS reason
FROM ({LOG_REASONS_SQL})
"""

LOG_HOT_KEY_REPORT_SQL = f"""
WITH s AS (SELECT f[2] AS client, f[6] AS path FROM ({LOG_REASONS_SQL}) WHERE n = 7),
     c AS (SELECT 'client' AS kind, client AS value, count(*) AS rows FROM s GROUP BY 2
           UNION ALL SELECT 'path', path, count(*) FROM s GROUP BY 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY rows DESC, value) AS rank FROM c)
SELECT kind, CAST(rank AS INTEGER) AS rank, value, rows, rows / (SELECT count(*) FROM s) AS share FROM r WHERE rank <= 5
"""

STREAM_LOG_DEDUP_SQL = "SELECT file_name, byte_offset, host, received_at, line FROM (" + LOG_DEDUP_SQL + ")"

STREAM_VALID_LOG_SINK_SQL = (
    "SELECT file_name, byte_offset, response_time, client, cache_type, request_time, path, size FROM ("
    + LOG_VALID_TYPED_SQL + ")"
)
