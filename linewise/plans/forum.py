"""Reputation and post-score jobs over forum user dumps and post exports.

``user_lines`` and ``post_lines`` hold raw tab-separated lines; parsing rules
are in ``linewise.sources.forum``. Every join here is between per-key
aggregates: each side is reduced to one row per user_id before the join, so a
prolific owner costs one row on the join, and the aggregate's hash partitioning
is reused by the join without another shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.functions.metrics import pack_metrics, unpack_metric
from linewise.operators.incremental import current_summary, new_version_folder, publish
from linewise.operators.joins import as_of_join, join_mean_score, join_mixed_records, join_per_key, join_score_stats
from linewise.operators.ordering import top_k
from linewise.session import fresh_folder, materialize
from linewise.sources import forum as S
from linewise.sources.sinks import write_kv_map
from linewise.sources.tables import read_numbered_lines, read_table

TOP_K = 20

# Deciles reported for user reputation.
REPUTATION_QUANTILES = tuple(round(0.1 * i, 1) for i in range(1, 10))
QUANTILE_ACCURACY = 10_000

# Entry names of the statistics join's text output, in the order written.
STATS_FIELDS = (("reputation", "reputation"), ("cnt", "cnt"), ("score", "score_sum"), ("res_score", "mean_score"))


# Entry names of the score file, in the order written.
SCORE_FIELDS = [("reputation", "reputation"), ("score", "mean_score")]


def user_reputation(user_lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """(user_id, reputation): the largest reputation among a key's user lines."""
    return S.users(user_lines, on_error).groupBy("user_id").agg(F.max("value").alias("reputation"))


def post_means(post_lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """(user_id, mean_nonneg): mean of scores >= 0; NULL when all of a key's scores are negative."""
    nonneg = F.when(F.col("value") >= 0, F.col("value"))
    return S.posts(post_lines, on_error).groupBy("user_id").agg(F.avg(nonneg).alias("mean_nonneg"))


def post_stats(post_lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """(user_id, cnt, score_sum) over every kept post line, negative scores included."""
    return S.posts(post_lines, on_error).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("value").cast("long").alias("score_sum"))


def reputation_score(user_lines: DataFrame, post_lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """(user_id, reputation, mean_score): full outer join of users with their mean non-negative score."""
    return join_mean_score(S.users(user_lines, on_error), S.posts(post_lines, on_error))


def reputation_score_mixed(user_lines: DataFrame, post_lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """The same result from one input mixing both kinds of line; one aggregate, no join."""
    return reputation_score_from_mixed(user_lines.select("line").unionByName(post_lines.select("line")), on_error)


def reputation_score_from_mixed(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """(user_id, reputation, mean_score) from lines of either kind, the kind decided by field count."""
    return join_mixed_records(S.mixed(lines.select("line"), on_error))


def reputation_score_stats(
    user_lines: DataFrame, post_lines: DataFrame, on_empty: float | None = float("nan"), on_error: str = "drop"
) -> DataFrame:
    """(user_id, reputation, cnt, score_sum, mean_score); the mean is ``on_empty`` (NaN) without posts."""
    return join_score_stats(S.users(user_lines, on_error), S.posts(post_lines, on_error), on_empty=on_empty)


def stats_as_text(stats: DataFrame) -> DataFrame:
    """The statistics join as ``key<TAB>{reputation=R, cnt=C, score=S, res_score=M}`` lines."""
    packed = pack_metrics([(name, F.col(col)) for name, col in STATS_FIELDS])
    return stats.select(F.concat(F.col("user_id"), F.lit("\t"), packed).alias("line"))


def read_stats_text(lines: DataFrame) -> DataFrame:
    """Read ``key<TAB>{name=value, ...}`` lines back into typed columns, entries in any order."""
    key = F.substring_index(F.col("line"), "\t", 1)
    body = F.substr(F.col("line"), F.length(key) + 2)
    types = {"reputation": "bigint", "cnt": "bigint", "score_sum": "bigint", "mean_score": "double"}
    return lines.select(
        key.alias("user_id"),
        *[unpack_metric(body, name, types[col]).alias(col) for name, col in STATS_FIELDS],
    )


def write_score_file(scores: DataFrame, path: str) -> None:
    """Write (user_id, reputation, mean_score) as one file of ``user_id<TAB>{reputation=R, score=M}`` lines in key order."""
    write_kv_map(scores, path, "user_id", SCORE_FIELDS, single_file=True, order=["user_id"])


def read_score_file(spark: SparkSession, path: str) -> DataFrame:
    """(position, user_id, reputation, score): the lines of a score file, values taken by name."""
    body = F.substring_index("line", "\t", -1)
    return read_numbered_lines(spark, path).select(
        F.col("line_no").alias("position"), F.substring_index("line", "\t", 1).alias("user_id"),
        unpack_metric(body, "reputation", "bigint").alias("reputation"), unpack_metric(body, "score", "double").alias("score"))


def post_scores_with_reputation(user_lines: DataFrame, post_lines: DataFrame) -> DataFrame:
    """(line_id, user_id, score, reputation, known_since): each kept post beside its owner's reputation when it landed."""
    known = S.users(user_lines).groupBy("user_id", F.col("landed_at").alias("known_since")).agg(F.max("value").alias("reputation"))
    posts = S.posts(post_lines).select("line_id", "user_id", F.col("value").alias("score"), "landed_at")
    return as_of_join(posts, known, "user_id", "landed_at", "known_since").select("line_id", "user_id", "score", "reputation", "known_since")


def users_without_posts(user_lines: DataFrame, post_lines: DataFrame) -> DataFrame:
    """(user_id, reputation) for user keys with no kept post line."""
    has_posts = S.posts(post_lines).select("user_id").distinct()
    return user_reputation(user_lines).join(has_posts, "user_id", "left_anti")


def orphan_post_owners(user_lines: DataFrame, post_lines: DataFrame) -> DataFrame:
    """(user_id, posts, score_sum) for post keys with no kept user line."""
    known = S.users(user_lines).select("user_id").distinct()
    stats = post_stats(post_lines).withColumnRenamed("cnt", "posts")
    return stats.join(known, "user_id", "left_anti").select("user_id", "posts", "score_sum")


def top_users_by_mean_score(user_lines: DataFrame, post_lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """(rank, user_id, reputation, mean_score): the k best mean scores of the reputation join."""
    order = [F.col("mean_score").desc(), F.col("reputation").desc(), F.col("user_id").asc()]
    return top_k(reputation_score(user_lines, post_lines), order, k).select(
        F.col("rank").cast("int"), "user_id", "reputation", "mean_score")


def post_score_summaries(post_lines: DataFrame) -> DataFrame:
    """(file_name, user_id, cnt, score_sum): mergeable partial table of the statistics join."""
    return S.posts(post_lines).groupBy("file_name", "user_id").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("value").cast("long").alias("score_sum"))


def post_score_histogram(post_lines: DataFrame) -> DataFrame:
    """(score, posts, share): number of kept posts per score value."""
    hist = S.posts(post_lines).groupBy(F.col("value").alias("score")).agg(F.count(F.lit(1)).alias("posts"))
    total = hist.agg(F.sum("posts")).scalar()
    return hist.select("score", "posts", (F.col("posts") / total).alias("share"))


def reputation_score_correlation(user_lines: DataFrame, post_lines: DataFrame) -> DataFrame:
    """(users, pearson) over keys with a user line and at least one post."""
    u = user_reputation(user_lines)
    p = post_stats(post_lines).filter(F.col("cnt") > 0)
    both = u.join(p, "user_id").select(
        F.col("reputation").cast("double").alias("x"),
        (F.col("score_sum") / F.col("cnt")).alias("y"),
    )
    agg = both.agg(
        F.count(F.lit(1)).alias("users"),
        F.var_samp("x").alias("vx"),
        F.var_samp("y").alias("vy"),
        F.corr("x", "y").alias("r"),
    )
    ok = (F.col("users") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return agg.select("users", F.when(ok, F.col("r")).alias("pearson"))


def approx_reputation_quantiles(user_lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(q, users, reputation): deciles of per-user reputation from a mergeable quantile sketch."""
    per_user = user_reputation(user_lines)
    agg = per_user.agg(
        F.count(F.lit(1)).alias("users"),
        F.percentile_approx("reputation", list(REPUTATION_QUANTILES), accuracy).alias("v"),
    )
    qs = F.array(*[F.lit(q) for q in REPUTATION_QUANTILES])
    return agg.select("users", F.posexplode("v").alias("i", "reputation")).select(
        F.element_at(qs, F.col("i") + 1).cast("double").alias("q"), "users", F.col("reputation").cast("long"))


def user_reputation_latest(user_lines: DataFrame) -> DataFrame:
    """(user_id, reputation, dump_date, dumps): each user's row from the latest dump listing them."""
    return user_reputation_latest_from_rows(S.users_parsed(user_lines))


def user_reputation_latest_from_rows(rows: DataFrame) -> DataFrame:
    """The current user table from parsed user rows (user_id, reputation, dump_date)."""
    latest = F.max(F.struct("dump_date", "reputation"))
    return rows.groupBy("user_id").agg(
        latest.alias("latest"), F.count_distinct("dump_date").alias("dumps")
    ).select("user_id", F.col("latest.reputation").alias("reputation"), F.col("latest.dump_date").alias("dump_date"), "dumps")


def upsert_user_dump(current: DataFrame, dump_rows: DataFrame) -> DataFrame:
    """Merge one dump's parsed rows into a stored (user_id, reputation, dump_date, dumps) table.

    Users listed in the dump take its row (the largest reputation if listed more
    than once, also when the dump comes in several files merged one by one);
    others keep theirs. Applying the same dump again changes nothing:
    ``dumps`` only grows when the dump date is newer than the stored one.
    """
    dump = dump_rows.groupBy("user_id", "dump_date").agg(F.max("reputation").alias("reputation"))
    d = dump.select("user_id", F.col("reputation").alias("d_rep"), F.col("dump_date").alias("d_date"))
    joined = current.join(d, "user_id", "full_outer")
    same = F.col("d_date") == F.col("dump_date")
    fresh = F.col("d_date").isNotNull() & (F.col("dump_date").isNull() | (F.col("d_date") > F.col("dump_date")))
    return joined.select(
        "user_id",
        F.when(fresh, F.col("d_rep")).when(same, F.greatest("d_rep", "reputation")).otherwise(F.col("reputation")).alias("reputation"),
        F.when(fresh, F.col("d_date")).otherwise(F.col("dump_date")).alias("dump_date"),
        (F.coalesce(F.col("dumps"), F.lit(0)) + F.when(fresh, 1).otherwise(0)).cast("long").alias("dumps"),
    )


def merge_user_dumps(spark: SparkSession, user_lines: DataFrame, store: str) -> DataFrame:
    """Merge each dump, in date order, into the user table kept in ``store``; return the stored table.

    A merge writes a new version of the table and publishes it once complete, so
    a stopped merge leaves the table as it was. A dump that brings nothing newer
    and no larger reputation writes no version: merging it again changes nothing,
    and its files may come one by one in any order. Files without a date in
    their name belong to no dump. Malformed lines of each run are kept under
    ``store/rejects``.
    """
    S.user_line_rejects(user_lines).write.parquet(f"{store.rstrip('/')}/rejects/{uuid.uuid4().hex}")
    rows = materialize(S.users_parsed(user_lines).select("user_id", "reputation", "dump_date"), "user-rows")
    for dump in rows.select("dump_date").where("dump_date is not null").distinct().orderBy("dump_date").collect():
        listed = rows.where(F.col("dump_date") == F.lit(dump["dump_date"]))
        current = _user_table(spark, store)
        newer = F.col("now.dump_date") > F.col("new.dump_date")
        same = (F.col("now.dump_date") == F.col("new.dump_date")) & (F.col("now.reputation") >= F.col("new.reputation"))
        known = (F.col("now.user_id") == F.col("new.user_id")) & (newer | same)
        if listed.alias("new").join(current.alias("now"), known, "left_anti").isEmpty():
            continue
        folder = new_version_folder(store)
        upsert_user_dump(current, listed).write.parquet(f"{folder}/summary")
        publish(spark, store, folder)
    return _user_table(spark, store)


def _user_table(spark: SparkSession, store: str) -> DataFrame:
    """The user table of a store, without rows while no dump is merged."""
    current = current_summary(spark, store)
    return spark.createDataFrame([], "user_id string, reputation bigint, dump_date date, dumps bigint") if current is None else current


def user_reputation_history(user_lines: DataFrame) -> DataFrame:
    """(user_id, valid_from, valid_to, reputation): how long each user held each reputation.

    Each dump lists all users, so a user missing from a dump is absent from then
    on. A row ends at the next dump that no longer shows it.
    """
    date = S.dump_date("file_name")
    # One row per dump, so a window without partitioning is cheap here.
    dumps = user_lines.select(date.alias("dump_date")).where("dump_date is not null").distinct()
    dumps = dumps.select("dump_date", F.lead("dump_date").over(Window.orderBy("dump_date")).alias("next_dump"))
    held = S.users_parsed(user_lines).groupBy("user_id", "dump_date").agg(F.max("reputation").alias("reputation"))
    held = join_per_key(held, dumps, "dump_date", ["user_id"])
    w = Window.partitionBy("user_id").orderBy("dump_date")
    goes_on = (F.lag("next_dump").over(w) == F.col("dump_date")) & (F.lag("reputation").over(w) == F.col("reputation"))
    starts = held.withColumn("start", F.when(goes_on, 0).otherwise(1))
    stretches = starts.withColumn("stretch", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return stretches.groupBy("user_id", "stretch").agg(
        F.min("dump_date").alias("valid_from"), F.max_by("next_dump", "dump_date").alias("valid_to"), F.max("reputation").alias("reputation"),
    ).drop("stretch")


def reputation_change(user_lines: DataFrame) -> DataFrame:
    """(user_id, first_dump, last_dump, first_reputation, last_reputation, change)."""
    per_dump = S.users_parsed(user_lines).groupBy("user_id", "dump_date").agg(F.max("reputation").alias("rep"))
    agg = per_dump.groupBy("user_id").agg(
        F.min(F.struct("dump_date", "rep")).alias("first"),
        F.max(F.struct("dump_date", "rep")).alias("last"),
    )
    return agg.select(
        "user_id",
        F.col("first.dump_date").alias("first_dump"),
        F.col("last.dump_date").alias("last_dump"),
        F.col("first.rep").alias("first_reputation"),
        F.col("last.rep").alias("last_reputation"),
        (F.col("last.rep") - F.col("first.rep")).alias("change"),
    )


# ------------------------------------------------------------- jobs on tables


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_lines").select("file_name", "line_no", "line")


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_lines").select("file_name", "line_no", "line")


def reputation_score_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return reputation_score(_users(spark, data_dir), _posts(spark, data_dir))


def reputation_score_mixed_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return reputation_score_mixed(_users(spark, data_dir), _posts(spark, data_dir))


def reputation_score_stats_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return reputation_score_stats(_users(spark, data_dir), _posts(spark, data_dir))


def users_parsed_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.users_parsed(_users(spark, data_dir))


def posts_parsed_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.posts_parsed(_posts(spark, data_dir))


def mixed_records_parsed_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.mixed_records_parsed(_users(spark, data_dir), _posts(spark, data_dir))


def forum_line_rejects_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.forum_line_rejects(_users(spark, data_dir), _posts(spark, data_dir))


def mixed_line_rejects_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.mixed_line_rejects(**{name: read_table(spark, data_dir, name) for name in ("user_lines", "post_lines")})


def user_reputation_history_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_reputation_history(_users(spark, data_dir))


def user_table_upsert_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored user table after merging all dumps twice, with the merges that changed each row."""
    store = fresh_folder(spark, "user-table")
    merge_user_dumps(spark, _users(spark, data_dir), store)
    return merge_user_dumps(spark, _users(spark, data_dir), store).withColumnRenamed("dumps", "changes")


def mixed_score_file_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixed join's score file, written to a new folder under the checkpoint folder and read back."""
    path = fresh_folder(spark, "scores")
    write_score_file(reputation_score_mixed_at(spark, data_dir), path)
    return read_score_file(spark, path)


def post_scores_with_reputation_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_scores_with_reputation(read_table(spark, data_dir, "user_lines"), read_table(spark, data_dir, "post_lines"))


def users_without_posts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return users_without_posts(_users(spark, data_dir), _posts(spark, data_dir))


def orphan_post_owners_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_post_owners(_users(spark, data_dir), _posts(spark, data_dir))


def top_users_by_mean_score_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_users_by_mean_score(_users(spark, data_dir), _posts(spark, data_dir))


def post_score_summaries_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_score_summaries(_posts(spark, data_dir))


def post_score_histogram_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_score_histogram(_posts(spark, data_dir))


def reputation_score_correlation_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return reputation_score_correlation(_users(spark, data_dir), _posts(spark, data_dir))


def approx_reputation_quantiles_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_reputation_quantiles(_users(spark, data_dir))


def user_reputation_latest_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_reputation_latest(_users(spark, data_dir))


def reputation_change_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return reputation_change(_users(spark, data_dir))


# --------------------------------------------------- reference SQL (DuckDB)
# Each statement computes the same table as the job of the same name.

_UNQUOTE = "CASE WHEN contains({f}, '\"') THEN substr({f}, 2, length({f}) - 2) ELSE {f} END"

KEPT_USERS_SQL = f"""
SELECT file_name, line_no, k AS user_id, CAST(v AS BIGINT) AS reputation FROM (
  SELECT file_name, line_no, {_UNQUOTE.format(f='a[1]')} AS k, {_UNQUOTE.format(f='a[2]')} AS v
  FROM (SELECT file_name, line_no, list_filter(string_split(line, chr(9)), lambda x: x <> '') AS a FROM user_lines)
  WHERE len(a) >= 2 AND NOT contains(a[1], 'user_ptr_id'))
WHERE regexp_full_match(v, '[+-]?[0-9]+')
"""

KEPT_POSTS_SQL = f"""
SELECT file_name, line_no, k AS user_id, CAST(v AS BIGINT) AS score FROM (
  SELECT file_name, line_no, {_UNQUOTE.format(f='a[1]')} AS k, {_UNQUOTE.format(f='a[-1]')} AS v
  FROM (SELECT file_name, line_no, list_filter(string_split(line, chr(9)), lambda x: x <> '') AS a FROM post_lines)
  WHERE len(a) >= 2 AND NOT contains(a[1], 'id') AND length(a[-1]) >= 3)
WHERE regexp_full_match(v, '[+-]?[0-9]+')
"""

REPUTATION_SCORE_SQL = f"""
WITH u AS (SELECT user_id, max(reputation) AS r FROM ({KEPT_USERS_SQL}) GROUP BY 1),
     p AS (SELECT user_id, avg(score) FILTER (WHERE score >= 0) AS m FROM ({KEPT_POSTS_SQL}) GROUP BY 1)
SELECT coalesce(u.user_id, p.user_id) AS user_id, coalesce(r, 0) AS reputation, coalesce(m, 0.0) AS mean_score
FROM u FULL JOIN p ON u.user_id = p.user_id
"""

REPUTATION_SCORE_STATS_SQL = f"""
WITH u AS (SELECT user_id, max(reputation) AS r FROM ({KEPT_USERS_SQL}) GROUP BY 1),
     p AS (SELECT user_id, count(*) AS n, CAST(sum(score) AS BIGINT) AS s FROM ({KEPT_POSTS_SQL}) GROUP BY 1)
SELECT coalesce(u.user_id, p.user_id) AS user_id, coalesce(r, 0) AS reputation, coalesce(n, 0) AS cnt,
       coalesce(s, 0) AS score_sum, CASE WHEN n > 0 THEN s / n ELSE 'NaN'::DOUBLE END AS mean_score
FROM u FULL JOIN p ON u.user_id = p.user_id
"""

USERS_PARSED_SQL = f"""
SELECT file_name, line_no, CAST(regexp_extract(file_name, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS dump_date,
       user_id, reputation FROM ({KEPT_USERS_SQL})
"""

POSTS_PARSED_SQL = f"SELECT file_name, line_no, user_id, score FROM ({KEPT_POSTS_SQL})"

USERS_WITHOUT_POSTS_SQL = f"""
SELECT user_id, max(reputation) AS reputation FROM ({KEPT_USERS_SQL})
WHERE user_id NOT IN (SELECT user_id FROM ({KEPT_POSTS_SQL})) GROUP BY user_id
"""

ORPHAN_POST_OWNERS_SQL = f"""
SELECT user_id, count(*) AS posts, CAST(sum(score) AS BIGINT) AS score_sum FROM ({KEPT_POSTS_SQL})
WHERE user_id NOT IN (SELECT user_id FROM ({KEPT_USERS_SQL})) GROUP BY user_id
"""

POST_SCORE_SUMMARIES_SQL = (
    f"SELECT file_name, user_id, count(*) AS cnt, CAST(sum(score) AS BIGINT) AS score_sum "
    f"FROM ({KEPT_POSTS_SQL}) GROUP BY 1, 2"
)

POST_SCORE_HISTOGRAM_SQL = (
    f"SELECT score, count(*) AS posts, count(*) / sum(count(*)) OVER () AS share FROM ({KEPT_POSTS_SQL}) GROUP BY score"
)

TOP_USERS_BY_MEAN_SCORE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mean_score DESC, reputation DESC, user_id) AS INTEGER) AS rank,
       user_id, reputation, mean_score
FROM ({REPUTATION_SCORE_SQL}) ORDER BY mean_score DESC, reputation DESC, user_id LIMIT 20
"""

REPUTATION_CHANGE_SQL = f"""
WITH d AS (SELECT user_id, dump_date, max(reputation) AS rep FROM ({USERS_PARSED_SQL}) GROUP BY 1, 2)
SELECT user_id, min(dump_date) AS first_dump, max(dump_date) AS last_dump,
       arg_min(rep, dump_date) AS first_reputation, arg_max(rep, dump_date) AS last_reputation,
       arg_max(rep, dump_date) - arg_min(rep, dump_date) AS change
FROM d GROUP BY user_id
"""

USER_REPUTATION_LATEST_SQL = f"""
WITH d AS (SELECT user_id, dump_date, max(reputation) AS rep FROM ({USERS_PARSED_SQL}) GROUP BY 1, 2)
SELECT user_id, arg_max(rep, dump_date) AS reputation, max(dump_date) AS dump_date, count(*) AS dumps
FROM d GROUP BY user_id
"""

USER_TABLE_UPSERT_SQL = f"SELECT user_id, reputation, dump_date, dumps AS changes FROM ({USER_REPUTATION_LATEST_SQL})"

MIXED_RECORDS_SQL = f"""
SELECT file_name, line_no, user_id, source, CAST(v AS BIGINT) AS value FROM (
  SELECT file_name, line_no, {_UNQUOTE.format(f='a[1]')} AS user_id, {_UNQUOTE.format(f='a[2]')} AS v,
         CASE WHEN len(a) >= 3 THEN 'user' ELSE 'post' END AS source
  FROM (SELECT file_name, line_no, list_filter(string_split(line, chr(9)), lambda x: x <> '') AS a
        FROM (SELECT file_name, line_no, line FROM user_lines UNION ALL SELECT file_name, line_no, line FROM post_lines))
  WHERE len(a) >= 2 AND NOT contains(a[1], 'id') AND length(a[2]) >= 3)
WHERE regexp_full_match(v, '[+-]?[0-9]+')
"""

REPUTATION_SCORE_MIXED_SQL = f"""
SELECT user_id, coalesce(max(value) FILTER (WHERE source = 'user'), 0) AS reputation,
       coalesce(avg(value) FILTER (WHERE source = 'post' AND value >= 0), 0.0) AS mean_score
FROM ({MIXED_RECORDS_SQL}) GROUP BY user_id
"""

MIXED_SCORE_FILE_SQL = f"""
SELECT row_number() OVER (ORDER BY user_id) AS position, user_id, reputation, mean_score AS score FROM ({REPUTATION_SCORE_MIXED_SQL})
"""

POST_SCORES_WITH_REPUTATION_SQL = f"""
WITH u AS (SELECT user_id, landed_at, max(reputation) AS reputation
           FROM ({KEPT_USERS_SQL}) JOIN user_lines USING (file_name, line_no) GROUP BY 1, 2),
     p AS (SELECT line_id, user_id, score, landed_at FROM ({KEPT_POSTS_SQL}) JOIN post_lines USING (file_name, line_no))
SELECT line_id, p.user_id, score, arg_max(reputation, u.landed_at) AS reputation, max(u.landed_at) AS known_since
FROM p LEFT JOIN u ON u.user_id = p.user_id AND u.landed_at <= p.landed_at GROUP BY ALL
"""

MIXED_LINE_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT source_table, line_id, file_name, line_no, line,
         CASE WHEN contains(coalesce(a[1], ''), 'id') THEN 'header' WHEN len(a) < 2 THEN 'single_field' WHEN length(a[2]) < 3 THEN 'short'
              WHEN NOT regexp_full_match({_UNQUOTE.format(f='a[2]')}, '[+-]?[0-9]+') THEN 'bad_integer' END AS reason
  FROM (SELECT *, list_filter(string_split(line, chr(9)), lambda x: x <> '') AS a
        FROM (SELECT 'user_lines' AS source_table, * FROM user_lines UNION ALL SELECT 'post_lines' AS source_table, * FROM post_lines)))
WHERE reason IS NOT NULL
"""

USER_REPUTATION_HISTORY_SQL = f"""
WITH dumps AS (SELECT day, row_number() OVER (ORDER BY day) AS i, lead(day) OVER (ORDER BY day) AS next_day
               FROM (SELECT DISTINCT CAST(regexp_extract(file_name, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE) AS day FROM user_lines)),
     held AS (SELECT user_id, dump_date, max(reputation) AS reputation FROM ({USERS_PARSED_SQL}) GROUP BY 1, 2),
     numbered AS (SELECT *, i - row_number() OVER (PARTITION BY user_id, reputation ORDER BY i) AS stretch FROM held JOIN dumps ON day = dump_date)
SELECT user_id, min(day) AS valid_from, arg_max_null(next_day, day) AS valid_to, reputation FROM numbered GROUP BY user_id, reputation, stretch
"""

FORUM_LINE_REJECTS_SQL = f"""
SELECT 'user' AS kind, file_name, line_no, line,
       CASE WHEN contains(coalesce(a[1], ''), 'user_ptr_id') THEN 'header' WHEN len(a) < 2 THEN 'single_field'
            ELSE 'bad_integer' END AS reason
FROM (SELECT file_name, line_no, line, list_filter(string_split(line, chr(9)), lambda x: x <> '') AS a FROM user_lines)
WHERE contains(coalesce(a[1], ''), 'user_ptr_id') OR len(a) < 2
   OR NOT regexp_full_match({_UNQUOTE.format(f='a[2]')}, '[+-]?[0-9]+')
UNION ALL
SELECT 'post' AS kind, file_name, line_no, line,
       CASE WHEN contains(coalesce(a[1], ''), 'id') THEN 'header' WHEN len(a) < 2 THEN 'single_field'
            WHEN length(a[-1]) < 3 THEN 'short' ELSE 'bad_integer' END AS reason
FROM (SELECT file_name, line_no, line, list_filter(string_split(line, chr(9)), lambda x: x <> '') AS a FROM post_lines)
WHERE contains(coalesce(a[1], ''), 'id') OR len(a) < 2 OR length(a[-1]) < 3
   OR NOT regexp_full_match({_UNQUOTE.format(f='a[-1]')}, '[+-]?[0-9]+')
"""

REPUTATION_SCORE_CORRELATION_SQL = f"""
WITH u AS (SELECT user_id, max(reputation) AS r FROM ({KEPT_USERS_SQL}) GROUP BY 1),
     p AS (SELECT user_id, count(*) AS n, sum(score) AS s FROM ({KEPT_POSTS_SQL}) GROUP BY 1),
     j AS (SELECT CAST(r AS DOUBLE) AS x, s / n AS y FROM u JOIN p USING (user_id))
SELECT count(*) AS users,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS pearson FROM j
"""
