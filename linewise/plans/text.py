"""Word statistics over a corpus of text lines (``text_lines``: file_name, line_no,
landed_at, line).

Two token flavours are used: raw tokens (case and punctuation kept) and
normalized words (lowercased, seven punctuation characters as separators, edge
control characters trimmed); see ``linewise.functions.tokens``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.tokens import TOKEN_PATTERN, normalized_tokens, token_count, tokens
from linewise.operators.aggregates import count_by_key, merge_counts
from linewise.operators.columns import with_computed_once
from linewise.operators.ordering import global_rank, top_k, top_k_per_group
from linewise.session import fresh_folder
from linewise.sources.tables import read_table

TOP_K = 20

# Days that the weekly list looks back on, its own day included.
WEEK_DAYS = 7

# Pairs of neighbouring words are reported from this count and this many times the expected count.
MIN_PAIR_COUNT = 5
MIN_PAIR_LIFT = 3

# Words reported per document by the keyword list.
KEYWORDS = 10

# Ranks reported by the vocabulary concentration report.
SKEW_RANKS = (1, 10, 100, 1000)

# Characters of text whose words one task of the word index splits, groups and sorts.
INDEX_TASK_CHARS = 4_000_000

# The approximate top words: hash buckets with a sketch each, and words that a sketch has counters for.
WORD_BUCKETS = 64
TRACKED_WORDS = 5000


def _by_count() -> list[Column]:
    return [F.col("cnt").desc(), F.col("word").asc()]


def words(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per raw token occurrence: ``word`` plus the ``keep`` columns."""
    return lines.select(*keep, F.explode(tokens("line")).alias("word"))


def normalized_words(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per normalized word occurrence: ``word`` plus the ``keep`` columns."""
    return lines.select(*keep, F.explode(normalized_tokens("line")).alias("word"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


# ---------------------------------------------------------------- jobs on lines


def word_count(lines: DataFrame) -> DataFrame:
    """(word, cnt): occurrences of every whitespace-separated token, case kept."""
    return count_by_key(words(lines), "word")


def normalized_word_count(lines: DataFrame) -> DataFrame:
    """(word, cnt) over normalized words: the full table that top_words cuts."""
    return count_by_key(normalized_words(lines), "word")


def top_words(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """(rank, word, cnt): the k most frequent normalized words, ties by word."""
    return top_k(normalized_word_count(lines), _by_count(), k).select(
        F.col("rank").cast("int"), "word", "cnt")


def word_count_by_file(lines: DataFrame) -> DataFrame:
    """(file_name, word, cnt): token frequencies per document."""
    return count_by_key(words(lines, ("file_name",)), ["file_name", "word"])


def top_words_by_file(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """(file_name, rank, word, cnt): the k most frequent normalized words of each document."""
    counts = count_by_key(normalized_words(lines, ("file_name",)), ["file_name", "word"])
    return top_k_per_group(counts, ["file_name"], _by_count(), k).select(
        "file_name", F.col("rank").cast("int"), "word", "cnt")


def top_words_daily(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """(day, rank, word, cnt): the k most frequent normalized words per UTC landing day."""
    days = lines.select(utc_day("landed_at").alias("day"), "line")
    counts = count_by_key(normalized_words(days, ("day",)), ["day", "word"])
    return top_k_per_group(counts, ["day"], _by_count(), k).select(
        "day", F.col("rank").cast("int"), "word", "cnt")


def top_words_last_week(lines: DataFrame, k: int = TOP_K, days: int = WEEK_DAYS) -> DataFrame:
    """(day, rank, word, cnt): for each UTC landing day, the k most frequent normalized words of the last ``days`` days.

    Words are counted once per day. A day's counts then enter the landing days
    that look back on it, so the text is read once however long the time is.
    """
    dated = lines.select(utc_day("landed_at").alias("day"), "line")
    landing_days = dated.agg(F.collect_set("day")).scalar()
    counts = count_by_key(normalized_words(dated, ("day",)), ["day", "word"])
    looking_back = F.filter("landing_days", lambda d: d.between(F.col("day"), F.date_add("day", days - 1)))
    ahead = counts.select("*", landing_days.alias("landing_days")).select(F.explode(looking_back).alias("day"), "word", "cnt")
    sums = merge_counts(ahead, ["day", "word"])
    return top_k_per_group(sums, ["day"], _by_count(), k).select("day", F.col("rank").cast("int"), "word", "cnt")


def word_pairs(lines: DataFrame, min_count: int = MIN_PAIR_COUNT, min_lift: int = MIN_PAIR_LIFT) -> DataFrame:
    """(first_word, second_word, cnt, first_cnt, second_cnt, lift): neighbours that occur together more than by chance.

    ``lift`` compares the pair's count with the one expected of independent
    words. Every word is counted with the one after it, the last of a line with
    none, so one table gives the counts of pairs and of words. Rare pairs go
    before any join.
    """
    in_line = with_computed_once(lines.select("line"), words=normalized_tokens("line"))
    followed = in_line.select(F.posexplode("words").alias("i", "first_word"), "words").select(
        "first_word", F.get("words", F.col("i") + 1).alias("second_word"))
    counts = count_by_key(followed, ["first_word", "second_word"])
    words = counts.groupBy("first_word").agg(F.sum("cnt").alias("first_cnt"))
    total = words.agg(F.sum("first_cnt")).scalar()
    often = counts.where(F.col("second_word").isNotNull() & (F.col("cnt") >= min_count))
    known = often.join(words, "first_word").join(
        words.select(F.col("first_word").alias("second_word"), F.col("first_cnt").alias("second_cnt")), "second_word")
    together, apart = F.col("cnt").cast("decimal(38,0)") * total, F.col("first_cnt").cast("decimal(38,0)") * F.col("second_cnt")
    return known.where(together >= min_lift * apart).select(
        "first_word", "second_word", "cnt", "first_cnt", "second_cnt", (together.cast("double") / apart.cast("double")).alias("lift"))


def document_keywords(lines: DataFrame, k: int = KEYWORDS) -> DataFrame:
    """(file_name, rank, word, cnt, score): the k words that best tell a document from the others.

    The score is a word's count in the document times the logarithm of all
    documents over those that hold the word.
    """
    counts = count_by_key(normalized_words(lines, ("file_name",)), ["file_name", "word"])
    # Always true. Both uses of the counts need ``cnt`` this way, so the text is split and shuffled once for them.
    spread = counts.where("cnt > 0").groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    documents = lines.agg(F.count_distinct("file_name")).scalar()
    scored = counts.join(spread, "word").select("file_name", "word", "cnt", (F.col("cnt") * F.ln(documents / F.col("files"))).alias("score"))
    order = [F.round("score", 6).desc(), F.col("word").asc()]
    return top_k_per_group(scored.where(F.col("score") > 0), ["file_name"], order, k).select(
        "file_name", F.col("rank").cast("int"), "word", "cnt", "score")


def word_frequency_ranked(lines: DataFrame) -> DataFrame:
    """(rank, word, cnt): the whole vocabulary by count, ranks 1..n with no ties, in rank order."""
    ranked = global_rank(word_count(lines), _by_count(), "rank")
    return ranked.select("rank", "word", "cnt").orderBy("rank")


def merge_word_counts(*partials: DataFrame) -> DataFrame:
    """Merge partial (word, cnt) tables; the result is again a partial table."""
    if not partials:
        raise ValueError("merge_word_counts needs at least one table")
    stacked = partials[0].select("word", "cnt")
    for p in partials[1:]:
        stacked = stacked.unionByName(p.select("word", "cnt"))
    return merge_counts(stacked, "word")


def corpus_word_index(lines: DataFrame, task_chars: int = INDEX_TASK_CHARS) -> DataFrame:
    """(word, file_name, line_nos, cnt): the lines of each document that hold a normalized word.

    The lines, and then their words in word order, are dealt out to more tasks the
    more text there is, so a task's share stays the same. Counting by line beforehand
    would hold nearly every word of a task's input in memory.
    """
    chars = lines.agg(F.sum(F.char_length("line"))).first()[0] or 0
    tasks = chars // task_chars + 1
    spread = lines.select("file_name", "line_no", "line").repartition(tasks, "file_name", "line_no")
    found = normalized_words(spread, ("file_name", "line_no")).repartitionByRange(tasks, "word", "file_name")
    return found.groupBy("word", "file_name").agg(
        F.sort_array(F.collect_set("line_no")).alias("line_nos"), F.count(F.lit(1)).alias("cnt"))


def write_word_index(index: DataFrame, path: str) -> None:
    """Write the index ordered by word, so that a filter on one word reads few row groups."""
    index.orderBy("word", "file_name").write.mode("errorifexists").parquet(path)


def word_document_frequency(lines: DataFrame) -> DataFrame:
    """(word, files, cnt): documents containing each normalized word, and its occurrences."""
    per_file = count_by_key(normalized_words(lines, ("file_name",)), ["file_name", "word"])
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("cnt").cast("long").alias("cnt"),
    )


def corpus_file_stats(lines: DataFrame) -> DataFrame:
    """Per document: lines, empty_lines, tokens, chars, max_line_chars and landed_at."""
    per_line = lines.select(
        "file_name",
        "landed_at",
        token_count("line").alias("n_tokens"),
        F.char_length("line").cast("long").alias("n_chars"),
    )
    return per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("n_tokens") == 0).alias("empty_lines"),
        F.sum("n_tokens").cast("long").alias("tokens"),
        F.sum("n_chars").cast("long").alias("chars"),
        F.max("n_chars").cast("long").alias("max_line_chars"),
        F.min("landed_at").alias("landed_at"),
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Boilerplate: (line, files, occurrences, first_file) for texts found in two or more files.

    Lines are first reduced to distinct (line, file) pairs with their counts, so a
    licence line opening every file is aggregated per task before any shuffle.
    """
    with_text = lines.filter(F.col("line").rlike(TOKEN_PATTERN)).select("line", "file_name")
    pairs = with_text.groupBy("line", "file_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("n").cast("long").alias("occurrences"),
            F.min("file_name").alias("first_file"),
        )
        .filter(F.col("files") >= 2)
    )


def word_count_skew_report(lines: DataFrame, ranks: tuple[int, ...] = SKEW_RANKS) -> DataFrame:
    """(k, top_cnt, top_share): share of all tokens held by the k most frequent tokens."""
    counts = word_count(lines)
    deepest = max(ranks)
    top = top_k(counts, _by_count(), deepest).select("rank", F.col("cnt").alias("top"), F.lit(0).cast("long").alias("all"))
    every = counts.select(F.lit(None).cast("int").alias("rank"), F.lit(0).cast("long").alias("top"), F.col("cnt").alias("all"))
    both = top.unionByName(every)
    sums = both.agg(
        F.sum("all").cast("long").alias("n"),
        *[F.coalesce(F.sum(F.when(F.col("rank") <= k, F.col("top"))), F.lit(0)).cast("long").alias(f"t{k}") for k in ranks],
    )
    rows = F.array(*[F.struct(F.lit(k).cast("int").alias("k"), F.col(f"t{k}").alias("top_cnt")) for k in ranks])
    exploded = sums.select("n", F.inline(rows))
    return exploded.select(
        "k", "top_cnt",
        F.when(F.col("n") > 0, F.col("top_cnt") / F.col("n")).alias("top_share"),
    )


def approx_distinct_words_by_file(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(file_name, tokens, distinct_words): exact tokens and a HyperLogLog++ distinct estimate."""
    per_file = words(lines, ("file_name",)).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.approx_count_distinct("word", rsd).alias("est"),
    )
    return per_file.select("file_name", "tokens", F.least("est", "tokens").cast("long").alias("distinct_words"))


def approx_top_words(lines: DataFrame, k: int = TOP_K, tracked: int = TRACKED_WORDS) -> DataFrame:
    """(rank, word, cnt): the k most frequent normalized words, estimated in one pass with a bounded number of counters.

    Words are dealt into ``WORD_BUCKETS`` by their hash. A sketch of each bucket
    keeps counters for at most ``tracked`` words per task and is merged across
    tasks; a count is off by at most 3.5 / ``tracked`` of all words. It brings more
    than k words, so that equal counts are mostly settled by the word. A bucket in
    which no word stands out still brings one word, as seen once, so that the list
    is filled for a flat vocabulary, too.
    """
    bucket = F.pmod(F.xxhash64("word"), F.lit(WORD_BUCKETS)).alias("bucket")
    found = normalized_words(lines).groupBy(bucket).agg(F.expr(f"approx_top_k(word, {10 * k}, {tracked})").alias("top"), F.min("word").alias("any"))
    one = F.array(F.struct(F.col("any").alias("item"), F.lit(1).cast("long").alias("count")))
    counts = found.select(F.inline(F.concat("top", one)).alias("word", "cnt")).groupBy("word").agg(F.max("cnt").alias("cnt"))
    return top_k(counts, _by_count(), k).select(F.col("rank").cast("int"), "word", "cnt")


# ------------------------------------------------------------- jobs on tables


def _text(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines").select(*cols)


def word_count_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count(_text(spark, data_dir, "line"))


def top_words_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words(_text(spark, data_dir, "line"))


def normalized_word_count_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized_word_count(_text(spark, data_dir, "line"))


def word_count_by_file_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_by_file(_text(spark, data_dir, "file_name", "line"))


def top_words_by_file_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words_by_file(_text(spark, data_dir, "file_name", "line"))


def top_words_daily_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words_daily(_text(spark, data_dir, "landed_at", "line"))


def top_words_last_week_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words_last_week(_text(spark, data_dir, "landed_at", "line"))


def word_pairs_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_pairs(_text(spark, data_dir, "line"))


def document_keywords_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_keywords(_text(spark, data_dir, "file_name", "line"))


def word_frequency_ranked_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_frequency_ranked(_text(spark, data_dir, "line"))


def corpus_word_index_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index as stored: written in word order to a new folder and read back."""
    path = fresh_folder(spark, "word-index")
    write_word_index(corpus_word_index(read_table(spark, data_dir, "text_lines")), path)
    return spark.read.parquet(path)


def word_document_frequency_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_document_frequency(_text(spark, data_dir, "file_name", "line"))


def corpus_file_stats_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_file_stats(_text(spark, data_dir, "file_name", "landed_at", "line"))


def repeated_lines_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_lines(_text(spark, data_dir, "file_name", "line"))


def word_count_skew_report_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_skew_report(_text(spark, data_dir, "line"))


def approx_distinct_words_by_file_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_words_by_file(_text(spark, data_dir, "file_name", "line"))


def approx_top_words_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_words(_text(spark, data_dir, "line"))


# --------------------------------------------------- reference SQL (DuckDB)
# Each statement computes the same table as the job of the same name, over the
# input tables registered as views under their names.

RAW_TOKENS_SQL = r"SELECT file_name, landed_at, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines"

NORMALIZED_TOKENS_SQL = (
    r"SELECT file_name, landed_at, regexp_replace(tok, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word "
    r"FROM (SELECT file_name, landed_at, unnest(regexp_extract_all(lower(line), '[^ \t\n\r\f_|$#<>,]+')) AS tok FROM text_lines)"
)

WORD_COUNT_SQL = f"SELECT word, count(*) AS cnt FROM ({RAW_TOKENS_SQL}) GROUP BY word"

NORMALIZED_WORD_COUNT_SQL = f"SELECT word, count(*) AS cnt FROM ({NORMALIZED_TOKENS_SQL}) GROUP BY word"

TOP_WORDS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt "
    f"FROM ({NORMALIZED_WORD_COUNT_SQL}) ORDER BY cnt DESC, word LIMIT 20"
)

WORD_COUNT_BY_FILE_SQL = f"SELECT file_name, word, count(*) AS cnt FROM ({RAW_TOKENS_SQL}) GROUP BY file_name, word"

TOP_WORDS_BY_FILE_SQL = (
    "SELECT file_name, CAST(rank AS INTEGER) AS rank, word, cnt FROM ("
    "SELECT file_name, word, cnt, row_number() OVER (PARTITION BY file_name ORDER BY cnt DESC, word) AS rank "
    f"FROM (SELECT file_name, word, count(*) AS cnt FROM ({NORMALIZED_TOKENS_SQL}) GROUP BY file_name, word)) WHERE rank <= 20"
)

TOP_WORDS_DAILY_SQL = (
    "SELECT day, CAST(rank AS INTEGER) AS rank, word, cnt FROM ("
    "SELECT day, word, cnt, row_number() OVER (PARTITION BY day ORDER BY cnt DESC, word) AS rank "
    f"FROM (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, word, count(*) AS cnt FROM ({NORMALIZED_TOKENS_SQL}) GROUP BY 1, 2)) "
    "WHERE rank <= 20"
)

TOP_WORDS_LAST_WEEK_SQL = f"""
WITH c AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, word FROM ({NORMALIZED_TOKENS_SQL})),
     d AS (SELECT DISTINCT CAST(timezone('UTC', landed_at) AS DATE) AS day FROM text_lines),
     n AS (SELECT d.day, word, count(*) AS cnt FROM d JOIN c ON c.day BETWEEN d.day - 6 AND d.day GROUP BY 1, 2)
SELECT day, CAST(rank AS INTEGER) AS rank, word, cnt
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY cnt DESC, word) AS rank FROM n) WHERE rank <= 20
"""

WORD_PAIRS_SQL = r"""
WITH l AS (SELECT list_transform(regexp_extract_all(lower(line), '[^ \t\n\r\f_|$#<>,]+'),
                                 lambda t: regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS w FROM text_lines),
     words AS (SELECT word, count(*) AS n FROM (SELECT unnest(w) AS word FROM l) GROUP BY word),
     pairs AS (SELECT a, b, count(*) AS cnt FROM (SELECT unnest(w[:-2]) AS a, unnest(w[2:]) AS b FROM l WHERE len(w) > 1) GROUP BY a, b)
SELECT a AS first_word, b AS second_word, cnt, f.n AS first_cnt, s.n AS second_cnt, cnt * (SELECT sum(n) FROM words) / (f.n * s.n) AS lift
FROM pairs JOIN words f ON f.word = a JOIN words s ON s.word = b
WHERE cnt >= 5 AND cnt * (SELECT sum(n) FROM words) >= 3 * f.n * s.n
"""

DOCUMENT_KEYWORDS_SQL = f"""
WITH c AS (SELECT file_name, word, count(*) AS cnt FROM ({NORMALIZED_TOKENS_SQL}) GROUP BY 1, 2),
     f AS (SELECT word, count(*) AS files FROM c GROUP BY word),
     s AS (SELECT *, cnt * ln((SELECT count(DISTINCT file_name) FROM text_lines) / files) AS score FROM c JOIN f USING (word))
SELECT file_name, CAST(rank AS INTEGER) AS rank, word, cnt, score
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY round(score, 6) DESC, word) AS rank FROM s WHERE score > 0) WHERE rank <= 10
"""

WORD_FREQUENCY_RANKED_SQL = (
    f"SELECT row_number() OVER (ORDER BY cnt DESC, word) AS rank, word, cnt FROM ({WORD_COUNT_SQL})"
)

CORPUS_WORD_INDEX_SQL = (
    "SELECT word, file_name, list_sort(list(DISTINCT line_no)) AS line_nos, count(*) AS cnt "
    f"FROM ({NORMALIZED_TOKENS_SQL.replace('landed_at', 'line_no')}) GROUP BY word, file_name"
)

WORD_DOCUMENT_FREQUENCY_SQL = (
    f"SELECT word, count(DISTINCT file_name) AS files, count(*) AS cnt FROM ({NORMALIZED_TOKENS_SQL}) GROUP BY word"
)

CORPUS_FILE_STATS_SQL = r"""
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE len(regexp_extract_all(line, '[^ \t\n\r\f]+')) = 0) AS empty_lines,
       CAST(sum(len(regexp_extract_all(line, '[^ \t\n\r\f]+'))) AS BIGINT) AS tokens,
       CAST(sum(length(line)) AS BIGINT) AS chars, CAST(max(length(line)) AS BIGINT) AS max_line_chars,
       min(landed_at) AS landed_at
FROM text_lines GROUP BY file_name
"""

REPEATED_LINES_SQL = r"""
SELECT line, count(DISTINCT file_name) AS files, count(*) AS occurrences, min(file_name) AS first_file
FROM text_lines WHERE regexp_matches(line, '[^ \t\n\r\f]') GROUP BY line HAVING count(DISTINCT file_name) >= 2
"""

WORD_COUNT_SKEW_REPORT_SQL = f"""
WITH c AS ({WORD_COUNT_SQL}), r AS (SELECT cnt, row_number() OVER (ORDER BY cnt DESC, word) AS rk FROM c),
     n AS (SELECT sum(cnt) AS total FROM c), k AS (SELECT unnest([1, 10, 100, 1000]) AS k)
SELECT CAST(k.k AS INTEGER) AS k, CAST(sum(r.cnt) AS BIGINT) AS top_cnt, sum(r.cnt) / any_value(n.total) AS top_share
FROM k, r, n WHERE r.rk <= k.k GROUP BY k.k
"""


# --------------------------------------------------------- incremental runs


def word_count_incremental(spark: SparkSession, lines: DataFrame, store_dir: str) -> DataFrame:
    """Stored (word, cnt) kept current by daily runs over files landed that UTC day."""
    from linewise.operators.incremental import catch_up

    return catch_up(spark, lines.select("file_name", "landed_at", "line"), store_dir, word_count, merge_word_counts)


def word_count_incremental_at(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Runs every landing day into ``store_dir`` (a new folder under the checkpoint folder by default)."""
    from linewise.session import fresh_folder

    return word_count_incremental(spark, _text(spark, data_dir, "file_name", "landed_at", "line"),
                                  store_dir or fresh_folder(spark, "word-count-store"))
