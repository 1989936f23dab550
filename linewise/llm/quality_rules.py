"""Quality rules whose cutoffs carry a statistical guarantee.

Every document gets counts of its words, symbols, repeated lines and repeated
three-word windows. Each rule rejects documents whose rate lies above a cutoff.
The cutoffs are chosen on labelled documents, separately for short, medium and
long texts: a cutoff is admissible only if the exact binomial test shows, after
correction for all cutoffs tried, that it rejects at most the allowed share of
good documents. Of the admissible cutoffs the one that tells bad from good best
is used; without an admissible cutoff the rule stays off for that length.

A missing text counts as an empty one. Repeated rows are judged one by one.
Labels without a document, and documents without a label, play no part in the
choice of cutoffs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.common import WHITE_SPACE, bind, free_name, table
from linewise.operators.columns import with_computed_once
from linewise.session import materialize

#: Cutoffs tried for each rule; a document fails a rule when its rate is above the cutoff.
CUTOFFS = {
    "symbols_per_word": (0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0, 2.0),
    "repeated_word_share": (0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5),
    "repeated_line_share": (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8),
    "mean_word_length": (8.0, 9.0, 10.0, 12.0, 14.0, 16.0, 20.0, 30.0),
}
#: Texts with fewer words than these bounds form the strata 0 and 1; the others form stratum 2.
LENGTH_BOUNDS = (150, 600)
FALSE_REJECTION = 0.04
ERROR_RATE = 0.05


def with_text_counts(df: DataFrame, name: str, text: str = "text") -> DataFrame:
    """``df`` plus a struct column ``name`` with the counts of each text.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols``
    (characters of ``#*$%&|<>``); ``n_lines`` (lines with a word) and
    ``n_dup_lines`` (those equal to an earlier line); ``n_repeat_words`` (words
    in three-word windows found more than once in the text).
    """
    body, spaced = free_name(df, "_body"), free_name(df, "_spaced")
    words = free_name(df, "_words")
    step = with_computed_once(df, **{body: F.coalesce(F.col(text), F.lit(""))})
    step = with_computed_once(step, **{spaced: F.trim(F.regexp_replace(F.col(body), WHITE_SPACE, " "))})
    step = with_computed_once(step, **{words: F.split(F.col(spaced), " ")})
    word_chars = F.length(F.replace(F.col(spaced), F.lit(" "), F.lit("")))
    empty = F.col(spaced) == ""
    lines = F.filter(F.split(F.col(body), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    line_counts = bind(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    counted = F.struct(
        F.when(empty, 0).otherwise(F.size(words)).cast("long").alias("n_words"),
        word_chars.cast("long").alias("word_chars"),
        F.regexp_count(F.col(body), F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        line_counts.alias("lines"),
        bind(F.col(words), _repeated_window_words).cast("long").alias("n_repeat_words"),
    )
    raw = free_name(df, "_counted")
    step = with_computed_once(step, **{raw: counted})
    c = F.col(raw)
    return step.select(
        *[F.col(f"`{x}`") for x in df.columns],
        F.struct(
            c["n_words"].alias("n_words"),
            c["word_chars"].alias("word_chars"),
            c["n_symbols"].alias("n_symbols"),
            c["lines"]["n"].cast("long").alias("n_lines"),
            (c["lines"]["n"] - c["lines"]["distinct"]).cast("long").alias("n_dup_lines"),
            c["n_repeat_words"].alias("n_repeat_words"),
        ).alias(name),
    )


def _repeated_window_words(words: Column) -> Column:
    """Words covered by the three-word windows that occur at least twice.

    Where some window repeats, the windows are sorted by hash, so that equal
    ones stand side by side: the work grows as n log n, also for a text that
    repeats one word thousands of times.
    """
    last = F.size(words) - 3
    windows = F.when(
        last >= 0,
        F.transform(
            F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
            lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(s: Column) -> Column:
        twice = F.filter(
            s,
            lambda x, j: F.coalesce(x["h"] == F.get(s, j + 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(s, j - 1)["h"], F.lit(False)),
        )
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(bind(F.sort_array(placed), covered))

    return bind(windows, count)


def rates(counts: Column) -> dict[str, Column]:
    """The rate that each rule compares with its cutoff."""
    words = F.greatest(counts["n_words"], F.lit(1))
    return {
        "symbols_per_word": counts["n_symbols"] / words,
        "repeated_word_share": counts["n_repeat_words"] / words,
        "repeated_line_share": counts["n_dup_lines"] / F.greatest(counts["n_lines"], F.lit(1)),
        "mean_word_length": counts["word_chars"] / words,
    }


def stratum(counts: Column) -> Column:
    short, medium = LENGTH_BOUNDS
    return F.when(counts["n_words"] < short, 0).when(counts["n_words"] < medium, 1).otherwise(2)


def binomial_tail(successes: Column, trials: Column, share: float) -> Column:
    """P(X <= successes) for X ~ Binomial(trials, share), summed term by term in logarithms.

    From the mean upwards the tail is at least about one half and never
    significant, so 1 is returned there without summing.
    """
    odds = F.log(F.lit(share / (1 - share)))
    first = trials * F.log(F.lit(1 - share))

    def step(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((trials - i + 1) / i) + odds
        high, low = F.greatest(acc["total"], term), F.least(acc["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    terms = F.when(successes > 0, F.sequence(F.lit(1).cast("long"), F.greatest(successes, F.lit(1)))).otherwise(
        F.array().cast("array<bigint>")
    )
    total = F.aggregate(terms, F.struct(first.alias("term"), first.alias("total")), step, lambda acc: F.exp(acc["total"]))
    return F.when(successes >= trials * share, F.lit(1.0)).otherwise(total)


def choose_cutoffs(
    labelled: DataFrame, counts: str, good: str, false_rejection: float = FALSE_REJECTION, error_rate: float = ERROR_RATE
) -> DataFrame:
    """One row (stratum, rule, cutoff) for each rule with an admissible cutoff in a stratum.

    ``good`` is a boolean column. The allowed false rejection is shared out
    among the rules, and ``error_rate`` among all cutoffs tried in all strata,
    so that all guarantees hold together with probability 1 - ``error_rate``.
    """
    tests = sum(map(len, CUTOFFS.values())) * (len(LENGTH_BOUNDS) + 1)
    share = false_rejection / len(CUTOFFS)
    values = labelled.select(
        stratum(F.col(counts)).alias("stratum"), F.col(good).alias("good"), F.struct(*[v.alias(k) for k, v in rates(F.col(counts)).items()]).alias("rate")
    )
    tried = [(rule, cutoff) for rule, cutoffs in CUTOFFS.items() for cutoff in cutoffs]
    above = F.array(
        *[
            F.struct(
                F.lit(rule).alias("rule"),
                F.lit(cutoff).alias("cutoff"),
                F.count_if(F.col("good") & (F.col("rate")[rule] > cutoff)).alias("good_above"),
                F.count_if(~F.col("good") & (F.col("rate")[rule] > cutoff)).alias("bad_above"),
            )
            for rule, cutoff in tried
        ]
    )
    table_ = values.groupBy("stratum").agg(
        F.count_if(F.col("good")).alias("n_good"), F.count_if(~F.col("good")).alias("n_bad"), above.alias("above")
    )
    rows = table_.select("stratum", "n_good", "n_bad", F.inline("above"))
    gain = F.col("bad_above") / F.greatest(F.col("n_bad"), F.lit(1)) - 10 * F.col("good_above") / F.greatest(F.col("n_good"), F.lit(1))
    admissible = rows.where(
        (F.col("bad_above") > 0) & (binomial_tail(F.col("good_above"), F.col("n_good"), share) <= error_rate / tests)
    )
    return admissible.groupBy("stratum", "rule").agg(F.max_by("cutoff", F.struct(gain, F.col("cutoff"))).alias("cutoff"))


def passes(counts: Column, cutoffs: DataFrame) -> Column:
    """Whether a document passes all chosen rules of its stratum.

    ``cutoffs`` has at most one row for each stratum and rule, a fixed small
    number, and becomes part of the expression.
    """
    rate, failed = rates(counts), F.lit(False)
    for r in cutoffs.collect():
        failed = failed | ((stratum(counts) == r["stratum"]) & (rate[r["rule"]] > r["cutoff"]))
    return ~failed


def base_failure(counts: Column) -> Column:
    """Texts under 50 words, or with more than half of their words in repeated windows."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def with_verdicts(counted: DataFrame, counts: str, labels: DataFrame) -> DataFrame:
    """``counted`` plus booleans ``base_failed`` and ``kept``, under free names.

    ``counts`` names the struct column of ``with_text_counts``. ``labels`` has
    ``doc_id`` and ``quality`` (1 for good, 0 for bad); cutoffs are chosen on it.
    """
    quality = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"))
    labelled = counted.select("doc_id", F.col(counts).alias("counts")).join(quality, "doc_id")
    failed = base_failure(F.col(counts))
    kept = ~failed & passes(F.col(counts), choose_cutoffs(labelled, "counts", "good"))
    return counted.withColumns({free_name(counted, "base_failed"): failed, free_name(counted, "kept"): kept})


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass the base rules and the chosen cutoffs."""
    counts = free_name(documents, "counts")
    # Both the choice of cutoffs and the verdicts read the counts, so they are written once, beside their rows.
    counted = materialize(with_text_counts(documents, counts), "text-counts")
    judged = with_verdicts(counted, counts, labels)
    return judged.where(F.col(judged.columns[-1])).select(*[F.col(f"`{c}`") for c in documents.columns])


def quality_verdicts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    counted = materialize(with_text_counts(documents, "counts").select("doc_id", "counts"), "text-counts")
    judged = with_verdicts(counted, "counts", table(spark, data_dir, "labels"))
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *[F.col("counts")[c].alias(c) for c in fields], "base_failed", "kept")
