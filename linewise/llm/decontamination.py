"""Finding passages of benchmark items in documents, with some words replaced.

Spaced seeds: a mask lays over a run of words and picks some of them; the hash
of the picked words does not change when a skipped word is replaced. Seeds of
all documents are looked up among the seeds of the benchmark. Each hit fixes an
alignment of the item with the document, along which the words are then
compared one by one. An item is reported when the best stretch of the alignment
holds enough equal words and at most about one replaced word in three. Only
documents with a hit are read again for that, and of their words only those
beside the item are kept.

Words are runs of letters and digits, lower-cased. A missing text has
no words. Items shorter than a mask are too short to tell a copy from chance
and are not searched. Repeated rows of a document are searched as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.common import bind, free_name, spaced_words, table
from linewise.operators.columns import with_computed_once
from linewise.session import materialize

#: Masks over runs of words; 1 marks the words that are compared, in two groups of three.
MASKS = ("1110111", "11100111")
GROUP = 3
SPAN = max(map(len, MASKS))
#: Words that must agree in the best stretch of an alignment.
MIN_EQUAL_WORDS = 10
#: What a differing word costs, in equal words: stretches with over two thirds equal words gain.
MISMATCH_COST = 2
#: Most benchmark seeds, or ids of documents with a hit, that are sent to every executor (24 bytes each); above it both sides are shuffled.
BROADCAST_SEEDS = 1_000_000


def _words(text: Column) -> Column:
    return F.split(F.trim(F.lower(spaced_words(text))), " ")


def _starts(words: Column, width: int) -> Column:
    last = F.size(words) - width
    return F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))


def seed_table(df: DataFrame, key: str, text: str) -> DataFrame:
    """One row (``key``, ``n_words``, ``seed``, ``at``) for each seed of each text; ``at`` is the word where it starts.

    Groups of three words are hashed once; the seed of a mask combines the
    hashes of its two groups.
    """
    words = with_computed_once(df.select(F.col(key), F.col(text).alias("_text")), _words=_words(F.col("_text")))
    groups = bind(
        F.col("_words"),
        lambda w: F.transform(_starts(w, GROUP), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(GROUP)])),
    )
    hashed = with_computed_once(words.select(key, "_words"), _groups=groups)
    n_starts = F.greatest(F.size("_groups") + GROUP - SPAN, F.lit(0))
    first = F.slice("_groups", 1, n_starts)

    def of_mask(groups: Column, number: int, mask: str) -> Column:
        return F.transform(first, lambda g, i: F.xxhash64(F.lit(number), g, F.get(groups, i + len(mask) - GROUP)))

    seeds = bind(F.col("_groups"), lambda g: F.concat(*[of_mask(g, n, mask) for n, mask in enumerate(MASKS)]))
    placed = hashed.select(key, n_starts.alias("_n"), F.posexplode(seeds).alias("_at", "seed"))
    return placed.select(key, (F.col("_n") + SPAN - 1).alias("n_words"), "seed", (F.col("_at") % F.col("_n")).alias("at"))


def best_stretch(equal_at: Column) -> Column:
    """The best stretch of an item: struct (equal, start), from the sorted numbers of its words that the document has too.

    An equal word gains one, and a word between two of them costs
    ``MISMATCH_COST``; a stretch starts afresh where the gain would not be positive.
    """
    zero = F.lit(0)
    names = ("last", "gain", "equal", "start", "best_gain", "best_equal", "best_start")

    def step(acc: Column, at: Column) -> Column:
        carried = acc["gain"] - MISMATCH_COST * (at - acc["last"] - 1)

        def extend(left: Column) -> Column:
            gain = F.greatest(left, zero) + 1
            equal = F.when(left > 0, acc["equal"]).otherwise(zero) + 1
            start = F.when(left > 0, acc["start"]).otherwise(at)
            best = gain > acc["best_gain"]
            now = (at, gain, equal, start)
            top = [F.when(best, x).otherwise(acc[n]) for x, n in zip((gain, equal, start), names[4:])]
            return F.struct(*[x.alias(n) for x, n in zip((*now, *top), names)])

        return bind(carried, extend)

    state = F.struct(*[(F.lit(-1) if n == "last" else zero).alias(n) for n in names])
    return F.aggregate(equal_at, state, step, lambda a: F.struct(a["best_equal"].alias("equal"), a["best_start"].alias("start")))


def benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row for each document and benchmark item that share a passage.

    Columns: ``key``; ``item_id``; ``equal_words`` in the best stretch;
    ``item_words``; ``share``, their ratio; ``first_word``, where the stretch
    starts in the document.
    """
    items = benchmark.select(F.col(item).alias("item_id"), F.col(item_text).alias("_item_text"))
    known = seed_table(items, "item_id", "_item_text").withColumnsRenamed({"at": "item_at", "n_words": "item_words"})
    known = materialize(known.distinct(), "benchmark-seeds")
    items = items.select(F.col("item_id").alias("_id"), _words(F.col("_item_text")).alias("_item")).distinct()
    if known.count() <= BROADCAST_SEEDS:
        known, items = F.broadcast(known), F.broadcast(items)
    # Documents without an id cannot be reported.
    rows = documents.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    hits = seed_table(rows, "_key", "_text").join(known, "seed")
    hits = hits.select("_key", "item_id", "item_words", (F.col("at") - F.col("item_at")).alias("offset")).distinct()
    hits = materialize(hits.groupBy("_key").agg(F.collect_list(F.struct("item_id", "item_words", "offset")).alias("hits")), "seed-hits")
    ids = hits.select("_key")
    if hits.count() <= BROADCAST_SEEDS:
        ids = F.broadcast(ids)
    again = with_computed_once(rows.join(ids, "_key", "left_semi").join(hits, "_key"), _words=_words(F.col("_text")))
    placed = again.select("_key", "_words", F.inline("hits"))
    first = F.greatest("offset", F.lit(0))
    beside = placed.select("_key", "item_id", "item_words", "offset", F.slice("_words", first + 1, F.col("item_words")).alias("_beside"))
    beside = beside.join(items, F.col("item_id").eqNullSafe(F.col("_id")) & (F.col("item_words") == F.size("_item")))
    places = F.sequence(F.lit(0), F.col("item_words") - 1)
    equal_at = F.filter(places, lambda i: F.get("_beside", F.col("offset") - first + i) == F.get("_item", i))
    compared = beside.select("_key", "item_id", "item_words", "offset", equal_at.alias("equal_at"))
    compared = with_computed_once(compared, found=best_stretch(F.col("equal_at")))
    # Of several copies of an item in a document, the fullest and then the first is reported.
    best = F.max(F.struct(F.col("found.equal").alias("equal"), (-F.col("offset") - F.col("found.start")).alias("minus_first")))
    return (
        compared.where(F.col("found.equal") >= MIN_EQUAL_WORDS)
        .groupBy("_key", "item_id", "item_words")
        .agg(best.alias("b"))
        .select(
            F.col("_key").alias(key),
            "item_id",
            F.col("b.equal").alias("equal_words"),
            "item_words",
            (F.col("b.equal") / F.col("item_words")).alias("share"),
            (-F.col("b.minus_first")).alias("first_word"),
        )
    )


def without_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that share no passage with a benchmark item."""
    found = free_name(documents, "found_id")
    leaked = benchmark_overlaps(documents, benchmark).select(F.col("doc_id").alias(found)).distinct()
    return documents.join(leaked, documents["doc_id"] == leaked[found], "left_anti")


def benchmark_overlaps_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of benchmark items in all documents."""
    return benchmark_overlaps(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
