"""How document filters overlap: what each removes alone, together and in every order.

Each document is reduced to a mask of the filters it fails. Counts per mask add up,
so every order of the filters is read off one small table, without filtering again.

One filter drops exact repeats of earlier texts. Only texts that may repeat are
shuffled: a first pass counts text hashes in a counting Bloom filter, whose
partial sketches are merged. A text with a counter of one is unique for certain.
The others are compared in full, and all but the smallest id of each text are
repeats. The sketch has about eight counters for each text and at most
``MOST_COUNTERS``; in a fuller one more texts are compared, with the same result.

A missing text is an empty one: it has no words, and repeats other empty texts.
A row without an id repeats nothing. Rows with the same id and text do not repeat
each other. Texts of any length are read whole. Columns of other names play no part.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.common import table
from linewise.session import materialize

#: The filters, each a bit of the mask in this order.
FILTERS = "ABCDE"
REPEATS = 1 << FILTERS.index("E")
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"

MOST_COUNTERS = 1 << 27
#: Counters per row of a sketch, and partial sketches at most.
SEGMENT = 1 << 22
SKETCHES = 64


def _text_mask(text: bytes, n_chars: int) -> int:
    """Which filters a text fails by itself: A few words, B repetitive words, C capitals, D symbols."""
    words = text.split()  # of bytes: at ASCII white space only
    failed = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * (len(text) - len(text.translate(None, CAPITALS))) > MOST_CAPITALS_PERCENT * n_chars,
        len(text.translate(None, SYMBOLS)) < len(text),
    )
    return sum(1 << i for i, f in enumerate(failed) if f)


def text_masks(documents: DataFrame, part: Column) -> DataFrame:
    """(doc_id, part, h, mask): the hash of each text and the filters that it fails by itself."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", part.alias("part"), F.xxhash64(text).alias("h"), text.alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(3)
            sizes = pc.utf8_length(texts).to_pylist()
            mask = [_text_mask(t.as_buffer().to_pybytes(), n) for t, n in zip(texts, sizes)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(mask, pa.int32())], names=["doc_id", "part", "h", "mask"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, part string, h bigint, mask int")


def _counters(h: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two counters of each hash, in a sketch of ``size``, a power of two."""
    return h & (size - 1), (h >> 32) & (size - 1)


def repeat_sketch(hashes: DataFrame, size: int) -> np.ndarray:
    """Counts of the hashes ``h``, up to two, in ``size`` counters packed as two planes of bits: some, and several."""
    step = min(size, SEGMENT)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.uint8)
        for batch in batches:
            at, n = np.unique(np.concatenate(_counters(batch.column(0).to_numpy(), size)), return_counts=True)
            counts[at] = np.minimum(counts[at] + n, 2)
        for i in range(0, size, step):
            planes = [np.packbits(counts[i : i + step] >= n).tobytes() for n in (1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array([i // step]), *[pa.array([p], pa.binary()) for p in planes]], names=["segment", "some", "several"])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        some, several = np.frombuffer(parts["some"].iloc[0], np.uint8), np.frombuffer(parts["several"].iloc[0], np.uint8)
        for a, b in zip(parts["some"].iloc[1:], parts["several"].iloc[1:]):
            a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
            some, several = some | a, several | b | (some & a)
        return pd.DataFrame({"segment": [parts["segment"].iloc[0]], "several": [several.tobytes()]})

    partial = hashes.select("h").coalesce(SKETCHES).mapInArrow(count, "segment bigint, some binary, several binary")
    merged = partial.groupBy("segment").applyInPandas(merge, "segment bigint, several binary").collect()
    planes = {r["segment"]: r["several"] for r in merged}
    return np.frombuffer(b"".join(planes.get(i, bytes(step // 8)) for i in range(size // step)), np.uint8)


def may_repeat(several: np.ndarray, size: int):
    """A function of a hash column: false where the text is unique for certain."""

    @F.pandas_udf("boolean")
    def test(h: pd.Series) -> pd.Series:
        found = np.ones(len(h), bool)
        for at in _counters(h.to_numpy(), size):
            found &= (several[at >> 3] >> (7 - (at & 7)) & 1).astype(bool)
        return pd.Series(found)

    return test


def with_repeats(documents: DataFrame, masks: DataFrame) -> DataFrame:
    """``masks`` with the repeat filter's bit set for texts that equal the text of a smaller id."""
    size = 1 << int(np.clip(8 * masks.count(), 1 << 16, MOST_COUNTERS)).bit_length() - 1
    test = may_repeat(repeat_sketch(masks, size), size)
    text = F.coalesce("text", F.lit(""))
    suspects = documents.select("doc_id", F.xxhash64(text).alias("h"), text.alias("text")).where(test("h"))
    firsts = suspects.groupBy("h", "text").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "h", F.lit(True).alias("first"))
    repeat = test("h") & F.col("first").isNull() & F.col("doc_id").isNotNull()
    return masks.join(firsts.distinct(), ["doc_id", "h"], "left").withColumn("mask", F.col("mask") + F.when(repeat, REPEATS).otherwise(0))


def mask_counts(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, n, good, toxic): documents per mask, and those labelled good or toxic."""
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")]
    return masks.join(known, "doc_id", "left").groupBy("part", "mask").agg(F.count(F.lit(1)).alias("n"), *sums)


def order_effects(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each step of every order of ``filters`` removes, from counts per mask.

    ``shapley`` adds up what a filter removes over all orders: of the filters that
    a document fails, each comes first in the same number of them.
    """
    steps = [
        {"filter_order": "".join(order), "step": i + 1, "bit": 1 << filters.index(f), "before": sum(1 << filters.index(x) for x in order[:i])}
        for order in permutations(filters)
        for i, f in enumerate(order)
    ]
    every = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,bit:int,before:int>>")
    mask, bit, n = F.col("mask"), F.col("bit"), F.col("n")
    fails, earlier = mask.bitwiseAND(bit) != 0, mask.bitwiseAND(F.col("before")) != 0

    def total(which: Column, amount: Column = n) -> Column:
        return F.sum(F.when(which, amount).otherwise(0)).cast("bigint")

    return counts.select("*", F.inline(every)).groupBy("part", "filter_order", "step").agg(
        total(~fails & ~earlier).alias("kept"),
        total(fails & ~earlier).alias("removed"),
        total(fails & earlier).alias("redundant"),
        total(mask == bit).alias("unique_fails"),
        total(fails & ~earlier, F.col("good")).alias("good_lost"),
        total(fails & ~earlier, F.col("toxic")).alias("toxic_lost"),
        total(fails, n * F.lit(factorial(len(filters))) / F.bit_count("mask")).alias("shapley"),
    )


def audit_filters(documents: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """One row per ``part``, order of the filters and step: documents kept, removed, redundant and lost."""
    masks = materialize(text_masks(documents, part), "filter-masks")
    return order_effects(mask_counts(with_repeats(documents, masks), labels))


def filter_interactions_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents by language."""
    documents, labels = (table(spark, data_dir, name) for name in ("documents", "labels"))
    return audit_filters(documents, labels, F.coalesce("lang", F.lit("")))
