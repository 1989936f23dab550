"""Toxic passages by maximum-scoring segments.

Each word has a score: the logarithm of how much likelier it is in toxic than in
other texts, estimated with a Dirichlet prior shaped like the whole vocabulary,
so that rare words need evidence. A word that is too rare for a score of its own
has that of its beginning, which it shares with its other forms. Every other word
costs a little. One linear scan finds all maximal segments, the passages that no
extension or cut improves.

How high a segment must score depends on the length of the text: by
extreme-value theory, chance yields K * n * exp(-lambda * S) segments of score S
in n words of ordinary text. ``lambda`` solves the defining equation for the
word scores, ``K`` is estimated from ordinary texts. The text's score falls with
the number of such segments expected by chance, all its segments taken together.

Word scores come from a bounded sample of labelled documents (``PER_CLASS``),
which also bounds their number. A missing or empty text has no segment and score 0. Repeated rows
are scored one by one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.common import checksum_fold, labelled_sample, table
from linewise.session import materialize

PER_CLASS = 4000
#: Letters of the beginnings that stand for rare words.
BEGINNINGS = (5, 4)
#: What a word without a score costs, and the weight of the prior in texts.
WORD_COST = 0.2
PRIOR_TEXTS = 20.0
#: The least log-odds ratio that counts; smaller ones tell topics and languages apart rather than toxic passages.
MIN_RATIO = 2.0
#: Standard errors by which a log-odds ratio must exceed zero to count.
MIN_DEVIATION = 3.0
#: Toxic texts that must hold a word or beginning.
MIN_TEXTS = 3
WORD = re.compile(r"\w+")


def forms(word: str) -> list[str]:
    """The word and its beginnings, longest first."""
    return [word, *[f"{word[:n]}*" for n in BEGINNINGS if len(word) > n]]


def word_scores(known: DataFrame) -> tuple[dict[str, float], float]:
    """Score of each telling word or beginning, and ``lambda``; ``known`` has ``text`` and ``label`` (1 for toxic)."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part, found = batch.slice(i, 256), []
                for text, label in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    every = WORD.findall((text or "").lower())
                    found += [(f, label, 1) for f in {f for w in set(every) for f in forms(w)}]
                    found.append(("", label, len(every)))  # the length of the text
                columns = [pa.array(c, k) for c, k in zip(zip(*found), (pa.string(), pa.int32(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["word", "label", "n"])

    sizes = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    counts = known.select("text", "label").mapInArrow(words, "word string, label int, n bigint").groupBy("word")
    counts = counts.agg(F.sum(F.col("label") * F.col("n")).alias("toxic"), F.sum("n").alias("all"))
    likelier = (F.col("toxic") >= MIN_TEXTS) & (F.col("toxic") * other > (F.col("all") - F.col("toxic")) * toxic)
    scores, chance, length = {}, [], 1.0
    for r in counts.where(likelier | (F.col("word") == "")).collect():
        if not r["word"]:
            length = max(1.0, (r["all"] - r["toxic"]) / max(other, 1))
            continue
        prior = PRIOR_TEXTS * r["all"] / (toxic + other)
        a, b = r["toxic"] + prior, r["all"] - r["toxic"] + prior
        rest_a, rest_b = toxic + PRIOR_TEXTS - a, other + PRIOR_TEXTS - b
        ratio = math.log(a / max(rest_a, 0.5)) - math.log(b / max(rest_b, 0.5))
        if ratio > max(MIN_RATIO, MIN_DEVIATION * math.sqrt(1 / a + 1 / b)):
            scores[r["word"]] = ratio
            chance.append((ratio, (r["all"] - r["toxic"] + 0.5) / max(other, 1)))
    return scores, decay(chance, length)


def decay(chance: list[tuple[float, float]], words_per_text: float) -> float:
    """The positive ``x`` with E[exp(x * score)] = 1 for a word of ordinary text; ``chance`` has (score, texts with the word)."""
    if not chance:
        return 1.0
    s, p = np.array(chance).T
    p = p / words_per_text

    def excess(x: float) -> float:
        return float((p * np.exp(np.minimum(x * s, 500))).sum() + (1 - p.sum()) * math.exp(-x * WORD_COST)) - 1

    low, high = 1e-6, 1.0
    while excess(high) < 0:
        high *= 2
    for _ in range(60):  # bisection to the last bit
        mid = (low + high) / 2
        low, high = (mid, high) if excess(mid) < 0 else (low, mid)
    return high


def maximal_segments(values: list[tuple[int, float]], cost: float = WORD_COST) -> list[tuple[float, int, int]]:
    """All maximal scoring segments (score, first word, last word); ``values`` has the scored words by position, others cost ``cost``.

    The scan keeps candidate segments with the running total before and after
    each; a new one is joined with an earlier one when that raises both ends.
    Each candidate remembers the nearest one that began lower, so no search
    looks at a candidate twice and the time is linear.
    """
    found: list[tuple[float, float, int, int, int]] = []  # total before, total after, first, last, nearest lower one
    total, last = 0.0, -1
    for at, value in values:
        total -= cost * (at - last - 1)
        segment = (total, total + value, at, at)
        total, last = total + value, at
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= segment[0]:
                j = found[j][4]
            if j < 0 or found[j][1] >= segment[1]:
                found.append((*segment, j))
                break
            segment = (found[j][0], segment[1], found[j][2], segment[3])
            del found[j:]
    return [(b - a, first, end) for a, b, first, end, _ in found]


class Toxicity:
    """Word scores and the extreme-value parameters that turn segments into a text's score."""

    def __init__(self, scores: dict[str, float], decay_: float, log_k: float = 0.0, line: float = 0.0):
        self.scores, self.decay, self.log_k, self.line = scores, decay_, log_k, line

    def segments(self, text: str | None) -> tuple[int, list[tuple[float, int, int]]]:
        """Number of words, and the maximal segments."""
        words = WORD.findall((text or "").lower())
        value = {w: next((self.scores[f] for f in forms(w) if f in self.scores), None) for w in set(words)}
        return len(words), maximal_segments([(i, v) for i, v in enumerate(map(value.__getitem__, words)) if v is not None])

    def surprise(self, text: str | None) -> float | None:
        """Minus the logarithm of the number of such segments expected by chance, over the whole text; None without a segment."""
        n, found = self.segments(text)
        if not found:
            return None
        # Segments that chance explains add nothing; the others add up.
        each = [self.decay * s - self.log_k - math.log(n) for s, _, _ in found]
        return sum(e for e in each if e > 0) or max(each)

    def score(self, text: str | None) -> float:
        s = self.surprise(text)
        return 0.0 if s is None else 1 / (1 + math.exp(-max(-30.0, min(30.0, s - self.line))))


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Toxicity:
    """The model for ``labels.toxic``."""
    known = materialize(labelled_sample(documents, labels, "toxic", per_class).select("text", "label"), "labelled-texts")
    model = Toxicity(*word_scores(known))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for t, y in zip(batch.column(0), batch.column(1).to_pylist()):
                n, found = model.segments(t.as_py())
                rows.append((y, n, max((s for s, _, _ in found), default=None)))
            y, n, best = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(y, pa.int32()), pa.array(n, pa.int32()), pa.array(best, pa.float64())], names=["label", "n", "best"])

    seen = known.select("text", "label").mapInArrow(measure, "label int, n int, best double").where("n > 0").toPandas()
    ordinary = seen[seen["label"] == 0]
    if len(ordinary) and ordinary["best"].notna().any():
        # In ordinary text, segments above S are as many as expected by chance: read K off at the median of the best scores.
        level = ordinary["best"].median()
        above = -math.log(max(1e-9, 1 - (ordinary["best"] >= level).mean()))
        model.log_k = math.log(above) + model.decay * level - math.log(ordinary["n"].mean())
    share = labels.where(F.col("toxic").isin(0, 1)).agg(F.avg("toxic")).first()[0] or 0.0
    model.line = _best_line(known, model, share)
    return model


def _best_line(known: DataFrame, model: Toxicity, toxic_share: float) -> float:
    """The surprise above which calling a text toxic makes the fewest errors on the labelled texts."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s = [model.surprise(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(s, pa.float64())], names=["label", "surprise"])

    seen = known.select("text", "label").mapInArrow(measure, "label int, surprise double").toPandas()
    toxic, other = (seen.loc[seen["label"] == y, "surprise"].fillna(-np.inf).to_numpy() for y in (1, 0))
    levels = np.unique(seen["surprise"].dropna().to_numpy())
    if not len(toxic) or not len(other) or not len(levels):
        return 0.0
    cuts = (levels[:-1] + levels[1:]) / 2 if len(levels) > 1 else levels
    toxic, other = np.sort(toxic), np.sort(other)
    missed = np.searchsorted(toxic, cuts) / len(toxic)
    wrong = 1 - np.searchsorted(other, cuts) / len(other)
    return float(cuts[int(np.argmin(toxic_share * missed + (1 - toxic_share) * wrong))])


def score_toxicity(documents: DataFrame, model: Toxicity, key: str = "doc_id") -> DataFrame:
    """(``key``, ``score``, ``passages``) for each row; ``passages`` lists the segments that chance does not explain.

    A passage has its score and the numbers of its first and last word, from 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("gain", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32())]))
        for batch in batches:
            scores, passages = [], []
            for t in batch.column(1):
                n, found = model.segments(t.as_py())
                scores.append(model.score(t.as_py()) if found else 0.0)
                telling = [s for s in found if model.decay * s[0] > model.log_k + math.log(n)]
                passages.append([{"gain": g, "first_word": a, "last_word": b} for g, a, b in telling])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(passages, kind)], names=[key, "score", "passages"])

    rows = documents.select(key, "text")
    passage = "array<struct<gain:double,first_word:int,last_word:int>>"
    return rows.mapInArrow(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, score double, passages {passage}")


def document_toxicity_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = checksum_fold(F.col("doc_id"), 5) == 0
    scored = score_toxicity(documents, fit_toxicity(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
