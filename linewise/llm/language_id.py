"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors of hashed letter groups (one to three letters,
word edges included), of length one. Each language is represented by several
centroids, found by clustering, so that a language with distinct styles is not
averaged into one point. A text gets the language of the most similar centroid;
it counts as rejected when it is further from that centroid than nearly all
training texts are from theirs.

Document frequencies are counted over all texts that may be learned from. The
centroids are fitted on a bounded sample of each language (``PER_LANGUAGE``).
A text that is missing or holds no letter gets ``und`` and score 0. Repeated
rows are judged one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.common import checksum_fold, sample_per_class, table

DIMENSIONS = 4096
PER_LANGUAGE = 1000
CENTROIDS = 4
#: Share of the training texts that lie beyond the rejection distance of their centroid.
REJECTED_SHARE = 0.005
UNKNOWN = "und"

_LETTERS = np.array([chr(c).isalpha() for c in range(0x10000)])
# Halves of characters beyond the first plane, which are no letters where ``letter_groups`` has replaced the others.
_LETTERS[0xD800:0xE000] = True
_BEYOND = re.compile("[\U00010000-\U0010ffff]")


def letter_groups(text: str | None) -> np.ndarray | None:
    """Counts of the hashed letter groups of a text, or None if it has no letter."""
    text = (text or "").lower()
    if not text.isascii():
        text = _BEYOND.sub(lambda m: m[0] if m[0].isalpha() else " ", text)
    codes = np.frombuffer(text.encode("utf-16-le", "surrogatepass"), np.uint16)
    letter = _LETTERS[codes]
    if not letter.any():
        return None
    # One edge mark stands for each run of other characters, and for the ends of the text.
    codes = np.where(letter, codes, 0)[letter | np.append(True, letter[:-1])]
    c = np.concatenate(([0], codes, [0])).astype(np.uint32)
    one = c * np.uint32(2654435761)
    two = one[:-1] ^ (c[1:] * np.uint32(2246822519))
    three = two[:-1] ^ (c[2:] * np.uint32(3266489917))
    hashes = np.concatenate([one, two * np.uint32(668265263), three * np.uint32(374761393)])
    return np.bincount(hashes >> np.uint32(20), minlength=DIMENSIONS)


def _vectors(counts: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    v = np.log1p(np.stack(counts).astype(np.float32)) * idf
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)


def inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """IDF weights from all rows of ``texts`` (one string column)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for t in batch.column(0):
                g = letter_groups(t.as_py())
                if g is not None:
                    seen += g > 0
                    n += 1
        yield pa.RecordBatch.from_pydict({"slot": np.arange(-1, DIMENSIONS, dtype=np.int32), "n": np.append(n, seen)})

    rows = texts.mapInArrow(count, "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    frequency = np.zeros(DIMENSIONS + 1)
    for r in rows:  # one row per dimension
        frequency[r["slot"] + 1] = r["n"]
    return np.log((1 + frequency[0]) / (1 + frequency[1:])).astype(np.float32) + 0.1


def cluster(vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of length one, and for each the similarity below which a text is rejected."""
    picks = [0]
    while len(picks) < min(k, len(vectors)):  # start from texts far from each other
        picks.append(int((vectors @ vectors[picks].T).max(axis=1).argmin()))
    centres, before = vectors[picks], None
    while True:
        near = (vectors @ centres.T).argmax(axis=1)
        if before is not None and (near == before).all():
            break
        before = near
        sums = np.stack([vectors[near == i].sum(axis=0) if (near == i).any() else centres[i] for i in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    own = (vectors * centres[near]).sum(axis=1)
    limits = [np.quantile(own[near == i], REJECTED_SHARE) if (near == i).any() else 1.0 for i in range(len(centres))]
    return centres, np.array(limits)


def fit_centroids(known: DataFrame, per_language: int = PER_LANGUAGE, centroids: int = CENTROIDS) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """(idf, language of each centroid, centroids, rejection limits) learned from ``text``, ``lang`` and ``doc_id`` of ``known``."""
    idf = inverse_document_frequencies(known.select("text"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        counts = [g for g in map(letter_groups, group["text"]) if g is not None]
        if not counts:
            return pd.DataFrame({"lang": [], "centre": [], "limit": []})
        centres, limits = cluster(_vectors(counts, idf), centroids)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": list(centres.astype(float)), "limit": limits})

    sample = sample_per_class(known, "lang", "doc_id", per_language)
    found = sample.groupBy("lang").applyInPandas(fit, "lang string, centre array<double>, limit double").toPandas()
    found = found.sort_values(["lang", "limit"], kind="stable")
    centres = np.array(found["centre"].tolist(), np.float32).reshape(-1, DIMENSIONS)
    return idf, found["lang"].tolist(), centres, found["limit"].to_numpy()


def predict_language(texts: DataFrame, model: tuple, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``lang_pred``, ``score``, ``rejected``) for each row; the score is the cosine to the nearest centroid."""
    idf, langs, centres, limits = model
    names = np.array([*langs, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                counts = [letter_groups(t.as_py()) for t in part.column(1)]
                best, score = np.full(len(counts), len(langs)), np.zeros(len(counts))
                at = [j for j, c in enumerate(counts) if c is not None]
                if at and langs:
                    near = _vectors([counts[j] for j in at], idf) @ centres.T
                    best[at], score[at] = near.argmax(axis=1), near.max(axis=1).clip(0, 1)
                rejected = score < np.append(limits, 2.0)[best]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names[best], pa.string()), pa.array(score), pa.array(rejected)],
                    names=[key, "lang_pred", "score", "rejected"],
                )

    rows = texts.select(key, text)
    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, lang_pred string, score double, rejected boolean")


def document_languages_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those outside the held-out third."""
    documents = table(spark, data_dir, "documents")
    held_out = checksum_fold(F.col("doc_id"), 3) == 1
    known = documents.where(~held_out & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    found = predict_language(documents, fit_centroids(known))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
