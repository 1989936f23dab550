"""Hard negatives for contrastive training, by exact integer similarity.

Every anchor is compared with all vectors. Its positives are the most similar
other rows of its label; the hard negatives of a positive are the most similar
rows of other labels whose score lies in a window below the positive's.

Components are scaled and rounded down to integers, so scores are exact and the
same for any order of summing. Anchors and candidates are multiplied tile by tile
with Strassen's recursion (seven products of half the size instead of eight; odd
sides are padded with zeros). A task keeps the best rows of each anchor, then of
each anchor and positive, as small heaps, which are merged across tasks. Anchors
come in groups of about ``ANCHORS_PER_PASS``, the only rows sent to all tasks.

Rows without an id or a label, without a vector or with a missing or non-finite
component take no part. Shorter vectors count as padded with zeros; an empty one
scores 0. Rows that repeat an id are candidates of their own, but never for an
anchor of this id, which is searched once. Scores must stay below 2**56. Other
columns play no part.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.operators.ordering import top_k_per_group
from linewise.session import fresh_folder

ANCHORS_PER_PASS = 4096
#: Rows and columns of a tile of scores.
TILE = (512, 2048)
#: Strassen's recursion ends at products with a side of this length.
LEAF = 16
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of two int64 matrices."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return a @ b
    if m % 2 or k % 2 or n % 2:
        return strassen(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))))[:m, :n]
    a11, a12, a21, a22 = a[: m // 2, : k // 2], a[: m // 2, k // 2 :], a[m // 2 :, : k // 2], a[m // 2 :, k // 2 :]
    b11, b12, b21, b22 = b[: k // 2, : n // 2], b[: k // 2, n // 2 :], b[k // 2 :, : n // 2], b[k // 2 :, n // 2 :]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((m, n), np.int64)
    out[: m // 2, : n // 2] = p1 + p4 - p5 + p7
    out[: m // 2, n // 2 :] = p3 + p5
    out[m // 2 :, : n // 2] = p2 + p4
    out[m // 2 :, n // 2 :] = p1 - p2 + p3 + p6
    return out


def first_in_rows(scores: np.ndarray, eligible: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest eligible scores of each row; of equal ones the leftmost."""
    if scores.shape[1] > k:
        ranked = np.where(eligible, scores, np.iinfo(np.int64).min)
        least = np.partition(ranked, -k, axis=1)[:, -k, None]
        above, tied = eligible & (ranked > least), eligible & (ranked == least)
        eligible = above | (tied & (np.cumsum(tied, axis=1) <= k - above.sum(axis=1, keepdims=True)))
    return np.nonzero(eligible)


@dataclass
class Heaps:
    """The best (score, id) of each slot: the highest scores first, then the smallest ids."""

    k: int
    slot: np.ndarray
    score: np.ndarray
    id: np.ndarray

    @classmethod
    def empty(cls, k: int) -> Heaps:
        return cls(k, *(np.empty(0, np.int64) for _ in range(3)))

    def add(self, slot: np.ndarray, score: np.ndarray, id_: np.ndarray) -> None:
        slot, score, id_ = (np.concatenate(x) for x in ((self.slot, slot), (self.score, score), (self.id, id_)))
        order = np.lexsort((id_, ~score, slot))
        in_order = slot[order]
        order = order[np.arange(len(order)) - np.searchsorted(in_order, in_order) < self.k]
        self.slot, self.score, self.id = slot[order], score[order], id_[order]


@dataclass
class Vectors:
    """Ids, labels and integer vectors of a batch of rows, in the order of their ids."""

    id: np.ndarray
    label: np.ndarray
    matrix: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch | pa.Table, width: int) -> Vectors:
        ids, labels, vectors = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in batch.columns[:3])
        sizes = np.diff(vectors.offsets.to_numpy())
        matrix = np.zeros((len(sizes), width), np.int64)
        matrix[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
        id_, label = ids.to_numpy(), labels.to_numpy()
        order = np.argsort(id_, kind="stable")
        return cls(id_[order], label[order], matrix[order])

    def rows(self, which) -> Vectors:
        return Vectors(self.id[which], self.label[which], self.matrix[which])


def integer_vectors(df: DataFrame, is_anchor: Column, key: str, vector: str, label: str) -> DataFrame:
    """(id, label, vector, anchor) of the rows that take part, components as floor(256 * x)."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False)))
    return rows.select(
        F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * 256)).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))


def _searched(rows: DataFrame, width: int, k: int, search: Callable[[Vectors, Heaps], None]) -> DataFrame:
    """(slot, score, id): what ``search`` finds in the rows of each task, at most ``k`` for each slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Heaps.empty(k)
        for batch in batches:
            for i in range(0, batch.num_rows, TILE[1]):
                search(Vectors.read(batch.slice(i, TILE[1]), width), best)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.slot, best.score, best.id)], names=["slot", "score", "id"])

    found = rows.select("id", "label", "vector").mapInArrow(run, "slot bigint, score bigint, id bigint")
    return top_k_per_group(found, ["slot"], [F.col("score").desc(), F.col("id").asc()], k)


def find_positives(anchors: Vectors, k: int) -> Callable[[Vectors, Heaps], None]:
    """Search for the best other rows of each anchor's label; the slot is the anchor's place."""

    def search(rows: Vectors, best: Heaps) -> None:
        for label in np.intersect1d(anchors.label, rows.label):
            same, mine = rows.rows(rows.label == label), np.flatnonzero(anchors.label == label)
            for i in range(0, len(mine), TILE[0]):
                part = mine[i : i + TILE[0]]
                scores = strassen(anchors.matrix[part], same.matrix.T)
                at, column = first_in_rows(scores, anchors.id[part, None] != same.id, k)
                best.add(part[at], scores[at, column], same.id[column])

    return search


def find_negatives(anchors: Vectors, positive: np.ndarray, known: np.ndarray, k: int, window: tuple[int, int]) -> Callable[[Vectors, Heaps], None]:
    """Search for the best rows of other labels in the score window of each positive.

    ``positive`` has the scores of each anchor's positives, as far as ``known``.
    The slot is the place of the positive in this table, counted row by row.
    """
    low, high = window

    def search(rows: Vectors, best: Heaps) -> None:
        for i in range(0, len(anchors.id), TILE[0]):
            part = slice(i, i + TILE[0])
            scores = strassen(anchors.matrix[part], rows.matrix.T)
            other = anchors.label[part, None] != rows.label
            for p in range(positive.shape[1]):
                limit = positive[part, p, None]
                inside = other & known[part, p, None] & (100 * scores >= low * limit) & (100 * scores <= high * limit)
                at, column = first_in_rows(scores, inside, k)
                best.add((at + i) * positive.shape[1] + p, scores[at, column], rows.id[column])

    return search


def mine_hard_negatives(
    df: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100),
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``is_anchor`` holds.

    ``window`` is the range of a negative's score in percent of its positive's.
    """
    spark = df.sparkSession
    rows = integer_vectors(df, is_anchor, key, vector, label)
    width, n_anchors = rows.agg(F.max(F.size("vector")), F.count_if("anchor")).first()
    passes = math.ceil(n_anchors / ANCHORS_PER_PASS)
    out = fresh_folder(spark, "hard-negatives")
    spark.createDataFrame([], RESULT).write.parquet(out)
    for i in range(passes):
        group = rows.where(F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(passes)) == i)).dropDuplicates(["id"])
        anchors = Vectors.read(group.select("id", "label", "vector").toArrow(), width)
        # At most a few rows for each anchor of the group.
        found = _searched(rows, width, positives, find_positives(anchors, positives)).toPandas()
        score, known = np.zeros((len(anchors.id), positives), np.int64), np.zeros((len(anchors.id), positives), bool)
        place = found["slot"].to_numpy() * positives + found["rank"].to_numpy() - 1
        score.flat[place], known.flat[place] = found["score"], True
        pairs = spark.createDataFrame(
            list(zip(place.tolist(), anchors.id[found["slot"]].tolist(), found["id"].tolist(), found["score"].tolist())),
            "slot bigint, anchor_id bigint, positive_id bigint, positive_score bigint")
        hard = _searched(rows, width, negatives, find_negatives(anchors, score, known, negatives, window))
        hard.join(F.broadcast(pairs), "slot").select(
            "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(out)
    return spark.read.schema(RESULT).parquet(out)
