"""A quality score learned from preferences between documents.

A Bradley-Terry model: the probability that one document is preferred to
another is the logistic function of the difference of their scores, and a score
is a weighted sum of features of the text. The weights minimise the logistic
loss over all pairs of a good and a bad labelled document. The line between good
and bad is drawn where it misjudges the fewest labelled documents, and scores are
moved so that this line lies at ``THRESHOLD``.

Every labelled document takes part. The pairs are not listed: documents whose
scores lie in the same narrow interval share their weight in a pair, so counts and
sums of each interval are enough for the loss of all pairs.
A missing text counts as an empty one, which has features and a score like any
other. Without labels of both classes every score is ``THRESHOLD``. Repeated
rows are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.common import checksum_fold, table
from linewise.session import materialize

THRESHOLD = 0.7
#: Score intervals per unit, and the score beyond which all documents share one.
INTERVALS, FARTHEST = 32, 30
SYMBOLS = b"#*$%&|<>"
DIGITS = b"0123456789"
MARKS = b".,;:!?"
WHITE = b" \t\n\r\x0b\x0c"


def text_features(text: str | None) -> list[float]:
    """Length, variety and make-up of a text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.lower().split()
    n, size = max(len(words), 1), max(len(raw), 1)
    share = lambda drop: (len(raw) - len(raw.translate(None, drop))) / size
    symbols, distinct = share(SYMBOLS), len(set(words)) / n
    pairs = len(set(zip(words, words[1:]))) / max(n - 1, 1)
    return [
        np.log1p(len(words)),
        min(len(words), 50) / 50,
        distinct,
        distinct * np.log1p(len(words)),
        pairs,
        float(pairs < 0.5),
        symbols,
        float(symbols > 0.05),
        share(DIGITS),
        share(MARKS),
        (len(raw) - len(raw.translate(None, WHITE))) / size,
        min(len(raw) / n, 30) / 30,
    ]


class Ranking:
    """Feature means and scales, weights, and the score at which the line is drawn."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray):
        self.mean, self.scale = mean, scale
        self.weights, self.line = np.zeros(len(mean)), 0.0

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.scale

    def raw(self, features: np.ndarray) -> np.ndarray:
        return self.scaled(features) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the line lies at ``THRESHOLD``."""
        z = self.raw(features) - self.line + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def with_features(rows: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` plus the features of ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [text_features(t.as_py()) for t in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(features, pa.list_(pa.float64()))], names=[*keep, "features"])

    rows = rows.select(*keep, "text")
    fields = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(run, f"{fields}, features array<double>")


class Tally:
    """Number of documents, and sums of their scaled features and of the products of these, for each score interval of a class."""

    def __init__(self, rows: np.ndarray, size: int):
        self.interval, self.n, self.sums = rows[:, 0], rows[:, 1], rows[:, 2 : 2 + size]
        self.products = np.zeros((len(rows), size, size))
        one, other = np.triu_indices(size)
        self.products[:, one, other] = self.products[:, other, one] = rows[:, 2 + size :]


def tally(known: DataFrame, model: Ranking) -> tuple[Tally, Tally]:
    """The tallies of the good and the bad documents in ``known`` (``label``, ``features``) by their scores under ``model``."""
    size = len(model.mean)
    one, other = np.triu_indices(size)
    names = [f"m{i}" for i in range(1 + size + len(one))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = model.scaled(batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size))
            interval = np.floor(np.clip(x @ model.weights, -FARTHEST, FARTHEST) * INTERVALS).astype(np.int64)
            group = 2 * interval + batch.column(0).to_numpy(zero_copy_only=False)
            order = np.argsort(group, kind="stable")
            groups, starts = np.unique(group[order], return_index=True)
            sums = np.add.reduceat(np.column_stack([np.ones(len(x)), x, x[:, one] * x[:, other]])[order], starts)
            yield pa.RecordBatch.from_arrays([pa.array(groups % 2), pa.array(groups // 2), *map(pa.array, sums.T.copy())], names=["label", "score", *names])

    sums = known.select("label", "features").mapInArrow(run, f"label bigint, score bigint, {', '.join(f'{c} double' for c in names)}")
    # One row for each interval and class, however many documents there are.
    found = sums.groupBy("label", "score").agg(*[F.sum(c).alias(c) for c in names]).orderBy("label", "score").toPandas().to_numpy(dtype=float)
    good, bad = (Tally(found[found[:, 0] == v, 1:], size) for v in (1, 0))
    return good, bad


def newton_step(good: Tally, bad: Tally, w: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """The step from ``w`` towards the least mean logistic loss over all pairs of a good and a bad document."""
    pairs = good.n.sum() * bad.n.sum()
    margin = (good.sums @ w / good.n)[:, None] - (bad.sums @ w / bad.n)[None, :]
    p = 1 / (1 + np.exp(np.clip(margin, -30, 30)))  # chance that the pair is misjudged
    gradient = ridge * w - ((p @ bad.n) @ good.sums - (good.n @ p) @ bad.sums) / pairs
    v = p * (1 - p)
    across = good.sums.T @ v @ bad.sums
    curve = np.tensordot(v @ bad.n, good.products, 1) + np.tensordot(good.n @ v, bad.products, 1) - across - across.T
    return np.linalg.solve(curve / pairs + ridge * np.eye(len(w)), gradient)


def best_line(good: Tally, bad: Tally) -> float:
    """The lowest bound of a score interval below which rejecting makes the fewest errors."""
    cuts = np.union1d(np.concatenate([good.interval, bad.interval]), [max(good.interval.max(), bad.interval.max()) + 1])
    errors = [good.n[good.interval < c].sum() + bad.n[bad.interval >= c].sum() for c in cuts]
    return float(cuts[int(np.argmin(errors))]) / INTERVALS


def fit_ranking(documents: DataFrame, labels: DataFrame) -> Ranking | None:
    """The model for ``labels.quality``, or None when a class is missing."""
    marks = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    # The features are joined, not the texts, which are much longer.
    known = with_features(documents, ["doc_id"]).join(marks.dropDuplicates(["doc_id"]), "doc_id").select("label", "features")
    known = materialize(known, "labelled-features")
    size = len(text_features(""))
    good, bad = tally(known, Ranking(np.zeros(size), np.ones(size)))
    if not len(good.n) or not len(bad.n):
        return None
    n = good.n.sum() + bad.n.sum()
    mean = (good.sums + bad.sums).sum(axis=0) / n
    squares = np.diagonal((good.products + bad.products).sum(axis=0)) / n
    model = Ranking(mean, np.sqrt(np.maximum(squares - mean**2, 0)) + 1e-6)
    before = np.inf
    while True:
        good, bad = tally(known, model)
        step = newton_step(good, bad, model.weights)
        size = np.abs(step).max()
        # Close to the end each step is smaller than the last, until only the width of the intervals is left.
        if size < 1e-4 or before <= size < 0.1:
            model.line = best_line(good, bad)
            return model
        model.weights, before = model.weights - step / max(1.0, size), size


def score_quality(documents: DataFrame, model: Ranking | None, key: str = "doc_id") -> DataFrame:
    """(``key``, ``score``) for each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([text_features(t.as_py()) for t in batch.column(1)]).reshape(batch.num_rows, -1)
            scores = model.score(features) if model and batch.num_rows else np.full(batch.num_rows, THRESHOLD)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=[key, "score"])

    rows = documents.select(key, "text")
    return rows.mapInArrow(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, score double")


def document_quality_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out quarter."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = checksum_fold(F.col("doc_id"), 4) == 2
    scored = score_quality(documents, fit_ranking(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
