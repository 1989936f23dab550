"""Expressions and samples that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.sources.tables import table_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Characters that separate words in ``spaced_words``: all of ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` under ``data_dir``, as it is stored."""
    return spark.read.parquet(table_path(data_dir, name))


def lower_ascii(text: Column) -> Column:
    """``text`` with only the letters A-Z lower-cased."""
    return F.translate(text, UPPER, LOWER)


def spaced_words(text: Column) -> Column:
    """The words of ``text``, each between single spaces; a single space when there are none."""
    return F.regexp_replace(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")), SEPARATORS, " ")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def free_name(df: DataFrame, base: str) -> str:
    """``base``, or ``base`` with underscores before it when a column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def checksum_fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``; a missing id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def hashed_share(key: Column, share: float) -> Column:
    """True for about ``share`` of all keys, by their 64-bit hash; also the smallest shares choose some."""
    return F.xxhash64(key) <= F.lit(min(2**63 - 1, int(2**64 * share) - 2**63)).cast("bigint")


def sample_per_class(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each value of ``label``, chosen by a hash of ``key``.

    A class with fewer rows is taken whole. The choice depends on the keys
    alone, so it is the same on every run and for every partitioning. The
    number of classes must be small, since their sizes are gathered.
    """
    sizes = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    keep = F.lit(False)
    for value, n in sizes.items():
        keep = keep | ((F.col(label) == F.lit(value)) & hashed_share(F.col(key), min(1.0, per_class / n)))
    return rows.where(keep)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``text`` and ``label`` of about ``per_class`` documents of each class of ``labels``.

    Only the sampled ids, whose number ``per_class`` bounds, are broadcast; the
    texts are not shuffled.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    chosen = sample_per_class(known.dropDuplicates(["doc_id"]), "label", "doc_id", per_class)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
