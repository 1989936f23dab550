"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up the hashes of a text's word shingles in 64 bits; similar
texts get fingerprints that differ in few bits. All pairs of fingerprints
within the radius are found exactly:

* Exact copies share a fingerprint, so only distinct fingerprints are compared.
* The bits are divided into ``radius + 2`` blocks. Fingerprints within the
  radius agree in at least two blocks, so each is filed once under every pair
  of blocks, in buckets of equal bits.
* The files are sorted by bucket and number of set bits and cut into tiles of
  fixed size. Two tiles are compared, by exclusive-or and bit counts, only if
  they share a bucket and their numbers of set bits come within the radius.
  Tile pairs, not buckets, are dealt to the tasks: a bucket with very many
  fingerprints is spread over the cluster.

Links inside a tile pair are sent on as stars, never as all pairs, and joined
into components. A text without words has fingerprint zero. A missing id has a
fingerprint but is never part of a component. Rows that repeat an id are one
document for the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linewise.llm.common import free_name, table
from linewise.llm.components import smallest_reachable
from linewise.session import materialize

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
TILE = 512


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text: A-Z lower-cased, words divided by ASCII white space, repeated shingles counted."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    lasts = ends[shingle_words - 1 :] if len(words) >= shingle_words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], HASH_SEED) for a, b in zip(starts[:n].tolist(), lasts.tolist())), np.uint64, n)
    set_in = np.zeros(BITS, np.int64)
    for i in range(0, n, 4096):  # bounded memory for very long texts
        bits = np.unpackbits(hashes[i : i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_in += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > n, bitorder="little").view(np.uint64)[0])


def with_fingerprints(df: DataFrame, name: str, text: str = "text", keep: list[str] | None = None, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns ``keep`` of ``df`` plus the fingerprint of ``text`` as a signed 64-bit integer ``name``."""
    keep = keep if keep is not None else [c for c in df.columns if c != text]
    rows = df.select(*[F.col(f"`{c}`") for c in keep], F.col(text).alias(free_name(df, "_text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(len(keep))], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(prints.view(np.int64))], names=[*keep, name])

    schema = T.StructType([*[rows.schema[i] for i in range(len(keep))], T.StructField(name, T.LongType())])
    return rows.mapInArrow(run, schema)


def _block_masks(radius: int) -> list[int]:
    """Masks that cover every two of ``radius + 2`` blocks of bits."""
    edges = np.linspace(0, BITS, radius + 3).round().astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges[:-1], edges[1:])]
    return [x | y for i, x in enumerate(blocks) for y in blocks[i + 1 :]]


def _tiles(filed: DataFrame) -> DataFrame:
    """Sorted files cut into tiles: fingerprints, and the bucket and bit count of the first and last one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, TILE):
                t = batch.slice(i, TILE)
                ends = [t.column(c).take(pa.array([0, t.num_rows - 1])) for c in (0, 1, 2)]
                row = [e[k].as_py() for k in (0, 1) for e in ends]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(names, row)) | {"prints": t.column(3).to_pylist()}], schema=arrow
                )

    names = ["first_file", "first_bucket", "first_bits", "last_file", "last_bucket", "last_bits"]
    arrow = pa.schema(
        [(n, pa.int64() if "bucket" in n else pa.int32()) for n in names] + [("prints", pa.list_(pa.int64()))]
    )
    schema = ", ".join(f"{n} {'bigint' if 'bucket' in n else 'int'}" for n in names) + ", prints array<bigint>"
    tiles = filed.mapInArrow(cut, schema)
    return tiles.withColumn("tile", F.monotonically_increasing_id())


def links_between(a: np.ndarray, b: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Star links that join the fingerprints of two tiles wherever they are within ``radius`` bits."""
    near = np.bitwise_count((a[:, None] ^ b[None, :]).view(np.uint64)) <= radius
    i, j = np.nonzero(near)
    real = a[i] != b[j]
    i, j = i[real], j[real]
    if not len(i):
        return []
    nodes, at = np.unique(np.concatenate([a[i], b[j]]), return_inverse=True)
    x, y = at[: len(i)], at[len(i) :]
    root = np.arange(len(nodes))
    while True:  # smallest label in reach
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return list(zip(nodes[moved].tolist(), nodes[root[moved]].tolist()))


def near_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct values of the column ``fp`` within ``radius`` differing bits."""
    fp = F.col("fp")
    files = F.array(*[F.struct(F.lit(n).alias("file"), fp.bitwiseAND(F.lit(np.int64(np.uint64(m)).item())).alias("bucket")) for n, m in enumerate(_block_masks(radius))])
    filed = prints.select("fp", F.inline(files)).select("file", "bucket", F.bit_count("fp").cast("int").alias("bits"), "fp")
    order = ["file", "bucket", "bits", "fp"]
    tiles = materialize(_tiles(filed.repartitionByRange(*order).sortWithinPartitions(*order)), "tiles")
    ends = tiles.drop("prints")
    later = ends.select(*[F.col(c).alias(f"next_{c}") for c in ends.columns])
    pairs = ends.join(
        later,
        (F.col("last_file") == F.col("next_first_file"))
        & (F.col("last_bucket") == F.col("next_first_bucket"))
        & (F.col("tile") < F.col("next_tile"))
        & (F.col("next_first_bits") - F.col("last_bits") <= radius),
    ).select("tile", "next_tile")
    pairs = pairs.union(ends.select("tile", F.col("tile").alias("next_tile")))
    content = tiles.select("tile", "prints")
    loaded = pairs.join(content, "tile").join(content.select(F.col("tile").alias("next_tile"), F.col("prints").alias("next_prints")), "next_tile")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch.column(0), batch.column(1)):
                a, b = (np.asarray(x.values, dtype=np.int64) for x in (a, b))
                links = links_between(a, b, radius)
                if links:
                    x, y = zip(*links)
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()), pa.array(y, pa.int64())], names=["a", "b"])

    return loaded.select("prints", "next_prints").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(``key``, ``fingerprint``, ``component_id``) for each row of ``df``.

    ``component_id`` is the smallest id reachable over links between
    fingerprints within ``radius`` bits; a document without links has its own.
    """
    prints = materialize(with_fingerprints(df, "_fp", text, [key], shingle_words), "fingerprints")
    firsts = materialize(
        prints.where(F.col(key).isNotNull()).groupBy(F.col("_fp").alias("fp")).agg(F.min(key).alias("first"), F.count(F.lit(1)).alias("n")), "distinct-fingerprints"
    )
    roots = smallest_reachable(near_fingerprints(firsts.select("fp")))
    # A component's smallest id is the smallest among its fingerprints' smallest ids.
    grouped = firsts.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"), F.sum("n").alias("size")).where(F.col("size") > 1)
    shared = grouped.select("fp", "root").join(least, "root").select(F.col("fp").alias("_fp"), "component_id")
    found = prints.join(shared, "_fp", "left")
    return found.select(
        key,
        F.lpad(F.lower(F.hex("_fp")), 16, "0").alias("fingerprint"),
        F.when(F.col(key).isNotNull(), F.coalesce("component_id", key)).alias("component_id"),
    )


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose id is the smallest of its group of near-duplicates.

    Rows that repeat an id yield one row. Rows without an id are kept.
    """
    kept = free_name(documents, "kept_id")
    ids = near_duplicates(documents).where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias(kept)).distinct()
    first = documents.where(F.col("doc_id").isNotNull()).join(ids, documents["doc_id"] == ids[kept], "left_semi").dropDuplicates(["doc_id"])
    return first.unionByName(documents.where(F.col("doc_id").isNull()))


def near_duplicate_documents_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))
