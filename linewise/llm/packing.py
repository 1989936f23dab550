"""Packing documents into training sequences with their lexical neighbours.

Every document is encoded and closed with an end id. Whole windows of a long
document are sequences of their own. The rests are packed together:

* They are sorted by their rarest ids, so that texts about the same things lie
  close to each other, and cut into shards of about ``SHARD_IDS`` ids.
* Each shard gets an inverted index with BM25 weights. A window starts with a seed
  document; the unused documents most similar to the seed fill it. The one that
  reaches beyond the end is cut there and its rest is the next seed. Where
  nothing similar is left, the next unused document in order follows.
* The ids that do not fill a last window are cut into sequences whose lengths are
  powers of two. So no sequence needs padding.

A missing or empty text has the end id alone. Long texts are encoded whole. Rows
are packed one by one, also if they repeat an id or have none. Other columns play
no part.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.common import table
from linewise.session import materialize

WINDOW = 2048
SHARD_IDS = 1_000_000
#: Ids of a seed that are looked up in the index: those that weigh most.
QUERY_IDS = 24
#: BM25: how fast repeated ids stop to count, and how much long documents are marked down.
K1, B = 1.2, 0.75

#: Words with the space before them, numbers, runs of other characters, white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE = {"start": "bigint", "length": "bigint", "ids_crc32": "bigint", "doc_tokens": "bigint", "sequence_id": "bigint", "offset": "bigint"}


def _byte_of() -> dict[str, int]:
    """The byte that each character of a piece stands for: visible ones for themselves, all others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteVocabulary:
    """A byte-level vocabulary, from the text of a tokenizer file; ids rise in the order of the merges."""

    def __init__(self, serialized: str, end_id: int):
        self.serialized, self.end_id = serialized, end_id

    def __getstate__(self):
        return {"serialized": self.serialized, "end_id": self.end_id}

    @cached_property
    def _tokenizer(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.serialized)

    @cached_property
    def _encoding(self):
        from tiktoken import Encoding

        model, byte = json.loads(self.serialized), _byte_of()
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, p)): i for p, i in model["model"]["vocab"].items() if p not in special}
        return Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text, closed with the end id."""
        try:
            ids = self._encoding.encode(text or "", allowed_special="all")
        except ValueError:  # a run of white space too long for its pattern; the other library is slower, but takes it
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array([*ids, self.end_id], np.uint16)


def load_vocabulary(path: str, end_id: int = 1) -> ByteVocabulary:
    with open(path, encoding="utf-8") as f:
        return ByteVocabulary(f.read(), end_id)


def ids_checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit numbers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


class Sequences:
    """Numbers for the sequences of a task, unique over all tasks of a stage; ``kind`` (0 or 1) tells two stages apart."""

    def __init__(self, kind: int):
        self.next = (TaskContext.get().partitionId() << 33) + kind

    def take(self, n: int) -> np.ndarray:
        numbers = self.next + 2 * np.arange(n)
        self.next += 2 * n
        return numbers


def encoded_documents(documents: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """The whole windows of all documents as finished pieces, and the rest of each with its ``ids`` and sorting ``key``."""
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = Sequences(0)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                rows, source = [], []
                for at, text in enumerate(part.column(1)):
                    ids = vocabulary.encode(text.as_py())
                    n, whole = len(ids), len(ids) // WINDOW
                    for start, sequence in zip(range(0, whole * WINDOW, WINDOW), sequences.take(whole).tolist()):
                        rows.append((start, WINDOW, ids_checksum(ids[start : start + WINDOW]), n, sequence, 0, None, None))
                    rest = ids[whole * WINDOW :]
                    if len(rest):
                        rarest = int(ids.max())
                        second = int(ids[ids < rarest].max(initial=0))
                        rows.append((whole * WINDOW, len(rest), None, n, None, None, (rarest << 16) + second, rest.tobytes()))
                    source += [at] * (len(rows) - len(source))
                kinds = [pa.int64()] * 7 + [pa.binary()]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(source)), *columns], names=["doc_id", *PIECE, "key", "ids"])

    columns = ", ".join(f"{name} {kind}" for name, kind in PIECE.items())
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {columns}, key bigint, ids binary")


class Index:
    """An inverted index of a shard: for each id the documents that hold it, with BM25 weights."""

    def __init__(self, documents: list[np.ndarray]):
        sizes = np.array([len(d) for d in documents])
        pairs, count = np.unique((np.repeat(np.arange(len(sizes)), sizes) << 16) + np.concatenate(documents), return_counts=True)
        self.document, term = pairs >> 16, pairs & 0xFFFF
        held = np.bincount(term, minlength=1 << 16)
        rarity = np.log(1 + (len(sizes) - held + 0.5) / (held + 0.5))
        self.weight = rarity[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * sizes[self.document] / sizes.mean()))
        self.term, self.ends = term, np.searchsorted(self.document, np.arange(len(sizes) + 1))
        by_term = np.argsort(term, kind="stable")
        self.holders, self.weights, self.places = self.document[by_term], self.weight[by_term], np.append(0, np.cumsum(held))

    def similar(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """The unused documents that share an id with ``seed``, most similar first."""
        own = slice(self.ends[seed], self.ends[seed + 1])
        query = self.term[own][np.argsort(-self.weight[own], kind="stable")[:QUERY_IDS]]
        score = np.zeros(len(unused))
        for t in query:
            posting = slice(self.places[t], self.places[t + 1])
            score[self.holders[posting]] += self.weights[posting]
        found = np.flatnonzero((score > 0) & unused)
        return found[np.argsort(-score[found], kind="stable")]


def reading_order(documents: list[np.ndarray]) -> np.ndarray:
    """The order in which documents fill one window after the other, each beside those most similar to its seed."""
    index, unused = Index(documents), np.ones(len(documents), bool)
    order: list[int] = []
    room, seed = 0, 0
    while len(order) < len(documents):
        if room <= 0 and order:  # the last document goes on in the next window and is its seed
            seed, room = order[-1], room + WINDOW
        else:
            seed = int(np.argmax(unused))
            unused[seed] = False
            order.append(seed)
            room += (0 if room > 0 else WINDOW) - len(documents[seed])
        for near in index.similar(seed, unused):
            if room <= 0:
                break
            unused[near] = False
            order.append(int(near))
            room -= len(documents[near])
    return np.array(order)


def sequence_ends(n: int) -> np.ndarray:
    """Where ``n`` ids are cut into sequences: full windows, then powers of two."""
    rest = n % WINDOW
    tail = [1 << b for b in range(WINDOW.bit_length() - 1, -1, -1) if rest >> b & 1]
    return np.cumsum([WINDOW] * (n // WINDOW) + tail)


def pack_shard(documents: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Pieces of a shard: document, start in it, length, checksum, number of the sequence and place there."""
    order = reading_order(documents)
    ids = np.concatenate([documents[i] for i in order])
    ends = np.cumsum([len(documents[i]) for i in order])
    cuts = sequence_ends(len(ids))
    stops = np.union1d(ends, cuts)
    begins = np.append(0, stops[:-1])
    at, sequence = np.searchsorted(ends, begins, "right"), np.searchsorted(cuts, begins, "right")
    sums = np.array([ids_checksum(ids[a:b]) for a, b in zip(begins, stops)])
    return order[at], begins - np.append(0, ends)[at], stops - begins, sums, sequence, begins - np.append(0, cuts)[sequence]


def packed_rests(rests: DataFrame) -> DataFrame:
    """The pieces of document rests (``encoded_documents``), packed shard by shard."""
    names = ["doc_id", *PIECE]
    schema = ", ".join([f"doc_id {rests.schema['doc_id'].dataType.simpleString()}", *[f"{n} {k}" for n, k in PIECE.items()]])

    def pack(rows: pa.Table, sequences: Sequences) -> pa.RecordBatch:
        documents = [np.frombuffer(x.as_buffer(), np.uint16) for x in rows.column("ids")]
        document, start, length, sums, sequence, offset = pack_shard(documents)
        chosen = rows.select(["doc_id", "start", "doc_tokens"]).take(pa.array(document)).combine_chunks()
        begins = chosen.column("start").to_numpy() + start
        numbers = sequences.take(int(sequence.max()) + 1)[sequence]
        found = [chosen.column("doc_id"), begins, length, sums, chosen.column("doc_tokens"), numbers, offset]
        return pa.table(dict(zip(names, found))).combine_chunks().to_batches()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, held, n = Sequences(1), [], 0
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                held.append(batch.slice(i, 256))
                n += sum(held[-1].column("length").to_pylist())
                if n >= SHARD_IDS:
                    yield pack(pa.Table.from_batches(held), sequences)
                    held, n = [], 0
        if held:
            yield pack(pa.Table.from_batches(held), sequences)

    near = rests.select("doc_id", "start", "length", "doc_tokens", "ids", "key").repartitionByRange("key", "doc_id", "start")
    return near.sortWithinPartitions("key", "doc_id", "start").mapInArrow(run, schema)


def pack_documents(documents: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """One row per piece of a document: ``start``, ``length`` and checksum of its ids, and its place in a sequence."""
    encoded = materialize(encoded_documents(documents, vocabulary), "encoded")
    whole = encoded.where("ids is null").select("doc_id", *PIECE)
    return whole.unionByName(packed_rests(encoded.where("ids is not null")))


def packed_documents_at(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """All documents in sequences; the vocabulary defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(table(spark, data_dir, "documents"), load_vocabulary(path))
