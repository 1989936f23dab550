"""SentencePiece byte-pair encoding and decoding in vectorised merge rounds.

Texts are cut into units that no piece of the vocabulary spans, and each
distinct unit of a batch is encoded once. All units lie in one flat symbol
array. In every round each unit's best-ranked adjacent pair is found and merged
wherever it stands, from the left; in a long unit, so is every pair that is the
best within reach of it. The array is then compacted, until no unit has a pair
left, so the time grows in proportion to the text also without spaces. Ids and decoded texts equal those of the sentencepiece library
for byte-pair models with an identity normaliser.

A missing or empty text has no ids and decodes to the empty text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linewise.llm.common import free_name, table

SPACE = "▁"
NO_PAIR = np.iinfo(np.int64).max
#: In units of more symbols, merges that are far apart are done in the same round.
LONG_UNIT = 100
#: Units whose ids a task remembers; the memory is emptied when full, which changes no result.
REMEMBERED = 200_000


class PieceModel:
    """A byte-pair vocabulary, built from the bytes of a ``.model`` file."""

    def __init__(self, serialized: bytes):
        self.serialized = serialized

    def __getstate__(self):
        return {"serialized": self.serialized}

    @cached_property
    def _processor(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.serialized)

    @cached_property
    def pieces(self) -> dict[str, int]:
        """Ids of the pieces that merges can form."""
        p = self._processor
        ids = range(p.get_piece_size())
        if any(p.is_unused(i) for i in ids):
            raise ValueError("models with unused pieces are not supported")
        return {p.id_to_piece(i): i for i in ids if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i))}

    @cached_property
    def byte_ids(self) -> np.ndarray:
        return np.array([self._processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)

    @cached_property
    def symbols(self) -> dict[str, int]:
        """Numbers of all strings that a symbol can hold: pieces, and characters that occur in pieces."""
        known = dict.fromkeys(self.pieces)
        known.update(dict.fromkeys(c for p in self.pieces for c in p))
        return {s: i for i, s in enumerate(known)}

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted pair keys, the symbol each pair makes, its rank, and whether the rank merges one place at a time.

        A merge may give rise to a better-ranked pair next to it. Such merges,
        and those that share a rank, are done one at a time, as a queue would.
        """
        score = {p: self._processor.get_score(i) for p, i in self.pieces.items()}
        levels = {s: r for r, s in enumerate(sorted(set(score.values()), reverse=True))}
        shared = np.bincount([levels[s] for s in score.values()]) > 1
        single = {p for p in score if shared[levels[score[p]]]}
        rows, n = [], len(self.symbols)
        for p, s in score.items():
            for k in range(1, len(p)):
                a, b = p[:k], p[k:]
                if a in self.symbols and b in self.symbols:
                    rows.append((self.symbols[a] * n + self.symbols[b], self.symbols[p], levels[s], p))
                single.update(x for x in (a, b) if x in score and score[x] <= s)
        rows.sort()
        keys, made, rank = (np.array([r[i] for r in rows], np.int64) for i in range(3))
        return keys, made, rank, np.array([r[3] in single for r in rows])

    @cached_property
    def units(self) -> re.Pattern:
        """Units of a text with plain spaces: spaces with the characters up to the next one; a line break apart, unless a piece holds one.

        Of a long run of spaces, all but the end is cut into pieces of the
        longest run that the vocabulary has.
        """
        longest = max((len(p) for p in self.pieces if not p.strip(SPACE)), default=1)
        apart = "" if any("\n" in p for p in self.pieces) else "\n"
        run = f" {{{longest}}}(?= {{{longest + 1}}})"
        return re.compile(f"{run}| +[^ {apart}]*|[^ {apart}]+" + (f"|{apart}" if apart else ""))

    def split(self, text: str | None) -> list[str]:
        """The units of a text, after the space that encoding puts first."""
        return self.units.findall(" " + text.replace(SPACE, " ")) if text else []

    @cached_property
    def _symbol_of(self) -> np.ndarray:
        """The symbol of each code point, -1 for unknown ones."""
        out = np.full(0x110000, -1, np.int64)
        for s, i in self.symbols.items():
            if len(s) == 1:
                out[ord(s)] = i
        out[ord(" ")] = out[ord(SPACE)]
        return out

    def _pairs(self, sym: np.ndarray, unit: np.ndarray) -> np.ndarray:
        """The merge that each symbol forms with the next one, or -1."""
        keys = self.merges[0]
        left, right = sym[:-1], sym[1:]
        key = left * len(self.symbols) + right
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        found = (keys[at] == key) & (left >= 0) & (right >= 0) & (unit[:-1] == unit[1:])
        return np.append(np.where(found, at, -1), -1)

    @cached_property
    def longest(self) -> int:
        """Characters of the longest piece."""
        return max(map(len, self.pieces))

    def _best_around(self, ranks: np.ndarray) -> np.ndarray:
        """The best rank within the longest piece's reach of each symbol.

        A merge changes only pairs with the new symbol, and no symbol outgrows the
        longest piece. So a pair that is best as far as this reach is merged before
        anything can touch it, whatever happens further away.
        """
        reach = np.pad(ranks, self.longest, constant_values=NO_PAIR)
        return np.lib.stride_tricks.sliding_window_view(reach, 2 * self.longest + 1).min(axis=1)

    def encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units in one array, and how many each unit has."""
        _, made, rank, single = self.merges
        text = "".join(units)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        of_place = unit = np.repeat(np.arange(len(units)), np.fromiter(map(len, units), np.int64, len(units)))
        sym = self._symbol_of[points]
        place = np.arange(len(text))  # of each symbol's first character
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(sym):
            pair = self._pairs(sym, unit)
            ranks = np.where(pair >= 0, rank[pair], NO_PAIR)
            first = np.flatnonzero(np.append(True, unit[1:] != unit[:-1]))
            sizes = np.diff(np.append(first, len(sym)))
            best = np.repeat(np.minimum.reduceat(ranks, first), sizes)
            over = best == NO_PAIR
            long = np.repeat(sizes > LONG_UNIT, sizes) & ~over
            if long.any():
                best[long] = self._best_around(ranks[long])
            done.append((place[over], sym[over]))
            hit = (ranks == best) & (ranks < NO_PAIR)
            index = np.arange(len(sym))
            if long.any():  # equal pairs that overlap, as in a repeated syllable, wait for the leftmost of them
                hit &= hit[np.maximum.accumulate(np.where(np.append(True, ranks[1:] != ranks[:-1]), index, 0))]
            # Of overlapping places take every other one, from the left.
            run_start = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), index, 0))
            take = hit & ((index - run_start) % 2 == 0)
            # Merges that must go one at a time: only the first of each unit, or of each stretch of a long one.
            at = np.flatnonzero(take)
            near = (unit[at][1:] == unit[at][:-1]) & (~long[at][1:] | (np.diff(at) <= self.longest))
            later = np.append(False, near) & single[pair[at]]
            at = at[~later]
            sym[at] = made[pair[at]]
            stays = ~over
            stays[at + 1] = False
            sym, unit, place = sym[stays], unit[stays], place[stays]
        if not done:
            return np.array([], np.int32), np.zeros(len(units), np.int64)
        places, syms = (np.concatenate([d[i] for d in done]) for i in (0, 1))
        order = np.argsort(places, kind="stable")
        places, ids = places[order], self._ids[syms[order]]
        unknown = np.flatnonzero(ids < 0)
        if len(unknown):  # characters outside the vocabulary become bytes
            coded = [chr(c).encode("utf-8") for c in points[places[unknown]].tolist()]
            widths = np.ones(len(ids), np.int64)
            widths[unknown] = [len(c) for c in coded]
            of_bytes = np.repeat(ids < 0, widths)
            ids, places = np.repeat(ids, widths), np.repeat(places, widths)
            ids[of_bytes] = self.byte_ids[np.frombuffer(b"".join(coded), np.uint8)]
        return ids, np.bincount(of_place[places], minlength=len(units))

    @cached_property
    def _ids(self) -> np.ndarray:
        """The id of each symbol; -1 for characters that are no piece, and at the end for unknown ones."""
        return np.array([self.pieces.get(s, -1) for s in self.symbols] + [-1], np.int32)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text."""
        return self.encode_units(self.split(text))[0]

    @cached_property
    def _surface(self) -> np.ndarray:
        """The bytes that each id stands for."""
        p = self._processor
        out = np.empty(p.get_piece_size(), object)
        for i in range(len(out)):
            out[i] = b"" if p.is_control(i) else p.id_to_piece(i).replace(SPACE, " ").encode("utf-8")
        out[self.byte_ids] = [bytes([b]) for b in range(256)]
        out[p.unk_id()] = " ⁇ ".encode("utf-8")
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids, without the space that encoding puts first."""
        text = b"".join(self._surface[ids].tolist())
        return text[text.startswith(b" ") :].decode("utf-8", "replace")


def load_model(path: str) -> PieceModel:
    with open(path, "rb") as f:
        return PieceModel(f.read())


class UnitMemory:
    """The ids of the units seen so far, for encoding many texts that share words."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.sizes = np.array([], np.int32), np.array([], np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the ends of each text in it, from 0."""
        if len(self.number) > REMEMBERED:
            self.clear()
        units = [self.model.split(t) for t in texts]
        every = [u for one in units for u in one]
        new = [u for u in dict.fromkeys(every) if u not in self.number]
        ids, sizes = self.model.encode_units(new)
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        starts = np.cumsum(self.sizes) - self.sizes
        number = np.fromiter(map(self.number.__getitem__, every), np.int64, len(every))
        size = self.sizes[number]
        ends = np.append(0, np.cumsum(size))
        flat = self.ids[np.repeat(starts[number] - ends[:-1], size) + np.arange(ends[-1])]
        return flat, ends[np.cumsum([0] + [len(one) for one in units])]


def encode_texts(df: DataFrame, model: PieceModel, text: str = "text", name: str = "ids") -> DataFrame:
    """``df`` with ``text`` replaced by the array column ``name`` of its ids, in last place."""
    keep = [c for c in df.columns if c != text]
    rows = df.select(*[F.col(f"`{c}`") for c in keep], F.col(text).alias(free_name(df, "_text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = UnitMemory(model)
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                part = batch.slice(i, 512)
                flat, ends = memory.encode(part.column(len(keep)).to_pylist())
                ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat, pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], ids], names=[*keep, name])

    schema = T.StructType([*[rows.schema[i] for i in range(len(keep))], T.StructField(name, T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(run, schema)


def decode_ids(df: DataFrame, model: PieceModel, ids: str = "ids", name: str = "text") -> DataFrame:
    """``df`` plus the column ``name`` with the text of the array column ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids))
            texts = [model.decode(np.asarray(x.values)) if x.is_valid and len(x) else "" for x in column]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, name])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(name, T.StringType())]))


def token_digests(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Per document: number of ids, SHA-256 of the ids as text joined by commas, and SHA-256 of the decoded text."""
    coded = decode_ids(encode_texts(documents.select("doc_id", "text"), model), model, name="decoded")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_tokens_at(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document; the model defaults to ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    return token_digests(table(spark, data_dir, "documents"), load_model(model_path or default_model_path()))


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
