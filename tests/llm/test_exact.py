"""Exact parts against plain versions, on made-up rows."""

import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from linewise.llm import decontamination, language_id, license_scan, line_dedup, piece_tokens, quality_rules, simhash, toxicity
from linewise.llm.common import hashed_share
from linewise.llm.components import smallest_reachable

from .rows import text


def test_text_counts(spark):
    r = random.Random(5)
    texts = ["\n".join(" ".join(r.choice(["a", "b#", "c", "é", ""]) for _ in range(r.randint(0, 9))) for _ in range(r.randint(1, 6))) for _ in range(200)]

    def plain(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        covered = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered)

    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = quality_rules.with_text_counts(df, "c").select("text", "c.n_words", "c.word_chars", "c.n_symbols", "c.n_dup_lines", "c.n_repeat_words")
    assert all(tuple(row[1:]) == plain(row[0]) for row in got.collect())


def test_binomial_tail(spark):
    from math import comb

    df = spark.createDataFrame([(x, n) for n in (1, 50, 700) for x in (0, 1, 5) if x <= n], "x bigint, n bigint")
    for x, n, p in df.select("x", "n", quality_rules.binomial_tail(F.col("x"), F.col("n"), 0.02)).collect():
        exact = sum(comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(x + 1))
        assert p == (1.0 if x >= n * 0.02 else pytest.approx(exact))


def test_bad_documents_fail_a_chosen_cutoff(spark):
    rows = [(i, " ".join(f"{w}{'###' if i % 10 == 0 else ''}" for w in text(i, 100).split()), int(i % 10 > 0)) for i in range(1500)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    known = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id bigint, quality int")
    kept = {r["doc_id"] for r in quality_rules.good_documents(docs, known).collect()}
    assert kept == {i for i, _, q in rows if q}


def test_licences(spark):
    texts = {
        "Released Under the MIT  License; under the mit license.": (2, 1, 5, {"mit"}),
        "Licensed under the Apache License, Version 2.0": (1, 3, 3, {"apache-2"}),
        "GNU Lesser General Public License version 2.1": (0, None, None, {"lgpl-2"}),
        "SPDX-License-Identifier: GPL-3.0-or-later": (0, None, None, {"gpl-3"}),
        "a bridge under the river": (0, None, None, set()),
    }
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in license_scan.scan_licences(df).select("text", "licences.*").collect():
        assert (r.n_phrases, r.first_word, r.last_word, set(r.labels)) == texts[r.text]


def matching_text(pattern, r):
    """A text that the pattern of a licence rule matches, with its optional parts by chance."""
    pattern = re.sub(r"\(\?: \[\^ \]\+\+\)\{0,\d+\}\?", " some words", pattern.removesuffix("(?= )"))
    while group := re.search(r"\(\?:([^()]*)\)([?*]?)|\[([^]]*)\]([?]?)", pattern):
        one = r.choice(group[1].split("|")) if group[3] is None else r.choice(group[3])
        pattern = pattern[: group.start()] + (one if not (group[2] or group[4]) or r.random() < 0.5 else "") + pattern[group.end() :]
    return re.sub(r"(.)\?", lambda m: r.choice([m[1], ""]), pattern.replace(r"\d+", "1")).strip()


def test_every_licence_rule_matches_alone(spark):
    r = random.Random(8)
    texts = {matching_text(s["pattern"], r) for rule in license_scan.signature_rules() for s in rule["signatures"] for _ in range(3)}
    texts |= {"MPL-2.0", "Apache 2.0", "EPL-2.0", "GFDL"}
    found = license_scan.scan_licences(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert [x["text"] for x in found.where(F.size("licences.labels") == 0).collect()] == []


def test_no_licence_keyword_continues_another():
    keywords = {k for r in license_scan.signature_rules() for k in r["keywords"]}
    assert [(a, b) for a in keywords for b in keywords if a != b and f"{b} ".startswith(f"{a} ")] == []
    assert all(any(f" {k} " in f" {p} " for k in keywords) for p in license_scan.PHRASES)


def test_phrase_places_equal_a_plain_search(spark):
    r = random.Random(11)
    parts = ["Under the", "MIT", "license", "Apache License", "version 2", "version 20", "CC-BY", "NC", "by", "é", ".", "\n"]
    texts = ["".join(r.choice(parts) + r.choice([" ", "-", "_ "]) for _ in range(r.randint(0, 40))) for _ in range(400)]

    def plain(t):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t))
        places = [i for i in range(len(w)) for p in license_scan.PHRASES if w[i : i + len(p.split())] == p.split()]
        return len(w), len(places), min(places, default=None), max(places, default=None)

    found = license_scan.scan_licences(spark.createDataFrame([(t,) for t in texts], "text string"))
    fields = ["n_words", "n_phrases", "first_word", "last_word"]
    assert all(tuple(x[1:]) == plain(x[0]) for x in found.select("text", *[f"licences.{f}" for f in fields]).collect())


def test_small_shares_of_large_classes_choose_some(spark):
    share = 1000 / 50_000_000_000
    least = spark.range(2_000_000).select(F.min(F.xxhash64("id"))).first()[0]
    assert int(2**64 * share) > 10**11 and least > -(2**63)
    chosen = [spark.range(200_000).where(hashed_share(F.col("id"), s)).count() for s in (1.0, 0.01, 1e-4)]
    assert chosen[0] == 200_000 and 1800 < chosen[1] < 2200 and 5 < chosen[2] < 40


def test_symbols_beyond_the_first_plane_are_no_letters():
    assert language_id.letter_groups("\U0001f600 \U0001d7d8") is None
    assert language_id.letter_groups("\U0001d11e1 \U00020000") is not None


def test_licence_texts_without_a_name(spark):
    # Opening and closing parts of well-known licence texts, shortened for the test.
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy"
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    ends = "Neither the name of the owner nor the names of its contributors may be used to endorse or promote products"
    adverts = "All advertising materials mentioning features or use of this software must display the following:"
    texts = {
        mit: {"mit"},
        f"{mit} of the Font Software": {"ofl-1"},
        f"{mit}, and to permit persons to whom it is furnished to do so. The software is provided as is": {"mit-0"},
        bsd: {"bsd-2"},
        f"{bsd}. {ends}": {"bsd-3"},
        f"{bsd}. {adverts} {ends}": {"bsd-4"},
        f"{isc}, provided that the above copyright notice appears": {"isc"},
        f"{isc}. The software is provided as is": {"bsd-0"},
        "the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1": {"lgpl-2"},
        "permission is granted to park here": set(),
    }
    found = license_scan.scan_licences(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {r["text"]: set(r["labels"]) for r in found.select("text", "licences.labels").collect()} == texts


def test_replaced_words_do_not_hide_a_passage(spark):
    item = text(9, 40).split()
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    docs = [(1, text(10) + " " + " ".join(changed)), (2, text(11)), (3, " ".join(item[10:30]))]
    found = decontamination.benchmark_overlaps(
        spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame([(5, " ".join(item))], "item_id int, text string")
    )
    assert {r["doc_id"]: r["equal_words"] for r in found.collect()} == {1: 35, 3: 20}


def test_equal_words_between_close_replacements_count(spark):
    item = text(12, 40).split()
    # No mask picks the words between two replaced ones that stand three apart.
    changed = [w if i not in (12, 15, 27, 30) else "other" for i, w in enumerate(item)]
    found = decontamination.benchmark_overlaps(
        spark.createDataFrame([(1, "before it " + " ".join(changed)), (2, " ".join(changed[5:]))], "doc_id int, text string"),
        spark.createDataFrame([(5, " ".join(item))], "item_id int, text string"),
    )
    assert {r["doc_id"]: (r["equal_words"], r["first_word"]) for r in found.collect()} == {1: (36, 2), 2: (31, 0)}


def test_fingerprints_and_groups(spark):
    texts = [text(i // 4, 60) + (" extra" * (i % 4)) for i in range(60)] + ["", None, "one", "ONE"]

    def plain(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = [plain(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    got = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [int(r["fingerprint"], 16) for r in got] == prints
    assert [r["component_id"] for r in got] == root


def test_links_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 4)
    r = np.random.default_rng(1)
    base = r.integers(0, 2**62, 20)
    prints = np.unique(np.concatenate([base, *[base ^ (1 << int(b)) for b in r.integers(0, 60, 12)]]))
    links = simhash.near_fingerprints(spark.createDataFrame([(int(p),) for p in prints], "fp bigint"))
    roots = {x["node"]: x["root"] for x in smallest_reachable(links).collect()}
    near = np.bitwise_count((prints[:, None] ^ prints[None, :]).astype(np.uint64)) <= 3
    assert all(roots.get(int(prints[i]), int(prints[i])) == roots.get(int(prints[j]), int(prints[j])) for i, j in zip(*np.nonzero(near)))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a int, b int")
    assert {(r["node"], r["root"]) for r in smallest_reachable(links).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def test_banded_distance(spark):
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    r = random.Random(3)
    pairs = [([r.choice("ab") for _ in range(r.randint(0, 7))], [r.choice("ab") for _ in range(r.randint(0, 7))]) for _ in range(500)]
    df = spark.createDataFrame(pairs, "a array<string>, b array<string>")
    for a, b, one, two in df.select("a", "b", *[line_dedup.banded_distance(F.col("a"), F.col("b"), k) for k in (1, 2)]).collect():
        assert min(one, 2) == min(distance(a, b), 2) and min(two, 3) == min(distance(a, b), 3)


def one_edit_apart(a, b):
    """Whether two lists of words differ by at most one word replaced, added or left out."""
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[start + (len(a) == len(b)) :] == b[start + 1 :]


def test_repeated_lines_equal_a_full_comparison(spark):
    r = random.Random(13)
    lines = [text(i, r.choice([1, 3, 9, 10, 11, 16])) for i in range(25)]
    while len(lines) < 260:  # chains of changes, so that classes have lines several edits apart
        words = r.choice(lines).split()
        i = r.randrange(len(words))
        words[i : i + r.randint(0, 1)] = [r.choice(["new", "other", "word"])] * r.randint(0, 1)
        lines.append(" ".join(words) or "alone")
    docs = {d: [r.choice([*lines, "", "  "]) for _ in range(r.randint(1, 9))] for d in range(120)}
    places = [(d, i, line.split()) for d, ls in docs.items() for i, line in enumerate(ls) if line.strip()]
    first = {}
    for d, i, w in places:
        first.setdefault(tuple(w), (d, i))
    root = {w: p for w, p in first.items()}
    for _ in first:
        before = dict(root)
        for a in first:
            for b in first:
                if len(a) >= 10 and len(b) >= 10 and one_edit_apart(a, b):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    want = set()
    for d, i, w in places:
        own, of_class = first[tuple(w)], root[tuple(w)]
        if (d, i) != of_class:
            exact = (d, i) != own
            want.add((d, i, len(w), *(own if exact else of_class), exact, *of_class))
    df = spark.createDataFrame([(d, "\n".join(f" {x}\t" for x in ls)) for d, ls in docs.items()], "doc_id int, text string")
    assert set(map(tuple, line_dedup.repeated_lines(df.repartition(3)).collect())) == want


def test_pieces_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), piece_tokens.load_model(path)
    r = random.Random(4)
    parts = ["a", "th", "e", "in", " ", "  ", "the", "\n", ".", "1", "é", "▁", "梦", "\x00", "\U0001d11e", " " * 17]
    texts = ["", " ", " " * 70 + "x", "ha" * 300, *("".join(r.choice(parts) for _ in range(r.randint(1, 40))) for _ in range(800))]
    ids, ends = piece_tokens.UnitMemory(model).encode(texts)
    for i, t in enumerate(texts):
        own = ids[ends[i] : ends[i + 1]]
        assert own.tolist() == library.encode(t)
        assert model.decode(own) == library.decode(own.tolist())


def test_pieces_of_very_long_words():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), piece_tokens.load_model(path)
    r = random.Random(12)
    alphabets = ["ab", "abcdefghijklmnopqrstuvwxyz", "etaoinshr", "01", "ACGT", "aé梦", "=-_", "thein"]
    words = ["".join(r.choice(a) for _ in range(r.choice([99, 101, 700, 4000]))) for a in alphabets for _ in range(6)]
    words += ["a" * 5000, "ha" * 3000, "abcabd" * 900, "\n" * 500, " ".join(["".join(r.choice("thein") for _ in range(300)) for _ in range(9)])]
    for w in words:
        assert model.encode(w).tolist() == library.encode(w)


def test_segments_match_their_definition():
    """Every maximal segment beats all its own parts, and none can be extended for a gain."""

    def plain(values, offset=0):
        """The best run first, then the same on both sides of it."""
        best = max(((sum(values[i:j]), i - j, i, j) for i in range(len(values)) for j in range(i + 1, len(values) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        _, _, i, j = max(x for x in [best])
        return plain(values[:i], offset) + [(best[0], offset + i, offset + j - 1)] + plain(values[j:], offset + j)

    r = random.Random(6)
    for _ in range(300):
        values = [r.choice([None, None, r.random() * 3]) for _ in range(12)]
        got = toxicity.maximal_segments([(i, v) for i, v in enumerate(values) if v is not None], cost=0.7)
        want = plain([-0.7 if v is None else v for v in values])
        assert [(a, b) for _, a, b in got] == [(a, b) for _, a, b in want]
        assert [s for s, _, _ in got] == pytest.approx([s for s, _, _ in want])
