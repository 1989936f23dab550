"""Hard negatives, the filter audit and packing against plain versions, on made-up rows with odd ones among them."""

import os
import random
import re
import zlib
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linewise.llm import filter_audit, hard_negatives, packing

from .rows import odd_documents, text

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("shape", [(1, 1, 1), (17, 33, 50), (64, 64, 64), (70, 0, 5), (40, 100, 37)])
def test_strassen_is_exact(shape):
    r = np.random.default_rng(1)
    a, b = r.integers(-(2**25), 2**25, shape[:2]), r.integers(-(2**25), 2**25, shape[1:])
    assert (hard_negatives.strassen(a, b) == a @ b).all()


def test_first_in_rows_breaks_ties_from_the_left():
    scores, eligible = np.array([[3, 5, 5, 5, 1], [2, 2, 2, 2, 2]]), np.array([[1, 1, 0, 1, 1], [0, 1, 1, 0, 1]], bool)
    at, column = hard_negatives.first_in_rows(scores, eligible, 2)
    assert list(zip(at.tolist(), column.tolist())) == [(0, 1), (0, 3), (1, 1), (1, 2)]


def plain_negatives(rows, anchors, n_positives, n_negatives):
    usable = [(i, l, np.floor(256 * np.array(v, float)).astype(int)) for i, v, l in rows if i is not None and l is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]

    def score(a, b):
        return int(sum(x * y for x, y in zip(a, b)))

    out = []
    for anchor, label, v in {i: (i, l, v) for i, l, v in usable if anchors(i)}.values():
        every = sorted((-score(v, w), j, m) for j, m, w in usable if j != anchor)
        for s, positive, _ in [x for x in every if x[2] == label][:n_positives]:
            window = [(n, -t) for t, n, m in every if m != label and 80 * -s <= -100 * t <= 100 * -s][:n_negatives]
            out += [(anchor, positive, rank, n, -s, t) for rank, (n, t) in enumerate(window, 1)]
    return sorted(out)


def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_PASS", 20)
    monkeypatch.setattr(hard_negatives, "TILE", (7, 30))
    r = random.Random(7)
    rows = [(i, [r.choice([0.0, 0.5, 1.0, 1.5]) for _ in range(6)], r.choice([0, 0, 0, 1, 2])) for i in range(300)]
    rows += [(300, None, 1), (310, [1.0, None], 1), (320, [float("nan")] * 6, 0), (330, [float("inf")] * 6, 0), (340, [1.0] * 6, None), (None, [1.0] * 6, 0), (350, [], 0), (360, [1.0, 1.0], 0)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").selectExpr("*", "'x' as slot", "'x' as anchor", "'x' as score")
    found = hard_negatives.mine_hard_negatives(df.repartition(5), F.col("vec_id") % 10 == 0, 3, 4)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, lambda i: i % 10 == 0, 3, 4)
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def failed_filters(rows):
    """The set of filters that each (id, text) fails, by their definitions."""
    out = []
    for i, t in rows:
        t = t or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        failed = {"A": len(w) < 100, "B": 100 * len(set(w)) < 80 * len(w), "C": 100 * len(re.findall("[A-Z]", t)) > 10 * len(t), "D": bool(re.search(r"[#$%&*|]", t))}
        failed["E"] = any(j is not None and i is not None and j < i and (u or "") == t for j, u in rows)
        out.append({f for f, x in failed.items() if x})
    return out


def test_filter_audit_equals_applying_every_order(spark):
    r = random.Random(9)
    texts = [None, "", "é" * 9 + "A", "A b", *("".join(r.choice([text(i % 9, 3), "X", "#", f"w{i}", "\n"]) + " " for _ in range(r.randint(1, 150))) for i in range(40))]
    rows = [(i, r.choice(texts), r.choice(["en", "de", None])) for i in range(150)] + [(None, "", "en"), (3, "same", "de"), (3, "same", "de")]
    good, toxic = {1, 5, 9, 70}, {2, 5, 71, 72}
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").selectExpr("*", "'x' as h", "'x' as mask", "'x' as part", "1 as n")
    labels = spark.createDataFrame([(i, int(i in good), int(i in toxic)) for i in good | toxic] + [(None, 1, 1)], "doc_id bigint, quality int, toxic int")
    got = {(x["part"], x["filter_order"], x["step"]): tuple(x)[3:] for x in filter_audit.audit_filters(docs.repartition(4), labels, F.coalesce("lang", F.lit(""))).collect()}
    failed = failed_filters([row[:2] for row in rows])
    want, shapley = {}, {}
    for part in ("en", "de", ""):
        mine = [(row[0], f) for row, f in zip(rows, failed) if (row[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, f in enumerate(order, 1):
                removed, before = [x for x in left if f in x[1]], sum(f in x[1] for x in mine)
                left = [x for x in left if f not in x[1]]
                want[part, order, step] = [len(left), len(removed), before - len(removed), sum(x[1] == {f} for x in mine), sum(x[0] in good for x in removed), sum(x[0] in toxic for x in removed)]
                shapley[part, f] = shapley.get((part, f), 0) + len(removed)
    assert got == {(p, o, s): (*v, shapley[p, o[s - 1]]) for (p, o, s), v in want.items()}
    assert filter_audit.audit_filters(docs.limit(0), labels, F.col("lang")).count() == 0


def test_sketch_never_clears_a_repeat(spark):
    r = np.random.default_rng(2)
    once, twice = r.integers(-(2**63), 2**63 - 1, 3000), r.integers(-(2**63), 2**63 - 1, 300)
    hashes = spark.createDataFrame([(int(h),) for h in [*once, *twice, *twice]], "h bigint").repartition(6)
    size = 1 << 15
    test = filter_audit.may_repeat(filter_audit.repeat_sketch(hashes, size), size)
    suspects = {x["h"] for x in hashes.where(test("h")).collect()}
    assert set(map(int, twice)) <= suspects and len(suspects) < 900


def check_pieces(pieces, texts):
    """Every id in one piece, sequences without gaps, and their lengths full or a power of two."""
    tokenizer = Tokenizer.from_file(VOCABULARY)
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    assert by_doc.keys() == texts.keys()
    for i, t in texts.items():
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted(by_doc[i], key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(ids) and p["ids_crc32"] == zlib.crc32(ids[at : at + p["length"]].tobytes())
            at += p["length"]
        assert at == len(ids)
    for one in by_sequence.values():
        at = 0
        for p in sorted(one, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= packing.WINDOW and at & (at - 1) == 0


def test_packing_uses_every_id_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_IDS", 9000)
    r = random.Random(5)
    texts = {i: text(i % 40, r.choice([0, 1, 30, 300, 3000])) for i in range(200)}
    texts |= {900: None, 901: "", 902: "a<|endoftext|>b", 903: "é\U0001d11e あ\x00\r\n\t  x", 904: " " * 1_100_000 + "x", 905: "word " * 2047}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").selectExpr("*", "'x' as ids", "'x' as start", "'x' as length")
    vocabulary = packing.load_vocabulary(VOCABULARY)
    check_pieces(packing.pack_documents(docs.repartition(3), vocabulary).collect(), texts)
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0
    odd = packing.pack_documents(odd_documents(spark), vocabulary)
    assert odd.where("start = 0").count() == 11


def test_similar_documents_share_a_window():
    r = random.Random(6)
    topics = [r.sample(range(1000 * t, 1000 * t + 1000), 60) for t in range(1, 9)]
    documents = [np.array([r.choice(topics[i % 8]) for _ in range(r.randint(250, 500))], np.uint16) for i in range(160)]
    order = packing.reading_order(documents)
    assert sorted(order) == list(range(160))
    assert sum(a % 8 == b % 8 for a, b in zip(order, order[1:])) > 130
