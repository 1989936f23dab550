"""Benchmark passages with replaced words against a plain search of every alignment. All texts are made up."""

import random

from linewise.llm.decontamination import MASKS, MIN_EQUAL_WORDS, MISMATCH_COST, benchmark_overlaps


def best_equal(equal):
    """Equal words of the run of words that gains most, the first of equally good ones."""
    best = (0, 0)
    for start in range(len(equal)):
        gain = n = 0
        for same in equal[start:]:
            gain, n = gain + (1 if same else -MISMATCH_COST), n + same
            if gain <= 0:
                break
            best = max(best, (gain, n), key=lambda x: x[0])
    return best[1]


def plain_overlap(words, item):
    found = 0
    for offset in range(1 - len(item), len(words)):
        equal = [0 <= offset + i < len(words) and words[offset + i] == w for i, w in enumerate(item)]
        seeded = any(all(equal[i + k] for k, c in enumerate(m) if c == "1") for m in MASKS for i in range(len(item) - len(m) + 1))
        if seeded:
            found = max(found, best_equal(equal))
    return found if found >= MIN_EQUAL_WORDS else None


def test_overlaps_equal_a_plain_search_and_most_changed_passages_are_found(spark):
    r = random.Random(11)

    def some(n):
        return [f"w{r.randrange(400)}" for _ in range(n)]

    items = {i: some(r.randrange(18, 55)) for i in range(20)}
    docs = {}
    for i in range(160):
        passage = [w if r.random() >= 0.15 else f"x{r.randrange(400)}" for w in items[i % 20]]
        docs[i] = some(r.randrange(30)) + passage + some(r.randrange(30))
    docs |= {i: some(90) for i in range(160, 200)}
    frames = [spark.createDataFrame([(k, " ".join(v)) for k, v in rows.items()], f"{key} int, text string") for rows, key in ((docs, "doc_id"), (items, "item_id"))]
    got = {(x["doc_id"], x["item_id"]): x["equal_words"] for x in benchmark_overlaps(*frames).collect()}
    expected = {(d, i): n for d, words in docs.items() for i, item in items.items() if (n := plain_overlap(words, item))}
    assert got == expected
    assert len(got) >= 0.9 * 160 and all(d < 160 and i == d % 20 for d, i in got)
