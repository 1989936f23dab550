"""Replaying the cache against a plain loop over made-up requests."""

import random

import pyarrow as pa

from linewise.plans.cache_lifetimes import _replay, cache_lifetimes

LINE = "0.5 1.1.1.1 {} [{:02}/Dec/2018:{:02}:{:02}:{:02} +0700] {} 10"


def plain_misses(times, lifetime):
    stored, misses = None, 0
    for t in sorted(times):
        if stored is None or t - stored >= lifetime:
            stored, misses = t, misses + 1
    return misses


def test_any_split_into_batches_gives_the_same_misses():
    r = random.Random(3)
    rows = sorted({(h, p, r.randrange(3_000)) for h in "ab" for p in ("/", "/x", "/y") for _ in range(200)})
    expected = {
        h: [sum(plain_misses([t for g, q, t in rows if (g, q) == (h, p)], s) for p in ("/", "/x", "/y")) for s in (7, 60, 5_000)] for h in "ab"
    }
    for size in (1, 7, 150, 2_000):
        parts = [rows[i : i + size] for i in range(0, len(rows), size)]
        batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part)], names=["host", "path", "second"]) for part in parts]
        found = {"a": [0, 0, 0], "b": [0, 0, 0]}
        for out in _replay((7, 60, 5_000))(iter(batches)):
            for row in out.to_pylist():
                found[row["host"]] = [n + row[f"m{k}"] for k, n in enumerate(found[row["host"]])]
        assert found == expected


def test_hits_end_with_the_lifetime_and_copies_count_once(spark):
    times = [(1, 0, 0, 0), (1, 0, 0, 59), (1, 0, 1, 0), (1, 0, 1, 0), (2, 0, 0, 59)]
    rows = [("h", "f", i, LINE.format("HIT", *t, "/a")) for i, t in enumerate(times)]
    rows += [rows[0], ("h", "f", 90, rows[0][3].replace("HIT", "BYPASS")), ("h", "f", 91, "broken")]
    lines = spark.createDataFrame(rows, "host string, file_name string, byte_offset bigint, line string")
    got = {r["lifetime_s"]: (r["requests"], r["hits"]) for r in cache_lifetimes(lines).collect()}
    assert got == {60: (5, 2), 600: (5, 3), 3600: (5, 3), 86400: (5, 3)}
    assert cache_lifetimes(lines.limit(0)).count() == 0
