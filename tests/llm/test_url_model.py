"""The URL model against a plain version over made-up URLs."""

import math
import random
from collections import Counter

import pytest

from linewise.llm.url_filter import ORDER, UrlModel, judge_urls


def plain_ratio(url, classes):
    def chance(text, i, k, urls):
        if k < 0:
            return 1 / 256
        context = text[i - k : i]
        after = Counter(t[j] for t in urls for j in range(ORDER, len(t)) if t[j - k : j] == context)
        below, seen = chance(text, i, k - 1, urls), sum(after.values())
        return (after[text[i]] + len(after) * below) / (seen + len(after)) if seen else below

    padded = "\0" * ORDER + url
    places = range(ORDER, len(padded))
    return sum(math.log(chance(padded, i, ORDER - 1, classes[1]) / chance(padded, i, ORDER - 1, classes[0])) for i in places) / max(len(url), 1)


@pytest.mark.parametrize("most_sent", [1_000_000, 20, 0])
def test_ratio_equals_a_plain_count(spark, most_sent):
    r = random.Random(5)
    urls = [(f"http://{r.choice(['shop', 'news', 'a'])}.{r.choice(['org', 'net'])}/{r.randrange(300)}", r.choice([0, 1, None])) for _ in range(40)]
    urls += [urls[0], ("", None), (None, None), ("x" * 400, None)]
    frame = spark.createDataFrame(urls, "url string, label int")
    classes = [["\0" * ORDER + u for u, label in urls if label == y] for y in (0, 1)]
    got = UrlModel(frame, most_sent).with_ratio(frame.selectExpr("url as id", "url"), ["id"])
    rows = got.collect()
    assert sorted(str(row["id"]) for row in rows) == sorted(str(u) for u, _ in urls)
    for row in rows:
        assert row["ratio"] == pytest.approx(plain_ratio(row["id"] or "", classes), abs=1e-9)


def test_verdicts_do_not_depend_on_what_is_sent(spark):
    pages = [(i, f"https://{'win-cash' if i % 3 else 'library'}{i}.{('net', 'org', 'com')[i % 3]}/{('fr', 'x')[i % 2]}/{i}", "x") for i in range(90)]
    frame = spark.createDataFrame(pages, "page_id int, url string, host string")
    whole, joined = ({r["page_id"]: r["verdict"] for r in judge_urls(frame, most_sent=n).collect()} for n in (1_000_000, 30))
    assert whole == joined and len(whole) == 90
