"""Every operator gives each odd row its defined result and takes empty tables."""

import os

import pytest
from pyspark.sql import functions as F

from linewise.llm import decontamination, language_id, license_scan, line_dedup, piece_tokens, quality_ranking, quality_rules, simhash, toxicity, url_filter

from .rows import labels, odd_documents, text


def benchmark(spark):
    return spark.createDataFrame([(1, text(3)), (2, None), (3, "too short"), (3, "too short")], "item_id bigint, text string")


def tokens(docs):
    return piece_tokens.token_digests(docs, piece_tokens.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


OPERATORS = {
    "licences": lambda s, d: license_scan.scan_licences(d),
    "near duplicates": lambda s, d: simhash.near_duplicates(d),
    "language": lambda s, d: language_id.predict_language(d, language_id.fit_centroids(d.where("lang is not null").select("doc_id", "text", "lang"))),
    "quality ranking": lambda s, d: quality_ranking.score_quality(d, quality_ranking.fit_ranking(d, labels(s, [(1, 1, 0), (6, 0, 1), (None, 1, 1)]))),
    "toxicity": lambda s, d: toxicity.score_toxicity(d, toxicity.fit_toxicity(d, labels(s, [(1, 1, 0), (6, 0, 1), (6, 0, 1)]))),
    "tokens": lambda s, d: tokens(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_row(spark, name):
    docs = odd_documents(spark)
    assert OPERATORS[name](spark, docs).count() == docs.count()
    assert OPERATORS[name](spark, docs.limit(0)).count() == 0


FILTERS = {
    "quality": lambda s, d: quality_rules.good_documents(d, labels(s, [(1, 1, 0)])),
    "lines": lambda s, d: line_dedup.without_repeated_lines(d),
    "groups": lambda s, d: simhash.one_of_each_group(d),
    "benchmark": lambda s, d: decontamination.without_benchmark_text(d, benchmark(s)),
}


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_the_columns(spark, name):
    docs = odd_documents(spark)
    kept = FILTERS[name](spark, docs)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    assert 1 in {r["doc_id"] for r in kept.collect()}
    assert FILTERS[name](spark, docs.limit(0)).count() == 0


def test_benchmark_filter_drops_the_copy_only(spark):
    docs = odd_documents(spark)
    kept = FILTERS["benchmark"](spark, docs)
    assert kept.count() == docs.count() - 1 and kept.where("doc_id = 7").count() == 0


def test_groups_keep_one_document(spark):
    kept = [r["doc_id"] for r in FILTERS["groups"](spark, odd_documents(spark)).collect()]
    assert sorted(kept, key=str) == sorted([1, 3, 6, 7, 8, None, None], key=str)


def test_urls(spark):
    urls = [None, "", "no scheme", "http://NET/x", "http://a.example.net/en/1?q=/de/", "http://a.example.net", "https://x.org/fr/#/", "http://annet/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*urls, urls[3]])], "page_id int, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert got[0][:3] == got[1][:3] == got[2][:3] == ("", "", None) and got[0][3] == "allow"
    assert got[3] == got[8] == ("net", "/x", "net/", "block")
    assert got[4] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[5][:3] == ("a.example.net", "", None) and got[7][2] is None
    assert got[6] == ("x.org", "/fr/", "org/fr/", "allow")
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
