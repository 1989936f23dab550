"""Held-out accuracy of the learned operators on the documents table."""

import numpy as np

from linewise.llm import language_id, quality_ranking, toxicity
from linewise.llm.common import table

from .rows import text


def test_languages(spark, data_root):
    found = language_id.document_languages_at(spark, str(data_root / "sf0.01")).where("held_out")
    known = table(spark, str(data_root / "sf0.01"), "documents").where("lang is not null").select("doc_id", "lang")
    right = found.join(known, "doc_id").selectExpr("avg(int(lang_pred = lang)) as share").first()["share"]
    assert right > 0.95


def test_quality_and_toxicity(spark, data_root):
    known = table(spark, str(data_root / "sf0.1"), "labels")
    for run, label in ((quality_ranking.document_quality_at, "quality"), (toxicity.document_toxicity_at, "toxic")):
        found = run(spark, str(data_root / "sf0.1")).where("held_out").join(known, "doc_id")
        assert found.selectExpr(f"avg(int(predicted = {label})) as share").first()["share"] > 0.95


def test_quality_weighs_all_pairs_of_labelled_documents(spark):
    rows = [(i, text(i, 5 + i % 90) + " #" * (i % 7) + " the same" * (i % 5), int(i % 7 + i % 3 < 4)) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality_ranking.fit_ranking(documents, documents.select("doc_id", "quality"))
    features = np.array([quality_ranking.text_features(t) for _, t, _ in rows])
    x, good = (features - features.mean(axis=0)) / (features.std(axis=0) + 1e-6), np.array([q == 1 for _, _, q in rows])
    differences = (x[good][:, None] - x[~good][None]).reshape(-1, x.shape[1])
    misjudged = 1 / (1 + np.exp(differences @ model.weights))
    slope = 0.01 * model.weights - (differences * misjudged[:, None]).mean(axis=0)
    assert np.abs(slope).max() < 5e-4
