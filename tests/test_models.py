"""Held-out accuracy of the access-log models."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from linewise.plans import models as Mo
from linewise.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log(spark, data_root, request):
    return read_table(spark, str(data_root / request.param), "access_lines")


def test_response_time_beats_cache_type_median(spark, log, tmp_path):
    scored = Mo.response_time_model(log, str(tmp_path / "stored"))
    row = spark.read.parquet(str(tmp_path / "stored" / "errors")).first()
    assert row["records"] == scored.count()
    assert row["records"] > 0
    assert row["mae"] <= row["baseline_mae"]


def test_response_time_model_scores_each_evaluation_record_once(log):
    scored = Mo.response_time_model(log)
    assert scored.count() == scored.select("file_name", "byte_offset").distinct().count()
    assert scored.filter(F.col("predicted").isNull()).count() == 0


def test_cache_miss_model_ranks_misses(spark, log, tmp_path):
    scored = Mo.cache_miss_model(log, str(tmp_path / "stored"))
    assert Mo.cache_miss_auc(scored) >= 0.70
    errors = spark.read.parquet(str(tmp_path / "stored" / "errors")).first()
    assert errors["area_under_roc"] >= 0.70 and errors["converged"]
    assert PipelineModel.load(str(tmp_path / "stored" / "model")).stages
    bounds = scored.agg(F.min("p_miss"), F.max("p_miss")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_clusters_cover_every_valid_record(log):
    from linewise.sources.access_log import valid_records

    clusters = Mo.response_time_clusters(log)
    assert clusters.agg(F.sum("requests")).first()[0] == valid_records(log).count()


def test_clusters_settle(log):
    rows = Mo.response_time_clusters(log).collect()
    assert all(r["converged"] for r in rows) and len(rows) == Mo.CLUSTERS
