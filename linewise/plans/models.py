"""Models over the access log: response time, cache misses and request clusters.

Records are the log deduplicated by (file_name, byte_offset), valid, with a
real request time. Days up to ``TRAIN_UNTIL`` (local request date) train the
models; later days evaluate them.

* response time: the conditional median of response time per cell of
  (cache type, path group, size bucket), learned with mergeable quantile
  sketches. A cell with few training rows is drawn towards its cache type's
  median. The median is the value that minimizes absolute error in a cell, so
  the model is judged by mean absolute error against the cache-type median.
* cache misses: a Spark ML pipeline (one-hot path group, hour of day and size
  bucket, log size) into logistic regression, judged by area under ROC.
* clusters: k-means on standardized log response time and log size.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators.joins import join_per_key
from linewise.session import fresh_folder
from linewise.sources import access_log as A
from linewise.sources.tables import read_table

# Last local request date used for training; later dates are evaluated.
TRAIN_UNTIL = "2018-12-18"

# Weight of the cache type's median in a cell's estimate, in training rows.
TYPE_WEIGHT = 30

MEDIAN_ACCURACY = 10_000

# Iteration budget of the logistic regression, which settles long before.
MISS_MAX_ITER = 1000

# Cache outcomes served from cache; every other outcome is a miss.
SERVED_FROM_CACHE = ("HIT", "STALE")

CLUSTERS = 4
CLUSTER_SEED = 7

# Iteration budget of k-means; it stops earlier once no center moves more than
# the tolerance, and the result reports whether that happened.
CLUSTER_MAX_ITER = 1000
CLUSTER_TOL = 1e-9


def path_group(path: Column | str) -> Column:
    """First path segment and file extension, e.g. ``static:png`` or ``api:``."""
    p = F.col(path) if isinstance(path, str) else path
    segment = F.regexp_extract(p, r"^/([^/?]*)", 1)
    ext = F.regexp_extract(p, r"\.([A-Za-z0-9]+)(?:\?|$)", 1)
    return F.concat_ws(":", segment, F.lower(ext))


def size_bucket(size: Column | str) -> Column:
    """floor(log2(size)): requests of similar size share a bucket."""
    s = F.col(size) if isinstance(size, str) else size
    return F.floor(F.log2(s.cast("double"))).cast("int")


def model_records(log_lines: DataFrame) -> DataFrame:
    """Deduplicated timed valid records with features and the train/evaluate split.

    Copies of a log position are identical, so records are filtered and
    narrowed first and deduplicated afterwards: the identity shuffle carries a
    few typed columns of valid records instead of every raw line.
    """
    cols = ["file_name", "byte_offset", "response_time", "cache_type", "path", "size", "client", "local_time"]
    recs = A.timed_records(log_lines).select(*cols).dropDuplicates(["file_name", "byte_offset"])
    return recs.select(
        "file_name", "byte_offset", "response_time", "cache_type", "path", "size", "client",
        path_group("path").alias("path_group"),
        size_bucket("size").alias("size_bucket"),
        F.hour("local_time").alias("hour"),
        (F.to_date("local_time") <= F.lit(TRAIN_UNTIL).cast("date")).alias("is_train"),
    )


# ------------------------------------------------------------ response time


def fit_response_time(train: DataFrame, type_weight: int = TYPE_WEIGHT) -> DataFrame:
    """The model table: (cache_type, path_group, size_bucket, cell_estimate, type_median).

    A cell's estimate lies between its own median and that of its cache type,
    the closer to its own the more rows it has. A row without a cache type
    holds the median of all records, for types not seen in training.
    """
    med = F.percentile_approx("response_time", 0.5, MEDIAN_ACCURACY)
    cells = train.groupBy("cache_type", "path_group", "size_bucket").agg(
        med.alias("cell_median"), F.count(F.lit(1)).alias("rows"))
    types = train.groupBy("cache_type").agg(med.alias("type_median"))
    weighted = (F.col("rows") * F.col("cell_median") + type_weight * F.col("type_median")) / (F.col("rows") + type_weight)
    known = cells.join(types, "cache_type").select(
        "cache_type", "path_group", "size_bucket", weighted.alias("cell_estimate"), "type_median")
    none = F.lit(None).cast("string")
    overall = train.agg(med.alias("type_median")).select(
        none.alias("cache_type"), none.alias("path_group"), F.lit(None).cast("int").alias("size_bucket"),
        F.lit(None).cast("double").alias("cell_estimate"), "type_median")
    return known.unionByName(overall)


def predict_response_time(model: DataFrame, records: DataFrame) -> DataFrame:
    types = model.filter(F.col("cache_type").isNotNull()).select("cache_type", "type_median").distinct()
    cells = model.filter(F.col("cache_type").isNotNull()).select("cache_type", "path_group", "size_bucket", "cell_estimate")
    overall = model.filter(F.col("cache_type").isNull()).select("type_median").scalar()
    scored = records.join(cells, ["cache_type", "path_group", "size_bucket"], "left")
    scored = join_per_key(scored, types, "cache_type", ["file_name", "byte_offset"], "left")
    return scored.withColumn("predicted", F.coalesce(F.col("cell_estimate"), F.col("type_median"), overall))


def response_time_model(log_lines: DataFrame, folder: str | None = None) -> DataFrame:
    """(file_name, byte_offset, response_time, predicted) for every evaluation record.

    With ``folder``, a new one, the trained model, the predictions and their
    errors are stored there as the tables ``model``, ``predictions`` and ``errors``.
    """
    recs = model_records(log_lines)
    model = fit_response_time(recs.filter("is_train"))
    if folder:
        model = _stored(model, f"{folder}/model")
    scored = predict_response_time(model, recs.filter(~F.col("is_train")))
    scored = scored.select("file_name", "byte_offset", "response_time", "predicted", "type_median")
    if folder:
        scored = _stored(scored, f"{folder}/predictions")
        response_time_errors(scored).write.parquet(f"{folder}/errors")
    return scored.drop("type_median")


def response_time_errors(scored: DataFrame) -> DataFrame:
    """(records, mae, baseline_mae): model error beside the cache-type median's error."""
    return scored.agg(
        F.count(F.lit(1)).alias("records"),
        F.avg(F.abs(F.col("response_time") - F.col("predicted"))).alias("mae"),
        F.avg(F.abs(F.col("response_time") - F.col("type_median"))).alias("baseline_mae"),
    )


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# ------------------------------------------------------------- cache misses


def miss_pipeline() -> Pipeline:
    cats = ["path_group", "hour", "size_bucket"]
    index = StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + ["log_size"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=MISS_MAX_ITER, regParam=0.001)
    return Pipeline(stages=[index, onehot, assemble, lr])


def _miss_frame(recs: DataFrame) -> DataFrame:
    return recs.select(
        "file_name", "byte_offset", "path_group", F.col("hour").cast("string").alias("hour"),
        F.col("size_bucket").cast("string").alias("size_bucket"),
        F.log1p(F.col("size").cast("double")).alias("log_size"),
        (~F.col("cache_type").isin(*SERVED_FROM_CACHE)).alias("is_miss"),
        (~F.col("cache_type").isin(*SERVED_FROM_CACHE)).cast("double").alias("label"),
        "is_train",
    )


def cache_miss_model(log_lines: DataFrame, folder: str | None = None) -> DataFrame:
    """(file_name, byte_offset, is_miss, p_miss) for every evaluation record.

    With ``folder``, a new one, the trained model, the predictions and the table
    ``errors`` (area under the ROC curve, iterations and whether the regression
    settled) are stored there.
    """
    data = _miss_frame(model_records(log_lines))
    fitted = miss_pipeline().fit(data.filter("is_train"))
    scored = fitted.transform(data.filter(~F.col("is_train"))).select(
        "file_name", "byte_offset", "is_miss", vector_to_array("probability")[1].alias("p_miss"))
    if folder:
        fitted.write().save(f"{folder}/model")
        scored = _stored(scored, f"{folder}/predictions")
        iterations = fitted.stages[-1].summary.totalIterations
        scored.sparkSession.range(1).select(
            F.lit(cache_miss_auc(scored)).alias("area_under_roc"), F.lit(iterations).alias("iterations"),
            F.lit(iterations < MISS_MAX_ITER).alias("converged")).write.parquet(f"{folder}/errors")
    return scored


def cache_miss_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of p_miss against is_miss."""
    frame = scored.select(F.col("p_miss").alias("rawPrediction"), F.col("is_miss").cast("double").alias("label"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(frame)


# ---------------------------------------------------------------- clusters


def response_time_clusters(log_lines: DataFrame, k: int = CLUSTERS, seed: int = CLUSTER_SEED) -> DataFrame:
    """(cluster, requests, mean/min/max response time, mean/min/max size, iterations, converged).

    Valid records (copies included) are clustered by k-means on standardized
    log response time and log size, iterating until no center moves more than
    the tolerance, that is until the assignments settle.
    """
    recs = A.valid_records(log_lines).select(
        "response_time", "size",
        F.log(F.col("response_time")).alias("lrt"), F.log(F.col("size").cast("double")).alias("lsz"))
    vec = VectorAssembler(inputCols=["lrt", "lsz"], outputCol="raw").transform(recs)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, maxIter=CLUSTER_MAX_ITER, tol=CLUSTER_TOL,
                   featuresCol="features", predictionCol="cluster").fit(scaled)
    iterations = model.summary.numIter
    out = model.transform(scaled).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("response_time").alias("mean_response_time"),
        F.min("response_time").alias("min_response_time"),
        F.max("response_time").alias("max_response_time"),
        F.avg("size").alias("mean_size"),
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
    )
    return (out.withColumn("iterations", F.lit(iterations).cast("int"))
            .withColumn("converged", F.lit(iterations < CLUSTER_MAX_ITER))
            .withColumn("cluster", F.col("cluster").cast("int")))


# ------------------------------------------------------------- jobs on tables


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_lines").select("host", "file_name", "byte_offset", "received_at", "line")


def response_time_model_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return response_time_model(_log(spark, data_dir), fresh_folder(spark, "response-time-model"))


def cache_miss_model_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return cache_miss_model(_log(spark, data_dir), fresh_folder(spark, "cache-miss-model"))


def response_time_clusters_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return response_time_clusters(_log(spark, data_dir))


