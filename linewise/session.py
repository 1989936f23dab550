"""Session helpers: a local session for tests and tools, and the checkpoint folder.

On a cluster the checkpoint folder is the shared one named by
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh private folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "linewise") -> SparkSession:
    """A local session with UTC time, adaptive execution and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder used to cut lineage, set from ``spark.checkpoint.dir`` when needed.

    A local session with no setting gets a new private folder; a cluster session
    must name a shared folder.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is not None and sc.getCheckpointDir():
        return sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc is not None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        local = sc is not None and sc.master.startswith("local")
        if not local:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder to run this job on a cluster")
        configured = tempfile.mkdtemp(prefix="linewise-checkpoint-")
    if sc is None:
        return configured
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and return it read back.

    The lineage is cut and the rows are durable, so a lost executor does not
    recompute them. Unlike ``checkpoint()``, which computes its input once to
    count it and again to save it, the input is computed once.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, f"materialized-{name}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the checkpoint folder, for a job's own store."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
