"""A corpus pipeline: from raw documents to token ids.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All stages but
the last return the columns of the documents table.

Run it with ``run(spark, data_dir)``, where ``data_dir`` holds the tables
``documents``, ``labels`` and ``benchmark`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewise.llm.common import table
from linewise.llm.decontamination import without_benchmark_text
from linewise.llm.line_dedup import without_repeated_lines
from linewise.llm.piece_tokens import default_model_path, load_model, token_digests
from linewise.llm.quality_rules import good_documents
from linewise.llm.simhash import one_of_each_group
from linewise.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return good_documents(docs, table(spark, data_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that repeat a line of the corpus."""
    return without_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return without_benchmark_text(docs, table(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts; return token counts and digests of ids and decoded texts."""
    return token_digests(docs, load_model(default_model_path()))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
