"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables)`` and works on all documents that the stage before
it kept. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.context import materialize
from strata.llm import decontaminate, jaccard_join, packing, quality, secret_scan
from strata.plans.common import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    network = quality.fit(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return quality.keep_good(docs, network)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of similar ones."""
    return jaccard_join.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops the documents that hold a benchmark item."""
    return decontaminate.remove_contaminated(docs, read_table(spark, tables, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replaces secrets in the texts; every document stays."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Gives every piece of every document its place in a training sequence."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages in order over the table ``documents``; each stage's rows are written once."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name)
    return docs
