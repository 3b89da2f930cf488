"""Turn raw documents into a training corpus that is clean, mixed and dealt to shards.

``run(spark, tables)`` applies the stages to ``<tables>/documents.parquet``. Each
stage is written as Parquet and read again before the next one, so a stage that
fails is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoconcord.llm import decontamination, jaccard_join, language_id, mixing, sharding
from geoconcord.llm.queries import benchmark_items
from geoconcord.session import work_root


def with_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a language: those without letters, and those that fit two languages alike."""
    model = language_id.fit_language_model(docs)
    found = docs.withColumn("_found", language_id.identify_language(model, F.col("text")))
    return found.where((F.col("_found.lang") != language_id.UNDETERMINED) & ~F.col("_found.ambiguous")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = jaccard_join.jaccard_groups(docs, width=5, percent=80)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return decontamination.drop_leaked(docs, benchmark_items(spark, tables))


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixing.mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add the shard and slot of every document in a reproducible random order."""
    return sharding.shard_rows(docs)


STAGES = [
    ("language", with_language),
    ("near copies", without_near_copies),
    ("benchmark items", without_benchmark_items),
    ("mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The documents of the finished corpus with their shard and slot."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = work_root(spark)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
