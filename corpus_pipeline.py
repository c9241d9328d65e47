"""From raw documents to balanced training shards, in five stages.

Each stage is a function of ``(spark, docs, tables_folder)``. Its result is
written as a table, which the next stage reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.llm import classifier, decontamination, jobs, mixing, sharding, simhash
from tradeflow.storage import staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return classifier.keep_good(docs, jobs.quality_model(spark, docs, tables))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that hold a text of the benchmark."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Samples documents to the target weights of sources, languages and topics."""
    return mixing.mixed(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Adds each document's training shard."""
    return sharding.with_shard(docs, jobs.SHARDS)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
