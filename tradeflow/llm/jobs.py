"""Corpus jobs over stored tables: each takes ``(spark, tables_folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm import (
    classifier,
    clustering,
    decontamination,
    filter_audit,
    licenses,
    main_text,
    mixing,
    repetition,
    sharding,
    simhash,
    token_counts,
    token_files,
)
from tradeflow.storage import new_work_dir, staged

SHARDS = 40


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def held_out() -> Column:
    """Documents whose labels are kept for measuring the classifier: about a fifth."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def source_mixing(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its sampling probability under the target mix, and whether it is drawn."""
    described = staged(_table(spark, tables, "documents").select(*mixing.description()), "described-documents")
    return mixing.with_sampling(described, mixing.sampling_shares(described))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint (hexadecimal) and group of near duplicates."""
    found = simhash.near_duplicates(_table(spark, tables, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The licence notices in all documents, with their place and coverage."""
    return licenses.license_notices(_table(spark, tables, "documents"))


def quality_model(spark: SparkSession, docs: DataFrame, tables: str) -> classifier.QualityModel:
    """The quality model fitted on the labelled documents that are not held out."""
    return classifier.fit_quality(docs, _table(spark, tables, "labels").where(~held_out()))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality score and verdict."""
    docs = _table(spark, tables, "documents")
    scored = classifier.quality_scores(docs, quality_model(spark, docs, tables))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return main_text.page_texts(_table(spark, tables, "pages"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 512 tokens."""
    return token_counts.token_counts(_table(spark, tables, "documents"), token_counts.default_tokenizer_file())


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's repetition measures and verdict."""
    return repetition.quality_rules(_table(spark, tables, "documents"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """The benchmark texts that documents hold."""
    return decontamination.benchmark_leaks(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def document_shards(spark: SparkSession, tables: str, shards: int = SHARDS, maps: str | None = None) -> DataFrame:
    """Every document's shard and place in it; shards have nearly equal sizes.

    ``maps`` is the table of slot maps to go on from; without it, a new one is begun.
    """
    placed = sharding.reshard(_table(spark, tables, "documents"), shards, maps or new_work_dir(spark, "slot-maps"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable embedding with its cluster of 40 and how well the clusters fit."""
    return clustering.clustered(_table(spark, tables, "embeddings"), clusters=40, rounds=5, seed=2, components=64)


def token_id_files(spark: SparkSession, tables: str) -> DataFrame:
    """All documents written to token files, in order; returns where each one's ids stand and their checksum."""
    folder = new_work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables, "documents"), token_counts.default_tokenizer_file("word_bpe_49k.json"), folder)
    return token_files.read_token_files(spark, folder, token_files.ids_checksum, "ids_crc32")


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five document filters remove from each source, in every order."""
    return filter_audit.filter_audit(_table(spark, tables, "documents"), _table(spark, tables, "labels"))
