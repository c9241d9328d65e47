"""The trade topic as a batch or a stream of keyed records.

In production the topic is Kafka. Any folder of parquet files with the
Kafka record columns (``key, value, topic, partition, offset, timestamp,
timestampType``) stands in for it, which is how the engine is tested:
no Kafka connector is needed for a file source.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tradeflow import schemas


@dataclass(frozen=True)
class TopicSource:
    """Where the trade topic lives.

    ``format="kafka"`` subscribes to ``topic`` on ``servers``; ``format="files"``
    reads parquet record files under ``path`` (``glob`` narrows the files).

    ``min_partitions`` spreads the reading over at least that many tasks.
    Kafka splits large topic partitions by offset range (``minPartitions``),
    so a hot partition, such as the one every ``BTCUSDT`` message goes to, is
    read and decoded by several tasks without a shuffle.
    """

    format: str = "kafka"
    servers: str = "localhost:9092"
    topic: str = "market.trades.v1"
    path: str | None = None
    glob: str | None = None
    min_partitions: int | None = None
    options: dict = field(default_factory=dict)


def read_trade_stream(
    spark: SparkSession,
    source: TopicSource,
    starting_offsets: str = "latest",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the trade topic as a stream of ``(key, value, ...)`` records.

    Kafka starts at ``starting_offsets`` ("latest" by default) and keeps going
    when offsets have aged out of retention (``failOnDataLoss=false``); a
    restart from a checkpoint resumes after the last processed offsets.
    A file source replays every stored file, then picks up new ones, so it takes
    "earliest" only.
    """
    if source.format == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", "false")
        )
        if source.min_partitions:
            reader = reader.option("minPartitions", source.min_partitions)
        for k, v in source.options.items():
            reader = reader.option(k, v)
        return reader.load().select(*schemas.TOPIC_RECORD_COLUMNS)
    if source.format == "files":
        if starting_offsets != "earliest":
            raise ValueError("a file topic is read from its earliest offsets only")
        reader = spark.readStream.schema(schemas.TOPIC_RECORD)
        if source.glob:
            reader = reader.option("pathGlobFilter", source.glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        for k, v in source.options.items():
            reader = reader.option(k, v)
        return reader.parquet(source.path).select(*schemas.TOPIC_RECORD_COLUMNS)
    raise ValueError(f"unknown topic source format {source.format!r}")


def read_trade_records(spark: SparkSession, source: TopicSource) -> DataFrame:
    """The whole trade topic as a batch DataFrame (from the earliest offsets)."""
    if source.format == "kafka":
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", source.servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .option("failOnDataLoss", "false")
        )
        if source.min_partitions:
            reader = reader.option("minPartitions", source.min_partitions)
        for k, v in source.options.items():
            reader = reader.option(k, v)
        return reader.load().select(*schemas.TOPIC_RECORD_COLUMNS)
    if source.format == "files":
        reader = spark.read.schema(schemas.TOPIC_RECORD)
        if source.glob:
            reader = reader.option("pathGlobFilter", source.glob)
        return reader.parquet(source.path).select(*schemas.TOPIC_RECORD_COLUMNS)
    raise ValueError(f"unknown topic source format {source.format!r}")
