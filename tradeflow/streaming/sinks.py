"""Sinks of the trade stream: idempotent table appends, the metrics topic and
the console preview.

Table appends go through ``foreachBatch``. Each micro-batch lands in its own
partition ``batch=<run>-<id>`` by dynamic partition overwrite, and a commit
marker is written after it, so a batch that is retried or replayed is
stored once. ``run`` is the streaming query id kept in the checkpoint; a new
checkpoint starts batch ids at 0 again under a new run and cannot collide
with earlier batches.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradeflow.schemas import TOPIC_RECORD
from tradeflow.storage import new_work_dir, path_exists, read_small_text, write_marker

BATCH_COLUMN = "batch"


def batch_label(run: str, batch_id: int) -> str:
    """Partition value of a batch; zero-padded so that labels sort by id within a run."""
    return f"{run}-{int(batch_id):012d}"


def append_batch(
    df: DataFrame,
    batch_id: int,
    table: str,
    run: str = "batch",
    partition_by: tuple[str, ...] = (),
    fmt: str = "parquet",
    keep: bool = True,
) -> bool:
    """Append one micro-batch to ``table`` idempotently; True when rows were written.

    ``keep`` holds the batch while it is tested for rows and written, so that an
    aggregation runs once. Turn it off for rows that are merely read and mapped.

    An empty batch writes nothing (a missing table stays missing). A batch id
    already committed under ``run`` is skipped. A write that failed half way
    is redone in full, because the batch partition is overwritten.
    """
    spark = df.sparkSession
    marker = f"{table}/_batches/{run}/{int(batch_id)}"
    if path_exists(spark, marker):
        return False
    batch = df.persist(StorageLevel.MEMORY_AND_DISK) if keep else df
    try:
        if batch.isEmpty():
            return False
        (
            batch.withColumn(BATCH_COLUMN, F.lit(batch_label(run, batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by, BATCH_COLUMN)
            .format(fmt)
            .save(table)
        )
        write_marker(spark, marker, batch_label(run, batch_id))
        return True
    finally:
        if keep:
            batch.unpersist()


def checkpoint_run_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the streaming query owning ``checkpoint`` (kept across restarts)."""
    return json.loads(read_small_text(spark, f"{checkpoint}/metadata"))["id"]


def batch_writer(
    table: str, checkpoint: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet", keep: bool = True
):
    """A ``foreachBatch`` function appending each micro-batch with ``append_batch``."""
    state: dict[str, str] = {}

    def write(df: DataFrame, batch_id: int) -> None:
        if "run" not in state:
            state["run"] = checkpoint_run_id(df.sparkSession, checkpoint)
        append_batch(df, batch_id, table, run=state["run"], partition_by=partition_by, fmt=fmt, keep=keep)

    return write


def start_with_trigger(writer, every: str | None, available_now: bool) -> StreamingQuery:
    """Starts a stream that drains its source once, or one that runs at an interval."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def archive_stream(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    every: str = "30 seconds",
    available_now: bool = False,
    partition_by: tuple[str, ...] = (),
    name: str | None = None,
    output_mode: str = "append",
    keep: bool = True,
) -> StreamingQuery:
    """Write every micro-batch of ``stream`` to ``table`` through ``append_batch``.

    In update mode each batch holds the revised rows, tagged by their batch.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(batch_writer(table, checkpoint, partition_by, keep=keep))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    return start_with_trigger(writer, every, available_now)


@dataclass(frozen=True)
class TopicSink:
    """Where keyed messages are published.

    ``format="kafka"`` writes to ``topic`` on ``servers`` and waits for every
    in-sync replica (``acks=all``), retrying failed sends. ``format="files"``
    stands in for a topic: each micro-batch goes to ``path`` as topic records
    (the columns a Kafka source returns) in its own ``batch`` partition, so
    the folder can be read back as a topic and readers can take the latest
    revision.
    """

    format: str = "kafka"
    servers: str = "localhost:9092"
    topic: str = "market.metrics.v1"
    path: str | None = None
    partitions: int = 64
    options: dict = field(default_factory=dict)


def publish_messages(
    messages: DataFrame,
    sink: TopicSink,
    checkpoint: str,
    every: str = "15 seconds",
    output_mode: str = "update",
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Publish keyed ``(key, value)`` messages of a stream to a topic."""
    messages = messages.select("key", "value")
    if sink.format == "kafka":
        writer = (
            messages.writeStream.format("kafka")
            .outputMode(output_mode)
            .option("kafka.bootstrap.servers", sink.servers)
            .option("topic", sink.topic)
            .option("kafka.acks", "all")
            .option("kafka.retries", "5")
            .option("checkpointLocation", checkpoint)
        )
        for k, v in sink.options.items():
            writer = writer.option(k, v)
    elif sink.format == "files":
        writer = (
            messages.writeStream.outputMode(output_mode)
            .foreachBatch(topic_writer(sink, checkpoint))
            .option("checkpointLocation", checkpoint)
        )
    else:
        raise ValueError(f"unknown topic sink format {sink.format!r}")
    if name:
        writer = writer.queryName(name)
    return start_with_trigger(writer, every, available_now)


def publish_batch(messages: DataFrame, sink: TopicSink, run: str = "batch", batch_id: int = 0) -> None:
    """Publish a batch DataFrame of ``(key, value)`` messages."""
    messages = messages.select("key", "value")
    if sink.format == "kafka":
        writer = (
            messages.write.format("kafka")
            .option("kafka.bootstrap.servers", sink.servers)
            .option("topic", sink.topic)
            .option("kafka.acks", "all")
            .option("kafka.retries", "5")
        )
        for k, v in sink.options.items():
            writer = writer.option(k, v)
        writer.save()
    elif sink.format == "files":
        _append_to_topic(messages, sink, run, batch_id)
    else:
        raise ValueError(f"unknown topic sink format {sink.format!r}")


def as_topic_records(messages: DataFrame, sink: TopicSink, first_offset: int = 0) -> DataFrame:
    """Keyed messages as the records a topic would hold, for a file topic.

    The partition comes from a hash of the key. Offsets start at ``first_offset``
    and rise in write order; they are unique in the whole topic and have gaps,
    so that no task has to number a whole partition.
    """
    return messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(sink.topic).alias("topic"),
        F.pmod(F.xxhash64("key"), F.lit(sink.partitions)).cast("int").alias("partition"),
        (F.lit(first_offset) + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def _append_to_topic(messages: DataFrame, sink: TopicSink, run: str, batch_id: int) -> None:
    """Appends a batch to a file topic, with offsets after the last ones written.

    A small file in the topic's folder keeps the next free offset. It is brought
    up to date after every delivery, repeated ones included, so a stop between
    the two writes leaves no offset to be given twice.
    """
    spark, mark = messages.sparkSession, f"{sink.path}/_next_offset"
    first = int(read_small_text(spark, mark)) if path_exists(spark, mark) else 0
    append_batch(as_topic_records(messages, sink, first), batch_id, sink.path, run=run)
    if path_exists(spark, f"{sink.path}/_batches/{run}/{int(batch_id)}"):
        own = read_published(spark, sink).where(F.col(BATCH_COLUMN) == batch_label(run, batch_id))
        last = own.agg(F.max("offset")).first()[0]
        write_marker(spark, mark, str(max(first, last + 1)))


def topic_writer(sink: TopicSink, checkpoint: str):
    """A ``foreachBatch`` function publishing each micro-batch to a file topic."""
    state: dict[str, str] = {}

    def write(df: DataFrame, batch_id: int) -> None:
        if "run" not in state:
            state["run"] = checkpoint_run_id(df.sparkSession, checkpoint)
        _append_to_topic(df, sink, state["run"], batch_id)

    return write


def read_published(spark: SparkSession, sink: TopicSink) -> DataFrame:
    """Records a file topic holds, with the ``batch`` label of each."""
    return spark.read.schema(T.StructType(TOPIC_RECORD.fields + [T.StructField(BATCH_COLUMN, T.StringType())])).parquet(sink.path)


def preview_metrics(
    metrics: DataFrame,
    rows: int = 20,
    every: str = "15 seconds",
    checkpoint: str | None = None,
    table: str | None = None,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Prints up to ``rows`` live metric revisions per trigger, untruncated.

    The newest windows come first, then symbols in order. ``table`` keeps the printed
    rows for later inspection. The checkpoint goes under the shared checkpoint folder.
    """
    checkpoint = checkpoint or new_work_dir(metrics.sparkSession, "preview-checkpoint")
    keep = batch_writer(table, checkpoint) if table else None

    def show(revised: DataFrame, batch_id: int) -> None:
        newest = revised.orderBy(F.col("window_start").desc(), F.col("symbol").asc_nulls_first()).limit(rows)
        newest = newest.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if newest.isEmpty():
                return
            newest.show(rows, truncate=False)
            if keep:
                keep(newest, batch_id)
        finally:
            newest.unpersist()

    writer = metrics.writeStream.outputMode("update").foreachBatch(show).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return start_with_trigger(writer, every, available_now)
