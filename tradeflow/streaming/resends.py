"""Trades archived once, though their producer sent some messages again.

A producer that gets no answer repeats a message, within seconds and often into the
next micro-batch. Copies of a message that follow one another without a longer
pause are one sending. A micro-batch remembers the messages of its last seconds
for the next one; that memory lies with the stream's checkpoint, and is as
large as the traffic of one pause.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow.functions import utc_date
from tradeflow.functions.durations import duration_micros
from tradeflow.functions.timeparts import floor_div
from tradeflow.operators.messages import decode_trade_messages
from tradeflow.storage import path_exists
from tradeflow.streaming.sinks import append_batch, checkpoint_run_id, start_with_trigger

MEMORY = "batch bigint, key binary, value_hash string, last_sent bigint"


def sendings(records: DataFrame, remembered: DataFrame, pause: str = "30 seconds") -> DataFrame:
    """Copies of each message, gathered by time, with ``starts`` where a new sending begins.

    Copies have the same key and value, byte for byte. ``remembered`` holds the last
    times of earlier messages. Times are cut into slots as long as the pause. Copies in one slot
    always belong together, so each task reduces them to one row, however often a
    message is repeated.
    """
    longest = duration_micros(pause)
    sent = F.unix_micros("timestamp")
    copies = records.groupBy("key", "value", floor_div(sent, longest).alias("slot")).agg(
        F.min(sent).alias("first_sent"), F.max(sent).alias("last_sent")
    )
    fresh = copies.select("key", F.sha2("value", 256).alias("value_hash"), "first_sent", "last_sent", "value", F.lit(True).alias("fresh"))
    old = remembered.select("key", "value_hash", F.col("last_sent").alias("first_sent"), "last_sent", F.lit(False).alias("fresh"))
    before = Window.partitionBy("key", "value_hash").orderBy("first_sent", "fresh").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max("last_sent").over(before)
    starts = F.col("fresh") & (latest.isNull() | (F.col("first_sent") - latest > longest))
    return fresh.unionByName(old, allowMissingColumns=True).withColumn("starts", starts)


def archive_trades_once(
    records: DataFrame,
    table: str,
    checkpoint: str,
    pause: str = "30 seconds",
    every: str = "30 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Appends a stream of topic records to the raw trades table, each sending of a message once.

    Junk and late trades follow the same rule, and nothing else is left out.
    Micro-batches must follow the records' ``timestamp``, as a topic's do. The memory has
    two copies: a batch reads the one of the batch before and replaces the other,
    so that a repeated batch finds what it found the first time.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, copies = batch.sparkSession, [f"{checkpoint}/sent-{n}" for n in (0, 1)]
        previous = copies[(batch_id - 1) % 2]
        remembered = spark.createDataFrame([], MEMORY)
        if path_exists(spark, previous):
            remembered = spark.read.schema(MEMORY).parquet(previous).where(F.col("batch") == batch_id - 1)
        sent = sendings(batch, remembered, pause).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            latest = sent.agg(F.max("last_sent")).first()[0]
            if latest is None:
                return
            recent = sent.where(F.col("last_sent") >= latest - duration_micros(pause)).groupBy("key", "value_hash")
            memory = recent.agg(F.max("last_sent").alias("last_sent")).withColumn("batch", F.lit(batch_id).cast("long"))
            memory.select("batch", "key", "value_hash", "last_sent").write.mode("overwrite").parquet(copies[batch_id % 2])
            trades = decode_trade_messages(sent.where("starts")).withColumn("event_date", utc_date(F.col("event_ts")))
            run = checkpoint_run_id(spark, checkpoint)
            append_batch(trades, batch_id, table, run=run, partition_by=("event_date",), keep=False)
        finally:
            sent.unpersist()

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).queryName("archive_trades_once")
    return start_with_trigger(writer, every, available_now)
