"""Jobs over the raw exchange feed (``exchange_frames``): the producer side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow import operators as ops
from tradeflow import schemas
from tradeflow.functions import epoch_millis_to_timestamp
from tradeflow.sources.feed import read_exchange_frames
from tradeflow.sources.tables import read_table as scan
from tradeflow.sources.tables import table_path
from tradeflow.sources.topic import TopicSource
from tradeflow.storage import is_dir, new_work_dir
from tradeflow.streaming.job import StreamJobConfig, start_archive_trades
from tradeflow.streaming.sinks import TopicSink, publish_messages, read_published


def exchange_frames(spark: SparkSession, tables: str) -> DataFrame:
    """The stored feed."""
    return scan(spark, tables, "exchange_frames")


def tracked_pairs(spark: SparkSession, tables: str) -> DataFrame:
    return scan(spark, tables, "tracked_pairs")


def normalize_exchange_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Exchange frames normalized to trade records."""
    return ops.normalize_exchange_trades(exchange_frames(spark, tables))


def rejected_frames(spark: SparkSession, tables: str) -> DataFrame:
    """Frames normalization drops."""
    return ops.rejected_frames(exchange_frames(spark, tables))


def feed_trades(frames: DataFrame, pairs: DataFrame) -> DataFrame:
    """Normalized trades of the tracked pairs: what the producer publishes."""
    return ops.select_symbols(ops.normalize_exchange_trades(frames), pairs)


def _frame_stream(spark: SparkSession, tables: str) -> DataFrame:
    path = table_path(tables, "exchange_frames")
    if is_dir(spark, path):
        return read_exchange_frames(spark, path, stream=True)
    return read_exchange_frames(spark, tables.rstrip("/"), glob="exchange_frames.parquet", stream=True)


def ingest_exchange_feed(
    frames: DataFrame,
    pairs: DataFrame,
    sink: TopicSink,
    checkpoint: str,
    every: str | None = None,
    available_now: bool = False,
):
    """Producer job on a stream of frames: normalize, keep tracked pairs and
    publish one message per trade to the trade topic, keyed by symbol.

    Bad frames are dropped without stopping the stream; a Kafka sink waits
    for all replicas and retries failed sends; the checkpoint lets a restart
    resume after the last published batch.
    """
    messages = ops.encode_trade_messages(feed_trades(frames, pairs))
    return publish_messages(
        messages, sink, checkpoint, every=every, output_mode="append", available_now=available_now
    )


def exchange_feed_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Run the producer over the whole feed; returns the published messages."""
    work = new_work_dir(spark, "feed-ingest")
    sink = TopicSink(format="files", path=f"{work}/trade_topic", topic="market.trades.v1")
    ingest_exchange_feed(
        _frame_stream(spark, tables), tracked_pairs(spark, tables), sink, f"{work}/checkpoint", available_now=True
    ).awaitTermination()
    published = read_published(spark, sink)
    return published.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def feed_to_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Feed to producer to trade topic to raw trades table; returns that table."""
    work = new_work_dir(spark, "feed-archive")
    sink = TopicSink(format="files", path=f"{work}/trade_topic", topic="market.trades.v1")
    ingest_exchange_feed(
        _frame_stream(spark, tables), tracked_pairs(spark, tables), sink, f"{work}/producer", available_now=True
    ).awaitTermination()
    config = StreamJobConfig(
        source=TopicSource(format="files", path=sink.path),
        trades_table=f"{work}/trades",
        metrics_table=f"{work}/metrics",
        metrics_sink=TopicSink(format="files", path=f"{work}/metrics_topic"),
        checkpoints=f"{work}/checkpoints",
        starting_offsets="earliest",
        available_now=True,
    )
    start_archive_trades(spark, config).awaitTermination()
    return scan(spark, config.trades_table, schema=schemas.RAW_TRADES)


def feed_to_alerts(spark: SparkSession, tables: str, threshold: float = 0.5) -> DataFrame:
    """Feed to alerts in one batch plan: normalize, keep tracked pairs, window,
    clean, take movers and alert above the threshold."""
    trades = feed_trades(exchange_frames(spark, tables), tracked_pairs(spark, tables))
    trades = trades.withColumn("event_ts", epoch_millis_to_timestamp(F.col("event_time")))
    movers = ops.top_movers(ops.clean_metrics(ops.window_metrics(trades)), 5)
    return ops.price_alerts(movers, threshold)
