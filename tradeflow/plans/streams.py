"""Streaming jobs over the trade topic, run to completion on what it holds.

The topic is read as a stream from the earliest offsets with an
``availableNow`` trigger: every stored record arrives in the first
micro-batch and the stream then ends, exactly as a restarted live job would
catch up. Outputs go to tables under the shared checkpoint folder and are
read back as the result.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow import operators as ops
from tradeflow import schemas
from tradeflow.sources.tables import read_table as scan
from tradeflow.sources.tables import table_path
from tradeflow.sources.topic import TopicSource, read_trade_stream as subscribe
from tradeflow.storage import is_dir, new_work_dir, path_exists, staged
from tradeflow.streaming.candlesticks import keep_candlesticks, read_candlesticks
from tradeflow.streaming.compaction import closed_days, compact_days
from tradeflow.streaming.job import StreamJobConfig, run_stream_pipeline, start_archive_metrics, start_archive_trades
from tradeflow.streaming.metrics import finalized_window_metrics as finalized
from tradeflow.streaming.metrics import live_window_metrics as live
from tradeflow.streaming.sinks import (
    BATCH_COLUMN,
    TopicSink,
    archive_stream,
    publish_messages,
    read_published,
)
from tradeflow.streaming.sinks import preview_metrics as preview

log = logging.getLogger(__name__)


def topic_source(spark: SparkSession, tables: str, name: str = "trade_records") -> TopicSource:
    """The stored topic table as a file topic source."""
    path = table_path(tables, name)
    if is_dir(spark, path):
        return TopicSource(format="files", path=path)
    return TopicSource(format="files", path=tables.rstrip("/"), glob=f"{name}.parquet")


def _decoded_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    return ops.decode_trade_messages(subscribe(spark, source, starting_offsets="earliest"))


def read_trade_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Every topic record read once as a stream from the earliest offsets."""
    work = new_work_dir(spark, "topic-read")
    query = (
        subscribe(spark, topic_source(spark, tables), starting_offsets="earliest")
        .writeStream.format("parquet")
        .option("path", f"{work}/records")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(schemas.TOPIC_RECORD).parquet(f"{work}/records")


def finalized_window_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Windows the 30 s watermark has finalized once the whole topic arrived."""
    work = new_work_dir(spark, "finalized-windows")
    query = (
        finalized(_decoded_stream(spark, topic_source(spark, tables)))
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{work}/windows")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(schemas.RAW_METRICS).parquet(f"{work}/windows")


def last_revisions(revisions: DataFrame, keys: tuple[str, ...] = ("symbol", "window_start")) -> DataFrame:
    """The latest revision of each window among revisions tagged with their batch."""
    latest_first = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return (
        revisions.withColumn("_rn", F.row_number().over(latest_first))
        .where(F.col("_rn") == 1)
        .drop("_rn", BATCH_COLUMN)
    )


def live_window_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Last revision of every window of the live (update-mode) metrics stream."""
    work = new_work_dir(spark, "live-windows")
    query = archive_stream(
        live(_decoded_stream(spark, topic_source(spark, tables))),
        f"{work}/revisions",
        f"{work}/checkpoint",
        available_now=True,
        output_mode="update",
    )
    query.awaitTermination()
    revisions = spark.read.parquet(f"{work}/revisions")
    return last_revisions(revisions).select(*schemas.RAW_METRICS_COLUMNS)


def _job_config(spark: SparkSession, tables: str, work: str, preview: bool = False) -> StreamJobConfig:
    return StreamJobConfig(
        source=topic_source(spark, tables),
        trades_table=f"{work}/trades",
        metrics_table=f"{work}/metrics",
        metrics_sink=TopicSink(format="files", path=f"{work}/metrics_topic"),
        checkpoints=f"{work}/checkpoints",
        starting_offsets="earliest",
        available_now=True,
        preview=preview,
    )


def archive_trades_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The raw trades table after the archive stream consumed the whole topic."""
    config = _job_config(spark, tables, new_work_dir(spark, "trades-archive"))
    start_archive_trades(spark, config).awaitTermination()
    return scan(spark, config.trades_table, schema=schemas.RAW_TRADES)


def compacted_trade_days(spark: SparkSession, tables: str) -> DataFrame:
    """The closed days of the archived topic, merged from micro-batch files into a few files a day."""
    config = _job_config(spark, tables, new_work_dir(spark, "trades-compaction"))
    start_archive_trades(spark, config).awaitTermination()
    if not path_exists(spark, config.trades_table):
        return spark.createDataFrame([], schemas.RAW_TRADES)
    days = closed_days(spark.read.parquet(config.trades_table), "event_date")
    if not days:
        return spark.createDataFrame([], schemas.RAW_TRADES)
    compacted = f"{config.trades_table}-compacted"
    compact_days(spark, config.trades_table, compacted, "event_date", days)
    return scan(spark, compacted, schema=schemas.RAW_TRADES)


def archive_metrics_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The raw metrics table after the archive stream consumed the whole topic."""
    config = _job_config(spark, tables, new_work_dir(spark, "metrics-archive"))
    start_archive_metrics(spark, config).awaitTermination()
    return scan(spark, config.metrics_table, schema=schemas.RAW_METRICS)


def publish_live_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """The last message published for each key and window of the metrics topic."""
    work = new_work_dir(spark, "live-topic")
    sink = TopicSink(format="files", path=f"{work}/metrics_topic")
    messages = ops.encode_metric_messages(live(_decoded_stream(spark, topic_source(spark, tables))))
    publish_messages(messages, sink, f"{work}/checkpoint", available_now=True).awaitTermination()
    return latest_messages(read_published(spark, sink))


def latest_messages(records: DataFrame) -> DataFrame:
    """Per key and window found in the value, the last metric message published."""
    window_start = F.get_json_object(F.col("value").cast("string"), "$.window_start")
    latest_first = Window.partitionBy("key", "_window").orderBy(
        F.col(BATCH_COLUMN).desc(), F.col("offset").desc()
    )
    return (
        records.withColumn("_window", window_start)
        .withColumn("_rn", F.row_number().over(latest_first))
        .where(F.col("_rn") == 1)
        .select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    )


def preview_metrics(spark: SparkSession, tables: str, rows: int = 20) -> DataFrame:
    """Live revisions as the console preview shows them: up to 20 per trigger."""
    work = new_work_dir(spark, "preview")
    metrics = live(_decoded_stream(spark, topic_source(spark, tables)))
    preview(metrics, rows, table=f"{work}/shown", checkpoint=f"{work}/checkpoint", available_now=True).awaitTermination()
    if not path_exists(spark, f"{work}/shown"):
        return spark.createDataFrame([], schemas.RAW_METRICS)
    return scan(spark, f"{work}/shown", schema=schemas.RAW_METRICS)


def trade_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the live trade job over the whole topic; returns the raw metrics table."""
    config = _job_config(spark, tables, new_work_dir(spark, "trade-job"))
    run_stream_pipeline(spark, config)
    return scan(spark, config.metrics_table, schema=schemas.RAW_METRICS)


def candlestick_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The stored chart candles after the stream consumed the whole topic."""
    work = new_work_dir(spark, "candlesticks")
    trades = _decoded_stream(spark, topic_source(spark, tables))
    keep_candlesticks(trades, f"{work}/candles", f"{work}/checkpoint", available_now=True).awaitTermination()
    return read_candlesticks(spark, f"{work}/candles")


def stream_to_alerts(spark: SparkSession, tables: str, threshold: float = 0.5) -> DataFrame:
    """Archive finalized windows from the topic stream, rebuild the movers mart
    from that table and return the alerts the next check raises."""
    config = _job_config(spark, tables, new_work_dir(spark, "stream-alerts"))
    start_archive_metrics(spark, config).awaitTermination()
    raw = scan(spark, config.metrics_table, schema=schemas.RAW_METRICS)
    movers = staged(ops.top_movers(ops.clean_metrics(raw), 5, ordered=False), "top-movers")
    ops.log_spike_report(ops.spike_report(movers, threshold), log)
    return ops.price_alerts(movers, threshold)
