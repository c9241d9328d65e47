"""Jobs over recorded deliveries of the trade topic (``trade_arrivals``).

Each delivery is one micro-batch, as when it was recorded, so trades come late
and messages come again as they did then.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tradeflow import operators as ops
from tradeflow import schemas
from tradeflow.sources.replay import replay_source
from tradeflow.sources.tables import read_table as scan
from tradeflow.sources.topic import read_trade_stream
from tradeflow.storage import new_work_dir, path_exists
from tradeflow.streaming.job import archive_metrics
from tradeflow.streaming.metrics import trading_sessions as sessions
from tradeflow.streaming.metrics import with_silence
from tradeflow.streaming.notifications import NOTIFICATION, decode_notifications, publish_spikes
from tradeflow.streaming.resends import archive_trades_once as archive_once
from tradeflow.streaming.signals import live_vwap_signals as judged
from tradeflow.streaming.sinks import BATCH_COLUMN, TopicSink, archive_stream, read_published

PARTITIONS = "spark.sql.shuffle.partitions"
SESSION = "symbol string, started_at timestamp, ended_at timestamp, trade_count bigint, volume double"
SIGNAL = (
    "symbol string, price double, quantity double, event_at timestamp, "
    "benchmark_end timestamp, benchmark_vwap double, signal string"
)


def _arrivals(spark: SparkSession, tables: str) -> DataFrame:
    return scan(spark, tables, "trade_arrivals")


def _replayed(spark: SparkSession, tables: str, work: str) -> DataFrame:
    source = replay_source(_arrivals(spark, tables), f"{work}/deliveries")
    return read_trade_stream(spark, source, "earliest")


@contextmanager
def state_per_core(spark: SparkSession):
    """Streams started inside keep their state in no more partitions than the cluster has cores.

    Every partition writes files of its own in each micro-batch, however little it holds,
    and a join has four of these stores. Tables that a micro-batch writes after a shuffle get
    fewer files, too. The session's own setting comes back afterwards.
    """
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, min(int(before), spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, before)


def archive_trades_once(spark: SparkSession, tables: str) -> DataFrame:
    """The raw trades table of a stream that leaves out what the producer sent again."""
    work = new_work_dir(spark, "trades-once")
    records = _replayed(spark, tables, work)
    with state_per_core(spark):
        query = archive_once(records, f"{work}/trades", f"{work}/checkpoint", available_now=True)
    query.awaitTermination()
    if not path_exists(spark, f"{work}/trades"):
        return spark.createDataFrame([], schemas.RAW_TRADES)
    return scan(spark, f"{work}/trades", schema=schemas.RAW_TRADES)


def spike_notifications(spark: SparkSession, tables: str, threshold: float = 0.5) -> DataFrame:
    """The messages of the alert topic: one when a price spike starts and one when it ends."""
    work = new_work_dir(spark, "spike-notifications")
    sink = TopicSink(format="files", path=f"{work}/alerts", topic="market.alerts.v1")
    trades = ops.decode_trade_messages(_replayed(spark, tables, work))
    with state_per_core(spark):
        query = publish_spikes(trades, sink, f"{work}/checkpoint", threshold, available_now=True)
    query.awaitTermination()
    if not path_exists(spark, sink.path):
        return spark.createDataFrame([], NOTIFICATION)
    return decode_notifications(read_published(spark, sink))


def late_trades_dropped(spark: SparkSession, tables: str) -> DataFrame:
    """Trades that the stream of window metrics left out as later than its watermark, per symbol and window.

    The stream itself runs over the deliveries. Its final windows are compared with
    those of all trades.
    """
    work = new_work_dir(spark, "late-trades")
    stream = ops.decode_trade_messages(_replayed(spark, tables, work))
    with state_per_core(spark):
        query = archive_metrics(stream, f"{work}/metrics", f"{work}/checkpoint", available_now=True)
    query.awaitTermination()
    trades = ops.decode_trade_messages(_arrivals(spark, tables))
    closed = ops.finalized_by_watermark(ops.window_metrics(trades), trades)
    final = spark.createDataFrame([], schemas.RAW_METRICS)
    if path_exists(spark, f"{work}/metrics"):
        final = scan(spark, f"{work}/metrics", schema=schemas.RAW_METRICS)
    return ops.late_trades(closed, final)


def trading_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Stretches of trading per symbol in the replayed topic, and how long each symbol was silent after them."""
    work = new_work_dir(spark, "trading-sessions")
    stream = ops.decode_trade_messages(_replayed(spark, tables, work))
    with state_per_core(spark):
        query = archive_stream(sessions(stream), f"{work}/sessions", f"{work}/checkpoint", available_now=True)
    query.awaitTermination()
    if not path_exists(spark, f"{work}/sessions"):
        return with_silence(spark.createDataFrame([], SESSION))
    return with_silence(spark.read.schema(SESSION).parquet(f"{work}/sessions").drop(BATCH_COLUMN))


def live_vwap_signals(spark: SparkSession, tables: str) -> DataFrame:
    """Every trade of the replayed topic, judged by the VWAP of the minute before it as the stream went on."""
    work = new_work_dir(spark, "live-signals")
    stream = ops.decode_trade_messages(_replayed(spark, tables, work))
    with state_per_core(spark):
        query = archive_stream(judged(stream), f"{work}/signals", f"{work}/checkpoint", available_now=True)
    query.awaitTermination()
    if not path_exists(spark, f"{work}/signals"):
        return spark.createDataFrame([], SIGNAL)
    return spark.read.schema(SIGNAL).parquet(f"{work}/signals").drop(BATCH_COLUMN)


def lost_records(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of topic offsets that never arrived, to be fetched again."""
    return ops.lost_records(_arrivals(spark, tables))
