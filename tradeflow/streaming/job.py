"""The live trade job: one trade topic feeding four streaming queries.

1. raw trades archive (every decoded record, appended every 30 s);
2. raw metrics archive (finalized windows, appended every 30 s);
3. live metrics topic (every revision of open windows, every 15 s);
4. optional console preview (every 15 s).

Each query has its own checkpoint under ``checkpoints`` and resumes from it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow.functions import utc_date
from tradeflow.operators.messages import decode_trade_messages, encode_metric_messages
from tradeflow.sources.topic import TopicSource, read_trade_stream
from tradeflow.streaming.metrics import finalized_window_metrics, live_window_metrics
from tradeflow.streaming.sinks import TopicSink, archive_stream, preview_metrics, publish_messages

log = logging.getLogger(__name__)


@dataclass
class StreamJobConfig:
    """Settings of the live trade job; defaults are the production cadence."""

    source: TopicSource
    trades_table: str
    metrics_table: str
    metrics_sink: TopicSink
    checkpoints: str
    starting_offsets: str = "latest"
    watermark: str = "30 seconds"
    table_every: str = "30 seconds"
    live_every: str = "15 seconds"
    preview: bool = False
    preview_rows: int = 20
    available_now: bool = False
    max_files_per_trigger: int | None = None
    extra: dict = field(default_factory=dict)


def _trades(spark: SparkSession, config: StreamJobConfig):
    records = read_trade_stream(
        spark, config.source, config.starting_offsets, config.max_files_per_trigger
    )
    return decode_trade_messages(records)


def archive_trades(
    trades: DataFrame,
    table: str,
    checkpoint: str,
    every: str = "30 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Append every decoded trade of a stream (late or invalid ones included) to
    the raw trades table, once per micro-batch, partitioned by the UTC day of the event."""
    return archive_stream(
        trades.withColumn("event_date", utc_date(F.col("event_ts"))),
        table,
        checkpoint,
        every=every,
        available_now=available_now,
        partition_by=("event_date",),
        name="archive_trades",
        keep=False,
    )


def archive_metrics(
    trades: DataFrame,
    table: str,
    checkpoint: str,
    every: str = "30 seconds",
    watermark: str = "30 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Append finalized windows of a trade stream to the raw metrics table,
    partitioned by the UTC day of the window start. Window state and the
    watermark live in the checkpoint, so a restart continues them."""
    metrics = finalized_window_metrics(trades, watermark)
    return archive_stream(
        metrics.withColumn("window_date", utc_date(F.col("window_start"))),
        table,
        checkpoint,
        every=every,
        available_now=available_now,
        partition_by=("window_date",),
        name="archive_metrics",
    )


def start_archive_trades(spark: SparkSession, config: StreamJobConfig) -> StreamingQuery:
    """Query 1: append every decoded record to the raw trades table."""
    return archive_trades(
        _trades(spark, config),
        config.trades_table,
        f"{config.checkpoints}/trades",
        every=config.table_every,
        available_now=config.available_now,
    )


def start_archive_metrics(spark: SparkSession, config: StreamJobConfig) -> StreamingQuery:
    """Query 2: append finalized windows to the raw metrics table, by UTC day."""
    return archive_metrics(
        _trades(spark, config),
        config.metrics_table,
        f"{config.checkpoints}/metrics",
        every=config.table_every,
        watermark=config.watermark,
        available_now=config.available_now,
    )


def start_publish_live(spark: SparkSession, config: StreamJobConfig) -> StreamingQuery:
    """Query 3: publish every revision of open windows to the metrics topic."""
    metrics = live_window_metrics(_trades(spark, config), config.watermark)
    return publish_messages(
        encode_metric_messages(metrics),
        config.metrics_sink,
        f"{config.checkpoints}/live",
        every=config.live_every,
        output_mode="update",
        available_now=config.available_now,
        name="publish_live_metrics",
    )


def start_preview(spark: SparkSession, config: StreamJobConfig) -> StreamingQuery:
    """Query 4: console preview of live revisions."""
    metrics = live_window_metrics(_trades(spark, config), config.watermark)
    return preview_metrics(
        metrics,
        rows=config.preview_rows,
        every=config.live_every,
        checkpoint=f"{config.checkpoints}/preview",
        available_now=config.available_now,
        name="preview_metrics",
    )


def run_stream_pipeline(spark: SparkSession, config: StreamJobConfig, wait: bool = True) -> list[StreamingQuery]:
    """Start the job's queries on one source; with ``wait``, block until it ends.

    With processing-time triggers the job runs until any query stops or
    fails, then stops the others. With ``available_now`` every query drains
    what the topic holds and ends by itself; the job waits for all of them.
    """
    queries = [
        start_archive_trades(spark, config),
        start_archive_metrics(spark, config),
        start_publish_live(spark, config),
    ]
    if config.preview:
        queries.append(start_preview(spark, config))
    if wait:
        await_pipeline(spark, queries, config.available_now)
    return queries


def await_pipeline(spark: SparkSession, queries: list[StreamingQuery], available_now: bool) -> None:
    """Wait for the job's queries; stop all when one stops, unless draining."""
    try:
        if available_now:
            for q in queries:
                q.awaitTermination()
        else:
            # Wait on these queries only: the session-wide awaitAnyTermination also
            # returns for queries of earlier jobs that ended in the same session.
            while all(q.isActive for q in queries):
                for q in queries:
                    if q.awaitTermination(1):
                        break
    finally:
        for q in queries:
            if q.isActive:
                log.info("stopping %s", q.name)
                q.stop()
    for q in queries:
        error = q.exception()
        if error is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {error}")
