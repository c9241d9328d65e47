"""Structured Streaming plans: watermarked window metrics, sinks and the live job."""

from tradeflow.streaming.candlesticks import keep_candlesticks, read_candlesticks
from tradeflow.streaming.compaction import closed_days, compact_days
from tradeflow.streaming.job import (
    StreamJobConfig,
    archive_metrics,
    archive_trades,
    await_pipeline,
    run_stream_pipeline,
)
from tradeflow.streaming.metrics import finalized_window_metrics, live_window_metrics
from tradeflow.streaming.sinks import (
    TopicSink,
    append_batch,
    archive_stream,
    batch_writer,
    preview_metrics,
    publish_batch,
    publish_messages,
    read_published,
)

__all__ = [name for name in dir() if not name.startswith("_")]
