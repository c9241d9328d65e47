"""Window metrics of a trade stream under an event-time watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.operators.windows import window_metrics

DEFAULT_WATERMARK = "30 seconds"


def finalized_window_metrics(
    trades: DataFrame,
    watermark: str = DEFAULT_WATERMARK,
    duration: str = "1 minute",
    slide: str = "30 seconds",
) -> DataFrame:
    """Window metrics to be written in append mode: each window once, when the
    watermark passes its end. Trades of windows already closed are dropped."""
    return window_metrics(trades.withWatermark("event_ts", watermark), duration, slide)


def live_window_metrics(
    trades: DataFrame,
    watermark: str = DEFAULT_WATERMARK,
    duration: str = "1 minute",
    slide: str = "30 seconds",
) -> DataFrame:
    """Window metrics to be written in update mode: a revised row each time an
    open window changes. The watermark bounds the state kept."""
    return window_metrics(trades.withWatermark("event_ts", watermark), duration, slide)


def trading_sessions(trades: DataFrame, pause: str = "2 minutes", watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Stretches of trading per symbol without a longer pause, to be written in append mode.

    A session is final once the watermark has passed its last trade by the pause. Its
    state merges when a trade joins two sessions. Trades without a symbol or an event
    time belong to none.
    """
    timed = trades.withWatermark("event_ts", watermark).where("symbol is not null and event_ts is not null")
    return (
        timed.groupBy("symbol", F.session_window("event_ts", pause))
        .agg(F.min("event_ts").alias("started_at"), F.max("event_ts").alias("ended_at"), F.count("*").alias("trade_count"), F.sum("quantity").alias("volume"))
        .drop("session_window")
    )


def with_silence(sessions: DataFrame) -> DataFrame:
    """Stored sessions with ``silent_seconds`` until the symbol's next one, null for its last.

    When many symbols fall silent at once, the feed was down; a session with many trades
    in a short time is a burst.
    """
    following = F.lead("started_at").over(Window.partitionBy("symbol").orderBy("started_at"))
    return sessions.withColumn("silent_seconds", (F.unix_micros(following) - F.unix_micros("ended_at")) / 1e6)
