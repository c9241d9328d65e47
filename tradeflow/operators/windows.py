"""Sliding-window trade metrics, for batch DataFrames and streams alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions import ratio, round_half_away
from tradeflow.functions.durations import duration_micros
from tradeflow.functions.timeparts import floor_div


def _trade_order():
    # Order of trades inside a window: event time, then trade time, then price
    # (nulls first). The price breaks the last tie, since trades carry no id,
    # so open and close do not depend on arrival or shuffle order.
    return F.struct("event_ts", "trade_time", "price")


def window_metrics(
    trades: DataFrame,
    duration: str = "1 minute",
    slide: str = "30 seconds",
) -> DataFrame:
    """Per symbol and sliding window on ``event_ts``: VWAP, volume, count, low, high,
    open, close and percentage change.

    Windows are half-open ``[start, start + duration)`` and aligned to the
    epoch, so with the defaults each trade falls in two windows. Rows without
    ``event_ts`` are skipped; a null symbol forms its own group.

    A batch whose window length is a whole number of slides is aggregated in
    panes (tumbling slices one slide long): trades are aggregated once per
    symbol and pane, and each window then combines its panes. Trades are not
    copied into every window they fall in, and the open and close of a window
    are those of its first and last non-empty pane. A stream keeps the
    single watermarked aggregation over Spark's ``window``, whose state the
    watermark evicts.
    """
    duration_us, slide_us = duration_micros(duration), duration_micros(slide)
    if trades.isStreaming or duration_us % slide_us:
        return _windows_direct(trades, duration, slide)
    return _windows_by_pane(trades, slide_us, duration_us // slide_us)


def _measures(grouped):
    return grouped.agg(
        F.sum(F.col("price") * F.col("quantity")).alias("_turnover"),
        F.sum("quantity").alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
        F.min_by("price", _trade_order()).alias("price_open"),
        F.max_by("price", _trade_order()).alias("price_close"),
    )


def _finish(agg: DataFrame, start, end) -> DataFrame:
    change = ratio(F.col("price_close") - F.col("price_open"), F.col("price_open")) * 100
    return agg.select(
        "symbol",
        ratio(F.col("_turnover"), F.col("volume")).alias("vwap"),
        "volume",
        "trade_count",
        "price_min",
        "price_max",
        "price_open",
        "price_close",
        round_half_away(change, 4).alias("price_change_pct"),
        start.alias("window_start"),
        end.alias("window_end"),
    )


def _windows_direct(trades: DataFrame, duration: str, slide: str) -> DataFrame:
    grouped = trades.where(F.col("event_ts").isNotNull()).groupBy(
        F.window("event_ts", duration, slide).alias("window"), F.col("symbol")
    )
    agg = _measures(grouped)
    return _finish(agg, F.col("window.start"), F.col("window.end"))


def _windows_by_pane(trades: DataFrame, slide_us: int, panes: int) -> DataFrame:
    pane = floor_div(F.unix_micros("event_ts"), slide_us)
    by_pane = _measures(trades.where(F.col("event_ts").isNotNull()).groupBy("symbol", pane.alias("_pane")))
    # Pane p belongs to the windows starting at panes p - panes + 1 .. p.
    starts = F.sequence(F.col("_pane") - (panes - 1), F.col("_pane"))
    into_windows = by_pane.select("*", F.explode(starts).alias("_start"))
    agg = into_windows.groupBy("symbol", "_start").agg(
        F.sum("_turnover").alias("_turnover"),
        F.sum("volume").alias("volume"),
        F.sum("trade_count").alias("trade_count"),
        F.min("price_min").alias("price_min"),
        F.max("price_max").alias("price_max"),
        F.min_by("price_open", "_pane").alias("price_open"),
        F.max_by("price_close", "_pane").alias("price_close"),
    )
    start_us = F.col("_start") * F.lit(slide_us)
    return _finish(agg, F.timestamp_micros(start_us), F.timestamp_micros(start_us + F.lit(slide_us * panes)))


def watermark_bound(trades: DataFrame, delay: str = "30 seconds") -> int | None:
    """The final watermark of a stream over ``trades``, in epoch microseconds:
    the largest ``event_ts`` minus ``delay``.

    One scalar from a global aggregate, or None when no trade has an event
    time. It stays an integer, so no time zone touches it on the way.
    """
    row = trades.agg(F.max(F.unix_micros("event_ts")).alias("latest")).first()
    if row is None or row["latest"] is None:
        return None
    return int(row["latest"]) - duration_micros(delay)


def finalized_by_watermark(metrics: DataFrame, trades: DataFrame, delay: str = "30 seconds") -> DataFrame:
    """Keep the windows with ``window_end <= M - delay``, M the largest ``event_ts``.

    That is what a stream with that watermark has emitted in append mode once
    all ``trades`` arrived in one micro-batch and the stream ended.
    """
    bound = watermark_bound(trades, delay)
    if bound is None:
        return metrics.where(F.lit(False))
    return metrics.where(F.unix_micros("window_end") <= F.lit(bound))


def late_trades(windows: DataFrame, final_windows: DataFrame) -> DataFrame:
    """Trades that a window stream left out as too late, per symbol and window.

    ``windows`` has the metrics of all trades for the windows that are closed, and
    ``final_windows`` what the stream made of them. A window that only late trades
    fall in is missing from the stream. Windows without a loss are not listed.
    """
    keys = ["symbol", "window_start", "window_end"]
    every = windows.select(*keys, F.col("trade_count").alias("n"), F.lit(0).cast("long").alias("kept"))
    final = final_windows.select(*keys, F.lit(0).cast("long").alias("n"), F.col("trade_count").alias("kept"))
    counts = every.unionByName(final).groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("kept").alias("kept_trades"))
    dropped = counts.select(*keys, (F.col("n") - F.col("kept_trades")).alias("dropped_trades"), "kept_trades")
    return dropped.where("dropped_trades > 0")
