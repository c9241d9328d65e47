"""Live trades judged by the VWAP of the minute before them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions import is_positive, ratio
from tradeflow.functions.durations import duration_micros
from tradeflow.functions.timeparts import floor_div
from tradeflow.operators.signals import vwap_signal
from tradeflow.streaming.metrics import DEFAULT_WATERMARK


def live_vwap_signals(
    trades: DataFrame, watermark: str = DEFAULT_WATERMARK, duration: str = "1 minute", slide: str = "30 seconds"
) -> DataFrame:
    """Every trade of a stream with the window that ended last before it, to be written in append mode.

    The window is final when it meets its trades, so each trade comes out once, some time
    after it was made. The benchmark is null where the symbol had no trade of positive price
    and quantity in that window. Trades without a symbol or an event time are left out, as are
    those later than the watermark.

    Trades meet windows by symbol and slide, so a busy symbol is spread over the tasks. The
    state holds the trades of one slide and the watermark's delay.
    """
    step = duration_micros(slide)
    timed = trades.withWatermark("event_ts", watermark).where("symbol is not null and event_ts is not null")
    valid = timed.where(is_positive(F.col("price")) & is_positive(F.col("quantity")))
    sums = valid.groupBy(F.window("event_ts", duration, slide), F.col("symbol").alias("traded")).agg(
        F.sum(F.col("price") * F.col("quantity")).alias("turnover"), F.sum("quantity").alias("volume")
    )
    # A window's own time is its last microsecond.
    windows = sums.select(
        "traded", F.window_time("window").alias("last_moment"), F.col("window.end").alias("ended"), ratio(F.col("turnover"), F.col("volume")).alias("vwap")
    )
    before = F.timestamp_micros(floor_div(F.unix_micros("event_ts"), step) * step - 1)
    judged = timed.select("symbol", "price", "quantity", F.col("event_ts").alias("event_at"), before.alias("before"))
    meets = (
        (F.col("symbol") == F.col("traded"))
        & (F.col("before") == F.col("last_moment"))
        & (F.col("event_at") > F.col("last_moment"))
        & (F.col("event_at") <= F.col("last_moment") + F.expr(f"interval {slide}"))
    )
    return judged.join(windows, meets, "left").select(
        "symbol",
        "price",
        "quantity",
        "event_at",
        F.col("ended").alias("benchmark_end"),
        F.col("vwap").alias("benchmark_vwap"),
        vwap_signal(F.col("price"), F.col("vwap")).alias("signal"),
    )
