"""Judgements on past data: trades against the VWAP before them, and the alert check replayed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tradeflow.functions import is_positive, ratio, round_half_away
from tradeflow.functions.durations import duration_micros
from tradeflow.functions.timeparts import floor_div

#: A price this close to the benchmark, as a share of it, is neither above nor below.
NEUTRAL_SHARE = 1e-9


def vwap_signal(price: Column, vwap: Column) -> Column:
    """BULLISH for a price above the VWAP, BEARISH below, NEUTRAL at it; null where either is missing."""
    near = (price == vwap) | (F.abs(price - vwap) < vwap * NEUTRAL_SHARE)
    return F.when(near, "NEUTRAL").when(price > vwap, "BULLISH").when(price < vwap, "BEARISH")


def trade_vwap_signals(clean_trades: DataFrame, windows: DataFrame, slide: str = "30 seconds") -> DataFrame:
    """Every trade with the VWAP of its symbol's latest window that had ended, and a signal.

    The benchmark is the window with the greatest ``window_end`` at or before the
    trade's ``event_at``, however old; windows without a positive VWAP are passed
    over. The signal is BULLISH above it, BEARISH below and NEUTRAL at it. Trades
    without a symbol, an event time or a benchmark stay, with nulls.

    ``windows`` has one row per symbol and end, all on multiples of ``slide``, so
    the trades of a symbol between two multiples share a benchmark. It is looked
    up once for each such slot, and trades are joined by symbol and slot: a busy
    symbol is spread over its slots.
    """
    step = duration_micros(slide)
    trades = clean_trades.select(
        "symbol", "price", "quantity", "event_at", floor_div(F.unix_micros("event_at"), step).alias("_slot")
    )
    ended = windows.where(is_positive(F.col("vwap"))).select(
        "symbol",
        floor_div(F.unix_micros("window_end"), step).alias("_slot"),
        "window_end",
        "vwap",
    )
    slots = (
        ended.unionByName(trades.select("symbol", "_slot"), allowMissingColumns=True)
        .where("symbol is not null and _slot is not null")
        .groupBy("symbol", "_slot")
        .agg(F.max("window_end").alias("window_end"), F.max("vwap").alias("vwap"))
    )
    so_far = Window.partitionBy("symbol").orderBy("_slot")
    window = F.when(F.col("vwap").isNotNull(), F.struct("window_end", "vwap"))
    benchmarks = slots.select("symbol", "_slot", F.last(window, ignorenulls=True).over(so_far).alias("_window"))
    vwap = F.col("_window.vwap")
    return trades.join(benchmarks, ["symbol", "_slot"], "left").select(
        "symbol",
        "price",
        "quantity",
        "event_at",
        F.col("_window.window_end").alias("benchmark_end"),
        vwap.alias("benchmark_vwap"),
        vwap_signal(F.col("price"), vwap).alias("signal"),
    )


def windows_in_order(clean_metrics: DataFrame, lookback: int) -> tuple[DataFrame, WindowSpec]:
    """One row per symbol and window with its ``change`` over ``lookback`` windows, and the symbol's order of windows.

    The change goes from ``base``, the open of the window ``lookback - 1`` places
    before, to the ``close``. Copies and revisions of a window count once: the row
    with the most trades stands, then the highest open and close. A symbol has at
    most one window per slide, which bounds what is put in order together.
    """
    revision = F.max(F.struct("trade_count", "price_open", "price_close")).alias("_w")
    windows = clean_metrics.where("symbol is not null").groupBy("symbol", "window_end").agg(revision)
    in_order = Window.partitionBy("symbol").orderBy("window_end")
    base, close = F.col("base"), F.col("close")
    based = windows.select(
        "symbol", "window_end", F.col("_w.price_close").alias("close"), F.lag("_w.price_open", lookback - 1).over(in_order).alias("base")
    )
    return based.withColumn("change", round_half_away(ratio(close - base, base) * 100, 4)), in_order


def alert_backtest(clean_metrics: DataFrame, threshold: float = 0.5, lookback: int = 5) -> DataFrame:
    """Every price spike that the alert check would have reported, had it run after each window.

    Each window is judged as if it were its symbol's newest: its close against
    the open of the window ``lookback - 1`` places before. A spike is a run of
    successive windows that alert in one direction.
    """
    windows, in_order = windows_in_order(clean_metrics, lookback)
    change = F.col("change")
    alerting = (F.abs(change) > threshold) & ~F.isnan(change)
    judged = windows.withColumn("direction", F.when(alerting, F.when(change > 0, "UP").otherwise("DOWN")))
    turned = ~F.col("direction").eqNullSafe(F.lag("direction").over(in_order))
    return (
        judged.withColumn("_turned", turned.cast("int"))
        .withColumn("_run", F.sum("_turned").over(in_order))
        .where("direction is not null")
        .groupBy("symbol", "direction", "_run")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            F.count("*").alias("alert_count"),
            F.max_by("change", F.abs("change")).alias("peak_change_pct"),
        )
        .drop("_run")
    )


def movers_history(clean_metrics: DataFrame, lookback: int = 5, every: str = "5 minutes") -> DataFrame:
    """Every version of the movers mart's rows, with the refreshes at which it held.

    The mart is refreshed at multiples of ``every``. A refresh sees the windows that
    have ended by then, so a window is a version if it is its symbol's last one before a
    refresh. ``valid_from`` is that refresh, ``valid_to`` the one that replaced the
    version, null while it holds. Symbols appear with their ``lookback``-th window.
    """
    windows, in_order = windows_in_order(clean_metrics, lookback)
    step = duration_micros(every)
    refresh = (floor_div(F.unix_micros("window_end") - 1, step) + 1) * step
    base, close = F.col("base"), F.col("close")
    seen = windows.withColumn("place", F.row_number().over(in_order)).withColumn("refresh", refresh)
    versions = seen.withColumn("next_refresh", F.lead("refresh").over(in_order))
    return versions.where((F.col("place") >= lookback) & ~F.col("refresh").eqNullSafe(F.col("next_refresh"))).select(
        "symbol",
        F.timestamp_micros("refresh").alias("valid_from"),
        F.timestamp_micros("next_refresh").alias("valid_to"),
        "window_end",
        F.col("change").alias("price_change_pct"),
        F.when(close > base, "UP").when(close < base, "DOWN").otherwise("FLAT").alias("direction"),
    )
