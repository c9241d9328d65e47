"""Marts rebuilt from the staging views: hourly candles, volume heatmap, top movers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions import (
    ratio,
    round_computed,
    round_half_away,
    utc_day_of_week,
    utc_hour_floor,
    utc_hour_of_day,
)


def hourly_candles(clean: DataFrame, ordered: bool = True) -> DataFrame:
    """Per symbol and UTC hour of ``traded_at``: trade count, volume, turnover,
    low, high and VWAP, measures at 6 places. There is no open or close.

    A null symbol or hour forms its own group. Partial aggregation runs before
    the shuffle, so a hot symbol costs one row per task and hour. Rows come
    ordered by symbol, newest hour first; ``ordered=False`` skips that global
    sort, for writing a table (which keeps no order).
    """
    agg = clean.groupBy("symbol", utc_hour_floor(F.col("traded_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("quantity").alias("_volume"),
        F.sum("trade_value").alias("_turnover"),
        F.min("price").alias("_low"),
        F.max("price").alias("_high"),
        F.sum(F.col("price") * F.col("quantity")).alias("_weighted"),
    )
    candles = agg.select(
        "symbol",
        "hour",
        "trade_count",
        round_computed(F.col("_volume"), 6).alias("volume"),
        round_computed(F.col("_turnover"), 6).alias("turnover"),
        round_half_away(F.col("_low"), 6).alias("low"),
        round_half_away(F.col("_high"), 6).alias("high"),
        round_computed(ratio(F.col("_weighted"), F.col("_volume")), 6).alias("vwap"),
    )
    return candles.orderBy(F.col("symbol").asc(), F.col("hour").desc()) if ordered else candles


def volume_heatmap(clean: DataFrame, ordered: bool = True) -> DataFrame:
    """Per symbol, UTC hour of day (0-23) and weekday (1 = Sunday) over all
    history: trade count, volume at 4 places and mean price at 6. Ordered by symbol, weekday and hour unless
    ``ordered=False``."""
    traded_at = F.col("traded_at")
    agg = clean.groupBy(
        "symbol",
        utc_hour_of_day(traded_at).alias("hour_of_day"),
        utc_day_of_week(traded_at).alias("day_of_week"),
    ).agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("quantity").alias("_volume"),
        F.avg("price").alias("_mean"),
    )
    cells = agg.select(
        "symbol",
        "hour_of_day",
        "day_of_week",
        "trade_count",
        round_computed(F.col("_volume"), 4).alias("volume"),
        round_computed(F.col("_mean"), 6).alias("avg_price"),
    )
    return cells.orderBy("symbol", "day_of_week", "hour_of_day") if ordered else cells


def top_movers(clean_metrics: DataFrame, lookback: int = 5, ordered: bool = True) -> DataFrame:
    """Per symbol, the change from the open of its ``lookback``-th newest window
    to the close of its newest, with direction.

    Windows are numbered by ``window_end``, newest first; gaps are ignored and
    a repeated row takes two positions. Symbols without a row ``lookback``
    give nothing. ``rn <= lookback`` lets Spark cut each symbol to its newest
    rows before the shuffle (WindowGroupLimit), and one conditional
    aggregate replaces a self-join of row 1 with row ``lookback``. Ordered by
    absolute change, descending, unless ``ordered=False``.
    """
    if lookback < 1:
        raise ValueError("lookback must be at least 1")
    newest_first = Window.partitionBy("symbol").orderBy(F.col("window_end").desc())
    ranked = (
        clean_metrics.where(F.col("symbol").isNotNull())
        .withColumn("_rn", F.row_number().over(newest_first))
        .where(F.col("_rn") <= lookback)
    )

    def newest(name: str):
        return F.max(F.when(F.col("_rn") == 1, F.col(name))).alias(name)

    agg = ranked.groupBy("symbol").agg(
        newest("vwap"),
        newest("volume"),
        newest("trade_count"),
        newest("price_min"),
        newest("price_max"),
        newest("price_range"),
        newest("window_start"),
        newest("window_end"),
        newest("price_close"),
        F.max(F.when(F.col("_rn") == lookback, F.col("price_open"))).alias("_base_open"),
        F.max("_rn").alias("_rows"),
    )
    close, base = F.col("price_close"), F.col("_base_open")
    change = round_half_away(ratio(close - base, base) * 100, 4)
    movers = (
        agg.where(F.col("_rows") == lookback)
        .select(
            "symbol",
            "vwap",
            "volume",
            "trade_count",
            "price_min",
            "price_max",
            "price_range",
            "window_start",
            "window_end",
            change.alias("price_change_pct"),
            F.abs(change).alias("abs_change_pct"),
            F.when(close > base, "UP").when(close < base, "DOWN").otherwise("FLAT").alias("direction"),
        )
    )
    if not ordered:
        return movers
    return movers.orderBy(F.col("abs_change_pct").desc_nulls_last(), F.col("symbol").asc())
