"""Staging views: cleaned trades and cleaned window metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow import schemas
from tradeflow.functions import epoch_millis_to_timestamp, is_positive, round_half_away, utc_date


def _valid_trade():
    return is_positive(F.col("price")) & is_positive(F.col("quantity"))


def clean_trades(raw_trades: DataFrame) -> DataFrame:
    """Trades with a positive price and quantity (null and NaN fail), plus
    ``trade_value``, ``traded_at``, ``event_at`` and ``trade_date``.

    ``trade_date`` is the UTC date of ``traded_at``; ``ingested_at`` and
    ``event_ts`` are dropped. Repeated rows are kept.
    """
    traded_at = epoch_millis_to_timestamp(F.col("trade_time"))
    return raw_trades.where(_valid_trade()).select(
        "symbol",
        "price",
        "quantity",
        (F.col("price") * F.col("quantity")).alias("trade_value"),
        "is_buyer_market_maker",
        traded_at.alias("traded_at"),
        epoch_millis_to_timestamp(F.col("event_time")).alias("event_at"),
        utc_date(traded_at).alias("trade_date"),
    )


def rejected_trades(raw_trades: DataFrame) -> DataFrame:
    """The raw trades that ``clean_trades`` drops, all columns as stored."""
    return raw_trades.where(~F.coalesce(_valid_trade(), F.lit(False))).select(*schemas.RAW_TRADES_COLUMNS)


def clean_metrics(raw_metrics: DataFrame) -> DataFrame:
    """Windows with a positive stored VWAP; measures rounded, ``price_range`` added.

    Prices, VWAP and volume are rounded to 6 places, the percentage to 4;
    ``price_range`` is ``price_max - price_min`` subtracted before rounding.
    """
    def six(name: str):
        return round_half_away(F.col(name), 6).alias(name)

    return raw_metrics.where(is_positive(F.col("vwap"))).select(
        "symbol",
        six("vwap"),
        six("volume"),
        "trade_count",
        six("price_min"),
        six("price_max"),
        six("price_open"),
        six("price_close"),
        round_half_away(F.col("price_change_pct"), 4).alias("price_change_pct"),
        round_half_away(F.col("price_max") - F.col("price_min"), 6).alias("price_range"),
        "window_start",
        "window_end",
    )
