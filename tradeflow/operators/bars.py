"""Candles that close after a fixed traded value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions import ratio
from tradeflow.functions.timeparts import floor_div

#: Values are added exactly, so a bar begins with the same trade on any partitioning.
EXACT = "decimal(38,15)"
#: A single trade moves the bar number by no more than this value.
LARGEST = 1e18
SLOT_MICROS = 60_000_000


def turnover_bars(clean_trades: DataFrame, size: float = 100_000.0) -> DataFrame:
    """Per symbol, a candle for each ``size`` of traded value, numbered from 0.

    A trade belongs to the bar in which the value traded before it lies, so it is never
    split, and a very large one makes numbers be skipped. Trades go by
    ``traded_at``, ``event_at``, price and quantity, nulls first. Those without a
    time or with an infinite value are left out; repeated rows count, and a null
    symbol is a symbol of its own. Newer trades change no bar but the last.

    The running value is taken in two steps. Minutes are added up and summed over
    each symbol's history; trades are put in order within their minute only. A busy
    symbol is spread over its minutes.
    """
    value = F.col("trade_value")
    minute = floor_div(F.unix_micros("traded_at"), SLOT_MICROS)
    trades = clean_trades.where(F.col("traded_at").isNotNull() & (F.abs(value) < float("inf"))).select(
        "symbol",
        minute.alias("minute"),
        F.struct("traded_at", "event_at", "price", "quantity").alias("trade"),
        "trade_value",
        F.least(value, F.lit(LARGEST)).cast(EXACT).alias("exact"),
    )
    minutes = trades.groupBy("symbol", "minute").agg(F.sum("exact").cast(EXACT).alias("total"))
    earlier = Window.partitionBy("symbol").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    begins = minutes.select("symbol", "minute", F.coalesce(F.sum("total").over(earlier), F.lit(0)).cast(EXACT).alias("begin"))
    # Symbols may be null, and a null symbol's trades have a beginning too.
    named = [F.coalesce("symbol", F.lit("")).alias("name"), F.isnull("symbol").alias("unnamed")]
    placed = trades.select("*", *named).join(begins.select("minute", "begin", *named), ["name", "unnamed", "minute"])
    so_far = Window.partitionBy("name", "unnamed", "minute").orderBy("trade").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("begin") + F.coalesce(F.sum("exact").over(so_far), F.lit(0)).cast(EXACT)
    numbered = placed.withColumn("bar", F.floor(before / F.lit(size).cast("decimal(20,4)")).cast("long"))
    bars = numbered.groupBy("symbol", "bar").agg(
        F.min("trade").alias("first"),
        F.max("trade").alias("last"),
        F.max("trade.price").alias("high"),
        F.min("trade.price").alias("low"),
        F.count("*").alias("trade_count"),
        F.sum("trade.quantity").alias("volume"),
        F.sum("trade_value").alias("turnover"),
    )
    return bars.select(
        "symbol",
        "bar",
        F.col("first.traded_at").alias("started_at"),
        F.col("last.traded_at").alias("ended_at"),
        F.col("first.price").alias("open"),
        "high",
        "low",
        F.col("last.price").alias("close"),
        "trade_count",
        "volume",
        "turnover",
        ratio(F.col("turnover"), F.col("volume")).alias("vwap"),
    )
