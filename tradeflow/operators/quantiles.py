"""Price quantiles from stored sketches, which merge into longer periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.timeparts import utc_date, utc_hour_floor

#: Size of a sketch. Ranks are within about 1% at 400, and exact up to as many prices.
SKETCH_SIZE = 400
PERIODS = ("hour", "day", "week")


def price_sketches(clean_trades: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One KLL sketch of the prices per symbol and UTC hour of ``traded_at``.

    Store them once the hour is over: the quantiles of any longer period come from
    its sketches, and no trade is read again. Trades without a time are left out;
    repeated ones count, and a null symbol is a symbol of its own.
    """
    return (
        clean_trades.where("traded_at is not null")
        .groupBy("symbol", utc_hour_floor(F.col("traded_at")).alias("hour"))
        .agg(F.kll_sketch_agg_double("price", F.lit(size)).alias("sketch"))
    )


def price_quantiles(sketches: DataFrame, ranks: tuple[float, ...] = (0.05, 0.5, 0.95)) -> DataFrame:
    """Price quantiles per symbol and UTC hour, day and week (from Monday).

    ``quantiles`` has a price for each of ``ranks``, and ``trade_count`` the prices behind
    them. Sketches of a few hundred bytes are shuffled, not trades.
    """
    hour = F.col("hour")
    day = utc_date(hour)
    monday = F.date_sub(day, F.weekday(day))
    starts = {"hour": hour, "day": F.timestamp_seconds(F.unix_date(day) * 86_400), "week": F.timestamp_seconds(F.unix_date(monday) * 86_400)}
    periods = [F.struct(F.lit(p).alias("period"), starts[p].alias("start")) for p in PERIODS]
    merged = (
        sketches.select("symbol", "sketch", F.inline(F.array(*periods)))
        .groupBy("period", "symbol", "start")
        .agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    )
    return merged.select(
        "period",
        "symbol",
        "start",
        F.kll_sketch_get_n_double("sketch").alias("trade_count"),
        F.array(*(F.kll_sketch_get_quantile_double("sketch", F.lit(float(r))) for r in ranks)).alias("quantiles"),
    )
