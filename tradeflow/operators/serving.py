"""Serving queries over the marts, and the alert check.

Each returns a DataFrame; timestamps are served as 'yyyy-MM-dd HH:mm:ss+00'
text in UTC. Parameters are bound as column expressions, never pasted into SQL.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions import round_half_away, served_time_text

log = logging.getLogger(__name__)


def _check_limit(limit: int) -> None:
    if limit is None or int(limit) < 0:
        raise ValueError(f"limit must be zero or more, got {limit!r}")


def _by_change(col: str = "abs_change_pct"):
    return [F.col(col).desc_nulls_last(), F.col("symbol").asc()]


def rank_movers(movers: DataFrame, limit: int = 10) -> DataFrame:
    """Top ``limit`` movers by absolute change (nulls last, ties by symbol), at 4 places."""
    _check_limit(limit)
    def four(name: str):
        return round_half_away(F.col(name), 4).alias(name)

    return (
        movers.orderBy(*_by_change())
        .limit(int(limit))
        .select(
            "symbol",
            four("vwap"),
            four("volume"),
            "trade_count",
            four("price_change_pct"),
            four("price_min"),
            four("price_max"),
            "direction",
            four("abs_change_pct"),
            served_time_text(F.col("window_start")).alias("window_start"),
            served_time_text(F.col("window_end")).alias("window_end"),
        )
    )


def _candle_columns():
    return [
        "symbol",
        served_time_text(F.col("hour")).alias("hour"),
        "trade_count",
        *[round_half_away(F.col(c), 6).alias(c) for c in ("volume", "turnover", "low", "high", "vwap")],
    ]


def symbol_candles(candles: DataFrame, symbol: str, limit: int = 24) -> DataFrame:
    """The newest ``limit`` hourly candles (rows, not clock hours) of one symbol.

    The symbol is upper-cased and compared exactly, so a quote or blank in it
    simply matches nothing.
    """
    _check_limit(limit)
    wanted = F.lit(symbol).cast("string")
    return (
        candles.where(F.col("symbol") == F.upper(wanted))
        .orderBy(F.col("hour").desc_nulls_last())
        .limit(int(limit))
        .select(*_candle_columns())
    )


def latest_candles_per_symbol(candles: DataFrame, limit: int = 24) -> DataFrame:
    """For every symbol at once, its newest ``limit`` hourly candles.

    ``rn <= limit`` lets Spark keep only each symbol's newest rows on every
    task before the shuffle, so a hot symbol does not load one task.
    """
    _check_limit(limit)
    newest_first = Window.partitionBy("symbol").orderBy(F.col("hour").desc_nulls_last())
    return (
        candles.withColumn("_rn", F.row_number().over(newest_first))
        .where(F.col("_rn") <= int(limit))
        .orderBy(F.col("symbol").asc(), F.col("hour").desc_nulls_last())
        .select(*_candle_columns())
    )


def symbol_heatmap(heatmap: DataFrame, symbol: str | None = None) -> DataFrame:
    """Heatmap cells of one symbol, or of all when none (or an empty one) is given."""
    cells = heatmap
    if symbol:
        cells = cells.where(F.col("symbol") == F.upper(F.lit(symbol).cast("string")))
    return cells.orderBy("symbol", "day_of_week", "hour_of_day").select(
        "symbol",
        "hour_of_day",
        "day_of_week",
        "trade_count",
        round_half_away(F.col("volume"), 4).alias("volume"),
        round_half_away(F.col("avg_price"), 4).alias("avg_price"),
    )


def _alerts(movers: DataFrame, threshold: float) -> DataFrame:
    return movers.where(F.abs(F.col("price_change_pct")) > F.lit(float(threshold)))


def price_alerts(movers: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Movers whose absolute change is strictly above ``threshold`` percent, largest first."""
    return (
        _alerts(movers, threshold)
        .withColumn("_abs", F.abs(F.col("price_change_pct")))
        .orderBy(*_by_change("_abs"))
        .select(
            "symbol",
            round_half_away(F.col("price_change_pct"), 4).alias("price_change_pct"),
            round_half_away(F.col("vwap"), 4).alias("vwap"),
            "direction",
            served_time_text(F.col("window_end")).alias("window_end"),
        )
    )


def list_symbols(movers: DataFrame) -> DataFrame:
    """Distinct symbols of the movers mart, ascending."""
    return movers.select("symbol").distinct().orderBy("symbol")


def live_snapshot(movers: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The one record pushed to live clients: all movers and the current alerts.

    The movers mart holds one row per symbol, so both lists are bounded by the
    number of listed pairs. Lists are sorted on the executors by a key struct
    (nulls last, then descending change, then symbol) and the key dropped.
    """
    abs_change = F.col("abs_change_pct")
    mover = F.struct(
        F.struct(abs_change.isNull().alias("n"), (-abs_change).alias("c"), F.col("symbol").alias("s")).alias("k"),
        F.struct(
            "symbol",
            round_half_away(F.col("vwap"), 4).alias("vwap"),
            round_half_away(F.col("price_change_pct"), 4).alias("price_change_pct"),
            "direction",
            "trade_count",
            round_half_away(abs_change, 4).alias("abs_change_pct"),
            served_time_text(F.col("window_end")).alias("window_end"),
        ).alias("v"),
    )
    pct_abs = F.abs(F.col("price_change_pct"))
    alert = F.struct(
        F.struct((-pct_abs).alias("c"), F.col("symbol").alias("s")).alias("k"),
        F.struct(
            "symbol",
            round_half_away(F.col("price_change_pct"), 4).alias("price_change_pct"),
            round_half_away(F.col("vwap"), 4).alias("vwap"),
            "direction",
            served_time_text(F.col("window_end")).alias("window_end"),
        ).alias("v"),
    )
    is_alert = pct_abs > F.lit(float(threshold))
    lists = movers.agg(
        F.collect_list(mover).alias("_movers"),
        F.collect_list(F.when(is_alert, alert)).alias("_alerts"),
    )
    return lists.select(
        F.transform(F.sort_array("_movers"), lambda x: x["v"]).alias("top_movers"),
        F.transform(F.sort_array("_alerts"), lambda x: x["v"]).alias("alerts"),
    )


def spike_report(movers: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Price spikes strictly above ``threshold``: the alert rows, their count and
    one report line per spike, largest first. No spike gives no rows.

    The line reads: rise or fall marker, symbol padded to 10, signed
    percentage and VWAP at 4 places. Stateless: a spike is reported again on
    every run.
    """
    spikes = _alerts(movers, threshold).withColumn("_abs", F.abs(F.col("price_change_pct")))
    pct, vwap = F.col("price_change_pct"), F.col("vwap")
    line = F.concat(
        F.when(pct > 0, F.lit("\U0001F4C8")).otherwise(F.lit("\U0001F4C9")),
        F.lit(" "),
        F.format_string("%-10s", F.col("symbol")),
        F.lit(" | "),
        F.format_string("%+.4f", round_half_away(pct, 4)),
        F.lit("% | VWAP: "),
        F.format_string("%.4f", round_half_away(vwap, 4)),
    )
    report = spikes.select(
        "symbol",
        "price_change_pct",
        "vwap",
        served_time_text(F.col("window_end")).alias("window_end"),
        line.alias("line"),
        F.lit(True).alias("_all"),
    )
    count = _alerts(movers, threshold).agg(F.count("*").alias("alert_count")).withColumn("_all", F.lit(True))
    # The sort comes last: a later exchange would lose the order.
    return (
        report.join(F.broadcast(count), "_all")
        .select("symbol", "price_change_pct", "vwap", "window_end", "alert_count", "line")
        .orderBy(F.abs("price_change_pct").desc(), "symbol")
    )


def log_spike_report(report: DataFrame, logger: logging.Logger | None = None) -> int:
    """Log each report line, or a no-movement notice; returns the number of alerts.

    The report holds at most one line per symbol; lines are streamed to the
    driver in order with ``toLocalIterator``.
    """
    logger = logger or log
    n = 0
    for row in report.select("line").toLocalIterator():
        if n == 0:
            logger.info("Alert report")
        logger.info(row["line"])
        n += 1
    if n == 0:
        logger.info("No spikes: every symbol stayed within the threshold")
    return n
