"""Jobs over the raw window metrics table (``window_archive``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tradeflow import operators as ops
from tradeflow.sources.tables import read_table as scan
from tradeflow.storage import new_work_dir, staged
from tradeflow.streaming.history import read_movers_history, update_movers_history

log = logging.getLogger(__name__)


def raw_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return scan(spark, tables, "window_archive")


def clean_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Staging view of the raw window metrics."""
    return ops.clean_metrics(raw_metrics(spark, tables))


def top_movers(spark: SparkSession, tables: str, lookback: int = 5) -> DataFrame:
    """Movers mart over the cleaned windows."""
    return ops.top_movers(clean_metrics(spark, tables), lookback)


def rank_movers(spark: SparkSession, tables: str, limit: int = 10) -> DataFrame:
    """Served top movers."""
    return ops.rank_movers(top_movers(spark, tables), limit)


def price_alerts(spark: SparkSession, tables: str, threshold: float = 0.5) -> DataFrame:
    """Served price alerts."""
    return ops.price_alerts(top_movers(spark, tables), threshold)


def list_symbols(spark: SparkSession, tables: str) -> DataFrame:
    """Symbols of the movers mart."""
    return ops.list_symbols(top_movers(spark, tables))


def live_snapshot(spark: SparkSession, tables: str, threshold: float = 0.5) -> DataFrame:
    """The live push record: movers and alerts."""
    return ops.live_snapshot(ops.top_movers(clean_metrics(spark, tables), ordered=False), threshold)


def spike_report(spark: SparkSession, tables: str, threshold: float = 0.5) -> DataFrame:
    """The alert check: logs a line for each price spike, or that there is none, and returns the report rows."""
    movers = staged(ops.top_movers(clean_metrics(spark, tables), ordered=False), "top-movers")
    report = ops.spike_report(movers, threshold)
    ops.log_spike_report(report, log)
    return report


def alert_backtest(spark: SparkSession, tables: str, threshold: float = 0.5) -> DataFrame:
    """Every past price spike, to judge the alert threshold."""
    return ops.alert_backtest(clean_metrics(spark, tables), threshold)


def movers_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every past version of the movers mart, as its history table holds them."""
    table = new_work_dir(spark, "movers-history")
    update_movers_history(clean_metrics(spark, tables), table)
    return read_movers_history(spark, table)


def encode_metric_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Raw window metrics as topic messages."""
    return ops.encode_metric_messages(raw_metrics(spark, tables))


def dedupe_metrics_archive(spark: SparkSession, tables: str) -> DataFrame:
    """The raw metrics table without exact copies."""
    return ops.dedupe_metrics_archive(raw_metrics(spark, tables))
