"""Repairs of the raw tables: removing exact copies left by replayed batches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradeflow import schemas


def dedupe_trade_archive(raw_trades: DataFrame) -> DataFrame:
    """One row per distinct raw trade over all eight columns.

    Null equals null and NaN equals NaN. Partial aggregation on each task
    collapses hot copies (such as rows of nulls) before the shuffle.
    """
    return raw_trades.select(*schemas.RAW_TRADES_COLUMNS).distinct()


def dedupe_metrics_archive(raw_metrics: DataFrame) -> DataFrame:
    """One row per distinct raw metrics row over all eleven columns."""
    return raw_metrics.select(*schemas.RAW_METRICS_COLUMNS).distinct()
