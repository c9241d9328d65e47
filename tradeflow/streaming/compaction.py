"""Closed days of an archive, merged from many micro-batch files into a few large ones."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.storage import path_exists
from tradeflow.streaming.sinks import BATCH_COLUMN


def closed_days(archive: DataFrame, day_column: str) -> list[date]:
    """All days of an archive but the newest, which still grows."""
    days = sorted(r[0] for r in archive.select(day_column).distinct().collect() if r[0] is not None)
    return days[:-1]


def compact_days(spark: SparkSession, table: str, compacted: str, day_column: str, days: Iterable[date]) -> None:
    """Copies ``days`` of an archive to the table ``compacted``, in files of a good size.

    The archive has a folder for each micro-batch, so that a repeated batch is
    stored once. The copy has one for each day. Only the folders of ``days`` are
    listed and read, and days without a folder are passed over.

    The archive stays as it is. Where late rows reached a day after it was
    copied, copy it again: that replaces the day and leaves the others alone.
    """
    table, compacted = table.rstrip("/"), compacted.rstrip("/")
    if table == compacted:
        raise ValueError("an archive can't be compacted in place")
    folders = [f"{table}/{day_column}={day.isoformat()}" for day in sorted(set(days))]
    folders = [f for f in folders if path_exists(spark, f)]
    if not folders:
        return
    (
        spark.read.option("basePath", table)
        .parquet(*folders)
        .drop(BATCH_COLUMN)
        .withColumn(day_column, F.col(day_column).cast("date"))
        .hint("rebalance", day_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_column)
        .parquet(compacted)
    )
