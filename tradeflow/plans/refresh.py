"""The mart refresh job: staging views, then the three marts rebuilt in full."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradeflow import operators as ops
from tradeflow.sources.tables import read_table as scan
from tradeflow.storage import new_work_dir

MARTS = ("hourly_candles", "volume_heatmap", "top_movers")
#: Order of each mart's rows over its files. Lookups of a symbol skip all files but its own.
CLUSTERED_BY = {
    "hourly_candles": ("symbol", "hour"),
    "volume_heatmap": ("symbol", "day_of_week", "hour_of_day"),
    "top_movers": ("symbol",),
}


def refresh_marts(
    spark: SparkSession,
    raw_trades: DataFrame,
    raw_metrics: DataFrame,
    marts: str,
    fmt: str = "parquet",
) -> list[tuple[str, int]]:
    """Define the ``clean_trades`` and ``clean_metrics`` views, then overwrite
    the three marts under ``marts`` with their full results.

    Returns ``(mart, rows written)`` for each; the counts are observed while
    writing, so no mart is read twice. Files hold ranges of symbols, with a Bloom
    filter each, so that a lookup of one symbol skips the others.
    """
    ops.clean_trades(raw_trades).createOrReplaceTempView("clean_trades")
    ops.clean_metrics(raw_metrics).createOrReplaceTempView("clean_metrics")
    builds = {
        "hourly_candles": lambda: ops.hourly_candles(spark.table("clean_trades"), ordered=False),
        "volume_heatmap": lambda: ops.volume_heatmap(spark.table("clean_trades"), ordered=False),
        "top_movers": lambda: ops.top_movers(spark.table("clean_metrics"), 5, ordered=False),
    }

    def write(name: str) -> tuple[str, int]:
        seen = Observation(f"{name}_rows")
        clustered = builds[name]().repartitionByRange(*CLUSTERED_BY[name]).sortWithinPartitions(*CLUSTERED_BY[name])
        writer = clustered.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt)
        writer.option("parquet.bloom.filter.enabled#symbol", "true").save(f"{marts.rstrip('/')}/{name}")
        return name, int(seen.get["rows"])

    # The three rebuilds are independent jobs; submitting them together lets them share the cluster.
    with ThreadPoolExecutor(max_workers=len(MARTS)) as pool:
        return list(pool.map(write, MARTS))


def mart_refresh_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the marts from the raw tables; one row per mart with its row count."""
    marts = new_work_dir(spark, "marts")
    counts = refresh_marts(
        spark, scan(spark, tables, "trade_archive"), scan(spark, tables, "window_archive"), marts
    )
    return spark.createDataFrame(counts, "mart string, rows bigint")
