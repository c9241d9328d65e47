"""Jobs over the raw trades table (``trade_archive``)."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow import operators as ops
from tradeflow import schemas
from tradeflow.functions import utc_date
from tradeflow.sources.tables import read_table as scan
from tradeflow.storage import new_work_dir, remove_own_dir, staged


# Overwrite jobs submitted at once by the backfill.
PARALLEL_WRITES = 4


def raw_trades(spark: SparkSession, tables: str) -> DataFrame:
    return scan(spark, tables, "trade_archive")


def tracked_pairs(spark: SparkSession, tables: str) -> DataFrame:
    return scan(spark, tables, "tracked_pairs")


def read_table(spark: SparkSession, tables: str) -> DataFrame:
    """The raw trades table with its declared schema, every row as stored."""
    return raw_trades(spark, tables)


def clean_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Staging view of the raw trades."""
    return ops.clean_trades(raw_trades(spark, tables))


def rejected_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Raw trades the staging filter drops, for auditing."""
    return ops.rejected_trades(raw_trades(spark, tables))


def select_symbols(spark: SparkSession, tables: str) -> DataFrame:
    """Raw trades of the tracked pairs only."""
    return ops.select_symbols(raw_trades(spark, tables), tracked_pairs(spark, tables))


def encode_trade_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Raw trades as topic messages."""
    return ops.encode_trade_messages(raw_trades(spark, tables))


def dedupe_trade_archive(spark: SparkSession, tables: str) -> DataFrame:
    """The raw trades table without exact copies."""
    return ops.dedupe_trade_archive(raw_trades(spark, tables))


def window_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """One-minute windows sliding by 30 s over every raw trade."""
    return ops.window_metrics(raw_trades(spark, tables))


def trade_vwap_signals(spark: SparkSession, tables: str) -> DataFrame:
    """Every cleaned trade judged against the VWAP of the latest window before it."""
    return ops.trade_vwap_signals(clean_trades(spark, tables), window_metrics(spark, tables))


def turnover_bars(spark: SparkSession, tables: str, size: float = 100_000.0) -> DataFrame:
    """Candles that close after a fixed traded value."""
    return ops.turnover_bars(clean_trades(spark, tables), size)


def price_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Price quantiles per symbol and hour, day and week, from stored hourly sketches."""
    return ops.price_quantiles(staged(ops.price_sketches(clean_trades(spark, tables)), "price-sketches"))


def hourly_candles(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly candle mart over the cleaned trades."""
    return ops.hourly_candles(clean_trades(spark, tables))


def volume_heatmap(spark: SparkSession, tables: str) -> DataFrame:
    """Volume heatmap mart over the cleaned trades."""
    return ops.volume_heatmap(clean_trades(spark, tables))


def symbol_candles(spark: SparkSession, tables: str, symbol: str = "btcusdt", limit: int = 24) -> DataFrame:
    """The candle lookup for one symbol."""
    return ops.symbol_candles(hourly_candles(spark, tables), symbol, limit)


def symbol_heatmap(spark: SparkSession, tables: str, symbol: str | None = None) -> DataFrame:
    """The heatmap lookup, for one symbol or all."""
    return ops.symbol_heatmap(volume_heatmap(spark, tables), symbol)


def latest_candles_per_symbol(spark: SparkSession, tables: str, limit: int = 24) -> DataFrame:
    """Every symbol's newest candles at once."""
    return ops.latest_candles_per_symbol(ops.hourly_candles(clean_trades(spark, tables), ordered=False), limit)


def tracked_hourly_candles(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly candles of the tracked pairs only."""
    tracked = ops.select_symbols(raw_trades(spark, tables), tracked_pairs(spark, tables))
    return ops.hourly_candles(ops.clean_trades(tracked))


def backfill_metrics(
    spark: SparkSession,
    trades: DataFrame,
    metrics_table: str,
    watermark: str = "30 seconds",
) -> DataFrame:
    """Rebuild raw window metrics from raw trades, as the stream would have
    finalized them, and replace the covered UTC days of ``metrics_table``.

    The windows are computed once and staged under the shared checkpoint
    folder; then each covered day of the table is overwritten with that day's
    windows (a ``batch=backfill`` partition), so a rerun gives the same table
    and other days stay as they are. The list of covered days is collected
    (one row per UTC day). Returns the rebuilt days of the table.
    """
    metrics = ops.finalized_by_watermark(ops.window_metrics(trades), trades, watermark)
    stage = new_work_dir(spark, "metrics-backfill")
    metrics.withColumn("window_date", utc_date(F.col("window_start"))).write.partitionBy(
        "window_date"
    ).parquet(stage)
    staged_schema = T.StructType(schemas.RAW_METRICS.fields + [T.StructField("window_date", T.DateType())])
    staged = spark.read.schema(staged_schema).parquet(stage)
    days = sorted(r["window_date"] for r in staged.select("window_date").distinct().collect())

    def overwrite_day(day):
        (
            staged.where(F.col("window_date") == F.lit(day))
            .select(*schemas.RAW_METRICS_COLUMNS)
            .withColumn("batch", F.lit("backfill"))
            .write.mode("overwrite")
            .partitionBy("batch")
            .parquet(f"{metrics_table.rstrip('/')}/window_date={day.isoformat()}")
        )

    # Each day is its own overwrite job; running a few at once lets their tasks share the cluster.
    with ThreadPoolExecutor(max_workers=max(1, min(len(days), PARALLEL_WRITES))) as pool:
        list(pool.map(overwrite_day, days))
    remove_own_dir(spark, stage)
    if not days:
        return spark.createDataFrame([], schemas.RAW_METRICS)
    return scan(spark, metrics_table, schema=staged_schema).where(F.col("window_date").isin(days)).select(
        *schemas.RAW_METRICS_COLUMNS
    )


def backfill_metrics_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill a raw metrics table from the raw trades table; returns its rebuilt days."""
    target = new_work_dir(spark, "metrics-table")
    return backfill_metrics(spark, raw_trades(spark, tables), target)
