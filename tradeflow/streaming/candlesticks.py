"""Chart candlesticks per minute, hour and day, kept current from a trade stream.

The table holds candles in a form that can be merged: with the first and last
trade's place in time, and sums instead of means. The minutes and the hour of an hour
lie in one folder, the candles of a day in another. A micro-batch rewrites only the
hours and days it has trades for, from their stored candles and its own trades.

Each folder has two copies, ``copy=0`` and ``copy=1``. A batch reads the
newest copy that an earlier batch wrote and replaces the other one. A batch that
is delivered again therefore starts from the same candles and counts once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow.functions import ratio, utc_date, utc_hour_of_day
from tradeflow.operators.cleaning import clean_trades
from tradeflow.storage import path_exists, read_small_text, write_marker
from tradeflow.streaming.sinks import checkpoint_run_id, start_with_trigger

STEP_MICROS = {"minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}
TRADE = "struct<traded_at: timestamp, event_at: timestamp, price: double>"
STORED = (
    f"step string, symbol string, start timestamp, first {TRADE}, last {TRADE}, low double, high double, "
    "trade_count bigint, volume double, turnover double, batch bigint, period string, copy int"
)
#: Folder of candles whose trades have no time.
NO_PERIOD = "none"


def _merged(candles: DataFrame, *more_keys: str) -> DataFrame:
    """One candle for each step, symbol and start."""
    return candles.groupBy("step", "symbol", "start", *more_keys).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum("trade_count").alias("trade_count"),
        F.sum("volume").alias("volume"),
        F.sum("turnover").alias("turnover"),
    )


def _start(at: Column, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(at) - F.pmod(F.unix_micros(at), F.lit(micros)))


def mergeable_candles(clean: DataFrame) -> DataFrame:
    """Candles of cleaned trades for every step. Hours and days are made of the minutes."""
    trade = F.struct("traded_at", "event_at", "price")
    minutes = clean.groupBy("symbol", _start(F.col("traded_at"), STEP_MICROS["minute"]).alias("minute")).agg(
        F.min(trade).alias("first"),
        F.max(trade).alias("last"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        F.count("*").alias("trade_count"),
        F.sum("quantity").alias("volume"),
        F.sum("trade_value").alias("turnover"),
    )
    starts = [
        F.struct(F.lit(step).alias("step"), _start(F.col("minute"), micros).alias("start"))
        for step, micros in STEP_MICROS.items()
    ]
    return _merged(minutes.select("*", F.inline(F.array(*starts))))


def finished_candles(candles: DataFrame) -> DataFrame:
    """Mergeable candles as a chart shows them, unrounded."""
    return candles.select(
        "step",
        "symbol",
        "start",
        F.col("first.price").alias("open"),
        "high",
        "low",
        F.col("last.price").alias("close"),
        "trade_count",
        "volume",
        ratio(F.col("turnover"), F.col("volume")).alias("vwap"),
    )


def _newest_copies(stored: DataFrame) -> DataFrame:
    newest = stored.groupBy("period").agg(F.max("batch").alias("batch"))
    return stored.join(newest, ["period", "batch"], "left_semi")


def _period() -> Column:
    """The folder of a candle: its UTC day, with the hour for steps below a day."""
    day = utc_date(F.col("start")).cast("string")
    hour = F.lpad(utc_hour_of_day(F.col("start")).cast("string"), 2, "0")
    return F.coalesce(F.when(F.col("step") == "day", day).otherwise(F.concat(day, F.lit("T"), hour)), F.lit(NO_PERIOD))


def read_candlesticks(spark: SparkSession, table: str) -> DataFrame:
    """The candles that ``table`` holds; none where no trade has arrived yet."""
    if not path_exists(spark, table):
        return finished_candles(spark.createDataFrame([], STORED))
    return finished_candles(_newest_copies(spark.read.schema(STORED).parquet(table)))


def update_candlesticks(trades: DataFrame, batch_id: int, table: str) -> None:
    """Brings the candles in ``table`` up to date with a batch of decoded trades.

    Batches come in order of their ids; only the last one may be repeated.
    The hours and days that the batch touches pass through the driver as a list.
    """
    spark = trades.sparkSession
    fresh = mergeable_candles(clean_trades(trades)).withColumn("period", _period()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        periods = [r.period for r in fresh.select("period").distinct().collect()]
        if not periods:
            return
        candles, copies = fresh, spark.createDataFrame([], "period string, copy int")
        if path_exists(spark, table):
            stored = spark.read.schema(STORED).parquet(table)
            current = _newest_copies(stored.where(F.col("period").isin(periods) & (F.col("batch") < batch_id)))
            candles = fresh.unionByName(current.drop("batch", "copy"))
            copies = current.groupBy("period").agg(F.max("copy").alias("copy"))
        (
            _merged(candles, "period")
            .join(copies, "period", "left")
            .withColumn("copy", F.lit(1) - F.coalesce("copy", F.lit(1)))
            .withColumn("batch", F.lit(batch_id).cast("long"))
            .repartition("period")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("period", "copy")
            .parquet(table)
        )
    finally:
        fresh.unpersist()


def keep_candlesticks(
    trades: DataFrame,
    table: str,
    checkpoint: str,
    every: str = "30 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Keeps the candles in ``table`` current with a stream of decoded trades.

    Late trades revise their candles, however old. A table belongs to one
    checkpoint: another one would count its trades again, and is refused.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, owner = batch.sparkSession, f"{table}/_stream"
        stream = checkpoint_run_id(spark, checkpoint)
        if not path_exists(spark, owner):
            write_marker(spark, owner, stream)
        elif read_small_text(spark, owner) != stream:
            raise ValueError(f"the candles in {table} are kept by another stream")
        update_candlesticks(batch, batch_id, table)

    writer = trades.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).queryName("candlesticks")
    return start_with_trigger(writer, every, available_now)
