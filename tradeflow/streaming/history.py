"""The movers mart's past versions, kept in a table of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.operators.signals import movers_history
from tradeflow.storage import path_exists

STORED = "symbol string, valid_from timestamp, window_end timestamp, price_change_pct double, direction string"


def update_movers_history(clean_metrics: DataFrame, table: str) -> None:
    """Adds the versions of the movers that ``table`` doesn't have yet.

    Only the start of a version is stored: the next one ends it. So nothing is
    rewritten, and a rerun adds no rows. For a refresh, the windows since the last
    one and the four before them of each symbol are enough.
    """
    spark = clean_metrics.sparkSession
    versions = movers_history(clean_metrics).drop("valid_to")
    if path_exists(spark, table):
        stored = spark.read.schema(STORED).parquet(table).select("symbol", "valid_from")
        versions = versions.join(stored, ["symbol", "valid_from"], "left_anti")
    versions.write.mode("append").parquet(table)


def read_movers_history(spark: SparkSession, table: str) -> DataFrame:
    """Every version with its period of validity; ``valid_to`` is null for current ones.

    The mart as it stood at a time t has the rows with ``valid_from <= t`` whose
    ``valid_to`` is later than t or null.
    """
    in_order = Window.partitionBy("symbol").orderBy("valid_from")
    versions = spark.read.schema(STORED).parquet(table).withColumn("valid_to", F.lead("valid_from").over(in_order))
    return versions.select("symbol", "valid_from", "valid_to", "window_end", "price_change_pct", "direction")
