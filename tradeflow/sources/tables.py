"""Scans of stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradeflow import schemas

# Declared schemas of the stored tables, by table name.
DECLARED = {
    "trade_archive": schemas.RAW_TRADES,
    "window_archive": schemas.RAW_METRICS,
    "trade_records": schemas.TOPIC_RECORD,
    "trade_arrivals": schemas.DELIVERED_RECORD,
    "exchange_frames": schemas.EXCHANGE_FRAME,
    "tracked_pairs": schemas.TRACKED_PAIRS,
}


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` inside a folder of tables stored as ``<name>.parquet``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    location: str,
    name: str | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Scan a stored table with its declared schema.

    ``location`` is either the table itself (``name`` omitted) or a folder of
    tables, each stored as ``<name>.parquet``. Without a slash it is the name of a
    catalog table, such as ``warehouse.raw_trades``. Columns come out exactly as
    declared: partition folders the writers add (batch ids, dates) are not
    part of the result. Rows are returned as stored, with no filter.
    """
    path = location if name is None else table_path(location, name)
    if schema is None:
        if name is None:
            raise ValueError("give the table name or its schema")
        schema = DECLARED[name]
    df = spark.read.schema(schema).parquet(path) if "/" in path else spark.table(path)
    return df.select(*schema.fieldNames())


def register_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Puts a table that a job wrote at ``location`` into the catalog, so that SQL and other users find it by name.

    The files stay where they are. Run it again after new partitions were written.
    """
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=location, source="parquet")
    if [c for c in spark.catalog.listColumns(name) if c.isPartition]:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def read_mart(spark: SparkSession, marts: str, name: str) -> DataFrame:
    """One of the marts that ``refresh_marts`` wrote under the folder ``marts``."""
    return spark.read.schema(schemas.MARTS[name]).parquet(f"{marts.rstrip('/')}/{name}")
