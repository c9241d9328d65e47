"""Raw exchange feed frames, as a batch or a stream of text frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow import schemas


def read_exchange_frames(
    spark: SparkSession,
    path: str,
    glob: str | None = None,
    stream: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Frames stored as parquet ``(received_at, frame)``; a stream picks up new files."""
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(schemas.EXCHANGE_FRAME)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*schemas.EXCHANGE_FRAME.fieldNames())
