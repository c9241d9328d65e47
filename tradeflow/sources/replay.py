"""Recorded deliveries of a topic, played back as a stream."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow import schemas
from tradeflow.sources.topic import TopicSource
from tradeflow.storage import count_data_files, staged

ROWS_PER_FILE = 100_000


def replay_source(records: DataFrame, folder: str, column: str = "delivery", rows_per_file: int = ROWS_PER_FILE) -> TopicSource:
    """A topic that hands over each delivery of ``records`` as one micro-batch, in ascending order, as when it was recorded.

    A stream takes files in order of their time, a fixed number per micro-batch. So the
    deliveries are written one after another into ``folder``, each in as many files as the
    largest one needs, and the source names that number. Large deliveries are thus
    written and read by several tasks. Deliveries are few, whatever their size.
    """
    spark = records.sparkSession
    # Sorted into a folder per delivery first, so that no delivery is looked for in all records.
    sorted_out = staged(records.select(*schemas.TOPIC_RECORD_COLUMNS, column), "deliveries", column)
    sizes = sorted_out.groupBy(column).count().orderBy(column).collect()
    files = max([1, *(math.ceil(r["count"] / rows_per_file) for r in sizes)])
    nothing = records.limit(0).select(*schemas.TOPIC_RECORD_COLUMNS)
    for number, _ in sizes:
        delivery = sorted_out.where(F.col(column) == number).select(*schemas.TOPIC_RECORD_COLUMNS)
        parts = delivery.repartition(files) if files > 1 else delivery.coalesce(1)
        expected = count_data_files(spark, folder) + files
        parts.write.mode("append").parquet(folder)
        # Parts without rows leave no file; empty files make up the number.
        for _ in range(expected - count_data_files(spark, folder)):
            nothing.write.mode("append").parquet(folder)
    if not sizes:
        nothing.write.parquet(folder)
    return TopicSource(format="files", path=folder, options={"maxFilesPerTrigger": files})
