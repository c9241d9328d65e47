"""Gaps in the offsets of a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.timeparts import floor_div

PARTITION = ("topic", "partition")


def lost_records(records: DataFrame, stretch: int = 1_000_000) -> DataFrame:
    """Runs of offsets that no record has, between records of the same topic and partition.

    A subscription that goes on after data loss passes over them in silence. Each
    row has the run's first and last offset, their number, and the times of the
    records just below and above it. Copies of a record change nothing.

    Offsets are put in order in stretches of ``stretch``. Only the two ends of each
    stretch are then compared across stretches, so that a busy partition is not
    sorted in one task.
    """
    rows = records.select(*PARTITION, "offset", "timestamp", floor_div(F.col("offset"), stretch).alias("stretch"))
    inside = Window.partitionBy(*PARTITION, "stretch").orderBy("offset", "timestamp")
    following = F.struct("offset", "timestamp", "stretch")
    pairs = rows.select("*", F.lead(following).over(inside).alias("next"), F.lag("offset").over(inside).isNull().alias("is_first"))
    gap = F.col("next.offset") > F.col("offset") + 1
    # One pass gives the gaps inside and the ends of every stretch.
    found = pairs.where(gap | F.col("next").isNull() | F.col("is_first"))
    across = Window.partitionBy(*PARTITION).orderBy("offset", "timestamp")
    ends = found.where(F.col("next").isNull() | F.col("is_first")).withColumn("next", F.lead(following).over(across))
    between = ends.where(gap & (F.col("next.stretch") != F.col("stretch")))
    return found.where(gap).unionByName(between).select(
        *PARTITION,
        (F.col("offset") + 1).alias("first_offset"),
        (F.col("next.offset") - 1).alias("last_offset"),
        (F.col("next.offset") - F.col("offset") - 1).alias("lost_count"),
        F.col("timestamp").alias("seen_before"),
        F.col("next.timestamp").alias("seen_after"),
    )
