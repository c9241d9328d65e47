"""Compacted days hold the archive's rows in fewer files."""

import datetime as dt

import pytest
from tradeflow.storage import new_work_dir
from tradeflow.streaming.compaction import closed_days, compact_days
from tradeflow.streaming.sinks import append_batch

DAYS = [dt.date(2026, 3, day) for day in (14, 15, 16)]


def append(spark, table, batch_id, rows):
    df = spark.createDataFrame(rows, "symbol string, price double, event_date date")
    append_batch(df, batch_id, table, partition_by=("event_date",))


def stored(spark, table):
    return sorted((r.symbol, r.price, r.event_date) for r in spark.read.parquet(table).collect())


def test_days_are_merged_and_replaced(spark):
    work = new_work_dir(spark, "compaction")
    archive, compacted = f"{work}/archive", f"{work}/compacted"
    for batch_id in range(6):
        append(spark, archive, batch_id, [("A", float(batch_id), day) for day in DAYS] + [(None, None, None)])
    days = closed_days(spark.read.parquet(archive), "event_date")
    assert days == DAYS[:2]
    compact_days(spark, archive, compacted, "event_date", [*days, dt.date(2020, 1, 1)])
    expected = sorted(("A", float(i), day) for i in range(6) for day in DAYS[:2])
    assert stored(spark, compacted) == expected
    assert len(spark.read.parquet(compacted).inputFiles()) == 2

    append(spark, archive, 6, [("LATE", 1.0, DAYS[0])])
    for _ in range(2):
        compact_days(spark, archive, compacted, "event_date", DAYS[:1])
        assert stored(spark, compacted) == sorted([*expected, ("LATE", 1.0, DAYS[0])])


def test_missing_days_and_the_same_folder(spark):
    work = new_work_dir(spark, "compaction-odd")
    compact_days(spark, f"{work}/archive", f"{work}/compacted", "event_date", DAYS)
    with pytest.raises(ValueError):
        compact_days(spark, work, f"{work}/", "event_date", DAYS)
