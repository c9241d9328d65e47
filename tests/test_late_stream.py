"""A stream fed one file per trigger, with a trade that arrives after the watermark."""

import datetime as dt

import pytest

from tests.inputs import BASE_MS, late_trade_batches, write_batches
from tradeflow import operators as ops
from tradeflow.sources.topic import TopicSource, read_trade_stream
from tradeflow.storage import new_work_dir
from tradeflow.streaming.metrics import finalized_window_metrics, live_window_metrics
from tradeflow.streaming.sinks import archive_stream


def at(seconds):
    return dt.datetime.fromtimestamp(BASE_MS / 1000 + seconds, dt.timezone.utc).replace(tzinfo=None)


@pytest.fixture(scope="module")
def topic(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("late-topic"))
    write_batches(folder, late_trade_batches())
    return TopicSource(format="files", path=folder)


def trades_stream(spark, topic):
    return ops.decode_trade_messages(read_trade_stream(spark, topic, "earliest", max_files_per_trigger=1))


def test_finalized_windows_and_dropped_rows(spark, topic):
    work = new_work_dir(spark, "late-finalized")
    query = (
        finalized_window_metrics(trades_stream(spark, topic))
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{work}/out")
        .option("checkpointLocation", f"{work}/cp")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    dropped = sum(
        op.get("numRowsDroppedByWatermark", 0)
        for p in query.recentProgress
        for op in p.get("stateOperators", [])
    )
    assert dropped == 2
    rows = spark.read.parquet(f"{work}/out").orderBy("window_start").collect()
    got = [
        (
            int((r.window_start - at(0)).total_seconds()),
            r.trade_count,
            r.volume,
            round(r.vwap, 6),
            r.price_open,
            r.price_close,
            r.price_change_pct,
        )
        for r in rows
    ]
    assert got == [
        (-30, 2, 4.0, 101.5, 100.0, 102.0, 2.0),
        (0, 3, 6.0, 101.333333, 100.0, 101.0, 1.0),
        (30, 2, 3.0, 102.0, 101.0, 104.0, 2.9703),
        (60, 2, 2.0, 103.5, 104.0, 103.0, -0.9615),
        (90, 2, 3.0, 105.0, 103.0, 106.0, 2.9126),
        (120, 1, 2.0, 106.0, 106.0, 106.0, 0.0),
        (150, 1, 1.0, 105.0, 105.0, 105.0, 0.0),
    ]
    movers = ops.top_movers(ops.clean_metrics(spark.read.parquet(f"{work}/out"))).collect()
    assert [(m.symbol, m.price_change_pct, m.direction) for m in movers] == [("BTCUSDT", 3.9604, "UP")]


def test_live_revisions(spark, topic):
    work = new_work_dir(spark, "late-live")
    archive_stream(
        live_window_metrics(trades_stream(spark, topic)),
        f"{work}/revisions",
        f"{work}/cp",
        available_now=True,
        output_mode="update",
    ).awaitTermination()
    revisions = spark.read.parquet(f"{work}/revisions")
    assert revisions.count() == 14
    assert revisions.select("window_start").distinct().count() == 10
    last = {
        int((r.window_start - at(0)).total_seconds()): (r.price_open, r.price_close)
        for r in revisions.orderBy("batch").collect()
    }
    assert last[210] == (108.0, 107.0)
    assert last[240] == (108.0, 107.0)


def test_candle_and_heatmap_include_the_late_trade(spark, topic):
    records = spark.read.parquet(topic.path)
    clean = ops.clean_trades(ops.decode_trade_messages(records))
    candle = ops.hourly_candles(clean).collect()
    assert [(c.trade_count, c.volume, c.turnover, c.low, c.high, c.vwap) for c in candle] == [
        (10, 14.0, 2346.0, 100.0, 999.0, 167.571429)
    ]
    cell = ops.volume_heatmap(clean).collect()
    assert [(c.hour_of_day, c.day_of_week, c.trade_count, c.volume, c.avg_price) for c in cell] == [
        (17, 4, 10, 14.0, 193.5)
    ]
