"""Jobs over recorded deliveries, and the stream features behind them."""

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_frames_close
from tests.inputs import BASE_MS, trade_message
from tradeflow import operators as ops
from tradeflow import schemas
from tradeflow.plans import metrics, replays
from tradeflow.sources.replay import replay_source
from tradeflow.sources.tables import read_table
from tradeflow.sources.topic import read_trade_stream
from tradeflow.storage import new_work_dir
from tradeflow.streaming import TopicSink, read_published
from tradeflow.streaming.history import read_movers_history, update_movers_history
from tradeflow.streaming.notifications import change_percent, decode_notifications, publish_spikes
from tradeflow.streaming.resends import archive_trades_once
from tradeflow.streaming.signals import live_vwap_signals
from tradeflow.streaming.sinks import archive_stream

START = dt.datetime(2026, 3, 18, 17, 34)


def delivered(spark, rows):
    """Records from (delivery, seconds, key, value), in the order given."""
    records = [
        (k and k.encode(), v and v.encode(), "t", 0, i, START + dt.timedelta(seconds=s), 0, d) for i, (d, s, k, v) in enumerate(rows)
    ]
    return spark.createDataFrame(records, schemas.DELIVERED_RECORD)


def test_a_large_delivery_is_spread_over_files_and_stays_one_batch(spark):
    sizes = {1: 40, 2: 1, 3: 95, 5: 12}
    rows = [(number, i, None, f"{number}") for number, size in sizes.items() for i in range(size)]
    work = new_work_dir(spark, "replay-test")
    source = replay_source(delivered(spark, rows), f"{work}/topic", rows_per_file=20)
    files = spark.read.parquet(source.path).groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in files) < 40
    archive_stream(read_trade_stream(spark, source, "earliest"), f"{work}/table", f"{work}/checkpoint", available_now=True).awaitTermination()
    batches = spark.read.parquet(f"{work}/table").groupBy("batch").agg(F.collect_set(F.col("value").cast("string")), F.count("*"))
    assert [(r[1], r[2]) for r in batches.orderBy("batch").collect()] == [([str(number)], size) for number, size in sizes.items()]


def test_replayed_streams_keep_state_in_a_partition_per_core(spark):
    work = new_work_dir(spark, "state-test")
    source = replay_source(delivered(spark, trades_of([1.0, 2.0, 3.0], lambda i: 1)), f"{work}/topic")
    trades = ops.decode_trade_messages(read_trade_stream(spark, source, "earliest"))
    before = spark.conf.get(replays.PARTITIONS)
    try:
        spark.conf.set(replays.PARTITIONS, "50")
        with replays.state_per_core(spark):
            query = archive_stream(live_vwap_signals(trades), f"{work}/signals", f"{work}/checkpoint", available_now=True)
        assert spark.conf.get(replays.PARTITIONS) == "50"
        query.awaitTermination()
        used = {s.numShufflePartitions for p in query.recentProgress for s in p.stateOperators}
        assert used == {spark.sparkContext.defaultParallelism}
    finally:
        spark.conf.set(replays.PARTITIONS, before)


def archived_once(spark, records, restarts=False):
    work = new_work_dir(spark, "once-test")
    numbers = [r[0] for r in records.select("delivery").distinct().orderBy("delivery").collect()]
    # With restarts, the stream is stopped after each delivery and started again from its checkpoint.
    for part in [records.where(F.col("delivery") == n) for n in numbers] if restarts else [records]:
        source = replay_source(part, f"{work}/topic")
        stream = read_trade_stream(spark, source, "earliest", max_files_per_trigger=1)
        archive_trades_once(stream, f"{work}/trades", f"{work}/checkpoint", available_now=True).awaitTermination()
    return sorted(r.symbol or "" for r in read_table(spark, f"{work}/trades", schema=schemas.RAW_TRADES).collect())


@pytest.mark.parametrize("restarts", [False, True])
def test_each_sending_is_archived_once(spark, restarts):
    draw = random.Random(4)
    # Messages and junk, invented for the test, each sent again after random pauses.
    sent = []
    for name in ["A", "B", "C", "D", "ping", None]:
        second = draw.random() * 20
        for _ in range(9):
            sent.append((second, name))
            second += draw.choice([0, 1, 12, 29.5, 30, 30.000001, 31, 65])
    sent.sort(key=lambda s: s[0])
    cuts = sorted(draw.sample(range(1, len(sent)), 5))
    rows = [(sum(i >= c for c in cuts), s, n, trade_message(n, 1.0, 1.0, 0, 0) if n and n != "ping" else n) for i, (s, n) in enumerate(sent)]
    expected = []
    for name, copies in groupby(sorted(sent, key=lambda s: s[1] or ""), key=lambda s: s[1]):
        times = [dt.timedelta(seconds=s) for s, _ in copies]
        pauses = [None, *(b - a for a, b in zip(times, times[1:]))]
        expected += [name if name and name != "ping" else "" for p in pauses if p is None or p > dt.timedelta(seconds=30)]
    assert archived_once(spark, delivered(spark, rows), restarts) == sorted(expected)


def trades_of(prices, delivery_of):
    """One trade of a symbol every 30 s, as rows for ``delivered``."""
    rows = []
    for i, price in enumerate(prices):
        ms = BASE_MS + i * 30_000
        rows.append((delivery_of(i), i * 30, "BTCUSDT", trade_message("BTCUSDT", price, 1.0, ms, ms)))
    return rows


def test_a_spike_is_told_when_it_starts_and_ends_across_restarts(spark):
    prices = [100.0] * 8 + [101.0] * 3 + [99.0] * 2 + [99.1] * 12
    records = delivered(spark, trades_of(prices, lambda i: i // 3))
    work = new_work_dir(spark, "spike-test")
    sink = TopicSink(format="files", path=f"{work}/alerts")
    for first in (0, 3, 4):  # the spike is open when the stream stops
        part = records.where(F.col("delivery").between(first, {0: 2, 3: 3}.get(first, 8)))
        source = replay_source(part, f"{work}/topic")
        trades = ops.decode_trade_messages(read_trade_stream(spark, source, "earliest", max_files_per_trigger=1))
        publish_spikes(trades, sink, f"{work}/checkpoint", available_now=True).awaitTermination()
    published = read_published(spark, sink)
    assert {r.key for r in published.select("key").collect()} == {b"BTCUSDT"}
    told = [(r.window_end, r.event, r.direction) for r in decode_notifications(published).orderBy("window_end", "event").collect()]
    all_trades = ops.decode_trade_messages(records)
    windows = ops.clean_metrics(ops.finalized_by_watermark(ops.window_metrics(all_trades), all_trades))
    spikes = ops.alert_backtest(windows).orderBy("first_window_end").collect()
    assert [s.direction for s in spikes] == ["UP", "DOWN"]
    assert [(at, way) for at, event, way in told if event == "START"] == [(s.first_window_end, s.direction) for s in spikes]
    half_minute = dt.timedelta(seconds=30)
    assert [(at, way) for at, event, way in told if event == "END"] == [(s.last_window_end + half_minute, s.direction) for s in spikes]


def test_started_spikes_are_those_of_the_backtest(spark, tables):
    found = replays.spike_notifications(spark, tables).persist()
    arrivals = read_table(spark, tables, "trade_arrivals")
    trades = ops.decode_trade_messages(arrivals)
    late = replays.late_trades_dropped(spark, tables).persist()
    # Windows without late trades are what the stream made of them, so their symbols' spikes are known.
    touched = late.select("symbol").distinct()
    windows = ops.clean_metrics(ops.finalized_by_watermark(ops.window_metrics(trades), trades)).join(touched, "symbol", "left_anti")
    spikes = ops.alert_backtest(windows).select("symbol", F.col("first_window_end").alias("window_end"), "direction")
    starts = found.where("event = 'START'").join(touched, "symbol", "left_anti").select("symbol", "window_end", "direction")
    assert spikes.count() > 0
    assert_frames_close(starts, spikes)
    assert late.count() > 0 and late.where("dropped_trades < 1 or kept_trades < 0").count() == 0


@pytest.mark.parametrize("close, base, change", [(100.00005, 100.0, 0.0001), (2.0, 1.0, 100.0), (1.0, 0.0, None), (float("nan"), 1.0, None)])
def test_change_is_rounded_like_the_marts(close, base, change):
    assert change_percent(close, base) == change


def test_lost_offsets_are_found_across_stretches(spark):
    draw = random.Random(2)
    kept = {(p, o) for p in range(3) for o in draw.sample(range(200), 120)}
    rows = [(None, None, "t", p, o, START + dt.timedelta(seconds=o), 0) for p, o in kept for _ in range(1 + o % 2)]
    found = ops.lost_records(spark.createDataFrame(rows, schemas.TOPIC_RECORD), stretch=7).collect()
    lost = {(r.partition, o) for r in found for o in range(r.first_offset, r.last_offset + 1)}
    ends = {p: [o for q, o in kept if q == p] for p in range(3)}
    assert lost == {(p, o) for p in range(3) for o in range(min(ends[p]), max(ends[p])) if (p, o) not in kept}
    for r in found:
        assert (r.partition, r.first_offset - 1) in kept and (r.partition, r.last_offset + 1) in kept
        assert r.lost_count == r.last_offset - r.first_offset + 1
        assert r.seen_before == START + dt.timedelta(seconds=r.first_offset - 1)
        assert r.seen_after == START + dt.timedelta(seconds=r.last_offset + 1)


def test_history_gives_the_mart_of_any_refresh(spark, tables):
    clean = metrics.clean_metrics(spark, tables)
    table = new_work_dir(spark, "history-test")
    middle = dt.datetime(2026, 3, 18)
    for part in (clean.where(F.col("window_end") <= F.lit(middle)), clean, clean):
        update_movers_history(part, table)
    history = read_movers_history(spark, table).persist()
    assert_frames_close(history, metrics.movers_history(spark, tables))
    once = clean.dropDuplicates(["symbol", "window_end"])
    for at in (dt.datetime(2026, 3, 16, 7, 50), middle, dt.datetime(2026, 3, 22)):
        then = history.where((F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))))
        mart = ops.top_movers(once.where(F.col("window_end") <= F.lit(at)))
        columns = ["symbol", "window_end", "price_change_pct", "direction"]
        assert_frames_close(then.select(columns), mart.select(columns))


def test_sessions_end_with_a_pause(spark):
    # Trades of two symbols; the second delivery joins two stretches of A that were apart.
    times = [(0, "A", 0), (0, "A", 100), (0, "A", 300), (0, "B", 290), (1, "A", 200), (1, "A", 330), (2, "A", 700), (2, "B", 900), (3, "A", 2000)]
    rows = [(d, s, n, trade_message(n, 1.0, 2.0, BASE_MS, BASE_MS + s * 1000)) for d, n, s in times]
    work = new_work_dir(spark, "session-test")
    delivered(spark, rows).write.parquet(f"{work}/trade_arrivals.parquet")
    # Late trades are accepted as long as their session is open: the watermark is 30 s behind the first delivery.
    sessions = replays.trading_sessions(spark, work)
    assert sessions.columns == ["symbol", "started_at", "ended_at", "trade_count", "volume", "silent_seconds"]
    found = sessions.orderBy("symbol", "started_at").collect()
    second = lambda at: int((at - START).total_seconds())
    got = [(r.symbol, second(r.started_at), second(r.ended_at), r.trade_count, r.volume, r.silent_seconds) for r in found]
    assert got == [("A", 0, 330, 5, 10.0, 370.0), ("A", 700, 700, 1, 2.0, None), ("B", 290, 290, 1, 2.0, 610.0), ("B", 900, 900, 1, 2.0, None)]


def test_live_trades_meet_the_window_before_them(spark):
    draw = random.Random(8)
    # Trades invented for the test: (symbol, price, second), in order of time, with a pause of two minutes.
    seconds = sorted(draw.choice([draw.uniform(0, 150), draw.uniform(270, 400)]) for _ in range(120)) + [400, 600, 900]
    made = [(draw.choice("AB"), draw.choice([0.0, 9.0, 10.0, 11.0]), int(s * 1000)) for s in seconds]
    rows = [(i // 20, ms / 1000, symbol, trade_message(symbol, price, 2.0, BASE_MS + ms, BASE_MS + ms)) for i, (symbol, price, ms) in enumerate(made)]
    work = new_work_dir(spark, "signals-test")
    numbers = range(len(made) // 20 + 1)
    for n in numbers:  # The stream stops after each delivery and goes on from its checkpoint.
        source = replay_source(delivered(spark, [r for r in rows if r[0] == n]), f"{work}/topic")
        trades = ops.decode_trade_messages(read_trade_stream(spark, source, "earliest", max_files_per_trigger=1))
        archive_stream(live_vwap_signals(trades), f"{work}/signals", f"{work}/checkpoint", available_now=True).awaitTermination()
    got = spark.read.parquet(f"{work}/signals").selectExpr("symbol", "price", "unix_millis(event_at) ms", "benchmark_vwap", "signal").collect()
    first = BASE_MS // 30_000 * 30_000
    want = []
    for symbol, price, ms in made:
        end = (BASE_MS + ms - first) // 30_000 * 30_000 + first
        minute = [p for s, p, t in made if s == symbol and p > 0 and end - 60_000 <= BASE_MS + t < end]
        vwap = sum(minute) / len(minute) if minute else None
        signal = None if vwap is None else "NEUTRAL" if abs(price - vwap) < 1e-8 else "BULLISH" if price > vwap else "BEARISH"
        want.append((symbol, price, BASE_MS + ms, None if vwap is None else round(vwap, 9), signal))
    seen = [(r.symbol, r.price, r.ms, None if r.benchmark_vwap is None else round(r.benchmark_vwap, 9), r.signal) for r in got]
    # The last trade waits for the watermark, which follows 30 s behind it.
    assert sorted(seen, key=str) == sorted(want[:-1], key=str)
