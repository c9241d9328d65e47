"""Cleaning, windows, marts and serving queries on small hand-made inputs."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.inputs import BASE_MS
from tradeflow import operators as ops
from tradeflow import schemas
from tradeflow.functions import epoch_millis_to_timestamp
from tradeflow.plans.refresh import refresh_marts
from tradeflow.sources.tables import read_table
from tradeflow.storage import new_work_dir

NAN = float("nan")


def ts(ms):
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).replace(tzinfo=None)


def trades(spark, rows):
    """rows: (symbol, price, quantity, trade_ms, event_ms)."""
    data = [(s, p, q, t, e, False, "x", ts(e) if e is not None else None) for s, p, q, t, e in rows]
    return spark.createDataFrame(data, schemas.RAW_TRADES)


def metrics(spark, rows):
    """rows: (symbol, vwap, open, close, start_ms); one-minute windows."""
    data = [
        (s, float(v), 1.0, 1, float(o), float(c), float(o), float(c), None, ts(start), ts(start + 60000))
        for s, v, o, c, start in rows
    ]
    return spark.createDataFrame(data, schemas.RAW_METRICS)


def test_clean_trades_drops_invalid_values(spark):
    rows = [
        ("A", 1.0, 1.0, BASE_MS, BASE_MS),
        ("A", 0.0, 1.0, BASE_MS, BASE_MS),
        ("A", -1.0, 1.0, BASE_MS, BASE_MS),
        ("A", None, 1.0, BASE_MS, BASE_MS),
        ("A", NAN, 1.0, BASE_MS, BASE_MS),
        ("A", 1.0, 0.0, BASE_MS, BASE_MS),
        ("A", 1.0, NAN, BASE_MS, BASE_MS),
        ("A", 2.0, 3.0, None, None),
    ]
    df = trades(spark, rows)
    clean = ops.clean_trades(df).collect()
    assert [(r.price, r.quantity, r.trade_value) for r in clean] == [(1.0, 1.0, 1.0), (2.0, 3.0, 6.0)]
    assert clean[1].traded_at is None and clean[1].trade_date is None
    assert ops.rejected_trades(df).count() == 6


def test_window_boundary_and_ties(spark):
    # A trade exactly on a boundary, and two trades in one millisecond in either order.
    on_edge = BASE_MS + 30000
    a = trades(spark, [("A", 5.0, 1.0, on_edge, on_edge), ("A", 7.0, 1.0, on_edge, on_edge), ("A", 6.0, 1.0, on_edge, on_edge)])
    b = trades(spark, [("A", 6.0, 1.0, on_edge, on_edge), ("A", 7.0, 1.0, on_edge, on_edge), ("A", 5.0, 1.0, on_edge, on_edge)])
    for df in (a, b.repartition(3)):
        rows = ops.window_metrics(df).orderBy("window_start").collect()
        assert [r.window_start for r in rows] == [ts(BASE_MS), ts(on_edge)]
        assert all((r.price_open, r.price_close) == (5.0, 7.0) for r in rows)


def test_window_with_zero_volume_and_zero_open(spark):
    df = trades(spark, [("A", 5.0, 0.0, BASE_MS, BASE_MS), ("B", 0.0, 2.0, BASE_MS, BASE_MS), ("B", 3.0, 1.0, BASE_MS + 1, BASE_MS + 1)])
    rows = {r.symbol: r for r in ops.window_metrics(df).where(F.col("window_start") == ts(BASE_MS)).collect()}
    assert rows["A"].vwap is None and rows["A"].volume == 0.0
    assert rows["B"].price_change_pct is None
    assert ops.clean_metrics(ops.window_metrics(df)).where(F.col("symbol") == "A").count() == 0


def test_two_clocks(spark):
    # Trade time before 18:00, event time after: candle by the first, window by the second.
    hour = BASE_MS + 26 * 60000  # 18:00:00
    df = trades(spark, [("A", 1.0, 1.0, hour - 1, hour + 1)])
    candle = ops.hourly_candles(ops.clean_trades(df)).first()
    assert candle.hour == ts(hour - 3600000)
    windows = ops.window_metrics(df).collect()
    assert min(r.window_start for r in windows) == ts(hour - 30000)
    assert max(r.window_start for r in windows) == ts(hour)


def test_weekdays(spark):
    sunday = 1773532800000  # 2026-03-15 00:00 UTC
    saturday = sunday + 6 * 86400000
    df = ops.clean_trades(trades(spark, [("A", 1.0, 1.0, sunday, sunday), ("A", 1.0, 1.0, saturday, saturday)]))
    assert sorted(r.day_of_week for r in ops.volume_heatmap(df).collect()) == [1, 7]


def five_windows(symbol, opens_closes, start=BASE_MS, step=30000):
    return [(symbol, 1.0, o, c, start + i * step) for i, (o, c) in enumerate(opens_closes)]


def test_top_movers_rules(spark):
    rows = (
        five_windows("UP", [(100, 101), (1, 1), (1, 1), (1, 1), (1, 104)])
        + five_windows("GAP", [(100, 1), (1, 1), (1, 1), (1, 1), (1, 95)], step=600000)
        + five_windows("FOUR", [(1, 1)] * 4)
        + five_windows("ZERO", [(0, 1), (1, 1), (1, 1), (1, 1), (1, 2)])
    )
    movers = {r.symbol: r for r in ops.top_movers(ops.clean_metrics(metrics(spark, rows))).collect()}
    assert set(movers) == {"UP", "GAP", "ZERO"}
    assert (movers["UP"].price_change_pct, movers["UP"].direction) == (4.0, "UP")
    assert (movers["GAP"].price_change_pct, movers["GAP"].direction) == (-5.0, "DOWN")
    assert movers["ZERO"].price_change_pct is None and movers["ZERO"].direction == "UP"


def test_alert_threshold_is_strict_and_ties_go_by_symbol(spark):
    def mover(symbol, close):
        return five_windows(symbol, [(100, 1), (1, 1), (1, 1), (1, 1), (1, close)])

    rows = mover("HALF", 100.5) + mover("MORE", 99.4999) + mover("BBB", 103) + mover("AAA", 97)
    movers = ops.top_movers(ops.clean_metrics(metrics(spark, rows)))
    alerts = [r.symbol for r in ops.price_alerts(movers).collect()]
    assert alerts == ["AAA", "BBB", "MORE"]
    assert [r.symbol for r in ops.rank_movers(movers, 1).collect()] == ["AAA"]
    with pytest.raises(ValueError):
        ops.rank_movers(movers, -1)


def test_symbol_lookups(spark):
    df = ops.clean_trades(trades(spark, [("BTCUSDT", 1.0, 1.0, BASE_MS + i * 3600000, BASE_MS) for i in range(30)]))
    candles = ops.hourly_candles(df)
    assert ops.symbol_candles(candles, "btcusdt").count() == 24
    assert ops.symbol_candles(candles, "BTCUSDT' OR '1'='1").count() == 0
    assert ops.symbol_candles(candles, "btcusdt", 0).count() == 0
    newest = ops.symbol_candles(candles, "BtcUsdt", 2).collect()
    assert newest[0].hour > newest[1].hour and newest[0].hour.endswith("+00")
    latest = ops.latest_candles_per_symbol(candles).collect()
    assert [tuple(r) for r in latest] == [tuple(r) for r in ops.symbol_candles(candles, "btcusdt").collect()]
    heat = ops.volume_heatmap(df)
    assert ops.symbol_heatmap(heat, "").count() == ops.symbol_heatmap(heat).count() == heat.count()
    assert ops.symbol_heatmap(heat, "nope").count() == 0


def test_live_snapshot_and_spike_report(spark):
    rows = five_windows("AAA", [(100, 1), (1, 1), (1, 1), (1, 1), (1, 103.3333)]) + five_windows(
        "B", [(100, 1), (1, 1), (1, 1), (1, 1), (1, 100.1)]
    )
    movers = ops.top_movers(ops.clean_metrics(metrics(spark, rows)))
    snap = ops.live_snapshot(movers).collect()
    assert len(snap) == 1
    assert [m.symbol for m in snap[0].top_movers] == ["AAA", "B"]
    assert [a.symbol for a in snap[0].alerts] == ["AAA"]
    report = ops.spike_report(movers).collect()
    assert [(r.alert_count, r.line) for r in report] == [(1, "\U0001F4C8 AAA        | +3.3333% | VWAP: 1.0000")]
    empty = ops.live_snapshot(movers.where(F.lit(False))).collect()
    assert len(empty) == 1 and empty[0].top_movers == [] and empty[0].alerts == []
    assert ops.spike_report(movers.where(F.lit(False))).count() == 0


def test_select_symbols_ignores_case_and_blanks(spark):
    df = trades(spark, [("BTCUSDT", 1.0, 1.0, BASE_MS, BASE_MS), ("ETHUSDT", 1.0, 1.0, BASE_MS, BASE_MS), (None, 1.0, 1.0, BASE_MS, BASE_MS)])
    pairs = spark.createDataFrame([("  btcusdt ", None), ("BTCUSDT", None)], schemas.TRACKED_PAIRS)
    assert [r.symbol for r in ops.select_symbols(df, pairs).collect()] == ["BTCUSDT"]
    assert [r.symbol for r in ops.select_symbols(df, ["ethUSDT"]).collect()] == ["ETHUSDT"]


def test_dedupe_collapses_nulls_and_nan(spark):
    rows = [(None,) * 8, (None,) * 8, ("A", NAN, 1.0, 1, 1, True, "x", None), ("A", NAN, 1.0, 1, 1, True, "x", None)]
    df = spark.createDataFrame(rows, schemas.RAW_TRADES)
    out = ops.dedupe_trade_archive(df).collect()
    assert len(out) == 2
    assert any(r.price is not None and math.isnan(r.price) for r in out)


def test_null_comparison_is_flat_and_zero_open_raises_no_alert(spark):
    rows = five_windows("NUL", [(100, 1), (1, 1), (1, 1), (1, 1), (1, 1)]) + five_windows(
        "ZERO", [(0, 1), (1, 1), (1, 1), (1, 1), (1, 2)]
    )
    data = metrics(spark, rows).withColumn(
        "price_close", F.when((F.col("symbol") == "NUL") & (F.col("window_start") == ts(BASE_MS + 4 * 30000)), None).otherwise(F.col("price_close"))
    )
    movers = {r.symbol: r for r in ops.top_movers(ops.clean_metrics(data)).collect()}
    assert movers["NUL"].direction == "FLAT" and movers["NUL"].price_change_pct is None
    assert ops.price_alerts(ops.top_movers(ops.clean_metrics(data))).count() == 0
    assert [r.symbol for r in ops.list_symbols(ops.top_movers(ops.clean_metrics(data))).collect()] == ["NUL", "ZERO"]


def test_mart_and_lookup_orders(spark, tables):
    from tradeflow.sources.tables import read_table

    clean = ops.clean_trades(read_table(spark, tables, "trade_archive"))
    candles = [(r.symbol or "", r.hour) for r in ops.hourly_candles(clean).collect()]
    assert candles == sorted(candles, key=lambda k: (k[0], -k[1].timestamp() if k[1] else 0))
    cells = [(r.symbol or "", r.day_of_week, r.hour_of_day) for r in ops.volume_heatmap(clean).collect()]
    assert cells == sorted(cells)
    raw = read_table(spark, tables, "window_archive")
    movers = [(-(r.abs_change_pct if r.abs_change_pct is not None else -1), r.symbol) for r in ops.top_movers(ops.clean_metrics(raw)).collect()]
    assert movers == sorted(movers)
    listed = [r.symbol for r in ops.list_symbols(ops.top_movers(ops.clean_metrics(raw))).collect()]
    assert listed == sorted(listed)


def test_configured_pairs_lose_surrounding_white_space(spark):
    df = trades(spark, [("BTCUSDT", 1.0, 1.0, BASE_MS, BASE_MS), ("ETHUSDT", 1.0, 1.0, BASE_MS, BASE_MS), ("XRPUSDT", 1.0, 1.0, BASE_MS, BASE_MS)])
    pairs = spark.createDataFrame([(" btcusdt\t\n", None), ("\u00a0ETHusdt\u2003", None), (None, None)], schemas.TRACKED_PAIRS)
    for listed in (pairs, [r.pair for r in pairs.collect()]):
        assert sorted(r.symbol for r in ops.select_symbols(df, listed).collect()) == ["BTCUSDT", "ETHUSDT"]


def test_extreme_times_and_prices_do_not_stop_marts(spark):
    far = [-(2**63), 2**63 - 1, -9223372036854775, 9223372036854775]
    df = trades(spark, [("A", 1e17, 1.0, BASE_MS, BASE_MS)])
    times = F.explode(F.array(*[F.lit(ms) for ms in [*far, BASE_MS]]))
    df = df.withColumn("trade_time", times).withColumn("event_time", F.col("trade_time"))
    df = df.withColumn("event_ts", epoch_millis_to_timestamp(F.col("event_time")))
    assert ops.window_metrics(df).count() == 2
    clean = ops.clean_trades(df)
    assert ops.hourly_candles(clean).count() == 2
    assert {r.avg_price for r in ops.volume_heatmap(clean).collect()} == {1e17}


def test_tied_vwap_rounds_up_on_any_partitioning(spark):
    # 10929.04 / 256 = 42.6915625 exactly.
    rows = [("A", 42.6915625, 0.1, BASE_MS, BASE_MS)] * 7 + [("A", 42.6915625, 1.7, BASE_MS, BASE_MS)] * 9
    clean = ops.clean_trades(trades(spark, rows))
    for n in (1, 2, 3, 5):
        assert ops.hourly_candles(clean.repartition(n)).first().vwap == 42.691563


def test_bars_close_after_their_value(spark):
    rows = [("A", 10.0, float(q), 60_000 * m, 0) for m, q in enumerate([6, 5, 1, 35, 2, 7, 1])] + [("A", 10.0, 1.0, None, 0), (None, 1.0, 1.0, 5, None)]
    trades = spark.createDataFrame(rows, "symbol string, price double, quantity double, trade_time long, event_time long")
    clean = ops.clean_trades(trades.withColumn("is_buyer_market_maker", F.lit(True)))
    bars = ops.turnover_bars(clean, size=100.0).orderBy(F.col("symbol").desc_nulls_last(), "bar").collect()
    assert [(r.symbol, r.bar, r.trade_count, r.turnover) for r in bars] == [("A", 0, 2, 110.0), ("A", 1, 2, 360.0), ("A", 4, 2, 90.0), ("A", 5, 1, 10.0), (None, 0, 1, 1.0)]
    older = ops.turnover_bars(clean.where("traded_at < timestamp_millis(300000)"), size=100.0)
    assert {(r.symbol, r.bar, r.volume) for r in older.where("bar < 4").collect()} == {(r.symbol, r.bar, r.volume) for r in bars if r.bar < 4}


def test_quantiles_merge_into_longer_periods(spark):
    # 2026-03-15 was a Sunday, so the second day begins another week.
    starts = [1773532800000 + h * 3_600_000 for h in (0, 5, 24, 30)]
    rows = [("A", float(1 + i), 1.0, at, 0) for n, at in enumerate(starts) for i in range(100 * n, 100 * n + 100)]
    rows += [("B", float(i % 1000), 1.0, starts[0] + i, 0) for i in range(20_000)] + [("A", 5.0, 1.0, None, 0), (None, 3.0, 1.0, starts[0], 0)]
    trades = spark.createDataFrame(rows, "symbol string, price double, quantity double, trade_time long, event_time long").repartition(5)
    clean = ops.clean_trades(trades.withColumn("is_buyer_market_maker", F.lit(True)))
    found = ops.price_quantiles(ops.price_sketches(clean), (0.0, 0.5, 1.0)).collect()
    a = {(r.period, r.start.isoformat()): (r.trade_count, r.quantiles) for r in found if r.symbol == "A"}
    assert len(a) == 4 + 2 + 2
    assert a["day", "2026-03-15T00:00:00"] == (200, [1.0, 100.0, 200.0]) == a["week", "2026-03-09T00:00:00"]
    assert a["week", "2026-03-16T00:00:00"] == (200, [201.0, 300.0, 400.0])
    b = next(r for r in found if r.symbol == "B" and r.period == "week")
    assert b.trade_count == 20_000 - 20 and abs(b.quantiles[1] - 500) < 20
    assert [r.trade_count for r in found if r.symbol is None] == [1, 1, 1]


def test_a_symbol_lies_in_few_files_of_a_mart(spark, tables):
    marts = new_work_dir(spark, "clustered-marts")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        refresh_marts(spark, read_table(spark, tables, "trade_archive"), read_table(spark, tables, "window_archive"), marts)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    candles = spark.read.parquet(f"{marts}/hourly_candles")
    held = candles.select("symbol", F.input_file_name().alias("file")).distinct().count()
    files, symbols = len(candles.inputFiles()), candles.select("symbol").distinct().count()
    # Ranges of symbols meet at the edges of files only.
    assert files > 4 and held < symbols + files
