"""Trades against the VWAP before them, and past price spikes."""

import datetime as dt

from tradeflow import operators as ops

START = dt.datetime(2026, 3, 18)


def at(seconds):
    return None if seconds is None else START + dt.timedelta(seconds=seconds)


def test_trades_see_only_windows_that_had_ended(spark):
    trades = [("A", 10.0, 59), ("A", 10.0, 60), ("A", 11.0, 89), ("A", 9.0, 90), ("A", 9.0, 99_999), ("B", 1.0, 60), (None, 1.0, 60), ("A", 1.0, None)]
    windows = [("A", 10.0, 60), ("A", 12.0, 90), ("A", float("nan"), 120), ("A", 0.0, 150), ("A", None, 180), (None, 5.0, 30)]
    out = ops.trade_vwap_signals(
        spark.createDataFrame([(s, p, 1.0, at(t)) for s, p, t in trades], "symbol string, price double, quantity double, event_at timestamp"),
        spark.createDataFrame([(s, v, at(t)) for s, v, t in windows], "symbol string, vwap double, window_end timestamp"),
    )
    got = {(r.symbol, r.price, r.event_at): (r.benchmark_end, r.signal) for r in out.collect()}
    none = (None, None)
    want = [none, (at(60), "NEUTRAL"), (at(60), "BULLISH"), (at(90), "BEARISH"), (at(90), "BEARISH"), none, none, none]
    assert got == {(s, p, at(t)): w for (s, p, t), w in zip(trades, want)}


def test_spikes_are_runs_in_one_direction(spark):
    closes = [100, 100, 100, 100, 101, 102, 100, 90, 90, 200, float("nan"), 200]
    rows = [("A", 1, 100.0, float(c), at(30 * i)) for i, c in enumerate(closes)]
    # A copy, an older revision with fewer trades, and a row without a symbol.
    rows += [rows[4], ("A", 0, 1.0, 1.0, at(120)), (None, 1, 1.0, 9.0, at(0))]
    columns = "symbol string, trade_count long, price_open double, price_close double, window_end timestamp"
    spikes = ops.alert_backtest(spark.createDataFrame(rows, columns)).orderBy("first_window_end").collect()
    assert [tuple(r) for r in spikes] == [
        ("A", "UP", at(120), at(150), 2, 2.0),
        ("A", "DOWN", at(210), at(240), 2, -10.0),
        ("A", "UP", at(270), at(270), 1, 100.0),
        ("A", "UP", at(330), at(330), 1, 100.0),
    ]
