"""Physical plans: filters and columns reach the scan, no Python runs in a plan,
top-n per symbol is cut before the shuffle."""

import contextlib
import io

import pytest

from tradeflow.plans import feed, metrics, trades

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        trades.window_metrics,
        trades.hourly_candles,
        trades.volume_heatmap,
        trades.latest_candles_per_symbol,
        trades.select_symbols,
        metrics.top_movers,
        metrics.rank_movers,
        metrics.live_snapshot,
        feed.feed_to_alerts,
    ],
)
def test_no_python_in_plans(spark, tables, job):
    text = plan(job(spark, tables))
    assert not any(node in text for node in PYTHON_NODES)


def test_movers_cut_each_symbol_before_shuffle(spark, tables):
    assert "WindowGroupLimit" in plan(metrics.top_movers(spark, tables))
    assert "WindowGroupLimit" in plan(trades.latest_candles_per_symbol(spark, tables))


def test_tracked_pairs_are_semi_joined(spark, tables):
    assert "LeftSemi" in plan(trades.select_symbols(spark, tables))


def test_candles_read_only_needed_columns(spark, tables):
    text = plan(trades.hourly_candles(spark, tables))
    schema_line = next(l for l in text.splitlines() if "ReadSchema" in l and "trade_time" in l)
    assert "ingested_at" not in schema_line and "event_ts" not in schema_line
    assert "IsNotNull(price)" in text


def test_batch_windows_use_panes_not_expand(spark, tables):
    text = plan(trades.window_metrics(spark, tables))
    assert "Expand" not in text
    assert text.count("Exchange hashpartitioning") <= 3


def test_symbol_lookup_reaches_the_scan(spark, tables):
    text = plan(trades.symbol_candles(spark, tables, "btcusdt"))
    assert "EqualTo(symbol,BTCUSDT)" in text
