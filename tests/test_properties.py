"""Properties of the window and candle plans over generated trades."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_frames_close
from tests.inputs import BASE_MS
from tradeflow import operators as ops
from tradeflow import schemas

# Subnormal doubles are left out: a product that underflows rounds to a
# multiple of the smallest subnormal, so even one trade's VWAP can leave its
# own price range. Traded quantities are never that small.
trade = st.tuples(
    st.sampled_from(["AAA", "BBB", None]),
    st.one_of(
        st.none(),
        st.floats(min_value=1e-7, max_value=1e5, allow_subnormal=False),
        st.just(0.0),
        st.just(float("nan")),
    ),
    st.one_of(st.none(), st.floats(min_value=0.0, max_value=1e6, allow_subnormal=False)),
    st.integers(min_value=0, max_value=600_000),
    st.integers(min_value=0, max_value=3_000),
)


def frame(spark, rows):
    data = []
    for symbol, price, qty, offset, lag in rows:
        t = BASE_MS + offset
        e = t + lag
        ts = dt.datetime.fromtimestamp(e / 1000, dt.timezone.utc).replace(tzinfo=None)
        data.append((symbol, price, qty, t, e, False, "x", ts))
    return spark.createDataFrame(data, schemas.RAW_TRADES)


@settings(max_examples=12, deadline=None, derandomize=True, database=None, suppress_health_check=list(HealthCheck))
@given(st.lists(trade, min_size=1, max_size=40))
def test_window_properties(spark, rows):
    df = frame(spark, rows)
    windows = ops.window_metrics(df)
    assert windows.agg(F.sum("trade_count")).first()[0] == 2 * df.count()
    # Input order and partitioning do not change the result.
    assert_frames_close(ops.window_metrics(df.repartition(3).orderBy(F.rand(7))), windows)


@settings(max_examples=12, deadline=None, derandomize=True, database=None, suppress_health_check=list(HealthCheck))
@given(st.lists(trade, min_size=1, max_size=40))
def test_candle_vwap_between_low_and_high(spark, rows):
    candles = ops.hourly_candles(ops.clean_trades(frame(spark, rows))).collect()
    for c in candles:
        assert c.low - 1e-6 <= c.vwap <= c.high + 1e-6
    clean = ops.clean_trades(frame(spark, rows))
    assert clean.where(~(F.col("price") > 0) | ~(F.col("quantity") > 0) | F.isnan("price") | F.isnan("quantity")).count() == 0


@settings(max_examples=12, deadline=None, derandomize=True, database=None, suppress_health_check=list(HealthCheck))
@given(st.lists(trade, min_size=1, max_size=40), st.sampled_from([("1 minute", "30 seconds"), ("90 seconds", "30 seconds"), ("1 minute", "1 minute")]))
def test_panes_equal_direct_windows(spark, rows, sizes):
    from tradeflow.operators.windows import _windows_direct

    df = frame(spark, rows)
    assert_frames_close(ops.window_metrics(df, *sizes), _windows_direct(df, *sizes))


def test_panes_equal_direct_windows_on_stored_trades(spark, tables):
    from tradeflow.operators.windows import _windows_direct
    from tradeflow.sources.tables import read_table

    df = read_table(spark, tables, "trade_archive")
    assert_frames_close(ops.window_metrics(df), _windows_direct(df, "1 minute", "30 seconds"))
