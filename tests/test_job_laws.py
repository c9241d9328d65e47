"""Laws between jobs over the stored tables: a stream drained in one micro-batch
equals the batch plan, archives equal what they archive, ingest equals its parts."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_frames_close
from tradeflow import operators as ops
from tradeflow import schemas
from tradeflow.plans import feed, metrics, refresh, streams, trades
from tradeflow.sources.tables import read_table


def same(a, b):
    assert_frames_close(a, b)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def decoded(spark, folder):
    return ops.decode_trade_messages(read_table(spark, folder, "trade_records")).persist()


def test_stream_reads_every_record_once(spark, folder):
    same(streams.read_trade_stream(spark, folder), read_table(spark, folder, "trade_records"))


def test_trade_archive_stream_equals_decoding(spark, folder, decoded):
    same(streams.archive_trades_stream(spark, folder), decoded)


def test_finalized_stream_equals_batch_bound(spark, folder, decoded):
    batch = ops.finalized_by_watermark(ops.window_metrics(decoded), decoded)
    same(streams.finalized_window_metrics(spark, folder), batch)
    same(streams.archive_metrics_stream(spark, folder), batch)


def test_live_stream_last_revisions_equal_batch(spark, folder, decoded):
    same(streams.live_window_metrics(spark, folder), ops.window_metrics(decoded))


def test_published_revisions_parse_to_live_windows(spark, folder, decoded):
    published = streams.publish_live_metrics(spark, folder)
    same(ops.decode_metric_messages(published), ops.window_metrics(decoded))


def test_stream_job_and_alerts(spark, folder, decoded):
    batch = ops.finalized_by_watermark(ops.window_metrics(decoded), decoded)
    same(streams.trade_stream_job(spark, folder), batch)
    same(streams.stream_to_alerts(spark, folder), ops.price_alerts(ops.top_movers(ops.clean_metrics(batch))))


def test_feed_ingest_and_archive(spark, folder):
    expected = feed.feed_trades(read_table(spark, folder, "exchange_frames"), read_table(spark, folder, "tracked_pairs"))
    without_stamp = [c for c in schemas.TRADE_MESSAGE_COLUMNS if c != "ingested_at"]
    archived = feed.feed_to_archive(spark, folder)
    same(archived.select(*without_stamp), expected.select(*without_stamp))
    assert archived.where(F.col("ingested_at").isNull() | F.col("event_ts").isNull()).count() == 0
    published = ops.decode_trade_messages(
        feed.exchange_feed_ingest(spark, folder).select(F.col("value").cast("binary").alias("value"))
    )
    same(published.select(*without_stamp), expected.select(*without_stamp))


def test_filters_and_their_complements(spark, folder):
    raw = read_table(spark, folder, "trade_archive")
    assert trades.clean_trades(spark, folder).count() + trades.rejected_trades(spark, folder).count() == raw.count()
    frames = read_table(spark, folder, "exchange_frames")
    assert feed.normalize_exchange_trades(spark, folder).count() + feed.rejected_frames(spark, folder).count() == frames.count()


def test_tracked_candles_are_candles_of_tracked_symbols(spark, folder):
    tracked = [r.symbol for r in ops.tracked_symbols(read_table(spark, folder, "tracked_pairs")).collect()]
    same(trades.tracked_hourly_candles(spark, folder), trades.hourly_candles(spark, folder).where(F.col("symbol").isin(tracked)))


def test_latest_candles_agree_with_the_lookup(spark, folder):
    latest = trades.latest_candles_per_symbol(spark, folder).where(F.col("symbol") == "BTCUSDT")
    same(latest, trades.symbol_candles(spark, folder, "BTCUSDT"))


def test_mart_refresh_counts(spark, folder):
    counts = {r.mart: r.rows for r in refresh.mart_refresh_job(spark, folder).collect()}
    assert counts == {
        "hourly_candles": trades.hourly_candles(spark, folder).count(),
        "volume_heatmap": trades.volume_heatmap(spark, folder).count(),
        "top_movers": metrics.top_movers(spark, folder).count(),
    }


def test_backfill_replaces_covered_days_only(spark, folder):
    from tradeflow.plans.trades import backfill_metrics
    from tradeflow.storage import new_work_dir

    raw = read_table(spark, folder, "trade_archive")
    table = new_work_dir(spark, "backfill-law")
    first = backfill_metrics(spark, raw, table)
    expected = ops.finalized_by_watermark(ops.window_metrics(raw), raw)
    same(first, expected)
    again = backfill_metrics(spark, raw, table)
    same(again, expected)
    same(read_table(spark, table, schema=schemas.RAW_METRICS), expected)
