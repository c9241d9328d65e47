"""Idempotent appends, restarts from checkpoints, and stream results against batch."""

import os

from pyspark.sql import functions as F

from tests.inputs import BASE_MS, late_trade_batches, topic_table, trade_message, write_batches
from tradeflow import operators as ops
from tradeflow import schemas
from tradeflow.plans import streams
from tradeflow.sources.tables import read_table, register_table
from tradeflow.sources.topic import TopicSource
from tradeflow.storage import new_work_dir, path_exists
from tradeflow.streaming import StreamJobConfig, TopicSink, append_batch, run_stream_pipeline
from tradeflow.streaming.job import start_archive_trades


def test_append_batch_is_idempotent(spark, tables):
    raw = read_table(spark, tables, "trade_archive").limit(250).persist()
    target = new_work_dir(spark, "append")
    assert not append_batch(raw.where(F.lit(False)), 7, target)
    assert not path_exists(spark, target)
    parts = [raw.limit(100), raw.exceptAll(raw.limit(100))]
    assert append_batch(parts[0], 0, target)
    assert append_batch(parts[1], 1, target)
    assert not append_batch(parts[0], 0, target)
    assert not append_batch(parts[1], 1, target)
    stored = read_table(spark, target, schema=schemas.RAW_TRADES)
    assert stored.columns == schemas.RAW_TRADES_COLUMNS
    assert stored.exceptAll(raw).count() == 0 and raw.exceptAll(stored).count() == 0
    # A new run (a new checkpoint) starts its ids at 0 again without colliding.
    assert append_batch(parts[0], 0, target, run="other")
    assert read_table(spark, target, schema=schemas.RAW_TRADES).count() == 250 + parts[0].count()


def config_for(spark, folder, work):
    return StreamJobConfig(
        source=TopicSource(format="files", path=folder),
        trades_table=f"{work}/trades",
        metrics_table=f"{work}/metrics",
        metrics_sink=TopicSink(format="files", path=f"{work}/topic"),
        checkpoints=f"{work}/checkpoints",
        starting_offsets="earliest",
        available_now=True,
        max_files_per_trigger=1,
    )


def test_archive_restart_and_replay(spark, tmp_path):
    folder = str(tmp_path / "topic")
    batches = late_trade_batches()
    write_batches(folder, batches[:3])
    work = new_work_dir(spark, "restart")
    config = config_for(spark, folder, work)
    start_archive_trades(spark, config).awaitTermination()
    # Forget the last commit so the restart replays that batch, then add more data.
    commits = os.path.join(config.checkpoints, "trades", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    write_batches(folder, batches, prefix="batch")
    start_archive_trades(spark, config).awaitTermination()
    stored = read_table(spark, config.trades_table, schema=schemas.RAW_TRADES)
    expected = ops.decode_trade_messages(spark.read.parquet(folder))
    assert stored.count() == sum(t.num_rows for t in batches)
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_stream_job_matches_batch(spark, tmp_path):
    folder = str(tmp_path / "topic")
    values, keys = [], []
    # Two symbols over ten minutes, one trade every 7 s, made up for the test.
    for i in range(90):
        ms = BASE_MS + i * 7000
        for sym, price in (("AAA", 10 + (i % 7)), ("BBB", 50 - (i % 5))):
            values.append(trade_message(sym, float(price), 1.0 + i % 3, ms, ms + 1))
            keys.append(sym)
    values.append("ping")
    keys.append(None)
    write_batches(folder, [topic_table(values, keys)])
    work = new_work_dir(spark, "job")
    config = config_for(spark, folder, work)
    config.max_files_per_trigger = None
    run_stream_pipeline(spark, config)
    records = spark.read.parquet(folder)
    trades = ops.decode_trade_messages(records)
    batch = ops.finalized_by_watermark(ops.window_metrics(trades), trades)
    stored = read_table(spark, config.metrics_table, schema=schemas.RAW_METRICS)
    assert stored.count() == batch.count() > 0
    assert stored.exceptAll(batch).count() == 0
    archived = read_table(spark, config.trades_table, schema=schemas.RAW_TRADES)
    assert archived.exceptAll(trades).count() == 0 and trades.exceptAll(archived).count() == 0
    published = spark.read.parquet(config.metrics_sink.path)
    assert set(published.columns) >= set(schemas.TOPIC_RECORD_COLUMNS)
    live = ops.decode_metric_messages(published.select("value"))
    assert live.select("symbol", "window_start").distinct().count() == ops.window_metrics(trades).count()


def test_preview_shows_the_newest_windows(spark, tables, capfd):
    shown = streams.preview_metrics(spark, tables, rows=7).collect()
    live = streams.live_window_metrics(spark, tables).orderBy(F.col("window_start").desc(), F.col("symbol").asc_nulls_first())
    assert {(r.window_start, r.symbol) for r in shown} == {(r.window_start, r.symbol) for r in live.limit(7).collect()}
    assert "window_start" in capfd.readouterr().out


def test_publish_batch_and_read_topic_back(spark, tables):
    from tradeflow.sources.topic import read_trade_records
    from tradeflow.streaming import publish_batch

    raw = read_table(spark, tables, "trade_archive").limit(500).persist()
    sink = TopicSink(format="files", path=new_work_dir(spark, "batch-topic"), topic="market.trades.v1")
    publish_batch(ops.encode_trade_messages(raw), sink, run="once", batch_id=0)
    publish_batch(ops.encode_trade_messages(raw), sink, run="once", batch_id=0)
    records = read_trade_records(spark, TopicSource(format="files", path=sink.path))
    assert records.columns == schemas.TOPIC_RECORD_COLUMNS
    assert records.count() == 500
    assert records.select("partition", "offset").distinct().count() == 500
    decoded = ops.decode_trade_messages(records)
    assert decoded.exceptAll(raw).count() == 0 and raw.exceptAll(decoded).count() == 0


def test_job_stops_every_query_when_one_stops(spark, tmp_path):
    import time

    from tradeflow.streaming import await_pipeline

    folder = str(tmp_path / "topic")
    write_batches(folder, late_trade_batches())
    work = new_work_dir(spark, "stop-all")
    config = config_for(spark, folder, work)
    config.available_now = False
    config.table_every = config.live_every = "1 second"
    queries = run_stream_pipeline(spark, config, wait=False)
    deadline = time.time() + 120
    while time.time() < deadline and not all(q.lastProgress for q in queries):
        time.sleep(0.5)
    assert all(q.isActive for q in queries)
    queries[0].stop()
    await_pipeline(spark, queries, available_now=False)
    assert not any(q.isActive for q in queries)


def test_job_keeps_running_after_earlier_queries_ended(spark, tmp_path):
    import threading
    import time

    from tradeflow.streaming import await_pipeline

    folder = str(tmp_path / "topic")
    write_batches(folder, late_trade_batches())
    # A query of an earlier job has ended in this session.
    earlier = config_for(spark, folder, new_work_dir(spark, "earlier"))
    start_archive_trades(spark, earlier).awaitTermination()
    config = config_for(spark, folder, new_work_dir(spark, "later"))
    config.available_now = False
    config.table_every = config.live_every = "1 second"
    queries = run_stream_pipeline(spark, config, wait=False)
    waiter = threading.Thread(target=await_pipeline, args=(spark, queries, False))
    waiter.start()
    time.sleep(5)
    assert all(q.isActive for q in queries)
    queries[1].stop()
    waiter.join(60)
    assert not waiter.is_alive() and not any(q.isActive for q in queries)


def test_stored_tables_are_found_by_name(spark, tables):
    raw = read_table(spark, tables, "trade_archive").limit(300).persist()
    target, name = new_work_dir(spark, "named"), "trades_by_name"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    for batch_id, part in enumerate([raw.limit(100), raw.exceptAll(raw.limit(100))]):
        append_batch(part, batch_id, target)
        register_table(spark, name, target)
        assert read_table(spark, name, schema=schemas.RAW_TRADES).count() == read_table(spark, target, schema=schemas.RAW_TRADES).count()
    assert read_table(spark, name, schema=schemas.RAW_TRADES).exceptAll(raw).count() == 0
    spark.sql(f"DROP TABLE {name}")
