"""Candlesticks kept by a stream: late trades, repeated batches and restarts."""

import os

import pytest

from tests.compare import assert_frames_close
from tests.inputs import late_trade_batches, topic_table, trade_message, write_batches
from tradeflow import operators as ops
from tradeflow.sources.topic import TopicSource, read_trade_stream
from tradeflow.storage import new_work_dir
from tradeflow.streaming.candlesticks import (
    finished_candles,
    keep_candlesticks,
    mergeable_candles,
    read_candlesticks,
    update_candlesticks,
)

DAY_MS = 86_400_000


def expected(records):
    return finished_candles(mergeable_candles(ops.clean_trades(ops.decode_trade_messages(records))))


def test_restart_and_repeated_batch(spark, tmp_path):
    folder, work = str(tmp_path / "topic"), new_work_dir(spark, "candles")
    # Trades of another day, of no known time and of no symbol, made up for the test.
    odd = topic_table(
        [trade_message("AAA", 5.0, 1.0, DAY_MS, 7), trade_message("AAA", 6.0, 1.0, None, 8), trade_message(None, 7.0, 1.0, 5, 5), "ping"]
    )
    batches = late_trade_batches()
    batches = [batches[0], odd, *batches[1:], odd]

    def run():
        trades = ops.decode_trade_messages(read_trade_stream(spark, TopicSource(format="files", path=folder), "earliest", 1))
        keep_candlesticks(trades, f"{work}/candles", f"{work}/checkpoint", available_now=True).awaitTermination()

    write_batches(folder, batches[:4])
    run()
    assert_frames_close(read_candlesticks(spark, f"{work}/candles"), expected(spark.read.parquet(folder)))
    # Without its commit the last batch is delivered again.
    commits = f"{work}/checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    write_batches(folder, batches)
    run()
    stored = read_candlesticks(spark, f"{work}/candles")
    assert_frames_close(stored, expected(spark.read.parquet(folder)))
    hour = stored.where("step = 'hour' and symbol = 'BTCUSDT'").first()
    assert (hour.open, hour.high, hour.low, hour.close, hour.trade_count) == (100.0, 999.0, 100.0, 107.0, 10)


def test_a_table_belongs_to_one_stream(spark, tmp_path):
    folder, work = str(tmp_path / "topic"), new_work_dir(spark, "candles")
    write_batches(folder, late_trade_batches()[:1])
    trades = ops.decode_trade_messages(read_trade_stream(spark, TopicSource(format="files", path=folder), "earliest"))
    keep_candlesticks(trades, f"{work}/candles", f"{work}/one", available_now=True).awaitTermination()
    with pytest.raises(Exception, match="kept by another stream"):
        keep_candlesticks(trades, f"{work}/candles", f"{work}/two", available_now=True).awaitTermination()


def test_no_trades_give_no_candles(spark):
    table = new_work_dir(spark, "candles")
    assert read_candlesticks(spark, table).count() == 0
    update_candlesticks(ops.decode_trade_messages(spark.createDataFrame([(b"ping",)], "value binary")), 0, table)
    assert read_candlesticks(spark, table).count() == 0
