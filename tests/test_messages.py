"""Message formats: exchange frames, trade messages and metric messages."""

import math

from pyspark.sql import functions as F

from tests.inputs import topic_table
from tradeflow import operators as ops
from tradeflow import schemas
from tradeflow.sources.tables import read_table


def records(spark, values, keys=None):
    return spark.createDataFrame(topic_table(values, keys).to_pandas(), schemas.TOPIC_RECORD)


GOOD = '{"symbol":"BTCUSDT","price":74000.12,"quantity":0.5,"trade_time":10,"event_time":12,"is_buyer_market_maker":true,"ingested_at":"x"}'

# Junk and half-broken values, made up for the test.
JUNK = ["", "ping", '{"symbol":"BTCUSDT","price":1', "<html><body>502</body></html>", '﻿{"symbol":"A"}', "[1,2]", "42", "null", '"text"']
# Whole objects with something after them.
JUNK += [GOOD + after for after in ("]", "] junk", " x", "," + GOOD, ',{"_end":1}]', ',{"_end":null}] ', "}", "//c")]


def test_decode_keeps_written_values_and_stamps_event_time(spark):
    row = ops.decode_trade_messages(records(spark, [GOOD])).first()
    assert row.price == 74000.12
    assert row.trade_time == 10 and row.event_time == 12
    assert row.event_ts.microsecond == 12000


def test_decode_gives_nulls_for_non_objects(spark):
    rows = ops.decode_trade_messages(records(spark, JUNK)).collect()
    assert len(rows) == len(JUNK)
    assert all(all(v is None for v in r) for r in rows)


def test_decode_nulls_a_mistyped_field_only(spark):
    quoted = '{"symbol":"ETHUSDT","price":"2300.5","quantity":2,"trade_time":1,"event_time":2,"is_buyer_market_maker":false,"ingested_at":"y"}'
    nan = '{"symbol":"ETHUSDT","price":NaN,"quantity":2,"trade_time":1,"event_time":2}'
    missing = '{"symbol":"ETHUSDT","quantity":2}'
    cased = '{"Symbol":"X","symbol":"ETHUSDT","PRICE":5}'
    a, b, c, d = ops.decode_trade_messages(records(spark, [quoted, nan, missing, cased])).collect()
    assert a.price is None and a.quantity == 2.0 and a.symbol == "ETHUSDT" and a.ingested_at == "y"
    assert math.isnan(b.price) and b.event_ts is not None
    assert c.price is None and c.event_ts is None and c.quantity == 2.0
    assert d.symbol == "ETHUSDT" and d.price is None


def test_undecodable_are_exactly_the_non_objects(spark):
    nan = '{"symbol":"X","price":NaN,"quantity":1}'
    values = [GOOD, "{}", '{"price":"1"}', nan] + JUNK
    out = ops.undecodable_records(records(spark, values, keys=["K"] + [None] * (len(values) - 1)))
    assert sorted(r.value for r in out.collect()) == sorted(JUNK)
    assert out.columns == ["partition", "offset", "key", "value", "timestamp"]


def test_dedupe_topic_keeps_lowest_offset(spark):
    df = records(spark, [GOOD, GOOD, "ping", "ping", GOOD], keys=["A", "A", None, None, "B"])
    out = ops.dedupe_topic_messages(df).orderBy("offset").collect()
    assert [(r.key, r.offset) for r in out] == [(b"A", 0), (None, 2), (b"B", 4)]


def frames(spark, texts):
    return spark.createDataFrame(
        [(None, t) for t in texts], "received_at timestamp, frame string"
    ).withColumn("received_at", F.current_timestamp())


def test_normalize_frames(spark):
    ok_text = '{"stream":"btcusdt@trade","data":{"e":"trade","E":20,"s":"BTCUSDT","p":"67250.12000000","q":"0.01530000","T":19,"m":true,"M":true}}'
    ok_number = '{"data":{"e":"trade","E":20,"s":"ETHUSDT","p":2300.5,"q":"1","T":19,"m":false}}'
    ok_nan = '{"data":{"E":20,"s":"X","p":"NaN","q":"1","T":19,"m":false}}'
    # Frames a normalizer must drop, made up for the test.
    bad = [
        '{"result":null,"id":7}',
        "not json",
        '{"data":{"e":"trade","s":"BTCUSDT","p":"1","q":"1","T":19,"m":true}}',
        '{"data":{"E":20,"s":"BTCUSDT","p":"","q":"1","T":19,"m":true}}',
        '{"data":{"E":20,"s":"BTCUSDT","p":"n/a","q":"1","T":19,"m":true}}',
        '{"data":{"E":20,"s":"BTCUSDT","p":"1,234.5","q":"1","T":19,"m":true}}',
    ]
    df = frames(spark, [ok_text, ok_number, ok_nan] + bad)
    kept = ops.normalize_exchange_trades(df).collect()
    assert [(r.symbol, r.price, r.quantity, r.trade_time, r.event_time) for r in kept[:2]] == [
        ("BTCUSDT", 67250.12, 0.0153, 19, 20),
        ("ETHUSDT", 2300.5, 1.0, 19, 20),
    ]
    assert math.isnan(kept[2].price)
    assert all("T" in r.ingested_at and "+" not in r.ingested_at for r in kept)
    assert sorted(r.frame for r in ops.rejected_frames(df).collect()) == sorted(bad)


def test_trade_messages_round_trip(spark, tables):
    raw = read_table(spark, tables, "trade_archive")
    encoded = ops.encode_trade_messages(raw)
    decoded = ops.decode_trade_messages(encoded.select(F.col("value").cast("binary").alias("value")))
    assert decoded.exceptAll(raw).count() == 0 and raw.exceptAll(decoded).count() == 0


def test_metric_messages_round_trip(spark, tables):
    raw = read_table(spark, tables, "window_archive")
    back = ops.decode_metric_messages(ops.encode_metric_messages(raw))
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_normalized_frames_plus_rejected_cover_the_feed(spark, tables):
    df = read_table(spark, tables, "exchange_frames")
    assert ops.normalize_exchange_trades(df).count() + ops.rejected_frames(df).count() == df.count()


def test_only_whole_objects_are_trades(spark, tmp_path):
    # Made-up messages, each with what it should decode to.
    good = '{"symbol":"A","price":1.5,"quantity":2,"event_time":0}'
    far = '{"symbol":"A","price":1.5,"event_time":-9223372036854775808}'
    cases = [
        (good, ("A", 1.5)),
        (f" {good} ", ("A", 1.5)),
        (good + " junk", (None, None)),
        (good + good, (None, None)),
        (f"{good},{good}", (None, None)),
        (f"[{good}]", (None, None)),
        ("null", (None, None)),
        ("", (None, None)),
        ("7", (None, None)),
        ('{"symbol":"A","price":"NaN"}', ("A", "nan")),
        ('{"symbol":"A","price":"-Infinity"}', ("A", float("-inf"))),
        ('{"symbol":"A","price":NaN}', ("A", "nan")),
        ('{"symbol":"A","price":{},"quantity":1}', ("A", None)),
        (far, ("A", 1.5)),
    ]
    rows = [(None, v.encode(), "t", 0, i, None, 0) for i, (v, _) in enumerate(cases)]
    records = spark.createDataFrame(rows, schemas.TOPIC_RECORD)
    found = ops.decode_trade_messages(records, keep=("offset",)).orderBy("offset").collect()
    assert [(r.symbol, "nan" if r.price != r.price else r.price) for r in found] == [want for _, want in cases]
    assert found[-1].event_ts is None
    table = str(tmp_path / "quarantine")
    for _ in range(2):
        stored = ops.quarantine_records(records, table)
        assert sorted(r.offset for r in stored.collect()) == [2, 3, 4, 5, 6, 7, 8]


def test_only_written_numbers_are_prices(spark):
    frame = '{"data":{"s":"A","p":%s,"q":"1","T":1,"E":2,"m":true}}'
    good = {'"1.5"': 1.5, "2": 2.0, '" 1e3 "': 1000.0, '"-.5"': -0.5, '"inf"': math.inf, '"7."': 7.0}
    bad = ['"1.5d"', '"1.5f"', '"0x1p3"', '""', '"1,234.5"', '"n/a"', '"."', "null"]
    frames = [(None, frame % p) for p in [*good, *bad]] + [(None, frame % '"1"' + "] junk")]
    frames = spark.createDataFrame(frames, schemas.EXCHANGE_FRAME)
    assert sorted(r.price for r in ops.normalize_exchange_trades(frames).collect()) == sorted(good.values())
    assert ops.rejected_frames(frames).count() == len(bad) + 1
