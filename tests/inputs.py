"""Small inputs built by the tests: topic records and trades written as parquet files."""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

TOPIC_SCHEMA = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("timestampType", pa.int32()),
    ]
)

# Wednesday 2026-03-18 17:34:00 UTC, aligned to 30 s.
BASE_MS = 1773855240000


def trade_message(symbol, price, quantity, trade_time, event_time, maker=False, ingested="2026-03-18T17:34:00.000001"):
    return json.dumps(
        {
            "symbol": symbol,
            "price": price,
            "quantity": quantity,
            "trade_time": trade_time,
            "event_time": event_time,
            "is_buyer_market_maker": maker,
            "ingested_at": ingested,
        }
    )


def topic_table(values, keys=None, start_offset=0, partition=0, ts_ms=None):
    n = len(values)
    keys = keys if keys is not None else [None] * n
    ts_ms = ts_ms if ts_ms is not None else [BASE_MS] * n
    return pa.table(
        {
            "key": [k.encode() if isinstance(k, str) else k for k in keys],
            "value": [v.encode() if isinstance(v, str) else v for v in values],
            "topic": ["market.trades.v1"] * n,
            "partition": [partition] * n,
            "offset": list(range(start_offset, start_offset + n)),
            "timestamp": [t * 1000 for t in ts_ms],
            "timestampType": [0] * n,
        },
        schema=TOPIC_SCHEMA,
    )


def write_batches(folder: str, tables, prefix: str = "batch") -> None:
    """One parquet file per batch, with rising modification times, for a file stream."""
    os.makedirs(folder, exist_ok=True)
    for i, table in enumerate(tables):
        path = os.path.join(folder, f"{prefix}-{i:03d}.parquet")
        pq.write_table(table, path)
        stamp = 1_700_000_000 + i * 10
        os.utime(path, (stamp, stamp))


def late_trade_batches(symbol="BTCUSDT"):
    """Five batches of one symbol; offsets in seconds after BASE_MS for both clocks.

    Batch 4 brings a trade at 5 s after the watermark reached 230 s, and one
    at 250 s that is out of order but still accepted.
    """
    batches = [
        [(0, 100, 1), (10, 102, 3), (40, 101, 2)],
        [(70, 104, 1), (100, 103, 1)],
        [(130, 106, 2), (200, 105, 1)],
        [(260, 107, 1)],
        [(5, 999, 1), (250, 108, 1)],
    ]
    tables = []
    offset = 0
    for batch in batches:
        values = []
        for sec, price, qty in batch:
            ms = BASE_MS + sec * 1000
            values.append(trade_message(symbol, float(price), float(qty), ms, ms))
        tables.append(topic_table(values, keys=[symbol] * len(values), start_offset=offset))
        offset += len(values)
    return tables
