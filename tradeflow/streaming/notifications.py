"""One message when a price spike starts and one when it ends, from a stream of trades.

Each symbol's last windows and its open spike are kept in Spark's state store, so a
restarted stream goes on where it stopped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tradeflow.operators.cleaning import clean_metrics
from tradeflow.streaming.metrics import finalized_window_metrics
from tradeflow.streaming.sinks import TopicSink, publish_messages

NOTIFICATION = "symbol string, window_end timestamp, event string, direction string, change_pct double"
TIMES = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def change_percent(close: float, base: float) -> float | None:
    """Change from ``base`` to ``close`` in per cent at 4 decimals, half away from zero; None where it has no value."""
    change = (close - base) / base * 100 if base else math.nan
    if not math.isfinite(change):
        return change if math.isinf(change) else None
    return float(Decimal(repr(change)).quantize(Decimal("0.0001"), ROUND_HALF_UP))


class SpikeWatch(StatefulProcessor):
    """Judges each final window of a symbol against the open of the window ``lookback - 1`` places before."""

    def __init__(self, threshold: float, lookback: int):
        self.threshold, self.lookback = threshold, lookback

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.past = handle.getValueState("past", "opens array<double>, direction string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        opens, spike = self.past.get() if self.past.exists() else ([], None)
        opens, messages = list(opens), []
        for window in pd.concat(rows).sort_values("window_end").itertuples():
            if len(opens) == self.lookback - 1:
                change = change_percent(window.price_close, opens.pop(0))
                beyond = change is not None and abs(change) > self.threshold
                direction = ("UP" if change > 0 else "DOWN") if beyond else None
                if spike and spike != direction:
                    messages.append((key[0], window.window_end, "END", spike, change))
                if direction and spike != direction:
                    messages.append((key[0], window.window_end, "START", direction, change))
                spike = direction
            opens.append(float(window.price_open))
        self.past.update((opens, spike))
        yield pd.DataFrame(messages, columns=["symbol", "window_end", "event", "direction", "change_pct"])

    def close(self) -> None:
        pass


@contextmanager
def _keyed_state(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, which keyed processors need."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def spike_notifications(trades: DataFrame, threshold: float = 0.5, lookback: int = 5, watermark: str = "30 seconds") -> DataFrame:
    """Start and end of every price spike in a stream of decoded trades.

    A spike is a run of successive final windows of a symbol that alert in one
    direction. It ends with the first window that does not; one that turns into its
    opposite ends and starts another in the same window.
    """
    final = clean_metrics(finalized_window_metrics(trades, watermark)).where("symbol is not null")
    windows = final.select("symbol", "window_end", "price_open", "price_close")
    return windows.groupBy("symbol").transformWithStateInPandas(SpikeWatch(threshold, lookback), NOTIFICATION, "append", "none")


def encode_notifications(notifications: DataFrame) -> DataFrame:
    """One topic message per notification: key = symbol, value = JSON of every column."""
    value = F.to_json(F.struct("symbol", "window_end", "event", "direction", "change_pct"), TIMES)
    return notifications.select(F.col("symbol").alias("key"), value.alias("value"))


def decode_notifications(messages: DataFrame) -> DataFrame:
    """Messages of the alert topic as rows."""
    return messages.select(F.from_json(F.col("value").cast("string"), NOTIFICATION, TIMES).alias("_n")).select("_n.*")


def publish_spikes(
    trades: DataFrame,
    sink: TopicSink,
    checkpoint: str,
    threshold: float = 0.5,
    every: str = "30 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Publishes the start and end of every price spike to an alert topic, keyed by symbol."""
    messages = encode_notifications(spike_notifications(trades, threshold))
    with _keyed_state(trades.sparkSession):
        return publish_messages(messages, sink, checkpoint, every, "append", available_now, name="spike_notifications")
