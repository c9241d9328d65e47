"""Schemas of the records, tables and marts the engine reads and writes.

Every field is nullable: the feed and the topic carry dirty data, and the
stored tables keep what arrived.
"""

from pyspark.sql import types as T

# One record of the trade topic, as a Kafka source returns it.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The JSON trade message a producer publishes; fields are matched by exact name.
TRADE_MESSAGE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("trade_time", T.LongType()),
        T.StructField("event_time", T.LongType()),
        T.StructField("is_buyer_market_maker", T.BooleanType()),
        T.StructField("ingested_at", T.StringType()),
    ]
)

# Raw trades table: the message fields plus the event time as a timestamp.
RAW_TRADES = T.StructType(TRADE_MESSAGE.fields + [T.StructField("event_ts", T.TimestampType())])

# Raw window metrics table: one row per symbol and sliding window.
RAW_METRICS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("vwap", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("trade_count", T.LongType()),
        T.StructField("price_min", T.DoubleType()),
        T.StructField("price_max", T.DoubleType()),
        T.StructField("price_open", T.DoubleType()),
        T.StructField("price_close", T.DoubleType()),
        T.StructField("price_change_pct", T.DoubleType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
    ]
)

# Raw exchange frames as received from the exchange feed.
EXCHANGE_FRAME = T.StructType(
    [
        T.StructField("received_at", T.TimestampType()),
        T.StructField("frame", T.StringType()),
    ]
)

# Topic records with the delivery in which a stream got them.
DELIVERED_RECORD = T.StructType([*TOPIC_RECORD.fields, T.StructField("delivery", T.LongType())])

# Payload of an exchange trade frame. Only the keys that are read are declared:
# the feed also sends "e" (event type), which differs from "E" only by case.
# Price and quantity are read as text so that quoted and bare numbers both parse.
EXCHANGE_TRADE_DATA = T.StructType(
    [
        T.StructField("s", T.StringType()),
        T.StructField("p", T.StringType()),
        T.StructField("q", T.StringType()),
        T.StructField("T", T.LongType()),
        T.StructField("E", T.LongType()),
        T.StructField("m", T.BooleanType()),
    ]
)
EXCHANGE_ENVELOPE = T.StructType([T.StructField("data", EXCHANGE_TRADE_DATA)])

# Subscription list of tracked pairs.
TRACKED_PAIRS = T.StructType(
    [
        T.StructField("pair", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

# The marts, as the refresh writes them.
MARTS = {
    "hourly_candles": (
        "symbol string, hour timestamp, trade_count bigint, volume double, turnover double, low double, high double, vwap double"
    ),
    "volume_heatmap": (
        "symbol string, hour_of_day int, day_of_week int, trade_count bigint, volume double, avg_price double"
    ),
    "top_movers": (
        "symbol string, vwap double, volume double, trade_count bigint, price_min double, price_max double, "
        "price_range double, window_start timestamp, window_end timestamp, price_change_pct double, "
        "abs_change_pct double, direction string"
    ),
}

TRADE_MESSAGE_COLUMNS = TRADE_MESSAGE.fieldNames()
RAW_TRADES_COLUMNS = RAW_TRADES.fieldNames()
RAW_METRICS_COLUMNS = RAW_METRICS.fieldNames()
TOPIC_RECORD_COLUMNS = TOPIC_RECORD.fieldNames()
