"""Message formats: exchange frames, trade messages and metric messages.

All parsing happens in Spark's JSON expressions, so bad input never stops a
job: a frame that cannot be normalized is dropped, a topic value that is not
a JSON object decodes to a row of nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow import schemas
from tradeflow.functions import epoch_millis_to_timestamp, utc_iso_text
from tradeflow.storage import path_exists


#: Text that reads as a number. Casts alone would take ``1.5d`` too.
NUMBER = r"(?i)^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|nan|inf|infinity)\s*$"


def _with_end(text: Column) -> tuple[Column, Column]:
    """``text`` as the first of two elements of a JSON array, and what the second holds.

    The parser ignores whatever follows a complete value. With the second element
    in its place, nothing stood between the text and the end. The element holds a
    hash of the text, which no text can contain.
    """
    mark = F.xxhash64(text)
    return F.concat(F.lit("["), text, F.lit(',{"_end":'), mark.cast("string"), F.lit("}]")), mark


def parse_once(df: DataFrame, text: Column, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """The JSON object in ``text`` as a struct ``_message``, parsed exactly once.

    Null unless the whole text is one JSON object. The result comes out of a
    generator: Catalyst cannot push later filters on its fields beneath that and
    parse again for them.
    """
    json, mark = _with_end(text)
    elements = F.from_json(json, T.ArrayType(T.StructType([*schema.fields, T.StructField("_end", T.LongType())])))
    rows = df.select(F.inline(F.array(F.struct(elements.alias("_parsed"), mark.alias("_mark")))), *keep)
    whole = (F.size("_parsed") == 2) & (F.get("_parsed", F.lit(1))["_end"] == F.col("_mark"))
    return rows.select(F.when(whole, F.get("_parsed", F.lit(0))).alias("_message"), *keep)


def _number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def _normalized_frame(frames: DataFrame) -> DataFrame:
    """Frames with their parsed trade fields and a keep flag."""
    return (
        parse_once(frames, F.col("frame"), schemas.EXCHANGE_ENVELOPE, keep=("received_at", "frame"))
        .withColumn("_d", F.col("_message.data"))
        .withColumn("_price", _number(F.col("_d.p")))
        .withColumn("_quantity", _number(F.col("_d.q")))
        .withColumn(
            "_keep",
            F.coalesce(
                F.col("_d").isNotNull()
                & F.col("_price").isNotNull()
                & F.col("_quantity").isNotNull()
                & F.col("_d.s").isNotNull()
                & F.col("_d.T").isNotNull()
                & F.col("_d.E").isNotNull()
                & F.col("_d.m").isNotNull(),
                F.lit(False),
            ),
        )
    )


def normalize_exchange_trades(frames: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Exchange trade frames to trade records.

    A frame is kept when it is a JSON object whose ``data`` object carries all
    of ``s, p, q, T, E, m`` (exact case) and whose price and quantity read as
    numbers, whether sent as text or as JSON numbers. ``ingested_at`` is the
    processing time in UTC as ISO text unless another clock is given.
    """
    stamp = ingested_at if ingested_at is not None else utc_iso_text(F.current_timestamp())
    parsed = _normalized_frame(frames).where(F.col("_keep"))
    return parsed.select(
        F.col("_d.s").alias("symbol"),
        F.col("_price").alias("price"),
        F.col("_quantity").alias("quantity"),
        F.col("_d.T").alias("trade_time"),
        F.col("_d.E").alias("event_time"),
        F.col("_d.m").alias("is_buyer_market_maker"),
        stamp.alias("ingested_at"),
    )


def rejected_frames(frames: DataFrame) -> DataFrame:
    """The frames that ``normalize_exchange_trades`` drops, unchanged."""
    return _normalized_frame(frames).where(~F.col("_keep")).select("received_at", "frame")


def decode_trade_messages(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Topic records to typed trade columns plus ``event_ts``.

    Fields are taken by exact name; an absent, null or mistyped field is null
    while the others are kept. A value that is not a JSON object gives a row
    of nulls. Numbers keep their written value (doubles, not floats); NaN and
    infinity are read with quotes too, as the encoder writes them.
    ``keep`` names record columns to carry along after the trade columns.
    """
    parsed = parse_once(records, F.col("value").cast("string"), schemas.TRADE_MESSAGE, keep)
    return parsed.select(*(F.col(f"_message.{c}") for c in schemas.TRADE_MESSAGE_COLUMNS), *keep).select(
        *schemas.TRADE_MESSAGE_COLUMNS,
        epoch_millis_to_timestamp(F.col("event_time")).alias("event_ts"),
        *keep,
    )


def is_json_object(text: Column) -> Column:
    """True when the text is one whole JSON object.

    Parsed with the same JSON reader options as the trade decoder, so that a
    message it reads (one carrying a bare ``NaN``, for instance) counts as an
    object; ``json_object_keys`` is stricter and would reject it.
    """
    json, mark = _with_end(text)
    parsed = F.array(F.from_json(json, "array<map<string,string>>"))

    def whole(elements: Column) -> Column:
        return (F.size(elements) == 2) & F.get(elements, F.lit(0)).isNotNull() & (F.get(elements, F.lit(1))["_end"] == mark.cast("string"))

    return F.exists(parsed, whole)


def undecodable_records(records: DataFrame) -> DataFrame:
    """Topic records whose value is not a JSON object, for quarantine."""
    value = F.col("value").cast("string")
    return records.where(~F.coalesce(is_json_object(value), F.lit(False))).select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        value.alias("value"),
        "timestamp",
    )


def quarantine_records(records: DataFrame, table: str, fmt: str = "parquet") -> DataFrame:
    """Append the records whose value is not a JSON object to their own table.

    A record that the table already holds is not stored again, so a rerun changes
    nothing. The trade archive is not touched; returns the table as stored.
    """
    found = undecodable_records(records)
    if path_exists(records.sparkSession, table):
        stored = records.sparkSession.read.format(fmt).load(table).select("partition", "offset")
        found = found.join(stored, ["partition", "offset"], "left_anti").select(found.columns)
    found.write.mode("append").format(fmt).save(table)
    return records.sparkSession.read.format(fmt).load(table)


def encode_trade_messages(trades: DataFrame) -> DataFrame:
    """One topic message per trade: key = symbol, value = JSON of the seven fields."""
    return trades.select(
        F.col("symbol").alias("key"),
        F.to_json(F.struct(*schemas.TRADE_MESSAGE_COLUMNS)).alias("value"),
    )


def encode_metric_messages(metrics: DataFrame) -> DataFrame:
    """One topic message per metrics row: key = symbol, value = JSON of every column.

    Timestamps are written as ISO-8601 text in UTC.
    """
    return metrics.select(
        F.col("symbol").alias("key"),
        F.to_json(
            F.struct(*schemas.RAW_METRICS_COLUMNS),
            {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
        ).alias("value"),
    )


def decode_metric_messages(messages: DataFrame) -> DataFrame:
    """Parse metric message values back into metric rows."""
    parsed = F.from_json(
        F.col("value").cast("string"),
        schemas.RAW_METRICS,
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )
    return messages.select(parsed.alias("_m")).select("_m.*")


def dedupe_topic_messages(records: DataFrame) -> DataFrame:
    """Drop messages sent twice: per distinct (key, value), keep the lowest (partition, offset).

    This is an aggregation, so map-side partial aggregation collapses a hot
    repeated message before the shuffle.
    """
    first = F.min(F.struct("partition", "offset", "topic", "timestamp", "timestampType"))
    return (
        records.groupBy("key", "value")
        .agg(first.alias("_r"))
        .select(
            "key",
            "value",
            "_r.topic",
            "_r.partition",
            "_r.offset",
            "_r.timestamp",
            "_r.timestampType",
        )
    )
