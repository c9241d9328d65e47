"""Documents dealt to shards through a fixed number of virtual slots.

A document's slot never changes. A small versioned map says which shard holds
each slot; to rebalance, slots are moved in the map and all others stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.storage import path_exists, staged

#: Virtual slots. Their number is fixed for the life of a corpus.
SLOTS = 4096
#: Bytes that a document takes besides its text.
OVERHEAD = 16
#: How far over the mean a shard may grow before a rebalance moves slots away from it.
TOLERANCE = 0.02


def virtual_slot(slots: int = SLOTS) -> Column:
    """The slot of a row with ``doc_id`` and ``text``."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int")


def sized(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size`` in bytes, ``text_crc32`` and ``virtual_slot`` of every document.

    A null text has no bytes of its own, and the checksum of an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        virtual_slot(slots).alias("virtual_slot"),
    )


def slot_map(sizes: DataFrame, shards: int, before: DataFrame | None = None) -> DataFrame:
    """The next version of the map: ``version``, ``virtual_slot`` and ``shard``.

    ``sizes`` has the bytes of each slot as ``virtual_slot`` and ``size``. Slots
    are taken from the largest on, and each goes to the shard with the fewest
    bytes. With a map ``before``, a slot stays where it is unless its shard has
    gone or would be ``TOLERANCE`` over the mean. The map has as many rows as
    there are slots in use, whatever the number of documents.
    """
    version = 1
    slots = sizes.withColumn("was", F.lit(None).cast("int"))
    if before is not None:
        version = (before.agg(F.max("version")).first()[0] or 0) + 1
        last = before.where(F.col("version") == version - 1).select("virtual_slot", F.col("shard").alias("was"))
        slots = sizes.join(last, "virtual_slot", "left")
    slot = F.struct((-F.col("size")).alias("less"), "virtual_slot", "was", "size")
    every = slots.agg(F.sort_array(F.collect_list(slot)).alias("slots"), F.sum("size").alias("total"))
    most = (F.col("total") / shards * (1 + TOLERANCE)).cast("long")

    def place(state: Column, item: Column) -> Column:
        loads = state["loads"]
        stays = (item["was"] < shards) & (F.get(loads, item["was"]) + item["size"] <= F.col("most"))
        lightest = (F.array_position(loads, F.array_min(loads)) - 1).cast("int")
        shard = F.when(stays, item["was"]).otherwise(lightest)
        grown = F.transform(loads, lambda load, i: load + F.when(i == shard, item["size"]).otherwise(0))
        return F.struct(grown.alias("loads"), F.array_append(state["shards"], shard).alias("shards"))

    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.array().cast("array<int>").alias("shards"))
    placed = every.withColumn("most", most).select("slots", F.aggregate("slots", start, place)["shards"].alias("shards"))
    return placed.select(F.posexplode("slots").alias("at", "slot"), "shards").select(
        F.lit(version).alias("version"), "slot.virtual_slot", F.get("shards", F.col("at")).alias("shard")
    )


def placed_documents(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """``rows`` of ``sized`` with their ``shard`` and their place in it, ``slot``.

    ``slots`` is one version of the map. Places run from 0 without gaps. They
    are counted within each virtual slot, after the documents of the shard's
    earlier slots, so that no task has to sort a whole shard.
    """
    counts = rows.groupBy("virtual_slot").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.join(slots, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin")
    )
    own = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    numbered = rows.withColumn("nth", F.row_number().over(own) - 1)
    return numbered.join(F.broadcast(begins), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("begin") + F.col("nth")).alias("slot")
    )


def reshard(docs: DataFrame, shards: int, maps: str, slots: int = SLOTS) -> DataFrame:
    """Deals ``docs`` to ``shards`` by the newest map of the table ``maps``, and stores the next version there.

    The first call makes the map. Later ones, for more documents or another number of
    shards, move only the slots that they must. A version is stored before it
    is used, so every reader of the table finds the documents where this result says.

    Shards get nearly equal sizes. Documents with null ids or texts are placed
    like any other, and repeated rows each have a place of their own.
    """
    spark = docs.sparkSession
    before = spark.read.parquet(maps) if path_exists(spark, maps) else None
    rows = staged(sized(docs, slots), "sized-documents")
    sizes = rows.groupBy("virtual_slot").agg(F.sum("size").alias("size"))
    new_map = staged(slot_map(sizes, shards, before), "slot-map")
    append_map(new_map, maps)
    return placed_documents(rows, new_map)


def append_map(new_map: DataFrame, location: str) -> None:
    """Adds a version of the map to the table of all versions."""
    new_map.write.mode("append").partitionBy("version").parquet(location)


def with_shard(docs: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """``docs`` with the column ``shard``; a column of that name is replaced."""
    sizes = sized(docs, slots).groupBy("virtual_slot").agg(F.sum("size").alias("size"))
    found = staged(slot_map(sizes, shards), "slot-map").select(F.col("virtual_slot").alias("slot"), "shard")
    rows = docs.drop("shard").select(F.struct("*").alias("row"), virtual_slot(slots).alias("own"))
    return rows.join(F.broadcast(found), F.col("own") == F.col("slot")).select("row.*", "shard")
