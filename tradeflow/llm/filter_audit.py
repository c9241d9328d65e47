"""What each of five document filters removes, in every order they could be applied in.

The filters fail a document that has

    A  fewer than 50 words
    B  fewer than 65 distinct words in 100
    C  more than 5 capitals A-Z in 100 characters
    D  one of the characters #$%&*|
    E  the text of another document with a smaller id

Only E needs other documents. A counting Bloom filter over text hashes is built in
every task and merged; a text that hit a counter alone is certainly unique. Only
the other texts are shuffled and compared in full. Documents are then
counted by the set of filters they fail, and these counts answer for all 120 orders.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.storage import staged

FILTERS = "ABCDE"
LEAST_WORDS = 50
DISTINCT_PERCENT = 65
CAPITALS_PERCENT = 5
WORD_GAPS = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#$%&*|]"

#: Counters for each text; with eight, about 95% of unique texts are recognized.
COUNTERS_PER_TEXT = 8
#: Counters of one sketch: 64 MB where it is merged. More texts are dealt to several sketches by their hash.
MOST_COUNTERS = 1 << 28
#: Sketches are merged in blocks of this many counters.
BLOCK_COUNTERS = 1 << 20


def failures(text: Column) -> Column:
    """The letters of the filters A to D that a whole text fails, in their order."""
    words = F.array_remove(F.split(text, WORD_GAPS), "")
    n_words, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed = {
        "A": n_words < LEAST_WORDS,
        "B": distinct * 100 < n_words * DISTINCT_PERCENT,
        "C": capitals.cast("long") * 100 > F.length(text).cast("long") * CAPITALS_PERCENT,
        "D": text.rlike(SYMBOLS),
    }
    return F.concat(*(F.when(f, letter).otherwise("") for letter, f in failed.items()))


class CountingSketch:
    """Counters that stop at two, kept as two bits: hit at all, and hit again. Each text hits two counters."""

    def __init__(self, counters: int):
        self.counters = counters
        self.hit = np.zeros(counters // 8, np.uint8)
        self.again = np.zeros(counters // 8, np.uint8)

    @staticmethod
    def places(hashes: np.ndarray, counters: int) -> tuple[np.ndarray, np.ndarray]:
        bits = hashes.astype(np.int64).view(np.uint64)
        return (bits % np.uint64(counters)).astype(np.int64), ((bits >> np.uint64(32)) % np.uint64(counters)).astype(np.int64)

    def add(self, hashes: np.ndarray) -> None:
        places, times = np.unique(np.concatenate(self.places(hashes, self.counters)), return_counts=True)
        byte, bit = places >> 3, np.uint8(1) << (places & 7).astype(np.uint8)
        repeated = (times > 1) | (self.hit[byte] & bit > 0)
        np.bitwise_or.at(self.again, byte[repeated], bit[repeated])
        np.bitwise_or.at(self.hit, byte, bit)

    def blocks(self) -> Iterator[tuple[int, bytes, bytes]]:
        """The parts of the sketch that hold something, compressed."""
        size = BLOCK_COUNTERS // 8
        for i in range(0, len(self.hit), size):
            if self.hit[i : i + size].any():
                yield i // size, zlib.compress(self.hit[i : i + size], 1), zlib.compress(self.again[i : i + size], 1)


def repeated_places(hashes: DataFrame, counters: int) -> np.ndarray:
    """The counters that more than one row of ``hash`` hit, as bits.

    Tasks send sketches of their own rows, which are merged block by block.
    """

    def sketch(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = CountingSketch(counters)
        for part in parts:
            own.add(part["hash"].to_numpy())
        yield pd.DataFrame(own.blocks(), columns=["block", "hit", "again"])

    def merge(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hit: dict[int, np.ndarray] = {}
        again: dict[int, np.ndarray] = {}
        for part in parts:
            for block, *both in part.itertuples(index=False):
                one, more = (np.frombuffer(zlib.decompress(b), np.uint8) for b in both)
                before = hit.get(block, np.zeros_like(one))
                again[block] = again.get(block, np.zeros_like(one)) | more | (before & one)
                hit[block] = before | one
        yield pd.DataFrame({"block": list(again), "again": [zlib.compress(a, 1) for a in again.values()]})

    sketches = hashes.select("hash").mapInPandas(sketch, "block int, hit binary, again binary")
    merged = np.zeros(counters // 8, np.uint8)
    for row in sketches.repartition("block").mapInPandas(merge, "block int, again binary").toLocalIterator():
        block = np.frombuffer(zlib.decompress(row.again), np.uint8)
        merged[row.block * (BLOCK_COUNTERS // 8) :][: len(block)] = block
    return merged


def _may_repeat(texts: DataFrame, counters: int) -> Column:
    """Whether a row's ``hash`` may occur again in ``texts``; never false where it does."""
    shared = texts.sparkSession.sparkContext.broadcast(repeated_places(texts, counters))

    @F.pandas_udf("boolean")
    def seen_again(hashes: pd.Series) -> pd.Series:
        again, found = shared.value, True
        for places in CountingSketch.places(hashes.to_numpy(), counters):
            found = found & (again[places >> 3] >> (places & 7).astype(np.uint8) & 1 > 0)
        return pd.Series(found)

    return seen_again("hash")


def failed_filters(docs: DataFrame, most_counters: int = MOST_COUNTERS) -> DataFrame:
    """``doc_id``, ``part`` (the source) and ``failed``, the letters of all filters that the document fails.

    Texts are written once, in a folder for each sketch. Possible repeats are
    grouped in full, and each task first reduces its own copies of a text to one
    row. A document is then told from the first of its text by id, so that
    copies of one text never meet in one task.
    """
    text = F.coalesce("text", F.lit(""))
    wanted = max(docs.count() * COUNTERS_PER_TEXT, 8)
    counters = min(most_counters, 1 << (wanted - 1).bit_length())
    sketches = -(-wanted // counters)
    described = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
    described = described.select("*", failures(F.col("text")).alias("failed"), F.xxhash64("text").alias("hash"))
    texts = staged(described.withColumn("sketch", F.pmod(F.hash("hash"), F.lit(sketches))), "audited-texts", "sketch")

    rows, firsts = [], []
    for number in range(sketches):
        own = texts.where(F.col("sketch") == number)
        repeats = _may_repeat(own, counters)
        rows.append(own.select("doc_id", "part", "failed", "hash", repeats.alias("repeats")))
        firsts.append(own.where(repeats).groupBy("text").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.xxhash64("text").alias("hash")))
    every = staged(reduce(DataFrame.unionByName, rows), "failed-filters")
    first = reduce(DataFrame.unionByName, firsts).withColumn("first", F.lit(True))
    compared = every.where("repeats and doc_id is not null").join(first, ["doc_id", "hash"], "left")
    later = F.when(F.col("first").isNull(), "E").otherwise("")
    return every.where("not repeats or doc_id is null").select("doc_id", "part", "failed").unionByName(
        compared.select("doc_id", "part", F.concat("failed", later).alias("failed"))
    )


def every_order(counts: DataFrame) -> DataFrame:
    """The report from document counts by ``part`` and ``failed``: one row per part, order of filters and step."""
    orders = F.split(F.lit(",".join(map("".join, permutations(FILTERS)))), ",")
    steps = counts.select("*", F.explode(orders).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(5))).alias("step"))
    letter = F.col("filter_order").substr(F.col("step"), F.lit(1))
    before = F.col("filter_order").substr(F.lit(1), F.col("step") - 1)
    reached = F.call_function("translate", F.col("failed"), before, F.lit("")) == F.col("failed")
    fails = F.contains("failed", letter)

    def total(name: str, condition: Column, of: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0)).alias(name)

    report = steps.groupBy("part", "filter_order", "step").agg(
        total("kept", reached & ~fails),
        total("removed", reached & fails),
        total("redundant", ~reached & fails),
        total("unique_fails", F.col("failed") == letter),
        total("good_lost", reached & fails, "good"),
        total("toxic_lost", reached & fails, "toxic"),
    )
    same_filter = Window.partitionBy("part", letter)
    return report.select("*", F.sum("removed").over(same_filter).alias("shapley"))


def filter_audit(docs: DataFrame, labels: DataFrame, most_counters: int = MOST_COUNTERS) -> DataFrame:
    """For each source, order of the five filters and step: what the step's filter removes and what it need not have.

    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing it, but removed
    earlier), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` (removed here, by their ``labels``), and ``shapley``: what the filter
    removes, added up over all orders. Divided by 120 that is its Shapley value.

    Null texts count as empty, null sources as the source "". Repeated rows all
    count; a document without an id is never a later copy, nor makes others one.
    A document with several labels is good or toxic if one says so. No documents
    give no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    labelled = failed_filters(docs, most_counters).join(marks, "doc_id", "left")
    counts = labelled.groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )
    return every_order(counts)
