"""Benchmark passages in training documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.passages import PassageIndex

#: Benchmark characters that one pass over the documents looks for at most.
CHARACTERS_A_PASS = 20_000_000
EDIT_SHARE = 0.1


def passage_indexes(benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> Iterator[PassageIndex]:
    """Indexes of the benchmark's distinct texts, each of a bounded size.

    Reads ``item_id`` and ``text``. Null texts, and those under 8 characters,
    are left out. Items with the same text share one entry, under the smallest id.
    """
    items = benchmark.where("text is not null and item_id is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 2 * size // CHARACTERS_A_PASS + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).orderBy("item_id").collect()
        yield PassageIndex([(r.item_id, r.text) for r in rows], edit_share)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """One row for each benchmark text that a document holds, up to a share of edits.

    Reads ``doc_id`` and ``text``. Returns ``doc_id``, ``item_id``, the first and
    last character as ``start`` and ``end`` (from 0, end excluded) and ``edits``.
    Case and the length of white space don't count. A benchmark text that occurs
    several times gives a row for each place. Null and empty texts give none; an
    empty benchmark gives no rows. Repeated documents give repeated rows.
    """
    found = None
    for index in passage_indexes(benchmark, edit_share):

        def search(parts: Iterator[pd.DataFrame], index: PassageIndex = index) -> Iterator[pd.DataFrame]:
            for part in parts:
                rows = [
                    (doc_id, m.passage, m.start, m.end, m.edits)
                    for doc_id, matches in zip(part["doc_id"], index.find(part["text"]))
                    for m in matches
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "end", "edits"])

        kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}"
        rows = docs.select("doc_id", "text").mapInPandas(search, f"{kinds}, start int, end int, edits int")
        found = rows if found is None else found.union(rows)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark text, all columns kept."""
    for index in passage_indexes(benchmark, edit_share):
        docs = docs.where(_is_clean(index)("text"))
    return docs


def _is_clean(index: PassageIndex) -> Callable:
    return F.pandas_udf(lambda texts: pd.Series([not m for m in index.find(texts)], dtype=bool), "boolean")
