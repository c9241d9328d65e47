"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.components import connected_components
from tradeflow.storage import staged

HASH_SEED = 42
#: Shingles hashed at a time, which bounds the memory that one long text takes.
SHINGLES_AT_ONCE = 1 << 16
#: Fingerprints of one key that a task compares with one another at most.
BLOCK = 20_000
#: Reference fingerprints: the multiples of an odd constant are spread over all 64 bits.
PIVOTS = (np.arange(1, 17, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of a UTF-8 text, as a signed integer.

    A-Z count as a-z and words end at ASCII white space. A bit is 1 if it is
    set in over half of the shingles' hashes. A shorter text is one shingle;
    a text without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    ends = ends[min(shingle_words, len(words)) - 1 :]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(ends), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = [digest(joined[s:e], HASH_SEED) for s, e in zip(starts[part].tolist(), ends[part].tolist())]
        octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(ends), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Column of fingerprints (long) of a text column."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def near_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``max_bits`` of each other.

    ``fingerprints`` has distinct longs in ``fingerprint``. Each group of near
    fingerprints gets links enough to connect it, not one for every pair.

    The bits are cut into ``max_bits + 2`` blocks. Near fingerprints agree in
    two blocks at least, so they meet under one of the keys made of two. Under
    a key, distances to the pivots discard pairs, and the rest are verified.
    A key with more than ``BLOCK`` fingerprints is cut into blocks, and every
    pair of blocks is compared by a task of its own.
    """
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    masks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(masks, 2)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    dealt = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("band", "bits")
    )
    sizes = dealt.groupBy("band", "bits").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    tasks = (
        dealt.join(sizes, ["band", "bits"])
        .select("band", "bits", "fingerprint", block.alias("block"), other.alias("other"))
        .select(
            F.xxhash64("band", "bits", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
            "fingerprint",
        )
    )
    return (
        tasks.repartition("task")
        .sortWithinPartitions("task")
        .mapInPandas(lambda parts: _linked(parts, max_bits), "a long, b long")
        .distinct()
    )


def _linked(parts: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Compares within each task's rows, which follow one another but may span parts."""
    kept = None
    for part in parts:
        rows = part if kept is None else pd.concat([kept, part], ignore_index=True)
        last = int(np.searchsorted(rows["task"].to_numpy(), rows["task"].iloc[-1])) if len(rows) else 0
        kept = rows.iloc[last:]
        if last:
            yield _forest(rows.iloc[:last], max_bits)
    if kept is not None and len(kept):
        yield _forest(kept, max_bits)


def _forest(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links that connect the near fingerprints of each task, without cycles."""
    prints = rows["fingerprint"].to_numpy().view(np.uint64)
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    order = np.lexsort((table[:, 0], rows["task"].to_numpy()))
    task, prints, table = rows["task"].to_numpy()[order], prints[order], table[order]
    root, links = np.arange(len(prints)), []
    left, step = np.arange(len(prints)), 0
    while len(left):
        step += 1
        left = left[left + step < len(prints)]
        # Rows are in order of the first pivot's distance: once it is too large, it stays so.
        left = left[(task[left] == task[left + step]) & (table[left + step, 0] - table[left, 0] <= max_bits)]
        apart = left[root[left] != root[left + step]]
        apart = apart[np.abs(table[apart] - table[apart + step]).max(axis=1, initial=0) <= max_bits]
        apart = apart[np.bitwise_count(prints[apart] ^ prints[apart + step]) <= max_bits]
        for i in apart.tolist():
            a, b = _top(root, i), _top(root, i + step)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((i, i + step))
        if len(apart):
            while (root != root[root]).any():
                root = root[root]
    found = np.array(links, dtype=np.int64).reshape(-1, 2)
    signed = prints.view(np.int64)
    return pd.DataFrame({"a": signed[found[:, 0]], "b": signed[found[:, 1]]})


def _top(root: np.ndarray, i: int) -> int:
    while root[i] != i:
        i = root[i]
    return int(i)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document with its fingerprint and its group of near duplicates.

    Reads ``doc_id`` and ``text``. Returns ``doc_id``, ``fingerprint`` (long),
    ``component_id``, the smallest ``doc_id`` of the documents that a chain of
    links reaches (the document's own included), ``group_key``, which tells apart
    groups that no id names, and ``text_key``, a hash of the text. Fingerprints link at ``max_bits`` or fewer differing bits.

    Null and empty texts have fingerprint zero, as texts of white space do, and
    link like any other. Repeated rows stay repeated. A null ``doc_id`` names no
    group: ``component_id`` is null only where no row of the group has an id.
    """
    own = staged(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"), F.xxhash64("text").alias("text_key")),
        "fingerprints",
    )
    prints = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(prints.select("fingerprint"), max_bits)).toDF("fingerprint", "root")
    linked = prints.join(roots, "fingerprint")
    firsts = linked.groupBy("root").agg(F.min("first_id").alias("root_id"))
    linked = linked.join(firsts, "root").select("fingerprint", "root", "root_id")
    groups = prints.join(linked, "fingerprint", "left").select(
        "fingerprint",
        F.when(F.col("root").isNull(), F.col("first_id")).otherwise(F.col("root_id")).alias("component_id"),
        F.coalesce("root", "fingerprint").alias("group_key"),
    )
    # Written first, so that this join deals out both sides itself and can split a fingerprint that many copies share.
    return own.join(staged(groups, "fingerprint-groups"), "fingerprint").select("doc_id", "fingerprint", "component_id", "group_key", "text_key")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` without the near duplicates of another document, all columns kept.

    The document with the smallest ``doc_id`` of each group stays. Of repeated
    rows, and of rows without an id where a group has no other, one stays.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    keys = found.groupBy("group_key").agg(first).select("first.doc_id", "first.text_key").distinct().toDF("first_id", "first_key")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    kept = rows.join(keys, F.col("id").eqNullSafe(F.col("first_id")) & (F.col("key") == F.col("first_key")), "left_semi")
    return kept.dropDuplicates(["id", "key"]).select("row.*")
