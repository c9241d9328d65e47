"""Token counts of documents under a byte-level BPE tokenizer."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level BPE cuts a text into pieces before it encodes each on its own.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Outside these ranges are characters that Unicode versions class differently.
UNSETTLED = "[^\\u0000-\\u0557\\u0590-\\u088e\\u0890-\\u0c5b\\u0cdd-\\u208e\\u20a0-\\ua7cd\\uac00-\\uffff\\U0001e700-\\U0002b739]"
#: Documents whose pieces fill the table of frequent ones, at most. The table only saves time.
SAMPLE_ROWS = 20_000
TABLE_SIZE = 50_000
#: Rarer pieces in the sample are left to the workers' caches.
LEAST_SEEN = 5
CACHE_SIZE = 300_000


class TokenCounter:
    """Counts tokens as the tokenizer's own library does.

    The lengths of frequent pieces come from a table that is shipped along; the
    others are encoded once and kept in a cache of bounded size, which lasts as
    long as the Python worker that holds it.
    """

    def __init__(self, definition: str, table: dict[str, int]):
        self.table = table
        self.tokenizer = Tokenizer.from_str(definition)
        self.pieces = regex.compile(PIECES)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.as_a_whole = re.compile("|".join([UNSETTLED, *special]))
        self.cache: dict[str, int] = {}

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(self.tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; a null text has none."""
        if not text:
            return 0
        if self.as_a_whole.search(text):
            return self.lengths([text])[0]
        pieces = self.pieces.findall(text)
        known = list(map(self.table.get, pieces))
        if None not in known:
            return sum(known)
        rare = [p for p, n in zip(pieces, known) if n is None]
        new = list({p for p in rare if p not in self.cache})
        if len(self.cache) + len(new) > CACHE_SIZE:
            self.cache, new = {}, list(set(rare))
        self.cache.update(zip(new, self.lengths(new)))
        return sum(n for n in known if n is not None) + sum(map(self.cache.__getitem__, rare))


def frequent_pieces(docs: DataFrame, definition: str) -> dict[str, int]:
    """Token counts of the pieces that are frequent in a random sample of ``docs``.

    Every partition sends the most frequent pieces of its share.
    """
    share = min(1.0, SAMPLE_ROWS / max(docs.count(), 1))

    def frequent(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for part in parts:
            for text in part["text"]:
                counts.update(regex.findall(PIECES, text))
        yield pd.DataFrame(counts.most_common(TABLE_SIZE), columns=["piece", "n"])

    sampled = docs.where(F.length("text") > 0).select("text").sample(share, 11)
    rows = sampled.mapInPandas(frequent, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    rows = rows.where(F.col("n") >= LEAST_SEEN)
    pieces = [r.piece for r in rows.orderBy(F.desc("n"), "piece").limit(TABLE_SIZE).collect()]
    return dict(zip(pieces, TokenCounter(definition, {}).lengths(pieces)))


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every document.

    Nothing is cut off, and no begin or end tokens count. The tokenizer's special
    strings inside a text count as its library takes them. Null and empty texts
    have no bytes and no tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    parts = {"definition": definition, "table": frequent_pieces(docs, definition)}
    shared = docs.sparkSession.sparkContext.broadcast(parts)

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        # A broadcast value outlives the task, and so does the counter with its cache.
        held = shared.value
        if "counter" not in held:
            held["counter"] = TokenCounter(held["definition"], held["table"])
        return pd.Series([held["counter"].count(t) for t in texts], dtype="int64")

    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), counted("text").alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def default_tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
