"""Quality rules for documents, with repeated passages found by a suffix array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
#: Words in one suffix array before it is cut at the end of a text.
WORDS_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class RepetitionLimits:
    """Repeats count from ``min_words`` on; both limits are the most a kept document may have."""

    min_words: int = 10
    covered_share: float = 0.3
    longest_words: int = 100


def suffix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until no two are equal.

    Equal numbers mean equal starts. The last ranks order the suffixes, which is
    the suffix array's inverse. A suffix that ends early sorts first.
    """
    ranks, length = [np.unique(words, return_inverse=True)[1].astype(np.int64)], 1
    open_places = np.arange(len(words))
    while True:
        last = ranks[-1]
        # Only suffixes that still share their rank need to be told apart.
        count = np.bincount(last, minlength=len(words) + 1)
        open_places = open_places[count[last[open_places]] > 1]
        if not len(open_places):
            return ranks
        if length == 1:
            first = np.cumsum(count) - count
            last = ranks[-1] = first[last]
        behind = open_places + length
        second = np.where(behind < len(words), last[np.minimum(behind, len(words) - 1)], -1)
        order = np.lexsort((second, last[open_places]))
        places, major, minor = open_places[order], last[open_places][order], second[order]
        starts = np.append(True, major[1:] != major[:-1])
        changes = starts | np.append(True, minor[1:] != minor[:-1])
        at = np.arange(len(places))
        begin = np.maximum.accumulate(np.where(starts, at, 0))
        nth = np.maximum.accumulate(np.where(changes, at, 0)) - begin
        new = last.copy()
        new[places] = major + nth
        ranks.append(new)
        length *= 2


def repeated_lengths(words: np.ndarray) -> np.ndarray:
    """For each place, the words of the longest passage from there that occurs elsewhere too.

    It is the longer of the common prefixes with both neighbours in the suffix
    array. These prefixes bound the intervals of maximal repeats.
    """
    n = len(words)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    ranks = suffix_ranks(words)
    order = np.argsort(ranks[-1], kind="stable")
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(a, b) + (1 << level) <= n
        same = inside & (ranks[level][np.minimum(a, n - 1)] == ranks[level][np.minimum(b, n - 1)])
        step = same * (1 << level)
        common, a, b = common + step, a + step, b + step
    longest[order[:-1]] = common
    longest[order[1:]] = np.maximum(longest[order[1:]], common)
    return longest


def covered(lengths: np.ndarray, least: int) -> np.ndarray:
    """Marks the words in repeated passages of ``least`` words or more."""
    starts = np.flatnonzero(lengths >= least)
    change = np.zeros(len(lengths) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths[starts], -1)
    return np.cumsum(change[:-1]) > 0


def text_measures(texts: Iterable[str | None], limits: RepetitionLimits) -> Iterator[tuple]:
    """Word, symbol and repetition measures of each whole text; a null text has no words.

    One suffix array serves many short texts: a text's words get numbers that no
    other text uses, so that no passage spans two texts.
    """
    some, numbers = [], []
    for text in texts:
        own: dict[bytes, int] = {}
        first = len(numbers)
        encoded = (text or "").encode("utf-8", "surrogatepass")
        words = encoded.split()
        numbers += [own.setdefault(w, first + len(own)) for w in words]
        lines = [line for line in encoded.split(b"\n") if line.split()]
        chars = len(text or "") - sum(map((text or "").count, SPACES))
        some.append((len(words), chars, sum(map((text or "").count, SYMBOLS)), len(lines) - len(set(lines))))
        if len(numbers) >= WORDS_AT_ONCE:
            yield from _with_repeats(some, numbers, limits)
            some, numbers = [], []
    yield from _with_repeats(some, numbers, limits)


def _with_repeats(some: list[tuple], numbers: list[int], limits: RepetitionLimits) -> Iterator[tuple]:
    lengths = repeated_lengths(np.array(numbers, dtype=np.int64))
    windows = np.append(0, np.cumsum(covered(np.minimum(lengths, 3), 3)))
    passages = np.append(0, np.cumsum(covered(lengths, limits.min_words)))
    at = 0
    for measures in some:
        end = at + measures[0]
        longest = int(lengths[at:end].max(initial=0))
        yield *measures, int(windows[end] - windows[at]), int(passages[end] - passages[at]), longest
        at = end


def quality_rules(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """One row per document with its measures and whether it is ``kept``.

    Reads ``doc_id`` and ``text``. ``n_dup_lines`` counts lines that equal an
    earlier one, ``n_repeat_words`` the words in three-word windows that occur
    twice or more. ``base_failed`` marks under 50 words, or over half of the
    words in such windows. Of the rest, a document is kept unless repeated
    passages cover over ``covered_share`` of its words (``n_covered_words``) or
    one has over ``longest_words`` words (``longest_repeat``).

    Null and empty texts have no words, so they fail. Repeated rows stay repeated.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat"]

    @F.pandas_udf(", ".join(f"{n} long" for n in names))
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(text_measures(texts, limits), columns=names)

    rows = docs.select("doc_id", measured("text").alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    fine = (F.col("n_covered_words") <= limits.covered_share * F.col("n_words")) & (F.col("longest_repeat") <= limits.longest_words)
    return rows.select(*["doc_id", *names[:5]], failed.alias("base_failed"), (~failed & fine).alias("kept"), *names[5:])
