"""Approximate occurrences of known short passages in texts.

Texts are compared without regard to case and to the length of white space.
Shared character q-grams pick regions, and a banded alignment verifies them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np

#: Characters of a q-gram: as many as fit one 64-bit word at a byte each.
Q = 8
SPREAD = np.uint64(0x9E3779B97F4A7C15)
STEP = np.int64(1) << 40
CHARACTERS_AT_ONCE = 1 << 18
#: Stands between texts that are searched together; Unicode gives it no character.
BETWEEN = "\uffff"


def plain(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points with single spaces, and the place of each in ``text``."""
    text = text or ""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(x if len(x := c.lower()) == 1 else c for c in text)
    codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    space = (codes <= 32) | (codes == 0x85) | (codes == 0xA0) | ((codes >= 0x2000) & (codes <= 0x200B)) | (codes == 0x3000)
    kept = ~space
    kept[1:] |= ~space[:-1]
    places = np.flatnonzero(kept)
    return np.where(space, np.uint32(32), codes)[places], places


def grams(codes: np.ndarray) -> np.ndarray:
    """The q-gram at each place, characters folded to a byte; equal passages have equal q-grams."""
    if len(codes) < Q:
        return np.zeros(0, np.uint64)
    folded = (codes ^ (codes >> np.uint32(8)) * np.uint32(31)).astype(np.uint8)
    return np.ndarray((len(codes) - Q + 1,), "<u8", folded, 0, (1,)) * SPREAD


@dataclass(frozen=True)
class Match:
    """``passage`` found at ``start`` to ``end`` of a text, ``edits`` characters apart."""

    passage: int
    start: int
    end: int
    edits: int
    length: int


class PassageIndex:
    """Finds passages within an edit budget of ``edit_share`` of their length.

    With ``window`` set, only the smallest q-gram of every ``window`` neighbours
    of a passage is indexed (winnowing). A region then needs as many of these as
    a match must share that has ``sure_share`` of its length in edits, wherever they
    are: all such matches are found. Those with more edits, up to ``edit_share``,
    are found if their edits lie close enough together. Passages under ``Q``
    characters are left out: they hold no q-gram.
    """

    def __init__(self, passages: Iterable[tuple[int, str]], edit_share: float, window: int = 1, sure_share: float = 0.0):
        self.ids, self.codes, self.budgets, self.needed = [], [], [], []
        keys, owners, offsets = [], [], []
        for own_id, text in passages:
            codes = np.trim_zeros(np.where(plain(text)[0] == 32, 0, plain(text)[0]))
            codes = np.where(codes == 0, np.uint32(32), codes)
            all_grams = grams(codes)
            if not len(all_grams):
                continue
            budget = int(edit_share * len(codes))
            chosen = _winnowed(all_grams, window)
            full = len(codes) + 1 - Q * (budget + 1)
            owners.append(np.full(len(chosen), len(self.ids)))
            keys.append(all_grams[chosen])
            offsets.append(chosen)
            self.ids.append(own_id)
            self.codes.append(codes)
            self.budgets.append(budget)
            if window > 1:
                # An edit spoils the runs of neighbours that it lies in, and a q-gram is the smallest of ``window`` runs at most.
                runs = len(all_grams) - window + 1 - int(sure_share * len(codes)) * (Q + window - 1)
                full = -(-runs // window)
            self.needed.append(max(1, full))
        if window == 1 and keys:
            self._drop_common(keys, offsets, owners)
        joined = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
        self.owners = np.concatenate(owners) if keys else np.zeros(0, np.int64)
        self.offsets = np.concatenate(offsets) if keys else np.zeros(0, np.int64)
        self.entries = np.argsort(joined, kind="stable")
        self.keys, self.first, self.count = np.unique(joined[self.entries], return_index=True, return_counts=True)
        bits = max(16, int(32 * max(len(joined), 1)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.seen = np.zeros(1 << bits, np.bool_)
        self.seen[self.keys >> self.shift] = True
        self.budget_of = np.array(self.budgets, dtype=np.int64)
        self.needed_of = np.array(self.needed, dtype=np.int64)

    def _drop_common(self, keys: list[np.ndarray], offsets: list[np.ndarray], owners: list[np.ndarray]) -> None:
        """Leaves out the q-grams that most passages have, up to half of those needed.

        A match that shares the full number still shares the rest of it.
        """
        known, counts = np.unique(np.concatenate(keys), return_counts=True)
        for i, own in enumerate(keys):
            spared = self.needed[i] // 2
            rare = np.sort(np.argsort(-counts[np.searchsorted(known, own)], kind="stable")[spared:])
            keys[i], offsets[i], owners[i] = own[rare], offsets[i][rare], owners[i][rare]
            self.needed[i] -= spared

    def find(self, texts: Iterable[str | None], worth: Callable[[int, str], bool] | None = None) -> list[list[Match]]:
        """The matches of each text, in order of their start; the best where several of a passage overlap.

        ``worth`` may turn down a passage for the stretch of text that a match would
        lie in, before they are aligned. Short texts are searched together, which
        costs less than one by one.
        """
        found, some, size = [], [], 0
        for text in texts:
            some.append(text or "")
            size += len(some[-1])
            if size >= CHARACTERS_AT_ONCE:
                found += self._find(some, worth)
                some, size = [], 0
        return found + self._find(some, worth)

    def _find(self, texts: list[str], worth: Callable[[int, str], bool] | None) -> list[list[Match]]:
        codes, places = plain(BETWEEN.join(texts))
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        cuts = np.searchsorted(places, begins)
        found: list[list[Match]] = [[] for _ in texts]
        for passage, first, last in sorted(set(self._regions(grams(codes)))):
            own, budget = self.codes[passage], self.budgets[passage]
            near = np.searchsorted(cuts, [max(first, 0), last + budget], side="right") - 1
            for i in range(near[0], min(near[1] + 1, len(texts))):
                if worth:
                    stretch = places[max(first, cuts[i]) : min(last + len(own) + budget, cuts[i + 1])] - begins[i]
                    if not len(stretch) or not worth(self.ids[passage], texts[i][stretch[0] : stretch[-1] + 1]):
                        continue
                best = aligned(own, codes[cuts[i] : cuts[i + 1]], first - cuts[i], last - cuts[i], budget)
                if best:
                    start, end = (int(places[cuts[i] + at] - begins[i]) for at in (best[0], best[1] - 1))
                    found[i].append(Match(self.ids[passage], start, end + 1, best[2], len(own)))
        return [_best(matches) for matches in found]

    def _regions(self, text_grams: np.ndarray) -> Iterable[tuple[int, int, int]]:
        """Passage, first and last diagonal of the bands that share q-grams enough.

        A diagonal is the place in the text less the place in the passage. Edits
        move a match to another diagonal, by their number at most. Each band is
        as wide as two budgets and overlaps the next one by half. A q-gram of
        the passage counts once in each half.
        """
        hits = np.flatnonzero(self.seen[text_grams >> self.shift])
        if not len(hits):
            return
        at = np.minimum(np.searchsorted(self.keys, text_grams[hits]), len(self.keys) - 1)
        true = self.keys[at] == text_grams[hits]
        if not true.any():
            return
        hits, at = hits[true], at[true]
        counts = self.count[at]
        entry = self.entries[np.repeat(self.first[at] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        half = (np.repeat(hits, counts) - self.offsets[entry]) // (self.budget_of[self.owners[entry]] + 1)
        shared = half * len(self.entries) + entry
        shared.sort()
        shared = shared[np.append(True, shared[1:] != shared[:-1])]
        half, entry = np.divmod(shared, len(self.entries))
        group = half * len(self.ids) + self.owners[entry]
        begin = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        counts, group = np.diff(np.append(begin, len(group))), group[begin]
        # A band is a half and the next one, which may be without q-grams of its own.
        for first in (group, group - len(self.ids)):
            total = np.zeros(len(group), np.int64)
            for part in (first, first + len(self.ids)):
                near = np.minimum(np.searchsorted(group, part), len(group) - 1)
                total += np.where(group[near] == part, counts[near], 0)
            for band in first[total >= self.needed_of[group % len(self.ids)]].tolist():
                at, passage = divmod(band, len(self.ids))
                width = self.budgets[passage] + 1
                yield passage, at * width, (at + 2) * width - 1


def _best(matches: list[Match]) -> list[Match]:
    best: list[Match] = []
    for m in sorted(matches, key=lambda m: (m.passage, m.edits, m.start)):
        if not any(o.passage == m.passage and o.start < m.end and m.start < o.end for o in best):
            best.append(m)
    return sorted(best, key=lambda m: (m.start, m.passage))


def _winnowed(values: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest value of each run of ``window`` neighbours, the first on ties."""
    if window <= 1 or len(values) <= window:
        return np.arange(len(values)) if window <= 1 else np.array([int(values.argmin())])
    runs = np.lib.stride_tricks.sliding_window_view(values, window)
    return np.unique(runs.argmin(axis=1) + np.arange(len(runs)))


def aligned(passage: np.ndarray, text: np.ndarray, first: int, last: int, budget: int) -> tuple[int, int, int] | None:
    """Start, end and edits of the best alignment of a whole passage within a band.

    ``first`` and ``last`` are the band's diagonals. None if it takes more than
    ``budget`` edits. Of equally good ones the leftmost start wins.
    """
    span = np.arange(first, last + 1)
    padded = np.full(len(passage) + len(span), np.uint32(0xFFFFFFFF))
    low, high = max(first, 0), min(first + len(padded), len(text))
    if high <= low:
        return None
    padded[low - first : high - first] = text[low:high]
    windows = np.lib.stride_tricks.sliding_window_view(padded, len(span))[: len(passage)]
    differs = windows != passage[:, None]
    exact = np.flatnonzero(~differs.any(axis=0))
    if len(exact):
        at = first + int(exact[0])
        return at, at + len(passage), 0
    # A cell holds the edits so far times STEP, plus the start: the least of them is the best, then leftmost.
    ramp = np.arange(len(span)) * STEP
    cell = np.maximum(span, 0).astype(np.int64)
    for at, row in enumerate(differs):
        if at % 16 == 15 and cell.min() >= (budget + 1) * STEP:
            return None
        step = cell + row * STEP
        step[:-1] = np.minimum(step[:-1], cell[1:] + STEP)
        cell = np.minimum.accumulate(step - ramp) + ramp
    ends = span + len(passage)
    cell = np.where((ends > 0) & (ends <= len(text)), cell, np.iinfo(np.int64).max)
    best = int(cell.argmin())
    edits, start = divmod(int(cell[best]), int(STEP))
    return (start, int(ends[best]), edits) if edits <= budget and start < ends[best] else None
