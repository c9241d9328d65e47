"""Main text of web pages: the contiguous region with the highest score.

Words score positive and tags negative, by weights learned from pages that mark
their main region themselves. One linear scan finds the best region. Where a page marks
its main region, everything in it that is not boilerplate belongs to the text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages that the weights are learned from, at most (a random sample).
MAX_TRAINING_PAGES = 5_000
#: Elements that mark a page's main region.
MAIN = {"article", "main"}
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
SPACES = {"br", "td", "th"}
WITHOUT_END = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text; a header does if it belongs to the main region.
BOILERPLATE = {"aside", "dialog", "footer", "head", "menu", "nav"}
BOILERPLATE_ROLES = {"banner", "complementary", "contentinfo", "dialog", "navigation", "search"}
#: Classes and ids of elements that hold no main text.
BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer menu modal nav navbar navigation newsletter notice popup promo promoted related share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
#: Parts of longer names, as in ``comment-list``, that say as much as the whole name.
COMMENT_NAMES = {"comment", "comments", "disqus"}
#: Parts that say nothing: page builders wrap every paragraph in some kind of widget.
VAGUE_NAMES = {"widget"}
#: A name that starts like this describes what is around or beside the text, as ``has-sidebar``.
DESCRIPTIONS = {"has", "is", "no", "not", "with", "without"}
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select|button)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*+>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Of words and of tags without an example.
DEFAULT_WEIGHTS = {"word": 1.0, "link word": -0.5, "tag": -0.5}


@dataclass
class Element:
    """An element of a page, with the plain words in it and whether it holds a marked main region."""

    name: str
    attributes: str = ""
    parent: int = -1
    words: int = 0
    holds_main: bool = False
    dropped: bool = False
    in_main: bool = False
    in_link: bool = False


@dataclass
class Block:
    """A stretch of text between block-level tags, with the tags that come before its end."""

    parts: list[str] = field(default_factory=list)
    inside: Counter = field(default_factory=Counter)
    outside: Counter = field(default_factory=Counter)
    dropped: Counter = field(default_factory=Counter)

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


class Page:
    """A page's elements, and its text and tags in order, each with the element it stands in."""

    def __init__(self, page: str):
        self.elements = [Element("")]
        self.content: list[tuple[int, str, bool]] = []
        self._open, self._blocks, self._by_name = [0], [], {}
        at = 0
        for tag in TAG.finditer(page):
            self._take(page[at : tag.start()])
            at = tag.end()
            if tag["name"]:
                self._tag(tag["name"].lower(), bool(tag["end"]), tag["attributes"])
        self._take(page[at:])
        self._judge()

    def _take(self, text: str) -> None:
        if text:
            self.content.append((self._open[-1], text, False))
            self.elements[self._open[-1]].words += len(text.split())

    def _tag(self, name: str, end: bool, attributes: str) -> None:
        if end:
            places = self._by_name.get(name)
            self.content.append((places[-1] if places else self._open[-1], name, True))
            if places:
                self._close(places[-1])
        elif name in WITHOUT_END:
            self.content.append((self._open[-1], name, True))
        else:
            self._close_implied(name)
            new = len(self.elements)
            self.elements.append(Element(name, attributes, self._open[-1]))
            self.content.append((new, name, True))
            self._open.append(new)
            self._by_name.setdefault(name, []).append(new)
            if name in BLOCKS:
                self._blocks.append(new)

    def _close(self, element: int) -> None:
        """Closes an element and all that are open in it."""
        while self._open[-1] >= element and len(self._open) > 1:
            last = self._open.pop()
            self._by_name[self.elements[last].name].pop()
            if self._blocks and self._blocks[-1] == last:
                self._blocks.pop()

    def _close_implied(self, name: str) -> None:
        """A paragraph ends where the next block begins, and a list item where the next item begins."""
        if name not in BLOCKS or not self._blocks:
            return
        if self.elements[self._blocks[-1]].name == "p":
            self._close(self._blocks[-1])
        if name == "li" and self._blocks and self.elements[self._blocks[-1]].name == "li":
            self._close(self._blocks[-1])

    def _judge(self) -> None:
        """Finds the main region and the elements to drop."""
        for element in reversed(self.elements[1:]):
            parent = self.elements[element.parent]
            parent.words += element.words if element.name != "a" else 0
            parent.holds_main |= element.holds_main or (element.name in MAIN and element.words > 0)
        left, doubtful = self.elements[0].words, set()
        for number, element in enumerate(self.elements[1:], 1):
            parent = self.elements[element.parent]
            element.in_link = parent.in_link or element.name == "a"
            element.in_main = parent.in_main or element.name in MAIN
            verdict = False if element.holds_main else _is_boilerplate(element, parent.in_main)
            element.dropped = parent.dropped or verdict is True
            if element.dropped and not parent.dropped:
                left -= element.words
            elif verdict is None:
                doubtful.add(number)
        for number, element in enumerate(self.elements[1:], 1):
            element.dropped |= self.elements[element.parent].dropped or (number in doubtful and 2 * element.words <= left)
            element.in_main &= not element.dropped
        articles = sum(e.words for e in self.elements if e.name == "article" and e.in_main and not self.elements[e.parent].in_main)
        inner = sum(e.words for e in self.elements if e.name == "article" and e.in_main and self.elements[e.parent].in_main)
        mains = sum(e.words for e in self.elements if e.name == "main" and e.in_main and not self.elements[e.parent].in_main)
        if 2 * inner > mains > 0 or articles > mains > 0:
            # Most text of the main region is in articles: they are the region.
            for element in self.elements[1:]:
                parent = self.elements[element.parent]
                element.in_main = not element.dropped and (parent.in_main or element.name == "article")
        self.marked = any(e.in_main and e.words for e in self.elements)

    def blocks(self) -> Iterator[Block]:
        """The page's blocks in order. Words and tags count as inside the main region, outside it or dropped."""
        block = Block()
        for place, content, is_tag in self.content:
            element = self.elements[place]
            counts = block.dropped if element.dropped else block.inside if element.in_main else block.outside
            if is_tag:
                if content in BLOCKS:
                    yield block
                    block = Block()
                    counts = block.dropped if element.dropped else block.inside if element.in_main else block.outside
                elif content in SPACES:
                    block.parts.append(" ")
                counts[content] += 1
            else:
                counts["link word" if element.in_link else "word"] += len(content.split())
                if not element.dropped:
                    block.parts.append(content)
        yield block


def _is_boilerplate(element: Element, in_main: bool) -> bool | None:
    """Whether an element without a marked main region holds none of the main text.

    None for forms, and for names that only contain a telling part: they may
    also be around the text, and are boilerplate unless most words are in them.
    """
    name, verdict = element.name, False
    if name in BOILERPLATE or (name == "header" and not in_main):
        return True
    if name == "form":
        return None
    if not element.attributes or name in ("html", "body") or name in MAIN:
        return False
    for key, *values in ATTRIBUTE.findall(element.attributes):
        names = "".join(values).lower().split()
        if key.lower() == "role":
            if BOILERPLATE_ROLES & set(names):
                return True
            continue
        for whole in names:
            first, *rest = re.split("[^a-z]+", whole)
            parts = {first, *rest} - VAGUE_NAMES if first not in DESCRIPTIONS else set()
            if whole in BOILERPLATE_NAMES or parts & COMMENT_NAMES:
                return True
            if parts & BOILERPLATE_NAMES:
                verdict = None
    return verdict


def _score(block: Block, marked: bool, weights: Mapping[str, float]) -> float:
    """Words for the block, tags against it. Inside a marked main region tags cost nothing; text outside it counts against."""
    if marked:
        words = block.inside["word"] + block.inside["link word"] - block.outside["word"] - block.outside["link word"]
        return weights["word"] * words + sum(weights["tag"] * n for kind, n in block.outside.items() if not kind.endswith("word"))
    return sum(weights.get(kind, weights["tag"]) * n for kind, n in (block.inside + block.outside).items())


def main_text(page: str | None, weights: Mapping[str, float] = DEFAULT_WEIGHTS) -> str:
    """The main text, a line for each block; empty for a null page or one without text."""
    best, best_sum, start, running, kept = (0, 0), 0.0, 0, 0.0, []
    parsed = Page(page or "")
    for block in parsed.blocks():
        kept.append(block.text())
        running += _score(block, parsed.marked, weights)
        if running > best_sum:
            best, best_sum = (start, len(kept)), running
        if running <= 0:
            start, running = len(kept), 0.0
    return "\n".join(text for text in kept[best[0] : best[1]] if text)


def learn_weights(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> dict[str, float]:
    """Weights of words and tags by how often they stand in marked main regions.

    Each is the logarithm of its count inside against outside, kept positive for
    plain words and negative for tags. Reads ``html``; without marked pages the
    defaults hold.
    """
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[\\s>]")).select("html")
    share = min(1.0, max_pages / max(marked.count(), 1))

    def tally(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inside, outside = Counter(), Counter()
        for part in parts:
            for page in part["html"]:
                for block in Page(page).blocks():
                    inside.update(block.inside)
                    outside.update(block.outside + block.dropped)
        known = BLOCKS | SPACES | WITHOUT_END | {"a", "b", "i", "em", "strong", "span", "word", "link word"}
        yield pd.DataFrame([(k, inside[k], outside[k]) for k in known if inside[k] or outside[k]], columns=["kind", "inside", "outside"])

    rows = marked.sample(share, 5).mapInPandas(tally, "kind string, inside long, outside long")
    weights = dict(DEFAULT_WEIGHTS)
    for r in rows.groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect():
        odds = max(-2.0, min(2.0, log((r.inside + 1) / (r.outside + 1))))
        weights[r.kind] = max(0.5, odds) if r.kind == "word" else odds if r.kind == "link word" else min(-0.05, 0.1 * odds)
    return weights


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length ``n_chars`` in characters.

    Null and empty pages, and pages without main text, give an empty text.
    Repeated pages give repeated rows.
    """
    weights = learn_weights(pages)
    extract = F.pandas_udf(lambda texts: pd.Series([main_text(t, weights) for t in texts], dtype=object), "string")
    texts = pages.select("page_id", "url", extract("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
