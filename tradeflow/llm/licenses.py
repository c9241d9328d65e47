"""Licence notices and licence texts in documents.

Templates are cut into pieces, which are found one by one. Pieces of a template
that stand together make one match, so that parts of a template count too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame

from tradeflow.llm.passages import Match, PassageIndex

GNU_NAMES = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
GNU_VERSIONS = {"GPL": ("1", "2", "3"), "LGPL": ("2.1", "3"), "AGPL": ("3",)}
CC_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CC_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _gnu_notices(name: str, version: str) -> list[str]:
    subject = "library" if name == "LGPL" else "program"
    return [
        f"licensed under the {GNU_NAMES[name]}, version {version}",
        f"This {subject} is free software: you can redistribute it and/or modify it under the terms of the {GNU_NAMES[name]} "
        f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version",
    ]


def _known_texts() -> dict[str, list[str]]:
    # The notices that some texts recommend at their end are templates of their own.
    appendix = re.compile(r"END OF TERMS AND CONDITIONS|^\s*Exhibit A\s+-", re.M | re.I)
    # Lines and frames of repeated marks are no wording.
    frames = re.compile(r"([^\w\s])\1{2,}|^[ \t]*\*[ \t]|[ \t]\*[ \t]*$", re.M)
    texts = {path.stem: [frames.sub(" ", appendix.split(path.read_text())[0])] for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    # Apart from its section 13, the AGPL has the text of the GPL under its own name.
    texts["AGPL-3.0"] = [re.sub(r"GNU\s+(General Public License)", r"GNU Affero \1", texts["GPL-3.0"][0], flags=re.I)]
    return texts


#: Usual notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-3-Clause": ["Released under the BSD License"],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "proprietary": ["All rights reserved"],
}
#: What licences are called in a sentence, by SPDX identifier.
NAMES = {
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "BSD License"],
    "GPL-2.0": ["GNU GPL version 2", "GNU General Public License v2"],
    "GPL-3.0": ["GNU GPL version 3", "GNU General Public License v3"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
}
for _name, _called in NAMES.items():
    NOTICES[_name] = NOTICES.get(_name, []) + [f"under the {terms}{called}" for called in _called for terms in ("", "terms of the ")]
NOTICES |= {(i := f"{n}-{v if '.' in v else v + '.0'}"): NOTICES.get(i, []) + _gnu_notices(n, v) for n, versions in GNU_VERSIONS.items() for v in versions}
NOTICES |= {
    f"CC-{short}-{v}": [f"Licensed under CC {short} {v}", f"This work is licensed under a Creative Commons {long} {v} {scope} License"]
    for short, long in CC_VARIANTS.items()
    for v, scope in CC_VERSIONS.items()
}
#: Notices and full texts, by SPDX identifier.
TEMPLATES = {name: NOTICES.get(name, []) + texts for name, texts in _known_texts().items()}
TEMPLATES |= {name: texts for name, texts in NOTICES.items() if name not in TEMPLATES}
#: Words that tell versions and variants of a licence apart.
TELLING = re.compile(r"\b(?:affero|lesser|library|noncommercial|sharealike|noderiv\w*|nc|sa|nd)\b|(?<![\d.])\d+(?:\.\d+)*", re.I)
#: Names that a short notice must have as its template has them.
NAMED = re.compile(r"\b(?:apache|bsd|cc|clause|creative|gnu|gpl|isc|mit|mozilla|new|simplified)\b", re.I)
IDENTIFIER = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*\w(?:[\w.+-]*[\w+])?\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*\w(?:[\w.+-]*[\w+])?\)*)*)")
EDIT_SHARE = 0.15
#: Edits up to this share never hide a notice.
SURE_SHARE = 0.08
WINDOW = 2
#: Characters from which a piece ends at a punctuation mark, and at any word.
PIECE = (60, 160)
#: Characters between two pieces of one match, at most.
GAP = 1_000


@dataclass
class Found:
    """A template's pieces that stand together in a text."""

    template: int
    start: int
    end: int
    matched: int = 0
    pieces: Counter = field(default_factory=Counter)


def license_notices(
    docs: DataFrame, notices: Mapping[str, list[str]] = TEMPLATES, edit_share: float = EDIT_SHARE, window: int = WINDOW
) -> DataFrame:
    """One row for each licence notice or licence text in a document, or part of one.

    Reads ``doc_id`` and ``text``. Returns ``doc_id``, ``license``, the notice's
    place as ``start`` and ``end`` (from 0, end excluded) and ``coverage``, the
    share of the template that is matched. Where templates match the same place,
    the one with most matched characters is reported, then the one with the best
    coverage. An SPDX-License-Identifier line gives its own expression.

    ``notices`` are held in memory by every task. Case and the length of white
    space don't count. Null and empty texts give no rows; repeated documents
    give repeated rows.
    """
    names = [name for name, texts in notices.items() for _ in texts]
    cut = [_pieces(text) for texts in notices.values() for text in texts]
    sizes = [sum(map(len, pieces)) for pieces in cut]
    owners: dict[str, Counter] = {}
    for template, pieces in enumerate(cut):
        for piece in pieces:
            owners.setdefault(piece, Counter())[template] += 1
    index = PassageIndex(enumerate(owners), edit_share, window, SURE_SHARE)
    holders, telling = list(owners.values()), [_telling(piece, 0, len(piece)) for piece in owners]
    named = [_named(piece) if len(piece) < PIECE[0] else None for piece in owners]

    def may_say_the_same(passage: int, stretch: str) -> bool:
        return named[passage] is None or (named[passage] <= _named(stretch) and telling[passage] <= _telling(stretch, 0, len(stretch)))

    def says_the_same(text: str, m: Match) -> bool:
        found = _telling(text, m.start, m.end)
        if named[m.passage] is None:
            return found <= telling[m.passage]
        return found == telling[m.passage] and _named(text[m.start : m.end]) == named[m.passage]

    def matches(text: str, found: list) -> Iterator[tuple]:
        of_template: dict[int, list] = {}
        for m in found:
            if says_the_same(text, m):
                for template in holders[m.passage]:
                    own = of_template.setdefault(template, [])
                    # Of similar pieces at one place, the closest counts.
                    while own and m.start < own[-1].end - m.length // 4 and m.length - 3 * m.edits > own[-1].length - 3 * own[-1].edits:
                        own.pop()
                    if not own or m.start >= own[-1].end - m.length // 4:
                        own.append(m)
        whole = []
        for template, own in of_template.items():
            group = None
            for m in own:
                room = min(GAP, sizes[template] - group.matched) if group else 0
                again = group and group.pieces[m.passage] == holders[m.passage][template]
                if again and m.length <= room and m.start - group.end <= room:
                    continue  # wording that the template repeats within other pieces
                if not group or again or m.start - group.end > room:
                    group = Found(template, m.start, m.end)
                    whole.append(group)
                group.end = max(group.end, m.end)
                group.matched += m.length - m.edits
                group.pieces[m.passage] += 1
        rows = [(f.matched, min(1.0, f.matched / sizes[f.template]), names[f.template], f.start, f.end) for f in whole]
        rows += [(len(m[0]), 1.0, m[1], m.start(), m.end()) for m in IDENTIFIER.finditer(text)]
        for _, coverage, name, start, end in _best_at_each_place(rows):
            yield name, start, end, coverage

    def scan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = zip(part["doc_id"], part["text"], index.find(part["text"], may_say_the_same))
            rows = [(doc_id, *row) for doc_id, text, some in found if text for row in matches(text, some)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "start", "end", "coverage"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(scan, f"doc_id {kind}, license string, start int, end int, coverage double")


def _pieces(text: str) -> list[str]:
    """The template in pieces of whole words, cut at punctuation where possible; a short rest joins the piece before."""
    pieces = []
    for paragraph in re.split(r"\n\s*\n", text):
        own, piece = [], ""
        if not re.search("[^\\W\\d_]{2}", paragraph):
            continue
        for word in paragraph.split():
            piece = f"{piece} {word}" if piece else word
            if len(piece) >= PIECE[1] or (len(piece) >= PIECE[0] and word[-1] in ".,;:"):
                own.append(piece)
                piece = ""
        if piece and own and len(piece) < PIECE[0] // 2:
            own[-1] += f" {piece}"
        elif len(piece) >= PIECE[0] // 2 or (piece and paragraph == text):
            own.append(piece)
        pieces += own
    return pieces


def _telling(text: str, start: int, end: int) -> set[str]:
    """The telling words that begin within a place, versions without final zeros."""
    near = TELLING.finditer(text, start, end + 16)
    return {re.sub(r"(\.0)+$", "", m[0].lower()) for m in near if m.start() <= end}


def _named(text: str) -> set[str]:
    return {name.lower() for name in NAMED.findall(text)}


def _best_at_each_place(rows: list[tuple]) -> list[tuple]:
    best: list[tuple] = []
    for row in sorted(rows, key=lambda row: (-row[0], -row[1])):
        if not any(other[3] < row[4] and row[3] < other[4] for other in best):
            best.append(row)
    return sorted(best, key=lambda row: row[3])
