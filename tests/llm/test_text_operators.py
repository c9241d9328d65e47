"""Operators on single documents: passages, licences, tokens, repetition."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tradeflow.llm import decontamination, licenses, repetition, token_counts
from tradeflow.llm.passages import PassageIndex, aligned

PASSAGE = "The quick brown fox jumps over the lazy dog while seventeen zebras watch from a distant hill."


def semi_global_edits(passage, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(passage, 1):
        last, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(last[j - 1] + (p != t), last[j] + 1, row[-1] + 1))
    return min(row)


@pytest.mark.parametrize("seed", range(25))
def test_alignment_finds_the_fewest_edits(seed):
    draw = random.Random(seed)
    passage = [draw.randint(0, 3) for _ in range(20)]
    text = [draw.randint(0, 3) for _ in range(12)] + passage[:9] + [9] * draw.randint(0, 2) + passage[draw.randint(9, 11) :] + [1, 2]
    found = aligned(np.array(passage, "<u4"), np.array(text, "<u4"), -20, len(text), 20)
    assert found[2] == semi_global_edits(passage, text)
    assert semi_global_edits(passage, text[found[0] : found[1]]) == found[2]


@pytest.mark.parametrize("changed", [PASSAGE, PASSAGE.upper().replace(" ", " \n "), PASSAGE.replace("zebras", "zebus"), PASSAGE[4:], PASSAGE.replace("lazy", "very lazy")])
def test_edited_passages_are_found_in_place(changed):
    filler = "Nothing of note was said before. " * 30
    matches = PassageIndex([(7, PASSAGE), (8, "An unrelated sentence about rivers, lakes and canals.")], 0.1).find([None, filler, f"{filler}{changed} {filler}"])
    assert [len(m) for m in matches] == [0, 0, 1]
    found = matches[2][0]
    budget = int(0.1 * len(PASSAGE))
    assert found.passage == 7 and found.edits <= budget
    # An alignment may take in neighbouring characters within its budget.
    assert abs(found.start - len(filler)) <= budget and abs(found.end - len(filler) - len(changed)) <= budget


def test_leaks(spark, documents, odd_documents):
    benchmark = spark.createDataFrame([(1, PASSAGE), (2, None), (3, "short"), (4, PASSAGE), (None, PASSAGE)], "item_id long, text string")
    docs = documents((1, f"Intro. {PASSAGE}"), (2, "The quick brown fox slept."), (2, "The quick brown fox slept."), (3, None)).union(odd_documents)
    rows = decontamination.benchmark_leaks(docs, benchmark).collect()
    assert [tuple(r) for r in rows] == [(1, 1, 7, 7 + len(PASSAGE), 0)]
    clean = decontamination.without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 1
    assert decontamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.benchmark_leaks(docs.limit(0), benchmark).count() == 0


def test_a_large_benchmark_takes_several_passes(spark, documents, monkeypatch):
    monkeypatch.setattr(decontamination, "CHARACTERS_A_PASS", 100)
    texts = [f"{PASSAGE} Version {'abcdefgh'[i] * 12} of it ends here." for i in range(8)]
    benchmark = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    rows = decontamination.benchmark_leaks(documents(*enumerate(texts)), benchmark, 0.0).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(i, i) for i in range(8)]


def test_licenses(documents, odd_documents):
    docs = documents(
        (1, "Some text.\nLicensed under CC BY-NC 4.0."),
        (2, "Released under the  mit license. All rights reserved."),
        (3, "The licence was discussed at length."),
    ).union(odd_documents)
    rows = licenses.license_notices(docs).collect()
    assert [(r.doc_id, r.license, r.start, r.coverage) for r in rows] == [
        (1, "CC-BY-NC-4.0", 11, 1.0),
        (2, "MIT", 0, 1.0),
        (2, "proprietary", 33, 1.0),
    ]


def test_licenses_and_their_neighbours(documents):
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = {
        "GPL-2.0": gnu.format("program", "", 2),
        "GPL-3.0": gnu.format("program", "", 3),
        "LGPL-2.1": gnu.format("library", "Lesser ", 2.1),
        "AGPL-3.0": gnu.format("program", "Affero ", 3),
        "CC-BY-SA-3.0": "Licensed under CC BY-SA 3.0.",
        "MIT OR Apache-2.0": "# SPDX-License-Identifier: MIT OR Apache-2.0\nimport os",
    }
    full = {name: licenses.TEMPLATES[name][-1] for name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "Unlicense", "MIT", "GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-2.1")}
    wanted = [*texts, *full]
    part = full["BSD-3-Clause"][:900]
    rows = licenses.license_notices(documents(*enumerate([*texts.values(), *full.values(), part]))).collect()
    assert [r.license for r in sorted(rows, key=lambda r: r.doc_id)] == [*wanted, "BSD-3-Clause"]
    low = [(r.license, r.coverage) for r in rows if r.coverage <= 0.9]
    assert len(low) == 1 and 0.4 < low[0][1] < 0.8


def test_token_counts_equal_the_library(documents, odd_documents):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["Hello  world's\n\n end ", "naïve café 123abc", "a<|endoftext|>b", "Ᲊ՘ \U0001f600‍", "漢字かな　交じり", "x" * 5000, "\x1c\x1f \x85"]
    docs = documents(*enumerate(texts)).union(odd_documents)
    library = Tokenizer.from_file(file)
    wanted = sorted(len(library.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect())
    rows = token_counts.token_counts(docs, file).collect()
    assert sorted(r.n_tokens for r in rows) == wanted
    assert all(r.over_limit == (r.n_tokens > 512) for r in rows)
    assert token_counts.token_counts(docs.limit(0), file).count() == 0


@pytest.mark.parametrize("seed", range(60))
def test_repeated_lengths_equal_brute_force(seed):
    draw = random.Random(seed)
    words = [draw.randint(0, draw.choice([0, 1, 2, 9])) for _ in range(draw.randint(0, 40))]

    def common(a, b):
        n = 0
        while max(a, b) + n < len(words) and words[a + n] == words[b + n]:
            n += 1
        return n

    wanted = [max((common(i, j) for j in range(len(words)) if i != j), default=0) for i in range(len(words))]
    assert repetition.repeated_lengths(np.array(words, np.int64)).tolist() == wanted


def test_quality_rules(documents, odd_documents, monkeypatch):
    monkeypatch.setattr(repetition, "WORDS_AT_ONCE", 100)
    fresh = " ".join(f"w{i}" for i in range(100))
    passage = " ".join(f"p{i}" for i in range(30))
    docs = documents((1, fresh), (2, f"{fresh}\n{passage}\n{passage}"), (3, "again " * 80), (4, f"{fresh} #$ é\n\nx y\nx y"), (5, "too short"))
    rows = {r.doc_id: r for r in repetition.quality_rules(docs).collect()}
    assert {i: (r.base_failed, r.kept) for i, r in rows.items()} == {1: (False, True), 2: (False, False), 3: (True, False), 4: (False, True), 5: (True, False)}
    assert (rows[2].n_covered_words, rows[2].longest_repeat, rows[2].n_repeat_words, rows[2].n_dup_lines) == (60, 30, 60, 1)
    assert (rows[4].n_words, rows[4].n_symbols, rows[4].n_dup_lines, rows[4].word_chars) == (106, 2, 1, 290 + 3 + 4)
    odd = repetition.quality_rules(odd_documents).collect()
    assert len(odd) == 8 and all(r.n_words == 0 for r in odd if r.doc_id in (1, 2, 3))
    assert repetition.quality_rules(docs.limit(0)).count() == 0


def test_comment_banners_are_no_licenses(documents):
    frame = "*" * 78
    docs = documents((1, f"/{frame}\n * Parts of the machine *\n {frame}/"), (2, "-" * 50_000 + "*" * 50_000 + "=" * 50_000), (3, "Use is under the XYZ License."))
    assert licenses.license_notices(docs).count() == 0


def test_everyday_notices(documents):
    notices = {
        "Released under the terms of the MIT license.": "MIT",
        "This is licensed under the Apache License 2.0, see below": "Apache-2.0",
        "It is distributed under the BSD 3-Clause License": "BSD-3-Clause",
        "It is distributed under the BSD 2-Clause License": "BSD-2-Clause",
        "You may copy it under the terms of the ISC License": "ISC",
        "Provided under the GNU GPL version 2.": "GPL-2.0",
    }
    rows = licenses.license_notices(documents(*enumerate(notices))).collect()
    assert [(list(notices)[r.doc_id], r.license) for r in rows] == list(notices.items())


def test_scattered_edits_do_not_hide_a_notice():
    pieces = [p for texts in licenses.TEMPLATES.values() for text in texts for p in licenses._pieces(text)]
    pieces = list(dict.fromkeys(p for p in pieces if len(p) >= licenses.PIECE[0]))[::7]
    index = PassageIndex(enumerate(pieces), licenses.EDIT_SHARE, licenses.WINDOW, licenses.SURE_SHARE)
    edited = []
    for piece in pieces:
        edits = int(licenses.SURE_SHARE * len(piece))
        letters = list(piece)
        for i in range(edits):
            letters[(2 * i + 1) * len(piece) // (2 * edits)] = "~"
        edited.append("Some words before. " + "".join(letters) + " Some words after.")
    for number, found in enumerate(index.find(edited)):
        assert number in {m.passage for m in found}
