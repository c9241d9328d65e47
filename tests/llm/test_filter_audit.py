import re
from itertools import permutations

import pytest

from tradeflow.llm import filter_audit

LABELS = "doc_id long, quality int, toxic int"


def plain_audit(docs, labels):
    """The report from its definition, one document and order at a time."""
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    found = []
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = set()
        if len(words) < 50:
            fails.add("A")
        if 100 * len(set(words)) < 65 * len(words):
            fails.add("B")
        if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text):
            fails.add("C")
        if re.search(r"[#$%&*|]", text):
            fails.add("D")
        if doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in docs):
            fails.add("E")
        found.append((doc_id, source or "", fails))
    report = {}
    for part in {p for _, p, _ in found}:
        inside = [(i, fails) for i, p, fails in found if p == part]
        for order in permutations("ABCDE"):
            for step, letter in enumerate(order, 1):
                gone = [i for i, fails in inside if letter in fails and not fails & set(order[: step - 1])]
                report[part, "".join(order), step] = [
                    sum(not fails & set(order[:step]) for _, fails in inside),
                    len(gone),
                    sum(letter in fails for _, fails in inside) - len(gone),
                    sum(fails == {letter} for _, fails in inside),
                    sum(i in good for i in gone),
                    sum(i in toxic for i in gone),
                ]
    shares = {}
    for (part, order, step), row in report.items():
        key = part, order[step - 1]
        shares[key] = shares.get(key, 0) + row[1]
    return {key: (*row, shares[key[0], key[1][key[2] - 1]]) for key, row in report.items()}


@pytest.mark.parametrize("most_counters", [filter_audit.MOST_COUNTERS, 64])
def test_report_equals_its_definition(spark, most_counters):
    long_text = " ".join(f"w{i}" for i in range(60))
    texts = [None, "", " \t\n", "Short", long_text, long_text + " #1", "SHOUTING " * 60, "a b " * 40, long_text.upper(), "é€ # |", long_text]
    docs = [(i, texts[i % len(texts)] if i % 3 else f"{texts[i % len(texts)]} {i}", ["web", None, "", "books"][i % 4]) for i in range(60)]
    docs += [(None, long_text, "web"), (5, texts[5], "web"), (70, long_text, "x"), (70, long_text, "x")]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 60, 2)] + [(3, 1, None), (3, 0, 1), (None, 1, 1), (900, 1, 1)]
    rows = spark.createDataFrame([(*d, "f", "h") for d in docs], "doc_id long, text string, source string, failed string, hash string")
    found = filter_audit.filter_audit(rows.repartition(4), spark.createDataFrame(labels, LABELS), most_counters).collect()
    expected = plain_audit(docs, labels)
    assert len(found) == len(expected)
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == expected


def test_most_unique_texts_are_cleared_and_no_repeat_is(spark):
    hashes = spark.range(3000).selectExpr("xxhash64(id % 2900) as hash").repartition(7)
    repeats = filter_audit._may_repeat(hashes, 1 << 15)
    kept = hashes.where(repeats).groupBy("hash").count().collect()
    assert sum(r["count"] == 2 for r in kept) == 100
    assert sum(r["count"] == 1 for r in kept) < 300


def test_odd_and_no_documents(spark, odd_documents):
    labels = spark.createDataFrame([], LABELS)
    assert filter_audit.filter_audit(odd_documents, labels).count() % 600 == 0
    assert filter_audit.filter_audit(odd_documents.limit(0), labels).count() == 0
