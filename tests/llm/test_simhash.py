import random

import pandas as pd
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tradeflow.llm import simhash
from tradeflow.llm.components import connected_components


def plain_simhash(text: str) -> int:
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@settings(derandomize=True, database=None, deadline=None)
@given(st.text(alphabet="aB é \t\n.", max_size=60))
def test_fingerprint_equals_its_definition(text):
    assert simhash.simhash(text.encode(), 3) % (1 << 64) == plain_simhash(text)


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = " ".join(str(i * i) for i in range(1000)).encode()
    whole = simhash.simhash(text, 3)
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 7)
    assert simhash.simhash(text, 3) == whole


@pytest.mark.parametrize("block", [20_000, 5])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    draw = random.Random(3)
    values = {draw.getrandbits(64) for _ in range(40)}
    for value in list(values):
        for _ in range(6):
            value ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5)))
            values.add(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    parent = {v: v for v in signed}

    def top(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in signed:
        for b in signed:
            if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3:
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    assert {v: roots.get(v, v) for v in signed} == {v: top(v) for v in signed}


def test_a_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (None, 1)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}
    assert connected_components(links.limit(0)).count() == 0


def test_odd_documents(odd_documents):
    rows = simhash.near_duplicates(odd_documents).toPandas()
    assert len(rows) == 8
    by_id = rows.dropna(subset="doc_id").drop_duplicates("doc_id").set_index("doc_id")
    assert by_id.component_id.to_dict() == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}
    assert set(rows[rows.doc_id.isna()].component_id) == {1, 5}
    kept = simhash.keep_one_of_each_group(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5]
    assert simhash.keep_one_of_each_group(odd_documents.limit(0)).count() == 0


def test_groups_without_an_id_keep_one_row(documents):
    kept = simhash.keep_one_of_each_group(documents((None, "a b c d"), (None, "a b c d"), (None, "x y z w")))
    assert sorted(r.text for r in kept.collect()) == ["a b c d", "x y z w"]
    assert pd.isna(simhash.near_duplicates(documents((None, "a b c"))).toPandas().component_id[0])
