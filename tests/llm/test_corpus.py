"""Operators that look at the corpus as a whole: classifier, mixing, sharding, pipeline."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tradeflow.llm import classifier, jobs, mixing, sharding
from tradeflow.storage import new_work_dir


def test_scores_of_held_out_documents(spark, tables):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = jobs.document_quality(spark, tables).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    held = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    assert np.mean([p == y for p, y in held]) > 0.95


def test_classifier_without_labels(spark, odd_documents):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    model = classifier.fit_quality(odd_documents, labels)
    assert {r.score for r in classifier.quality_scores(odd_documents, model).collect()} == {0.5}
    assert classifier.keep_good(odd_documents, model).columns == odd_documents.columns
    one_kind = classifier.fit_quality(odd_documents, labels.select(F.lit(5).cast("long").alias("doc_id"), F.lit(0).alias("quality")))
    assert classifier.keep_good(odd_documents, one_kind).count() == 0


def test_isotonic_pools_what_falls():
    knots, levels = classifier.isotonic(np.array([1.0, 2, 3, 4]), np.array([0.0, 1, 0, 1]), np.array([1.0, 1, 1, 1]))
    assert knots.tolist() == [1, 2.5, 4] and levels.tolist() == [0, 0.5, 1]


def test_mixing_meets_all_targets(spark, documents):
    docs = documents(*((i, ("web http:// " if i % 5 == 0 else "") + "word " * (10 + i % 7)) for i in range(3000)))
    described = docs.select(*mixing.description()).cache()
    powers = {"source": 0.5, "lang": 0.7, "topic": 0.8}
    rows = mixing.with_sampling(described, mixing.sampling_shares(described, powers, 0.4)).toPandas().fillna("none")
    assert len(rows) == 3000 and rows.probability.between(0, 1).all()
    total = rows.n_tokens.sum()
    for name, power in powers.items():
        target = rows.groupby(name).n_tokens.sum() ** power
        got = (rows.n_tokens * rows.probability).groupby(rows[name]).sum()
        assert np.allclose(got, target / target.sum() * 0.4 * total, rtol=0.02)
    drawn = rows[rows.selected].n_tokens.sum()
    assert drawn == pytest.approx(0.4 * total, rel=0.1)


def raked(weights, tokens, targets, rounds=500):
    """Plain raking of a small matrix, no cell over its tokens."""
    for _ in range(rounds):
        for axis, target in enumerate(targets):
            sums = weights.sum(axis=1 - axis, keepdims=True)
            weights = np.minimum(tokens, weights * np.expand_dims(target, 1 - axis) / np.where(sums > 0, sums, 1))
    return weights


def test_mixing_to_given_weights(spark, monkeypatch):
    monkeypatch.setattr(mixing, "TOLERANCE", 1e-6)
    tokens = np.array([[900, 50, 0], [300, 400, 20], [80, 10, 600]])
    rows = [(f"s{i}" if i else None, f"l{j}", int(tokens[i, j])) for i in range(3) for j in range(3)]
    described = spark.createDataFrame([(*r, "dropped") for r in rows], "source string, lang string, n_tokens long, extra string")
    targets = {"source": {None: 1, "s1": 2, "s2": 1}, "lang": {"l0": 0.5, "l1": 0.3, "l2": 0.2, "none": 0}}
    got = {(r.source, r.lang): r.share for r in mixing.sampling_shares(described, targets, 0.4).collect()}
    kept = 0.4 * tokens.sum()
    want = raked(tokens * 0.4, tokens, [kept * np.array([1, 2, 1]) / 4, kept * np.array([0.5, 0.3, 0.2])])
    for n, (source, lang, size) in enumerate(rows):
        assert got[source, lang] == pytest.approx(want.flat[n] / size if size else 0.4, abs=1e-3)


def test_mixing_to_weights_out_of_reach(spark, caplog):
    described = spark.createDataFrame([("a", 100), ("b", 900), ("c", 500)], "source string, n_tokens long")
    shares = {r.source: r.share for r in mixing.sampling_shares(described, {"source": {"a": 1, "b": 1}}, 0.5).collect()}
    assert shares == {"a": 1, "b": pytest.approx(375 / 900), "c": 0} and "can't all be met" in caplog.text
    caplog.clear()
    only = spark.createDataFrame([("a", "x", 100), ("b", "y", 100)], "source string, lang string, n_tokens long")
    shares = mixing.sampling_shares(only, {"source": {"a": 1}, "lang": {"y": 1}}, 0.5).collect()
    assert {r.share for r in shares} == {0} and "can't all be met: 100.0%" in caplog.text
    with pytest.raises(ValueError, match="source"):
        mixing.sampling_shares(described, {"source": {"d": 1}})


def test_mixing_by_a_topic_column(documents):
    docs = documents(*((i, "word " * 10) for i in range(400))).withColumn("subject", F.when(F.col("doc_id") % 4 == 0, "law"))
    kept = mixing.mixed(docs, {"topic": {"law": 1}}, 0.25, F.col("subject"))
    assert {r.doc_id for r in kept.collect()} == set(range(0, 400, 4))


def test_mixing_of_odd_documents(odd_documents):
    mixed = mixing.mixed(odd_documents, kept_share=1.0)
    assert mixed.columns == odd_documents.columns and mixed.count() <= 8
    assert mixing.mixed(odd_documents.limit(0)).count() == 0


def check_places(rows):
    places = {}
    for r in rows:
        places.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_shards_are_even_and_grow_by_moving_slots(spark, documents):
    docs = documents(*((i, "x" * (i * 37 % 500)) for i in range(6000)))
    maps = new_work_dir(spark, "maps")
    rows = sharding.reshard(docs, 4, maps, slots=256).collect()
    check_places(rows)
    loads = [sum(r.size for r in rows if r.shard == s) for s in range(4)]
    assert max(loads) < 1.01 * min(loads)
    assert {r.doc_id: r.shard for r in sharding.reshard(docs, 4, maps, slots=256).collect()} == {r.doc_id: r.shard for r in rows}
    grown = {r.doc_id: r.shard for r in sharding.reshard(docs, 5, maps, slots=256).collect()}
    moved = [r for r in rows if grown[r.doc_id] != r.shard]
    assert moved and len(moved) < 0.3 * len(rows)
    fewer = sharding.reshard(docs, 3, maps, slots=256)
    assert fewer.agg(F.max("shard")).first()[0] == 2
    versions = spark.read.parquet(maps).groupBy("version").count().collect()
    assert {r.version: r["count"] for r in versions} == {1: 256, 2: 256, 3: 256, 4: 256}


def test_stored_documents_move_to_one_more_shard(spark, tables):
    maps = new_work_dir(spark, "maps")
    before, after = ({r.doc_id: r.shard for r in jobs.document_shards(spark, tables, n, maps).collect()} for n in (40, 41))
    assert set(after.values()) == set(range(41))
    assert sum(after[i] != shard for i, shard in before.items()) < 0.2 * len(before)


def test_shards_of_odd_documents(spark, odd_documents):
    rows = sharding.reshard(odd_documents, 3, new_work_dir(spark, "maps")).collect()
    check_places(rows)
    assert len(rows) == 8 and {(r.size, r.text_crc32) for r in rows if r.doc_id == 1} == {(16, 0)}
    assert sharding.with_shard(odd_documents, 3).columns[:-1] == odd_documents.drop("shard").columns
    assert sharding.reshard(odd_documents.limit(0), 3, new_work_dir(spark, "maps")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pipeline_keeps_columns_and_only_drops_rows(spark, tables, scale):
    folder = tables.replace("sf0.01", scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    final = corpus_pipeline.run(spark, folder)
    assert final.columns == [*docs.columns, "shard"]
    assert final.drop("shard").exceptAll(docs).count() == 0 and 0 < final.count() < docs.count()


def test_every_stage_takes_an_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
