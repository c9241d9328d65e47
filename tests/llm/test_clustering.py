import hashlib
import math
import random

import numpy as np

from tradeflow.llm import clustering


def plain_clusters(vectors, clusters, rounds):
    """Every vector against every centroid, in Python integers."""
    kept = {i: [math.floor(256 * x) for x in v] for i, v in vectors}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for v in kept.values():
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [
            [sum(column) // len(members[n]) for column in zip(*members[n])] if n in members else c for n, c in enumerate(centroids)
        ]
    return {i: nearest(v) for i, v in kept.items()}, centroids


def test_clusters_equal_an_exhaustive_search(spark):
    draw = random.Random(5)
    vectors = [(i, [draw.choice([-0.5, 0.0, 0.25, 1.0]) + draw.random() / 50 for _ in range(6)]) for i in range(300)]
    vectors += [(1000 + i, [0.25] * 6) for i in range(150)]
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    as_float = [(i, [float(np.float32(x)) for x in v]) for i, v in vectors]
    found = clustering.clustered(rows, clusters=9, rounds=3, components=6).collect()
    expected, centroids = plain_clusters(as_float, 9, 3)
    assert {r.vec_id: (r.distance, r.cluster) for r in found} == expected
    assert {r.inertia for r in found} == {sum(d for d, _ in expected.values())}
    for r in found:
        assert r.cluster_inertia == sum(d for d, c in expected.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_ties_go_to_the_smaller_number():
    index = clustering.CentroidIndex(np.array([[4, 0], [0, 4], [0, 4], [2, 2]]))
    number, distance = index.nearest(np.array([[0, 4], [4, 4], [0, 0], [3, 1]]))
    assert number.tolist() == [1, 3, 3, 0]
    assert distance.tolist() == [0, 8, 8, 2]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 1.0], "x"), (1, [0.5, 1.0], "x"), (None, [0.5, 1.0], None), (2, [nan, 0.0], "x"), (3, [inf, 0.0], "x")]
    rows += [(4, [1.0], "x"), (5, None, "x"), (6, [None, 1.0], "x"), (7, [], "x"), (8, [1e30, 0.0], "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string")
    found = clustering.clustered(vectors, clusters=40, rounds=2, components=2).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.distance, r.inertia) for r in found) == [(0, 0, 0, 0), (1, 0, 0, 0), (1, 0, 0, 0)]
    assert clustering.clustered(vectors.limit(0), components=2).count() == 0
