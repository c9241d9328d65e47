"""Clusters of embedding vectors around centroids, in exact integer arithmetic.

The nearest centroid is found by an equal-average equal-variance search. With
``k`` components, means m and deviations s (the root of the summed squares about
the mean), the squared distance of two vectors is at least
``k * (m1 - m2)**2 + (s1 - s2)**2``. Centroids are tried outward from the
vector's own mean. The search ends when the first term alone is over the best
distance so far; a centroid whose whole bound is over it is passed by. Only the
others have their distance computed, in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.storage import staged

#: Components are fractions in steps of 1 / SCALE.
SCALE = 256
#: Vectors with a component this large are left out: their distances would not fit 64 bits.
TOO_LARGE = 2.0**20
#: Rounding of the bounds, which are floating-point numbers, never rejects a centroid.
SLACK = 1e-9
ROWS_AT_ONCE = 4096


def integer_vectors(vectors: DataFrame, components: int, column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``packed`` (little-endian 32-bit integers) of the usable vectors.

    Usable are vectors with exactly ``components`` components, none of them null,
    infinite, NaN or of ``TOO_LARGE`` in size. Component x becomes floor(256 * x).
    """
    x = F.transform(column, lambda v: v.cast("double"))
    usable = (F.size(column) == components) & F.forall(x, lambda v: F.coalesce(F.abs(v) < TOO_LARGE, F.lit(False)))
    whole = F.transform(x, lambda v: F.floor(v * SCALE).cast("int"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = np.ascontiguousarray(batch["whole"].flatten().to_numpy(zero_copy_only=False), dtype="<i4")
            width = 4 * components
            offsets = np.arange(0, width * (batch.num_rows + 1), width, dtype="<i4")
            packed = pa.BinaryArray.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(flat)])
            yield pa.RecordBatch.from_arrays([batch["vec_id"], packed], ["vec_id", "packed"])

    ids = F.col("vec_id").cast("long").alias("vec_id")
    return vectors.where(usable).select(ids, whole.alias("whole")).mapInArrow(pack, "vec_id long, packed binary")


def unpacked(packed: pa.Array, components: int) -> np.ndarray:
    """A batch of packed vectors as rows of 64-bit integers."""
    joined = b"".join(packed.to_pylist())
    return np.frombuffer(joined, dtype="<i4").reshape(-1, components).astype(np.int64)


class CentroidIndex:
    """Centroids in the order of their means, for exact nearest-centroid searches."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.sums, self.deviations = self._profile(centroids)

    @staticmethod
    def _profile(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = rows.sum(axis=1)
        about_mean = (rows * rows).sum(axis=1) - sums.astype(float) ** 2 / rows.shape[1]
        return sums, np.sqrt(np.maximum(about_mean, 0.0))

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each row's nearest centroid; ties go to the smaller number."""
        sums, deviations = self._profile(rows)
        apart = np.abs(sums[:, None] - self.sums[None, :])
        outward = np.argsort(apart, axis=1, kind="stable")
        best = np.full(len(rows), np.iinfo(np.int64).max)
        number = np.full(len(rows), len(self.centroids))
        open_rows = np.arange(len(rows))
        for step in range(len(self.centroids)):
            tried = outward[open_rows, step]
            by_mean = apart[open_rows, tried].astype(float) ** 2 / rows.shape[1] * (1 - SLACK)
            going_on = by_mean <= best[open_rows]
            open_rows, tried, by_mean = open_rows[going_on], tried[going_on], by_mean[going_on]
            if not len(open_rows):
                break
            by_both = by_mean + (deviations[open_rows] - self.deviations[tried]) ** 2 * (1 - SLACK) - 1
            left = by_both <= best[open_rows]
            some, tried = open_rows[left], tried[left]
            gap = rows[some] - self.centroids[tried]
            distance = np.einsum("ij,ij->i", gap, gap)
            better = (distance < best[some]) | ((distance == best[some]) & (tried < number[some]))
            best[some[better]], number[some[better]] = distance[better], tried[better]
        return number, best


def _assignments(batches: Iterator[pa.RecordBatch], index: CentroidIndex):
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            rows = unpacked(part["packed"], index.centroids.shape[1])
            yield part, rows, *index.nearest(rows)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: floor of the mean of their vectors. Tasks send sums, not vectors."""
    count, components = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((count, components + 1), dtype=np.int64)
        for _, rows, number, _ in _assignments(batches, CentroidIndex(centroids)):
            own = np.column_stack([np.ones(len(rows), dtype=np.int64), rows])
            order = np.argsort(number, kind="stable")
            found, starts = np.unique(number[order], return_index=True)
            totals[found] += np.add.reduceat(own[order], starts, axis=0)
        cluster, place = np.nonzero(totals)
        columns = {"cluster": cluster.astype("i4"), "place": place.astype("i4"), "total": totals[cluster, place]}
        yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})

    sums = vectors.mapInArrow(add_up, "cluster int, place int, total long").groupBy("cluster", "place")
    totals = np.zeros((count, components + 1), dtype=object)
    for row in sums.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        totals[row.cluster, row.place] = int(row.total)
    moved = centroids.copy()
    for cluster in np.flatnonzero(totals[:, 0]):
        moved[cluster] = [total // totals[cluster, 0] for total in totals[cluster, 1:]]
    return moved


def first_centroids(vectors: DataFrame, clusters: int, seed: int, components: int) -> np.ndarray:
    """The vectors with the smallest SHA-256 of ``seed:vec_id``; vectors without an id come last."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.orderBy(digest.asc_nulls_last(), "packed").limit(clusters).select("packed").collect()
    return unpacked(pa.array([bytes(r.packed) for r in chosen], pa.binary()), components)


def fit_centroids(vectors: DataFrame, clusters: int, rounds: int, seed: int, components: int) -> np.ndarray:
    """Centroids of packed ``vectors`` after ``rounds`` rounds; an empty cluster keeps its centroid."""
    centroids = first_centroids(vectors, clusters, seed, components)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(vectors, centroids)
    return centroids


def _of_cluster(values: list[str]) -> Column:
    return F.get(F.array(*map(F.lit, values)) if values else F.array().cast("array<string>"), F.col("cluster"))


def clustered(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, components: int = 64, column: str = "embedding"
) -> DataFrame:
    """Every usable vector with its cluster, from 0, and how well the clusters fit.

    ``vec_id``, ``cluster``, squared ``distance`` to the centroid,
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over
    all), and ``centroid_sha256`` of the centroid's components as text joined by
    commas. Repeated rows and rows without an id are clustered like any other. Fewer
    vectors than ``clusters`` make fewer clusters; no usable vector gives no rows.
    """
    packed = staged(integer_vectors(vectors, components, column), "integer-vectors")
    centroids = fit_centroids(packed, clusters, rounds, seed, components)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, number, distance in _assignments(batches, CentroidIndex(centroids)):
            columns = [part["vec_id"], pa.array(number.astype("i4")), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    assigned = staged(packed.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return assigned.select(
        "vec_id",
        "cluster",
        "distance",
        _of_cluster([str(inertia.get(i, 0)) for i in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        _of_cluster(digests).alias("centroid_sha256"),
    )
