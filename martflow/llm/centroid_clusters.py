"""K-means over integer vectors, exact and alike on any number of machines.

Each vector finds its nearest centroid by a threshold algorithm: for every dimension the
centroids stand in a list sorted by their value there, and the lists are walked outward
from the vector's own value.  Every centroid met is compared exactly.  A centroid not met
yet is at least as far as the walked distances of all dimensions together, so the walk
stops once these exceed the best exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.tables import stored

SCALE = 256
# Integers up to here keep every squared distance of up to 64 dimensions within 64 bits.
LARGEST = 1 << 27
_BEYOND = 1 << 29
_ROWS = 1024


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smaller one on a tie, and its squared distance."""
    n, (k, size) = len(vectors), centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    edge = np.full((1, size), 2 * _BEYOND)
    values = np.concatenate([-edge, np.take_along_axis(centroids, order, 0), edge])  # list place p stands in row p + 1
    order = np.concatenate([order[:1], order, order[-1:]])
    axes = np.arange(size)
    upper = np.stack([np.searchsorted(values[:, d], vectors[:, d]) for d in axes], 1)
    lower = upper - 1
    best, chosen = np.full(n, np.iinfo(np.int64).max), np.zeros(n, np.int64)
    met = np.zeros((n, k), bool)
    left = np.arange(n)
    while len(left):
        x, low, high = vectors[left], lower[left], upper[left]
        below, above = x - values[low, axes], values[high, axes] - x
        down = below <= above
        new = np.zeros((len(left), k), bool)
        new[np.arange(len(left))[:, None], order[np.where(down, low, high), axes]] = True
        new &= ~met[left]
        met[left] |= new
        i, c = np.nonzero(new)
        apart = x[i] - centroids[c]
        distances = np.full((len(left), k), np.iinfo(np.int64).max)
        distances[i, c] = np.einsum("ij,ij->i", apart, apart)
        pick = distances.argmin(1)
        found = distances[np.arange(len(left)), pick]
        better = (found < best[left]) | (found == best[left]) & (pick < chosen[left])
        best[left[better]], chosen[left[better]] = found[better], pick[better]
        lower[left], upper[left] = low - down, high + ~down
        more = ~met[left].all(1)
        frontier = np.minimum(below, above)[more]
        left = left[more]
        left = left[np.einsum("ij,ij->i", frontier, frontier) <= best[left]]
    return chosen, best


def _vectors(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    values = column.flatten().to_numpy().reshape(-1, size)
    for row in range(0, len(values), _ROWS):
        yield values[row:row + _ROWS]


def _assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance) of every vector."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [nearest_centroids(x, centroids) for x in _vectors(batch.column(1), centroids.shape[1])]
                clusters, distances = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(clusters.astype(np.int32)), pa.array(distances)],
                                                 ["vec_id", "cluster", "distance"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "vector").mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long")


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floor of the mean of their vectors; empty ones stay.

    Each task adds up its vectors; only one sum for each centroid and task is shuffled.
    """
    k, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for batch in batches:
            for x in _vectors(batch.column(0), size):
                clusters, _ = nearest_centroids(x, centroids)
                counts += np.bincount(clusters, minlength=k)
                np.add.at(sums, clusters, x)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "n", "sums"])

    parts = vectors.select("vector").mapInArrow(add_up, "cluster long, n long, sums array<long>")
    totals = parts.select("cluster", "n", F.posexplode("sums").alias("axis", "part")).groupBy("cluster", "axis").agg(
        F.sum("n").alias("n"), F.sum("part").alias("total"))
    moved = centroids.copy()
    for r in totals.collect():  # one row for each component of the centroids
        moved[r.cluster, r.axis] = r.total // r.n
    return moved


def cluster_vectors(vectors: DataFrame, size: int = 64, k: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """Assign every vector of ``size`` components to one of ``k`` centroids.

    ``vectors`` has ``vec_id`` and ``embedding`` (an array of numbers); other columns are
    ignored.  Vectors that are null, of another length, or hold null or non-finite
    components are left out.  A component x counts as floor(256 * x); beyond 2**27 the
    job fails, as distances would leave 64 bits.  The first centroids are the vectors with
    the smallest SHA-256 of ``<seed>:<vec_id>``; rows without an id come last.  With fewer
    vectors than ``k`` each starts a cluster.  Equal distances go to the smaller number.

    Returns one row per vector: ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances added up over the cluster and over all),
    and ``centroid``, the components of its centroid.  The vectors are stored once; a round
    reads them without a shuffle and moves k sums for each task.
    """
    values = F.col("embedding").cast("array<double>")
    vectors = vectors.select("vec_id", values.alias("embedding")).where(F.size("embedding") == size)
    vectors = vectors.where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = F.transform("embedding", lambda x: F.when(F.abs(x) < LARGEST // SCALE, F.floor(x * SCALE)).otherwise(
        F.raise_error(F.lit(f"a component is beyond {LARGEST // SCALE}"))).cast("long"))
    vectors = stored(vectors.select("vec_id", whole.alias("vector")), "integer-vectors")

    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(rank.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, size)
    if len(centroids):
        for _ in range(rounds):
            centroids = _moved(vectors, centroids)
    assigned = stored(_assigned(vectors, centroids), "vector-clusters")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()  # at most k rows
    total = sum(r.cluster_inertia for r in inertia)
    clusters = vectors.sparkSession.createDataFrame(
        [(r.cluster, r.cluster_inertia, total, centroids[r.cluster].tolist()) for r in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
