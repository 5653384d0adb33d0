"""Exact clustering of vectors around centroids, with Ptolemaic pivots.

Each vector keeps its distances to a few fixed pivots.  For pivots p and q, Ptolemy's
inequality gives a lower bound on the distance of a vector v and a centroid c:

    d(v, c) >= |d(v, p) d(c, q) - d(v, q) d(c, p)| / d(p, q)

A centroid whose bound lies above the distance already found is left out; the
others are compared exactly, in integers.  Bounds are lowered a little, so that
rounding never leaves out the nearest one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytide.session import cut_lineage

PIVOTS, ROWS = 6, 2048
#: Components beyond this take no part: squared distances then fit 64 bits.
LARGEST = 1 << 27


def _squares(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows and others, line by line."""
    apart = rows - others
    return np.einsum("ij,ij->i", apart, apart)


def _to_all(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distances of each row to each of a few points."""
    return np.sqrt(np.stack([_squares(rows, point) for point in points], axis=1).astype(float)) if len(points) else np.zeros((len(rows), 0))


class Pivots:
    """Pairs of fixed points and the lower bounds they give."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = np.unique(points, axis=0)[:PIVOTS]
        self.pairs = [(i, j) for i in range(len(self.points)) for j in range(i)]
        self.apart = _to_all(self.points, self.points)

    def bounds(self, rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """A lower bound for each row and centroid, from the distances of both to the pivots."""
        least = np.zeros((len(rows), len(centroids)))
        for p, q in self.pairs:
            products = np.outer(rows[:, p], centroids[:, q]), np.outer(rows[:, q], centroids[:, p])
            # The error of both products is far below a 10**12th of them.
            gap = np.abs(products[0] - products[1]) - 1e-12 * (products[0] + products[1])
            np.maximum(least, gap * (1 - 1e-12) / self.apart[p, q], out=least)
        return least


def assign(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and its squared distance; ties go to the smaller number."""
    bounds = pivots.bounds(to_pivots, _to_all(centroids, pivots.points))
    nearest = np.argmin(bounds, axis=1)
    distance = _squares(vectors, centroids[nearest])
    for number in np.argsort(bounds.sum(axis=0), kind="stable").tolist():
        at = np.flatnonzero(bounds[:, number] <= np.sqrt(distance.astype(float)) * (1 + 1e-12))
        found = _squares(vectors[at], centroids[number])
        better = (found < distance[at]) | ((found == distance[at]) & (number < nearest[at]))
        nearest[at[better]], distance[at[better]] = number, found[better]
    return nearest, distance


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(start, ROWS) for start in range(0, batch.num_rows, ROWS))


def _with_pivots(pivots: Pivots):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            far = _to_all(_matrix(batch.column("vector"), np.int64), pivots.points)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(far), pa.list_(pa.float64()))], ["vec_id", "vector", "far"])

    return run


def _sums(centroids: np.ndarray, pivots: Pivots):
    """One row for each centroid that a task's vectors are nearest to: their number and the sum of their components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in _batches(batches):
            vectors = _matrix(batch.column("vector"), np.int64)
            nearest, _ = assign(vectors, _matrix(batch.column("far"), float), centroids, pivots)
            counts += np.bincount(nearest, minlength=len(centroids))
            np.add.at(sums, nearest, vectors)
        used = np.flatnonzero(counts)
        parts = pa.array([[count, *line] for count, line in zip(counts[used].tolist(), sums[used].tolist(), strict=True)], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), parts], ["cluster", "parts"])

    return run


def _assigned(centroids: np.ndarray, pivots: Pivots):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            nearest, distance = assign(_matrix(batch.column("vector"), np.int64), _matrix(batch.column("far"), float), centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(nearest.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def cluster(vectors: DataFrame, size: int = 64, k: int = 40, rounds: int = 5, scale: int = 256, seed: int = 2) -> DataFrame:
    """Cluster ``vectors`` (vec_id, embedding) around ``k`` centroids in ``rounds`` rounds.

    Components are read as the integers ``floor(scale * x)``, so results are the same on
    any cluster.  The centroids start as the ``k`` vectors whose hashes of seed and vec_id
    come first; each round moves them to the mean of their nearest vectors, rounded
    down, and those without any stay.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia, centroid``: the number
    of the nearest centroid, the squared distance to it, its sums over the cluster and
    over all, and the final centroid.  Vectors that don't have ``size`` components, or
    hold null, infinite, NaN or huge ones (2**27 and more, scaled), take no part.
    Repeated rows count each; rows without a vec_id are clustered but start no
    centroid unless too few others are there.  With fewer than ``k`` vectors, each
    starts one.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    kept = vectors.filter(F.coalesce((F.size("embedding") == size) & fits, F.lit(False))).select(F.col("vec_id").cast("long"), scaled.alias("vector"))
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = kept.orderBy(first.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    if not start:
        nothing = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
        return vectors.sparkSession.createDataFrame([], nothing)
    centroids = np.array([row.vector for row in start], np.int64)
    pivots = Pivots(centroids)
    points = cut_lineage(kept.mapInArrow(_with_pivots(pivots), "vec_id long, vector array<long>, far array<double>"))
    for _ in range(rounds):
        parts = points.mapInArrow(_sums(centroids, pivots), "cluster int, parts array<long>")
        # At most k times size + 1 sums, however many vectors there are.
        totals = parts.select("cluster", F.posexplode("parts").alias("part", "value")).groupBy("cluster", "part").agg(F.sum("value").alias("value")).collect()
        sums = {(row.cluster, row.part): row.value for row in totals}
        for number in {row.cluster for row in totals}:
            centroids[number] = [sums[number, part + 1] // sums[number, 0] for part in range(size)]
    found = cut_lineage(points.mapInArrow(_assigned(centroids, pivots), "vec_id long, cluster int, distance long"))
    inertia = {row.cluster: row.total for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    facts = [(number, total, sum(inertia.values()), centroids[number].tolist()) for number, total in inertia.items()]
    known = vectors.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # One row for each of the k centroids.
    return found.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
