from hashlib import sha256

import numpy as np

from daytide.llm.centroids import cluster


def _plain(rows, k, rounds):
    """The same clustering by comparing all vectors with all centroids."""
    vectors = np.floor(np.array([v for _, v in rows], float) * 256).astype(np.int64)
    order = sorted(range(len(rows)), key=lambda i: (sha256(f"2:{rows[i][0]}".encode()).hexdigest(), vectors[i].tolist()))
    centroids = vectors[order[:k]].copy()
    for last in range(rounds + 1):
        apart = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        if last == rounds:
            return nearest, apart.min(axis=1), centroids
        for c in set(nearest.tolist()):
            mine = vectors[nearest == c]
            centroids[c] = [int(x) // len(mine) for x in mine.sum(axis=0)]


def test_equals_a_plain_comparison(spark):
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(9, 8))
    data = middles[rng.integers(0, 9, 900)] + rng.normal(size=(900, 8)) * 0.2
    data[100:300] = data[100]
    data[300:330] = np.round(data[300:330])
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    rows += rows[:20]
    found = cluster(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3), size=8, k=12, rounds=4).collect()
    nearest, distance, centroids = _plain(rows, 12, 4)
    expected = sorted(zip((i for i, _ in rows), nearest.tolist(), distance.tolist(), strict=True))
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == expected
    for r in found:
        assert (r.inertia, r.cluster_inertia) == (distance.sum(), distance[nearest == r.cluster].sum())
        assert r.centroid == centroids[r.cluster].tolist()


def test_vectors_that_take_no_part(spark):
    odd = [(1, [1.0, 2.0]), (2, [1.0, None]), (3, None), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [1.0]), (7, [1e30, 0.0]), (None, [0.0, 0.0]), (8, [])]
    table = spark.createDataFrame([(*row, 7) for row in odd], "vec_id long, embedding array<float>, cluster int")
    rows = cluster(table, size=2, k=5).collect()
    assert {(r.vec_id, r.distance, r.inertia) for r in rows} == {(1, 0, 0), (None, 0, 0)}
    assert cluster(table.limit(0), size=2).count() == 0
