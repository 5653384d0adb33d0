import numpy as np
from pyspark.sql import functions as F

from daytide.llm import neighbours


def test_recall_and_scores_against_all_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET", 100)
    monkeypatch.setattr(neighbours, "BLOCK", 400)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 16)).astype("float32") * rng.uniform(0.5, 1.5, size=(3000, 1)).astype("float32")
    vectors[100:900] = vectors[100]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    rows = neighbours.nearest(table, F.col("vec_id") % 20 == 0, 10).collect()
    exact = vectors.astype(float)
    found = {}
    for r in rows:
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
        assert abs(r.score - exact[r.query_id] @ exact[r.vec_id]) < 1e-9
    hits = 0
    for q in range(0, 3000, 20):
        score = exact @ exact[q]
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -np.round(score, 9)))[:10].tolist()) & set(found[q].values()))
        assert sorted(found[q]) == list(range(1, 11))
    assert hits / 1500 >= 0.9


def test_vectors_that_take_no_part(spark):
    odd = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, None), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]),
           (7, [0.5, 0.5]), (7, [0.5, 0.5]), (None, [1.0, 1.0]), (8, [1.0])]
    table = spark.createDataFrame(odd, "vec_id long, embedding array<float>")
    rows = neighbours.nearest(table, F.lit(True), 20).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in rows] == [(0, 1, 1), (0, 2, 7), (1, 1, 0), (1, 2, 7), (7, 1, 0), (7, 2, 1)]
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0
