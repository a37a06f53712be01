import numpy as np
from pyspark.sql import functions as F

from encore.llm import ann


def test_recall_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ann, "BLOCK_VECTORS", 1000)
    rng = np.random.default_rng(0)
    data = rng.standard_normal((3000, 32)) + 2 * rng.standard_normal((40, 32))[rng.integers(0, 40, 3000)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = ann.nearest_neighbours(rows, F.col("id") % 50 == 0).toPandas()
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        cosines = unit @ unit[q]
        cosines[q] = -2
        own = found[found.query_id == q].sort_values("rank")
        assert list(own["rank"]) == [1, 2, 3, 4, 5]
        assert np.allclose(own.score, cosines[own.vec_id], atol=1e-12) and (np.diff(own.score) <= 0).all()
        hits += len(set(own.vec_id) & set(np.argsort(-cosines)[:5]))
    assert hits >= 0.9 * 5 * 60


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (3, [2.0, 0.0]), (2, [5.0, 0.0]), (1, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (9, []), (None, [1.0, 1.0]), (3, [2.0, 0.0]), (10, [1.0, 0.0, 0.0]), (11, [1e300, 0.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string")
    got = ann.nearest_neighbours(table, F.col("id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 11, 1.0), (0, 4, 1, 0.0)]
    assert ann.nearest_neighbours(table.limit(0), F.col("id") == 0).count() == 0
