import math

import numpy as np
from pyspark.sql import functions as F

from carelake.llm import neighbours


def _exact(rows, k):
    out = {}
    for q, a in rows:
        if q % 20 == 0:
            near = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q)[:k]
            out[q] = [i for _, i in near]
    return out


def test_quantile():
    assert math.isclose(neighbours.chi_square_quantile(0.95, 8), 15.5073, abs_tol=1e-3)


def test_recall_and_order(spark, data_root):
    vectors = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = [(r.vec_id, np.array(r.embedding, float)) for r in vectors.collect()]
    matrix, ids = np.stack([v for _, v in rows]), np.array([i for i, _ in rows])
    got = {}
    for r in neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    hits = 0
    for q, vector in rows:
        if q % 20 == 0:
            scores = np.where(ids == q, -np.inf, matrix @ vector)
            hits += len({r.vec_id for r in got[q]} & set(ids[np.argsort(-scores)[:20]].tolist()))
            assert [r.rank for r in got[q]] == list(range(1, 21))
            assert all(math.isclose(r.score, scores[ids == r.vec_id][0], rel_tol=1e-9) for r in got[q])
    assert hits / (20 * len(got)) >= 0.95


def test_ties_lengths_and_unusable_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 4)]) for i in range(60)] + [(i, [1.0, 2.0, 2.0, 9.0]) for i in range(60, 300)]
    rows = [(i, v) for i, v in rows if any(v)]
    odd = [(1000, None), (1020, [0.0] * 4), (1040, [1.0, None, 2.0, 3.0]), (1060, [float("nan")] * 4), (1080, [1.0, 2.0]),
           (None, [1.0] * 4), (1100, [float("inf"), 0.0, 0.0, 1.0]), (1120, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("rank", F.lit("x"))
    got = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    want = _exact(rows, 5)
    assert set(got) == set(want) and sum(got[q] == want[q] for q in want) >= 0.9 * len(want)
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True), 5).collect() == []
    few = neighbours.nearest_neighbours(df.where("vec_id < 3"), F.lit(True), 5)
    assert few.count() == 6
