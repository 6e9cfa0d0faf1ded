import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import exact_search

LONG = 2 ** 63


def _plain(rows, asks, k, scale=1024):
    """Every query against every row in whole numbers of any size."""
    def usable(v):
        return v is not None and all(x is not None and math.isfinite(x) for x in v)

    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if i is not None and usable(v)]
    queries = {}
    for i, v in whole:
        if asks(i):
            queries[i] = min(v, queries.get(i, v))
    out = []
    for q, a in queries.items():
        scored = sorted((-max(-LONG, min(LONG - 1, sum(x * y for x, y in zip(a, b)))), i) for i, b in whole if i != q)
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def _found(df, asks, k):
    return sorted(tuple(r) for r in exact_search.exact_neighbours(df, asks, k).collect())


@pytest.mark.parametrize("block", [7, 64, 8192])
def test_against_comparing_all(spark, monkeypatch, block):
    monkeypatch.setattr(exact_search, "BLOCK", block)
    monkeypatch.setattr(exact_search, "STEP", 16)
    monkeypatch.setattr(exact_search, "QUERIES", 5)
    monkeypatch.setattr(exact_search, "LANE", 2)
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=6) * rng.choice([0.01, 1, 3], p=[0.5, 0.4, 0.1])]) for i in range(300)]
    rows += [(i, [1.0, 0.5, 0.0, 0.0, 0.0, 0.0]) for i in range(300, 360)]  # ties
    rows += [(400, [0.0] * 6), (410, [2.0, 1.0]), (420, []), (430, None), (440, [1.0, None]), (450, [float("nan")] * 6),
             (None, [1.0] * 6), (460, [float("-inf")] * 6), (20, [9.0] * 6), (20, [0.5] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("length", F.lit("x"))
    assert _found(df, F.col("vec_id") % 10 == 0, 7) == _plain(rows, lambda i: i % 10 == 0, 7)


def test_scores_beyond_floating_point(spark):
    rows = [(i, [1e5 * i + 0.25, 3e5, -7e4 * i]) for i in range(1, 12)] + [(20, [1e200, -1e200, 1.0]), (21, [1e12, 1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert _found(df, F.lit(True), 4) == _plain(rows, lambda i: True, 4)


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in exact_search.exact_neighbours(df, F.col("vec_id") == 1, 10).collect()] == [(1, 1, 2, 11 * 1024 ** 2)]
    assert exact_search.exact_neighbours(df.limit(0), F.lit(True), 10).collect() == []
    assert exact_search.exact_neighbours(df, F.lit(None).cast("boolean"), 10).collect() == []


def test_bounds_spare_most_products(spark):
    rng = np.random.default_rng(1)
    ids, vectors = np.arange(4000), np.floor(1024 * rng.normal(size=(4000, 16)) * np.geomspace(3, 0.05, 16))
    vectors[2000:] = np.floor(vectors[2000:] / 50)
    search = exact_search.Search(ids[:20], vectors[:20], np.full(20, -np.inf), np.eye(16), 6, 10)
    search.visit(ids[:1000], vectors[:1000])
    assert search.visit(ids[1000:], vectors[1000:]) < 0.1 * 20 * 3000


def test_test_table(spark, data_root):
    vectors = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    ids, matrix = np.array([i for i, _ in rows]), np.floor(1024 * np.array([v for _, v in rows], float)).astype(np.int64)
    want = []
    for q in np.flatnonzero(ids % 100 == 0):
        scores = matrix @ matrix[q]
        first = [i for i in np.lexsort((ids, -scores)) if i != q][:10]
        want += [(ids[q], rank + 1, ids[i], scores[i]) for rank, i in enumerate(first)]
    assert sorted(tuple(r) for r in exact_search.run_exact_search(spark, f"{data_root}/sf0.1").collect()) == sorted(want)
