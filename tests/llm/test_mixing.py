import itertools
import math
import random

from carelake.llm import mixing


def test_quotas_share_the_excess_again():
    got = mixing.source_quotas({"b": 100, "a": 10, None: 900, "c": 990}, (5, 2, 1))
    # "a" weighs 5 but stops at 30; the rest is shared 2 : 1 : 5 among b, c and the unnamed source, b stops at 300.
    assert got["a"] == 30 and got["b"] == 300
    assert math.isclose(got[None] / got["c"], 5) and math.isclose(sum(got.values()), 2000)


def test_flow_is_cheapest():
    rnd = random.Random(4)
    for _ in range(30):
        sizes = {("a",): rnd.randrange(1, 4), ("b",): rnd.randrange(1, 4), ("a", "b"): rnd.randrange(1, 4)}
        quotas = {"a": rnd.randrange(0, 9), "b": rnd.randrange(0, 9)}
        best = None
        for u in itertools.product(*[range(3 * n + 1) for n in sizes.values()]):
            shared = min(u[2], max(0, quotas["a"] - u[0]) + max(0, quotas["b"] - u[1]))
            if u[0] > quotas["a"] or u[1] > quotas["b"] or shared < u[2]:
                continue
            cost = sum(min(max(x - k * n, 0), n) * c for x, n in zip(u, sizes.values()) for k, c in enumerate((0, 1, 3)))
            best = min(best or (0, 0), (-sum(u), cost)) if best else (-sum(u), cost)
        got = mixing.route_words(sizes, quotas)
        cost = sum(min(max(got[p] - k * n, 0), n) * c for p, n in sizes.items() for k, c in enumerate((0, 1, 3)))
        assert math.isclose(sum(got.values()), -best[0]) and math.isclose(cost, best[1])


def test_mix_comes_near_its_targets(spark, sf_dir):
    got = mixing.run_source_mix(spark, sf_dir).collect()
    assert sorted(got) == sorted(mixing.run_source_mix(spark, sf_dir).collect())
    by_target = {}
    for r in got:
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        by_target.setdefault((r.source_size, r.target), []).append(r)
    for (size, target), rows in by_target.items():
        assert sum(r.size for r in rows) == size
        assert abs(sum(r.taken for r in rows) - target) <= max(0.01 * target, min(r.size for r in rows) + 1)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "a b c", ["x", "y"], 1), (1, "a b c", ["y", "x", "x"], 2), (2, None, None, 3), (3, "", [], 4),
         (4, "w " * 50, ["x"], 5), (None, "q r", [None, "x"], 6)], "doc_id long, text string, sources array<string>, size int")
    got = mixing.mix_documents(docs).collect()
    assert len(got) == 6 and all(0 <= r.uses <= 3 for r in got)
    assert mixing.mix_documents(docs.limit(0)).collect() == []
