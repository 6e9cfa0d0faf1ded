"""The bucketed as-of join and sequence operators against brute-force answers.

Inputs are random but seeded, with repeated times, NULL keys, NULL times and
one key holding most rows, so both the in-bucket and the carried parts of
each operator are exercised.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from carelake.operators.ordering import number_rows
from carelake.operators.timeline import asof_join, running_aggregate

BASE = dt.datetime(2020, 1, 1)


def _rows(seed: int, n: int, with_payload: bool):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = rnd.choice(["hot"] * 6 + ["a", "b", None])
        ts = None if rnd.random() < 0.05 else BASE + dt.timedelta(hours=rnd.randrange(0, 24 * 40, 6))
        out.append((key, ts, i, rnd.choice(["x", "y", None])) if with_payload else (key, ts, i))
    return out


def _brute_backward(left, right, strict):
    res = {}
    for k, ts, i in left:
        best = None
        for rk, rts, j, p in right:
            if k is None or ts is None or rk != k or rts is None:
                continue
            if (rts < ts) if strict else (rts <= ts):
                cand = (rts, j, p)
                best = cand if best is None or cand > best else best
        res[i] = best
    return res


def _brute_forward(left, right, strict):
    res = {}
    for k, ts, i in left:
        best = None
        for rk, rts, j, p in right:
            if k is None or ts is None or rk != k or rts is None:
                continue
            if (rts > ts) if strict else (rts >= ts):
                best = rts if best is None or rts < best else best
        res[i] = best
    return res


@pytest.mark.parametrize("seed,strict,bucket", [(1, True, "day"), (2, False, "day"), (3, True, "week"),
                                                (4, True, "hour")])
def test_asof_backward_matches_brute_force(spark, seed, strict, bucket):
    left = _rows(seed, 120, False)
    right = _rows(seed + 100, 160, True)
    ldf = spark.createDataFrame(left, "k string, ts timestamp_ntz, i long")
    rdf = spark.createDataFrame(right, "k string, rts timestamp_ntz, j long, p string")
    got = asof_join(ldf, rdf, ["k"], "ts", "rts", F.struct("rts", "j", "p"), "found",
                    strict=strict, bucket=bucket).collect()
    want = _brute_backward(left, right, strict)
    assert len(got) == len(left)
    for r in got:
        found = None if r.found is None else (r.found.rts, r.found.j, r.found.p)
        assert found == want[r.i], r


@pytest.mark.parametrize("seed,strict", [(5, True), (6, False)])
def test_asof_forward_matches_brute_force(spark, seed, strict):
    left = _rows(seed, 120, False)
    right = _rows(seed + 100, 160, True)
    ldf = spark.createDataFrame(left, "k string, ts timestamp_ntz, i long")
    rdf = spark.createDataFrame(right, "k string, rts timestamp_ntz, j long, p string")
    got = asof_join(ldf, rdf, ["k"], "ts", "rts", F.col("rts"), "found", direction="forward",
                    strict=strict).collect()
    want = _brute_forward(left, right, strict)
    assert {r.i: r.found for r in got} == want


def test_sequence_number_matches_row_number(spark):
    rows = [r for r in _rows(7, 300, False) if r[0] is not None and r[1] is not None]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, i long")
    got = {r.i: r.seq for r in number_rows(df, ["k"], [F.col("ts"), F.col("i")], "seq").collect()}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        for n, r in enumerate(ordered, 1):
            assert got[r[2]] == n


def test_descending_sequence(spark):
    rows = [r for r in _rows(8, 200, False) if r[0] is not None and r[1] is not None]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, i long")
    got = {r.i: r.seq for r in number_rows(df, ["k"], [F.col("ts").desc(), F.col("i").desc()],
                                               "seq").collect()}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]), reverse=True)
        for n, r in enumerate(ordered, 1):
            assert got[r[2]] == n


def test_running_max_exclusive(spark):
    rows = [r for r in _rows(9, 200, False) if r[0] is not None and r[1] is not None]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, i long")
    got = {r.i: r.prev for r in running_aggregate(df, ["k"], "ts", [F.col("ts"), F.col("i")], F.col("i"),
                                                  "max", "prev", include_current=False).collect()}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        best = None
        for r in ordered:
            assert got[r[2]] == best
            best = r[2] if best is None else max(best, r[2])


def test_busy_day_is_split_and_results_do_not_change(spark):
    from carelake.operators.timeline import bucket_column

    rnd = random.Random(21)
    day = dt.datetime(2021, 6, 1)
    left = [("hot", day + dt.timedelta(minutes=rnd.randrange(0, 600)), i) for i in range(200)]
    left += [("cold", day + dt.timedelta(days=rnd.randrange(0, 5)), 200 + i) for i in range(20)]
    right = [("hot", day + dt.timedelta(minutes=rnd.randrange(0, 600)), 1000 + j, rnd.choice(["x", None]))
             for j in range(200)]
    right += [("cold", day + dt.timedelta(days=rnd.randrange(0, 5), hours=3), 2000 + j, "c") for j in range(20)]
    ldf = spark.createDataFrame(left, "k string, ts timestamp_ntz, i long")
    rdf = spark.createDataFrame(right, "k string, rts timestamp_ntz, j long, p string")

    assert bucket_column(ldf, "ts").where("k = 'hot'").select("_bucket").distinct().count() == 10

    split = asof_join(ldf, rdf, ["k"], "ts", "rts", F.struct("rts", "j", "p"), "found")
    whole = asof_join(ldf, rdf, ["k"], "ts", "rts", F.struct("rts", "j", "p"), "found", bucket="year")
    as_map = lambda df: {r.i: (None if r.found is None else tuple(r.found)) for r in df.collect()}
    got = as_map(split)
    assert got == as_map(whole)
    want = _brute_backward(left, right, True)
    assert got == want
    numbered = number_rows(ldf, ["k"], [F.col("ts"), F.col("i")], "seq")
    for key in ("hot", "cold"):
        ordered = sorted((r for r in left if r[0] == key), key=lambda r: (r[1], r[2]))
        seqs = {r.i: r.seq for r in numbered.where(F.col("k") == key).collect()}
        assert [seqs[r[2]] for r in ordered] == list(range(1, len(ordered) + 1))


def test_building_a_lookup_starts_no_job(spark):
    df = spark.range(10).select(F.lit("a").alias("k"), F.timestamp_seconds("id").cast("timestamp_ntz").alias("ts"), "id")
    spark.sparkContext.setJobGroup("timeline-plan", "planning only")
    asof_join(df, df.withColumnRenamed("ts", "rts"), ["k"], "ts", "rts", F.struct("rts", "id"), "found")
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("timeline-plan")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
