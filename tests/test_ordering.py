from collections import defaultdict

from pyspark.sql import functions as F

from carelake.operators.ordering import RANGE, number_rows, place_rows, running_totals


def test_totals_of_a_key_over_many_ranges(spark):
    rows = [("hot", 5, i % 7) for i in range(4000)] + [(f"k{i % 50}", i % 3, i) for i in range(500)] + [(None, 1, 2), (None, None, 3)]
    df = spark.createDataFrame(rows, "key string, at int, value int").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = place_rows(df, ["key"], [F.col("at").asc_nulls_first(), F.col("value")])
        assert placed.where("key = 'hot'").select(RANGE).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    got = running_totals(placed, ["key"], {"position": F.lit(1), "total": F.col("value")}).collect()
    want = defaultdict(list)
    for key, at, value in sorted(rows, key=lambda r: (r[0] or "", r[1] or 0, r[2])):
        want[key].append((len(want[key]) + 1, value + (want[key][-1][1] if want[key] else 0)))
    found = defaultdict(list)
    for r in got:
        found[r.key].append((r.position, r.total))
    assert {k: sorted(v) for k, v in found.items()} == want


def test_a_million_rows_of_one_moment_spread_over_tasks(spark):
    # Made-up events: one patient, one timestamp.
    df = spark.range(1_000_000).selectExpr("'A' pat_id", "timestamp_ntz'2024-05-01 10:00:00' at", "id % 10 kind")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = place_rows(df, ["pat_id"], [F.col("at"), F.col("kind")])
        ranges = placed.groupBy(RANGE).count().collect()
        assert len(ranges) > 1 and max(r["count"] for r in ranges) < 600_000
        numbered = number_rows(df, ["pat_id"], [F.col("at"), F.col("kind")], "n")
        assert numbered.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first()[:] == (1, 1_000_000, 1_000_000)
        assert numbered.where("kind = 0").agg(F.max("n")).first()[0] == 100_000
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
