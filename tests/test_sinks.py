"""Key-bucketed upsert: replacement by key, NULL keys and idempotence."""

from __future__ import annotations

from carelake.sources.sinks import merge_by_key, upsert_keyed_table, write_keyed_table


def test_upsert_replaces_keys_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "t")
    stored = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "n")], "k long, v string")
    write_keyed_table(stored, path, "k", 8)
    batch = spark.createDataFrame([(1, "new"), (1, "new"), (1, "other"), (3, "c"), (None, "n"), (None, "m")],
                                  "k long, v string")
    first = sorted(map(tuple, upsert_keyed_table(spark, path, batch, "k", 8).collect()), key=repr)
    assert first == sorted([(1, "new"), (1, "other"), (2, "b"), (3, "c"), (None, "n"), (None, "m")], key=repr)
    second = sorted(map(tuple, upsert_keyed_table(spark, path, batch, "k", 8).collect()), key=repr)
    assert second == first


def test_merge_keeps_repeats_of_untouched_keys(spark):
    stored = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k long, v string")
    batch = spark.createDataFrame([(2, "z")], "k long, v string")
    assert sorted(map(tuple, merge_by_key(stored, batch, "k").collect())) == [(1, "a"), (1, "a"), (2, "z")]


def test_year_partitioned_sink_replaces_every_year(spark, tmp_path):
    from carelake.sources.sinks import read_partitioned, sink_year_partitioned

    path = str(tmp_path / "t")
    sink_year_partitioned(spark.createDataFrame([(1, 2020), (2, 2021)], "k long, year int"), path)
    sink_year_partitioned(spark.createDataFrame([(3, 2021)], "k long, year int"), path)
    assert sorted(map(tuple, read_partitioned(spark, path).select("k", "year").collect())) == [(3, 2021)]


def _model_merge(stored, batch):
    """Plain-Python statement of the upsert rules."""
    batch_rows = sorted(set(batch), key=repr)
    batch_keys = {k for k, _ in batch_rows if k is not None}
    kept = [r for r in stored if r[0] is None or r[0] not in batch_keys]
    stored_unkeyed = {r for r in stored if r[0] is None}
    added = [r for r in batch_rows if r[0] is not None]
    added += [r for r in batch_rows if r[0] is None and r not in stored_unkeyed]
    return sorted(kept + added, key=repr)


def test_merge_matches_model_on_random_rows(spark):
    import random

    rnd = random.Random(17)
    for trial in range(4):
        stored = [(rnd.choice([1, 2, 3, 4, None]), rnd.choice(["a", "b", None])) for _ in range(25)]
        batch = [(rnd.choice([2, 4, 5, None]), rnd.choice(["a", "c", None])) for _ in range(12)]
        s_df = spark.createDataFrame(stored, "k long, v string")
        b_df = spark.createDataFrame(batch, "k long, v string")
        merged = merge_by_key(s_df, b_df, "k")
        got = sorted(map(tuple, merged.collect()), key=repr)
        assert got == _model_merge(stored, batch), trial
        again = sorted(map(tuple, merge_by_key(merged, b_df, "k").collect()), key=repr)
        assert again == got, trial


def test_failed_rewrite_keeps_the_old_table(spark, tmp_path):
    import pytest
    from pyspark.sql import functions as F

    from carelake.sources.sinks import read_if_stored, sink_parquet

    path = str(tmp_path / "table")
    assert read_if_stored(spark, path) is None
    sink_parquet(spark.range(5), path)
    with pytest.raises(Exception, match="broken"):
        sink_parquet(spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).alias("id")), path)
    assert spark.read.parquet(path).count() == 5
    sink_parquet(spark.read.parquet(path).where("id > 2"), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [3, 4]


def test_failure_at_the_swap_keeps_a_whole_table(spark, tmp_path, monkeypatch):
    import pytest

    from carelake.sources import sinks

    path, rename = str(tmp_path / "table"), sinks.rename

    def rows(at=path):
        return sorted(r.id for r in spark.read.parquet(at).collect())

    sinks.sink_parquet(spark.range(3), path)
    sinks.sink_parquet(spark.range(4), path)
    assert rows() == [0, 1, 2, 3] and rows(sinks.previous_version(path)) == [0, 1, 2]

    def refuse(session, source, target):
        if source == sinks.previous_version(path):
            raise OSError("storage is away")
        rename(session, source, target)

    monkeypatch.setattr(sinks, "rename", refuse)
    with pytest.raises(OSError, match="away"):
        sinks.sink_parquet(spark.range(9), path)
    assert rows() == [0, 1, 2, 3]
    monkeypatch.undo()

    # A driver lost after the first rename, and one lost after the second.
    rename(spark, path, path + "__swap")
    assert sorted(r.id for r in sinks.read_if_stored(spark, path).collect()) == [0, 1, 2, 3]
    rename(spark, path, path + "__swap")
    rename(spark, sinks.previous_version(path), path)
    sinks.settle(spark, path)
    assert rows() == list(range(9)) and rows(sinks.previous_version(path)) == [0, 1, 2, 3]


def test_refresh_computes_its_input_once_and_counts_it(spark, tmp_path):
    from pyspark.sql import functions as F

    from carelake.sources.sinks import read_partitioned, refresh_partitions

    path, reads = str(tmp_path / "t"), spark.sparkContext.accumulator(0)

    def seen(x):
        reads.add(1)
        return x

    df = spark.range(100).select("id", F.udf(seen, "long")("id").alias("copy"), (2000 + F.col("id") % 3).cast("int").alias("year"))
    assert refresh_partitions(df, path, [2000, 2001, 2005]) == {2000: 34, 2001: 33, 2005: 0}
    assert reads.value <= 100
    assert read_partitioned(spark, path).count() == 67
    assert refresh_partitions(df.where("false"), path, [2001]) == {2001: 0}
    assert read_partitioned(spark, path).where("year = 2001").count() == 0


def test_recent_ids_leave_older_files_alone(spark, tmp_path):
    from carelake.sources.sinks import previous_version

    path = tmp_path / "t"
    write_keyed_table(spark.range(1000).selectExpr("id k", "'old' v"), str(path), "k", id_range=100)
    assert len(list(path.glob("key_range_100=*"))) == 10

    def files():
        return {f.relative_to(path): f.stat().st_mtime_ns for f in path.rglob("*.parquet")}

    before = files()
    batch = spark.createDataFrame([(950, "new"), (1005, "new"), (None, "new")], "k long, v string")
    for _ in range(2):
        rows = sorted(map(tuple, upsert_keyed_table(spark, str(path), batch, "k").collect()), key=repr)
        assert rows == sorted([(i, "new" if i == 950 else "old") for i in range(1000)] + [(1005, "new"), (None, "new")], key=repr)
    after = files()
    assert len([f for f in before if after.get(f) == before[f]]) == len([f for f in before if "=9" not in str(f)])
    assert len(after) == len(before) + 2

    # A driver lost while one group was swapped: the next reader finds the table whole.
    (path / "key_range_100=3").rename(f"{path}__swap~key_range_100=3")
    assert upsert_keyed_table(spark, str(path), batch.limit(0), "k").count() == 1002
    assert previous_version(str(path)).endswith("t__previous")
