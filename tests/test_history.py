"""Histories built from snapshots; all snapshots are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from carelake.plans.history import record_enrollment, record_snapshot

SCHEMA = "pat_id string, status string, score long"


def _day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_changes_returns_gaps_and_repeats(spark, tmp_path):
    path = str(tmp_path / "history")
    snapshots = [[("A", "on", None), ("B", "on", 1), ("C", None, None)],
                 [("A", "off", None), ("B", "on", 1), ("C", None, None)],
                 [("A", "on", None), ("C", None, 5)],
                 [("A", "on", None), ("B", "on", 1), ("C", None, 5), ("D", "on ", 0)]]
    for n, rows in enumerate(snapshots):
        stored = _rows(record_snapshot(spark, path, spark.createDataFrame(rows, SCHEMA), "pat_id", _day(n)))
    want = sorted([("A", "on", None, _day(0), _day(1)), ("A", "off", None, _day(1), _day(2)), ("A", "on", None, _day(2), None),
                   ("B", "on", 1, _day(0), _day(2)), ("B", "on", 1, _day(3), None), ("C", None, None, _day(0), _day(2)),
                   ("C", None, 5, _day(2), None), ("D", "on ", 0, _day(3), None)], key=repr)
    assert stored == want
    last = spark.createDataFrame(snapshots[-1], SCHEMA)
    assert _rows(record_snapshot(spark, path, last, "pat_id", _day(3))) == want
    with pytest.raises(ValueError, match="after"):
        record_snapshot(spark, path, last, "pat_id", _day(2))
    # A corrected snapshot of the same day: what it shows is as if the first one had never come.
    corrected = _rows(record_snapshot(spark, path, spark.createDataFrame(snapshots[2], SCHEMA), "pat_id", _day(3)))
    assert corrected == [r for r in want if r[3] != _day(3)]
    assert _rows(record_snapshot(spark, path, last.limit(0), "pat_id", _day(4))) == sorted(
        [r if r[4] else (*r[:4], _day(4)) for r in corrected], key=repr)


def test_random_snapshots_against_runs(spark, tmp_path):
    rng, path = random.Random(4), str(tmp_path / "history")
    shown = [{p: (rng.choice(["x", "y", None]), None) for p in "abcdefgh" if rng.random() < 0.8} for _ in range(6)]
    want = []
    for p in "abcdefgh":
        run = None
        for n, snapshot in enumerate(shown):
            if run and snapshot.get(p, "none") != run[1]:
                want.append((p, *run[1], run[0], _day(n)))
                run = None
            if p in snapshot and not run:
                run = (_day(n), snapshot[p])
        if run:
            want.append((p, *run[1], run[0], None))
    for n, snapshot in enumerate(shown):
        rows = spark.createDataFrame([(p, *v) for p, v in snapshot.items()], SCHEMA)
        stored = record_snapshot(spark, path, rows, "pat_id", _day(n))
    assert _rows(stored) == sorted(want, key=repr)


def test_enrollment_counts_with_its_current_row(spark, tmp_path):
    start = dt.datetime(2023, 1, 1)
    rows = [("A", "Enrolled", start, None, None), ("A", "Withdrawn", start + dt.timedelta(days=3), None, None), (None, "Enrolled", start, None, None)]
    enrollment = spark.createDataFrame(rows, "pat_id string, enroll_status_name string, enroll_start_dt timestamp_ntz, "
                                             "enroll_end_dt timestamp_ntz, loaded_at date")
    assert _rows(record_enrollment(spark, enrollment, _day(0), str(tmp_path / "h"))) == [
        ("A", "Withdrawn", start + dt.timedelta(days=3), None, _day(0), None)]
