"""Property tests on random rows: stay lengths and the clinic count cube."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

from carelake.functions.scalar import boundary_diff
from carelake.plans import clinic
from carelake.sources.schemas import CLINIC_VISITS

UNIT_SECONDS = {"minute": 60, "hour": 3600, "day": 86400}
EPOCH = dt.datetime(1970, 1, 1)


def _boundaries(unit: str, a: dt.datetime, b: dt.datetime) -> int:
    step = UNIT_SECONDS[unit]
    return int((b - EPOCH).total_seconds() // step) - int((a - EPOCH).total_seconds() // step)


def test_boundary_diff_matches_reference(spark):
    rnd = random.Random(11)
    base = dt.datetime(2019, 12, 31, 22, 0, 0)
    rows = []
    for _ in range(400):
        a = base + dt.timedelta(seconds=rnd.randrange(0, 3 * 86400))
        b = a + dt.timedelta(seconds=rnd.randrange(-2 * 86400, 2 * 86400))
        rows.append((a, b))
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    out = df.select("a", "b", *[boundary_diff(u, "a", "b").alias(u) for u in UNIT_SECONDS]).collect()
    for r in out:
        for unit in UNIT_SECONDS:
            assert r[unit] == _boundaries(unit, r.a, r.b), (unit, r.a, r.b)


def _brute_cube(rows):
    counts = Counter()
    for dept, race, year in rows:
        for keep in itertools.product([True, False], repeat=3):
            key = tuple(v if k else None for v, k in zip((dept, race, year), keep))
            counts[(key, keep)] += 1
    return sorted((k + (n,) for (k, _), n in counts.items()), key=repr)


def test_count_cube_matches_brute_force(spark):
    rnd = random.Random(5)
    visits, expected_rows = [], []
    for i in range(300):
        dept = rnd.choice(["A", "B", None])
        flags = [rnd.choice([1, 0, None]) for _ in range(4)]
        date = rnd.choice(["2019-03-04 00:00:00", "2020-11-30", "2021-1-5", None])
        visits.append((f"P{i % 40}", i, date, dept, *flags))
        hispanic, black, white, other = flags
        race = ("NH White" if white == 1 else "NH Black" if black == 1 else "NH Other" if other == 1
                else "Hispanic" if hispanic == 1 else "Unknown")
        day = None if date is None else date.split(" ")[0]
        year = int(day[:4]) if day is not None and len(day) == 10 else None
        expected_rows.append((dept, race, year))
    # Made-up visit rows for the test, including malformed date text.
    df = spark.createDataFrame(visits, CLINIC_VISITS)
    got = sorted((tuple(r) for r in clinic.clinic_count_cube(clinic.prepare_clinic_visits(df)).collect()), key=repr)
    assert got == _brute_cube(expected_rows)
