"""Merged charts and compared releases on hand-written rows."""

from __future__ import annotations

import datetime as dt

from carelake.plans import charts, jobs
from carelake.plans.releases import compare_releases
from carelake.session import table_path
from carelake.sources import schemas

# All patients and chart numbers below are made up for the tests.


def _frame(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple({**dict.fromkeys(names), **row}[n] for n in names) for row in rows], schema)


def test_every_table_moves_to_the_surviving_chart_and_a_second_run_changes_nothing(spark, tmp_path):
    day, source = dt.date(2024, 1, 1), str(tmp_path)
    rows = {name: [] for name in charts.CHART_TABLES}
    rows["registry_members"] = [{"pat_id": p, "pat_mrn_id": m, "registry_name": "r"} for p, m in (("C", 1), ("B", 1), ("B", 2), ("A", 2), ("D", 3))]
    rows["patients"] = [{"pat_id": "B", "pat_sex": "f", "loaded_at": day}, {"pat_id": "C", "pat_sex": "m", "language_nm": "English", "loaded_at": day},
                        {"pat_id": "E", "loaded_at": day}]
    rows["encounters"] = [{"pat_id": p, "pat_enc_csn_id": n, "loaded_at": day} for p, n in (("A", 1), ("B", 1), ("C", 2), (None, 3), ("D", 4), ("B", 1))]
    for name, table in rows.items():
        _frame(spark, schemas.SOURCE_SCHEMAS[name], table).write.parquet(f"{source}/{name}.parquet")

    def run(folder, target):
        got = jobs.run_merge_patient_charts(spark, folder, target).collect()
        home = table_path(spark, target)
        return ({r.pat_id: (r.pat_sex, r.language_nm, r.n_charts, r.n_encounters) for r in got}, home,
                {name: sorted(map(repr, spark.read.parquet(f"{home}/{name}.parquet").collect())) for name in charts.CHART_TABLES})

    first, home, stored = run(source, f"merged-{tmp_path.name}")
    assert first == {"A": ("f", "English", 2, 2), "E": (None, None, 1, 0)}
    moved = spark.read.parquet(f"{home}/encounters.parquet")
    assert sorted(((r.pat_id or ""), r.pat_enc_csn_id) for r in moved.collect()) == [("", 3), ("A", 1), ("A", 1), ("A", 1), ("A", 2), ("D", 4)]
    assert {tuple(r) for r in spark.read.parquet(f"{home}/chart_merges").collect()} == {("B", "A"), ("C", "A")}
    assert run(home, f"again-{tmp_path.name}")[2] == stored
    assert run(home, f"merged-{tmp_path.name}")[2] == stored


def test_releases_differ_by_row_and_column(spark):
    def release(rows):
        return spark.createDataFrame(rows, "id long, b string, a int")

    old = release([(1, "x", 1), (2, "x", None), (3, None, None), (4, "x", 1), (6, None, None)])
    new = release([(1, "x", 1), (2, "X", 2), (3, None, None), (4, None, 1), (5, None, None)])
    want = {(2, "changed", "b,a"), (4, "changed", "b"), (5, "added", None), (6, "removed", None)}
    assert {tuple(r) for r in compare_releases(old, new, "id").collect()} == want
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {tuple(r) for r in compare_releases(new, old, "id").collect()} == {(k, swap[c], names) for k, c, names in want}
    assert compare_releases(old, old, "id").collect() == []
