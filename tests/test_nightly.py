"""The nightly run publishes tested tables only and keeps what was published before."""

from __future__ import annotations

import datetime as dt

from carelake.plans import nightly
from carelake.sources.schemas import SOURCE_SCHEMAS


def _write(spark, folder, name, rows):
    schema = SOURCE_SCHEMAS[name]
    names = schema.fieldNames()
    spark.createDataFrame([tuple({**dict.fromkeys(names), **row}[n] for n in names) for row in rows], schema).write.mode(
        "overwrite").parquet(f"{folder}/{name}.parquet")


def test_a_failed_test_keeps_the_last_published_version(spark, tmp_path):
    source, home, day = f"{tmp_path}/in", f"{tmp_path}/home", dt.date(2024, 1, 1)
    for name in SOURCE_SCHEMAS:
        _write(spark, source, name, [])
    # Made-up patients for the test.
    _write(spark, source, "patients", [{"pat_id": "A", "loaded_at": day}])

    def run():
        return {r.table_name: (r.failed_tests, r.published, r.n_rows)
                for r in nightly.run_nightly_registry(spark, source, day, home).collect()}

    first = run()
    assert first["stage_patients"] == (0, True, 1) and first["treatment_appointments"] == (0, True, 0)
    assert first["clinic_count_cube"] == (0, True, 1)

    _write(spark, source, "patients", [{"pat_id": p, "loaded_at": day} for p in ("A", "B", "B")])
    _write(spark, source, "bridge_enrollment", [{"pat_id": "A", "enroll_status_name": "Lost", "loaded_at": day}])
    second = run()
    assert second["stage_patients"] == (1, False, 1) and second["treatment_appointments"] == (2, False, 0)
    assert second["link_death_records"] == (0, True, 0)
    assert spark.read.parquet(f"{home}/published/stage_patients").count() == 1

    _write(spark, source, "patients", [{"pat_id": p, "loaded_at": day} for p in ("A", "B")])
    third = run()
    assert third["stage_patients"] == (0, True, 2) and third["treatment_appointments"] == (1, False, 0)
