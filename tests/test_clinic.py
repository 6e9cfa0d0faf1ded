"""Clinic visit preparation and count cubes."""

from __future__ import annotations

from carelake.plans import clinic
from carelake.sources.schemas import CLINIC_VISITS


def _visits(spark, rows):
    return spark.createDataFrame(rows, CLINIC_VISITS)


def test_prepare_collapses_race_flags_by_priority(spark):
    # Made-up visits for the test.
    rows = [("P1", 1, "2019-08-22 00:00:00", "A", 1, None, 1, None),
            ("P2", 2, "2019-08-22", "A", None, None, None, None),
            ("P3", 3, None, None, 1, 1, 0, 1)]
    out = {r.pat_enc_csn_id: r for r in clinic.prepare_clinic_visits(_visits(spark, rows)).collect()}
    assert out[1].raceth == "NH White" and out[1].contact_date == "2019-08-22"
    assert out[2].raceth == "Unknown" and out[3].raceth == "NH Black" and out[3].contact_date is None


def test_cube_of_one_row_has_eight_rows(spark):
    prepared = clinic.prepare_clinic_visits(_visits(spark, [("P1", 1, "2019-08-22", "A", None, None, 1, None)]))
    out = clinic.clinic_count_cube(prepared).collect()
    assert len(out) == 8 and all(r.unique_patient_count == 1 for r in out)
    assert tuple(out[0]) == ("A", "NH White", 2019, 1) and tuple(out[-1]) == (None, None, None, 1)


def test_cube_of_empty_input_is_one_zero_row(spark):
    prepared = clinic.prepare_clinic_visits(_visits(spark, []))
    assert [tuple(r) for r in clinic.clinic_count_cube(prepared).collect()] == [(None, None, None, 0)]


def test_unique_patient_cube_marks_rollups(spark):
    rows = [("P1", 1, "2019-08-22", None, None, None, 1, None), ("P1", 2, "2019-09-22", None, None, None, 1, None)]
    out = clinic.clinic_unique_patient_cube(clinic.prepare_clinic_visits(_visits(spark, rows))).collect()
    levels = sorted(r.grouping_level for r in out if r.department_name is None)
    assert levels == list(range(8))
    total = [r for r in out if r.grouping_level == 7][0]
    assert (total.n_patients, total.n_visits) == (1, 2)


def test_monthly_counts_skip_dates_not_in_the_exact_form(spark):
    # Made-up visits for the test, with malformed date text.
    rows = [("P1", 1, "2020-01-05 00:00:00", "A", None, None, 1, None),
            ("P1", 2, "2020-01-20", "A", None, None, 1, None),
            ("P2", 3, "2020-1-5", "A", None, None, 1, None),
            ("P3", 4, "2020-02-30", "A", None, None, 1, None),
            (None, 5, "2020-01-07", "A", None, None, 1, None),
            ("P4", 6, None, "A", None, None, 1, None)]
    prepared = clinic.prepare_clinic_visits(_visits(spark, rows))
    out = [tuple(r) for r in clinic.clinic_monthly_patient_counts(prepared).collect()]
    import datetime as dt
    assert out == [("A", "NH White", dt.date(2020, 1, 1), 3, 1)]
    years = {r.contact_year for r in clinic.clinic_count_cube(prepared).collect()}
    assert years == {2020, None}
