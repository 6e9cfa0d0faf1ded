"""Data checks: uniqueness, NULLs, accepted values and freshness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carelake.operators import quality
from carelake.plans import data_quality


def test_unique_and_not_null(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "pat_id string")
    assert [tuple(r) for r in quality.check_unique(df, "pat_id").collect()] == [("a", 2)]
    assert quality.check_not_null(df, "pat_id").count() == 2


def test_accepted_values_reports_unlisted_but_not_null(spark):
    df = spark.createDataFrame([("Paused",), (None,), ("Enrolled",), ("enrolled",)], "enroll_status_name string")
    out = {r.enroll_status_name for r in data_quality.check_enrollment_status_values(df).collect()}
    assert out == {"Paused", "enrolled"}


def test_freshness_boundaries(spark):
    as_of = dt.date(2024, 3, 1)
    tables = {name: spark.createDataFrame([(as_of - dt.timedelta(days=d),)], "loaded_at date")
              for name, d in (("t29", 29), ("t30", 30), ("t31", 31))}
    tables["empty"] = spark.createDataFrame([], "loaded_at date")
    out = {r.table_name: r.status for r in data_quality.check_source_freshness(tables, as_of).collect()}
    assert out == {"t29": "pass", "t30": "pass", "t31": "error", "empty": "error"}


def test_null_profile_and_duplicates(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("  ", None), (None, 2)], "s string, n long")
    prof = {r.column_name: (r.n_rows, r.n_nulls, r.n_blank) for r in quality.null_profile(df, "t").collect()}
    assert prof == {"s": (4, 1, 1), "n": (4, 1, 0)}
    dup = quality.duplicate_rows(df, "t").collect()[0]
    assert (dup.n_rows, dup.n_distinct_rows, dup.n_repeated) == (4, 3, 1)


def test_quarantine_reasons_in_rule_order(spark):
    df = spark.createDataFrame(
        [(None, None, 2020, dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 1)),
         ("P", dt.datetime(2021, 1, 1), 2020, None, None),
         ("P", dt.datetime(2021, 1, 1), 2021, None, None)],
        "pat_id string, contact_date timestamp_ntz, year int, hosp_admsn_time timestamp_ntz, "
        "hosp_disch_time timestamp_ntz")
    clean, bad = data_quality.split_invalid_encounters(df)
    assert sorted(r.reasons for r in bad.collect()) == [
        "null_pat_id,null_contact_date,discharge_before_admission", "year_mismatch"]
    assert clean.count() == 1
    assert bad.where(F.col("reasons") == "").count() == 0


def test_data_tests_report_and_fail_mode(spark):
    import pytest

    staged = spark.createDataFrame([("a",), ("a",), (None,)], "pat_id string")
    linked = spark.createDataFrame([("b",)], "pat_id string")
    enrollment = spark.createDataFrame([("Paused",), ("Enrolled",), (None,)], "enroll_status_name string")
    out = {(r.test_name, r.table_name): (r.failures, r.status)
           for r in data_quality.run_data_tests(staged, linked, enrollment).collect()}
    assert out == {("unique", "stage_patients"): (1, "fail"), ("not_null", "stage_patients"): (1, "fail"),
                   ("unique", "link_death_records"): (0, "pass"), ("not_null", "link_death_records"): (0, "pass"),
                   ("accepted_values", "bridge_enrollment"): (1, "fail")}
    with pytest.raises(quality.DataTestFailure):
        data_quality.raise_on_failures(data_quality.run_data_tests(staged, linked, enrollment))
    clean = data_quality.run_data_tests(linked, linked, enrollment.where("enroll_status_name <> 'Paused'"))
    assert data_quality.raise_on_failures(clean).count() == 5
