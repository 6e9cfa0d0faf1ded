"""The treatment-appointment mart on hand-written encounter histories."""

from __future__ import annotations

import datetime as dt

from carelake.plans import marts, staging
from carelake.sources.schemas import BRIDGE_ENROLLMENT, ENCOUNTERS, MEDICATIONS, PATIENTS

DAY = dt.datetime(2022, 3, 1)


# Every history below is made up for the test.


def _enc(spark, rows):
    full = [dict({f: None for f in ENCOUNTERS.fieldNames()}, **r) for r in rows]
    return spark.createDataFrame([tuple(r[f] for f in ENCOUNTERS.fieldNames()) for r in full], ENCOUNTERS)


def _appt(pat, csn, day):
    return {"pat_id": pat, "pat_enc_csn_id": csn, "department_name": "HARBOR START",
            "appt_time": DAY + dt.timedelta(days=day), "contact_date": DAY + dt.timedelta(days=day)}


def _ed(pat, csn, day, reason=None, inpatient=False):
    return {"pat_id": pat, "pat_enc_csn_id": csn, "department_name": "HARBOR EMERGENCY",
            "emer_adm_date": DAY + dt.timedelta(days=day), "rsn_for_visit_list": reason,
            "inp_adm_date": DAY if inpatient else None}


def _orders(spark, rows):
    data = [(pat, None, DAY + dt.timedelta(days=day), None, None, None, None, "Sent", None, "N07BC51", None,
             dt.date(2024, 1, 1)) for pat, day in rows]
    return spark.createDataFrame(data, MEDICATIONS)


def _run(spark, enc_rows, order_rows, enrollment=(), patients=()):
    enr = spark.createDataFrame(list(enrollment), BRIDGE_ENROLLMENT)
    pats = spark.createDataFrame(list(patients), PATIENTS)
    return {r.pat_enc_csn_id: r for r in marts.treatment_appointments(
        staging.stage_encounters(_enc(spark, enc_rows)),
        staging.stage_medication_orders(_orders(spark, order_rows)),
        enr, staging.stage_patients(pats, dt.date(2024, 1, 1))).collect()}


def test_latest_prior_visit_and_order(spark):
    out = _run(spark, [_appt("A", 100, 10), _ed("A", 1, 2), _ed("A", 2, 7, inpatient=True), _ed("A", 3, 12)],
               [("A", 3), ("A", 8)])
    row = out[100]
    assert row.emer_adm_date == DAY + dt.timedelta(days=7)
    assert row.bup_previous_time == DAY + dt.timedelta(days=8)
    assert row.emer_hospitalized_yn == "y" and row.obot_appts_ed_seq == 1


def test_strictly_before_and_needs_both(spark):
    out = _run(spark, [_appt("A", 100, 10), _ed("A", 1, 10), _appt("B", 200, 10), _ed("B", 2, 5)],
               [("A", 3)])
    assert out == {}


def test_missing_enrollment_and_demographics_keep_row(spark):
    out = _run(spark, [_appt("A", 100, 10), _ed("A", 1, 5)], [("A", 3)])
    assert out[100].bridge_status is None and out[100].age_yrs is None


def test_latest_visit_null_reason_is_not_filled(spark):
    out = _run(spark, [_appt("A", 100, 10), _ed("A", 1, 3, reason="older"), _ed("A", 2, 6, reason=None)],
               [("A", 2)])
    assert out[100].emer_rsn_visit is None


def test_tied_visits_take_highest_encounter_id_and_one_row_per_appointment(spark):
    enrollment = [("A", "Enrolled", DAY, None, dt.date(2024, 1, 1)),
                  ("A", "Withdrawn", DAY - dt.timedelta(days=30), None, dt.date(2024, 1, 1))]
    out = _run(spark, [_appt("A", 100, 10), _appt("A", 100, 10), _ed("A", 5, 4, reason="low"),
                       _ed("A", 9, 4, reason="high")], [("A", 1)], enrollment)
    assert len(out) == 1
    assert out[100].emer_rsn_visit == "high"
    assert out[100].bridge_status == "Enrolled"


def test_ties_fall_by_the_listed_columns_ascending(spark):
    appts = [{**_appt("A", 100, 10), "appt_status_nm": status, "rsn_for_visit_list": reason, "payor_name": payor}
             for status, reason, payor in (("Completed", "b", "SELF PAY"), ("Canceled", "b", "zzz"), ("Canceled", "a", "zzz"),
                                           ("Canceled", None, None))]
    visits = [{**_ed("A", 9, 4, reason=reason, inpatient=inpatient), "hosp_disch_time": disch}
              for reason, inpatient, disch in (("x", True, DAY), ("y", False, None), ("w", False, DAY + dt.timedelta(days=9)),
                                               ("z", False, DAY + dt.timedelta(days=5)), (None, False, DAY + dt.timedelta(days=5)))]
    row = _run(spark, appts + visits, [("A", 1)])[100]
    assert (row.appt_status_nm, row.rsn_for_visit_list) == ("Canceled", "a")
    assert (row.emer_hospitalized_yn, row.emer_disch_time, row.emer_rsn_visit) == ("n", DAY + dt.timedelta(days=5), "z")


def test_mart_does_not_depend_on_bucket_width(spark, sf_dir):
    from carelake.plans import jobs

    results = [sorted(map(tuple, jobs.treatment_appointments_from_sources(
        spark, sf_dir, dt.date(2026, 12, 31), bucket=b).collect()), key=repr) for b in ("hour", "day", "year")]
    assert results[0] == results[1] == results[2] and len(results[0]) > 0
