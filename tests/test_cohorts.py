"""Cohort reports on hand-written rows: boundaries, ties, repeats and missing values."""

from __future__ import annotations

import datetime as dt

from carelake.plans import cohorts
from carelake.sources import schemas

# All patients, visits, orders and scores below are made up for the tests.
START = dt.datetime(2023, 5, 1, 9)


def _frame(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple({**dict.fromkeys(names), **row}[n] for n in names) for row in rows], schema)


def _encounters(spark, rows):
    return _frame(spark, schemas.ENCOUNTERS, rows)


def _episodes(spark, rows):
    return spark.createDataFrame(rows, "pat_id string, episode_no int, episode_start date, episode_end date")


def _diagnoses(spark, rows):
    return spark.createDataFrame(rows, "pat_id string, substance_type string, dx_date date")


def test_visits_exactly_ninety_days_away_count(spark):
    def visit(number, time, pat="A"):
        return {"pat_id": pat, "pat_enc_csn_id": number, "emer_adm_date": time}

    days, tick = dt.timedelta(days=90), dt.timedelta(microseconds=1)
    rows = [{"pat_id": pat, "department_name": "HARBOR START", "appt_time": START + dt.timedelta(days=d)}
            for pat, d in (("A", 0), ("A", 30), ("B", 0))]
    rows += [visit(1, START - days), visit(2, START - days - tick), visit(3, START), visit(3, START),
             visit(4, START + days), visit(5, START + days + tick), visit(None, START + tick), visit(6, START, "C")]
    got = sorted(tuple(r) for r in cohorts.ed_visits_after_treatment_start(_encounters(spark, rows)).collect())
    assert got == [("A", START, 1, 3, 2), ("B", START, 0, 0, 0)]


def test_scores_on_the_first_and_last_day_of_an_episode_count(spark):
    day = dt.date(2023, 5, 1)
    episodes = _episodes(spark, [("A", 1, day, day + dt.timedelta(days=9)),
                                 ("A", 2, day + dt.timedelta(days=60), day + dt.timedelta(days=60)), ("B", 1, day, day)])

    def score(days, value, hour=0, pat="A"):
        return {"pat_id": pat, "flo_meas_id": 25822, "meas_value": value,
                "recorded_time": dt.datetime(2023, 5, 1, hour) + dt.timedelta(days=days)}

    rows = [score(-1, "30", 23), score(0, "12"), score(0, "14"), score(4, "refused"), score(9, "5", 23), score(10, "1"),
            score(60, "7", 5)]
    got = {(r.pat_id, r.episode_no): (r.n_scores, r.first_score, r.last_score, r.score_change)
           for r in cohorts.withdrawal_score_trend_by_episode(
               episodes, _frame(spark, schemas.FLOWSHEETS, rows)).collect()}
    assert got == {("A", 1): (2, 14, 5, -9), ("A", 2): (1, 7, 7, 0), ("B", 1): (0, None, None, None)}


def test_cascade_counts_a_patient_only_after_the_stage_before(spark):
    first = dt.date(2022, 12, 31)
    diagnoses = _diagnoses(spark, [(p, "opioid", first) for p in "ABCD"] + [
        ("A", "opioid", dt.date(2023, 6, 1)), ("E", "alcohol", first), (None, "opioid", first)])
    appointments = [{"pat_id": p, "department_name": "HARBOR START", "appt_time": t} for p, t in (
        ("A", dt.datetime(2022, 12, 31)), ("B", dt.datetime(2023, 2, 1)), ("C", dt.datetime(2022, 12, 30, 23)))]
    episodes = _episodes(spark, [
        ("A", 1, first, first + dt.timedelta(days=90)), ("B", 1, first - dt.timedelta(days=200), first),
        ("B", 2, first + dt.timedelta(days=40), first + dt.timedelta(days=129)),
        ("C", 1, first, first + dt.timedelta(days=100))])
    got = cohorts.opioid_care_cascade(diagnoses, _encounters(spark, appointments), episodes).collect()
    assert [tuple(r) for r in got] == [(2022, 4, 2, 2, 1)]


def test_cohort_takes_naloxone_only_from_the_same_patients_emergency_visit(spark):
    def order(pat, number, code, time=START):
        return {"pat_id": pat, "pat_enc_csn_id": number, "atc_code": code, "order_inst": time}

    orders = _frame(spark, schemas.MEDICATIONS, [
        order("A", 1, "V03AB15"), order("B", 1, "V03AB15"), order("C", 2, "V03AB15"), order("D", None, "N07BC01"),
        order("E", None, "N07BC01", None), order(None, 1, "V03AB15")])
    visits = _encounters(spark, [{"pat_id": "A", "pat_enc_csn_id": 1, "department_name": "HARBOR EMERGENCY"},
                                 {"pat_id": "C", "pat_enc_csn_id": 2, "department_name": "HARBOR START"}])
    earlier = dt.date(2020, 1, 1)
    got = sorted(tuple(r) for r in cohorts.registry_cohort(
        _diagnoses(spark, [("A", "nicotine", earlier), ("A", "opioid", START.date())]), orders, visits).collect())
    assert got == [("A", earlier, None, START.date(), earlier), ("D", None, START.date(), None, START.date())]


def test_prevalence_lists_every_label_and_groups_missing_clinics(spark):
    visits = spark.createDataFrame(
        [("A", "2020-03-01", "X", "Unknown"), ("A", "2020-04-01", "X", "Unknown"), ("B", "2020-01-01", "X", "Unknown"),
         ("A", "2021-01-01", None, "Unknown"), ("C", "not a date", "X", "Unknown")],
        "pat_id string, contact_date string, department_name string, raceth string")
    diagnoses = _diagnoses(spark, [("A", "opioid", dt.date(2020, 12, 31)), ("A", "opioid", dt.date(2020, 1, 1))])
    got = cohorts.clinic_substance_prevalence(visits, diagnoses).collect()
    assert len(got) == 22
    assert {(r.department_name, r.contact_year, r.n_patients, r.n_diagnosed, r.share)
            for r in got if r.substance_type == "opioid"} == {("X", 2020, 2, 1, 0.5), (None, 2021, 1, 0, 0.0)}
