"""The monthly panel, death rates and the research extract on hand-written rows."""

from __future__ import annotations

import datetime as dt
import hashlib

from carelake.plans import longitudinal
from carelake.sources import schemas

# All patients, scores and deaths below are made up for the tests.


def _frame(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple({**dict.fromkeys(names), **row}[n] for n in names) for row in rows], schema)


def _episodes(spark, rows):
    return spark.createDataFrame(rows, "pat_id string, episode_no int, episode_start date, episode_end date")


def _deaths(spark, rows):
    return spark.createDataFrame(rows, "pat_id string, ndi_death_date string")


def test_days_and_deaths_fall_on_or_off_treatment(spark):
    episodes = _episodes(spark, [("A", 1, dt.date(2023, 12, 30), dt.date(2024, 1, 2)), ("A", 2, dt.date(2024, 3, 1), dt.date(2024, 3, 9)),
                                 ("B", 1, dt.date(2024, 12, 30), dt.date(2025, 6, 1)), ("C", 1, dt.date(2024, 5, 2), dt.date(2024, 5, 3)),
                                 ("D", 1, dt.date(2025, 1, 2), dt.date(2025, 1, 2))])
    deaths = _deaths(spark, [("A", "2024/3/1"), ("C", "2024/5/1"), ("B", "not known")])
    got = {(r.year, r.treatment_status): (r.person_days, r.deaths, r.deaths_per_1000_years)
           for r in longitudinal.mortality_on_and_off_treatment(episodes, deaths, dt.date(2025, 1, 1)).collect()}
    # A: two days in 2023, then 1 January to 1 March 2024 with three treated days; C died before treatment, D starts too late.
    assert got == {(2023, "on"): (2, 0, 0.0), (2024, "on"): (3 + 2, 1, 365250 / 5), (2024, "off"): (58, 0, 0.0), (2025, "on"): (1, 0, 0.0)}


def test_panel_has_every_month_until_death(spark):
    events = spark.createDataFrame([("A", dt.datetime(2024, 1, 20)), ("A", dt.datetime(2024, 2, 1)), ("B", dt.datetime(2024, 5, 30)),
                                    ("C", dt.datetime(2024, 6, 1)), ("D", dt.datetime(2025, 1, 1))], "pat_id string, event_time timestamp_ntz")
    encounters = _frame(spark, schemas.ENCOUNTERS, [
        {"pat_id": "A", "pat_enc_csn_id": 1, "emer_adm_date": dt.datetime(2024, 1, 31, 23)},
        *[{"pat_id": "A", "pat_enc_csn_id": n, "department_name": "HARBOR START", "appt_time": dt.datetime(2024, 3, day)}
          for n, day in ((2, 1), (2, 2), (3, 31))]])
    episodes = _episodes(spark, [("A", 1, dt.date(2023, 12, 1), dt.date(2024, 2, 2)), ("A", 2, dt.date(2024, 3, 31), dt.date(2024, 5, 1))])
    scores = _frame(spark, schemas.FLOWSHEETS, [
        {"pat_id": "A", "flo_meas_id": 25822, "meas_value": value, "recorded_time": dt.datetime(2024, 2, day)}
        for value, day in (("9", 3), ("7", 4), ("8", 4), ("refused", 5))])
    deaths = _deaths(spark, [("A", "2024/4/2"), ("B", "2024/5/1"), ("C", "2024/5/31")])
    got = sorted(tuple(r) for r in longitudinal.patient_month_panel(
        events, encounters, episodes, scores, deaths, dt.date(2024, 12, 31)).collect())
    assert got == [("A", dt.date(2024, 1, 1), 1, 0, 31, None, False), ("A", dt.date(2024, 2, 1), 0, 0, 2, 8, False),
                   ("A", dt.date(2024, 3, 1), 0, 2, 1, 8, False), ("A", dt.date(2024, 4, 1), 0, 0, 30, 8, True),
                   ("B", dt.date(2024, 5, 1), 0, 0, 0, None, True)]


def test_extract_hides_identity_and_survives_a_shift_of_dates(spark):
    def extract(shift):
        timeline = spark.createDataFrame(
            [("A", 1, dt.datetime(2024, 1, 1, 23) + shift, "order", 5, "x"), ("A", 2, dt.datetime(2024, 1, 2, 1) + shift, "score", 6, None),
             ("B", 1, dt.datetime(2020, 2, 29) + shift, "order", 7, "y")],
            "pat_id string, seq long, event_time timestamp_ntz, event_type string, pat_enc_csn_id long, detail string")
        patients = spark.createDataFrame([("A", "f", "unknown", 97)], "pat_id string, sex string, raceth string, age_yrs long")
        return longitudinal.deidentified_research_extract(timeline, patients, "key")

    a, b = (hashlib.sha256(f"key{p}".encode()).hexdigest() for p in "AB")
    want = {(a, 1, 0, "order", "x", "f", "unknown", 90), (a, 2, 1, "score", None, "f", "unknown", 90), (b, 1, 0, "order", "y", None, None, None)}
    assert {tuple(r) for r in extract(dt.timedelta(0)).collect()} == want
    moved = extract(dt.timedelta(days=100))
    assert {tuple(r) for r in moved.collect()} == want
    assert moved.columns == ["study_id", "seq", "day_no", "event_type", "detail", "sex", "raceth", "age_yrs"]
