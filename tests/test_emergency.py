"""Emergency occupancy and clinic rates on hand-written rows."""

from __future__ import annotations

import datetime as dt

from carelake.plans import emergency
from carelake.sources import schemas

# All patients and visits below are made up for the tests.
DEPARTMENT = "HARBOR EMERGENCY"


def _frame(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple({**dict.fromkeys(names), **row}[n] for n in names) for row in rows], schema)


def _stay(number, start, ward=None, home=None, department=DEPARTMENT):
    return {"pat_enc_csn_id": number, "department_name": department, "adt_arrival_time": start, "inp_adm_date": ward,
            "hosp_disch_time": home}


def test_stays_across_midnight_and_days_without_any(spark):
    def at(day, hour):
        return dt.datetime(2024, 3, day, hour)

    rows = [_stay(1, at(1, 20), home=at(2, 6)), _stay(1, at(1, 20), home=at(2, 6)), _stay(2, at(2, 6), at(2, 12), at(4, 0)),
            _stay(3, at(2, 9), home=at(2, 12)), _stay(4, at(4, 18), home=at(5, 0)),
            _stay(5, at(3, 5)), _stay(6, at(3, 5), home=at(3, 5)), _stay(7, None, home=at(9, 0)), _stay(8, at(3, 1), home=at(3, 2), department="WARD")]
    got = [tuple(r) for r in emergency.ed_occupancy_by_day(_frame(spark, schemas.ENCOUNTERS, rows)).orderBy("day").collect()]
    assert got == [(DEPARTMENT, dt.date(2024, 3, 1), 1, at(1, 20), 4 / 24), (DEPARTMENT, dt.date(2024, 3, 2), 2, at(2, 9), 15 / 24),
                   (DEPARTMENT, dt.date(2024, 3, 3), 0, at(3, 0), 0.0), (DEPARTMENT, dt.date(2024, 3, 4), 1, at(4, 18), 6 / 24)]
    assert emergency.ed_occupancy_by_day(_frame(spark, schemas.ENCOUNTERS, [])).collect() == []


def test_patients_belong_to_one_clinic_and_expectations_add_up(spark):
    visits = spark.createDataFrame(
        [("A", 1, "2024-01-05", "North"), ("A", 2, "2024-02-05", "North"), ("A", 3, "2024-03-05", "South"),
         ("B", 4, "2024-01-05", "North"), ("B", 5, "2024-01-06", "South"), ("C", 6, "2024-01-05", "South"), ("C", 7, "2024-01-05", "North"),
         ("D", 8, "2024-01-05", "South"), ("E", 9, "bad date", "South"), (None, 10, "2024-01-05", "South")],
        "pat_id string, pat_enc_csn_id long, contact_date string, department_name string")
    patients = spark.createDataFrame([("A", "f", dt.date(1980, 1, 1)), ("B", "f", dt.date(1989, 1, 1)), ("C", "f", None)],
                                     "pat_id string, sex string, birth_date date")
    rows = [{"pat_id": p, "pat_enc_csn_id": k, "emer_adm_date": dt.datetime(year, 5, 1)}
            for k, (p, year) in enumerate([("A", 2024), ("A", 2024), ("A", 2024), ("B", 2024), ("C", 2023), ("D", 2024)])]
    got = {r.department_name: tuple(r)[1:] for r in emergency.clinic_ed_visit_rates(
        visits, _frame(spark, schemas.ENCOUNTERS, rows), patients).collect()}
    # A and C belong to North, B and D to South; A and B are alike, so both are expected to come twice.
    assert got == {"North": (2024, 2, 3, 2.0, 1.5), "South": (2024, 2, 2, 3.0, 2 / 3)}
