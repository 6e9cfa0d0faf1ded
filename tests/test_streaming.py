"""Streaming jobs resume from their checkpoint without losing or repeating rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carelake.plans import marts
from carelake.sources import schemas
from carelake.streaming import registry_streams


def _write_extract(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("error").parquet(os.path.join(folder, "_tmp_" + name))
    part = [f for f in os.listdir(os.path.join(folder, "_tmp_" + name)) if f.endswith(".parquet")][0]
    os.rename(os.path.join(folder, "_tmp_" + name, part), os.path.join(folder, name))


def _enrollment(pat, status, day):
    return (pat, status, dt.datetime(2024, 1, day), None, dt.date(2024, 2, 1))


def test_enrollment_stream_resumes_and_upserts(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    # Made-up enrollment snapshots, delivered as two extract files.
    _write_extract(spark, landing, "bridge_enrollment-1.parquet",
                   [_enrollment("A", "Interested", 1), _enrollment("B", "Enrolled", 1)], schemas.BRIDGE_ENROLLMENT)
    first = {r.pat_id: (r.enroll_status_name, r.n_rows)
             for r in registry_streams.streaming_enrollment_upsert(spark, landing).collect()}
    assert first == {"A": ("Interested", 1), "B": ("Enrolled", 1)}

    again = {r.pat_id: (r.enroll_status_name, r.n_rows)
             for r in registry_streams.streaming_enrollment_upsert(spark, landing).collect()}
    assert again == first

    _write_extract(spark, landing, "bridge_enrollment-2.parquet",
                   [_enrollment("A", "Enrolled", 5), _enrollment("C", None, 2)], schemas.BRIDGE_ENROLLMENT)
    later = {r.pat_id: (r.enroll_status_name, r.n_rows)
             for r in registry_streams.streaming_enrollment_upsert(spark, landing).collect()}
    assert later == {"A": ("Enrolled", 2), "B": ("Enrolled", 1), "C": (None, 1)}


def test_mart_stream_updates_earlier_appointment(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    base = dt.datetime(2023, 5, 1)

    def enc(csn, dept, appt=None, ed=None):
        row = {f: None for f in schemas.ENCOUNTERS.fieldNames()}
        row.update(pat_id="A", pat_enc_csn_id=csn, department_name=dept, appt_time=appt, emer_adm_date=ed,
                   contact_date=appt or ed, loaded_at=dt.date(2023, 6, 1))
        return tuple(row[f] for f in schemas.ENCOUNTERS.fieldNames())

    order = ("A", None, base, None, None, None, None, "Sent", None, "N07BC51", None, dt.date(2023, 6, 1))
    # Made-up history: an appointment, an earlier visit and order, then a later-arriving visit.
    _write_extract(spark, landing, "encounters-1.parquet",
                   [enc(10, "HARBOR START", appt=base + dt.timedelta(days=10)),
                    enc(1, "HARBOR EMERGENCY", ed=base + dt.timedelta(days=2))], schemas.ENCOUNTERS)
    _write_extract(spark, landing, "medications-1.parquet", [order], schemas.MEDICATIONS)
    _write_extract(spark, landing, "patients.parquet", [], schemas.PATIENTS)
    _write_extract(spark, landing, "bridge_enrollment.parquet", [], schemas.BRIDGE_ENROLLMENT)
    rows = registry_streams.streaming_treatment_alerts(spark, landing).collect()
    assert [r.emer_adm_date for r in rows] == [base + dt.timedelta(days=2)]
    assert list(rows[0].asDict()) == list(marts.MART_COLUMNS)

    _write_extract(spark, landing, "encounters-2.parquet",
                   [enc(2, "HARBOR EMERGENCY", ed=base + dt.timedelta(days=6))], schemas.ENCOUNTERS)
    rows = registry_streams.streaming_treatment_alerts(spark, landing).collect()
    assert [r.emer_adm_date for r in rows] == [base + dt.timedelta(days=6)]


def test_staging_stream_appends_each_file_once(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)

    def enc(csn):
        row = {f: None for f in schemas.ENCOUNTERS.fieldNames()}
        row.update(pat_id="A", pat_enc_csn_id=csn, contact_date=dt.datetime(2024, 1, csn), loaded_at=dt.date(2024, 2, 1))
        return tuple(row[f] for f in schemas.ENCOUNTERS.fieldNames())

    # Made-up encounter extracts for the test; the first holds a repeated row.
    _write_extract(spark, landing, "encounters-1.parquet", [enc(1), enc(1), enc(2)], schemas.ENCOUNTERS)
    assert registry_streams.streaming_encounter_staging(spark, landing).count() == 3
    assert registry_streams.streaming_encounter_staging(spark, landing).count() == 3
    _write_extract(spark, landing, "encounters-2.parquet", [enc(3)], schemas.ENCOUNTERS)
    out = registry_streams.streaming_encounter_staging(spark, landing)
    assert sorted(r.pat_enc_csn_id for r in out.collect()) == [1, 1, 2, 3]
    assert out.where("day_of_week IS NULL").count() == 0


def test_mart_stream_keeps_untouched_patients(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    base = dt.datetime(2023, 5, 1)

    def enc(pat, csn, dept, appt=None, ed=None):
        row = {f: None for f in schemas.ENCOUNTERS.fieldNames()}
        row.update(pat_id=pat, pat_enc_csn_id=csn, department_name=dept, appt_time=appt, emer_adm_date=ed,
                   contact_date=appt or ed, loaded_at=dt.date(2023, 6, 1))
        return tuple(row[f] for f in schemas.ENCOUNTERS.fieldNames())

    def order(pat):
        return (pat, None, base, None, None, None, None, "Sent", None, "N07BC51", None, dt.date(2023, 6, 1))

    # Made-up histories of two patients for the test; a later file touches only patient A.
    _write_extract(spark, landing, "encounters-1.parquet",
                   [enc("A", 10, "HARBOR START", appt=base + dt.timedelta(days=10)),
                    enc("A", 1, "HARBOR EMERGENCY", ed=base + dt.timedelta(days=2)),
                    enc("B", 20, "HARBOR START", appt=base + dt.timedelta(days=9)),
                    enc("B", 2, "HARBOR EMERGENCY", ed=base + dt.timedelta(days=3))], schemas.ENCOUNTERS)
    _write_extract(spark, landing, "medications-1.parquet", [order("A"), order("B")], schemas.MEDICATIONS)
    _write_extract(spark, landing, "patients.parquet", [], schemas.PATIENTS)
    _write_extract(spark, landing, "bridge_enrollment.parquet", [], schemas.BRIDGE_ENROLLMENT)
    first = {r.pat_id: r.emer_adm_date for r in registry_streams.streaming_treatment_alerts(spark, landing).collect()}
    assert first == {"A": base + dt.timedelta(days=2), "B": base + dt.timedelta(days=3)}

    _write_extract(spark, landing, "encounters-2.parquet",
                   [enc("A", 3, "HARBOR EMERGENCY", ed=base + dt.timedelta(days=7))], schemas.ENCOUNTERS)
    rows = registry_streams.streaming_treatment_alerts(spark, landing).collect()
    assert sorted((r.pat_id, r.emer_adm_date) for r in rows) == [
        ("A", base + dt.timedelta(days=7)), ("B", base + dt.timedelta(days=3))]


def test_mart_stream_keeps_one_row_for_an_id_of_two_patients(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    base = dt.datetime(2023, 5, 1)

    def enc(pat, csn, dept, appt=None, ed=None):
        row = {f: None for f in schemas.ENCOUNTERS.fieldNames()}
        row.update(pat_id=pat, pat_enc_csn_id=csn, department_name=dept, appt_time=appt, emer_adm_date=ed,
                   contact_date=appt or ed, loaded_at=dt.date(2023, 6, 1))
        return tuple(row[f] for f in schemas.ENCOUNTERS.fieldNames())

    # Made-up histories: encounter 10 belongs to two patients, who arrive in different files.
    orders = [(pat, None, base, None, None, None, None, "Sent", None, "N07BC51", None, dt.date(2023, 6, 1))
              for pat in "AB"]
    _write_extract(spark, landing, "medications-1.parquet", orders, schemas.MEDICATIONS)
    _write_extract(spark, landing, "patients.parquet", [], schemas.PATIENTS)
    _write_extract(spark, landing, "bridge_enrollment.parquet", [], schemas.BRIDGE_ENROLLMENT)
    expected = {1: "A", 2: "B", 3: "B"}
    for number, (pat, day) in enumerate([("A", 2), ("B", 4), ("A", 3)], 1):
        _write_extract(spark, landing, f"encounters-{number}.parquet",
                       [enc(pat, 10, "HARBOR START", appt=base + dt.timedelta(days=10)),
                        enc(pat, number, "HARBOR EMERGENCY", ed=base + dt.timedelta(days=day))], schemas.ENCOUNTERS)
        rows = registry_streams.streaming_treatment_alerts(spark, landing).collect()
        assert [(r.pat_enc_csn_id, r.pat_id) for r in rows] == [(10, expected[number])]


def test_arrivals_count_late_and_repeated_rows_once_without_stream_state(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)

    # Made-up arrivals: (encounter, day, hour, minute).
    def write(name, arrivals):
        empty = dict.fromkeys(schemas.ENCOUNTERS.fieldNames())
        rows = [{**empty, "pat_id": "A", "pat_enc_csn_id": csn, "department_name": "HARBOR EMERGENCY",
                 "adt_arrival_time": dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour, minutes=minute)}
                for csn, day, hour, minute in arrivals]
        _write_extract(spark, landing, name, [tuple(r.values()) for r in rows], schemas.ENCOUNTERS)

    def counts():
        return {((r.window_start - dt.datetime(2024, 1, 1)).days, r.window_start.hour): r.n_arrivals
                for r in registry_streams.streaming_ed_arrivals_hourly(spark, landing).collect()}

    write("encounters-1.parquet", [(1, 0, 8, 5), (2, 0, 8, 50), (2, 0, 8, 50), (3, 200, 1, 0)])
    assert counts() == counts() == {(0, 8): 2, (200, 1): 1}
    home = registry_streams.stream_home(spark, "ed_arrivals_hourly", landing)
    months = {f: os.stat(f).st_mtime_ns for f in _files(home)}
    write("encounters-2.parquet", [(2, 0, 8, 50), (4, 0, 8, 59), (4, 0, 9, 0)])
    assert counts() == {(0, 8): 3, (0, 9): 1, (200, 1): 1}
    assert sum(months.get(f) == os.stat(f).st_mtime_ns for f in _files(home)) == len(months) - 1
    assert not os.path.exists(os.path.join(home.removeprefix("file:"), "checkpoint", "state"))


def _files(home):
    return [os.path.join(folder, f) for folder, _, files in os.walk(os.path.join(home.removeprefix("file:"), "arrivals"))
            for f in files if f.endswith(".parquet")]


def test_mart_stream_starts_without_a_qualifying_appointment(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    row = dict.fromkeys(schemas.ENCOUNTERS.fieldNames()) | {"pat_id": "A", "pat_enc_csn_id": 1}
    for name in ("encounters-1.parquet", "encounters-2.parquet"):
        _write_extract(spark, landing, name, [tuple(row.values())], schemas.ENCOUNTERS)
        for table in ("medications", "bridge_enrollment", "patients"):
            if not os.path.exists(os.path.join(landing, f"{table}.parquet")):
                _write_extract(spark, landing, f"{table}.parquet", [], schemas.SOURCE_SCHEMAS[table])
        assert registry_streams.streaming_treatment_alerts(spark, landing).collect() == []


# Made-up extracts of one row, and the stream that reads each.
@pytest.mark.parametrize("stream, table, row", [
    (registry_streams.streaming_encounter_staging, "encounters", {"pat_enc_csn_id": 1}),
    (registry_streams.streaming_ed_arrivals_hourly, "encounters",
     {"pat_enc_csn_id": 1, "department_name": "HARBOR EMERGENCY", "adt_arrival_time": dt.datetime(2024, 1, 1, 8)}),
    (registry_streams.streaming_diagnosis_substances, "diagnoses",
     {"current_icd10_list": "F11.20", "contact_date": dt.datetime(2024, 1, 1)}),
    (registry_streams.streaming_enrollment_upsert, "bridge_enrollment", {"enroll_status_name": "Enrolled"}),
])
def test_streams_read_an_extract_kept_as_a_folder_of_part_files(spark, tmp_path, stream, table, row):
    schema = schemas.SOURCE_SCHEMAS[table]
    values = dict.fromkeys(schema.fieldNames()) | {"pat_id": "A"} | row
    for rows in (0, 1):
        (spark.createDataFrame([tuple(values.values())] * rows, schema).coalesce(1)
         .write.mode("append").parquet(str(tmp_path / f"{table}.parquet")))
        assert stream(spark, str(tmp_path)).count() == rows


def test_staging_stream_reads_extracts_kept_in_subfolders(spark, tmp_path):
    def write(name, years, *by):
        empty = dict.fromkeys(schemas.ENCOUNTERS.fieldNames()) | {"pat_id": "A"}
        rows = spark.createDataFrame([tuple((empty | {"year": year}).values()) for year in years], schemas.ENCOUNTERS)
        rows.withColumn("parcel", F.col("year") % 2).write.partitionBy(*by).parquet(str(tmp_path / name))

    def staged_years():
        return sorted(r.year for r in registry_streams.streaming_encounter_staging(spark, str(tmp_path)).collect())

    # Made-up extracts, each laid out in another way: by year, in two parcels, without subfolders.
    write("encounters.parquet", [2022, 2023, 2023], "year")
    assert staged_years() == [2022, 2023, 2023]
    write("encounters-2.parquet", [2023, 2024], "parcel")
    write("encounters-3.parquet", [2025, 2025])
    assert staged_years() == [2022, 2023, 2023, 2023, 2024, 2025, 2025]
