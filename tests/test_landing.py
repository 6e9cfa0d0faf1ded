"""Landing round trips: year refresh semantics, snapshots, drifting folders and text extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carelake.sources import landing, schemas
from carelake.sources.sinks import refresh_partitions
from carelake.sources.tables import read_delimited

AS_OF = dt.date(2024, 6, 1)


# Extract rows below are made up for the test.


def _enc(spark, rows):
    full = [dict({f: None for f in schemas.ENCOUNTERS.fieldNames()}, **r) for r in rows]
    return spark.createDataFrame([tuple(r[f] for f in schemas.ENCOUNTERS.fieldNames()) for r in full],
                                 schemas.ENCOUNTERS)


def _years(df):
    return sorted((r.year, r.n) for r in df.groupBy("year").agg(F.count(F.lit(1)).alias("n")).collect())


def test_refresh_rewrites_only_requested_years(spark, tmp_path):
    first = _enc(spark, [{"pat_enc_csn_id": i, "contact_date": dt.datetime(y, 3, 1), "year": 1999}
                         for i, y in enumerate([2022, 2022, 2023, 2024])] + [{"pat_enc_csn_id": 9}])
    path = str(tmp_path / "encounters")
    out = landing.land_events(spark, first, "encounters", AS_OF, years=[2022, 2023, 2024], path=path)
    assert _years(out) == [(2022, 2), (2023, 1), (2024, 1)]
    assert out.where(F.col("loaded_at") != F.lit(AS_OF)).count() == 0

    again = landing.land_events(spark, first, "encounters", AS_OF, years=[2022, 2023, 2024], path=path)
    assert _years(again) == [(2022, 2), (2023, 1), (2024, 1)]

    later = _enc(spark, [{"pat_enc_csn_id": 5, "contact_date": dt.datetime(2022, 5, 1)},
                         {"pat_enc_csn_id": 6, "contact_date": dt.datetime(2023, 5, 1)}])
    landing.land_events(spark, later, "encounters", AS_OF, years=[2024], path=path)
    stored = spark.read.parquet(path)
    assert _years(stored) == [(2022, 2), (2023, 1)]


def test_medication_year_rule(spark, tmp_path):
    rows = [("P", 1, dt.datetime(2021, 2, 1), dt.date(2019, 5, 1), None, None, None, None, None, None, None, None),
            ("P", 2, dt.datetime(2021, 2, 1), None, None, None, None, None, None, None, None, None),
            ("P", 3, None, dt.date(2019, 5, 1), None, None, None, None, None, None, None, None)]
    meds = spark.createDataFrame(rows, schemas.MEDICATIONS)
    out = landing.land_events(spark, meds, "medications", AS_OF, years=range(2018, 2025),
                              path=str(tmp_path / "medications"))
    assert sorted((r.pat_enc_csn_id, r.year) for r in out.collect()) == [(1, 2019), (2, 2021)]


def test_snapshot_is_replaced_and_stamped(spark, tmp_path):
    enr = spark.createDataFrame([("P", "Paused", None, None, dt.date(2000, 1, 1))] * 2,
                                schemas.BRIDGE_ENROLLMENT)
    path = str(tmp_path / "bridge_enrollment")
    out = landing.land_snapshot(spark, enr, "bridge_enrollment", AS_OF, path=path).collect()
    assert len(out) == 2 and {r.loaded_at for r in out} == {AS_OF}
    out = landing.land_snapshot(spark, enr.limit(1), "bridge_enrollment", AS_OF, path=path).collect()
    assert len(out) == 1


def test_year_folders_aligned_by_name(spark, tmp_path):
    root = str(tmp_path / "tree")
    base = landing.event_rows(_enc(spark, [
        {"pat_enc_csn_id": 1, "contact_date": dt.datetime(2015, 1, 1), "other_rsn_list": "a", "tot_chgs": None},
        {"pat_enc_csn_id": 2, "contact_date": dt.datetime(2016, 1, 1), "other_rsn_list": "b"},
        {"pat_enc_csn_id": 3, "contact_date": dt.datetime(2017, 1, 1), "other_rsn_list": "c"}]),
        "encounters", AS_OF)
    refresh_partitions(base.where("year = 2015").drop("other_rsn_list", "tot_chgs"), root, [2015])
    refresh_partitions(base.where("year = 2016").withColumn("tot_chgs", F.lit(None).cast("int"))
                       .withColumn("other_rsn_list", F.lit(None).cast("string")), root, [2016])
    refresh_partitions(base.where("year = 2017"), root, [2017])
    out = landing.read_year_folders(spark, root, schemas.ENCOUNTERS)
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in schemas.ENCOUNTERS]
    got = sorted((r.pat_enc_csn_id, r.year, r.other_rsn_list) for r in out.collect())
    assert got == [(1, 2015, None), (2, 2016, None), (3, 2017, "c")]


def test_delimited_extract_binds_by_name_and_nulls_tokens(spark, tmp_path):
    path = str(tmp_path / "visits.txt")
    # Made-up visit rows for the test, with columns in a different order than declared.
    with open(path, "w") as fh:
        fh.write("PAT_ENC_CSN_ID\tPAT_ID\tCONTACT_DATE\tDEPARTMENT_NAME\tWHITE_FLAG\n")
        fh.write("11\tZ1\t2020-01-05 00:00:00\tSOUTHEAST CLINIC\t1\n")
        fh.write("12\tNA\tn/a\tNULL\t\n")
    out = read_delimited(spark, path, schemas.CLINIC_VISITS).orderBy("pat_enc_csn_id").collect()
    assert out[0].pat_id == "Z1" and out[0].white_flag == 1 and out[0].hispanic_flag is None
    assert (out[1].pat_id, out[1].contact_date, out[1].department_name, out[1].white_flag) == (None,) * 4


def test_registry_report_counts_requested_years(spark, tmp_path):
    extracts = {
        "bridge_enrollment": spark.createDataFrame([("P", "Enrolled", None, None, None)], schemas.BRIDGE_ENROLLMENT),
        "patients": spark.createDataFrame([], schemas.PATIENTS),
        "encounters": _enc(spark, [{"pat_enc_csn_id": 1, "contact_date": dt.datetime(2024, 1, 1)}]),
        "diagnoses": spark.createDataFrame([], schemas.DIAGNOSES),
        "flowsheets": spark.createDataFrame([("P", 1, dt.datetime(2024, 1, 1), None, 25822, None, "3", None),
                                             ("P", 1, dt.datetime(2024, 1, 1), None, 1, None, "3", None)],
                                            schemas.FLOWSHEETS),
        "medications": spark.createDataFrame([], schemas.MEDICATIONS),
    }
    root = str(tmp_path / "landed")
    report = landing.land_substance_use_registry(spark, extracts.__getitem__, AS_OF, mode="current", root=root)
    got = {(r.table_name, r.year): r.row_count for r in report.collect()}
    assert got == {("bridge_enrollment", None): 1, ("patients", None): 0, ("encounters", 2024): 1,
                   ("diagnoses", 2024): 0, ("flowsheets", 2024): 1, ("medications", 2024): 0}
    assert landing.land_substance_use_registry(spark, extracts.__getitem__, AS_OF, table="nope",
                                               root=root).count() == 0


def test_delimited_extract_rejects_missing_required_value(spark, tmp_path):
    import pytest

    path = str(tmp_path / "visits.txt")
    # Made-up visit rows for the test; the second lacks its required encounter id.
    with open(path, "w") as fh:
        fh.write("PAT_ID\tPAT_ENC_CSN_ID\n")
        fh.write("Z1\t11\n")
        fh.write("Z2\t\n")
    with pytest.raises(Exception, match="declared not null"):
        read_delimited(spark, path, schemas.CLINIC_VISITS).collect()


def test_scan_gets_the_range_of_years(spark, sf_dir):
    from carelake.sources.tables import read_source

    for table, column in (("encounters", "contact_date"), ("flowsheets", "recorded_time"), ("medications", "order_inst")):
        rows = read_source(spark, sf_dir, table)
        plan = rows.where(landing.in_years(table, [2024]))._jdf.queryExecution().toString()
        pushed = plan[plan.rindex("PushedFilters"):]
        assert f"GreaterThanOrEqual({column}" in pushed
