"""The nightly run: land all sources, build every model, test, and publish what rests on tested data."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from carelake.plans import clinic, linkage, marts, staging
from carelake.plans.data_quality import RUN_DATA_TESTS_SQL, run_data_tests
from carelake.session import apply_job_settings, table_path
from carelake.sources import landing
from carelake.sources.schemas import SOURCE_SCHEMAS
from carelake.sources.sinks import read_if_stored, swap_in, write_version
from carelake.sources.tables import conform, read_source

#: What each published table is built from.
BUILT_FROM = {
    "stage_patients": ("patients",),
    "stage_encounters": ("encounters",),
    "stage_diagnoses": ("diagnoses",),
    "stage_medication_orders": ("medications",),
    "treatment_appointments": ("stage_encounters", "stage_medication_orders", "stage_patients", "bridge_enrollment"),
    "link_death_records": ("death_manifest", "registry_members"),
    "prepare_clinic_visits": ("clinic_visits",),
    "clinic_count_cube": ("prepare_clinic_visits",),
}


def rests_on(table: str, built_from: Mapping[str, tuple[str, ...]] = BUILT_FROM) -> set[str]:
    """The table itself and all it is built from, directly or through others."""
    return {table}.union(*[rests_on(source, built_from) for source in built_from.get(table, ())])


def run_nightly_registry(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
                         home: str | None = None) -> DataFrame:
    """Land, build, test and publish; one row per table with its failed tests and what readers see now.

    Each model is written beside its published table.  Only if no test fails on
    it or on anything it is built from does it take the table's place, by
    renaming; otherwise readers keep the version published last, and the
    rejected one stays aside for inspection.  A run that stops midway leaves
    every published table whole.  ``home`` is the folder of the landed and
    published tables; by default, every source folder has its own.
    """
    apply_job_settings(spark)
    as_of = landing.as_of_date(as_of)
    home = home or table_path(spark, "nightly", hashlib.sha256(source_dir.encode()).hexdigest()[:16])
    landing.land_substance_use_registry(spark, lambda name: read_source(spark, source_dir, name), as_of, "backfill",
                                        root=f"{home}/landed")

    def landed(name: str) -> DataFrame:
        stored = read_if_stored(spark, f"{home}/landed/{name}")
        schema = SOURCE_SCHEMAS[name]
        return spark.createDataFrame([], schema) if stored is None else conform(stored, schema)

    def build(name: str, model: DataFrame) -> DataFrame:
        return write_version(model, f"{home}/published/{name}")

    patients = build("stage_patients", staging.stage_patients(landed("patients"), as_of))
    encounters = build("stage_encounters", staging.stage_encounters(landed("encounters")))
    build("stage_diagnoses", staging.stage_diagnoses(landed("diagnoses")))
    orders = build("stage_medication_orders", staging.stage_medication_orders(landed("medications")))
    enrollment = landed("bridge_enrollment")
    build("treatment_appointments", marts.treatment_appointments(encounters, orders, enrollment, patients))
    deaths = build("link_death_records", linkage.link_death_records(
        read_source(spark, source_dir, "death_manifest"), read_source(spark, source_dir, "registry_members")))
    visits = build("prepare_clinic_visits", clinic.prepare_clinic_visits(read_source(spark, source_dir, "clinic_visits")))
    build("clinic_count_cube", clinic.clinic_count_cube(visits))

    failed = [r.table_name for r in run_data_tests(patients, deaths, enrollment).where("status = 'fail'").collect()]
    report = []
    for name in BUILT_FROM:
        failures = sum(table in rests_on(name) for table in failed)
        if not failures:
            swap_in(spark, f"{home}/published/{name}")
        seen = read_if_stored(spark, f"{home}/published/{name}")
        report.append((name, failures, not failures, None if seen is None else seen.count()))
    return spark.createDataFrame(report, "table_name string, failed_tests long, published boolean, n_rows long")


def _landed_sql(statement: str) -> str:
    """A landing statement as a table expression over the source tables, whose names it hides."""
    for name in ("patients", "encounters", "diagnoses", "medications", "bridge_enrollment"):
        statement = statement.replace(f"FROM {name}", f"FROM main.{name}")
    return statement


_TABLES_SQL = {
    "stage_patients": staging.STAGE_PATIENTS_SQL, "stage_encounters": staging.STAGE_ENCOUNTERS_SQL,
    "stage_diagnoses": staging.STAGE_DIAGNOSES_SQL, "stage_medication_orders": staging.STAGE_MEDICATION_ORDERS_SQL,
    "treatment_appointments": marts.TREATMENT_APPOINTMENTS_SQL, "link_death_records": linkage.LINK_DEATH_RECORDS_SQL,
    "prepare_clinic_visits": clinic.PREPARE_CLINIC_VISITS_SQL, "clinic_count_cube": clinic.CLINIC_COUNT_CUBE_SQL,
}
_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({statement})) AS n, "
    f"(SELECT count(*) FROM tests WHERE status = 'fail' AND table_name IN ({', '.join(repr(t) for t in sorted(rests_on(name)))})) AS failed"
    for name, statement in _TABLES_SQL.items())
NIGHTLY_REGISTRY_SQL = f"""
WITH patients AS ({_landed_sql(landing.LAND_PATIENTS_SQL)}), encounters AS ({_landed_sql(landing.LAND_ENCOUNTERS_SQL)}),
diagnoses AS ({_landed_sql(landing.LAND_DIAGNOSES_SQL)}), medications AS ({_landed_sql(landing.LAND_MEDICATIONS_SQL)}),
bridge_enrollment AS ({_landed_sql(landing.LAND_ENROLLMENT_SQL)}), tests AS ({RUN_DATA_TESTS_SQL})
SELECT table_name, failed AS failed_tests, failed = 0 AS published, CASE WHEN failed = 0 THEN n END AS n_rows FROM ({_COUNTS_SQL})
"""
