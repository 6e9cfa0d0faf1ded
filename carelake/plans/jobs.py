"""Runnable jobs: each reads the source tables from a folder and runs one model.

Every ``run_*`` function takes ``(spark, source_dir)`` plus keyword
parameters and returns the job's result as a DataFrame.  Jobs whose model is
a stored table write it under the session's shared folder and return the
stored table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.components import bipartite_components
from carelake.plans import (charts, clinic, cohorts, data_quality, emergency, linkage, longitudinal, marts, revisit_risk,
                            staging, substance, utilisation)
from carelake.session import apply_job_settings
from carelake.sources import landing
from carelake.sources.schemas import CLINIC_VISITS, DEATH_MANIFEST, SUBSTANCE_USE_TABLES
from carelake.sources.sinks import materialize_view, store_table, store_work_table
from carelake.sources.tables import read_delimited, read_source


def _src(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source(spark, source_dir, name)


# --- staging ------------------------------------------------------------------

def run_stage_patients(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Store the staged patients (age, sex, race and ethnicity, language, relationship status)."""
    apply_job_settings(spark)
    return store_table(spark, staging.stage_patients(_src(spark, source_dir, "patients"), as_of),
                       "staging", "stage_patients")


def run_stage_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the staged encounters (weekday, stay lengths, visit flags, parent clinic, insurance class)."""
    apply_job_settings(spark)
    return store_table(spark, staging.stage_encounters(_src(spark, source_dir, "encounters")),
                       "staging", "stage_encounters")


def run_stage_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the staged diagnoses: one row per diagnosis and matching substance label."""
    apply_job_settings(spark)
    return store_table(spark, staging.stage_diagnoses(_src(spark, source_dir, "diagnoses")),
                       "staging", "stage_diagnoses")


def run_stage_medication_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the staged medication orders (canceled and status-less orders dropped)."""
    apply_job_settings(spark)
    return store_table(spark, staging.stage_medication_orders(_src(spark, source_dir, "medications")),
                       "staging", "stage_medication_orders")


def run_encounter_length_of_stay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekday and stay length in minute, hour and day boundaries for every encounter row."""
    apply_job_settings(spark)
    return staging.encounter_length_of_stay(_src(spark, source_dir, "encounters"))


def run_flag_encounter_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left-before-roomed, face-to-face and telehealth flags for every encounter row."""
    apply_job_settings(spark)
    return staging.flag_encounter_visits(_src(spark, source_dir, "encounters"))


def run_map_parent_clinic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parent primary-care clinic of every encounter row's department."""
    apply_job_settings(spark)
    return staging.map_parent_clinic(_src(spark, source_dir, "encounters"))


def run_classify_insurance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insurance class of every encounter row's coverage."""
    apply_job_settings(spark)
    return staging.classify_insurance(_src(spark, source_dir, "encounters"))


# --- treatment mart -----------------------------------------------------------

def treatment_appointments_from_sources(spark: SparkSession, source_dir: str,
                                        as_of: dt.date | str | None = None, bucket: str = "hour") -> DataFrame:
    """The mart as one plan over the source tables (staging inlined)."""
    return marts.treatment_appointments(
        staging.stage_encounters(_src(spark, source_dir, "encounters")),
        staging.stage_medication_orders(_src(spark, source_dir, "medications")),
        _src(spark, source_dir, "bridge_enrollment"),
        staging.stage_patients(_src(spark, source_dir, "patients"), as_of),
        bucket=bucket,
    )


def run_treatment_appointments(spark: SparkSession, source_dir: str,
                               as_of: dt.date | str | None = None, bucket: str = "hour") -> DataFrame:
    """Build and store the treatment-appointment mart; return it read back."""
    apply_job_settings(spark)
    return store_table(spark, treatment_appointments_from_sources(spark, source_dir, as_of, bucket),
                       "marts", "treatment_appointments")


def run_latest_prior_ed_visit(spark: SparkSession, source_dir: str, bucket: str = "hour") -> DataFrame:
    """Each treatment-clinic appointment with the latest earlier emergency visit, or NULLs."""
    apply_job_settings(spark)
    return marts.latest_prior_ed_visit(_src(spark, source_dir, "encounters"), bucket=bucket)


def run_appointments_with_prior_order(spark: SparkSession, source_dir: str, bucket: str = "hour") -> DataFrame:
    """Treatment-clinic appointments preceded by a buprenorphine order, with its latest time."""
    apply_job_settings(spark)
    return marts.appointments_with_prior_order(
        _src(spark, source_dir, "encounters"),
        staging.stage_medication_orders(_src(spark, source_dir, "medications")), bucket=bucket)


def run_ed_visit_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each patient's emergency visits numbered from the latest backwards."""
    apply_job_settings(spark)
    return marts.ed_visit_sequence(_src(spark, source_dir, "encounters"))


def run_enrollment_current_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current enrollment row and snapshot row count per patient."""
    apply_job_settings(spark)
    return marts.enrollment_current_status(_src(spark, source_dir, "bridge_enrollment"))


# --- linkage --------------------------------------------------------------------

def run_best_death_match_per_mrn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best presumed death-index match per zero-padded chart number."""
    apply_job_settings(spark)
    return linkage.best_death_match_per_mrn(_src(spark, source_dir, "death_manifest"))


def run_registry_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct patient to padded chart-number pairs over all registries."""
    apply_job_settings(spark)
    return linkage.registry_crosswalk(_src(spark, source_dir, "registry_members"))


def run_link_death_records(spark: SparkSession, source_dir: str, manifest_file: str | None = None) -> DataFrame:
    """Link the death manifest (read with its declared types) and write the linked table.

    ``manifest_file`` reads the manifest as delivered, tab-separated text;
    otherwise the ``death_manifest`` extract of ``source_dir`` is used.
    """
    apply_job_settings(spark)
    manifest = (read_delimited(spark, manifest_file, DEATH_MANIFEST) if manifest_file
                else _src(spark, source_dir, "death_manifest"))
    linked = linkage.link_death_records(manifest, _src(spark, source_dir, "registry_members"))
    return store_table(spark, linked, "linkage", "link_death_records")


def run_link_death_records_per_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linked death records reduced to one best row per patient."""
    apply_job_settings(spark)
    return linkage.link_death_records_per_patient(_src(spark, source_dir, "death_manifest"),
                                                  _src(spark, source_dir, "registry_members"))


def run_patient_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients grouped by chart numbers they share, transitively."""
    apply_job_settings(spark)
    pairs = linkage.registry_crosswalk(_src(spark, source_dir, "registry_members"))
    comps = bipartite_components(pairs, "pat_id", "pat_mrn_id")
    return comps.select("pat_id", F.col("component").alias("cluster_id"),
                        F.col("n_left").alias("n_patients"), F.col("n_right").alias("n_mrns"))


def run_merge_patient_charts(spark: SparkSession, source_dir: str, target: str = "merged_charts") -> DataFrame:
    """Merge each person's charts: store all tables on the surviving charts, and which chart went into which.

    Returns the merged patients with the charts and encounters of each.  The
    tables are stored as ``<target>/<table>.parquet``, so other jobs can read
    that folder as their source, this one too: it then changes nothing.
    """
    apply_job_settings(spark)
    merged = store_table(spark, charts.merged_charts(_src(spark, source_dir, "registry_members")), target, "chart_merges")
    patients = store_work_table(charts.merge_patients(_src(spark, source_dir, "patients"), merged), "merged-patients")
    stored = {name: store_table(spark, patients.drop("n_charts") if name == "patients"
                                else charts.on_surviving_charts(_src(spark, source_dir, name), merged), target, f"{name}.parquet")
              for name in charts.CHART_TABLES}
    seen = stored["encounters"].groupBy("pat_id").agg(F.countDistinct("pat_enc_csn_id").alias("n"))
    return (patients.join(seen, "pat_id", "left")
            .select(*patients.columns, F.coalesce("n", F.lit(0)).alias("n_encounters")))


# --- clinic visits -----------------------------------------------------------------

def prepared_visits(spark: SparkSession, source_dir: str, visit_file: str | None = None) -> DataFrame:
    """The visit file prepared for counting (date text without time, collapsed race flags)."""
    visits = (read_delimited(spark, visit_file, CLINIC_VISITS) if visit_file
              else _src(spark, source_dir, "clinic_visits"))
    return clinic.prepare_clinic_visits(visits)


def run_prepare_clinic_visits(spark: SparkSession, source_dir: str, visit_file: str | None = None) -> DataFrame:
    """Read the visit file with its declared types and write the prepared visits table.

    ``visit_file`` reads the file as delivered, tab-separated text; otherwise
    the ``clinic_visits`` extract of ``source_dir`` is used.
    """
    apply_job_settings(spark)
    return store_table(spark, prepared_visits(spark, source_dir, visit_file), "clinic", "prepared_clinic_visits")


def run_clinic_count_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """The count cube, exposed as the view ``clinic_count_cube``."""
    apply_job_settings(spark)
    return materialize_view(clinic.clinic_count_cube(prepared_visits(spark, source_dir)),
                            "clinic_count_cube")


def run_clinic_unique_patient_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct patients and visits by clinic, race and ethnicity and year, every subtotal marked."""
    apply_job_settings(spark)
    return clinic.clinic_unique_patient_cube(prepared_visits(spark, source_dir))


def run_clinic_monthly_patient_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits and distinct patients per clinic, race and ethnicity and month."""
    apply_job_settings(spark)
    return clinic.clinic_monthly_patient_counts(prepared_visits(spark, source_dir))


# --- data quality ------------------------------------------------------------------

def _linked_and_staged(spark: SparkSession, source_dir: str, as_of=None) -> tuple[DataFrame, DataFrame]:
    staged = staging.stage_patients(_src(spark, source_dir, "patients"), as_of)
    linked = linkage.link_death_records(_src(spark, source_dir, "death_manifest"),
                                        _src(spark, source_dir, "registry_members"))
    return staged, linked


def run_check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient ids repeated in the staged patients or the linked death records."""
    apply_job_settings(spark)
    return data_quality.check_unique_keys(*_linked_and_staged(spark, source_dir))


def run_check_not_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL patient-id counts of the staged patients and the linked death records."""
    apply_job_settings(spark)
    return data_quality.check_not_null_keys(*_linked_and_staged(spark, source_dir))


def run_check_enrollment_status_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrollment statuses outside the accepted list, with their row counts."""
    apply_job_settings(spark)
    return data_quality.check_enrollment_status_values(_src(spark, source_dir, "bridge_enrollment"))


def run_data_tests(spark: SparkSession, source_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """The five declared data tests; with ``raise_on_failure`` a failing test stops the run."""
    apply_job_settings(spark)
    staged, linked = _linked_and_staged(spark, source_dir)
    results = data_quality.run_data_tests(staged, linked, _src(spark, source_dir, "bridge_enrollment"))
    return data_quality.raise_on_failures(results) if raise_on_failure else results


def run_check_source_freshness(spark: SparkSession, source_dir: str,
                               as_of: dt.date | str | None = None) -> DataFrame:
    """Newest load stamp, its age and pass/error for each substance-use table."""
    apply_job_settings(spark)
    tables = {name: _src(spark, source_dir, name) for name in SUBSTANCE_USE_TABLES}
    return data_quality.check_source_freshness(tables, as_of)


def run_orphan_reference_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and values referring to encounters, patients or providers that do not exist."""
    apply_job_settings(spark)
    return data_quality.orphan_reference_check(lambda name: _src(spark, source_dir, name))


def run_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and blank counts for every column of every source table."""
    apply_job_settings(spark)
    return data_quality.null_profile({n: _src(spark, source_dir, n) for n in data_quality.PROFILED_TABLES})


def run_duplicate_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of every source table."""
    apply_job_settings(spark)
    return data_quality.duplicate_row_report(
        {n: _src(spark, source_dir, n) for n in data_quality.PROFILED_TABLES})


def run_quarantine_invalid_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write clean encounter rows and quarantined rows with reasons; return the quarantined ones."""
    apply_job_settings(spark)
    clean, bad = data_quality.split_invalid_encounters(_src(spark, source_dir, "encounters"))
    store_table(spark, clean, "staging", "encounters_clean")
    stored = store_table(spark, bad, "quarantine", "encounters")
    return stored.select("pat_enc_csn_id", "pat_id", "reasons")


def run_encounter_coverage_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounter ids carrying more than one distinct row."""
    apply_job_settings(spark)
    return data_quality.encounter_coverage_conflicts(_src(spark, source_dir, "encounters"))


def run_late_arrival_report(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
                            backfill_date: dt.date | str = data_quality.BACKFILL_DATE) -> DataFrame:
    """Rows of past years loaded after the last full backfill, per table and year."""
    apply_job_settings(spark)
    tables = {n: _src(spark, source_dir, n) for n in ("encounters", "diagnoses", "medications", "flowsheets")}
    return data_quality.late_arrival_report(tables, as_of, backfill_date)


# --- utilisation --------------------------------------------------------------------

def run_encounter_counts_by_department_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, encounters and patients per department and year, sorted."""
    apply_job_settings(spark)
    return utilisation.encounter_counts_by_department_year(_src(spark, source_dir, "encounters"))


def run_patient_encounter_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-patient encounters, emergency visits, appointments and first and last contact."""
    apply_job_settings(spark)
    return utilisation.patient_encounter_summary(_src(spark, source_dir, "encounters"))


def _staged_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_encounters(_src(spark, source_dir, "encounters"))


def run_payer_mix_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct encounters per year and insurance class and their share of the year."""
    apply_job_settings(spark)
    return utilisation.payer_mix_by_year(_staged_encounters(spark, source_dir))


def run_charges_by_insurance_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact charge totals per year and insurance class over distinct staged rows."""
    apply_job_settings(spark)
    return utilisation.charges_by_insurance_year(_staged_encounters(spark, source_dir))


def run_provider_encounter_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounters and patients per visit provider and year, with provider details."""
    apply_job_settings(spark)
    return utilisation.provider_encounter_volume(_src(spark, source_dir, "encounters"),
                                                 _src(spark, source_dir, "providers"))


def run_ed_arrivals_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct emergency arrivals by weekday and hour."""
    apply_job_settings(spark)
    return utilisation.ed_arrivals_by_weekday_hour(_src(spark, source_dir, "encounters"))


def run_telehealth_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of face-to-face encounters delivered by telehealth."""
    apply_job_settings(spark)
    return utilisation.telehealth_share_by_month(_staged_encounters(spark, source_dir))


def run_top_visit_reasons_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most frequent visit reasons of each year."""
    apply_job_settings(spark)
    return utilisation.top_visit_reasons_by_year(_src(spark, source_dir, "encounters"))


def run_department_los_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile stay per department and year."""
    apply_job_settings(spark)
    return utilisation.department_los_percentiles(_staged_encounters(spark, source_dir))


def run_approx_distinct_patients_by_clinic_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct patients per parent clinic and month."""
    apply_job_settings(spark)
    return utilisation.approx_distinct_patients_by_clinic_month(_staged_encounters(spark, source_dir))


# --- substance use ---------------------------------------------------------------------

def _staged_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_diagnoses(_src(spark, source_dir, "diagnoses"))


def _staged_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_medication_orders(_src(spark, source_dir, "medications"))


def run_distinct_diagnosis_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The diagnosis extract without exact repeated rows."""
    apply_job_settings(spark)
    return substance.distinct_diagnosis_rows(_src(spark, source_dir, "diagnoses"))


def run_first_substance_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last diagnosis date and counts per patient and substance label."""
    apply_job_settings(spark)
    return substance.first_substance_diagnosis(_staged_diagnoses(spark, source_dir))


def run_monthly_new_substance_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients first diagnosed with each substance label, per month."""
    apply_job_settings(spark)
    return substance.monthly_new_substance_patients(
        substance.first_substance_diagnosis(_staged_diagnoses(spark, source_dir)))


def run_polysubstance_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients with two or more substance labels in one calendar year."""
    apply_job_settings(spark)
    return substance.polysubstance_patients(_staged_diagnoses(spark, source_dir))


def run_icd10_code_counts_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diagnosis rows and patients per year and individual code."""
    apply_job_settings(spark)
    return substance.icd10_code_counts_by_year(_src(spark, source_dir, "diagnoses"))


def run_approx_top_diagnosis_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes present in at least 1% of their year's diagnosis rows."""
    apply_job_settings(spark)
    return substance.approx_top_diagnosis_codes(_src(spark, source_dir, "diagnoses"))


def run_ed_revisits_30d(spark: SparkSession, source_dir: str, bucket: str = "hour") -> DataFrame:
    """Each emergency visit with the next one and a 30-day revisit flag."""
    apply_job_settings(spark)
    return substance.ed_revisits_30d(_src(spark, source_dir, "encounters"), bucket=bucket)


def run_ed_revisit_risk(spark: SparkSession, source_dir: str, split_date: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Estimated risk of a return within 30 days for every emergency visit from ``split_date`` on."""
    apply_job_settings(spark)
    return revisit_risk.revisit_risk(_src(spark, source_dir, "encounters"),
                                     staging.stage_diagnoses(_src(spark, source_dir, "diagnoses")),
                                     staging.stage_medication_orders(_src(spark, source_dir, "medications")), split_date)


def run_ed_to_buprenorphine_days(spark: SparkSession, source_dir: str, bucket: str = "hour") -> DataFrame:
    """Days from each opioid-related emergency visit to the next buprenorphine order."""
    apply_job_settings(spark)
    return substance.ed_to_buprenorphine_days(_src(spark, source_dir, "encounters"),
                                              _staged_diagnoses(spark, source_dir),
                                              _staged_orders(spark, source_dir), bucket=bucket)


def run_mortality_after_opioid_ed_visit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths within a year of each patient's first opioid-related emergency visit."""
    apply_job_settings(spark)
    deaths = linkage.link_death_records_per_patient(_src(spark, source_dir, "death_manifest"),
                                                    _src(spark, source_dir, "registry_members"))
    return substance.mortality_after_opioid_ed_visit(_src(spark, source_dir, "encounters"),
                                                     _staged_diagnoses(spark, source_dir), deaths)


def run_buprenorphine_treatment_episodes(spark: SparkSession, source_dir: str, bucket: str = "month") -> DataFrame:
    """Continuous buprenorphine treatment episodes per patient."""
    apply_job_settings(spark)
    return substance.buprenorphine_treatment_episodes(_staged_orders(spark, source_dir), bucket=bucket)


def run_treatment_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each patient's first treatment episode lasted at least 90 days."""
    apply_job_settings(spark)
    return substance.treatment_retention(
        substance.buprenorphine_treatment_episodes(_staged_orders(spark, source_dir)))


def run_patient_event_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """One numbered timeline of encounters, diagnoses, orders and scores per patient."""
    apply_job_settings(spark)
    return substance.patient_event_timeline(
        _src(spark, source_dir, "encounters"), _staged_diagnoses(spark, source_dir),
        _src(spark, source_dir, "medications"), _src(spark, source_dir, "flowsheets"))


def run_flowsheet_score_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse scores; write valid ones and quarantine the rest with their raw text."""
    apply_job_settings(spark)
    parsed = substance.flowsheet_score_parse(_src(spark, source_dir, "flowsheets"))
    valid = store_table(spark, parsed.where(F.col("valid")), "staging", "flowsheet_scores")
    invalid = store_table(spark, parsed.where(~F.col("valid")), "quarantine", "flowsheet_scores")
    return valid.unionByName(invalid)


def run_latest_withdrawal_score_before_appointment(spark: SparkSession, source_dir: str, bucket: str = "hour") -> DataFrame:
    """Each appointment with the latest valid withdrawal score before it."""
    apply_job_settings(spark)
    return substance.latest_withdrawal_score_before_appointment(
        _src(spark, source_dir, "encounters"), _src(spark, source_dir, "flowsheets"), bucket=bucket)


# --- landing ------------------------------------------------------------------------

def run_land_enrollment(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Replace the stored enrollment snapshot, stamped with the run date."""
    apply_job_settings(spark)
    return landing.land_snapshot(spark, _src(spark, source_dir, "bridge_enrollment"), "bridge_enrollment", as_of)


def run_land_patients(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Replace the stored patient snapshot, stamped with the run date."""
    apply_job_settings(spark)
    return landing.land_snapshot(spark, _src(spark, source_dir, "patients"), "patients", as_of)


def run_land_providers(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Replace the stored provider list, stamped with the run date."""
    apply_job_settings(spark)
    return landing.land_snapshot(spark, _src(spark, source_dir, "providers"), "providers", as_of)


def _land_events(spark: SparkSession, source_dir: str, table: str, as_of, years) -> DataFrame:
    apply_job_settings(spark)
    return landing.land_events(spark, _src(spark, source_dir, table), table, as_of, years)


def run_land_encounters(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
                        years: list[int] | None = None) -> DataFrame:
    """Rewrite the requested years of the stored encounters (a backfill by default)."""
    return _land_events(spark, source_dir, "encounters", as_of, years)


def run_land_diagnoses(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
                       years: list[int] | None = None) -> DataFrame:
    """Rewrite the requested years of the stored diagnoses (a backfill by default)."""
    return _land_events(spark, source_dir, "diagnoses", as_of, years)


def run_land_flowsheets(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
                        years: list[int] | None = None) -> DataFrame:
    """Rewrite the requested years of the stored score flowsheets (a backfill by default)."""
    return _land_events(spark, source_dir, "flowsheets", as_of, years)


def run_land_medications(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
                         years: list[int] | None = None) -> DataFrame:
    """Rewrite the requested years of the stored medication orders (a backfill by default)."""
    return _land_events(spark, source_dir, "medications", as_of, years)


def run_land_substance_use_registry(spark: SparkSession, source_dir: str,
                                    as_of: dt.date | str | None = None, mode: str = "current",
                                    table: str | None = None) -> DataFrame:
    """Land the six substance-use tables and report rows stored per table and year."""
    apply_job_settings(spark)
    return landing.land_substance_use_registry(spark, lambda name: _src(spark, source_dir, name),
                                               as_of, mode, table)


def run_refresh_current_year(spark: SparkSession, source_dir: str,
                             as_of: dt.date | str | None = None) -> DataFrame:
    """Daily refresh: the run year of the event tables and both snapshots."""
    apply_job_settings(spark)
    return landing.refresh_current_year(spark, lambda name: _src(spark, source_dir, name), as_of)


# --- the registry models, end to end ------------------------------------------------------

def run_registry_models(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Build the staging tables, the treatment mart and the count view in dependency order.

    Every stored table is replaced as a whole, so a rerun after a stop
    rebuilds everything and no partial result survives.  The mart is built
    from the stored staging tables, which also cuts the plan's lineage.
    Returns the mart's rows.
    """
    apply_job_settings(spark)
    staged_patients = store_table(spark, staging.stage_patients(_src(spark, source_dir, "patients"), as_of),
                                  "staging", "stage_patients")
    staged_encounters = store_table(spark, staging.stage_encounters(_src(spark, source_dir, "encounters")),
                                    "staging", "stage_encounters")
    store_table(spark, staging.stage_diagnoses(_src(spark, source_dir, "diagnoses")),
                "staging", "stage_diagnoses")
    staged_orders = store_table(spark, staging.stage_medication_orders(_src(spark, source_dir, "medications")),
                                "staging", "stage_medication_orders")
    mart = store_table(spark, marts.treatment_appointments(
        staged_encounters, staged_orders, _src(spark, source_dir, "bridge_enrollment"), staged_patients),
        "marts", "treatment_appointments")
    materialize_view(clinic.clinic_count_cube(prepared_visits(spark, source_dir)), "clinic_count_cube")
    return mart


def run_ed_visit_followup_gap(spark: SparkSession, source_dir: str, bucket: str = "hour") -> DataFrame:
    """Opioid-related emergency visits with the next treatment-clinic appointment."""
    apply_job_settings(spark)
    return substance.ed_visit_followup_gap(_src(spark, source_dir, "encounters"),
                                           _staged_diagnoses(spark, source_dir), bucket=bucket)


def run_buprenorphine_days_covered(spark: SparkSession, source_dir: str, bucket: str = "month") -> DataFrame:
    """Days covered by buprenorphine orders per patient and year."""
    apply_job_settings(spark)
    return substance.buprenorphine_days_covered(_staged_orders(spark, source_dir), bucket=bucket)


def run_inpatient_readmissions_30d(spark: SparkSession, source_dir: str, bucket: str = "hour") -> DataFrame:
    """Inpatient stays with the next admission and a 30-day readmission flag."""
    apply_job_settings(spark)
    return utilisation.inpatient_readmissions_30d(_src(spark, source_dir, "encounters"), bucket=bucket)


def run_appointment_status_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Treatment-clinic appointments per month and status, with shares."""
    apply_job_settings(spark)
    return utilisation.appointment_status_mix_by_month(_src(spark, source_dir, "encounters"))


# --- cohorts --------------------------------------------------------------------------

def _stored_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Treatment episodes written once, for jobs that read them more than once."""
    return store_work_table(substance.buprenorphine_treatment_episodes(_staged_orders(spark, source_dir)), "episodes")


def run_registry_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """The registry's patients with the date they first met each criterion."""
    apply_job_settings(spark)
    return cohorts.registry_cohort(_staged_diagnoses(spark, source_dir), _staged_orders(spark, source_dir),
                                   _src(spark, source_dir, "encounters"))


def run_opioid_care_cascade(spark: SparkSession, source_dir: str) -> DataFrame:
    """From first opioid diagnosis to appointment, treatment and retention, by year of diagnosis."""
    apply_job_settings(spark)
    return cohorts.opioid_care_cascade(
        _staged_diagnoses(spark, source_dir), _src(spark, source_dir, "encounters"),
        substance.buprenorphine_treatment_episodes(_staged_orders(spark, source_dir)))


def run_clinic_substance_prevalence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each primary-care clinic's patients with each substance label."""
    apply_job_settings(spark)
    return cohorts.clinic_substance_prevalence(prepared_visits(spark, source_dir), _staged_diagnoses(spark, source_dir))


def run_ed_visits_after_treatment_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emergency visits in the 90 days before and after the first treatment-clinic appointment."""
    apply_job_settings(spark)
    return cohorts.ed_visits_after_treatment_start(_src(spark, source_dir, "encounters"))


def run_withdrawal_score_trend_by_episode(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last withdrawal score of every treatment episode."""
    apply_job_settings(spark)
    return cohorts.withdrawal_score_trend_by_episode(_stored_episodes(spark, source_dir),
                                                     _src(spark, source_dir, "flowsheets"))


# --- emergency departments ------------------------------------------------------------

def run_ed_occupancy_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily peak and mean of the patients present in each emergency department."""
    apply_job_settings(spark)
    return emergency.ed_occupancy_by_day(_src(spark, source_dir, "encounters"))


def run_clinic_ed_visit_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emergency visits of each clinic's patients against the number expected from age and sex."""
    apply_job_settings(spark)
    return emergency.clinic_ed_visit_rates(prepared_visits(spark, source_dir), _src(spark, source_dir, "encounters"),
                                           staging.stage_patients(_src(spark, source_dir, "patients")))


# --- patients over time -----------------------------------------------------------------

def _deaths_per_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    return linkage.link_death_records_per_patient(_src(spark, source_dir, "death_manifest"),
                                                  _src(spark, source_dir, "registry_members"))


def run_mortality_on_and_off_treatment(spark: SparkSession, source_dir: str,
                                       study_end: dt.date = longitudinal.STUDY_END) -> DataFrame:
    """Death rates on and off buprenorphine treatment by calendar year."""
    apply_job_settings(spark)
    return longitudinal.mortality_on_and_off_treatment(_stored_episodes(spark, source_dir),
                                                       _deaths_per_patient(spark, source_dir), study_end)


def run_patient_month_panel(spark: SparkSession, source_dir: str, last_day: dt.date = longitudinal.STUDY_END) -> DataFrame:
    """Store the month-by-month panel of all patients."""
    apply_job_settings(spark)
    encounters, flowsheets = _src(spark, source_dir, "encounters"), _src(spark, source_dir, "flowsheets")
    events = substance.patient_events(encounters, _staged_diagnoses(spark, source_dir), _src(spark, source_dir, "medications"),
                                      flowsheets)
    episodes = substance.buprenorphine_treatment_episodes(_staged_orders(spark, source_dir))
    panel = longitudinal.patient_month_panel(events, encounters, episodes, flowsheets,
                                             _deaths_per_patient(spark, source_dir), last_day)
    return store_table(spark, panel, "research", "patient_month_panel")


def run_deidentified_research_extract(spark: SparkSession, source_dir: str, secret: str = "study-1",
                                      as_of: dt.date | str | None = None) -> DataFrame:
    """Store the event timeline without identifiers; pass a secret of your own for an extract that leaves the registry."""
    apply_job_settings(spark)
    extract = longitudinal.deidentified_research_extract(
        run_patient_event_timeline(spark, source_dir), staging.stage_patients(_src(spark, source_dir, "patients"), as_of), secret)
    return store_table(spark, extract, "research", "deidentified_events")
