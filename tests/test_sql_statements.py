"""Each job against its DuckDB statement over the sf0.01 tables.

The statements are written independently of the Spark plans (plain joins,
correlated subqueries and window functions) and state what each job
returns; rows are compared as multisets.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from carelake.plans import (charts, clinic, cohorts, data_quality, emergency, jobs, linkage, longitudinal, marts, nightly, staging,
                            substance, utilisation)
from carelake.sources import landing
from carelake.streaming import registry_streams

from conftest import duck_views

PAIRS = {
    "treatment_appointments": (jobs.run_treatment_appointments, marts.TREATMENT_APPOINTMENTS_SQL),
    "latest_prior_ed_visit": (jobs.run_latest_prior_ed_visit, marts.LATEST_PRIOR_ED_VISIT_SQL),
    "appointments_with_prior_order": (jobs.run_appointments_with_prior_order,
                                      marts.APPOINTMENTS_WITH_PRIOR_ORDER_SQL),
    "ed_visit_sequence": (jobs.run_ed_visit_sequence, marts.ED_VISIT_SEQUENCE_SQL),
    "enrollment_current_status": (jobs.run_enrollment_current_status, marts.ENROLLMENT_CURRENT_STATUS_SQL),
    "stage_patients": (jobs.run_stage_patients, staging.STAGE_PATIENTS_SQL),
    "stage_encounters": (jobs.run_stage_encounters, staging.STAGE_ENCOUNTERS_SQL),
    "stage_diagnoses": (jobs.run_stage_diagnoses, staging.STAGE_DIAGNOSES_SQL),
    "stage_medication_orders": (jobs.run_stage_medication_orders, staging.STAGE_MEDICATION_ORDERS_SQL),
    "encounter_length_of_stay": (jobs.run_encounter_length_of_stay, staging.ENCOUNTER_LENGTH_OF_STAY_SQL),
    "flag_encounter_visits": (jobs.run_flag_encounter_visits, staging.FLAG_ENCOUNTER_VISITS_SQL),
    "map_parent_clinic": (jobs.run_map_parent_clinic, staging.MAP_PARENT_CLINIC_SQL),
    "classify_insurance": (jobs.run_classify_insurance, staging.CLASSIFY_INSURANCE_SQL),
    "best_death_match_per_mrn": (jobs.run_best_death_match_per_mrn, linkage.BEST_DEATH_MATCH_PER_MRN_SQL),
    "registry_crosswalk": (jobs.run_registry_crosswalk, linkage.REGISTRY_CROSSWALK_SQL),
    "link_death_records": (jobs.run_link_death_records, linkage.LINK_DEATH_RECORDS_SQL),
    "link_death_records_per_patient": (jobs.run_link_death_records_per_patient,
                                       linkage.LINK_DEATH_RECORDS_PER_PATIENT_SQL),
    "patient_identity_clusters": (jobs.run_patient_identity_clusters, linkage.PATIENT_IDENTITY_CLUSTERS_SQL),
    "prepare_clinic_visits": (jobs.run_prepare_clinic_visits, clinic.PREPARE_CLINIC_VISITS_SQL),
    "clinic_count_cube": (jobs.run_clinic_count_cube, clinic.CLINIC_COUNT_CUBE_SQL),
    "clinic_unique_patient_cube": (jobs.run_clinic_unique_patient_cube, clinic.CLINIC_UNIQUE_PATIENT_CUBE_SQL),
    "clinic_monthly_patient_counts": (jobs.run_clinic_monthly_patient_counts,
                                      clinic.CLINIC_MONTHLY_PATIENT_COUNTS_SQL),
    "check_unique_keys": (jobs.run_check_unique_keys, data_quality.CHECK_UNIQUE_KEYS_SQL),
    "check_not_null_keys": (jobs.run_check_not_null_keys, data_quality.CHECK_NOT_NULL_KEYS_SQL),
    "check_enrollment_status_values": (jobs.run_check_enrollment_status_values,
                                       data_quality.CHECK_ENROLLMENT_STATUS_VALUES_SQL),
    "run_data_tests": (jobs.run_data_tests, data_quality.RUN_DATA_TESTS_SQL),
    "check_source_freshness": (jobs.run_check_source_freshness, data_quality.CHECK_SOURCE_FRESHNESS_SQL),
    "orphan_reference_check": (jobs.run_orphan_reference_check, data_quality.ORPHAN_REFERENCE_CHECK_SQL),
    "null_profile": (jobs.run_null_profile, data_quality.NULL_PROFILE_SQL),
    "duplicate_row_report": (jobs.run_duplicate_row_report, data_quality.DUPLICATE_ROW_REPORT_SQL),
    "quarantine_invalid_encounters": (jobs.run_quarantine_invalid_encounters,
                                      data_quality.QUARANTINE_INVALID_ENCOUNTERS_SQL),
    "encounter_coverage_conflicts": (jobs.run_encounter_coverage_conflicts,
                                     data_quality.ENCOUNTER_COVERAGE_CONFLICTS_SQL),
    "late_arrival_report": (jobs.run_late_arrival_report, data_quality.LATE_ARRIVAL_REPORT_SQL),
    "encounter_counts_by_department_year": (jobs.run_encounter_counts_by_department_year,
                                            utilisation.ENCOUNTER_COUNTS_BY_DEPARTMENT_YEAR_SQL),
    "patient_encounter_summary": (jobs.run_patient_encounter_summary, utilisation.PATIENT_ENCOUNTER_SUMMARY_SQL),
    "payer_mix_by_year": (jobs.run_payer_mix_by_year, utilisation.PAYER_MIX_BY_YEAR_SQL),
    "charges_by_insurance_year": (jobs.run_charges_by_insurance_year, utilisation.CHARGES_BY_INSURANCE_YEAR_SQL),
    "provider_encounter_volume": (jobs.run_provider_encounter_volume, utilisation.PROVIDER_ENCOUNTER_VOLUME_SQL),
    "ed_arrivals_by_weekday_hour": (jobs.run_ed_arrivals_by_weekday_hour,
                                    utilisation.ED_ARRIVALS_BY_WEEKDAY_HOUR_SQL),
    "telehealth_share_by_month": (jobs.run_telehealth_share_by_month, utilisation.TELEHEALTH_SHARE_BY_MONTH_SQL),
    "top_visit_reasons_by_year": (jobs.run_top_visit_reasons_by_year, utilisation.TOP_VISIT_REASONS_BY_YEAR_SQL),
    "inpatient_readmissions_30d": (jobs.run_inpatient_readmissions_30d,
                                   utilisation.INPATIENT_READMISSIONS_30D_SQL),
    "appointment_status_mix_by_month": (jobs.run_appointment_status_mix_by_month,
                                        utilisation.APPOINTMENT_STATUS_MIX_BY_MONTH_SQL),
    "distinct_diagnosis_rows": (jobs.run_distinct_diagnosis_rows, substance.DISTINCT_DIAGNOSIS_ROWS_SQL),
    "first_substance_diagnosis": (jobs.run_first_substance_diagnosis, substance.FIRST_SUBSTANCE_DIAGNOSIS_SQL),
    "monthly_new_substance_patients": (jobs.run_monthly_new_substance_patients,
                                       substance.MONTHLY_NEW_SUBSTANCE_PATIENTS_SQL),
    "polysubstance_patients": (jobs.run_polysubstance_patients, substance.POLYSUBSTANCE_PATIENTS_SQL),
    "icd10_code_counts_by_year": (jobs.run_icd10_code_counts_by_year, substance.ICD10_CODE_COUNTS_BY_YEAR_SQL),
    "approx_top_diagnosis_codes": (jobs.run_approx_top_diagnosis_codes, substance.APPROX_TOP_DIAGNOSIS_CODES_SQL),
    "ed_revisits_30d": (jobs.run_ed_revisits_30d, substance.ED_REVISITS_30D_SQL),
    "ed_to_buprenorphine_days": (jobs.run_ed_to_buprenorphine_days, substance.ED_TO_BUPRENORPHINE_DAYS_SQL),
    "mortality_after_opioid_ed_visit": (jobs.run_mortality_after_opioid_ed_visit,
                                        substance.MORTALITY_AFTER_OPIOID_ED_VISIT_SQL),
    "buprenorphine_treatment_episodes": (jobs.run_buprenorphine_treatment_episodes,
                                         substance.BUPRENORPHINE_TREATMENT_EPISODES_SQL),
    "treatment_retention": (jobs.run_treatment_retention, substance.TREATMENT_RETENTION_SQL),
    "patient_event_timeline": (jobs.run_patient_event_timeline, substance.PATIENT_EVENT_TIMELINE_SQL),
    "flowsheet_score_parse": (jobs.run_flowsheet_score_parse, substance.FLOWSHEET_SCORE_PARSE_SQL),
    "latest_withdrawal_score_before_appointment": (jobs.run_latest_withdrawal_score_before_appointment,
                                                   substance.LATEST_WITHDRAWAL_SCORE_BEFORE_APPOINTMENT_SQL),
    "ed_visit_followup_gap": (jobs.run_ed_visit_followup_gap, substance.ED_VISIT_FOLLOWUP_GAP_SQL),
    "buprenorphine_days_covered": (jobs.run_buprenorphine_days_covered, substance.BUPRENORPHINE_DAYS_COVERED_SQL),
    "registry_cohort": (jobs.run_registry_cohort, cohorts.REGISTRY_COHORT_SQL),
    "opioid_care_cascade": (jobs.run_opioid_care_cascade, cohorts.OPIOID_CARE_CASCADE_SQL),
    "clinic_substance_prevalence": (jobs.run_clinic_substance_prevalence,
                                    cohorts.CLINIC_SUBSTANCE_PREVALENCE_SQL),
    "ed_visits_after_treatment_start": (jobs.run_ed_visits_after_treatment_start,
                                        cohorts.ED_VISITS_AFTER_TREATMENT_START_SQL),
    "withdrawal_score_trend_by_episode": (jobs.run_withdrawal_score_trend_by_episode,
                                          cohorts.WITHDRAWAL_SCORE_TREND_BY_EPISODE_SQL),
    "ed_occupancy_by_day": (jobs.run_ed_occupancy_by_day, emergency.ED_OCCUPANCY_BY_DAY_SQL),
    "clinic_ed_visit_rates": (jobs.run_clinic_ed_visit_rates, emergency.CLINIC_ED_VISIT_RATES_SQL),
    "mortality_on_and_off_treatment": (jobs.run_mortality_on_and_off_treatment, longitudinal.MORTALITY_ON_AND_OFF_TREATMENT_SQL),
    "patient_month_panel": (jobs.run_patient_month_panel, longitudinal.PATIENT_MONTH_PANEL_SQL),
    "deidentified_research_extract": (jobs.run_deidentified_research_extract, longitudinal.DEIDENTIFIED_RESEARCH_EXTRACT_SQL),
    "merge_patient_charts": (jobs.run_merge_patient_charts, charts.MERGE_PATIENT_CHARTS_SQL),
    "nightly_registry_run": (nightly.run_nightly_registry, nightly.NIGHTLY_REGISTRY_SQL),
    "land_enrollment": (jobs.run_land_enrollment, landing.LAND_ENROLLMENT_SQL),
    "land_patients": (jobs.run_land_patients, landing.LAND_PATIENTS_SQL),
    "land_providers": (jobs.run_land_providers, landing.LAND_PROVIDERS_SQL),
    "land_encounters": (jobs.run_land_encounters, landing.LAND_ENCOUNTERS_SQL),
    "land_diagnoses": (jobs.run_land_diagnoses, landing.LAND_DIAGNOSES_SQL),
    "land_flowsheets": (jobs.run_land_flowsheets, landing.LAND_FLOWSHEETS_SQL),
    "land_medications": (jobs.run_land_medications, landing.LAND_MEDICATIONS_SQL),
    "land_substance_use_registry": (jobs.run_land_substance_use_registry, landing.LAND_CURRENT_YEAR_REPORT_SQL),
    "refresh_current_year": (jobs.run_refresh_current_year, landing.LAND_CURRENT_YEAR_REPORT_SQL),
    "run_registry_models": (jobs.run_registry_models, marts.TREATMENT_APPOINTMENTS_SQL),
    "streaming_encounter_staging": (registry_streams.streaming_encounter_staging, staging.STAGE_ENCOUNTERS_SQL),
    "streaming_diagnosis_substances": (registry_streams.streaming_diagnosis_substances,
                                       staging.STAGE_DIAGNOSES_SQL),
    "streaming_enrollment_upsert": (registry_streams.streaming_enrollment_upsert,
                                    marts.ENROLLMENT_CURRENT_STATUS_SQL),
    "streaming_ed_arrivals_hourly": (registry_streams.streaming_ed_arrivals_hourly,
                                     registry_streams.ED_ARRIVALS_HOURLY_SQL),
    "streaming_treatment_alerts": (registry_streams.streaming_treatment_alerts, marts.TREATMENT_APPOINTMENTS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck_views(sf_dir)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_statement(spark, sf_dir, con, name):
    job, sql = PAIRS[name]
    got = _rows(job(spark, sf_dir).collect())
    want = _rows(con.sql(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
