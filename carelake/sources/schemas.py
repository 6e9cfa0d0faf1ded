"""Declared schemas of the registry source tables.

Readers bind columns by name and cast to these types, so a yearly file whose
column came out untyped (all NULL) still lines up with the others.
Timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_D = T.DateType()


def _schema(*fields: tuple) -> T.StructType:
    """Build a StructType from (name, type[, nullable]) tuples."""
    return T.StructType([T.StructField(f[0], f[1], f[2] if len(f) > 2 else True) for f in fields])


PATIENTS = _schema(
    ("pat_id", _S), ("birth_date", _TS), ("pat_sex", _S), ("ethnic_group_nm", _S),
    ("patient_race", _S), ("language_nm", _S), ("marital_status_nm", _S), ("loaded_at", _D),
)

ENCOUNTERS = _schema(
    ("pat_id", _S), ("hsp_account_id", _L), ("pat_enc_csn_id", _L), ("contact_date", _TS),
    ("year", _I), ("enc_type_nm", _S), ("department_name", _S), ("department_specialty", _S),
    ("appt_time", _TS), ("appt_status_nm", _S), ("rsn_for_visit_list", _S), ("other_rsn_list", _S),
    ("adt_arrival_time", _TS), ("hosp_admsn_time", _TS), ("inp_adm_date", _TS), ("op_adm_date", _TS),
    ("emer_adm_date", _TS), ("hosp_disch_time", _TS), ("tot_chgs", T.DecimalType(18, 2)),
    ("visit_prov_id", _S), ("pcp_prov_id", _S), ("admission_prov_id", _S),
    ("bill_attend_prov_id", _S), ("product_type_nm", _S), ("payor_name", _S), ("loaded_at", _D),
)

DIAGNOSES = _schema(
    ("pat_id", _S), ("pat_enc_csn_id", _L), ("year", _I), ("contact_date", _TS),
    ("current_icd10_list", _S), ("dx_name", _S), ("loaded_at", _D),
)

MEDICATIONS = _schema(
    ("pat_id", _S), ("pat_enc_csn_id", _L), ("order_inst", _TS), ("start_date", _D),
    ("end_date", _D), ("discon_time", _TS), ("ordering_mode_nm", _S), ("order_status_nm", _S),
    ("order_class_nm", _S), ("atc_code", _S), ("atc_title", _S), ("loaded_at", _D),
)

FLOWSHEETS = _schema(
    ("pat_id", _S), ("pat_enc_csn_id", _L), ("recorded_time", _TS), ("adt_department_name", _S),
    ("flo_meas_id", _L), ("flo_meas_name", _S), ("meas_value", _S), ("loaded_at", _D),
)

BRIDGE_ENROLLMENT = _schema(
    ("pat_id", _S), ("enroll_status_name", _S), ("enroll_start_dt", _TS), ("enroll_end_dt", _TS),
    ("loaded_at", _D),
)

PROVIDERS = _schema(
    ("prov_id", _S), ("prov_type", _S), ("prov_name", _S), ("sex", _S), ("active_status", _S),
    ("specialty_list", _S), ("loaded_at", _D),
)

REGISTRY_MEMBERS = _schema(("pat_id", _S), ("pat_mrn_id", _L), ("registry_name", _S))

#: The death-index manifest as delivered (tab-separated text in production).
DEATH_MANIFEST = _schema(
    ("pat_mrn_id", _L, False), ("ndi_year_death_full", _S), ("ndi_month_death", _S),
    ("ndi_day_death", _S), ("ndi_exact_match", _S), ("ndi_prob_score", _L), ("ndi_status_code", _L),
)

#: The primary-care visit file as delivered (tab-separated text in production).
CLINIC_VISITS = _schema(
    ("pat_id", _S), ("pat_enc_csn_id", _L, False), ("contact_date", _S), ("department_name", _S),
    ("hispanic_flag", _L), ("african_american_flag", _L), ("white_flag", _L), ("other_flag", _L),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "patients": PATIENTS,
    "encounters": ENCOUNTERS,
    "diagnoses": DIAGNOSES,
    "medications": MEDICATIONS,
    "flowsheets": FLOWSHEETS,
    "bridge_enrollment": BRIDGE_ENROLLMENT,
    "providers": PROVIDERS,
    "registry_members": REGISTRY_MEMBERS,
    "death_manifest": DEATH_MANIFEST,
    "clinic_visits": CLINIC_VISITS,
}

#: Substance-use tables that carry a load stamp and a freshness rule.
SUBSTANCE_USE_TABLES = (
    "bridge_enrollment", "diagnoses", "encounters", "flowsheets", "medications", "patients",
)
