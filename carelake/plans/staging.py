"""Staging models: recode the landed registry tables row by row.

Each model is one projection (plus a filter or an explode) over a whole
table: no shuffle, so it scales with the number of input files.  Row counts
follow the input exactly; repeated rows stay repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import rules
from carelake.functions.scalar import boundary_diff, day_name, to_day, year_diff


def as_of_column(as_of: dt.date | str | None) -> Column:
    """The run date as a column; today's date when not given."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


# --- patients -----------------------------------------------------------------

def stage_patients(patients: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """One row per patient row: birth date, age in calendar years and recoded demographics."""
    return patients.select(
        "pat_id",
        to_day("birth_date").alias("birth_date"),
        year_diff("birth_date", as_of_column(as_of)).alias("age_yrs"),
        F.coalesce(F.col("pat_sex"), F.lit("unknown")).alias("sex"),
        rules.race_ethnicity().alias("raceth"),
        rules.primary_language().alias("language_primary"),
        rules.relationship_status().alias("relationship_status"),
    )


STAGE_PATIENTS_SQL = """
SELECT pat_id,
       CAST(birth_date AS DATE) AS birth_date,
       CAST(year(current_date) - year(birth_date) AS BIGINT) AS age_yrs,
       coalesce(pat_sex, 'unknown') AS sex,
       CASE WHEN ethnic_group_nm = 'Hispanic, Latino or Spanish ethnicity' THEN 'hispanic'
            WHEN contains(patient_race, 'black') THEN 'nh black'
            WHEN starts_with(patient_race, 'asian') OR contains(patient_race, 'indian')
                 OR contains(patient_race, 'hawaiian') OR contains(patient_race, 'other') THEN 'nh other'
            WHEN contains(patient_race, 'caucasian') THEN 'nh white'
            ELSE 'unknown' END AS raceth,
       CASE WHEN language_nm IS NULL THEN 'unknown'
            WHEN language_nm = 'English' THEN 'english'
            WHEN language_nm = 'Spanish' THEN 'spanish'
            WHEN language_nm IN ('American Sign Language', 'Deaf (none ASL)') THEN 'american sign language'
            WHEN language_nm = 'Unknown' THEN 'unknown'
            ELSE 'other' END AS language_primary,
       CASE WHEN marital_status_nm IN ('Divorced', 'Legally Separated', 'Single', 'Windowed') THEN 'single'
            WHEN marital_status_nm IN ('Common Law', 'Life Partner', 'Married', 'Significant Other')
                 THEN 'in a relationship'
            WHEN marital_status_nm = 'Other' THEN 'other'
            ELSE 'unknown' END AS relationship_status
FROM patients
"""


# --- encounters ---------------------------------------------------------------

def length_of_stay_columns() -> list[Column]:
    """Weekday of the contact date and the three stay lengths of an encounter row."""
    return [
        day_name(to_day("contact_date")).alias("day_of_week"),
        boundary_diff("minute", "hosp_admsn_time", "hosp_disch_time").alias("hosp_los_mins"),
        boundary_diff("hour", "hosp_admsn_time", "hosp_disch_time").alias("hosp_los_hrs"),
        boundary_diff("day", "hosp_admsn_time", "hosp_disch_time").alias("hosp_los_days"),
    ]


def visit_flag_columns() -> list[Column]:
    """The three visit flags of an encounter row."""
    return [
        rules.left_before_roomed_flag().alias("left_before_roomed_flag"),
        rules.face_to_face_flag().alias("face_to_face_flag"),
        rules.telehealth_flag().alias("telehealth_flag"),
    ]


def encounter_length_of_stay(encounters: DataFrame) -> DataFrame:
    """Weekday of the contact date and stay length in minute, hour and day boundaries."""
    return encounters.select("pat_enc_csn_id", to_day("contact_date").alias("contact_date"),
                             *length_of_stay_columns())


def flag_encounter_visits(encounters: DataFrame) -> DataFrame:
    """Left-before-roomed, face-to-face and telehealth flags (1 or NULL)."""
    return encounters.select("pat_enc_csn_id", "enc_type_nm", *visit_flag_columns())


def map_parent_clinic(encounters: DataFrame) -> DataFrame:
    """Parent primary-care clinic of each encounter's department."""
    return encounters.select("pat_enc_csn_id", "department_name",
                             rules.parent_clinic().alias("pcmh_parent"))


def classify_insurance(encounters: DataFrame) -> DataFrame:
    """Insurance class of each encounter's coverage row."""
    return encounters.select("pat_enc_csn_id", "product_type_nm", "payor_name",
                             rules.insurance_class().alias("insurance_class"))


#: Encounter columns carried into the staged table, in order.
STAGED_ENCOUNTER_COLUMNS = (
    "pat_id", "hsp_account_id", "pat_enc_csn_id", "contact_date", "year", "enc_type_nm",
    "department_name", "department_specialty", "appt_time", "appt_status_nm",
    "rsn_for_visit_list", "other_rsn_list", "adt_arrival_time", "hosp_admsn_time",
    "inp_adm_date", "op_adm_date", "emer_adm_date", "hosp_disch_time", "tot_chgs",
    "visit_prov_id", "pcp_prov_id", "admission_prov_id", "bill_attend_prov_id",
)


def stage_encounters(encounters: DataFrame) -> DataFrame:
    """One row per encounter row with weekday, stay lengths, flags, parent clinic and insurance class."""
    carried = [to_day("contact_date").alias("contact_date") if c == "contact_date" else F.col(c)
               for c in STAGED_ENCOUNTER_COLUMNS]
    return encounters.select(
        *carried,
        *length_of_stay_columns(),
        *visit_flag_columns(),
        rules.parent_clinic().alias("pcmh_parent"),
        rules.insurance_class().alias("insurance_class"),
    )


_LOS_SQL = """
       dayname(CAST(contact_date AS DATE)) AS day_of_week,
       CAST(date_diff('minute', hosp_admsn_time, hosp_disch_time) AS BIGINT) AS hosp_los_mins,
       CAST(date_diff('hour', hosp_admsn_time, hosp_disch_time) AS BIGINT) AS hosp_los_hrs,
       CAST(date_diff('day', hosp_admsn_time, hosp_disch_time) AS BIGINT) AS hosp_los_days"""

_FLAGS_SQL = """
       CAST(CASE WHEN adt_arrival_time IS NOT NULL AND hosp_admsn_time IS NULL THEN 1 END AS INTEGER)
           AS left_before_roomed_flag,
       CAST(CASE WHEN enc_type_nm IN ('Initial consult', 'Anti-coag visit', 'Procedure visit',
           'Office Visit', 'Routine Prenatal', 'Initial Prenatal', 'Postpartum Visit', 'Walk-In',
           'Nurse Only', 'Social Work', 'Surgical Consult', 'Clinical Support', 'Pre-OP Evaluation',
           'Hospital Encounter', 'Appointment', 'TH-Phone', 'TH-Video', 'Telemedicine', 'SBIRT')
           THEN 1 END AS INTEGER) AS face_to_face_flag,
       CAST(CASE WHEN enc_type_nm IN ('TH-Phone', 'TH-Video', 'Telemedicine') THEN 1 END AS INTEGER)
           AS telehealth_flag"""

_PARENT_SQL = """
       CASE WHEN contains(department_name, 'diamond hill') THEN 'diamond hill'
            WHEN contains(department_name, 'family health') THEN 'family health'
            WHEN contains(department_name, 'legacy health') THEN 'legacy health'
            WHEN contains(department_name, 'magnolia') THEN 'magnolia'
            WHEN contains(department_name, 'northeast') THEN 'northeast'
            WHEN contains(department_name, 'northwest') THEN 'northwest'
            WHEN contains(department_name, 'polytechnic') THEN 'polytechnic'
            WHEN contains(department_name, 'south campus') THEN 'south campus'
            WHEN contains(department_name, 'southeast') THEN 'southeast'
            WHEN contains(department_name, 'stop six') THEN 'stop six'
            WHEN contains(department_name, 'true worth') THEN 'true worth'
            WHEN contains(department_name, 'viola m pitts') THEN 'viola pitts'
            WHEN contains(department_name, 'watauga') THEN 'watauga' END AS pcmh_parent"""

_INSURANCE_SQL = """
       CASE WHEN product_type_nm IN ('COMMERCIAL', 'NON-CONTRACTED COMMERCIAL') THEN 'commercial'
            WHEN product_type_nm IN ('MEDICARE', 'MANAGED MEDICARE') THEN 'medicare'
            WHEN product_type_nm IN ('MEDICAID', 'MANAGED MEDICAID') THEN 'medicaid'
            WHEN product_type_nm = 'CHARITY' THEN 'hospital-based medical assistance'
            WHEN product_type_nm = 'GRANTS' THEN 'grants'
            WHEN product_type_nm = 'GOVERNMENT OTHER' THEN 'other'
            WHEN product_type_nm IN ('LIABILITY', 'WORKER''S COMP') THEN 'liability'
            WHEN product_type_nm = 'COUNTY INMATE' OR contains(payor_name, 'jail')
                 OR contains(payor_name, 'inmate') THEN 'inmate'
            WHEN contains(product_type_nm, 'self') THEN 'self-pay'
            ELSE 'unknown' END AS insurance_class"""

ENCOUNTER_LENGTH_OF_STAY_SQL = f"""
SELECT pat_enc_csn_id, CAST(contact_date AS DATE) AS contact_date,{_LOS_SQL}
FROM encounters
"""

FLAG_ENCOUNTER_VISITS_SQL = f"""
SELECT pat_enc_csn_id, enc_type_nm,{_FLAGS_SQL}
FROM encounters
"""

MAP_PARENT_CLINIC_SQL = f"""
SELECT pat_enc_csn_id, department_name,{_PARENT_SQL}
FROM encounters
"""

CLASSIFY_INSURANCE_SQL = f"""
SELECT pat_enc_csn_id, product_type_nm, payor_name,{_INSURANCE_SQL}
FROM encounters
"""

STAGE_ENCOUNTERS_SQL = f"""
SELECT pat_id, hsp_account_id, pat_enc_csn_id, CAST(contact_date AS DATE) AS contact_date, year,
       enc_type_nm, department_name, department_specialty, appt_time, appt_status_nm,
       rsn_for_visit_list, other_rsn_list, adt_arrival_time, hosp_admsn_time, inp_adm_date,
       op_adm_date, emer_adm_date, hosp_disch_time, tot_chgs, visit_prov_id, pcp_prov_id,
       admission_prov_id, bill_attend_prov_id,{_LOS_SQL},{_FLAGS_SQL},{_PARENT_SQL},{_INSURANCE_SQL}
FROM encounters
"""


# --- diagnoses ----------------------------------------------------------------

def stage_diagnoses(diagnoses: DataFrame, overdose_fragment: str = rules.OVERDOSE_FRAGMENT) -> DataFrame:
    """One row per diagnosis row and matching substance label, with an overdose flag.

    The labels are computed as a fixed array in one projection, exploded and
    the non-matching slots dropped, so the table is read once and the whole
    step stays in generated code; rows without a contact date give no row.
    """
    return (diagnoses
            .where(F.col("contact_date").isNotNull())
            .select("pat_id", "pat_enc_csn_id",
                    F.explode(rules.substance_labels()).alias("substance_type"),
                    F.col("current_icd10_list").alias("icd10"),
                    to_day("contact_date").alias("dx_date"),
                    rules.overdose_yn(fragment=overdose_fragment).alias("overdose_yn"))
            .where(F.col("substance_type").isNotNull()))


_OPIOID_WORD_SQL = ("(contains(dx_name, 'opiate') OR contains(dx_name, 'opioid') OR contains(dx_name, 'methadone')"
                    " OR contains(dx_name, 'heroin') OR contains(dx_name, 'fentanyl'))")

STAGE_DIAGNOSES_SQL = f"""
WITH labelled AS (
  SELECT d.*, l.substance_type, l.ok
  FROM diagnoses d,
  LATERAL (VALUES
    ('alcohol', contains(current_icd10_list, 'F10')),
    ('opioid', contains(current_icd10_list, 'F11') OR {_OPIOID_WORD_SQL}),
    ('cannabis', contains(current_icd10_list, 'F12')),
    ('sedative', contains(current_icd10_list, 'F13')),
    ('cocaine', contains(current_icd10_list, 'F14')),
    ('other_stimulant', contains(current_icd10_list, 'F15') AND NOT contains(dx_name, 'methamp')),
    ('methamphetamine', contains(dx_name, 'methamp')),
    ('hallucinogen', contains(current_icd10_list, 'F16')),
    ('nicotine', contains(current_icd10_list, 'F17')),
    ('inhalant', contains(current_icd10_list, 'F18')),
    ('other_psychoactive', contains(current_icd10_list, 'F19') AND NOT contains(dx_name, 'methamp')
                            AND NOT {_OPIOID_WORD_SQL})
  ) AS l(substance_type, ok)
  WHERE contact_date IS NOT NULL
)
SELECT pat_id, pat_enc_csn_id, substance_type, current_icd10_list AS icd10,
       CAST(contact_date AS DATE) AS dx_date,
       CASE WHEN contains(current_icd10_list, 'T.') THEN 'y' ELSE 'n' END AS overdose_yn
FROM labelled WHERE ok
"""


# --- medication orders ----------------------------------------------------------

MEDICATION_ORDER_COLUMNS = (
    "pat_id", "pat_enc_csn_id", "order_inst", "start_date", "end_date", "discon_time",
    "ordering_mode_nm", "order_status_nm", "order_class_nm", "atc_code", "atc_title",
)


def stage_medication_orders(medications: DataFrame, excluded_status: str = "Canceled") -> DataFrame:
    """Drop canceled orders; a NULL status is dropped too (``!=`` is never true for NULL)."""
    return medications.where(F.col("order_status_nm") != F.lit(excluded_status)).select(
        *MEDICATION_ORDER_COLUMNS)


STAGE_MEDICATION_ORDERS_SQL = """
SELECT pat_id, pat_enc_csn_id, order_inst, start_date, end_date, discon_time, ordering_mode_nm,
       order_status_nm, order_class_nm, atc_code, atc_title
FROM medications WHERE order_status_nm <> 'Canceled'
"""
