"""The treatment-appointment mart and the appointment lookups it is built from.

For every treatment-clinic appointment the mart finds the patient's latest
emergency visit and latest buprenorphine order strictly before it.  Both are
as-of lookups done in one pass (``operators.timeline.asof_lookups``): one
shuffle on (patient, day) and one sort serve both, instead of pairing every
appointment with every visit and order of the patient.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.ordering import number_rows
from carelake.operators.timeline import asof_join, asof_lookups
from carelake.plans.staging import STAGE_ENCOUNTERS_SQL, STAGE_MEDICATION_ORDERS_SQL, STAGE_PATIENTS_SQL
from carelake.sources.sinks import store_work_table

#: Department of the outpatient treatment clinic.
TREATMENT_CLINIC = "HARBOR START"
#: Departments whose encounters count as emergency visits.
ED_DEPARTMENTS = ("HARBOR EMERGENCY", "HARBOR URGENT CARE CENTER MAIN")
#: ATC codes of buprenorphine products.
BUPRENORPHINE_CODES = ("N07BC51", "N07BC01")

APPOINTMENT_COLUMNS = (
    "pat_id", "pat_enc_csn_id", "day_of_week", "year", "appt_time", "appt_status_nm",
    "rsn_for_visit_list", "other_rsn_list", "insurance_class",
)

MART_COLUMNS = (
    "pat_id", "pat_enc_csn_id", "day_of_week", "year", "appt_time", "appt_status_nm",
    "rsn_for_visit_list", "other_rsn_list", "insurance_class", "bup_previous_time",
    "emer_adm_date", "emer_hospitalized_yn", "emer_disch_time", "emer_rsn_visit", "emer_rsn_other",
    "bridge_status", "bridge_start_date", "bridge_end_date", "age_yrs", "sex", "raceth",
    "language_primary", "relationship_status", "obot_appts_ed_seq",
)


def clinic_appointments(encounters: DataFrame, clinic: str = TREATMENT_CLINIC,
                        columns: Sequence[str] = ("pat_enc_csn_id", "pat_id", "appt_time")) -> DataFrame:
    """Encounter rows of the clinic with a patient and an appointment time, any status."""
    return (encounters
            .where((F.col("department_name") == F.lit(clinic))
                   & F.col("pat_id").isNotNull() & F.col("appt_time").isNotNull())
            .select(*columns))


def emergency_visits(encounters: DataFrame, departments: Sequence[str] = ED_DEPARTMENTS) -> DataFrame:
    """Encounters with an emergency admission time, or in an emergency department.

    Rows selected only by department have no admission time and so can never
    be an earlier visit; they are kept for completeness of the selection.
    """
    return encounters.where(F.col("emer_adm_date").isNotNull()
                            | F.col("department_name").isin(*departments))


def buprenorphine_orders(orders: DataFrame, codes: Sequence[str] = BUPRENORPHINE_CODES) -> DataFrame:
    """Orders of buprenorphine products (by exact ATC code)."""
    return orders.where(F.col("atc_code").isin(*codes))


def enrollment_rank() -> Column:
    """A struct whose minimum is a patient's current enrollment row.

    Fields order by latest start, then latest end, then status ascending,
    NULLs last in each; the row's own values ride along at the end.
    """
    return F.struct(
        F.col("enroll_start_dt").isNull().alias("_a"),
        (-F.unix_micros(F.col("enroll_start_dt").cast("timestamp"))).alias("_b"),
        F.col("enroll_end_dt").isNull().alias("_c"),
        (-F.unix_micros(F.col("enroll_end_dt").cast("timestamp"))).alias("_d"),
        F.col("enroll_status_name").isNull().alias("_e"),
        F.col("enroll_status_name").alias("enroll_status_name"),
        F.col("enroll_start_dt").alias("enroll_start_dt"),
        F.col("enroll_end_dt").alias("enroll_end_dt"))


def enrollment_current_status(enrollment: DataFrame) -> DataFrame:
    """One row per patient: the latest enrollment by start, then end, then status.

    A grouped minimum over ``enrollment_rank`` is a partial (map-side)
    aggregation, so a patient with very many snapshot rows still sends one
    row per task through the shuffle.
    """
    return (enrollment.where(F.col("pat_id").isNotNull())
            .groupBy("pat_id")
            .agg(F.min(enrollment_rank()).alias("_best"), F.count(F.lit(1)).alias("n_rows"))
            .select("pat_id", "_best.enroll_status_name", "_best.enroll_start_dt", "_best.enroll_end_dt",
                    F.col("n_rows").cast("long")))


ENROLLMENT_CURRENT_STATUS_SQL = """
SELECT pat_id, enroll_status_name, enroll_start_dt, enroll_end_dt, n_rows
FROM (
  SELECT *, count(*) OVER (PARTITION BY pat_id) AS n_rows,
         row_number() OVER (PARTITION BY pat_id ORDER BY enroll_start_dt DESC NULLS LAST,
                            enroll_end_dt DESC NULLS LAST, enroll_status_name ASC NULLS LAST) AS rn
  FROM bridge_enrollment WHERE pat_id IS NOT NULL
) WHERE rn = 1
"""


def latest_prior_ed_visit(encounters: DataFrame, clinic: str = TREATMENT_CLINIC,
                          departments: Sequence[str] = ED_DEPARTMENTS, bucket: str = "hour") -> DataFrame:
    """Each appointment with the patient's latest emergency visit strictly before it, or NULLs."""
    appts = clinic_appointments(encounters, clinic).distinct()
    ed = emergency_visits(encounters, departments)
    found = asof_join(appts, ed, ["pat_id"], "appt_time", "emer_adm_date",
                      F.struct(F.col("emer_adm_date"), F.col("pat_enc_csn_id")), "_ed", bucket=bucket)
    return found.select("pat_enc_csn_id", "pat_id", "appt_time",
                        F.col("_ed.pat_enc_csn_id").alias("ed_pat_enc_csn_id"),
                        F.col("_ed.emer_adm_date").alias("emer_adm_date"))


LATEST_PRIOR_ED_VISIT_SQL = """
WITH appts AS (
  SELECT DISTINCT pat_enc_csn_id, pat_id, appt_time FROM encounters
  WHERE department_name = 'HARBOR START' AND pat_id IS NOT NULL AND appt_time IS NOT NULL
), ed AS (
  SELECT pat_id, pat_enc_csn_id, emer_adm_date FROM encounters
  WHERE emer_adm_date IS NOT NULL AND pat_id IS NOT NULL
), ranked AS (
  SELECT a.pat_enc_csn_id, a.pat_id, a.appt_time, e.pat_enc_csn_id AS ed_pat_enc_csn_id, e.emer_adm_date,
         row_number() OVER (PARTITION BY a.pat_enc_csn_id, a.pat_id, a.appt_time
                            ORDER BY e.emer_adm_date DESC NULLS LAST, e.pat_enc_csn_id DESC NULLS LAST) AS rn
  FROM appts a LEFT JOIN ed e ON e.pat_id = a.pat_id AND e.emer_adm_date < a.appt_time
)
SELECT pat_enc_csn_id, pat_id, appt_time, ed_pat_enc_csn_id, emer_adm_date FROM ranked WHERE rn = 1
"""


def appointments_with_prior_order(encounters: DataFrame, orders: DataFrame,
                                  clinic: str = TREATMENT_CLINIC,
                                  codes: Sequence[str] = BUPRENORPHINE_CODES,
                                  bucket: str = "hour") -> DataFrame:
    """Appointments with the latest earlier buprenorphine order; others are dropped.

    ``orders`` are staged medication orders (canceled ones already removed).
    """
    appts = clinic_appointments(encounters, clinic).distinct()
    bup = buprenorphine_orders(orders, codes).where(F.col("pat_id").isNotNull())
    found = asof_join(appts, bup, ["pat_id"], "appt_time", "order_inst", F.col("order_inst"),
                      "bup_previous_time", bucket=bucket)
    return found.where(F.col("bup_previous_time").isNotNull())


APPOINTMENTS_WITH_PRIOR_ORDER_SQL = """
WITH appts AS (
  SELECT DISTINCT pat_enc_csn_id, pat_id, appt_time FROM encounters
  WHERE department_name = 'HARBOR START' AND pat_id IS NOT NULL AND appt_time IS NOT NULL
), bup AS (
  SELECT pat_id, order_inst FROM medications
  WHERE atc_code IN ('N07BC51', 'N07BC01') AND order_status_nm <> 'Canceled'
    AND order_inst IS NOT NULL AND pat_id IS NOT NULL
)
SELECT a.pat_enc_csn_id, a.pat_id, a.appt_time, max(b.order_inst) AS bup_previous_time
FROM appts a JOIN bup b ON b.pat_id = a.pat_id AND b.order_inst < a.appt_time
GROUP BY ALL
"""


def ed_visit_sequence(encounters: DataFrame) -> DataFrame:
    """Number each patient's emergency visits from the latest (1) backwards."""
    visits = (encounters
              .where(F.col("pat_id").isNotNull() & F.col("emer_adm_date").isNotNull())
              .select("pat_id", "pat_enc_csn_id", "emer_adm_date").distinct())
    numbered = number_rows(
        visits, ["pat_id"], [F.col("emer_adm_date").desc(), F.col("pat_enc_csn_id").desc_nulls_last()], "ed_seq")
    return numbered.select("pat_id", "pat_enc_csn_id", "emer_adm_date", F.col("ed_seq").cast("int"))


ED_VISIT_SEQUENCE_SQL = """
SELECT pat_id, pat_enc_csn_id, emer_adm_date,
       CAST(row_number() OVER (PARTITION BY pat_id ORDER BY emer_adm_date DESC,
                               pat_enc_csn_id DESC NULLS LAST) AS INTEGER) AS ed_seq
FROM (SELECT DISTINCT pat_id, pat_enc_csn_id, emer_adm_date FROM encounters
      WHERE pat_id IS NOT NULL AND emer_adm_date IS NOT NULL)
"""


def one_per_encounter(qualifying: DataFrame, *keys: str) -> DataFrame:
    """The best row of each encounter id (or of each combination of ``keys``) among qualifying appointments.

    The order is total, so the best of several patients' best rows is the best of all their rows.
    """
    latest = ("emer_adm_date", "emer_enc_csn_id", "appt_time", "bup_previous_time")
    then = ("pat_id", "day_of_week", "year", "appt_status_nm", "rsn_for_visit_list", "other_rsn_list",
            "insurance_class", "emer_hospitalized_yn", "emer_disch_time", "emer_rsn_visit", "emer_rsn_other")
    order = [F.col(c).desc_nulls_last() for c in latest] + [F.col(c).asc_nulls_last() for c in then]
    ranked = Window.partitionBy(*(keys or ("pat_enc_csn_id",))).orderBy(*order)
    return qualifying.withColumn("_rn", F.row_number().over(ranked)).where(F.col("_rn") == 1).drop("_rn")


def qualifying_appointments(staged_encounters: DataFrame, staged_orders: DataFrame, *,
                            clinic: str = TREATMENT_CLINIC, departments: Sequence[str] = ED_DEPARTMENTS,
                            codes: Sequence[str] = BUPRENORPHINE_CODES, keep_unmatched: bool = False,
                            bucket: str = "hour") -> DataFrame:
    """Treatment-clinic appointment rows with the patient's latest earlier emergency visit and order.

    The encounters are scanned once: the few rows that are an appointment or an
    emergency visit are stored with their columns, and all steps read those.
    Visits and orders of patients without an appointment are dropped before
    they are shuffled and sorted with their reason lists.
    """
    either = (F.col("department_name") == F.lit(clinic)) | F.col("emer_adm_date").isNotNull()
    staged_encounters = store_work_table(
        staged_encounters.where(F.col("pat_id").isNotNull() & either)
        .select(*APPOINTMENT_COLUMNS, "department_name", "emer_adm_date", "hosp_disch_time", "inp_adm_date"), "mart-encounters")
    appts = clinic_appointments(staged_encounters, clinic, APPOINTMENT_COLUMNS)
    patients = appts.select("pat_id").distinct()
    bup = buprenorphine_orders(staged_orders, codes).join(patients, "pat_id", "left_semi")
    ed = emergency_visits(staged_encounters, departments).where(F.col("emer_adm_date").isNotNull())
    # A visit recorded in several rows counts with the first of them in ascending order, NULLs last.
    hosp_yn = F.when(F.col("inp_adm_date").isNotNull(), F.lit("y")).otherwise(F.lit("n"))
    details = [x for c in ("hosp_disch_time", "rsn_for_visit_list", "other_rsn_list")
               for x in (F.isnull(c).alias(f"no_{c}"), F.col(c))]
    ed = (ed.join(patients, "pat_id", "left_semi").groupBy("pat_id", "emer_adm_date", "pat_enc_csn_id")
          .agg(F.min(F.struct(hosp_yn.alias("hosp_yn"), *details)).alias("visit")))
    ed_value = F.struct("emer_adm_date", "pat_enc_csn_id", "visit")
    found = asof_lookups(appts, ["pat_id"], "appt_time",
                         [(bup, "order_inst", F.col("order_inst"), "bup_previous_time"),
                          (ed, "emer_adm_date", ed_value, "_ed")],
                         bucket=bucket)
    if not keep_unmatched:
        found = found.where(F.col("bup_previous_time").isNotNull() & F.col("_ed").isNotNull())
    return found.select(
        *APPOINTMENT_COLUMNS, "bup_previous_time",
        F.col("_ed.emer_adm_date").alias("emer_adm_date"),
        F.col("_ed.pat_enc_csn_id").alias("emer_enc_csn_id"),
        F.col("_ed.visit.hosp_yn").alias("emer_hospitalized_yn"),
        F.col("_ed.visit.hosp_disch_time").alias("emer_disch_time"),
        F.col("_ed.visit.rsn_for_visit_list").alias("emer_rsn_visit"),
        F.col("_ed.visit.other_rsn_list").alias("emer_rsn_other"))


def with_patient_details(appointments: DataFrame, enrollment: DataFrame, staged_patients: DataFrame) -> DataFrame:
    """The mart's columns: each appointment with its patient's current enrollment and demographics."""
    bridge = enrollment_current_status(enrollment).select(
        "pat_id", F.col("enroll_status_name").alias("bridge_status"),
        F.col("enroll_start_dt").alias("bridge_start_date"),
        F.col("enroll_end_dt").alias("bridge_end_date"))
    demographics = staged_patients.select("pat_id", "age_yrs", "sex", "raceth", "language_primary",
                                          "relationship_status")
    return (appointments
            .join(bridge, "pat_id", "left")
            .join(demographics, "pat_id", "left")
            .withColumn("obot_appts_ed_seq", F.lit(1).cast("int"))
            .select(*MART_COLUMNS))


def treatment_appointments(staged_encounters: DataFrame, staged_orders: DataFrame,
                           enrollment: DataFrame, staged_patients: DataFrame, **options) -> DataFrame:
    """The flagship mart: one row per treatment-clinic appointment encounter id.

    An appointment is kept when its patient has an emergency visit and a
    buprenorphine order strictly before the appointment time
    (``keep_unmatched`` keeps the others too, with NULLs).  The visit columns
    come from the latest such visit (ties: highest visit encounter id), the
    order time is the latest earlier order, enrollment is the patient's
    current enrollment row and demographics come from the staged patients.
    ``options`` are those of ``qualifying_appointments``.
    """
    qualifying = qualifying_appointments(staged_encounters, staged_orders, **options)
    return with_patient_details(one_per_encounter(qualifying), enrollment, staged_patients)


def treatment_appointments_sql(staged_encounters: str, staged_orders: str, staged_patients: str) -> str:
    """Brute-force DuckDB statement of the mart over SQL subqueries of the staged inputs."""
    return f"""
WITH se AS ({staged_encounters}), sm AS ({staged_orders}), sp AS ({staged_patients}),
appts AS (
  SELECT pat_id, pat_enc_csn_id, day_of_week, year, appt_time, appt_status_nm, rsn_for_visit_list,
         other_rsn_list, insurance_class
  FROM se WHERE department_name = 'HARBOR START' AND pat_id IS NOT NULL AND appt_time IS NOT NULL
), ed AS (
  SELECT pat_id, pat_enc_csn_id AS ed_csn, emer_adm_date, hosp_disch_time AS emer_disch_time,
         rsn_for_visit_list AS emer_rsn_visit, other_rsn_list AS emer_rsn_other,
         CASE WHEN inp_adm_date IS NOT NULL THEN 'y' ELSE 'n' END AS emer_hospitalized_yn
  FROM se WHERE emer_adm_date IS NOT NULL AND pat_id IS NOT NULL
), bup AS (
  SELECT pat_id, order_inst FROM sm
  WHERE atc_code IN ('N07BC51', 'N07BC01') AND pat_id IS NOT NULL AND order_inst IS NOT NULL
), with_bup AS (
  SELECT a.*, (SELECT max(b.order_inst) FROM bup b
               WHERE b.pat_id = a.pat_id AND b.order_inst < a.appt_time) AS bup_previous_time
  FROM appts a
), ranked AS (
  SELECT a.*, e.emer_adm_date, e.emer_hospitalized_yn, e.emer_disch_time, e.emer_rsn_visit,
         e.emer_rsn_other,
         row_number() OVER (PARTITION BY a.pat_enc_csn_id ORDER BY
           e.emer_adm_date DESC NULLS LAST, e.ed_csn DESC NULLS LAST, a.appt_time DESC NULLS LAST,
           a.bup_previous_time DESC NULLS LAST, a.pat_id ASC NULLS LAST, a.day_of_week ASC NULLS LAST,
           a.year ASC NULLS LAST, a.appt_status_nm ASC NULLS LAST, a.rsn_for_visit_list ASC NULLS LAST,
           a.other_rsn_list ASC NULLS LAST, a.insurance_class ASC NULLS LAST,
           e.emer_hospitalized_yn ASC NULLS LAST, e.emer_disch_time ASC NULLS LAST,
           e.emer_rsn_visit ASC NULLS LAST, e.emer_rsn_other ASC NULLS LAST) AS rn
  FROM with_bup a JOIN ed e ON e.pat_id = a.pat_id AND e.emer_adm_date < a.appt_time
  WHERE a.bup_previous_time IS NOT NULL
), bridge AS ({ENROLLMENT_CURRENT_STATUS_SQL})
SELECT r.pat_id, r.pat_enc_csn_id, r.day_of_week, r.year, r.appt_time, r.appt_status_nm,
       r.rsn_for_visit_list, r.other_rsn_list, r.insurance_class, r.bup_previous_time,
       r.emer_adm_date, r.emer_hospitalized_yn, r.emer_disch_time, r.emer_rsn_visit, r.emer_rsn_other,
       b.enroll_status_name AS bridge_status, b.enroll_start_dt AS bridge_start_date,
       b.enroll_end_dt AS bridge_end_date, p.age_yrs, p.sex, p.raceth, p.language_primary,
       p.relationship_status, CAST(1 AS INTEGER) AS obot_appts_ed_seq
FROM ranked r LEFT JOIN bridge b ON b.pat_id = r.pat_id LEFT JOIN sp p ON p.pat_id = r.pat_id
WHERE r.rn = 1
"""


TREATMENT_APPOINTMENTS_SQL = treatment_appointments_sql(
    STAGE_ENCOUNTERS_SQL, STAGE_MEDICATION_ORDERS_SQL, STAGE_PATIENTS_SQL)
