"""Encounter utilisation reports: volumes, payer mix, stays, arrivals and summaries.

All are grouped aggregates with partial (map-side) aggregation, so a hot
patient or department costs one pre-aggregated row per task in the shuffle.
Distinct counts are rewritten by Catalyst into a two-level aggregation keyed
on the counted value as well, which spreads a hot group over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.scalar import day_name, month_start, to_day
from carelake.operators.timeline import asof_join
from carelake.plans.marts import ED_DEPARTMENTS, TREATMENT_CLINIC
from carelake.plans.staging import STAGE_ENCOUNTERS_SQL


def encounter_counts_by_department_year(encounters: DataFrame) -> DataFrame:
    """Rows, encounters and patients per exact department name and year, sorted."""
    return (encounters.groupBy("department_name", "year")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("pat_enc_csn_id").alias("n_encounters"),
                 F.countDistinct("pat_id").alias("n_patients"))
            .orderBy(F.col("department_name").asc_nulls_last(), F.col("year").asc_nulls_last()))


ENCOUNTER_COUNTS_BY_DEPARTMENT_YEAR_SQL = """
SELECT department_name, year, count(*) AS n_rows, count(DISTINCT pat_enc_csn_id) AS n_encounters,
       count(DISTINCT pat_id) AS n_patients
FROM encounters GROUP BY ALL ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST
"""


def patient_encounter_summary(encounters: DataFrame) -> DataFrame:
    """Per patient: encounters, emergency visits, appointments and first/last contact date."""
    csn = F.col("pat_enc_csn_id")
    return (encounters.where(F.col("pat_id").isNotNull()).groupBy("pat_id")
            .agg(F.countDistinct(csn).alias("n_encounters"),
                 F.countDistinct(F.when(F.col("emer_adm_date").isNotNull(), csn)).alias("n_ed_visits"),
                 F.countDistinct(F.when(F.col("appt_time").isNotNull(), csn)).alias("n_appointments"),
                 F.min(to_day("contact_date")).alias("first_contact"),
                 F.max(to_day("contact_date")).alias("last_contact")))


PATIENT_ENCOUNTER_SUMMARY_SQL = """
SELECT pat_id, count(DISTINCT pat_enc_csn_id) AS n_encounters,
       count(DISTINCT CASE WHEN emer_adm_date IS NOT NULL THEN pat_enc_csn_id END) AS n_ed_visits,
       count(DISTINCT CASE WHEN appt_time IS NOT NULL THEN pat_enc_csn_id END) AS n_appointments,
       min(CAST(contact_date AS DATE)) AS first_contact, max(CAST(contact_date AS DATE)) AS last_contact
FROM encounters WHERE pat_id IS NOT NULL GROUP BY pat_id
"""


def payer_mix_by_year(staged_encounters: DataFrame) -> DataFrame:
    """Distinct encounters per year and insurance class, and their share of the year."""
    rows = staged_encounters.where(F.col("pat_enc_csn_id").isNotNull() & F.col("year").isNotNull())
    by_class = rows.groupBy("year", "insurance_class").agg(
        F.countDistinct("pat_enc_csn_id").alias("n_encounters"))
    by_year = rows.groupBy("year").agg(F.countDistinct("pat_enc_csn_id").alias("_year_total"))
    return (by_class.join(by_year, "year")
            .select("year", "insurance_class", "n_encounters",
                    (F.col("n_encounters") / F.col("_year_total")).cast("double").alias("share")))


PAYER_MIX_BY_YEAR_SQL = f"""
WITH se AS ({STAGE_ENCOUNTERS_SQL}),
r AS (SELECT * FROM se WHERE pat_enc_csn_id IS NOT NULL AND year IS NOT NULL),
c AS (SELECT year, insurance_class, count(DISTINCT pat_enc_csn_id) AS n_encounters FROM r GROUP BY ALL),
y AS (SELECT year, count(DISTINCT pat_enc_csn_id) AS total FROM r GROUP BY ALL)
SELECT c.year, c.insurance_class, c.n_encounters, CAST(c.n_encounters AS DOUBLE) / y.total AS share
FROM c JOIN y USING (year)
"""


def charges_by_insurance_year(staged_encounters: DataFrame) -> DataFrame:
    """Exact charge totals per year and insurance class over distinct staged rows."""
    return (staged_encounters.distinct().groupBy("year", "insurance_class")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count("tot_chgs").alias("n_charged"),
                 F.sum("tot_chgs").cast("decimal(28,2)").alias("total_charges")))


CHARGES_BY_INSURANCE_YEAR_SQL = f"""
SELECT year, insurance_class, count(*) AS n_rows, count(tot_chgs) AS n_charged,
       CAST(sum(tot_chgs) AS DECIMAL(28, 2)) AS total_charges
FROM (SELECT DISTINCT * FROM ({STAGE_ENCOUNTERS_SQL})) GROUP BY ALL
"""


def provider_encounter_volume(encounters: DataFrame, providers: DataFrame) -> DataFrame:
    """Encounters and patients per visit provider and year, with provider details."""
    volume = (encounters.where(F.col("visit_prov_id").isNotNull() & F.col("year").isNotNull())
              .groupBy("visit_prov_id", "year")
              .agg(F.countDistinct("pat_enc_csn_id").alias("n_encounters"),
                   F.countDistinct("pat_id").alias("n_patients")))
    details = providers.select(F.col("prov_id").alias("visit_prov_id"), "prov_type", "prov_name",
                               "active_status")
    return volume.join(details, "visit_prov_id", "left")


PROVIDER_ENCOUNTER_VOLUME_SQL = """
SELECT v.visit_prov_id, v.year, v.n_encounters, v.n_patients, p.prov_type, p.prov_name, p.active_status
FROM (SELECT visit_prov_id, year, count(DISTINCT pat_enc_csn_id) AS n_encounters,
             count(DISTINCT pat_id) AS n_patients
      FROM encounters WHERE visit_prov_id IS NOT NULL AND year IS NOT NULL GROUP BY ALL) v
LEFT JOIN providers p ON p.prov_id = v.visit_prov_id
"""


def ed_arrivals_by_weekday_hour(encounters: DataFrame,
                                departments: Sequence[str] = ED_DEPARTMENTS) -> DataFrame:
    """Distinct emergency arrivals by weekday and hour of the arrival time."""
    rows = encounters.where(F.col("adt_arrival_time").isNotNull()
                            & F.col("department_name").isin(*departments))
    return (rows.groupBy(day_name(to_day("adt_arrival_time")).alias("weekday"),
                         F.hour("adt_arrival_time").cast("int").alias("hour"))
            .agg(F.countDistinct("pat_enc_csn_id").alias("n_arrivals")))


ED_ARRIVALS_BY_WEEKDAY_HOUR_SQL = """
SELECT dayname(adt_arrival_time) AS weekday, CAST(hour(adt_arrival_time) AS INTEGER) AS hour,
       count(DISTINCT pat_enc_csn_id) AS n_arrivals
FROM encounters
WHERE adt_arrival_time IS NOT NULL
  AND department_name IN ('HARBOR EMERGENCY', 'HARBOR URGENT CARE CENTER MAIN')
GROUP BY ALL
"""


def telehealth_share_by_month(staged_encounters: DataFrame) -> DataFrame:
    """Share of each month's face-to-face encounters that were delivered by telehealth."""
    rows = staged_encounters.where((F.col("face_to_face_flag") == 1) & F.col("contact_date").isNotNull())
    csn = F.col("pat_enc_csn_id")
    return (rows.groupBy(month_start("contact_date").alias("month_start"))
            .agg(F.countDistinct(csn).alias("n_face_to_face"),
                 F.countDistinct(F.when(F.col("telehealth_flag") == 1, csn)).alias("n_telehealth"))
            .withColumn("share", (F.col("n_telehealth") / F.col("n_face_to_face")).cast("double")))


TELEHEALTH_SHARE_BY_MONTH_SQL = f"""
SELECT month_start, n_face_to_face, n_telehealth, CAST(n_telehealth AS DOUBLE) / n_face_to_face AS share
FROM (SELECT CAST(date_trunc('month', contact_date) AS DATE) AS month_start,
             count(DISTINCT pat_enc_csn_id) AS n_face_to_face,
             count(DISTINCT CASE WHEN telehealth_flag = 1 THEN pat_enc_csn_id END) AS n_telehealth
      FROM ({STAGE_ENCOUNTERS_SQL}) WHERE face_to_face_flag = 1 AND contact_date IS NOT NULL GROUP BY 1)
"""


def _reason_items(column: str) -> F.Column:
    pieces = F.transform(F.split(F.col(column), ","), lambda x: F.upper(F.trim(x)))
    return F.filter(pieces, lambda x: x != F.lit(""))


def top_visit_reasons_by_year(encounters: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` visit reasons per year by distinct encounters (case-insensitive)."""
    reasons = (encounters.where(F.col("year").isNotNull() & F.col("rsn_for_visit_list").isNotNull())
               .select("year", "pat_enc_csn_id",
                       F.explode(_reason_items("rsn_for_visit_list")).alias("reason")))
    counts = reasons.groupBy("year", "reason").agg(F.countDistinct("pat_enc_csn_id").alias("n_encounters"))
    w = Window.partitionBy("year").orderBy(F.col("n_encounters").desc(), F.col("reason").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top)
            .select("year", "rank", "reason", "n_encounters"))


TOP_VISIT_REASONS_BY_YEAR_SQL = """
WITH items AS (
  SELECT year, pat_enc_csn_id, upper(trim(r)) AS reason
  FROM (SELECT year, pat_enc_csn_id, unnest(string_split(rsn_for_visit_list, ',')) AS r
        FROM encounters WHERE year IS NOT NULL AND rsn_for_visit_list IS NOT NULL)
), counts AS (
  SELECT year, reason, count(DISTINCT pat_enc_csn_id) AS n_encounters FROM items
  WHERE reason <> '' GROUP BY ALL
)
SELECT year, CAST(rank AS INTEGER) AS rank, reason, n_encounters FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY n_encounters DESC, reason ASC) AS rank FROM counts
) WHERE rank <= 10
"""


def department_los_percentiles(staged_encounters: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile stay (minutes) per department and year.

    ``percentile_approx`` keeps a bounded sketch per group, so the result's
    rank error is at most n / ``accuracy`` whatever the group size.
    """
    values = (staged_encounters
              .where(F.col("hosp_los_mins").isNotNull() & (F.col("hosp_los_mins") >= 0))
              .select("department_name", "year", "pat_enc_csn_id", "hosp_los_mins").distinct())
    return (values.groupBy("department_name", "year")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("hosp_los_mins", [0.5, 0.9], accuracy).alias("_p"))
            .select("department_name", "year", "n", F.col("_p")[0].cast("long").alias("p50_mins"),
                    F.col("_p")[1].cast("long").alias("p90_mins")))


def approx_distinct_patients_by_clinic_month(staged_encounters: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per parent clinic and month."""
    rows = staged_encounters.where(F.col("pcmh_parent").isNotNull() & F.col("pat_id").isNotNull()
                                   & F.col("contact_date").isNotNull())
    return (rows.groupBy("pcmh_parent", month_start("contact_date").alias("month_start"))
            .agg(F.approx_count_distinct("pat_id", rsd).alias("n_patients_est")))


def inpatient_stays(encounters: DataFrame) -> DataFrame:
    """Distinct inpatient stays: (patient, encounter, admission, discharge) with an admission date."""
    return (encounters.where(F.col("pat_id").isNotNull() & F.col("inp_adm_date").isNotNull())
            .select("pat_id", "pat_enc_csn_id", F.col("inp_adm_date").alias("admission"),
                    F.col("hosp_disch_time").alias("discharge"))
            .distinct())


def inpatient_readmissions_30d(encounters: DataFrame, days: int = 30, bucket: str = "hour") -> DataFrame:
    """Each inpatient stay with the patient's next admission after its discharge.

    ``next_admission`` is the earliest inpatient admission of the same patient
    strictly after the discharge time (a stay without a discharge time has
    none); ``readmitted_30d`` is true when it falls within ``days`` days
    (24-hour periods) of the discharge.  The lookup is the bucketed forward
    as-of join, so a patient with many stays is spread over many tasks.
    """
    stays = inpatient_stays(encounters)
    admissions = stays.select("pat_id", "admission")
    found = asof_join(stays, admissions, ["pat_id"], "discharge", "admission", F.col("admission"),
                      "next_admission", direction="forward", strict=True, bucket=bucket)
    limit = F.col("discharge") + F.expr(f"INTERVAL {int(days)} DAYS")
    return found.withColumn("readmitted_30d", F.coalesce(F.col("next_admission") <= limit, F.lit(False)))


INPATIENT_READMISSIONS_30D_SQL = """
WITH s AS (SELECT DISTINCT pat_id, pat_enc_csn_id, inp_adm_date AS admission, hosp_disch_time AS discharge
           FROM encounters WHERE pat_id IS NOT NULL AND inp_adm_date IS NOT NULL),
n AS (SELECT s.*, (SELECT min(b.admission) FROM s b WHERE b.pat_id = s.pat_id AND b.admission > s.discharge)
             AS next_admission FROM s)
SELECT *, coalesce(next_admission <= discharge + INTERVAL 30 DAY, false) AS readmitted_30d FROM n
"""


def appointment_status_mix_by_month(encounters: DataFrame, clinic: str = TREATMENT_CLINIC) -> DataFrame:
    """Treatment-clinic appointments per month and appointment status, with each status's share.

    Appointments are distinct encounter ids with an appointment time; an
    encounter carried by several coverage rows counts once per status it
    shows.  ``share`` divides by the month's distinct appointments.
    """
    rows = (encounters.where((F.col("department_name") == F.lit(clinic)) & F.col("appt_time").isNotNull()
                             & F.col("pat_enc_csn_id").isNotNull())
            .select(month_start("appt_time").alias("month_start"), "appt_status_nm", "pat_enc_csn_id"))
    by_status = rows.groupBy("month_start", "appt_status_nm").agg(
        F.countDistinct("pat_enc_csn_id").alias("n_appointments"))
    by_month = rows.groupBy("month_start").agg(F.countDistinct("pat_enc_csn_id").alias("_month_total"))
    return (by_status.join(by_month, "month_start")
            .select("month_start", "appt_status_nm", "n_appointments",
                    (F.col("n_appointments") / F.col("_month_total")).cast("double").alias("share")))


APPOINTMENT_STATUS_MIX_BY_MONTH_SQL = """
WITH r AS (SELECT CAST(date_trunc('month', appt_time) AS DATE) AS month_start, appt_status_nm, pat_enc_csn_id
           FROM encounters WHERE department_name = 'HARBOR START' AND appt_time IS NOT NULL
             AND pat_enc_csn_id IS NOT NULL),
s AS (SELECT month_start, appt_status_nm, count(DISTINCT pat_enc_csn_id) AS n_appointments FROM r GROUP BY ALL),
m AS (SELECT month_start, count(DISTINCT pat_enc_csn_id) AS total FROM r GROUP BY ALL)
SELECT s.month_start, s.appt_status_nm, s.n_appointments, CAST(s.n_appointments AS DOUBLE) / m.total AS share
FROM s JOIN m USING (month_start)
"""
