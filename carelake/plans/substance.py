"""Substance-use analytics: diagnoses, buprenorphine treatment, scores and outcomes.

Per-patient orderings (timelines, next visits, treatment episodes) use the
time-bucketed operators of ``carelake.operators.timeline`` so that a
patient with a very long history is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.scalar import month_start, to_day
from carelake.operators.ordering import number_rows
from carelake.operators.timeline import asof_join, running_aggregate
from carelake.plans.linkage import LINK_DEATH_RECORDS_PER_PATIENT_SQL
from carelake.plans.marts import BUPRENORPHINE_CODES, TREATMENT_CLINIC, clinic_appointments
from carelake.plans.staging import STAGE_DIAGNOSES_SQL, STAGE_MEDICATION_ORDERS_SQL

# --- diagnoses ------------------------------------------------------------------


def distinct_diagnosis_rows(diagnoses: DataFrame) -> DataFrame:
    """Exact repeated diagnosis rows removed (all columns compared, NULL equal to NULL)."""
    return diagnoses.distinct()


DISTINCT_DIAGNOSIS_ROWS_SQL = "SELECT DISTINCT * FROM diagnoses"


def first_substance_diagnosis(staged_diagnoses: DataFrame) -> DataFrame:
    """First and last diagnosis date, rows and encounters per patient and substance label."""
    return (staged_diagnoses.where(F.col("pat_id").isNotNull())
            .groupBy("pat_id", "substance_type")
            .agg(F.min("dx_date").alias("first_dx_date"), F.max("dx_date").alias("last_dx_date"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("pat_enc_csn_id").alias("n_encounters")))


FIRST_SUBSTANCE_DIAGNOSIS_SQL = f"""
SELECT pat_id, substance_type, min(dx_date) AS first_dx_date, max(dx_date) AS last_dx_date,
       count(*) AS n_rows, count(DISTINCT pat_enc_csn_id) AS n_encounters
FROM ({STAGE_DIAGNOSES_SQL}) WHERE pat_id IS NOT NULL GROUP BY ALL
"""


def monthly_new_substance_patients(first_diagnoses: DataFrame) -> DataFrame:
    """Patients whose first diagnosis of a label falls in each month."""
    return (first_diagnoses.groupBy("substance_type", month_start("first_dx_date").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("n_new_patients")))


MONTHLY_NEW_SUBSTANCE_PATIENTS_SQL = f"""
SELECT substance_type, CAST(date_trunc('month', first_dx_date) AS DATE) AS month_start,
       count(*) AS n_new_patients
FROM ({FIRST_SUBSTANCE_DIAGNOSIS_SQL}) GROUP BY ALL
"""


def polysubstance_patients(staged_diagnoses: DataFrame) -> DataFrame:
    """Patients with two or more distinct substance labels in one calendar year."""
    labels = (staged_diagnoses.where(F.col("pat_id").isNotNull())
              .select("pat_id", F.year("dx_date").cast("int").alias("dx_year"), "substance_type")
              .distinct())
    return (labels.groupBy("pat_id", "dx_year")
            .agg(F.array_sort(F.collect_list("substance_type")).alias("_labels"))
            .where(F.size("_labels") >= 2)
            .select("pat_id", "dx_year", F.size("_labels").cast("long").alias("n_substances"),
                    F.array_join("_labels", ",").alias("substances")))


POLYSUBSTANCE_PATIENTS_SQL = f"""
SELECT pat_id, dx_year, count(*) AS n_substances, string_agg(substance_type, ',' ORDER BY substance_type) AS substances
FROM (SELECT DISTINCT pat_id, CAST(year(dx_date) AS INTEGER) AS dx_year, substance_type
      FROM ({STAGE_DIAGNOSES_SQL}) WHERE pat_id IS NOT NULL)
GROUP BY ALL HAVING count(*) >= 2
"""


def code_items(column: str = "current_icd10_list") -> Column:
    """Distinct non-empty codes of a comma-separated list, trimmed, case kept."""
    pieces = F.transform(F.split(F.col(column), ","), lambda x: F.trim(x))
    return F.array_distinct(F.filter(pieces, lambda x: x != F.lit("")))


def _diagnosis_codes(diagnoses: DataFrame) -> DataFrame:
    return (diagnoses.where(F.col("current_icd10_list").isNotNull() & F.col("contact_date").isNotNull())
            .select(F.year("contact_date").cast("int").alias("dx_year"), "pat_id",
                    F.explode(code_items()).alias("code")))


def icd10_code_counts_by_year(diagnoses: DataFrame) -> DataFrame:
    """Diagnosis rows and distinct patients per year and individual code."""
    return (_diagnosis_codes(diagnoses).groupBy("dx_year", "code")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("pat_id").alias("n_patients")))


_CODES_SQL = """
SELECT DISTINCT rid, dx_year, pat_id, code FROM (
  SELECT rid, dx_year, pat_id, trim(unnest(string_split(current_icd10_list, ','))) AS code
  FROM (SELECT row_number() OVER () AS rid, CAST(year(contact_date) AS INTEGER) AS dx_year, pat_id,
               current_icd10_list
        FROM diagnoses WHERE current_icd10_list IS NOT NULL AND contact_date IS NOT NULL)
) WHERE code <> ''
"""

ICD10_CODE_COUNTS_BY_YEAR_SQL = f"""
SELECT dx_year, code, count(*) AS n_rows, count(DISTINCT pat_id) AS n_patients
FROM ({_CODES_SQL}) GROUP BY ALL
"""


def approx_top_diagnosis_codes(diagnoses: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Codes present in at least ``min_share`` of their year's diagnosis rows.

    Counts come from an exact grouped count with map-side partial
    aggregation; the number of distinct (year, code) pairs is small, so an
    exact count costs no more than a sketch and has no error.
    """
    rows = diagnoses.where(F.col("current_icd10_list").isNotNull() & F.col("contact_date").isNotNull())
    per_year = rows.groupBy(F.year("contact_date").cast("int").alias("dx_year")).agg(
        F.count(F.lit(1)).alias("_n"))
    counts = _diagnosis_codes(diagnoses).groupBy("dx_year", "code").agg(
        F.count(F.lit(1)).alias("n_rows_est"))
    return (counts.join(per_year, "dx_year")
            .where(F.col("n_rows_est") >= F.lit(min_share) * F.col("_n"))
            .select("dx_year", "code", "n_rows_est"))


APPROX_TOP_DIAGNOSIS_CODES_SQL = f"""
WITH n AS (SELECT CAST(year(contact_date) AS INTEGER) AS dx_year, count(*) AS n FROM diagnoses
           WHERE current_icd10_list IS NOT NULL AND contact_date IS NOT NULL GROUP BY 1),
c AS (SELECT dx_year, code, count(*) AS n_rows_est FROM ({_CODES_SQL}) GROUP BY ALL)
SELECT c.dx_year, c.code, c.n_rows_est FROM c JOIN n USING (dx_year) WHERE c.n_rows_est >= 0.01 * n.n
"""


# --- emergency visits and outcomes -----------------------------------------------

def ed_visits(encounters: DataFrame) -> DataFrame:
    return (encounters.where(F.col("pat_id").isNotNull() & F.col("emer_adm_date").isNotNull())
            .select("pat_id", "pat_enc_csn_id", "emer_adm_date").distinct())


def ed_revisits_30d(encounters: DataFrame, days: int = 30, bucket: str = "hour") -> DataFrame:
    """Each emergency visit with the patient's next later visit and a 30-day revisit flag."""
    visits = ed_visits(encounters)
    found = asof_join(visits, visits, ["pat_id"], "emer_adm_date", "emer_adm_date",
                      F.col("emer_adm_date"), "next_emer_adm_date", direction="forward", bucket=bucket)
    limit = F.col("emer_adm_date") + F.expr(f"INTERVAL {int(days)} DAYS")
    return found.withColumn("revisit_30d", F.coalesce(F.col("next_emer_adm_date") <= limit, F.lit(False)))


ED_REVISITS_30D_SQL = """
WITH v AS (SELECT DISTINCT pat_id, pat_enc_csn_id, emer_adm_date FROM encounters
           WHERE pat_id IS NOT NULL AND emer_adm_date IS NOT NULL),
n AS (SELECT a.pat_id, a.pat_enc_csn_id, a.emer_adm_date,
             (SELECT min(b.emer_adm_date) FROM v b
              WHERE b.pat_id = a.pat_id AND b.emer_adm_date > a.emer_adm_date) AS next_emer_adm_date
      FROM v a)
SELECT *, coalesce(next_emer_adm_date <= emer_adm_date + INTERVAL 30 DAY, false) AS revisit_30d FROM n
"""


def opioid_ed_visits(encounters: DataFrame, staged_diagnoses: DataFrame) -> DataFrame:
    """Emergency visits with an 'opioid' diagnosis on the same encounter and patient."""
    opioid = (staged_diagnoses.where(F.col("substance_type") == "opioid")
              .select("pat_id", "pat_enc_csn_id").distinct())
    return ed_visits(encounters).join(opioid, ["pat_id", "pat_enc_csn_id"], "left_semi")


def buprenorphine_orders(staged_orders: DataFrame, codes: Sequence[str] = BUPRENORPHINE_CODES) -> DataFrame:
    """Buprenorphine orders with a patient and an order time."""
    return staged_orders.where(F.col("atc_code").isin(*codes) & F.col("pat_id").isNotNull()
                               & F.col("order_inst").isNotNull())


def ed_to_buprenorphine_days(encounters: DataFrame, staged_diagnoses: DataFrame,
                             staged_orders: DataFrame, bucket: str = "hour") -> DataFrame:
    """Days from each opioid-related emergency visit to the next buprenorphine order."""
    visits = opioid_ed_visits(encounters, staged_diagnoses)
    found = asof_join(visits, buprenorphine_orders(staged_orders), ["pat_id"], "emer_adm_date",
                      "order_inst", F.col("order_inst"), "first_order_time", direction="forward",
                      strict=False, bucket=bucket)
    return found.withColumn("days_to_order", F.datediff(to_day("first_order_time"),
                                                        to_day("emer_adm_date")).cast("long"))


_OPIOID_VISITS_SQL = f"""
SELECT DISTINCT e.pat_id, e.pat_enc_csn_id, e.emer_adm_date FROM encounters e
WHERE e.pat_id IS NOT NULL AND e.emer_adm_date IS NOT NULL
  AND EXISTS (SELECT 1 FROM ({STAGE_DIAGNOSES_SQL}) d WHERE d.substance_type = 'opioid'
              AND d.pat_id = e.pat_id AND d.pat_enc_csn_id = e.pat_enc_csn_id)
"""

_BUP_ORDERS_SQL = f"""
SELECT pat_id, order_inst, start_date, end_date FROM ({STAGE_MEDICATION_ORDERS_SQL})
WHERE atc_code IN ('N07BC51', 'N07BC01') AND pat_id IS NOT NULL AND order_inst IS NOT NULL
"""

ED_TO_BUPRENORPHINE_DAYS_SQL = f"""
WITH v AS ({_OPIOID_VISITS_SQL}), o AS ({_BUP_ORDERS_SQL}),
f AS (SELECT v.*, (SELECT min(o.order_inst) FROM o WHERE o.pat_id = v.pat_id
                   AND o.order_inst >= v.emer_adm_date) AS first_order_time FROM v)
SELECT *, CAST(date_diff('day', CAST(emer_adm_date AS DATE), CAST(first_order_time AS DATE)) AS BIGINT)
       AS days_to_order FROM f
"""


def death_date_from_text(text: str = "ndi_death_date") -> Column:
    """A 'year/month/day' text of plain numbers as a date; NULL when not a real date."""
    parts = F.split(F.col(text), "/")
    ok = F.col(text).rlike(r"^[0-9]{1,4}/[0-9]{1,2}/[0-9]{1,2}\z")
    stamp = F.try_make_timestamp_ntz(parts[0].cast("int"), parts[1].cast("int"), parts[2].cast("int"),
                                     F.lit(0), F.lit(0), F.lit(0))
    return F.when(ok, stamp.cast("date"))


def mortality_after_opioid_ed_visit(encounters: DataFrame, staged_diagnoses: DataFrame,
                                    deaths_per_patient: DataFrame, horizon_days: int = 365) -> DataFrame:
    """Per patient with an opioid-related emergency visit: death within a year of the first one."""
    first = (opioid_ed_visits(encounters, staged_diagnoses).groupBy("pat_id")
             .agg(F.min(to_day("emer_adm_date")).alias("first_visit_date")))
    deaths = deaths_per_patient.select("pat_id", death_date_from_text().alias("death_date"))
    days = F.datediff("death_date", "first_visit_date").cast("long")
    return (first.join(deaths, "pat_id", "left")
            .select("pat_id", "first_visit_date", "death_date", days.alias("days_to_death"),
                    F.coalesce(days.between(0, horizon_days), F.lit(False)).alias("died_within_365d")))


def mortality_after_opioid_ed_visit_sql(deaths_per_patient_sql: str) -> str:
    """DuckDB statement of the mortality report over a statement of the per-patient deaths."""
    return f"""
WITH f AS (SELECT pat_id, min(CAST(emer_adm_date AS DATE)) AS first_visit_date
           FROM ({_OPIOID_VISITS_SQL}) GROUP BY pat_id),
d AS (SELECT pat_id, CAST(CASE WHEN regexp_full_match(ndi_death_date, '[0-9]{{1,4}}/[0-9]{{1,2}}/[0-9]{{1,2}}')
                              THEN try_strptime(ndi_death_date, '%Y/%m/%d') END AS DATE) AS death_date
      FROM ({deaths_per_patient_sql}))
SELECT f.pat_id, f.first_visit_date, d.death_date,
       CAST(date_diff('day', f.first_visit_date, d.death_date) AS BIGINT) AS days_to_death,
       coalesce(date_diff('day', f.first_visit_date, d.death_date) BETWEEN 0 AND 365, false) AS died_within_365d
FROM f LEFT JOIN d USING (pat_id)
"""


MORTALITY_AFTER_OPIOID_ED_VISIT_SQL = mortality_after_opioid_ed_visit_sql(LINK_DEATH_RECORDS_PER_PATIENT_SQL)


# --- buprenorphine treatment episodes ---------------------------------------------

def buprenorphine_treatment_episodes(staged_orders: DataFrame, gap_days: int = 30,
                                     bucket: str = "month") -> DataFrame:
    """Continuous treatment episodes per patient, split where a gap exceeds ``gap_days``.

    Orders are taken by start date; an order starts a new episode when its
    start is more than ``gap_days`` after the latest end of all earlier
    orders.  Both the running latest end and the running episode number are
    bucketed running aggregates, so a patient with decades of orders is
    spread over many tasks.
    """
    start = F.coalesce(F.col("start_date"), to_day("order_inst"))
    orders = (buprenorphine_orders(staged_orders)
              .select("pat_id", "order_inst", start.alias("o_start"), "end_date")
              .withColumn("o_end", F.when(F.col("end_date").isNull() | (F.col("end_date") < F.col("o_start")),
                                          F.col("o_start")).otherwise(F.col("end_date")))
              .withColumn("_ts", F.col("o_start").cast("timestamp_ntz")))
    order = [F.col("_ts").asc(), F.col("o_end").asc(), F.col("order_inst").asc()]
    with_prev = running_aggregate(orders, ["pat_id"], "_ts", order, F.col("o_end"), "max", "_prev_end",
                                  include_current=False, bucket=bucket, keep_bucket=True)
    flagged = with_prev.withColumn(
        "_new", F.when(F.col("_prev_end").isNull()
                       | (F.col("o_start") > F.date_add("_prev_end", gap_days)), 1).otherwise(0))
    numbered = running_aggregate(flagged, ["pat_id"], "_ts", order, F.col("_new"), "sum", "episode_no",
                                 bucket=bucket)
    return (numbered.groupBy("pat_id", F.col("episode_no").cast("int").alias("episode_no"))
            .agg(F.min("o_start").alias("episode_start"), F.max("o_end").alias("episode_end"),
                 F.count(F.lit(1)).alias("n_orders")))


BUPRENORPHINE_TREATMENT_EPISODES_SQL = f"""
WITH o AS (
  SELECT pat_id, order_inst, coalesce(start_date, CAST(order_inst AS DATE)) AS s, end_date
  FROM ({_BUP_ORDERS_SQL})
), o2 AS (
  SELECT pat_id, order_inst, s, CASE WHEN end_date IS NULL OR end_date < s THEN s ELSE end_date END AS e FROM o
), p AS (
  SELECT *, max(e) OVER (PARTITION BY pat_id ORDER BY s, e, order_inst
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM o2
), f AS (
  SELECT *, CASE WHEN prev_end IS NULL OR s > prev_end + INTERVAL 30 DAY THEN 1 ELSE 0 END AS new FROM p
), n AS (
  SELECT *, sum(new) OVER (PARTITION BY pat_id ORDER BY s, e, order_inst
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_no FROM f
)
SELECT pat_id, CAST(episode_no AS INTEGER) AS episode_no, min(s) AS episode_start, max(e) AS episode_end,
       count(*) AS n_orders
FROM n GROUP BY pat_id, episode_no
"""


def treatment_retention(episodes: DataFrame, days: int = 90) -> DataFrame:
    """Whether each patient's first episode lasted at least ``days`` days."""
    return (episodes.where(F.col("episode_no") == 1)
            .select("pat_id", F.col("episode_start").alias("first_start"),
                    F.col("episode_end").alias("first_end"),
                    (F.datediff("episode_end", "episode_start") >= days).alias("retained_90d")))


TREATMENT_RETENTION_SQL = f"""
SELECT pat_id, episode_start AS first_start, episode_end AS first_end,
       date_diff('day', episode_start, episode_end) >= 90 AS retained_90d
FROM ({BUPRENORPHINE_TREATMENT_EPISODES_SQL}) WHERE episode_no = 1
"""


# --- timeline ------------------------------------------------------------------------

def patient_events(encounters: DataFrame, staged_diagnoses: DataFrame, medications: DataFrame,
                   flowsheets: DataFrame) -> DataFrame:
    """Encounters, diagnoses, orders and scores of patients as events of one shape; repeated rows stay."""
    return (
        encounters.select("pat_id", F.lit("encounter").alias("event_type"),
                          F.coalesce("appt_time", "adt_arrival_time", "contact_date").alias("event_time"),
                          "pat_enc_csn_id", F.col("department_name").alias("detail"))
        .unionByName(staged_diagnoses.select(
            "pat_id", F.lit("diagnosis").alias("event_type"),
            F.col("dx_date").cast("timestamp_ntz").alias("event_time"), "pat_enc_csn_id",
            F.col("substance_type").alias("detail")))
        .unionByName(medications.select(
            "pat_id", F.lit("order").alias("event_type"), F.col("order_inst").alias("event_time"),
            "pat_enc_csn_id", F.col("atc_code").alias("detail")))
        .unionByName(flowsheets.select(
            "pat_id", F.lit("score").alias("event_type"), F.col("recorded_time").alias("event_time"),
            "pat_enc_csn_id", F.col("flo_meas_id").cast("string").alias("detail")))
        .where(F.col("pat_id").isNotNull() & F.col("event_time").isNotNull()))


def patient_event_timeline(encounters: DataFrame, staged_diagnoses: DataFrame, medications: DataFrame,
                           flowsheets: DataFrame) -> DataFrame:
    """One numbered, ordered timeline of encounters, diagnoses, orders and scores per patient."""
    events = patient_events(encounters, staged_diagnoses, medications, flowsheets).distinct()
    order = [F.col("event_time").asc(), F.col("event_type").asc_nulls_last(),
             F.col("pat_enc_csn_id").asc_nulls_last(), F.col("detail").asc_nulls_last()]
    numbered = number_rows(events, ["pat_id"], order, "seq")
    return numbered.select("pat_id", "seq", "event_time", "event_type", "pat_enc_csn_id", "detail")


PATIENT_EVENT_TIMELINE_SQL = f"""
WITH ev AS (
  SELECT DISTINCT * FROM (
    SELECT pat_id, 'encounter' AS event_type, coalesce(appt_time, adt_arrival_time, contact_date) AS event_time,
           pat_enc_csn_id, department_name AS detail FROM encounters
    UNION ALL
    SELECT pat_id, 'diagnosis', CAST(dx_date AS TIMESTAMP), pat_enc_csn_id, substance_type
    FROM ({STAGE_DIAGNOSES_SQL})
    UNION ALL
    SELECT pat_id, 'order', order_inst, pat_enc_csn_id, atc_code FROM medications
    UNION ALL
    SELECT pat_id, 'score', recorded_time, pat_enc_csn_id, CAST(flo_meas_id AS VARCHAR) FROM flowsheets
  ) WHERE pat_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT pat_id, row_number() OVER (PARTITION BY pat_id ORDER BY event_time, event_type NULLS LAST,
                                  pat_enc_csn_id NULLS LAST, detail NULLS LAST) AS seq,
       event_time, event_type, pat_enc_csn_id, detail
FROM ev
"""


# --- flowsheet scores ---------------------------------------------------------------

#: Scored flowsheet measures and their valid ranges (inclusive).
SCORE_RANGES = {25822: (0, 48), 907040: (0, 67), 398011: (0, 26)}
#: The withdrawal score used before treatment appointments.
WITHDRAWAL_SCORE_ID = 25822


def flowsheet_score_parse(flowsheets: DataFrame) -> DataFrame:
    """Integer score from the recorded text and whether it lies in the measure's range."""
    text = F.trim(F.col("meas_value"))
    score = F.when(text.rlike(r"^[0-9]+(\.0|\.00)?\z"),
                   F.regexp_extract(text, r"^([0-9]+)", 1).try_cast("int"))
    in_range = None
    for meas, (lo, hi) in SCORE_RANGES.items():
        cond = (F.col("flo_meas_id") == meas) & F.col("score").between(lo, hi)
        in_range = cond if in_range is None else in_range | cond
    return (flowsheets.where(F.col("flo_meas_id").isin(*SCORE_RANGES))
            .select("pat_id", "pat_enc_csn_id", "recorded_time", "flo_meas_id", "meas_value",
                    score.alias("score"))
            .withColumn("valid", F.coalesce(in_range, F.lit(False))))


_RANGE_SQL = " OR ".join(f"(flo_meas_id = {m} AND score BETWEEN {lo} AND {hi})"
                         for m, (lo, hi) in SCORE_RANGES.items())

FLOWSHEET_SCORE_PARSE_SQL = f"""
SELECT *, coalesce({_RANGE_SQL}, false) AS valid FROM (
  SELECT pat_id, pat_enc_csn_id, recorded_time, flo_meas_id, meas_value,
         CASE WHEN regexp_full_match(trim(meas_value), '[0-9]+(\\.0|\\.00)?')
              THEN TRY_CAST(regexp_extract(trim(meas_value), '^([0-9]+)', 1) AS INTEGER) END AS score
  FROM flowsheets WHERE flo_meas_id IN (25822, 907040, 398011)
)
"""


def latest_withdrawal_score_before_appointment(encounters: DataFrame, flowsheets: DataFrame,
                                               clinic: str = TREATMENT_CLINIC,
                                               bucket: str = "hour") -> DataFrame:
    """Each appointment with the patient's latest valid withdrawal score recorded before it."""
    appts = clinic_appointments(encounters, clinic).distinct()
    scores = (flowsheet_score_parse(flowsheets)
              .where((F.col("flo_meas_id") == WITHDRAWAL_SCORE_ID) & F.col("valid")
                     & F.col("pat_id").isNotNull() & F.col("recorded_time").isNotNull()))
    found = asof_join(appts, scores, ["pat_id"], "appt_time", "recorded_time",
                      F.struct(F.col("recorded_time"), F.col("score")), "_s", bucket=bucket)
    return found.select("pat_enc_csn_id", "pat_id", "appt_time", F.col("_s.recorded_time").alias("cows_time"),
                        F.col("_s.score").alias("cows_score"))


LATEST_WITHDRAWAL_SCORE_BEFORE_APPOINTMENT_SQL = f"""
WITH a AS (SELECT DISTINCT pat_enc_csn_id, pat_id, appt_time FROM encounters
           WHERE department_name = 'HARBOR START' AND pat_id IS NOT NULL AND appt_time IS NOT NULL),
s AS (SELECT pat_id, recorded_time, score FROM ({FLOWSHEET_SCORE_PARSE_SQL})
      WHERE flo_meas_id = 25822 AND valid AND pat_id IS NOT NULL AND recorded_time IS NOT NULL),
r AS (SELECT a.*, s.recorded_time AS cows_time, s.score AS cows_score,
             row_number() OVER (PARTITION BY a.pat_enc_csn_id, a.pat_id, a.appt_time
                                ORDER BY s.recorded_time DESC NULLS LAST, s.score DESC NULLS LAST) AS rn
      FROM a LEFT JOIN s ON s.pat_id = a.pat_id AND s.recorded_time < a.appt_time)
SELECT pat_enc_csn_id, pat_id, appt_time, cows_time, cows_score FROM r WHERE rn = 1
"""


# --- follow-up and coverage ------------------------------------------------------------

def ed_visit_followup_gap(encounters: DataFrame, staged_diagnoses: DataFrame, days: int = 30,
                          clinic: str = TREATMENT_CLINIC, bucket: str = "hour") -> DataFrame:
    """Each opioid-related emergency visit with the patient's next treatment-clinic appointment.

    ``next_appt_time`` is the earliest appointment at or after the visit;
    ``followed_up_30d`` is true when it falls within ``days`` calendar days
    of the visit date.  Visits without a later appointment are kept with
    NULLs, which is the gap the report is for.
    """
    visits = opioid_ed_visits(encounters, staged_diagnoses)
    appts = clinic_appointments(encounters, clinic)
    found = asof_join(visits, appts, ["pat_id"], "emer_adm_date", "appt_time", F.col("appt_time"),
                      "next_appt_time", direction="forward", strict=False, bucket=bucket)
    gap = F.datediff(to_day("next_appt_time"), to_day("emer_adm_date")).cast("long")
    return found.select("pat_id", "pat_enc_csn_id", "emer_adm_date", "next_appt_time",
                        gap.alias("days_to_appt"),
                        F.coalesce(gap <= days, F.lit(False)).alias("followed_up_30d"))


ED_VISIT_FOLLOWUP_GAP_SQL = f"""
WITH v AS ({_OPIOID_VISITS_SQL}),
a AS (SELECT pat_id, appt_time FROM encounters
      WHERE department_name = 'HARBOR START' AND pat_id IS NOT NULL AND appt_time IS NOT NULL),
n AS (SELECT v.*, (SELECT min(a.appt_time) FROM a WHERE a.pat_id = v.pat_id
                   AND a.appt_time >= v.emer_adm_date) AS next_appt_time FROM v)
SELECT pat_id, pat_enc_csn_id, emer_adm_date, next_appt_time,
       CAST(date_diff('day', CAST(emer_adm_date AS DATE), CAST(next_appt_time AS DATE)) AS BIGINT) AS days_to_appt,
       coalesce(date_diff('day', CAST(emer_adm_date AS DATE), CAST(next_appt_time AS DATE)) <= 30, false)
           AS followed_up_30d
FROM n
"""


def buprenorphine_days_covered(staged_orders: DataFrame, bucket: str = "month") -> DataFrame:
    """Calendar days covered by buprenorphine orders per patient and year, overlaps counted once.

    Order intervals (start to end, as in the treatment episodes) are merged
    into islands with a bucketed running maximum of the end date, so a patient
    with decades of orders is spread over many tasks; each island is then
    split at year boundaries, which yields at most one row per year it spans.
    """
    start = F.coalesce(F.col("start_date"), to_day("order_inst"))
    orders = (buprenorphine_orders(staged_orders)
              .select("pat_id", "order_inst", start.alias("o_start"), "end_date")
              .withColumn("o_end", F.when(F.col("end_date").isNull() | (F.col("end_date") < F.col("o_start")),
                                          F.col("o_start")).otherwise(F.col("end_date")))
              .withColumn("_ts", F.col("o_start").cast("timestamp_ntz")))
    order = [F.col("_ts").asc(), F.col("o_end").asc(), F.col("order_inst").asc()]
    with_prev = running_aggregate(orders, ["pat_id"], "_ts", order, F.col("o_end"), "max", "_prev_end",
                                  include_current=False, bucket=bucket, keep_bucket=True)
    flagged = with_prev.withColumn(
        "_new", F.when(F.col("_prev_end").isNull() | (F.col("o_start") > F.col("_prev_end")), 1).otherwise(0))
    islands = (running_aggregate(flagged, ["pat_id"], "_ts", order, F.col("_new"), "sum", "_island",
                                 bucket=bucket)
               .groupBy("pat_id", "_island")
               .agg(F.min("o_start").alias("s"), F.max("o_end").alias("e")))
    per_year = islands.select("pat_id", "s", "e", F.explode(F.sequence(F.year("s"), F.year("e"))).alias("year"))
    lo = F.greatest(F.col("s"), F.make_date(F.col("year"), F.lit(1), F.lit(1)))
    hi = F.least(F.col("e"), F.make_date(F.col("year"), F.lit(12), F.lit(31)))
    return (per_year.groupBy("pat_id", F.col("year").cast("int").alias("year"))
            .agg(F.sum(F.datediff(hi, lo) + 1).cast("long").alias("days_covered")))


BUPRENORPHINE_DAYS_COVERED_SQL = f"""
WITH o AS (
  SELECT pat_id, coalesce(start_date, CAST(order_inst AS DATE)) AS s, end_date FROM ({_BUP_ORDERS_SQL})
), o2 AS (
  SELECT pat_id, s, CASE WHEN end_date IS NULL OR end_date < s THEN s ELSE end_date END AS e FROM o
), d AS (
  SELECT DISTINCT pat_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM o2
)
SELECT pat_id, CAST(year(day) AS INTEGER) AS year, count(*) AS days_covered FROM d GROUP BY ALL
"""
