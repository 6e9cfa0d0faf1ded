"""Patient cohorts: who is in the registry, how far treatment got, and what changed under it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.rules import SUBSTANCE_CODES
from carelake.functions.scalar import to_day
from carelake.operators.timeline import asof_join
from carelake.plans.clinic import CONTACT_YEAR_SQL, PREPARE_CLINIC_VISITS_SQL, with_contact_year
from carelake.plans.marts import TREATMENT_CLINIC, clinic_appointments, emergency_visits
from carelake.plans.staging import STAGE_DIAGNOSES_SQL, STAGE_MEDICATION_ORDERS_SQL
from carelake.plans.substance import (BUPRENORPHINE_TREATMENT_EPISODES_SQL, FLOWSHEET_SCORE_PARSE_SQL,
                                      WITHDRAWAL_SCORE_ID, buprenorphine_orders, ed_visits, flowsheet_score_parse)

#: ATC code of naloxone.
NALOXONE_CODE = "V03AB15"


def registry_cohort(staged_diagnoses: DataFrame, staged_orders: DataFrame, encounters: DataFrame) -> DataFrame:
    """Everyone with a substance diagnosis, a buprenorphine order or naloxone from an emergency visit, and since when.

    The three criteria are stacked and reduced to their earliest dates in one
    grouped aggregate, so each patient sends one row per task.
    """
    in_emergency = (staged_orders.where((F.col("atc_code") == NALOXONE_CODE) & F.col("order_inst").isNotNull())
                    .join(emergency_visits(encounters).select("pat_id", "pat_enc_csn_id"),
                          ["pat_id", "pat_enc_csn_id"], "left_semi"))
    dates = ("first_diagnosis_date", "first_buprenorphine_date", "first_ed_naloxone_date")
    met = (staged_diagnoses.select("pat_id", F.col("dx_date").alias(dates[0]))
           .unionByName(buprenorphine_orders(staged_orders).select("pat_id", to_day("order_inst").alias(dates[1])),
                        allowMissingColumns=True)
           .unionByName(in_emergency.select("pat_id", to_day("order_inst").alias(dates[2])),
                        allowMissingColumns=True))
    return (met.where(F.col("pat_id").isNotNull()).groupBy("pat_id").agg(*[F.min(d).alias(d) for d in dates])
            .withColumn("entry_date", F.least(*dates)))


REGISTRY_COHORT_SQL = f"""
WITH o AS (SELECT * FROM ({STAGE_MEDICATION_ORDERS_SQL}) WHERE order_inst IS NOT NULL AND pat_id IS NOT NULL),
d AS (SELECT pat_id, min(dx_date) AS first_diagnosis_date FROM ({STAGE_DIAGNOSES_SQL})
      WHERE pat_id IS NOT NULL GROUP BY 1),
b AS (SELECT pat_id, CAST(min(order_inst) AS DATE) AS first_buprenorphine_date FROM o
      WHERE atc_code IN ('N07BC51', 'N07BC01') GROUP BY 1),
n AS (SELECT pat_id, CAST(min(order_inst) AS DATE) AS first_ed_naloxone_date FROM o
      WHERE atc_code = 'V03AB15' AND EXISTS (
        SELECT 1 FROM encounters e WHERE e.pat_id = o.pat_id AND e.pat_enc_csn_id = o.pat_enc_csn_id
        AND (e.emer_adm_date IS NOT NULL
             OR e.department_name IN ('HARBOR EMERGENCY', 'HARBOR URGENT CARE CENTER MAIN')))
      GROUP BY 1)
SELECT pat_id, first_diagnosis_date, first_buprenorphine_date, first_ed_naloxone_date,
       least(first_diagnosis_date, first_buprenorphine_date, first_ed_naloxone_date) AS entry_date
FROM d FULL JOIN b USING (pat_id) FULL JOIN n USING (pat_id)
"""


def opioid_care_cascade(staged_diagnoses: DataFrame, encounters: DataFrame, episodes: DataFrame,
                        clinic: str = TREATMENT_CLINIC, retained_days: int = 90) -> DataFrame:
    """Patients per year of first opioid diagnosis who reach an appointment, treatment and ``retained_days`` of it.

    "Any appointment or episode since the diagnosis" holds exactly when the
    latest one is, so every input shrinks to one row per patient before the
    joins.
    """
    first = (staged_diagnoses.where((F.col("substance_type") == "opioid") & F.col("pat_id").isNotNull())
             .groupBy("pat_id").agg(F.min("dx_date").alias("first_dx")))
    seen = clinic_appointments(encounters, clinic).groupBy("pat_id").agg(F.max(to_day("appt_time")).alias("_seen"))
    lasting = F.datediff("episode_end", "episode_start") >= retained_days
    treated = episodes.groupBy("pat_id").agg(F.max("episode_start").alias("_treated"),
                                             F.max(F.when(lasting, F.col("episode_start"))).alias("_retained"))
    appointment = F.col("_seen") >= F.col("first_dx")
    treatment = appointment & (F.col("_treated") >= F.col("first_dx"))
    return (first.join(seen, "pat_id", "left").join(treated, "pat_id", "left")
            .groupBy(F.year("first_dx").alias("cohort_year"))
            .agg(F.count(F.lit(1)).alias("n_diagnosed"), F.count_if(appointment).alias("n_appointment"),
                 F.count_if(treatment).alias("n_treated"),
                 F.count_if(treatment & (F.col("_retained") >= F.col("first_dx"))).alias("n_retained")))


OPIOID_CARE_CASCADE_SQL = f"""
WITH ep AS ({BUPRENORPHINE_TREATMENT_EPISODES_SQL}),
f AS (SELECT pat_id, min(dx_date) AS first_dx FROM ({STAGE_DIAGNOSES_SQL})
      WHERE substance_type = 'opioid' AND pat_id IS NOT NULL GROUP BY 1),
s AS (SELECT f.*,
        EXISTS (SELECT 1 FROM encounters e WHERE e.pat_id = f.pat_id AND e.department_name = 'HARBOR START'
                AND CAST(e.appt_time AS DATE) >= f.first_dx) AS a,
        EXISTS (SELECT 1 FROM ep WHERE ep.pat_id = f.pat_id AND ep.episode_start >= f.first_dx) AS t,
        EXISTS (SELECT 1 FROM ep WHERE ep.pat_id = f.pat_id AND ep.episode_start >= f.first_dx
                AND date_diff('day', ep.episode_start, ep.episode_end) >= 90) AS r
      FROM f)
SELECT CAST(year(first_dx) AS INTEGER) AS cohort_year, count(*) AS n_diagnosed,
       count(*) FILTER (a) AS n_appointment, count(*) FILTER (a AND t) AS n_treated,
       count(*) FILTER (a AND t AND r) AS n_retained
FROM s GROUP BY 1
"""


def clinic_substance_prevalence(prepared_visits: DataFrame, staged_diagnoses: DataFrame) -> DataFrame:
    """Share of each clinic's patients with each substance label, by race and ethnicity and year.

    A patient's labels of a year travel as one small array, so a clinic's
    patients are counted once for all labels.
    """
    labels = [label for label, _ in SUBSTANCE_CODES]
    group = ("department_name", "raceth", "contact_year")
    members = (with_contact_year(prepared_visits)
               .where(F.col("pat_id").isNotNull() & F.col("contact_year").isNotNull())
               .select("pat_id", *group).distinct())
    diagnosed = (staged_diagnoses.groupBy("pat_id", F.year("dx_date").cast("long").alias("contact_year"))
                 .agg(F.collect_set("substance_type").alias("_labels")))
    counts = (members.join(diagnosed, ["pat_id", "contact_year"], "left").groupBy(*group)
              .agg(F.count(F.lit(1)).alias("n_patients"),
                   F.array(*[F.struct(F.lit(label).alias("substance_type"),
                                      F.count_if(F.array_contains("_labels", label)).alias("n_diagnosed"))
                             for label in labels]).alias("_counts")))
    return (counts.select(*group, "n_patients", F.inline("_counts"))
            .select(*group, "substance_type", "n_patients", "n_diagnosed",
                    (F.col("n_diagnosed") / F.col("n_patients")).alias("share")))


CLINIC_SUBSTANCE_PREVALENCE_SQL = f"""
WITH m AS (SELECT DISTINCT department_name, raceth, {CONTACT_YEAR_SQL} AS contact_year, pat_id
           FROM ({PREPARE_CLINIC_VISITS_SQL}) WHERE pat_id IS NOT NULL),
d AS (SELECT DISTINCT pat_id, year(dx_date) AS y, substance_type FROM ({STAGE_DIAGNOSES_SQL})),
l AS (SELECT unnest([{", ".join(f"'{label}'" for label, _ in SUBSTANCE_CODES)}]) AS substance_type)
SELECT m.department_name, m.raceth, m.contact_year, l.substance_type, count(*) AS n_patients,
       count(d.pat_id) AS n_diagnosed, count(d.pat_id) / count(*) AS share
FROM m CROSS JOIN l LEFT JOIN d ON d.pat_id = m.pat_id AND d.y = m.contact_year AND d.substance_type = l.substance_type
WHERE m.contact_year IS NOT NULL GROUP BY ALL
"""


def ed_visits_after_treatment_start(encounters: DataFrame, clinic: str = TREATMENT_CLINIC,
                                    days: int = 90) -> DataFrame:
    """Emergency visits in the ``days`` before and after each patient's first treatment-clinic appointment.

    Visits meet the start by patient and month, so a chart with a very long
    history is spread over many tasks and only its months near the start join.
    """
    starts = clinic_appointments(encounters, clinic).groupBy("pat_id").agg(F.min("appt_time").alias("first_appt_time"))
    span = F.expr(f"INTERVAL {int(days)} DAYS")
    visit, start = F.col("emer_adm_date"), F.col("first_appt_time")
    months = F.sequence(F.trunc(start - span, "month"), F.trunc(start + span, "month"), F.expr("INTERVAL 1 MONTH"))
    near = (ed_visits(encounters).withColumn("_month", F.trunc("emer_adm_date", "month"))
            .join(starts.withColumn("_month", F.explode(months)), ["pat_id", "_month"])
            .where(visit.between(start - span, start + span)))
    counts = near.groupBy("pat_id").agg(F.count_if(visit < start).alias("_before"),
                                        F.count_if(visit >= start).alias("_after"))
    before, after = (F.coalesce(c, F.lit(0).cast("long")) for c in ("_before", "_after"))
    return starts.join(counts, "pat_id", "left").select(
        "pat_id", "first_appt_time", before.alias("ed_visits_before"), after.alias("ed_visits_after"),
        (after - before).alias("ed_visits_change"))


ED_VISITS_AFTER_TREATMENT_START_SQL = """
WITH s AS (SELECT pat_id, min(appt_time) AS first_appt_time FROM encounters
           WHERE department_name = 'HARBOR START' AND pat_id IS NOT NULL AND appt_time IS NOT NULL GROUP BY 1),
v AS (SELECT DISTINCT pat_id, pat_enc_csn_id, emer_adm_date AS t FROM encounters WHERE emer_adm_date IS NOT NULL),
c AS (SELECT s.*, count(*) FILTER (t < first_appt_time AND t >= first_appt_time - INTERVAL 2160 HOUR) AS b,
             count(*) FILTER (t >= first_appt_time AND t <= first_appt_time + INTERVAL 2160 HOUR) AS a
      FROM s LEFT JOIN v USING (pat_id) GROUP BY ALL)
SELECT pat_id, first_appt_time, b AS ed_visits_before, a AS ed_visits_after, a - b AS ed_visits_change FROM c
"""


def withdrawal_score_trend_by_episode(episodes: DataFrame, flowsheets: DataFrame) -> DataFrame:
    """First and last valid withdrawal score inside each buprenorphine treatment episode.

    Episodes of a patient never overlap, so a score can only belong to the
    latest episode that began by its day: an as-of lookup, not a pairing of
    all scores with all episodes.
    """
    scores = (flowsheet_score_parse(flowsheets)
              .where((F.col("flo_meas_id") == WITHDRAWAL_SCORE_ID) & F.col("valid")
                     & F.col("pat_id").isNotNull() & F.col("recorded_time").isNotNull())
              .groupBy("pat_id", "recorded_time").agg(F.max("score").alias("score"))
              .withColumn("_day", to_day("recorded_time")))
    found = asof_join(scores, episodes, ["pat_id"], "_day", "episode_start",
                      F.struct("episode_start", "episode_end", "episode_no"), "_episode", strict=False, bucket="day")
    point = F.struct("recorded_time", "score")
    inside = (found.where(F.col("_day") <= F.col("_episode.episode_end"))
              .groupBy("pat_id", F.col("_episode.episode_no").alias("episode_no"))
              .agg(F.count(F.lit(1)).alias("_n"), F.min(point).alias("_first"), F.max(point).alias("_last")))
    return episodes.join(inside, ["pat_id", "episode_no"], "left").select(
        "pat_id", "episode_no", "episode_start", "episode_end",
        F.coalesce("_n", F.lit(0).cast("long")).alias("n_scores"),
        F.col("_first.recorded_time").alias("first_score_time"), F.col("_first.score").alias("first_score"),
        F.col("_last.recorded_time").alias("last_score_time"), F.col("_last.score").alias("last_score"),
        (F.col("_last.score") - F.col("_first.score")).alias("score_change"))


WITHDRAWAL_SCORE_TREND_BY_EPISODE_SQL = f"""
WITH s AS (SELECT pat_id, recorded_time AS t, max(score) AS score FROM ({FLOWSHEET_SCORE_PARSE_SQL})
           WHERE flo_meas_id = 25822 AND valid AND pat_id IS NOT NULL AND recorded_time IS NOT NULL GROUP BY ALL)
SELECT e.pat_id, e.episode_no, e.episode_start, e.episode_end, count(s.t) AS n_scores, min(s.t) AS first_score_time,
       arg_min(s.score, s.t) AS first_score, max(s.t) AS last_score_time, arg_max(s.score, s.t) AS last_score,
       arg_max(s.score, s.t) - arg_min(s.score, s.t) AS score_change
FROM ({BUPRENORPHINE_TREATMENT_EPISODES_SQL}) e
LEFT JOIN s ON s.pat_id = e.pat_id AND CAST(s.t AS DATE) BETWEEN e.episode_start AND e.episode_end
GROUP BY ALL
"""
