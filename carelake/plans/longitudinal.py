"""Patients followed over time: a monthly panel, death rates on and off treatment, and an extract for research."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.scalar import to_day
from carelake.plans.linkage import LINK_DEATH_RECORDS_PER_PATIENT_SQL
from carelake.plans.marts import clinic_appointments
from carelake.plans.staging import STAGE_PATIENTS_SQL
from carelake.plans.substance import (BUPRENORPHINE_TREATMENT_EPISODES_SQL, ED_REVISITS_30D_SQL, FLOWSHEET_SCORE_PARSE_SQL,
                                      PATIENT_EVENT_TIMELINE_SQL, WITHDRAWAL_SCORE_ID, death_date_from_text, ed_visits,
                                      flowsheet_score_parse)

#: The last day on which patients are followed.
STUDY_END = dt.date(2026, 12, 31)
#: Ages above this one are given as one more, so that very old patients cannot be told apart.
OLDEST_SHOWN = 89


def death_dates(deaths_per_patient: DataFrame) -> DataFrame:
    return deaths_per_patient.select("pat_id", death_date_from_text().alias("death_date"))


_DEATH_DATES_SQL = f"""
SELECT pat_id, CAST(CASE WHEN regexp_full_match(ndi_death_date, '[0-9]{{1,4}}/[0-9]{{1,2}}/[0-9]{{1,2}}')
                         THEN try_strptime(ndi_death_date, '%Y/%m/%d') END AS DATE) AS death_date
FROM ({LINK_DEATH_RECORDS_PER_PATIENT_SQL})
"""


def periods(first: Column, last: Column, unit: str) -> Column:
    """The calendar months or years from ``first`` to ``last``, each with its first day and the days it shares with them."""
    months = {"month": 1, "year": 12}[unit]
    starts = F.sequence(F.trunc(first, unit), F.trunc(last, unit), F.make_ym_interval(F.lit(0), F.lit(months)))
    return F.transform(starts, lambda start: F.struct(start.alias("start"), (F.datediff(
        F.least(last, F.date_sub(F.add_months(start, months), 1)), F.greatest(first, start)) + 1).alias("days")))


def mortality_on_and_off_treatment(episodes: DataFrame, deaths_per_patient: DataFrame,
                                   study_end: dt.date = STUDY_END) -> DataFrame:
    """Followed days, deaths and deaths per 1,000 years, on and off buprenorphine treatment, by calendar year.

    Patients are followed from their first episode to death or ``study_end``.
    Episodes never overlap, so days off treatment are all followed days less
    those inside episodes, and no row per day is needed.
    """
    followed = (episodes.groupBy("pat_id").agg(F.min("episode_start").alias("first"))
                .join(death_dates(deaths_per_patient), "pat_id", "left")
                .withColumn("last", F.least("death_date", F.lit(study_end))).where("first <= last"))
    treated = (episodes.join(followed.select("pat_id", "last", "death_date"), "pat_id").where("episode_start <= last")
               .select("pat_id", F.col("episode_start").alias("first"), F.least("episode_end", "last").alias("last"), "death_date"))
    spans = (followed.withColumn("treated", F.lit(False)).unionByName(treated.withColumn("treated", F.lit(True)))
             .select("treated", "first", "last", "death_date", F.explode(periods(F.col("first"), F.col("last"), "year")).alias("p")))
    died = F.col("death_date").between(F.col("first"), F.col("last")) & (F.year("death_date") == F.year("p.start"))

    def total(value: Column, treated: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("treated") == treated, value)), F.lit(0)).cast("long")

    years = spans.groupBy(F.year("p.start").alias("year")).agg(
        total(F.col("p.days"), False).alias("days"), total(F.col("p.days"), True).alias("days_on"),
        total(died.cast("int"), False).alias("deaths"), total(died.cast("int"), True).alias("deaths_on"))
    rows = F.array(*[F.struct(F.lit(status).alias("treatment_status"), days.alias("person_days"), deaths.alias("deaths"))
                     for status, days, deaths in (
                         ("on", F.col("days_on"), F.col("deaths_on")),
                         ("off", F.col("days") - F.col("days_on"), F.col("deaths") - F.col("deaths_on")))])
    return (years.select("year", F.explode(rows).alias("r")).select("year", "r.*").where("person_days > 0")
            .withColumn("deaths_per_1000_years", F.col("deaths") * F.lit(1000 * 365.25) / F.col("person_days")))


MORTALITY_ON_AND_OFF_TREATMENT_SQL = f"""
WITH e AS MATERIALIZED ({BUPRENORPHINE_TREATMENT_EPISODES_SQL}), d AS ({_DEATH_DATES_SQL}),
f AS (SELECT pat_id, min(episode_start) AS a, least(any_value(death_date), DATE '2026-12-31') AS b,
             any_value(death_date) AS death_date FROM e LEFT JOIN d USING (pat_id) GROUP BY pat_id),
days AS (SELECT pat_id, death_date, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM f WHERE a <= b),
t AS (SELECT DISTINCT pat_id, CAST(unnest(generate_series(episode_start, episode_end, INTERVAL 1 DAY)) AS DATE) AS day FROM e)
SELECT CAST(year(days.day) AS INTEGER) AS year, CASE WHEN t.day IS NULL THEN 'off' ELSE 'on' END AS treatment_status,
       count(*) AS person_days, count(*) FILTER (days.day = death_date) AS deaths,
       count(*) FILTER (days.day = death_date) * 1000 * 365.25 / count(*) AS deaths_per_1000_years
FROM days LEFT JOIN t ON t.pat_id = days.pat_id AND t.day = days.day GROUP BY ALL
"""


def patient_month_panel(events: DataFrame, encounters: DataFrame, episodes: DataFrame, flowsheets: DataFrame,
                        deaths_per_patient: DataFrame, last_day: dt.date = STUDY_END) -> DataFrame:
    """One row per patient and month, from the first event to death or ``last_day``, also where nothing happened.

    Every source is reduced to patient, month and its own figures, and all are
    added up in one grouping together with the months themselves.
    """
    def month(column: str) -> Column:
        return F.trunc(to_day(column), "month").alias("month")

    followed = (events.groupBy("pat_id").agg(F.min(to_day("event_time")).alias("first"))
                .join(death_dates(deaths_per_patient), "pat_id", "left")
                .withColumn("last", F.last_day(F.least("death_date", F.lit(last_day)))).where("first <= last"))
    months = (followed.select("pat_id", "death_date", F.explode(periods(F.col("first"), F.col("last"), "month")).alias("p"))
              .select("pat_id", F.col("p.start").alias("month"), F.lit(True).alias("followed"),
                      F.coalesce(F.trunc("death_date", "month") == F.col("p.start"), F.lit(False)).alias("died")))
    visits = ed_visits(encounters).select("pat_id", month("emer_adm_date"), F.lit(1).alias("ed_visits"))
    appointments = (clinic_appointments(encounters).where("pat_enc_csn_id is not null")
                    .select("pat_id", "pat_enc_csn_id", month("appt_time")).distinct()
                    .select("pat_id", "month", F.lit(1).alias("appointments")))
    treated = (episodes.where(F.col("episode_start") <= F.lit(last_day))
               .select("pat_id", F.explode(periods(F.col("episode_start"), F.least("episode_end", F.last_day(F.lit(last_day))),
                                                   "month")).alias("p"))
               .select("pat_id", F.col("p.start").alias("month"), F.col("p.days").alias("treated_days")))
    scores = (flowsheet_score_parse(flowsheets)
              .where((F.col("flo_meas_id") == WITHDRAWAL_SCORE_ID) & F.col("valid") & F.col("recorded_time").isNotNull())
              .select("pat_id", month("recorded_time"), F.struct("recorded_time", "score").alias("latest")))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [months, visits, appointments, treated, scores])

    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("ed_visits", "appointments", "treated_days")]
    monthly = rows.where("pat_id is not null").groupBy("pat_id", "month").agg(
        *counts, F.max("latest").alias("latest"), F.max("followed").alias("followed"), F.max("died").alias("died"))
    # One row per month of a patient, so a window holds a few hundred rows at most.
    so_far = F.max("latest").over(Window.partitionBy("pat_id").orderBy("month"))
    return (monthly.withColumn("latest", so_far).where("followed")
            .select("pat_id", "month", "ed_visits", "appointments", F.col("treated_days").cast("int").alias("treated_days"),
                    F.col("latest.score").alias("withdrawal_score"), "died"))


PATIENT_MONTH_PANEL_SQL = f"""
WITH f AS (
  SELECT t.pat_id, date_trunc('month', min(event_time)) AS a, any_value(death_date) AS death_date,
         date_trunc('month', least(any_value(death_date), DATE '2026-12-31')) AS b
  FROM ({PATIENT_EVENT_TIMELINE_SQL}) t LEFT JOIN ({_DEATH_DATES_SQL}) d ON d.pat_id = t.pat_id GROUP BY t.pat_id
), m AS (
  SELECT pat_id, death_date, CAST(unnest(generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM f WHERE a <= b
), v AS (
  SELECT pat_id, CAST(date_trunc('month', emer_adm_date) AS DATE) AS month, count(*) AS n FROM ({ED_REVISITS_30D_SQL}) GROUP BY ALL
), p AS (
  SELECT pat_id, CAST(date_trunc('month', appt_time) AS DATE) AS month, count(DISTINCT pat_enc_csn_id) AS n
  FROM encounters WHERE department_name = 'HARBOR START' AND appt_time IS NOT NULL GROUP BY ALL
), t AS (
  SELECT pat_id, CAST(date_trunc('month', day) AS DATE) AS month, count(DISTINCT day) AS n
  FROM (SELECT pat_id, unnest(generate_series(episode_start, episode_end, INTERVAL 1 DAY)) AS day
        FROM ({BUPRENORPHINE_TREATMENT_EPISODES_SQL})) GROUP BY ALL
), s AS (
  SELECT pat_id, recorded_time, max(score) AS score FROM ({FLOWSHEET_SCORE_PARSE_SQL})
  WHERE flo_meas_id = 25822 AND valid AND recorded_time IS NOT NULL GROUP BY ALL
), w AS (
  SELECT m.pat_id, m.month, arg_max(s.score, s.recorded_time) AS score
  FROM m JOIN s ON s.pat_id = m.pat_id AND s.recorded_time < m.month + INTERVAL 1 MONTH GROUP BY ALL
)
SELECT m.pat_id, m.month, coalesce(v.n, 0) AS ed_visits, coalesce(p.n, 0) AS appointments,
       CAST(coalesce(t.n, 0) AS INTEGER) AS treated_days, w.score AS withdrawal_score,
       coalesce(date_trunc('month', death_date) = m.month, false) AS died
FROM m LEFT JOIN v USING (pat_id, month) LEFT JOIN p USING (pat_id, month) LEFT JOIN t USING (pat_id, month)
LEFT JOIN w USING (pat_id, month)
"""


def deidentified_research_extract(timeline: DataFrame, staged_patients: DataFrame, secret: str) -> DataFrame:
    """The event timeline without chart keys, encounter ids and dates, for sharing with researchers.

    Patients are named by a digest of ``secret`` and their chart key, and
    events dated in days since the patient's first one.  Whoever knows the
    secret can link the extract back to charts, so it must stay with the registry.
    """
    age = F.when(F.col("age_yrs") > OLDEST_SHOWN, OLDEST_SHOWN + 1).otherwise(F.col("age_yrs")).cast("long")
    people = (timeline.groupBy("pat_id").agg(F.min(to_day("event_time")).alias("first_day"))
              .join(staged_patients.select("pat_id", "sex", "raceth", age.alias("age_yrs")), "pat_id", "left"))
    return timeline.join(people, "pat_id").select(
        F.sha2(F.concat(F.lit(secret), "pat_id"), 256).alias("study_id"), "seq",
        F.datediff(to_day("event_time"), "first_day").cast("long").alias("day_no"), "event_type", "detail",
        "sex", "raceth", "age_yrs")


DEIDENTIFIED_RESEARCH_EXTRACT_SQL = f"""
SELECT sha256('study-1' || t.pat_id) AS study_id, seq,
       date_diff('day', CAST(min(event_time) OVER (PARTITION BY t.pat_id) AS DATE), CAST(event_time AS DATE)) AS day_no,
       event_type, detail, sex, raceth, CASE WHEN age_yrs > 89 THEN 90 ELSE age_yrs END AS age_yrs
FROM ({PATIENT_EVENT_TIMELINE_SQL}) t LEFT JOIN ({STAGE_PATIENTS_SQL}) p ON p.pat_id = t.pat_id
"""
