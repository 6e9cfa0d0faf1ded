"""Emergency care seen from the departments and from the clinics: occupancy, and visits by clinic patients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.scalar import to_day
from carelake.plans.clinic import CONTACT_YEAR_SQL, PREPARE_CLINIC_VISITS_SQL, visit_day, with_contact_year
from carelake.plans.linkage import keep_best
from carelake.plans.marts import ED_DEPARTMENTS
from carelake.plans.staging import STAGE_PATIENTS_SQL
from carelake.plans.substance import ed_visits

DAY_MICROS = 24 * 60 * 60 * 1_000_000


def ed_occupancy_by_day(encounters: DataFrame, departments: Sequence[str] = ED_DEPARTMENTS) -> DataFrame:
    """Patients present at once in each emergency department: daily peak, its first moment, and the mean.

    A stay counts from its arrival until just before it ends by admission to a
    ward or by discharge.  Arrivals and ends are first added up per moment, and
    each day starts from the number present at midnight, so days are worked on
    apart and no department's history meets in one task.
    """
    stays = (encounters.where(F.col("department_name").isin(*departments))
             .select("pat_enc_csn_id", "department_name", F.col("adt_arrival_time").alias("start"),
                     F.least("inp_adm_date", "hosp_disch_time").alias("end"))
             .where("end > start").distinct())
    changes = F.array(F.struct(F.col("start").alias("moment"), F.lit(1).alias("change")),
                      F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change")))
    moments = (stays.select("department_name", F.explode(changes).alias("c"))
               .groupBy("department_name", "c.moment").agg(F.sum("c.change").alias("change")))

    last_moment = F.col("end") - F.expr("INTERVAL 1 MICROSECOND")
    calendar = (stays.groupBy("department_name").agg(F.min(to_day("start")).alias("a"), F.max(last_moment.cast("date")).alias("b"))
                .select("department_name", F.explode(F.sequence("a", "b")).alias("day")))
    daily = moments.groupBy("department_name", to_day("moment").alias("day")).agg(F.sum("change").alias("net"))
    before = Window.partitionBy("department_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # One row per department and day: those present when the day begins.
    midnights = calendar.join(daily, ["department_name", "day"], "left").select(
        "department_name", "day", F.col("day").cast("timestamp_ntz").alias("moment"),
        F.coalesce(F.sum("net").over(before), F.lit(0)).alias("change"))
    # An end at midnight right after a department's last day has no midnight row, so that day drops out below.
    within = (midnights.withColumn("listed", F.lit(True))
              .unionByName(moments.withColumn("day", to_day("moment")), allowMissingColumns=True)
              .groupBy("department_name", "day", "moment").agg(F.sum("change").alias("change"), F.max("listed").alias("listed")))
    present = F.sum("change").over(Window.partitionBy("department_name", "day").orderBy("moment"))
    left_of_day = F.lit(DAY_MICROS) - F.timestamp_diff("MICROSECOND", F.col("day").cast("timestamp_ntz"), F.col("moment"))
    return (within.withColumns({"present": present, "presence": F.col("change") * left_of_day})
            .groupBy("department_name", "day")
            .agg(F.min(F.struct((-F.col("present")).alias("fewest"), "moment")).alias("peak"),
                 F.sum("presence").alias("presence"), F.max("listed").alias("listed"))
            .where("listed")
            .select("department_name", "day", (-F.col("peak.fewest")).alias("peak_patients"),
                    F.col("peak.moment").alias("peak_time"), (F.col("presence") / DAY_MICROS).alias("mean_patients")))


ED_OCCUPANCY_BY_DAY_SQL = """
WITH s AS (
  SELECT DISTINCT pat_enc_csn_id, department_name, adt_arrival_time AS a,
         least(coalesce(inp_adm_date, hosp_disch_time), coalesce(hosp_disch_time, inp_adm_date)) AS b
  FROM encounters WHERE department_name IN ('HARBOR EMERGENCY', 'HARBOR URGENT CARE CENTER MAIN')
), v AS (SELECT * FROM s WHERE b > a),
days AS (
  SELECT department_name, CAST(unnest(generate_series(min(CAST(a AS DATE)),
         max(CAST(b - INTERVAL 1 MICROSECOND AS DATE)), INTERVAL 1 DAY)) AS TIMESTAMP) AS d
  FROM v GROUP BY department_name
), moments AS (
  SELECT department_name, d, d AS m FROM days UNION SELECT department_name, date_trunc('day', a), a FROM v
), counted AS (
  SELECT k.department_name, k.d, k.m, count(v.a) AS n FROM moments k
  LEFT JOIN v ON v.department_name = k.department_name AND v.a <= k.m AND v.b > k.m GROUP BY ALL
), peaks AS (
  SELECT department_name, d, m, n FROM counted
  QUALIFY row_number() OVER (PARTITION BY department_name, d ORDER BY n DESC, m) = 1
), presence AS (
  SELECT k.department_name, k.d, sum(epoch_us(least(v.b, k.d + INTERVAL 1 DAY)) - epoch_us(greatest(v.a, k.d))) AS us
  FROM days k JOIN v ON v.department_name = k.department_name AND v.a < k.d + INTERVAL 1 DAY AND v.b > k.d GROUP BY ALL
)
SELECT p.department_name, CAST(p.d AS DATE) AS day, p.n AS peak_patients, p.m AS peak_time,
       coalesce(us, 0) / 86400000000.0 AS mean_patients
FROM peaks p LEFT JOIN presence USING (department_name, d)
"""


def clinic_ed_visit_rates(prepared_visits: DataFrame, encounters: DataFrame, staged_patients: DataFrame) -> DataFrame:
    """Emergency visits of each clinic's patients per year, against what their age and sex lead to expect.

    A patient belongs to the clinic seen most often in a year; ties go to the
    latest contact, then to the first name.  The expectation is the mean of all
    clinics' patients of the same year, sex and decade of birth.
    """
    seen = (with_contact_year(prepared_visits).withColumn("day", visit_day())
            .where("pat_id is not null and department_name is not null and contact_year is not null")
            .groupBy("pat_id", "contact_year", "department_name")
            .agg(F.countDistinct("pat_enc_csn_id").alias("n"), F.max("day").alias("latest")))
    members = keep_best(seen, ["pat_id", "contact_year"],
                        [F.col("n").desc(), F.col("latest").desc(), F.col("department_name").asc()])
    visits = ed_visits(encounters).groupBy("pat_id", F.year("emer_adm_date").cast("long").alias("contact_year")).agg(
        F.count("*").alias("visits"))
    # Patients without a demographic row have no sex here, known ones always have one.
    people = staged_patients.select("pat_id", "sex", F.floor(F.year("birth_date") / 10).alias("decade"))
    alike = ["contact_year", "sex", "decade"]
    groups = (members.join(visits, ["pat_id", "contact_year"], "left").join(people, "pat_id", "left")
              .groupBy("department_name", *alike).agg(F.count("*").alias("n"), F.coalesce(F.sum("visits"), F.lit(0)).alias("visits")))
    # From here on one row per clinic and group of alike patients.
    everywhere = Window.partitionBy(*alike)
    expected = F.col("n") * F.sum("visits").over(everywhere) / F.sum("n").over(everywhere)
    return (groups.withColumn("expected", expected).groupBy("department_name", "contact_year")
            .agg(F.sum("n").alias("n_patients"), F.sum("visits").alias("ed_visits"), F.sum("expected").alias("expected_visits"))
            .withColumn("ratio", F.when(F.col("expected_visits") > 0, F.col("ed_visits") / F.col("expected_visits"))))


CLINIC_ED_VISIT_RATES_SQL = f"""
WITH c AS (
  SELECT pat_id, department_name, contact_date, pat_enc_csn_id, {CONTACT_YEAR_SQL} AS contact_year
  FROM ({PREPARE_CLINIC_VISITS_SQL})
), m AS (
  SELECT pat_id, contact_year, department_name FROM c
  WHERE pat_id IS NOT NULL AND department_name IS NOT NULL AND contact_year IS NOT NULL
  GROUP BY pat_id, contact_year, department_name QUALIFY row_number() OVER (PARTITION BY pat_id, contact_year ORDER BY
    count(DISTINCT pat_enc_csn_id) DESC, max(contact_date) DESC, department_name) = 1
), p AS (
  SELECT m.*, s.pat_id IS NULL AS absent, s.sex, year(s.birth_date) // 10 AS decade,
         (SELECT count(*) FROM (SELECT DISTINCT pat_id, pat_enc_csn_id, emer_adm_date FROM encounters
                                WHERE emer_adm_date IS NOT NULL) e
          WHERE e.pat_id = m.pat_id AND year(e.emer_adm_date) = m.contact_year) AS visits
  FROM m LEFT JOIN ({STAGE_PATIENTS_SQL}) s ON s.pat_id = m.pat_id
), x AS (SELECT *, avg(visits) OVER (PARTITION BY contact_year, absent, sex, decade) AS expected FROM p)
SELECT department_name, contact_year, count(*) AS n_patients, CAST(sum(visits) AS BIGINT) AS ed_visits,
       sum(expected) AS expected_visits, sum(visits) / nullif(sum(expected), 0) AS ratio
FROM x GROUP BY ALL
"""
