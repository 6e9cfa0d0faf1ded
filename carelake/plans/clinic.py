"""Primary-care clinic visits: preparation, count cubes and monthly counts.

Cubes use Spark's grouping sets (one ``Expand`` and one shuffle for all
eight sets) with partial aggregation, so the shuffle carries at most one row
per set and value combination from each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.rules import collapse_race_flags
from carelake.functions.scalar import first_token, month_start, parse_date
from carelake.operators.ordering import PLACE, place_rows

CUBE_KEYS = ("department_name", "raceth", "contact_year")


def prepare_clinic_visits(visits: DataFrame) -> DataFrame:
    """Strip the time from the date text and collapse the four race flags."""
    return visits.select("pat_id", "pat_enc_csn_id", first_token("contact_date").alias("contact_date"),
                         "department_name", collapse_race_flags().alias("raceth"))


PREPARE_CLINIC_VISITS_SQL = """
SELECT pat_id, pat_enc_csn_id,
       CASE WHEN contact_date IS NULL THEN NULL ELSE split_part(contact_date, ' ', 1) END AS contact_date,
       department_name,
       CASE WHEN white_flag = 1 THEN 'NH White' WHEN african_american_flag = 1 THEN 'NH Black'
            WHEN other_flag = 1 THEN 'NH Other' WHEN hispanic_flag = 1 THEN 'Hispanic'
            ELSE 'Unknown' END AS raceth
FROM clinic_visits
"""


#: How visit dates are written in the prepared visit file: the text pattern and its shape.
VISIT_DATE_FORMAT = "yyyy-MM-dd"
VISIT_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def visit_day(text: str = "contact_date", fmt: str = VISIT_DATE_FORMAT, shape: str = VISIT_DATE_SHAPE):
    """The visit date text read strictly in ``fmt``; NULL when it has another shape or is no real date."""
    c = F.col(text)
    return F.when(c.rlike(shape), parse_date(c, fmt))


def with_contact_year(prepared: DataFrame) -> DataFrame:
    return prepared.withColumn("contact_year", F.year(visit_day()).cast("long"))


def clinic_count_cube(prepared: DataFrame) -> DataFrame:
    """Visit rows per clinic, race/ethnicity and year with every subtotal, sorted.

    The grand total comes from a global aggregate, which yields one row even
    for empty input (count 0); the other seven grouping sets come from one
    grouping-sets aggregate.
    """
    rows = with_contact_year(prepared)
    d, r, y = CUBE_KEYS
    sets = [(d, r, y), (d, r), (d, y), (r, y), (d,), (r,), (y,)]
    partial = (rows.groupingSets([[F.col(c) for c in s] for s in sets], d, r, y)
               .agg(F.count(F.lit(1)).alias("unique_patient_count")))
    total = rows.agg(F.count(F.lit(1)).alias("unique_patient_count")).select(
        F.lit(None).cast("string").alias(d), F.lit(None).cast("string").alias(r),
        F.lit(None).cast("long").alias(y), "unique_patient_count")
    return (partial.unionByName(total)
            .orderBy(F.col(d).asc_nulls_last(), F.col(r).asc_nulls_last(), F.col(y).asc_nulls_last()))


CONTACT_YEAR_SQL = ("CAST(year(CASE WHEN regexp_full_match(contact_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
             "THEN try_strptime(contact_date, '%Y-%m-%d') END) AS BIGINT)")

CLINIC_COUNT_CUBE_SQL = f"""
SELECT department_name, raceth, {CONTACT_YEAR_SQL} AS contact_year,
       count(*) AS unique_patient_count
FROM ({PREPARE_CLINIC_VISITS_SQL})
GROUP BY CUBE (department_name, raceth, contact_year)
ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST, 3 ASC NULLS LAST
"""


def clinic_unique_patient_cube(prepared: DataFrame) -> DataFrame:
    """Distinct patients and visit rows with every subtotal, each marked by its grouping level.

    ``grouping_level`` adds 4, 2 and 1 for a rolled-up department, race and
    year, so a rolled-up NULL is told apart from a NULL data value.

    Patients are numbered, and each department, race and year keeps its
    patients as bits.  A subtotal is the union of the bits below it, so only
    the finest groups are copied for the eight grouping sets, never the visits.
    """
    visits = with_contact_year(prepared).groupBy(*CUBE_KEYS, "pat_id").agg(F.count(F.lit(1)).alias("n"))
    numbers = place_rows(prepared.select("pat_id").where(F.col("pat_id").isNotNull()).distinct(), ["pat_id"], [])
    finest = (visits.join(numbers, "pat_id", "left").groupBy(*CUBE_KEYS, F.bitmap_bucket_number(PLACE).alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(PLACE)).alias("bits"), F.sum("n").alias("n")))
    level = {c: weight for c, weight in zip(CUBE_KEYS, (4, 2, 1))}
    sets = [[c for i, c in enumerate(CUBE_KEYS) if kept >> i & 1] for kept in range(8)]
    merged = finest.groupingSets([[F.col(c) for c in (*s, "block")] for s in sets], *CUBE_KEYS, "block").agg(
        sum(F.grouping(c).cast("int") * w for c, w in level.items()).alias("grouping_level"),
        F.bitmap_count(F.bitmap_or_agg("bits")).alias("patients"), F.sum("n").alias("n"))
    return (merged.groupBy(*CUBE_KEYS, "grouping_level")
            .agg(F.sum("patients").alias("n_patients"), F.sum("n").alias("n_visits")))


CLINIC_UNIQUE_PATIENT_CUBE_SQL = f"""
SELECT department_name, raceth, contact_year,
       CAST(grouping(department_name, raceth, contact_year) AS INTEGER) AS grouping_level,
       count(DISTINCT pat_id) AS n_patients, count(*) AS n_visits
FROM (SELECT *, {CONTACT_YEAR_SQL} AS contact_year FROM ({PREPARE_CLINIC_VISITS_SQL}))
GROUP BY CUBE (department_name, raceth, contact_year)
"""


def clinic_monthly_patient_counts(prepared: DataFrame) -> DataFrame:
    """Visit rows and distinct patients per clinic, race/ethnicity and month."""
    rows = prepared.withColumn("month_start", month_start(visit_day())).where(
        F.col("month_start").isNotNull())
    return rows.groupBy("department_name", "raceth", "month_start").agg(
        F.count(F.lit(1)).alias("n_visits"), F.countDistinct("pat_id").alias("n_patients"))


CLINIC_MONTHLY_PATIENT_COUNTS_SQL = f"""
SELECT department_name, raceth,
       CAST(date_trunc('month', try_strptime(contact_date, '%Y-%m-%d')) AS DATE) AS month_start,
       count(*) AS n_visits, count(DISTINCT pat_id) AS n_patients
FROM ({PREPARE_CLINIC_VISITS_SQL})
WHERE regexp_full_match(contact_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND try_strptime(contact_date, '%Y-%m-%d') IS NOT NULL
GROUP BY ALL
"""
