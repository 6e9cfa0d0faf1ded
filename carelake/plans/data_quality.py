"""The registry's declared data tests, freshness rule and table profiles.

Each report is a union of one-row (or few-row) aggregates, one per table or
test, so the work is a handful of scans with partial aggregation and only
the report is small enough to collect.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.scalar import earlier_of
from carelake.operators import quality
from carelake.plans.linkage import LINK_DEATH_RECORDS_SQL
from carelake.plans.staging import STAGE_PATIENTS_SQL
from carelake.sources.schemas import SOURCE_SCHEMAS

#: Enrollment statuses the registry accepts (exact, case-sensitive).
ACCEPTED_ENROLLMENT_STATUSES = (
    "Interested", "Declined", "Ineligible - did not meet full criteria", "Enrolled", "Withdrawn",
    "Completed",
)
#: Largest accepted age of a substance-use table's newest load stamp, in days.
FRESHNESS_MAX_AGE_DAYS = 30


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique_keys(staged_patients: DataFrame, linked_deaths: DataFrame) -> DataFrame:
    """Repeated non-NULL patient ids of the staged patients and the linked death records."""
    return _union([
        quality.check_unique(df, "pat_id").select(F.lit(name).alias("table_name"), "value", "n_records")
        for name, df in (("stage_patients", staged_patients), ("link_death_records", linked_deaths))])


CHECK_UNIQUE_KEYS_SQL = f"""
SELECT 'stage_patients' AS table_name, CAST(pat_id AS VARCHAR) AS value, count(*) AS n_records
FROM ({STAGE_PATIENTS_SQL}) WHERE pat_id IS NOT NULL GROUP BY pat_id HAVING count(*) > 1
UNION ALL
SELECT 'link_death_records', CAST(pat_id AS VARCHAR), count(*)
FROM ({LINK_DEATH_RECORDS_SQL}) WHERE pat_id IS NOT NULL GROUP BY pat_id HAVING count(*) > 1
"""


def check_not_null_keys(staged_patients: DataFrame, linked_deaths: DataFrame) -> DataFrame:
    """NULL patient-id counts of the staged patients and the linked death records (two rows)."""
    return _union([
        quality.count_nulls(df, "pat_id").select(F.lit(name).alias("table_name"),
                                                 F.col("null_rows").cast("long"))
        for name, df in (("stage_patients", staged_patients), ("link_death_records", linked_deaths))])


CHECK_NOT_NULL_KEYS_SQL = f"""
SELECT 'stage_patients' AS table_name, count(*) FILTER (WHERE pat_id IS NULL) AS null_rows
FROM ({STAGE_PATIENTS_SQL})
UNION ALL
SELECT 'link_death_records', count(*) FILTER (WHERE pat_id IS NULL) FROM ({LINK_DEATH_RECORDS_SQL})
"""


def check_enrollment_status_values(enrollment: DataFrame) -> DataFrame:
    """Enrollment statuses outside the accepted list, with their row counts; NULL passes."""
    return quality.check_accepted_values(enrollment, "enroll_status_name", ACCEPTED_ENROLLMENT_STATUSES)


_ACCEPTED_SQL = ", ".join("'" + s + "'" for s in ACCEPTED_ENROLLMENT_STATUSES)

CHECK_ENROLLMENT_STATUS_VALUES_SQL = f"""
SELECT enroll_status_name, count(*) AS n_records FROM bridge_enrollment
WHERE enroll_status_name IS NOT NULL AND enroll_status_name NOT IN ({_ACCEPTED_SQL})
GROUP BY 1
"""


def run_data_tests(staged_patients: DataFrame, linked_deaths: DataFrame,
                   enrollment: DataFrame) -> DataFrame:
    """The five declared tests with their failure counts and 'pass' or 'fail'."""
    def unique_failures(df: DataFrame) -> DataFrame:
        return quality.check_unique(df, "pat_id").agg(F.count(F.lit(1)).alias("failures"))

    def null_failures(df: DataFrame) -> DataFrame:
        return quality.count_nulls(df, "pat_id").select(F.col("null_rows").alias("failures"))

    accepted = check_enrollment_status_values(enrollment).agg(F.count(F.lit(1)).alias("failures"))
    parts = [
        ("unique", "stage_patients", "pat_id", unique_failures(staged_patients)),
        ("not_null", "stage_patients", "pat_id", null_failures(staged_patients)),
        ("unique", "link_death_records", "pat_id", unique_failures(linked_deaths)),
        ("not_null", "link_death_records", "pat_id", null_failures(linked_deaths)),
        ("accepted_values", "bridge_enrollment", "enroll_status_name", accepted),
    ]
    return _union([
        df.select(F.lit(test).alias("test_name"), F.lit(table).alias("table_name"),
                  F.lit(column).alias("column_name"), F.col("failures").cast("long"),
                  F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"))
        for test, table, column, df in parts])


def raise_on_failures(results: DataFrame) -> DataFrame:
    """Stop with ``DataTestFailure`` when any test failed; otherwise return the results."""
    failed = results.where(F.col("status") != "pass").collect()
    if failed:
        names = ", ".join(f"{r.test_name}({r.table_name}.{r.column_name})={r.failures}" for r in failed)
        raise quality.DataTestFailure(f"data tests failed: {names}")
    return results


RUN_DATA_TESTS_SQL = f"""
WITH sp AS ({STAGE_PATIENTS_SQL}), ld AS ({LINK_DEATH_RECORDS_SQL}),
t AS (
  SELECT 'unique' AS test_name, 'stage_patients' AS table_name, 'pat_id' AS column_name,
         (SELECT count(*) FROM (SELECT pat_id FROM sp WHERE pat_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
         AS failures
  UNION ALL SELECT 'not_null', 'stage_patients', 'pat_id', (SELECT count(*) FROM sp WHERE pat_id IS NULL)
  UNION ALL SELECT 'unique', 'link_death_records', 'pat_id',
         (SELECT count(*) FROM (SELECT pat_id FROM ld WHERE pat_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'not_null', 'link_death_records', 'pat_id', (SELECT count(*) FROM ld WHERE pat_id IS NULL)
  UNION ALL SELECT 'accepted_values', 'bridge_enrollment', 'enroll_status_name',
         (SELECT count(DISTINCT enroll_status_name) FROM bridge_enrollment
          WHERE enroll_status_name IS NOT NULL AND enroll_status_name NOT IN ({_ACCEPTED_SQL}))
)
SELECT test_name, table_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM t
"""


def check_source_freshness(tables: Mapping[str, DataFrame], as_of: dt.date | str | None = None,
                           max_age_days: int = FRESHNESS_MAX_AGE_DAYS) -> DataFrame:
    """Newest load stamp per table, its age at ``as_of`` and 'pass' or 'error'."""
    as_of_col = quality.as_date(as_of)
    return _union([
        quality.check_freshness(df, "loaded_at", as_of_col, max_age_days).select(
            F.lit(name).alias("table_name"), "max_loaded_at", "age_days", "status")
        for name, df in tables.items()])


CHECK_SOURCE_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, max(loaded_at) AS max_loaded_at,
       CAST(current_date - max(loaded_at) AS BIGINT) AS age_days,
       CASE WHEN max(loaded_at) IS NULL OR current_date - max(loaded_at) > 30 THEN 'error'
            ELSE 'pass' END AS status
FROM {t}""" for t in ("bridge_enrollment", "diagnoses", "encounters", "flowsheets", "medications", "patients"))


#: (child table, child column, parent table, parent column) reference checks.
REFERENCE_CHECKS = (
    ("diagnoses", "pat_enc_csn_id", "encounters", "pat_enc_csn_id"),
    ("medications", "pat_enc_csn_id", "encounters", "pat_enc_csn_id"),
    ("flowsheets", "pat_enc_csn_id", "encounters", "pat_enc_csn_id"),
    ("encounters", "pat_id", "patients", "pat_id"),
    ("diagnoses", "pat_id", "patients", "pat_id"),
    ("medications", "pat_id", "patients", "pat_id"),
    ("flowsheets", "pat_id", "patients", "pat_id"),
    ("bridge_enrollment", "pat_id", "patients", "pat_id"),
    ("clinic_visits", "pat_id", "patients", "pat_id"),
    ("encounters", "visit_prov_id", "providers", "prov_id"),
    ("encounters", "pcp_prov_id", "providers", "prov_id"),
    ("encounters", "admission_prov_id", "providers", "prov_id"),
    ("encounters", "bill_attend_prov_id", "providers", "prov_id"),
)


def orphan_reference_check(read: Callable[[str], DataFrame],
                           checks: tuple[tuple[str, str, str, str], ...] = REFERENCE_CHECKS) -> DataFrame:
    """Rows and distinct values of each reference that are missing from the parent table.

    Per parent table, every child table is scanned once with all of its
    referencing columns stacked into (column, value) rows, counted per value
    (partial aggregation), and one anti join against the parent's keys finds
    the orphans.  Every check gets a row, with zeros when it is clean.
    """
    spark = None
    reports = []
    for parent, pcol in sorted({(p, pc) for _, _, p, pc in checks}):
        children: dict[str, list[str]] = {}
        for child, ccol, p, pc in checks:
            if (p, pc) == (parent, pcol):
                children.setdefault(child, []).append(ccol)
        stacked = []
        for child, columns in children.items():
            df = read(child)
            spark = df.sparkSession
            pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                 F.col(c).cast("string").alias("_key")) for c in columns]))
            stacked.append(df.select(F.lit(child).alias("table_name"), pairs.alias("_p"))
                           .select("table_name", "_p.column_name", "_p._key"))
        refs = (_union(stacked).where(F.col("_key").isNotNull())
                .groupBy("table_name", "column_name", "_key").agg(F.count(F.lit(1)).alias("_n")))
        keys = (read(parent).select(F.col(pcol).cast("string").alias("_key"))
                .where(F.col("_key").isNotNull()).distinct())
        reports.append(refs.join(keys, "_key", "left_anti")
                       .groupBy("table_name", "column_name")
                       .agg(F.sum("_n").cast("long").alias("orphan_rows"),
                            F.count(F.lit(1)).cast("long").alias("orphan_values")))
    expected = spark.createDataFrame([(c, cc) for c, cc, _, _ in checks], "table_name string, column_name string")
    return (expected.join(_union(reports), ["table_name", "column_name"], "left")
            .select("table_name", "column_name",
                    F.coalesce("orphan_rows", F.lit(0)).cast("long").alias("orphan_rows"),
                    F.coalesce("orphan_values", F.lit(0)).cast("long").alias("orphan_values")))


ORPHAN_REFERENCE_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS table_name, '{cc}' AS column_name, count(*) AS orphan_rows,
       count(DISTINCT {cc}) AS orphan_values
FROM {c} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"""
    for c, cc, p, pc in REFERENCE_CHECKS)


#: The ten registry source tables that are profiled.
PROFILED_TABLES = ("patients", "encounters", "diagnoses", "medications", "flowsheets",
                   "bridge_enrollment", "providers", "registry_members", "death_manifest",
                   "clinic_visits")


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL and blank counts for every column of every given table, one scan per table."""
    return _union([quality.null_profile(df, name) for name, df in tables.items()])


def duplicate_row_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and repeats of every given table."""
    return _union([quality.duplicate_rows(df, name) for name, df in tables.items()])


def _null_profile_sql() -> str:
    parts = []
    for t in PROFILED_TABLES:
        for f in SOURCE_SCHEMAS[t].fields:
            blank = (f"count(*) FILTER (WHERE trim({f.name}) = '')" if f.dataType.typeName() == "string"
                     else "CAST(0 AS BIGINT)")
            parts.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, "
                         f"count(*) FILTER (WHERE {f.name} IS NULL) AS n_nulls, {blank} AS n_blank FROM {t}")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()

DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, n_rows, n_distinct_rows, n_rows - n_distinct_rows AS n_repeated
FROM (SELECT (SELECT count(*) FROM {t}) AS n_rows,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct_rows)""" for t in PROFILED_TABLES)


def quarantine_reasons() -> F.Column:
    """Names of the validation rules an encounter row breaks, in rule order, joined by ','."""
    rules = [
        ("null_pat_id", F.col("pat_id").isNull()),
        ("null_contact_date", F.col("contact_date").isNull()),
        ("year_mismatch", F.col("year").isNull()
         | (F.col("contact_date").isNotNull() & (F.col("year") != F.year("contact_date")))),
        ("discharge_before_admission", F.col("hosp_disch_time") < F.col("hosp_admsn_time")),
    ]
    return F.concat_ws(",", *[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])


def split_invalid_encounters(encounters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, failing rows with their reasons)."""
    tagged = encounters.withColumn("_reasons", quarantine_reasons())
    clean = tagged.where(F.col("_reasons") == "").drop("_reasons")
    bad = tagged.where(F.col("_reasons") != "").withColumnRenamed("_reasons", "reasons")
    return clean, bad


QUARANTINE_INVALID_ENCOUNTERS_SQL = """
SELECT pat_enc_csn_id, pat_id, reasons FROM (
  SELECT pat_enc_csn_id, pat_id, concat_ws(',',
     CASE WHEN pat_id IS NULL THEN 'null_pat_id' END,
     CASE WHEN contact_date IS NULL THEN 'null_contact_date' END,
     CASE WHEN year IS NULL OR (contact_date IS NOT NULL AND year <> year(contact_date)) THEN 'year_mismatch' END,
     CASE WHEN hosp_disch_time < hosp_admsn_time THEN 'discharge_before_admission' END) AS reasons
  FROM encounters
) WHERE reasons <> ''
"""


def encounter_coverage_conflicts(encounters: DataFrame) -> DataFrame:
    """Encounter ids carrying more than one distinct full row."""
    rows = encounters.where(F.col("pat_enc_csn_id").isNotNull())
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_c"))
    return (distinct_rows.groupBy("pat_enc_csn_id")
            .agg(F.sum("_c").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).cast("long").alias("n_distinct_rows"),
                 F.countDistinct("product_type_nm").cast("long").alias("n_products"))
            .where(F.col("n_distinct_rows") > 1))


ENCOUNTER_COVERAGE_CONFLICTS_SQL = """
SELECT pat_enc_csn_id, sum(c) AS n_rows, count(*) AS n_distinct_rows,
       count(DISTINCT product_type_nm) AS n_products
FROM (SELECT *, count(*) AS c FROM encounters WHERE pat_enc_csn_id IS NOT NULL GROUP BY ALL)
GROUP BY pat_enc_csn_id HAVING count(*) > 1
"""


#: Default date of the last full backfill.
BACKFILL_DATE = dt.date(2026, 1, 15)


def late_arrival_report(tables: Mapping[str, DataFrame], as_of: dt.date | str | None = None,
                        backfill_date: dt.date | str = BACKFILL_DATE) -> DataFrame:
    """Rows of past years loaded after the last backfill, per table and year."""
    as_of_col = quality.as_date(as_of)
    backfill = quality.as_date(backfill_date)
    year_of = {
        "encounters": F.year("contact_date"),
        "diagnoses": F.year("contact_date"),
        "flowsheets": F.year("recorded_time"),
        "medications": F.year(earlier_of(F.col("start_date").cast("timestamp_ntz"), F.col("order_inst"))),
    }
    frames = []
    for name, df in tables.items():
        y = year_of[name].cast("int")
        late = (y.isNotNull() & (y < F.year(as_of_col)) & (F.col("loaded_at") > backfill))
        frames.append(df.select(y.alias("year"), late.alias("_late"))
                      .where(F.col("year").isNotNull())
                      .groupBy("year")
                      .agg(F.count(F.when(F.col("_late"), F.lit(1))).cast("long").alias("late_rows"),
                           F.count(F.lit(1)).cast("long").alias("total_rows"))
                      .where(F.col("late_rows") > 0)
                      .select(F.lit(name).alias("table_name"), "year", "late_rows", "total_rows"))
    return _union(frames)


_LATE_YEAR_SQL = {
    "encounters": "year(contact_date)",
    "diagnoses": "year(contact_date)",
    "flowsheets": "year(recorded_time)",
    "medications": ("year(CASE WHEN CAST(start_date AS TIMESTAMP) < order_inst THEN CAST(start_date AS TIMESTAMP) "
                    "ELSE order_inst END)"),
}

LATE_ARRIVAL_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(y AS INTEGER) AS year,
       count(*) FILTER (WHERE y < year(current_date) AND loaded_at > DATE '2026-01-15') AS late_rows,
       count(*) AS total_rows
FROM (SELECT {e} AS y, loaded_at FROM {t}) WHERE y IS NOT NULL GROUP BY y
HAVING count(*) FILTER (WHERE y < year(current_date) AND loaded_at > DATE '2026-01-15') > 0"""
    for t, e in _LATE_YEAR_SQL.items())
