"""Record linkage: death-index matches to registry patients through chart numbers.

The manifest is reduced to one best match per chart number before the
crosswalk join, so the join never fans out over candidate rows.  Both reduce
steps are per-key top-1 selections (a shuffle on the chart number or patient,
which Spark plans with a per-partition group limit).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.scalar import concat_parts, replace_value, zero_pad

#: Status code of a presumed match in the death-index manifest.
PRESUMED_MATCH = 1
#: Width chart numbers are zero-padded to.
MRN_WIDTH = 7


def _best_order() -> list[Column]:
    return [F.col("ndi_prob_score").desc_nulls_last(), F.col("ndi_death_date").asc_nulls_last(),
            F.col("ndi_exact_match").asc_nulls_last()]


def keep_best(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first in ``order``."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def best_death_match_per_mrn(manifest: DataFrame) -> DataFrame:
    """Highest-scoring presumed match per padded chart number, with the date as text."""
    presumed = manifest.where(F.col("ndi_status_code") == PRESUMED_MATCH).select(
        zero_pad("pat_mrn_id", MRN_WIDTH).alias("mrn"),
        concat_parts("ndi_year_death_full", "ndi_month_death", "ndi_day_death").alias("ndi_death_date"),
        "ndi_exact_match", "ndi_prob_score")
    return keep_best(presumed, ["mrn"], _best_order())


BEST_DEATH_MATCH_PER_MRN_SQL = """
SELECT mrn, ndi_death_date, ndi_exact_match, ndi_prob_score FROM (
  SELECT *, row_number() OVER (PARTITION BY mrn ORDER BY ndi_prob_score DESC NULLS LAST,
                               ndi_death_date ASC NULLS LAST, ndi_exact_match ASC NULLS LAST) AS rn
  FROM (SELECT CASE WHEN length(CAST(pat_mrn_id AS VARCHAR)) < 7 THEN lpad(CAST(pat_mrn_id AS VARCHAR), 7, '0')
                    ELSE CAST(pat_mrn_id AS VARCHAR) END AS mrn,
               ndi_year_death_full || '/' || ndi_month_death || '/' || ndi_day_death AS ndi_death_date,
               ndi_exact_match, ndi_prob_score
        FROM death_manifest WHERE ndi_status_code = 1)
) WHERE rn = 1
"""


def registry_crosswalk(members: DataFrame) -> DataFrame:
    """Distinct (patient, padded chart number) pairs over every registry."""
    return members.select("pat_id", zero_pad("pat_mrn_id", MRN_WIDTH).alias("pat_mrn_id")).distinct()


REGISTRY_CROSSWALK_SQL = """
SELECT DISTINCT pat_id,
       CASE WHEN length(CAST(pat_mrn_id AS VARCHAR)) < 7 THEN lpad(CAST(pat_mrn_id AS VARCHAR), 7, '0')
            ELSE CAST(pat_mrn_id AS VARCHAR) END AS pat_mrn_id
FROM registry_members
"""


def link_death_records(manifest: DataFrame, members: DataFrame) -> DataFrame:
    """Best match per chart number, joined to every patient of that chart number.

    A patient with two chart numbers can appear twice; see
    ``link_death_records_per_patient`` for one row per patient.
    """
    best = best_death_match_per_mrn(manifest)
    crosswalk = registry_crosswalk(members).withColumnRenamed("pat_mrn_id", "mrn")
    return (best.join(crosswalk, "mrn", "inner")
            .select("pat_id", "ndi_death_date",
                    F.coalesce(replace_value("ndi_exact_match", "*", "Y"), F.lit("N")).alias("ndi_exact_match"),
                    "ndi_prob_score")
            .distinct())


LINK_DEATH_RECORDS_SQL = f"""
SELECT DISTINCT c.pat_id, b.ndi_death_date,
       coalesce(CASE WHEN b.ndi_exact_match = '*' THEN 'Y' ELSE b.ndi_exact_match END, 'N') AS ndi_exact_match,
       b.ndi_prob_score
FROM ({BEST_DEATH_MATCH_PER_MRN_SQL}) b JOIN ({REGISTRY_CROSSWALK_SQL}) c ON c.pat_mrn_id = b.mrn
"""


def link_death_records_per_patient(manifest: DataFrame, members: DataFrame) -> DataFrame:
    """Linked death records reduced to one best row per patient."""
    linked = link_death_records(manifest, members).where(F.col("pat_id").isNotNull())
    return keep_best(linked, ["pat_id"], _best_order())


LINK_DEATH_RECORDS_PER_PATIENT_SQL = f"""
SELECT pat_id, ndi_death_date, ndi_exact_match, ndi_prob_score FROM (
  SELECT *, row_number() OVER (PARTITION BY pat_id ORDER BY ndi_prob_score DESC NULLS LAST,
                               ndi_death_date ASC NULLS LAST, ndi_exact_match ASC NULLS LAST) AS rn
  FROM ({LINK_DEATH_RECORDS_SQL}) WHERE pat_id IS NOT NULL
) WHERE rn = 1
"""


PATIENT_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE cw AS (SELECT * FROM ({REGISTRY_CROSSWALK_SQL}) WHERE pat_id IS NOT NULL),
pp AS (SELECT DISTINCT a.pat_id AS p, b.pat_id AS q FROM cw a JOIN cw b ON a.pat_mrn_id = b.pat_mrn_id),
reach(p, q) AS (SELECT p, q FROM pp UNION SELECT r.p, pp.q FROM reach r JOIN pp ON r.q = pp.p)
SELECT r.p AS pat_id, min(r.q) AS cluster_id, count(DISTINCT r.q) AS n_patients,
       count(DISTINCT cw.pat_mrn_id) AS n_mrns
FROM reach r JOIN cw ON cw.pat_id = r.q
GROUP BY r.p
"""
