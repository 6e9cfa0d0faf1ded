"""Merging charts that belong to one person, in every table of the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.components import component_labels
from carelake.plans.linkage import PATIENT_IDENTITY_CLUSTERS_SQL, registry_crosswalk

#: Every table with a chart key.
CHART_TABLES = ("registry_members", "patients", "encounters", "diagnoses", "medications", "flowsheets", "bridge_enrollment",
                "clinic_visits")


def merged_charts(members: DataFrame) -> DataFrame:
    """Charts that are merged into another one: ``pat_id`` and ``surviving_pat_id``, the smallest of the person's charts.

    Charts belong to one person when shared chart numbers connect them, directly or through others.
    """
    labels = component_labels(registry_crosswalk(members), "pat_id", "pat_mrn_id")
    return labels.where("pat_id != component").withColumnRenamed("component", "surviving_pat_id")


def on_surviving_charts(table: DataFrame, merged: DataFrame) -> DataFrame:
    """The rows of ``table`` moved to the surviving charts; all else stays, rows without a chart too."""
    moves = merged.select(F.col("pat_id").alias("_merged"), F.col("surviving_pat_id").alias("_survivor"))
    survivor = F.coalesce("_survivor", "pat_id").alias("pat_id")
    return table.join(moves, F.col("pat_id") == F.col("_merged"), "left").select(
        *[survivor if c == "pat_id" else F.col(f"`{c}`") for c in table.columns])


def merge_patients(patients: DataFrame, merged: DataFrame) -> DataFrame:
    """One row per person: each column from the person's first chart that has a value, and ``n_charts``, the rows merged."""
    rows = on_surviving_charts(patients.withColumn("_chart", F.col("pat_id")), merged)
    details = [c for c in patients.columns if c != "pat_id"]
    first = [F.min(F.when(F.col(c).isNotNull(), F.struct("_chart", c)))[c].alias(c) for c in details]
    return rows.groupBy("pat_id").agg(*first, F.count("*").alias("n_charts")).select("pat_id", *details, "n_charts")


_DETAILS = ("birth_date", "pat_sex", "ethnic_group_nm", "patient_race", "language_nm", "marital_status_nm", "loaded_at")
MERGE_PATIENT_CHARTS_SQL = f"""
WITH c AS ({PATIENT_IDENTITY_CLUSTERS_SQL}),
e AS (SELECT coalesce(cluster_id, e.pat_id) AS person, count(DISTINCT pat_enc_csn_id) AS n
      FROM encounters e LEFT JOIN c ON c.pat_id = e.pat_id GROUP BY ALL),
p AS (SELECT p.*, coalesce(cluster_id, p.pat_id) AS person FROM patients p LEFT JOIN c ON c.pat_id = p.pat_id)
SELECT p.person AS pat_id, {", ".join(f"arg_min({c}, p.pat_id) FILTER ({c} IS NOT NULL) AS {c}" for c in _DETAILS)},
       count(*) AS n_charts, coalesce(any_value(e.n), 0) AS n_encounters
FROM p LEFT JOIN e ON e.person = p.person GROUP BY p.person
"""
