"""Approximate reports against exact answers on the sf0.01 tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from carelake.plans import jobs, staging, utilisation
from carelake.sources.tables import read_source


def test_percentiles_within_rank_tolerance(spark, sf_dir):
    staged = staging.stage_encounters(read_source(spark, sf_dir, "encounters"))
    got = {(r.department_name, r.year): r for r in utilisation.department_los_percentiles(staged).collect()}
    values = (staged.where(F.col("hosp_los_mins").isNotNull() & (F.col("hosp_los_mins") >= 0))
              .select("department_name", "year", "pat_enc_csn_id", "hosp_los_mins").distinct()
              .groupBy("department_name", "year").agg(F.sort_array(F.collect_list("hosp_los_mins")).alias("v"))
              .collect())
    assert values
    for r in values:
        n = len(r.v)
        row = got[(r.department_name, r.year)]
        assert row.n == n
        tol = max(1, math.ceil(0.01 * n))
        for p, value in ((0.5, row.p50_mins), (0.9, row.p90_mins)):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(r.v) if v == value]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= tol


def test_distinct_patients_within_five_percent(spark, sf_dir):
    staged = staging.stage_encounters(read_source(spark, sf_dir, "encounters"))
    got = {(r.pcmh_parent, r.month_start): r.n_patients_est
           for r in utilisation.approx_distinct_patients_by_clinic_month(staged).collect()}
    exact = (staged.where(F.col("pcmh_parent").isNotNull() & F.col("pat_id").isNotNull()
                          & F.col("contact_date").isNotNull())
             .groupBy("pcmh_parent", F.trunc("contact_date", "month").alias("m"))
             .agg(F.countDistinct("pat_id").alias("n")).collect())
    assert len(exact) == len(got)
    for r in exact:
        assert abs(got[(r.pcmh_parent, r.m)] - r.n) <= max(2, 0.05 * r.n)


def test_frequent_codes_hold_every_code_over_one_percent(spark, sf_dir):
    got = {(r.dx_year, r.code) for r in jobs.run_approx_top_diagnosis_codes(spark, sf_dir).collect()}
    counts = jobs.run_icd10_code_counts_by_year(spark, sf_dir)
    dx = read_source(spark, sf_dir, "diagnoses").where("current_icd10_list IS NOT NULL AND contact_date IS NOT NULL")
    totals = {r.y: r.n for r in dx.groupBy(F.year("contact_date").alias("y")).count().withColumnRenamed(
        "count", "n").collect()}
    for r in counts.collect():
        if r.n_rows >= 0.01 * totals[r.dx_year]:
            assert (r.dx_year, r.code) in got
        if r.n_rows < 0.005 * totals[r.dx_year]:
            assert (r.dx_year, r.code) not in got
