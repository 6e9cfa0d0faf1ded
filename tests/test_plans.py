"""Plan shape: no Python UDFs, no pairwise joins, filters reach the scans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carelake.functions import rules
from carelake.plans import jobs, utilisation
from carelake.sources import landing
from carelake.sources.sinks import read_partitioned
from carelake.sources.tables import read_source


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plan_has_no_python_or_pairwise_join(spark, small_dir):
    plan = _plan(jobs.treatment_appointments_from_sources(spark, small_dir, dt.date(2024, 1, 1)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan
    assert "PushedFilters: [IsNotNull(department_name), EqualTo(department_name,HARBOR START)" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    df = utilisation.ed_arrivals_by_weekday_hour(read_source(spark, small_dir, "encounters"))
    plan = _plan(df)
    schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "adt_arrival_time" in schema and "rsn_for_visit_list" not in schema


def test_year_filter_prunes_partitions(spark, small_dir, tmp_path):
    path = str(tmp_path / "diagnoses")
    landing.land_events(spark, read_source(spark, small_dir, "diagnoses"), "diagnoses",
                        dt.date(2026, 12, 31), years=[2020, 2021], path=path)
    df = read_partitioned(spark, path, [2021])
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(year" in plan and "year" in plan
    assert df.where(F.col("year") != 2021).count() == 0


def test_case_insensitive_rules_are_opt_in(spark):
    df = spark.createDataFrame([("MAGNOLIA CLINIC", "CITY JAIL", "SELF PAY")], "d string, p string, q string")
    row = df.select(rules.parent_clinic("d").alias("a"), rules.parent_clinic("d", ignore_case=True).alias("b"),
                    rules.insurance_class("q", "p").alias("c"),
                    rules.insurance_class("q", "p", ignore_case=True).alias("e")).collect()[0]
    assert (row.a, row.b, row.c, row.e) == (None, "magnolia", "unknown", "inmate")
