"""Risk of a return to emergency care; histories are made up for the tests unless read from the test tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from carelake.plans import revisit_risk, staging
from carelake.plans.substance import ed_revisits_30d
from carelake.session import SMALL_TASKS
from carelake.sources.tables import read_source

SPLIT = dt.date(2025, 1, 1)


def _inputs(spark, source_dir):
    return (read_source(spark, source_dir, "encounters"), staging.stage_diagnoses(read_source(spark, source_dir, "diagnoses")),
            staging.stage_medication_orders(read_source(spark, source_dir, "medications")))


def _ranked_right(risk, returned):
    """Share of pairs of one visit with a return and one without in which the first has the higher risk."""
    yes, no = risk[returned], np.sort(risk[~returned])
    return ((np.searchsorted(no, yes, "left") + np.searchsorted(no, yes, "right")) / 2).mean() / len(no)


def test_risk_on_visits_it_has_not_seen(spark, sf_dir):
    inputs = _inputs(spark, sf_dir)
    found = revisit_risk.revisit_risk(*inputs, SPLIT).join(ed_revisits_30d(inputs[0]), list(revisit_risk.VISIT)).collect()
    last = max(r.emer_adm_date for r in found) - dt.timedelta(days=30)
    risk, returned = (np.array([r[c] for r in found if r.emer_adm_date <= last]) for c in ("risk", "revisit_30d"))
    assert len(found) == ed_revisits_30d(inputs[0]).where(F.col("emer_adm_date") >= F.lit(SPLIT)).count()
    assert risk.min() >= 0 and risk.max() <= 1
    assert _ranked_right(risk, returned) > 0.9
    assert abs(risk.mean() - returned.mean()) < 0.05


def test_later_rows_change_no_risk(spark, small_dir):
    encounters, diagnoses, orders = _inputs(spark, small_dir)
    cut = dt.datetime(2025, 9, 1)
    before = F.lit(cut).cast("timestamp_ntz")
    # The day of the cut is left out whole, since days count by their end.
    early = (encounters.where(F.coalesce("emer_adm_date", "contact_date") < before), diagnoses.where(F.col("dx_date") < before),
             orders.where(F.col("order_inst") < before))

    def risks(inputs):
        return {tuple(r[:3]): round(r.risk, 9) for r in revisit_risk.revisit_risk(*inputs, SPLIT).where(F.col("emer_adm_date") < before).collect()}

    whole = risks((encounters, diagnoses, orders))
    assert whole and risks(early) == whole


def test_counts_before_a_visit(spark):
    day = dt.datetime(2024, 5, 10, 12)

    def at(days):
        return day - dt.timedelta(days=days)

    enc = spark.createDataFrame([("A", 1, day, day), ("A", 2, at(10), at(10)), ("A", 3, at(100), at(100)), ("A", 4, None, at(400)),
                                 ("A", 5, None, day), ("B", 6, day, None), ("A", 7, day, day)],
                                "pat_id string, pat_enc_csn_id long, emer_adm_date timestamp_ntz, contact_date timestamp_ntz")
    dx = spark.createDataFrame([("A", day.date()), ("A", at(1).date())], "pat_id string, dx_date date")
    orders = spark.createDataFrame([("A", "N07BC51", day), ("A", "N07BC51", at(40)), ("A", "other", at(1))],
                                   "pat_id string, atc_code string, order_inst timestamp_ntz")
    got = {r.pat_enc_csn_id: r for r in revisit_risk.visit_history(enc, dx, orders).collect()}
    assert [got[1][f"ed_visits_{s}"] for s in (30, 90, 365, "all")] == [1, 1, 2, 2]
    assert [got[1][f"encounters_{s}"] for s in (30, 365, "all")] == [1, 2, 3]
    assert (got[1].diagnoses_30, got[1].orders_30, got[1].orders_90) == (1, 0, 1)
    assert all(got[6][c] == 0 for c in got[6].asDict() if c not in revisit_risk.VISIT) and len(got) == 5


def test_nothing_to_learn_from(spark, small_dir):
    inputs = _inputs(spark, small_dir)
    rows = revisit_risk.revisit_risk(*inputs, dt.date(1990, 1, 1)).collect()
    assert rows and {r.risk for r in rows} == {0.5}


def test_history_is_gathered_in_small_tasks(spark, small_dir, monkeypatch):
    seen, store = [], revisit_risk.store_work_table
    before = {key: spark.conf.get(key, None) for key in SMALL_TASKS}

    def stored(df, name):
        seen.append({key: spark.conf.get(key, None) for key in SMALL_TASKS})
        return store(df, name)

    monkeypatch.setattr(revisit_risk, "store_work_table", stored)
    revisit_risk.revisit_risk(*_inputs(spark, small_dir), SPLIT)
    assert seen == [SMALL_TASKS]
    assert {key: spark.conf.get(key, None) for key in SMALL_TASKS} == before
