"""How likely a patient is to return to emergency care within 30 days, learned from earlier visits.

What a visit is judged by is counted strictly before it: emergency visits,
encounters, substance diagnoses and buprenorphine orders over several spans of
time.  All counts come from one running sum over each patient's events, in which
every visit asks at its own time and at the start of each span, so a patient with
very many events is counted in many tasks (``carelake.operators.timeline``).

The model is a logistic regression fitted by Spark on visits whose 30 days had
passed before the split date, so no later row can change a risk.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.scalar import to_day
from carelake.operators.timeline import running_aggregates
from carelake.plans.substance import buprenorphine_orders, ed_revisits_30d, ed_visits
from carelake.session import small_tasks
from carelake.sources.sinks import store_work_table

#: Spans before a visit, in days, over which its patient's events are counted; all earlier ones count as well.
SPANS = (30, 90, 365)
EVENTS = ("ed_visits", "encounters", "diagnoses", "orders")
VISIT = ("pat_id", "pat_enc_csn_id", "emer_adm_date")
#: Days after a visit within which a return counts.
FOLLOW_UP = 30
#: Penalty on the squared weights, and most passes over the visits learned from.
PENALTY, PASSES = 1e-3, 50


def _events(rows: DataFrame, at: Column, kind: str) -> DataFrame:
    return rows.where(F.col("pat_id").isNotNull() & at.isNotNull()).select(
        "pat_id", at.alias("at"), F.lit(1).alias("side"), *[F.lit(int(k == kind)).alias(k) for k in EVENTS])


def _day_end(column: str) -> Column:
    """The last moment of a day: what is only known by day has happened by then."""
    return to_day(column).cast("timestamp_ntz") + F.expr("INTERVAL '1' DAY - INTERVAL '0.000001' SECOND")


def visit_history(encounters: DataFrame, staged_diagnoses: DataFrame, staged_orders: DataFrame,
                  bucket: str = "hour") -> DataFrame:
    """One row per emergency visit with counts of its patient's earlier events.

    Columns ``<events>_<days>`` count those within so many days before the
    visit, ``<events>_all`` all before it.  Encounters and diagnoses count from the day
    after their date.
    """
    visits = ed_visits(encounters)
    patients = visits.select("pat_id").distinct()
    events = _events(visits, F.col("emer_adm_date"), "ed_visits")
    for rows, at, kind in ((encounters, _day_end("contact_date"), "encounters"),
                           (staged_diagnoses, _day_end("dx_date"), "diagnoses"),
                           (buprenorphine_orders(staged_orders), F.col("order_inst"), "orders")):
        events = events.union(_events(rows.join(patients, "pat_id", "left_semi"), at, kind))
    asked = visits.withColumn("days", F.explode(F.array(*[F.lit(d) for d in (0, *SPANS)]))).withColumns(
        {"at": F.col("emer_adm_date") - F.make_dt_interval("days"), "side": F.lit(0)})
    # A visit asks before the events of the same moment are added.
    counted = running_aggregates(asked.unionByName(events, allowMissingColumns=True), ["pat_id"], "at",
                                 [F.col("at").asc(), F.col("side").asc()],
                                 [(f"n_{k}", F.col(k), "sum") for k in EVENTS], bucket=bucket)
    before = {(k, d): F.max(F.when(F.col("days") == d, F.col(f"n_{k}"))) for k in EVENTS for d in (0, *SPANS)}
    return counted.where(F.col("days").isNotNull()).groupBy(*VISIT).agg(
        *[before[k, 0].alias(f"{k}_all") for k in EVENTS],
        *[(before[k, 0] - before[k, d]).alias(f"{k}_{d}") for k in EVENTS for d in SPANS])


def revisit_risk(encounters: DataFrame, staged_diagnoses: DataFrame, staged_orders: DataFrame,
                 split_date: dt.date = dt.date(2025, 1, 1), bucket: str = "hour") -> DataFrame:
    """Every emergency visit from ``split_date`` on with the estimated ``risk`` of a return within 30 days.

    Patients without a history get the risk of others without one.  When the
    earlier visits hold no return, or nothing but returns, all visits get the
    same risk: the share of returns, with one of each kind added.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    split = F.lit(split_date).cast("timestamp_ntz")
    history = visit_history(encounters, staged_diagnoses, staged_orders, bucket)
    names = [c for c in history.columns if c not in VISIT]
    # Tenfold as many visits do not make tenfold the odds.
    scaled = history.select(*VISIT, *[F.log1p(c).alias(c) for c in names])
    outcome = ed_revisits_30d(encounters, FOLLOW_UP, bucket).select(*VISIT, F.col("revisit_30d").cast("double").alias("label"))
    passed = F.col("emer_adm_date") + F.expr(f"INTERVAL {FOLLOW_UP} DAYS") < split
    with small_tasks(encounters.sparkSession):
        visits = store_work_table(scaled.join(outcome, list(VISIT)).where(passed | (F.col("emer_adm_date") >= split))
                                  .withColumn("passed", passed), "revisit-history")
    recent = visits.where(~F.col("passed"))
    known = visits.where("passed").agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("returns")).first()
    if known.returns in (0, known.n):
        return recent.select(*VISIT, F.lit((known.returns + 1) / (known.n + 2)).alias("risk"))
    features = VectorAssembler(inputCols=names, outputCol="features").transform(visits.where("passed"))
    model = LogisticRegression(regParam=PENALTY, maxIter=PASSES).fit(features)
    odds = sum((F.col(c) * float(w) for c, w in zip(names, model.coefficients)), F.lit(model.intercept))
    return recent.select(*VISIT, (1 / (1 + F.exp(-odds))).alias("risk"))
