"""History of snapshot tables whose source overwrites what it held before.

The history is a stored table with one row per key and unbroken run of
snapshots that show the same values: ``valid_from`` is the date of the run's
first snapshot, ``valid_to`` that of the first later one that shows something
else, or NULL while the values still hold.  Each snapshot costs one join with
the stored history and one write of it, whatever the number of snapshots before.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.marts import enrollment_current_status
from carelake.session import table_path
from carelake.sources.sinks import read_if_stored, sink_parquet


def extend_history(history: DataFrame, snapshot: DataFrame, key: str, taken: dt.date) -> DataFrame:
    """``history`` after the ``snapshot`` of the day ``taken``, which has one row per non-NULL ``key``.

    ``history`` has the snapshot's columns, ``valid_from`` and ``valid_to``.
    Values are the same when all columns are, two NULLs included.  A snapshot
    of the latest day in the history replaces the one that it holds of that
    day, so the same snapshot changes nothing and a corrected one corrects.
    """
    columns, day = snapshot.columns, F.lit(taken)
    # As it stood before this day: periods that began on it are not there, those that ended on it are open.
    before = history.where(F.col("valid_from") < day).withColumn("valid_to", F.when(F.col("valid_to") < day, F.col("valid_to")))
    open_, closed = before.where(F.col("valid_to").isNull()), before.where(F.col("valid_to").isNotNull())
    met = (open_.select(F.col(key).alias("_key"), F.struct(*columns).alias("old"), "valid_from")
           .join(snapshot.select(F.col(key).alias("_key"), F.struct(*columns).alias("new")), "_key", "full"))
    same = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in columns])
    same &= F.col("old").isNotNull() & F.col("new").isNotNull()
    none = F.lit(None).cast("date")
    kept = F.when(F.col("old").isNotNull(), F.struct(F.col("old").alias("row"), "valid_from", F.when(~same, day).alias("valid_to")))
    begun = F.when(F.col("new").isNotNull() & ~same, F.struct(F.col("new").alias("row"), day.alias("valid_from"), none.alias("valid_to")))
    periods = met.select(F.explode(F.array_compact(F.array(kept, begun))).alias("p")).select("p.row.*", "p.valid_from", "p.valid_to")
    return closed.select(*columns, "valid_from", "valid_to").union(periods)


def record_snapshot(spark: SparkSession, path: str, snapshot: DataFrame, key: str, taken: dt.date) -> DataFrame:
    """Add a snapshot to the history stored at ``path`` and return the stored history.

    Snapshots come in order of date: one older than the stored history is
    refused, because later periods would be lost.
    """
    history = read_if_stored(spark, path)
    if history is None:
        history = snapshot.limit(0).withColumns({c: F.lit(None).cast("date") for c in ("valid_from", "valid_to")})
    elif not history.where((F.col("valid_from") > F.lit(taken)) | (F.col("valid_to") > F.lit(taken))).isEmpty():
        raise ValueError(f"the history at {path} already holds snapshots after {taken}")
    sink_parquet(extend_history(history, snapshot, key, taken), path)
    return spark.read.parquet(path)


def record_enrollment(spark: SparkSession, enrollment: DataFrame, taken: dt.date, path: str | None = None) -> DataFrame:
    """Add a snapshot of the treatment-bridge enrollment to its history; return the stored history.

    A patient with several rows counts with the current one (``enrollment_current_status``).
    """
    current = enrollment_current_status(enrollment).drop("n_rows")
    return record_snapshot(spark, path or table_path(spark, "history", "bridge_enrollment"), current, "pat_id", taken)
