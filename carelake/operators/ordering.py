"""Positions and running totals along a global sort, for keys of any size.

The rows are cut into ranges of the whole order, so one key's rows, even those
with equal order values, spread over as many tasks as their number needs.
Totals run inside a range; a key that began in an earlier range takes over its
total from there.  At most one key continues into any range, so what is handed
on has no more rows than there are ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.sources.sinks import store_work_table

#: Columns that ``place_rows`` adds: the range a row lies in and its place in the whole order.
RANGE, PLACE = "_range", "_place"


def place_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], drop: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` with each row's place in the order of ``keys`` and ``order``; columns in ``drop`` are left out.

    Rows that tie on everything follow one another in a fixed but arbitrary order.
    """
    # The row number splits even rows that are equal in every column over several ranges.
    tied = df.withColumn(PLACE, F.monotonically_increasing_id())
    by = [F.col(f"`{k}`").asc_nulls_first() for k in keys] + [*order, F.col(PLACE)]
    placed = tied.repartitionByRange(*by).sortWithinPartitions(*by).drop(PLACE, *drop)
    return store_work_table(placed.withColumns({RANGE: F.spark_partition_id(), PLACE: F.monotonically_increasing_id()}),
                            "placed-rows")


def running_totals(placed: DataFrame, keys: Sequence[str], totals: Mapping[str, Column]) -> DataFrame:
    """Add, for each ``{name: value}``, the sum of ``value`` over the key's rows up to and including this one.

    ``placed`` comes from ``place_rows`` with the same keys and keeps its
    columns; NULL keys count as one key, NULL values as zero.
    """
    keys, names = list(keys), list(totals)
    valued = placed.withColumns({f"_own_{n}": F.coalesce(v, F.lit(0)).cast("long") for n, v in totals.items()})
    inside = Window.partitionBy(RANGE, *keys).orderBy(PLACE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (valued.groupBy(RANGE, *keys).agg(*[F.sum(f"_own_{n}").alias(n) for n in names])
                 .select(F.col(RANGE).alias("_to"), *[F.col(f"`{k}`").alias(f"_key{i}") for i, k in enumerate(keys)],
                         *[F.sum(n).over(earlier).alias(f"_from_{n}") for n in names])
                 .where(F.col(f"_from_{names[0]}").isNotNull()))
    same = F.col(RANGE) == F.col("_to")
    for i, k in enumerate(keys):
        same &= F.col(f"`{k}`").eqNullSafe(F.col(f"_key{i}"))
    local = valued.withColumns({f"_sum_{n}": F.sum(f"_own_{n}").over(inside) for n in names})
    return local.join(F.broadcast(handed_on), same, "left").select(
        *[F.col(f"`{c}`") for c in placed.columns],
        *[(F.col(f"_sum_{n}") + F.coalesce(f"_from_{n}", F.lit(0))).alias(n) for n in names])


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str) -> DataFrame:
    """Number each key's rows 1, 2, 3, ... in ``order`` without gaps, as the column ``out``.

    ``order`` should be total, or rows that tie are numbered arbitrarily.
    """
    return running_totals(place_rows(df, keys, order), keys, {out: F.lit(1)}).drop(RANGE, PLACE)
