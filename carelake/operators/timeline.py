"""Per-key running aggregates and as-of joins that survive hot keys.

A window partitioned by patient alone sends every row of one patient to one
task, and a single chart can hold a large share of all rows.  These
operators therefore split each key's history into time buckets:

1. a window over ``(key, bucket)`` computes the running aggregate inside the
   bucket;
2. a grouped aggregate reduces each ``(key, bucket)`` to one summary row;
3. a window over the summary rows of one key (one row per bucket, so small
   even for a hot key) gives the carry from all earlier buckets;
4. the carry is joined back on ``(key, bucket)`` and combined.

Every step is a built-in Spark operator; no data reaches the driver.  The
bucket width (``bucket``) trades the size of the largest task against the
size of the summary.  It is the same for every key: an hour keeps even a
chart's burst of rows on one day in many small groups, and no row needs to be
counted beforehand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_UNITS = ("year", "quarter", "month", "week", "day", "hour", "minute")

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}


def _combine(agg: str, local: Column, carry: Column) -> Column:
    if agg == "max":
        return F.greatest(local, carry)
    if agg == "min":
        return F.least(local, carry)
    return F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))


BUCKET_COLUMN = "_bucket"


def bucket_column(df: DataFrame, ts: str, bucket: str = "hour") -> DataFrame:
    """Add the bucket column: the start of each row's time bucket."""
    return df.withColumn(BUCKET_COLUMN, F.date_trunc(bucket, F.col(ts)))


def running_aggregates(df: DataFrame, key: Sequence[str], ts: str, order: Sequence[Column],
                       specs: Sequence[tuple[str, Column, str]], *, descending: bool = False,
                       include_current: bool = True, bucket: str = "hour",
                       keep_bucket: bool = False) -> DataFrame:
    """Add one column per ``(out, value, agg)`` spec: ``agg`` of ``value`` over the key's rows so far.

    All specs share one window pass, one summary and one carry join.  Rows
    are taken in ``order`` within a key; ``order`` must start with ``ts``
    (descending when ``descending``) and should be total, or ties fall in an
    arbitrary order.  ``include_current`` includes the row itself.  Rows with
    a NULL ``ts`` only see rows with a NULL ``ts`` of the same key.

    With ``keep_bucket`` the bucket column stays in the output; a following
    call on the same key and time reuses it, and with it the existing
    partitioning, so chained running aggregates shuffle the rows only once.
    """
    if bucket not in BUCKET_UNITS:
        raise ValueError(f"unsupported bucket {bucket!r}")
    for _, _, agg in specs:
        if agg not in _AGGS:
            raise ValueError(f"unsupported aggregate {agg!r}")
    key = list(key)
    has_bucket = BUCKET_COLUMN in df.columns
    bucketed = df if has_bucket else bucket_column(df, ts, bucket)
    framed = bucketed.select("*", *[value.alias(f"_value{i}") for i, (_, value, _) in enumerate(specs)])
    end = Window.currentRow if include_current else -1
    local_w = (Window.partitionBy(*key, BUCKET_COLUMN).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, end))
    local = framed.select("*", *[_AGGS[agg](f"_value{i}").over(local_w).alias(f"_local{i}")
                                 for i, (_, _, agg) in enumerate(specs)])

    # The summary aggregates the input rows map-side before its shuffle, so it
    # moves about one row per (key, bucket) and task, not the rows themselves.
    summary = framed.groupBy(*key, BUCKET_COLUMN).agg(
        *[_AGGS[agg](f"_value{i}").alias(f"_total{i}") for i, (_, _, agg) in enumerate(specs)])
    bucket_order = F.col(BUCKET_COLUMN).desc() if descending else F.col(BUCKET_COLUMN).asc()
    carry_w = (Window.partitionBy(*key).orderBy(bucket_order)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*key, BUCKET_COLUMN,
                           *[_AGGS[agg](f"_total{i}").over(carry_w).alias(f"_carry{i}")
                             for i, (_, _, agg) in enumerate(specs)])

    joined = local.join(carry, on=[*key, BUCKET_COLUMN], how="left")
    kept = [c for c in df.columns if c != BUCKET_COLUMN or keep_bucket]
    if keep_bucket and not has_bucket:
        kept.append(BUCKET_COLUMN)
    return joined.select(*[F.col(f"`{c}`") for c in kept],
                         *[_combine(agg, F.col(f"_local{i}"), F.col(f"_carry{i}")).alias(out)
                           for i, (out, _, agg) in enumerate(specs)])


def running_aggregate(df: DataFrame, key: Sequence[str], ts: str, order: Sequence[Column],
                      value: Column, agg: str, out: str, *, descending: bool = False,
                      include_current: bool = True, bucket: str = "hour",
                      keep_bucket: bool = False) -> DataFrame:
    """Add ``out`` = ``agg`` of ``value`` over the key's rows up to this one (see ``running_aggregates``)."""
    return running_aggregates(df, key, ts, order, [(out, value, agg)], descending=descending,
                              include_current=include_current, bucket=bucket, keep_bucket=keep_bucket)


def asof_join(left: DataFrame, right: DataFrame, key: Sequence[str], left_ts: str, right_ts: str,
              value: Column, out: str, *, direction: str = "backward", strict: bool = True,
              bucket: str = "hour") -> DataFrame:
    """For each left row, aggregate the same key's right rows on one side in time.

    ``direction='backward'`` takes right rows before the left row and returns
    the maximum of ``value`` (with ``value`` a struct led by the right time,
    that is the latest row, ties by the following fields);
    ``direction='forward'`` takes right rows after it and returns the
    minimum (the earliest row).  ``strict`` excludes right rows at exactly the
    left time.  ``value`` is evaluated on ``right``; ``out`` is NULL when no
    right row qualifies.  Left rows are kept one for one, with their columns
    unchanged.  Right rows with a NULL key or time never match.

    Cost: one shuffle of both inputs on (key, bucket) and a sort, plus a small
    per-bucket summary, instead of pairing every left row with every right
    row of the key.
    """
    return asof_lookups(left, key, left_ts, [(right, right_ts, value, out)], direction=direction,
                        strict=strict, bucket=bucket)


def asof_lookups(left: DataFrame, key: Sequence[str], left_ts: str,
                 lookups: Sequence[tuple[DataFrame, str, Column, str]], *, direction: str = "backward",
                 strict: bool = True, bucket: str = "hour") -> DataFrame:
    """Several as-of lookups of the same left rows in one pass (see ``asof_join``).

    Each lookup is ``(right, right_ts, value, out)``.  All right sides are
    stacked under the left rows, so one shuffle and one window serve every
    lookup.
    """
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    key = list(key)
    left_cols = left.columns
    keys = [f"_k_{i}" for i in range(len(key))]
    parts = [left.select(*[F.col(k).alias(keys[i]) for i, k in enumerate(key)],
                         F.col(left_ts).cast("timestamp_ntz").alias("_ts"),
                         F.lit(0 if strict else 1).alias("_side"),
                         F.struct(*[F.col(f"`{c}`") for c in left_cols]).alias("_left"))]
    for j, (right, right_ts, value, _) in enumerate(lookups):
        r = right.where(F.col(right_ts).isNotNull())
        for k in key:
            r = r.where(F.col(k).isNotNull())
        parts.append(r.select(*[F.col(k).alias(keys[i]) for i, k in enumerate(key)],
                              F.col(right_ts).cast("timestamp_ntz").alias("_ts"),
                              F.lit(1 if strict else 0).alias("_side"),
                              value.alias(f"_right{j}")))
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p, allowMissingColumns=True)
    backward = direction == "backward"
    ts_order = F.col("_ts").asc() if backward else F.col("_ts").desc()
    agg = "max" if backward else "min"
    specs = [(f"_found{j}", F.col(f"_right{j}"), agg) for j in range(len(lookups))]
    result = running_aggregates(both, keys, "_ts", [ts_order, F.col("_side").asc()], specs,
                                descending=not backward, bucket=bucket)
    return (result.where(F.col("_left").isNotNull())
            .select(*[F.col("_left").getField(c).alias(c) for c in left_cols],
                    *[F.col(f"_found{j}").alias(out) for j, (_, _, _, out) in enumerate(lookups)]))
