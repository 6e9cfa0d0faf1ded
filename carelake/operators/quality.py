"""Generic data checks that return violations as DataFrames.

Each check is one aggregation over the table (partial aggregation on the
executors, one small shuffle), and only the report reaches the caller.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class DataTestFailure(RuntimeError):
    """Raised when a data test reports failures and the caller asked to stop."""


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each repeated non-NULL value of ``column`` with its row count."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def count_nulls(df: DataFrame, column: str) -> DataFrame:
    """One row: the number of rows whose ``column`` is NULL (0 when none)."""
    return df.agg(F.count(F.when(F.col(column).isNull(), F.lit(1))).alias("null_rows"))


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Each non-NULL value outside ``values`` with its row count; NULL passes."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n_records")))


def check_freshness(df: DataFrame, column: str, as_of: Column, max_age_days: int) -> DataFrame:
    """One row: newest stamp, its age in days at ``as_of`` and 'pass' or 'error'.

    A table with no stamp at all is an error.
    """
    newest = df.agg(F.max(F.col(column)).cast("date").alias("max_loaded_at"))
    age = F.datediff(as_of, F.col("max_loaded_at")).cast("long")
    return newest.select(
        "max_loaded_at", age.alias("age_days"),
        F.when(F.col("max_loaded_at").isNull() | (age > max_age_days), F.lit("error"))
        .otherwise(F.lit("pass")).alias("status"))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULLs and blank text values, from one pass over the table."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count(F.when(c.isNull(), F.lit(1))).alias(f"_null_{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count(F.when(F.trim(c) == F.lit(""), F.lit(1))).alias(f"_blank_{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_blank_{i}"))
    counts = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(field.name).alias("column_name"), F.col(f"_null_{i}").alias("n_nulls"),
                 F.col(f"_blank_{i}").cast("long").alias("n_blank"))
        for i, field in enumerate(df.schema.fields)]))
    return counts.select(F.col("_n").alias("n_rows"), stacked.alias("c")).select(
        F.lit(table_name).alias("table_name"), "c.column_name", F.col("n_rows").cast("long"),
        F.col("c.n_nulls").cast("long").alias("n_nulls"), F.col("c.n_blank").alias("n_blank"))


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """One row: rows, distinct whole rows (NULL equal to NULL) and repeats."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(F.sum("_c").cast("long").alias("n_rows"),
                      F.count(F.lit(1)).cast("long").alias("n_distinct_rows")).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "n_distinct_rows",
        (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct_rows")).alias("n_repeated"))


def orphan_references(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                      table_name: str) -> DataFrame:
    """One row: child rows and distinct values whose non-NULL ``column`` has no parent row.

    Child rows are first counted per value (partial aggregation), so the
    anti join sees each value once, however many rows carry it.
    """
    keys = parent.select(F.col(parent_column).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    per_value = (child.select(F.col(column).alias("_key")).where(F.col("_key").isNotNull())
                 .groupBy("_key").agg(F.count(F.lit(1)).alias("_n")))
    orphans = per_value.join(keys, "_key", "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
                       F.count(F.lit(1)).cast("long").alias("orphan_values")).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
        "orphan_rows", "orphan_values")


def as_date(value: dt.date | str | None) -> Column:
    """A date literal, or today when no date is given."""
    if value is None:
        return F.current_date()
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))
