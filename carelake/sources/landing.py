"""Landing jobs: registry extracts into stored tables with a load stamp.

Snapshot tables (enrollment, patients, providers) are replaced as a whole.
Event tables (encounters, diagnoses, flowsheets, medications) are stored one
folder per year; a run rewrites only the requested years, so the daily
refresh touches the current year and a backfill rewrites every year from
``first_year``.  Each job is one read-select-write plan; Spark reads the
extract in parallel splits and writes every year in the same job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.scalar import earlier_of
from carelake.session import table_path
from carelake.sources import schemas
from carelake.sources.sinks import read_partitioned, refresh_partitions, sink_parquet
from carelake.sources.tables import conform

#: First year of a full backfill.
FIRST_YEAR = 2012
#: Flowsheet measures that are landed (withdrawal and risk scores).
LANDED_FLOWSHEET_MEASURES = (25822, 907040, 398011)

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("row_count", T.LongType()),
])


def as_of_date(as_of: dt.date | str | None) -> dt.date:
    """The run date: the given date (or ISO text), else today."""
    if as_of is None:
        return dt.date.today()
    return as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)


def backfill_years(as_of: dt.date, first_year: int = FIRST_YEAR) -> list[int]:
    """Every year from ``first_year`` to the run year."""
    return list(range(first_year, as_of.year + 1))


def stamp_load_date(df: DataFrame, as_of: dt.date) -> DataFrame:
    """Set ``loaded_at`` to the run date on every row (replacing any earlier stamp)."""
    return df.withColumn("loaded_at", F.lit(as_of))


def landed_path(spark: SparkSession, table: str) -> str:
    """Default location of a landed table under the shared folder."""
    return table_path(spark, "landed", table)


# --- snapshots ---------------------------------------------------------------------

SNAPSHOT_TABLES = {
    "bridge_enrollment": schemas.BRIDGE_ENROLLMENT,
    "patients": schemas.PATIENTS,
    "providers": schemas.PROVIDERS,
}


def land_snapshot(spark: SparkSession, extract: DataFrame, table: str,
                  as_of: dt.date | str | None = None, path: str | None = None) -> DataFrame:
    """Replace snapshot ``table`` with the extract, stamped with ``as_of``; return it stored.

    ``path`` defaults to the table's folder under the shared folder.
    """
    as_of = as_of_date(as_of)
    schema = SNAPSHOT_TABLES[table]
    rows = stamp_load_date(conform(extract, schema), as_of).select(*schema.fieldNames())
    path = path or landed_path(spark, table)
    sink_parquet(rows, path)
    return spark.read.parquet(path).select(*schema.fieldNames())


# --- year-partitioned event tables ----------------------------------------------------

def _encounter_year(df: DataFrame) -> Column:
    return F.year("contact_date")


def _medication_year(df: DataFrame) -> Column:
    return F.year(earlier_of(F.col("start_date").cast("timestamp_ntz"), F.col("order_inst")))


def _flowsheet_year(df: DataFrame) -> Column:
    return F.year("recorded_time")


#: Per event table: declared schema, year rule, row filter and stored column order.
def _landed_measures() -> Column:
    return F.col("flo_meas_id").isin(*LANDED_FLOWSHEET_MEASURES)


EVENT_TABLES: dict[str, tuple[T.StructType, Callable[[DataFrame], Column], Callable[[], Column] | None,
                              list[str]]] = {
    "encounters": (schemas.ENCOUNTERS, _encounter_year, None, schemas.ENCOUNTERS.fieldNames()),
    "diagnoses": (schemas.DIAGNOSES, _encounter_year, None, schemas.DIAGNOSES.fieldNames()),
    "flowsheets": (schemas.FLOWSHEETS, _flowsheet_year,
                   _landed_measures,
                   [c for c in schemas.FLOWSHEETS.fieldNames() if c != "loaded_at"] + ["year", "loaded_at"]),
    "medications": (schemas.MEDICATIONS, _medication_year, None,
                    [c for c in schemas.MEDICATIONS.fieldNames() if c != "loaded_at"] + ["year", "loaded_at"]),
}


def in_years(table: str, years: Sequence[int]) -> Column:
    """A range on the extract's own columns that every row of ``years`` meets, for the scan to skip other rows.

    An order may have started years before it was placed, so medications only have a lower bound.
    """
    first = F.lit(dt.datetime(min(years), 1, 1)).cast("timestamp_ntz")
    after = F.lit(dt.datetime(max(years) + 1, 1, 1)).cast("timestamp_ntz")
    if table == "medications":
        return F.col("order_inst").isNull() | (F.col("order_inst") >= first)
    time = F.col("recorded_time" if table == "flowsheets" else "contact_date")
    return (time >= first) & (time < after)


def event_rows(extract: DataFrame, table: str, as_of: dt.date) -> DataFrame:
    """Extract rows with their landing year recomputed and the load stamp set."""
    schema, year_of, keep, columns = EVENT_TABLES[table]
    df = conform(extract, schema)
    if keep is not None:
        df = df.where(keep())
    df = df.withColumn("year", year_of(df).cast("int")).where(F.col("year").isNotNull())
    return stamp_load_date(df, as_of).select(*columns)


def land_events(spark: SparkSession, extract: DataFrame, table: str, as_of: dt.date | str | None = None,
                years: Iterable[int] | None = None, first_year: int = FIRST_YEAR,
                path: str | None = None) -> DataFrame:
    """Rewrite the requested years of event ``table``; return the stored rows of those years.

    ``years`` defaults to a full backfill from ``first_year`` to the run year.
    Rows outside the requested years are not written, other stored years
    stay as they are, and a requested year with no rows becomes empty.
    ``path`` defaults to the table's folder under the shared folder.
    """
    as_of = as_of_date(as_of)
    years = sorted(set(years)) if years is not None else backfill_years(as_of, first_year)
    wanted = conform(extract, EVENT_TABLES[table][0])
    rows = event_rows(wanted.where(in_years(table, years)) if years else wanted, table, as_of)
    path = path or landed_path(spark, table)
    refresh_partitions(rows, path, years)
    return read_partitioned(spark, path, years).select(*EVENT_TABLES[table][3])


def landed_counts(spark: SparkSession, table: str, years: Sequence[int] | None,
                  path: str | None = None) -> DataFrame:
    """Rows stored per requested year (0 for an empty year); one NULL-year row for a snapshot."""
    path = path or landed_path(spark, table)
    if years is None:
        return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), F.lit(None).cast("int").alias("year"), "row_count")
    wanted = spark.createDataFrame([(int(y),) for y in years], "year int")
    counts = read_partitioned(spark, path, years).groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    return (wanted.join(counts, "year", "left")
            .select(F.lit(table).alias("table_name"), "year",
                    F.coalesce("n", F.lit(0)).cast("long").alias("row_count")))


SUBSTANCE_USE_SNAPSHOTS = ("bridge_enrollment", "patients")
SUBSTANCE_USE_EVENTS = ("diagnoses", "encounters", "flowsheets", "medications")


def land_substance_use_registry(spark: SparkSession, read_extract: Callable[[str], DataFrame],
                                as_of: dt.date | str | None = None, mode: str = "current",
                                table: str | None = None, first_year: int = FIRST_YEAR,
                                root: str | None = None) -> DataFrame:
    """Land the six substance-use tables (or one) and report rows stored per table and year.

    ``mode='backfill'`` rewrites every year from ``first_year``; ``'current'``
    only the run year.  Snapshots are always reloaded whole.  An unknown
    ``table`` lands nothing and reports no rows.  Tables are stored under
    ``root`` (one folder each) or, by default, under the shared folder.
    """
    if mode not in ("backfill", "current"):
        raise ValueError("mode must be 'backfill' or 'current'")
    as_of = as_of_date(as_of)
    years = backfill_years(as_of, first_year) if mode == "backfill" else [as_of.year]
    selected = [t for t in (*SUBSTANCE_USE_SNAPSHOTS, *SUBSTANCE_USE_EVENTS) if table in (None, t)]
    reports = []
    for name in selected:
        path = f"{root.rstrip('/')}/{name}" if root else None
        if name in SUBSTANCE_USE_SNAPSHOTS:
            land_snapshot(spark, read_extract(name), name, as_of, path=path)
            reports.append(landed_counts(spark, name, None, path))
        else:
            land_events(spark, read_extract(name), name, as_of, years, path=path)
            reports.append(landed_counts(spark, name, years, path))
    if not reports:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return reduce(lambda a, b: a.unionByName(b), reports)


def refresh_current_year(spark: SparkSession, read_extract: Callable[[str], DataFrame],
                         as_of: dt.date | str | None = None, root: str | None = None) -> DataFrame:
    """Daily refresh: current-year partitions of the event tables and whole snapshots."""
    return land_substance_use_registry(spark, read_extract, as_of, mode="current", root=root)


# --- reading stored years whose files differ in columns ------------------------------

def stored_years(spark: SparkSession, root: str, column: str = "year") -> list[int]:
    """Year folder values under ``root``, from a distributed file listing."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .option("pathGlobFilter", "*.parquet").load(root).select("path"))
    found = (listing.select(F.regexp_extract("path", rf"/{column}=([0-9]+)/", 1).alias("y"))
             .where(F.col("y") != "").distinct().collect())
    return sorted(int(r.y) for r in found)


def read_year_folders(spark: SparkSession, root: str, schema: T.StructType,
                      column: str = "year") -> DataFrame:
    """Read every ``<column>=<y>`` folder and align the folders by column name.

    Each folder is read with its own file schema and conformed to ``schema``:
    missing columns become NULL and differently typed ones (such as a column
    that was all NULL when written) are cast.  The year comes from the folder.
    """
    frames = []
    for year in stored_years(spark, root, column):
        df = spark.read.parquet(f"{root}/{column}={year}").withColumn(column, F.lit(year).cast("int"))
        frames.append(conform(df, schema))
    if not frames:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- DuckDB statements of the landed rows (as of today, full backfill) -----------------

def _cols_sql(schema: T.StructType, year_sql: str | None, order: list[str]) -> str:
    exprs = {f.name: f.name for f in schema.fields}
    exprs["loaded_at"] = "current_date AS loaded_at"
    if year_sql is not None:
        exprs["year"] = f"CAST({year_sql} AS INTEGER) AS year"
    return ", ".join(exprs[c] for c in order)


_YEAR_SQL = {
    "encounters": "year(contact_date)",
    "diagnoses": "year(contact_date)",
    "flowsheets": "year(recorded_time)",
    "medications": ("year(CASE WHEN CAST(start_date AS TIMESTAMP) < order_inst THEN CAST(start_date AS TIMESTAMP)"
                    " ELSE order_inst END)"),
}


def _snapshot_sql(table: str) -> str:
    schema = SNAPSHOT_TABLES[table]
    return f"SELECT {_cols_sql(schema, None, schema.fieldNames())} FROM {table}"


def _events_sql(table: str) -> str:
    schema, _, _, order = EVENT_TABLES[table]
    keep = (f" AND flo_meas_id IN ({', '.join(str(m) for m in LANDED_FLOWSHEET_MEASURES)})"
            if table == "flowsheets" else "")
    return (f"SELECT {_cols_sql(schema, _YEAR_SQL[table], order)} FROM {table} "
            f"WHERE {_YEAR_SQL[table]} BETWEEN {FIRST_YEAR} AND year(current_date){keep}")


LAND_ENROLLMENT_SQL = _snapshot_sql("bridge_enrollment")
LAND_PATIENTS_SQL = _snapshot_sql("patients")
LAND_PROVIDERS_SQL = _snapshot_sql("providers")
LAND_ENCOUNTERS_SQL = _events_sql("encounters")
LAND_DIAGNOSES_SQL = _events_sql("diagnoses")
LAND_FLOWSHEETS_SQL = _events_sql("flowsheets")
LAND_MEDICATIONS_SQL = _events_sql("medications")

#: Rows stored per table after a current-year landing run.
LAND_CURRENT_YEAR_REPORT_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, CAST(NULL AS INTEGER) AS year, count(*) AS row_count FROM {t}"
     for t in SUBSTANCE_USE_SNAPSHOTS]
    + [f"""SELECT '{t}', CAST(year(current_date) AS INTEGER), count(*) FROM {t}
WHERE {_YEAR_SQL[t]} = year(current_date)""" + (
        f" AND flo_meas_id IN ({', '.join(str(m) for m in LANDED_FLOWSHEET_MEASURES)})" if t == "flowsheets" else "")
       for t in SUBSTANCE_USE_EVENTS])
