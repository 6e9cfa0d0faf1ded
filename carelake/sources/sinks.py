"""Sinks: stored tables, year-partitioned tables and views.

Stored tables are Snappy Parquet under the session's shared folder
(``carelake.session.table_path``).  A new version is written once, to a spare
folder beside the table, and takes the table's place by renaming when it is
complete.  The version before stays in the spare folder until the next write,
so no job ever leaves a half-written table, and a bad version can be compared
with the one it replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carelake.session import table_path


def exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; ``target`` must not exist."""
    old, new = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    if not old.getFileSystem(spark._jsc.hadoopConfiguration()).rename(old, new):
        raise OSError(f"cannot rename {source} to {target}")


def previous_version(path: str) -> str:
    """Where the version before the last write of the table at ``path`` is kept."""
    return f"{path.rstrip('/')}__previous"


def swap_in(spark: SparkSession, path: str, part: str = "") -> None:
    """Exchange the table at ``path`` with the finished new version in its spare folder.

    With ``part`` only that partition's folder is exchanged (``/year=2024``); one
    without a new version goes.
    When a rename fails, the old files are put back and the error raised.
    """
    path, aside = path.rstrip("/"), f"{path.rstrip('/')}__swap{part.replace('/', '~')}"
    current, spare = path + part, previous_version(path) + part
    if not exists(spark, current):
        rename(spark, spare, current)
        return
    if part and not exists(spark, spare):
        rename(spark, current, spare)
        return
    rename(spark, current, aside)
    try:
        rename(spark, spare, current)
    except (OSError, Py4JJavaError):
        rename(spark, aside, current)
        raise
    rename(spark, aside, spare)


def settle(spark: SparkSession, path: str) -> None:
    """Put a table right whose swap was cut off between two renames, as when the driver was lost."""
    path = path.rstrip("/")
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}__swap*")
    for cut in pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []:
        aside = cut.getPath().toString()
        part = aside.rsplit("__swap", 1)[1].replace("~", "/")
        rename(spark, aside, previous_version(path) + part if exists(spark, path + part) else path + part)


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when there is none yet; a damaged table is an error.

    A partitioned table without rows has no files, so it counts as none.
    """
    settle(spark, path)
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_version(df: DataFrame, path: str, partition_cols: Iterable[str] = ()) -> DataFrame:
    """Write ``df`` (Snappy Parquet) beside the table at ``path`` and return it read back; ``swap_in`` makes it the table."""
    spark, cols = df.sparkSession, list(partition_cols)
    settle(spark, path)
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if cols:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*cols)
    writer.parquet(previous_version(path))
    return spark.read.schema(df.schema).parquet(previous_version(path))


def sink_parquet(df: DataFrame, path: str, partition_cols: Iterable[str] = ()) -> None:
    """Replace the table at ``path`` with ``df`` (Snappy Parquet), which may read that table itself.

    A failure at any point leaves a whole table: the old one or the new one.
    """
    write_version(df, path, partition_cols)
    swap_in(df.sparkSession, path)


def store_table(spark: SparkSession, df: DataFrame, *name: str) -> DataFrame:
    """Fully rebuild stored table ``name`` from ``df`` and return it read back.

    Reading the written table back cuts the lineage: later steps start from
    the stored files, not from a replay of the plan that built them.
    """
    path = table_path(spark, *name)
    sink_parquet(df, path)
    return spark.read.parquet(path)


def store_work_table(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to a new folder under the shared folder and return it read back.

    Later steps start from the stored files, so a lost executor never makes
    them replay the plan that built ``df``, and several steps can share it.
    """
    path = table_path(df.sparkSession, "_work", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as a temporary view; it is recomputed on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def spread_by(df: DataFrame, column: str) -> DataFrame:
    """Arrange rows for a partitioned write: each value of ``column`` in few files, none in one task.

    Adaptive execution measures the shuffled rows, splits a large value over
    as many writer tasks as its size needs and lets small ones share a task.
    """
    return df.hint("rebalance", column)


def sink_year_partitioned(df: DataFrame, path: str, column: str = "year") -> None:
    """Replace the whole table at ``path`` with one folder per value of ``column``.

    Use ``refresh_partitions`` to rewrite some years and keep the others.
    """
    sink_parquet(spread_by(df, column), path, [column])


def refresh_partitions(df: DataFrame, path: str, years: Iterable[int], column: str = "year") -> dict[int, int]:
    """Rewrite only the requested ``years`` of a year-partitioned table; return the rows found for each.

    Rows of ``df`` outside ``years`` are ignored and other stored years are
    left as they are (dynamic partition overwrite).  A requested year that
    has no rows in ``df`` is replaced by an empty partition, so a year that
    emptied at the source also empties in the store.  Repeating the call
    with the same input gives the same stored table.  ``df`` is computed once:
    the write itself counts the rows of each year.
    """
    spark = df.sparkSession
    years = sorted({int(y) for y in years})
    if not years:
        return {}
    seen = Observation()
    rows = df.where(F.col(column).isin(years)).observe(
        seen, *[F.count_if(F.col(column) == y).alias(f"rows_{y}") for y in years])
    (spread_by(rows, column)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy")
     .partitionBy(column)
     .parquet(path))
    try:
        counts = seen.get
    except Py4JJavaError:
        # A plan that is known to be empty before it runs counts nothing.
        if not rows.isEmpty():
            raise
        counts = {}
    found = {year: counts.get(f"rows_{year}", 0) for year in years}
    empty_schema = rows.drop(column).schema
    for year in years:
        if not found[year]:
            (spark.createDataFrame([], empty_schema)
             .write.mode("overwrite").option("compression", "snappy")
             .parquet(f"{path}/{column}={year}"))
    return found


def read_partitioned(spark: SparkSession, path: str, years: Iterable[int] | None = None,
                     column: str = "year") -> DataFrame:
    """Read a year-partitioned table; a year filter prunes the partition folders."""
    df = spark.read.option("basePath", path).parquet(path)
    if years is not None:
        df = df.where(F.col(column).isin(sorted({int(y) for y in years})))
    return df


#: Partition column of tables that are updated by key: a hash of the key, or ranges of whole-number ids.
KEY_BUCKET, KEY_RANGE = "key_bucket", "key_range_"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def key_bucket(key: str | Sequence[str], n_buckets: int) -> Column:
    """Stable bucket of a key (NULL keys share one bucket)."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in _keys(key)]), F.lit(n_buckets)).cast("int")


def _part_column(id_range: int | None) -> str:
    return KEY_BUCKET if id_range is None else f"{KEY_RANGE}{id_range}"


def with_key_part(df: DataFrame, key: str | Sequence[str], part: str, n_buckets: int = 64) -> DataFrame:
    """Add the partition column ``part``; that of ranges ends with their width (``key_range_100000``)."""
    if part == KEY_BUCKET:
        return df.withColumn(part, key_bucket(key, n_buckets))
    ids = F.floor(F.col(_keys(key)[0]) / int(part.removeprefix(KEY_RANGE)))
    return df.withColumn(part, F.coalesce(ids, F.lit(-1)).cast("long"))


def merge_by_key(stored: DataFrame, batch: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """``stored`` after replacing every key present in ``batch`` by the batch's distinct rows.

    Stored rows of other keys stay as they are, repeats included.  Batch rows
    with a NULL key part are appended once per distinct row, unless that row
    is already stored, so applying the same batch twice changes nothing.
    """
    keys = _keys(key)
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    batch_rows = batch.select(*stored.columns).distinct()
    batch_keys = batch_rows.where(has_key).select(*keys).distinct()
    kept = stored.join(batch_keys, keys, "left_anti")
    keyed = batch_rows.where(has_key)
    unkeyed = batch_rows.where(~has_key).subtract(stored.where(~has_key))
    return kept.select(*stored.columns).unionByName(keyed).unionByName(unkeyed)


def write_keyed_table(df: DataFrame, path: str, key: str | Sequence[str], n_buckets: int = 64,
                      id_range: int | None = None) -> None:
    """Replace the table at ``path`` with ``df``, laid out for later updates by key.

    Rows are grouped by ``n_buckets`` hashes of the key.  With ``id_range``
    they are grouped by ranges of so many ids instead, for a whole-number key
    that rises over time: a batch of recent ids then leaves older files alone.
    """
    part = _part_column(id_range)
    sink_parquet(spread_by(with_key_part(df, key, part, n_buckets), part), path, [part])


def upsert_keyed_table(spark: SparkSession, path: str, batch: DataFrame, key: str | Sequence[str],
                       n_buckets: int = 64, id_range: int | None = None) -> DataFrame:
    """Merge ``batch`` into the table at ``path`` by key; return the stored table.

    The table's own layout decides which groups of keys the batch touches; for
    a first batch ``n_buckets`` and ``id_range`` lay it out as in
    ``write_keyed_table``.  Only those groups are read and written, once each, and take the place of the old ones by renaming.
    """
    stored = read_if_stored(spark, path)
    if stored is None:
        # First write: there is no stored table yet, so the batch alone is merged.
        stored = spark.createDataFrame([], batch.schema).withColumn(_part_column(id_range), F.lit(0))
    part = next(c for c in stored.columns if c == KEY_BUCKET or c.startswith(KEY_RANGE))
    columns = [c for c in stored.columns if c != part]
    parted = with_key_part(batch.select(*columns), key, part, n_buckets)
    touched = sorted(r[0] for r in parted.select(part).distinct().collect())
    if not touched:
        return stored.select(*columns)
    current = stored.where(F.col(part).isin(touched)).select(*columns)
    merged = with_key_part(merge_by_key(current, parted.select(*columns), key), key, part, n_buckets)
    spread_by(merged, part).write.mode("overwrite").partitionBy(part).parquet(previous_version(path))
    for value in touched:
        swap_in(spark, path, f"/{part}={value}")
    return spark.read.parquet(path).select(*columns)
