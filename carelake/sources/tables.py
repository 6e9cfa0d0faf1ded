"""Readers for the registry's source tables.

``read_source`` reads one table from a folder of ``<name>.parquet`` extracts
and binds its columns by name to the declared schema.  ``read_delimited``
reads the tab-separated files some registries deliver, and
``read_year_partitions`` reads a ``year=<y>`` folder tree whose yearly files
may differ in columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.sources.schemas import SOURCE_SCHEMAS

#: Tokens that pandas-style readers treat as missing in delimited text.
MISSING_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                  "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
                  "nan", "null")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to their types; absent columns become NULL."""
    present = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for field in schema.fields:
        name = present.get(field.name.lower())
        expr = F.col(f"`{name}`") if name is not None else F.lit(None)
        cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def source_path(source_dir: str, name: str) -> str:
    """Location of extract ``name`` in a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``source_dir`` with its declared schema."""
    df = spark.read.parquet(source_path(source_dir, name))
    return conform(df, SOURCE_SCHEMAS[name])


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t",
                   enforce_not_null: bool = True) -> DataFrame:
    """Read delimited text with a header and bind typed columns by name.

    Every field is read as text first, the usual missing-value tokens become
    NULL, and only then is each declared column cast, so a file whose column
    order differs from the schema still reads right.  With
    ``enforce_not_null`` a missing value in a column declared not-null stops
    the read with an error, as a malformed delivery should.
    """
    raw = (spark.read.option("header", True).option("sep", sep).option("inferSchema", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    tokens = F.array(*[F.lit(t) for t in MISSING_TOKENS])
    cleaned = raw.select(*[
        F.when(F.array_contains(tokens, F.col(f"`{c}`")), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c)
        for c in raw.columns
    ])
    typed = conform(cleaned, schema)
    if enforce_not_null:
        typed = typed.select(*[
            F.when(F.col(f.name).isNull(),
                   F.raise_error(F.lit(f"{path}: column {f.name} is declared not null but has a missing value")))
            .otherwise(F.col(f.name)).alias(f.name) if not f.nullable else F.col(f.name)
            for f in schema.fields])
    return typed


def read_year_partitions(spark: SparkSession, root: str, schema: T.StructType,
                         partition_column: str = "year") -> DataFrame:
    """Read a ``<partition_column>=<value>`` folder tree whose files differ in columns.

    Parquet schema merging aligns the yearly files by column name; a column
    that is missing from a folder reads as NULL and an untyped (all-NULL)
    column is cast to the declared type.  The partition value comes from the
    folder name.
    """
    df = (spark.read.option("mergeSchema", True)
          .option("basePath", root)
          .parquet(root))
    return conform(df, schema)


def union_by_name(frames: Iterable[DataFrame], schema: T.StructType) -> DataFrame:
    """Stack frames with differing columns, aligned by name and cast to ``schema``."""
    frames = [conform(f, schema) for f in frames]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def year_predicates(column: str, years: Iterable[int]) -> list[str]:
    """One half-open date-range predicate per year, for a partitioned JDBC read.

    Ranges on the raw column (rather than ``YEAR(column) = y``) let the source
    database use an index; each predicate becomes one Spark task.
    """
    return [f"{column} >= '{y:04d}-01-01' AND {column} < '{y + 1:04d}-01-01'" for y in sorted(set(years))]


def scan_year_slices(spark: SparkSession, url: str, table: str, column: str, years: Iterable[int],
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table as one parallel slice per year through Spark's JDBC source."""
    return spark.read.jdbc(url, table, predicates=year_predicates(column, years), properties=properties or {})


def scan_database(spark: SparkSession, url: str, query: str,
                  properties: dict[str, str] | None = None) -> DataFrame:
    """Run ``query`` on a relational source through Spark's JDBC source (one task)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
