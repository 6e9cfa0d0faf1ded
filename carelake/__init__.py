"""carelake: clinical registry analytics on Apache Spark.

The package lands registry extracts as year-partitioned Parquet, recodes
patients, encounters, diagnoses and medication orders with rule tables,
links death-index matches to patients, builds the treatment-appointment mart
and count cubes, and checks data quality.  Every job is a function from
DataFrames to a DataFrame, so Catalyst plans each one as a whole.

Layout:

* ``sources``   - declared schemas, readers, sinks and landing jobs
* ``functions`` - scalar column expressions and the recoding rule tables
* ``operators`` - reusable relational building blocks (skew-safe as-of join,
  per-key sequences, cubes, best-row selection, graph components, checks)
* ``plans``     - the registry models and analytic jobs, each also exposed as
  ``run_*(spark, source_dir)`` reading the source tables from a folder
* ``streaming`` - Structured Streaming versions of the staging and mart jobs
"""

__all__ = ["session"]
