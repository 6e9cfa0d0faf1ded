"""Structured Streaming versions of the staging, enrollment and mart jobs.

Extract files arrive in a landing folder; each job reads them with the
file source (declared schema, one file list per micro-batch), keeps its
progress in a checkpoint under the shared folder and writes exactly once:

* stateless staging streams append to a Parquet file sink, whose commit log
  makes a restarted query skip files it already wrote;
* aggregating streams emit changed groups in update mode and upsert them by
  key inside ``foreachBatch``, so a replayed micro-batch rewrites the same
  rows;
* the treatment mart appends each batch to per-patient-bucket history
  tables (a replay overwrites its own batch folder) and recomputes the mart
  rows of the batch's patients only, reading just their buckets.  Enrollment,
  ages and the choice between patients who share an encounter id are settled
  when the mart is read, so they are never stale.

``run_until_caught_up`` runs a query with the available-now trigger and
waits for it, which is how a scheduled job drains its backlog; a long-lived
deployment would use a processing-time trigger instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from carelake.plans import marts, staging
from carelake.session import apply_job_settings, table_path
from carelake.sources.schemas import SOURCE_SCHEMAS
from carelake.sources.sinks import previous_version, read_if_stored, spread_by, swap_in, upsert_keyed_table
from carelake.sources.tables import read_source

#: Default number of patient buckets of the streaming mart's history and mart tables.
#: More buckets let a small micro-batch read a smaller share of the history; the count
#: is part of the stream's state folder, so a given history always keeps its own.
MART_BUCKETS = 64
#: Version of the streams' state layout; a change to a stream's query or
#: state starts it from a fresh checkpoint instead of an incompatible one.
STATE_VERSION = 5
#: Hours of emergency arrivals that are stored together: about a month.
ARRIVAL_HOURS = 720
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_settings(spark: SparkSession) -> None:
    """Job settings plus a RocksDB state store (state kept off the JVM heap)."""
    apply_job_settings(spark)
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def stream_home(spark: SparkSession, name: str, source_dir: str) -> str:
    """Stable folder for one stream's sink and checkpoint, distinct per landing folder."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return table_path(spark, "streams", f"v{STATE_VERSION}", f"{name}-{tag}")


def read_extract_stream(spark: SparkSession, landing_dir: str, table: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the ``<table>*.parquet`` extracts of a landing folder with the declared schema.

    An extract is a file or a folder of part files, which may lie in folders
    of their own, such as one per year.  A ``year=<y>`` folder gives its rows
    their year, as in a batch read.  Spark's own partition discovery is off: it
    expects one layout for all extracts of a stream.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table]).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(f"{landing_dir.rstrip('/')}/{table}*.parquet")
    if "year" not in rows.columns:
        return rows
    path = F.col("_metadata.file_path")
    folder_year = F.when(path.contains("/year="),
                         F.regexp_extract(path, rf"/{table}[^/]*\.parquet/(?:[^/]+/)*year=(\d+)/", 1).try_cast("int"))
    return rows.withColumn("year", F.coalesce(folder_year, "year"))


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start the query with the available-now trigger, wait for it, and raise its failure."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stored_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table a stream writes to, without rows as long as none has arrived."""
    stored = read_if_stored(spark, path)
    return spark.createDataFrame([], schema) if stored is None else stored


def _table_exists(spark: SparkSession, path: str) -> bool:
    return read_if_stored(spark, path) is not None


def upsert_batches(path: str, key: list[str], id_range: int | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each micro-batch into the table at ``path``."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_keyed_table(batch.sparkSession, path, batch, key, id_range=id_range)
    return apply


# --- stateless staging streams ---------------------------------------------------------

def _append_stream(spark: SparkSession, name: str, source_dir: str, staged: DataFrame) -> DataFrame:
    home = stream_home(spark, name, source_dir)
    run_until_caught_up(staged.writeStream.format("parquet").outputMode("append")
                        .option("path", f"{home}/table"), f"{home}/checkpoint")
    return _stored_or_empty(spark, f"{home}/table", staged.schema)


def streaming_encounter_staging(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stage encounter extracts as they arrive, appending to the staged table."""
    stream_settings(spark)
    staged = staging.stage_encounters(read_extract_stream(spark, landing_dir, "encounters"))
    return _append_stream(spark, "stage_encounters", landing_dir, staged)


def streaming_diagnosis_substances(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Classify diagnosis extracts into substance labels as they arrive."""
    stream_settings(spark)
    staged = staging.stage_diagnoses(read_extract_stream(spark, landing_dir, "diagnoses"))
    return _append_stream(spark, "stage_diagnoses", landing_dir, staged)


# --- aggregating streams ------------------------------------------------------------------

def streaming_ed_arrivals_hourly(spark: SparkSession, landing_dir: str, departments=marts.ED_DEPARTMENTS) -> DataFrame:
    """Distinct emergency arrivals per department and hour, over all extract files that have arrived.

    The stream itself keeps no state.  Distinct arrivals are stored by month
    and counted when they are read, so a late arrival is never dropped and a
    repeated one never counted twice; a batch rewrites only the months it
    brings arrivals of.
    """
    stream_settings(spark)
    hour = F.date_trunc("hour", "adt_arrival_time")
    arrivals = (read_extract_stream(spark, landing_dir, "encounters")
                .where(F.col("adt_arrival_time").isNotNull() & F.col("department_name").isin(*departments))
                .select(F.floor(F.unix_seconds(hour.cast("timestamp")) / 3600).alias("hour"), "department_name",
                        hour.cast("timestamp_ntz").alias("window_start"), "pat_enc_csn_id"))
    home = stream_home(spark, "ed_arrivals_hourly", landing_dir)
    run_until_caught_up(arrivals.writeStream.foreachBatch(
        upsert_batches(f"{home}/arrivals", ["hour", "department_name", "pat_enc_csn_id"], ARRIVAL_HOURS)), f"{home}/checkpoint")
    stored = read_if_stored(spark, f"{home}/arrivals")
    if stored is None:
        stored = spark.createDataFrame([], "department_name string, window_start timestamp_ntz, pat_enc_csn_id long")
    return (stored.groupBy("department_name", "window_start").agg(F.count("pat_enc_csn_id").alias("n_arrivals"))
            .select("department_name", "window_start",
                    (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "n_arrivals"))


ED_ARRIVALS_HOURLY_SQL = """
SELECT department_name, date_trunc('hour', adt_arrival_time) AS window_start,
       date_trunc('hour', adt_arrival_time) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT pat_enc_csn_id) AS n_arrivals
FROM encounters
WHERE adt_arrival_time IS NOT NULL
  AND department_name IN ('HARBOR EMERGENCY', 'HARBOR URGENT CARE CENTER MAIN')
GROUP BY ALL
"""


def streaming_enrollment_upsert(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current enrollment per patient from a stream of snapshots, upserted by patient.

    The state per patient is its row count and its best row so far, held as
    the minimum of a struct whose order is the ranking (latest start, then
    latest end, then status ascending, NULLs last).
    """
    stream_settings(spark)
    current = (read_extract_stream(spark, landing_dir, "bridge_enrollment")
               .where(F.col("pat_id").isNotNull())
               .groupBy("pat_id")
               .agg(F.min(marts.enrollment_rank()).alias("_best"), F.count(F.lit(1)).alias("n_rows"))
               .select("pat_id", "_best.enroll_status_name", "_best.enroll_start_dt", "_best.enroll_end_dt",
                       "n_rows"))
    home = stream_home(spark, "enrollment_current_status", landing_dir)
    run_until_caught_up(current.writeStream.outputMode("update")
                        .foreachBatch(upsert_batches(f"{home}/table", ["pat_id"])),
                        f"{home}/checkpoint")
    return _stored_or_empty(spark, f"{home}/table", current.schema).select(*current.columns)


# --- the treatment mart, maintained incrementally ------------------------------------------

def _patient_bucket(n: int):
    return F.pmod(F.xxhash64(F.col("pat_id")), F.lit(n)).cast("int")


def _mart_batch(home: str, buckets: int) -> Callable[[DataFrame, int], None]:
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("pat_bucket", _patient_bucket(buckets)).withColumn("batch_id", F.lit(batch_id))
        _store_and_rebuild(spark, rows, home, buckets)
    return apply


def _store_and_rebuild(spark: SparkSession, rows: DataFrame, home: str, buckets: int) -> None:
    """Append a micro-batch to the history tables and rebuild the appointments of its patients.

    The stored table holds the best row per encounter id and patient.  Each
    depends on one patient's history only, so only the batch's patients are
    recomputed: their history is read from the touched patient buckets
    (partition pruning) and cut to those patients (semi join).  In each
    touched bucket their old rows are replaced by the new ones.
    """
    for kind in ("encounters", "medications"):
        part = rows.where(F.col("_kind") == kind).drop("_kind")
        columns = SOURCE_SCHEMAS[kind].fieldNames()
        (spread_by(part.select(*columns, "pat_bucket", "batch_id"), "pat_bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("pat_bucket", "batch_id").parquet(f"{home}/history/{kind}"))
    touched = sorted(r[0] for r in rows.select("pat_bucket").distinct().collect())
    if not touched:
        return
    patients = rows.where(F.col("pat_id").isNotNull()).select("pat_id").distinct()

    def history(kind: str) -> DataFrame:
        path = f"{home}/history/{kind}"
        if not _table_exists(spark, path):
            return spark.createDataFrame([], SOURCE_SCHEMAS[kind])
        return (spark.read.parquet(path).where(F.col("pat_bucket").isin(touched))
                .join(patients, "pat_id", "left_semi")
                .select(*SOURCE_SCHEMAS[kind].fieldNames()))

    fresh = marts.one_per_encounter(
        marts.qualifying_appointments(staging.stage_encounters(history("encounters")),
                                      staging.stage_medication_orders(history("medications"))),
        "pat_enc_csn_id", "pat_id")
    mart_path = f"{home}/mart"
    stored = read_if_stored(spark, mart_path)
    if stored is not None:
        kept = stored.where(F.col("pat_bucket").isin(touched)).join(patients, "pat_id", "left_anti")
        fresh = kept.select(*fresh.columns).unionByName(fresh)
    (spread_by(fresh.withColumn("pat_bucket", _patient_bucket(buckets)), "pat_bucket")
     .write.mode("overwrite").partitionBy("pat_bucket").parquet(previous_version(mart_path)))
    if stored is None:
        swap_in(spark, mart_path)
        return
    for bucket in touched:
        swap_in(spark, mart_path, f"/pat_bucket={bucket}")


def streaming_treatment_alerts(spark: SparkSession, landing_dir: str, buckets: int = MART_BUCKETS) -> DataFrame:
    """The treatment mart kept current as encounter and order extracts arrive.

    A late emergency visit or order rebuilds the mart rows of its patient's
    bucket, so an earlier appointment gains or changes its row.  Enrollment
    and demographics are read as static tables.
    """
    stream_settings(spark)
    enc = read_extract_stream(spark, landing_dir, "encounters").withColumn("_kind", F.lit("encounters"))
    med = read_extract_stream(spark, landing_dir, "medications").withColumn("_kind", F.lit("medications"))
    both = enc.unionByName(med, allowMissingColumns=True)
    home = stream_home(spark, f"treatment_appointments-b{buckets}", landing_dir)
    run_until_caught_up(both.writeStream.foreachBatch(_mart_batch(home, buckets)),
                        f"{home}/checkpoint")
    stored = read_if_stored(spark, f"{home}/mart")
    if stored is None:
        stored = marts.qualifying_appointments(
            staging.stage_encounters(spark.createDataFrame([], SOURCE_SCHEMAS["encounters"])),
            staging.stage_medication_orders(spark.createDataFrame([], SOURCE_SCHEMAS["medications"])))
    return marts.with_patient_details(
        marts.one_per_encounter(stored), read_source(spark, landing_dir, "bridge_enrollment"),
        staging.stage_patients(read_source(spark, landing_dir, "patients")))
