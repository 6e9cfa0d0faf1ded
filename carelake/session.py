"""Session settings and shared storage locations.

Jobs never create their own session; callers pass one in.  ``local_session``
builds one for local runs and tests with the settings the jobs assume:
UTC session time, ANSI mode, adaptive execution with skew-join splitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Settings every job relies on.  On a cluster they belong in the cluster's
#: defaults; ``apply_job_settings`` sets any of them that are still unset.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}

#: Shuffles of large histories: many parts, which adaptive execution joins up to a size that sorts in little memory.
SMALL_TASKS = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
}


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside shuffle to small tasks, so a larger input makes more tasks and not larger ones."""
    before = {key: spark.conf.get(key, None) for key in SMALL_TASKS}
    for key, value in SMALL_TASKS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def apply_job_settings(spark: SparkSession) -> SparkSession:
    """Set the job settings that the session has not set itself."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    # The time zone changes results, so it is always pinned.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "carelake") -> SparkSession:
    """A local session for development and tests.

    ``spark.checkpoint.dir`` is taken from the Spark defaults when they set it;
    otherwise stored tables fall back to the session's warehouse folder.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return apply_job_settings(spark)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables, checkpoints and stream state.

    This is ``spark.checkpoint.dir`` when the cluster names one.  Otherwise it is
    the session's warehouse folder, which on a cluster must not be a local one:
    every executor would write to its own disk.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir")
        check_shared(folder, spark.sparkContext.master)
    return folder.rstrip("/")


def check_shared(folder: str, master: str) -> None:
    """Refuse a local folder that nobody has named as shared when the executors run elsewhere."""
    local = "://" not in folder or folder.startswith("file:")
    if local and not master.startswith("local"):
        raise ValueError(f"executors do not share {folder}; name shared storage in spark.checkpoint.dir")


def table_path(spark: SparkSession, *parts: str) -> str:
    """Path of a stored table under the shared folder."""
    return "/".join([shared_dir(spark), "carelake", *parts])
