"""Session helpers: job settings and the shared folder for stored tables."""

from __future__ import annotations

import pytest

from carelake.session import apply_job_settings, check_shared, shared_dir, table_path


def test_job_settings_pin_time_zone_and_ansi(spark):
    apply_job_settings(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_shared_folder_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    expected = (configured or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    assert shared_dir(spark) == expected
    assert table_path(spark, "marts", "x") == f"{expected}/carelake/marts/x"


def test_local_folder_is_refused_on_a_cluster():
    check_shared("file:/data/warehouse", "local[4]")
    check_shared("hdfs://store/warehouse", "spark://master:7077")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        check_shared("file:/data/warehouse", "spark://master:7077")
