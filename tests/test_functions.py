"""Scalar expressions on hand-written rows, including the cases where Spark's
same-named functions differ from the intended meaning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carelake.functions import scalar


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_boundary_diff_counts_crossed_boundaries(spark):
    rows = [(dt.datetime(2020, 12, 31, 23, 59, 59), dt.datetime(2021, 1, 1, 0, 0, 1)),
            (dt.datetime(2020, 1, 1, 10, 0, 0), dt.datetime(2020, 1, 1, 10, 59, 59)),
            (dt.datetime(2020, 1, 2, 10, 0, 0), dt.datetime(2020, 1, 1, 9, 0, 0)),
            (None, dt.datetime(2020, 1, 1))]
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert _one(spark, scalar.boundary_diff("minute", "a", "b"), rows, schema) == [1, 59, -1500, None]
    assert _one(spark, scalar.boundary_diff("hour", "a", "b"), rows, schema) == [1, 0, -25, None]
    assert _one(spark, scalar.boundary_diff("day", "a", "b"), rows, schema) == [1, 0, -1, None]


def test_day_name_is_full_english_weekday(spark):
    got = _one(spark, scalar.day_name("d"), [(dt.date(2024, 1, 1),), (None,)], "d date")
    assert got == ["Monday", None]


def test_year_diff_is_calendar_years(spark):
    got = _one(spark, scalar.year_diff("b", F.lit(dt.date(2024, 1, 1))), [(dt.date(2000, 12, 31),)], "b date")
    assert got == [24]


def test_zero_pad_never_truncates(spark):
    got = _one(spark, scalar.zero_pad("m", 7), [(12,), (123456789,), (None,), (1234567,)], "m long")
    assert got == ["0000012", "123456789", None, "1234567"]


def test_concat_parts_null_if_any_part_null(spark):
    got = _one(spark, scalar.concat_parts("y", "m", "d"), [("2020", "1", "5"), ("2020", None, "5")],
               "y string, m string, d string")
    assert got == ["2020/1/5", None]


def test_earlier_of_is_null_when_second_is_null(spark):
    rows = [(dt.datetime(2019, 1, 1), dt.datetime(2021, 1, 1)), (None, dt.datetime(2021, 1, 1)),
            (dt.datetime(2019, 1, 1), None)]
    got = _one(spark, scalar.earlier_of("a", "b"), rows, "a timestamp_ntz, b timestamp_ntz")
    assert got == [dt.datetime(2019, 1, 1), dt.datetime(2021, 1, 1), None]


def test_first_token_and_replace_value(spark):
    rows = [("2019-08-22 00:00:00", "*"), ("2019-08-22", None), (None, "x")]
    assert _one(spark, scalar.first_token("a"), rows, "a string, b string") == ["2019-08-22", "2019-08-22", None]
    assert _one(spark, scalar.replace_value("b", "*", "Y"), rows, "a string, b string") == ["Y", None, "x"]
