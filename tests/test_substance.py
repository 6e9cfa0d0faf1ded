"""Treatment episodes and days covered on hand-written buprenorphine orders."""

from __future__ import annotations

import datetime as dt

from carelake.plans import substance
from carelake.sources.schemas import MEDICATIONS


# The orders below are made up for the test.


def _orders(spark, rows):
    data = [(pat, None, dt.datetime.combine(start, dt.time(9)), start, end, None, None, "Sent", None, code, None,
             dt.date(2024, 1, 1)) for pat, start, end, code in rows]
    return spark.createDataFrame(data, MEDICATIONS)


def test_days_covered_counts_overlaps_once_and_splits_years(spark):
    rows = [("A", dt.date(2020, 12, 20), dt.date(2021, 1, 10), "N07BC51"),
            ("A", dt.date(2021, 1, 5), dt.date(2021, 1, 20), "N07BC01"),
            ("A", dt.date(2021, 3, 1), None, "N07BC51"),
            ("A", dt.date(2021, 4, 1), dt.date(2021, 3, 1), "N07BC51"),
            ("B", dt.date(2021, 1, 1), dt.date(2021, 1, 31), "V03AB15")]
    got = {(r.pat_id, r.year): r.days_covered
           for r in substance.buprenorphine_days_covered(_orders(spark, rows)).collect()}
    assert got == {("A", 2020): 12, ("A", 2021): 20 + 1 + 1}


def test_episodes_split_at_gaps_over_thirty_days(spark):
    rows = [("A", dt.date(2021, 1, 1), dt.date(2021, 1, 31), "N07BC51"),
            ("A", dt.date(2021, 3, 2), dt.date(2021, 3, 10), "N07BC51"),
            ("A", dt.date(2021, 4, 10), None, "N07BC51")]
    got = sorted(tuple(r) for r in substance.buprenorphine_treatment_episodes(_orders(spark, rows)).collect())
    assert got == [("A", 1, dt.date(2021, 1, 1), dt.date(2021, 3, 10), 2),
                   ("A", 2, dt.date(2021, 4, 10), dt.date(2021, 4, 10), 1)]


def test_text_with_a_trailing_line_end_is_no_value(spark):
    rows = spark.createDataFrame([("2021/3/4",), ("2021/3/4\n",)], "ndi_death_date string")
    assert [r[0] for r in rows.select(substance.death_date_from_text()).collect()] == [dt.date(2021, 3, 4), None]
    scores = spark.createDataFrame([("A", 1, None, 25822, v) for v in (" 12 ", "12.0", "12\n", "12.0\n", "12.5")],
                                   "pat_id string, pat_enc_csn_id long, recorded_time timestamp_ntz, flo_meas_id long, meas_value string")
    assert [r.score for r in substance.flowsheet_score_parse(scores).collect()] == [12, 12, None, None, None]
