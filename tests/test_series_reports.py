"""Filled values, gap-free months and report changes, with results worked out by hand on made-up readings."""

from __future__ import annotations

import datetime as dt

from tests.helpers import readings_frame
from tidyfeed.operators import gaps
from tidyfeed.operators import readings as rd


def test_filled_values_name_text_value_and_rule(spark):
    rows = [{"obs_date": "2000-01-01", "sp500": 6, "earnings": None},
            {"obs_date": "2000-02-01", "sp500": "n/a", "earnings": "4"},
            {"obs_date": "2000-03-01", "sp500": None, "earnings": 2, "pe10": 20}]
    current = rd.current_readings_bucketed(readings_frame(spark, rows), texts=True)
    got = {(r.obs_time.month, r.metric): (r.raw_text, r.filled_value, r.rule) for r in gaps.filled_values(current).collect()}
    assert got[2, "sp500"] == ("n/a", 3.0, "running_mean")
    assert got[3, "sp500"] == (None, 2.0, "running_mean")
    assert got[1, "earnings"] == (None, None, "unfilled")
    assert got[1, "pe10"] == (None, 16.851, "constant") and (3, "pe10") not in got
    assert len(got) == 2 + 1 + 2 + 3 * 6
    counts = {r.metric: r.nulls for r in gaps.null_counts(current).collect()}
    assert all(n == sum(metric == m for _, m in got) for metric, n in counts.items())


def test_every_hole_of_a_run_gets_the_same_value(spark):
    rows = [{"obs_date": "2000-01-10", "sp500": 2}, {"obs_date": "2000-01-20", "sp500": 4}, {"obs_date": "2000-03-01", "sp500": 0},
            {"obs_date": "2000-07-01", "cpi": -8}, {"obs_date": "2000-08-01", "sp500": 9},
            {"series_id": 2, "obs_date": "1999-12-31", "sp500": 1}]
    months = gaps.gapless_months(rd.current_readings_bucketed(readings_frame(spark, rows))).orderBy("series_id", "month").collect()
    first = [r for r in months if r.series_id == 1]
    assert [r.month.month for r in first] == [1, 2, 3, 4, 5, 6, 7, 8]
    # February has one monthly reading (3) before it, April to July have two (3 and 0).
    assert [r.sp500 for r in first] == [3, 3, 0, 1.5, 1.5, 1.5, 1.5, 9]
    assert [r.cpi for r in first] == [None] * 6 + [-8, -8]
    assert [r.rows for r in first] == [2, 0, 1, 0, 0, 0, 1, 1]
    assert [r.plugged for r in first] == [0, 1, 0, 1, 1, 1, 1, 1]
    assert [(r.month, r.rows) for r in months if r.series_id == 2] == [(dt.date(1999, 12, 1), 1)]
