"""Inflation-adjusted values, the market index, chart points and forecasts, worked out by hand on made-up readings."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir, duck
from tests.helpers import readings_frame
from tidyfeed.operators import prices
from tidyfeed.operators import readings as rd
from tidyfeed.plans import series, series_sql


def current(spark, rows):
    return rd.current_readings_bucketed(readings_frame(spark, rows))


def test_real_values_and_ten_years_of_earnings(spark):
    rows = [{"obs_date": "1990-02-27", "earnings": 7}, {"obs_date": "1990-02-28", "earnings": 2, "cpi": 50},
            {"obs_date": "1995-01-01", "earnings": 4, "cpi": -1}, {"obs_date": "2000-02-28", "sp500": 30, "cpi": 100},
            {"obs_date": "2000-02-29", "sp500": 60, "earnings": 1000}, {"obs_date": "2000-03-01", "sp500": 60}]
    got = {r.obs_time.date().isoformat(): r for r in prices.inflation_adjusted(current(spark, rows)).collect()}
    assert len(got) == 6 and got["1990-02-27"].real_earnings is None
    assert got["1990-02-28"].real_earnings == 4 and got["1995-01-01"].real_earnings == 8
    # Ten years before both 28 and 29 February 2000 is 28 February 1990, which counts.
    assert got["2000-02-28"].pe10 == 30 / 6 and got["2000-02-29"].pe10 == 60 / 6
    assert got["2000-03-01"].pe10 == pytest.approx(60 / ((8 + 1000) / 2))


def test_index_stays_where_no_series_counts(spark):
    rows = [{"obs_date": "2000-01-05", "sp500": 1}, {"obs_date": "2000-01-25", "sp500": 3}, {"obs_date": "2000-02-01", "sp500": 4},
            {"obs_date": "2000-03-01", "sp500": 0}, {"obs_date": "2000-05-01", "sp500": 8}, {"obs_date": "2000-06-01", "sp500": 4},
            {"series_id": 2, "obs_date": "2000-01-01", "sp500": 100}, {"series_id": 2, "obs_date": "2000-02-01", "sp500": 100}]
    got = prices.composite_index(current(spark, rows)).orderBy("month").collect()
    assert [r.month.month for r in got] == [1, 2, 3, 4, 5, 6]
    assert [r.series_count for r in got] == [0, 2, 0, 0, 0, 1]
    assert [r.mean_ratio for r in got] == [None, 1.5, None, None, None, 0.5]
    assert [r.index_value for r in got] == [100, 150, 150, 150, 150, 75]


def test_chart_keeps_ends_and_extremes_of_each_pixel(spark):
    day = dt.date(2000, 1, 1)
    values = [5, 9, 1, 9, 1, 4, None, 3, 3, 3]
    rows = [{"obs_date": (day + dt.timedelta(i)).isoformat(), "sp500": v} for i, v in enumerate(values)]
    rows.append({"series_id": 2, "obs_date": "2000-01-01", "sp500": 1})
    points = prices.chart_line_points(current(spark, rows), width=2, metrics=["sp500"]).collect()
    got = sorted((r.pixel, r.obs_time.day - 1, r.value) for r in points if r.series_id == 1)
    assert got == [(0, 0, 5), (0, 1, 9), (0, 2, 1), (0, 4, 1), (1, 5, 4), (1, 7, 3), (1, 9, 3)]
    assert [(r.pixel, r.value) for r in points if r.series_id == 2] == [(0, 1)]


def test_chart_thins_short_series_in_place_and_long_ones_alike(spark):
    rows = [{"series_id": i % 2, "obs_date": f"2000-01-{i // 24 + 1:02d} {i % 24:02d}:00:00", "sp500": i * 7 % 31} for i in range(240)]
    whole = current(spark, rows)
    cut = whole.withColumn(rd.BUCKET, rd.time_bucket("obs_time"))
    points = [prices.chart_line_points(c, width=5, metrics=["sp500"]) for c in (whole, cut)]
    short, long = [sorted(map(tuple, p.collect())) for p in points]
    assert short and short == long
    # Pixels are grouped in both branches, but only those of long series are dealt out again for it.
    plan = prices.chart_line_points(whole, 5, ["sp500"])._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(series_id#\d+L, _grouping", plan)) == 1
    assert len(re.findall(r"Aggregate\(key=\[series_id#\d+L, _bucket#\d+L, _grouping", plan)) == 2


@pytest.mark.parametrize("job,sql", [(series.inflation_adjusted_run, series_sql.INFLATION_ADJUSTED_SQL),
                                     (series.composite_index_run, series_sql.COMPOSITE_INDEX_SQL)])
def test_written_tables_hold_the_results(spark, job, sql):
    base = data_dir("odd")
    assert_same(job(spark, base).toPandas(), duck(base).execute(sql).fetchdf(), rel=1e-7, abs_=1e-7)
