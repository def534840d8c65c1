"""Series jobs against their plain SQL statement (DuckDB) on the landed test tables (sf0.01 and odd rows)."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir, duck
from tidyfeed.plans import series as S
from tidyfeed.plans import series_sql as Q

CASES = [
    ("current_readings", S.current_readings, Q.CURRENT_READINGS_SQL, ["series_id", "obs_time"]),
    ("clean_series", S.clean_series, Q.CLEAN_SERIES_SQL, ["series_id", "obs_time"]),
    ("yearly_means", S.yearly_means, Q.YEARLY_MEANS_SQL, ["series_id", "year"]),
    ("yearly_preview", S.yearly_preview, Q.YEARLY_PREVIEW_SQL, ["series_id", "year"]),
    ("period_means_unrounded", S.period_means_unrounded, Q.PERIOD_MEANS_UNROUNDED_SQL,
     ["series_id", "group"]),
    ("five_year_report", S.five_year_report, Q.FIVE_YEAR_REPORT_SQL, ["series_id", "year"]),
    ("chart_feed", S.chart_feed, Q.CHART_FEED_SQL, ["series_id", "year", "series"]),
    ("metric_null_counts", S.metric_null_counts, Q.METRIC_NULL_COUNTS_SQL, ["series_id", "metric"]),
    ("metric_means", S.metric_means, Q.METRIC_MEANS_SQL, ["series_id"]),
    ("fill_series_mean", S.fill_series_mean, Q.FILL_SERIES_MEAN_SQL, ["series_id", "obs_time"]),
    ("running_metric_sums", S.running_metric_sums, Q.RUNNING_METRIC_SUMS_SQL,
     ["series_id", "obs_time"]),
    ("fill_pe10_constant", S.fill_pe10_constant, Q.FILL_PE10_CONSTANT_SQL, ["series_id", "obs_time"]),
    ("fill_prev2_recursive", S.fill_prev2_recursive, Q.FILL_PREV2_RECURSIVE_SQL, ["series_id", "obs_time"]),
    ("clean_series_prev2", S.clean_series_prev2, Q.CLEAN_SERIES_PREV2_SQL, ["series_id", "obs_time"]),
    ("rejected_readings", S.rejected_readings, Q.REJECTED_READINGS_SQL, None),
    ("reading_revisions", S.reading_revisions, Q.READING_REVISIONS_SQL,
     ["series_id", "obs_time", "metric", "new_batch_id"]),
    ("batch_reconciliation", S.batch_reconciliation, Q.BATCH_RECONCILIATION_SQL, ["batch_id"]),
    ("late_readings", S.late_readings, Q.LATE_READINGS_SQL, ["batch_id"]),
    ("series_gap_runs", S.series_gap_runs, Q.SERIES_GAP_RUNS_SQL, ["series_id", "metric", "start_time"]),
    ("calendar_five_year_means", S.calendar_five_year_means, Q.CALENDAR_FIVE_YEAR_MEANS_SQL,
     ["series_id", "bucket_start"]),
    ("yearly_change", S.yearly_change, Q.YEARLY_CHANGE_SQL, ["series_id", "year"]),
    ("readings_with_period_means", S.readings_with_period_means, Q.READINGS_WITH_PERIOD_MEANS_SQL,
     ["series_id", "obs_time"]),
    ("fill_rule_comparison", S.fill_rule_comparison, Q.FILL_RULE_COMPARISON_SQL, ["series_id", "metric"]),
    ("series_coverage", S.series_coverage, Q.SERIES_COVERAGE_SQL, ["series_id"]),
    ("missing_periods", S.missing_periods, Q.MISSING_PERIODS_SQL, ["series_id", "month"]),
    ("intraday_daily_summary", S.intraday_daily_summary, Q.INTRADAY_DAILY_SUMMARY_SQL, ["series_id", "day"]),
    ("trend_fit_per_series", S.trend_fit_per_series, Q.TREND_FIT_PER_SERIES_SQL, ["series_id"]),
    ("rolling_five_year_means", S.rolling_five_year_means, Q.ROLLING_FIVE_YEAR_MEANS_SQL,
     ["series_id", "obs_time"]),
    ("filled_values", S.filled_values, Q.FILLED_VALUES_SQL, ["series_id", "obs_time", "metric"]),
    ("gapless_monthly_series", S.gapless_monthly_series, Q.GAPLESS_MONTHLY_SERIES_SQL, ["series_id", "month"]),
    ("five_year_report_changes", S.five_year_report_changes, Q.FIVE_YEAR_REPORT_CHANGES_SQL,
     ["series_id", "year", "figure"]),
    ("five_year_report_evidence", S.five_year_report_evidence, Q.FIVE_YEAR_REPORT_EVIDENCE_SQL,
     ["series_id", "year", "figure"]),
    ("fill_accuracy_backtest", S.fill_accuracy_backtest, Q.FILL_ACCURACY_BACKTEST_SQL, ["series_id", "metric"]),
    ("chart_line_points", S.chart_line_points, Q.CHART_LINE_POINTS_SQL, ["series_id", "metric", "obs_time"]),
    ("inflation_adjusted", S.inflation_adjusted, Q.INFLATION_ADJUSTED_SQL, ["series_id", "obs_time"]),
    ("composite_index", S.composite_index, Q.COMPOSITE_INDEX_SQL, ["month"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, query, sql, key):
    base = data_dir(folder)
    actual = query(spark, base).toPandas()
    expected = duck(base).execute(sql).fetchdf()
    assert_same(actual, expected, key, rel=1e-7, abs_=1e-7)
