"""Plan shape: the main jobs never gather rows into one partition and never leave the JVM."""

from __future__ import annotations

import collections

import pytest

from tests.conftest import data_dir
from tidyfeed.operators.cells import cell_findings, record_errors
from tidyfeed.plans import feeds as Fd
from tidyfeed.plans import series as S

JOBS = [S.clean_series, S.five_year_report, S.clean_series_prev2, S.rolling_five_year_means,
        S.series_gap_runs, S.metric_null_counts, S.fill_series_mean, S.reading_revisions,
        S.late_readings, Fd.file_records, Fd.feed_verdicts, Fd.feed_findings, Fd.validation_log,
        Fd.duplicate_deliveries, Fd.header_drift]
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_single_partition_and_no_python(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def _final_plan(df) -> str:
    df.collect()
    plan = _plan(df)
    return plan.split("== Initial Plan ==")[0]


def test_raw_readings_shuffle_once_for_cleaning(spark):
    final = _final_plan(S.clean_series(spark, data_dir("sf0.001")))
    lines = [ln for ln in final.splitlines() if "REPARTITION_BY_COL" in ln]
    assert sum("ReusedExchange" not in ln for ln in lines) == 1
    assert any("ReusedExchange" in ln for ln in lines)


def test_filters_and_columns_reach_the_scan(spark):
    df = S.intraday_daily_summary(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(frequency), EqualTo(frequency,intraday)" in plan
    assert "ReadSchema: struct<series_id:bigint,frequency:string>" in plan


def test_findings_read_the_lines_once(spark):
    plan = _plan(Fd.feed_findings(spark, data_dir("sf0.001")))
    assert plan.count("feed_lines.parquet") == 1


@pytest.mark.parametrize("job", [Fd.validation_log, Fd.worst_files_top10, Fd.approx_distinct_students], ids=lambda j: j.__name__)
def test_feed_reports_read_the_lines_once(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert plan.count("feed_lines.parquet") == 1


@pytest.mark.parametrize("strict", [False, True])
def test_errors_of_a_record_are_its_error_findings(spark, strict):
    cells = ["", "-5", "7", "101", "", "0", "x"]
    rows = [(1, i, cells[i:] + cells[:i]) for i in range(len(cells))] + [(1, 99, [])]
    body = spark.createDataFrame(rows, "file_id long, pos long, cells array<string>")
    counted = {r.pos: r.n for r in body.select("pos", record_errors(strict).alias("n")).collect()}
    listed = collections.Counter(r.pos for r in cell_findings(body, strict).where("severity = 'error'").collect())
    assert counted == {pos: listed[pos] for _, pos, _ in rows}
