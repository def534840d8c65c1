"""Jobs that write: CSV folders, chart feeds, quarantine, partitioned marks, incremental and
streaming upserts (restart and replay safety)."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import data_dir
from tests.helpers import settings
from tidyfeed.operators.readings import current_readings_bucketed
from tidyfeed.plans import feeds as Fd
from tidyfeed.plans import series as S
from tidyfeed.sources.tables import read_table
from tidyfeed.streaming import feeds as sfeeds
from tidyfeed.streaming import readings as sread

KEY = ["series_id", "obs_time"]


def test_clean_then_report_through_csv(spark, scratch):
    base = data_dir("sf0.001")
    cleaned_path = os.path.join(scratch, "cleaned")
    quarantine = os.path.join(scratch, "quarantine")
    S.clean_series_job(spark, base, cleaned_path, quarantine=quarantine)
    with pytest.raises(AnalysisException):
        S.clean_series_job(spark, base, cleaned_path)
    assert_same(S.read_cleaned_csv(spark, cleaned_path).toPandas(),
                S.clean_series(spark, base).toPandas(), KEY)
    assert spark.read.parquet(quarantine).count() == S.rejected_readings(spark, base).count()
    report_path = os.path.join(scratch, "report")
    report = S.five_year_report_job(spark, cleaned_path, report_path)
    assert_same(report.toPandas(), S.five_year_report(spark, base).toPandas(), ["series_id", "year"])
    assert spark.read.option("header", True).csv(report_path).count() == report.count()


def test_chart_feed_job_writes_nine_rows_per_report_row(spark, scratch):
    base = data_dir("sf0.001")
    out = os.path.join(scratch, "chart")
    S.chart_feed_job(spark, base, out, fmt="json")
    assert spark.read.json(out).count() == 9 * S.five_year_report(spark, base).count()


def test_student_marks_reload_is_idempotent(spark, scratch):
    base = data_dir("sf0.001")
    out = os.path.join(scratch, "marks")
    Fd.student_marks_job(spark, base, out)
    first = spark.read.parquet(out).toPandas()
    Fd.student_marks_job(spark, base, out)
    second = spark.read.parquet(out).toPandas()
    assert_same(second, first, ["file_id", "pos", "cell_no"])
    assert len(first) == Fd.student_marks(spark, base).count()


def test_marks_table_has_few_files_per_partition(spark, scratch):
    out = os.path.join(scratch, "marks")
    with settings(spark, **{"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        Fd.student_marks_job(spark, data_dir("sf0.01"), out)
    written = spark.read.parquet(out)
    assert len(written.inputFiles()) == written.select("feed_name", "business_date").distinct().count()


def _stage(df, time_col, folder, pieces):
    ordered = df.withColumn("_p", F.ntile(pieces).over(Window.orderBy(time_col)))
    for i in range(1, pieces + 1):
        ordered.where(F.col("_p") == i).drop("_p").write.mode("append").parquet(folder)


def test_verdict_stream_emits_each_file_once(spark, scratch):
    base = data_dir("sf0.001")
    files = read_table(spark, base, "feed_files")
    landing = os.path.join(scratch, "files")
    out, log, ckpt = (os.path.join(scratch, p) for p in ("verdicts", "log", "ckpt"))
    landed = os.path.join(scratch, "landed")
    read_table(spark, base, "feed_contracts").write.parquet(os.path.join(landed, "feed_contracts.parquet"))
    lines, late = read_table(spark, base, "feed_lines"), files.agg(F.max("file_id")).first()[0]
    lines_path = os.path.join(landed, "feed_lines.parquet")
    lines.where(F.col("file_id") != late).write.parquet(lines_path)
    _stage(files.where(F.col("file_id") != late), "delivered_at", landing, 2)
    args = (spark, landing, landed, out, log, ckpt)
    sfeeds.start_verdict_stream(*args, files_per_trigger=1).awaitTermination()
    # A file that lands after the first run is judged by its own lines.
    lines.where(F.col("file_id") == late).write.mode("append").parquet(lines_path)
    files.where(F.col("file_id") == late).write.mode("append").parquet(landing)
    sfeeds.start_verdict_stream(*args, files_per_trigger=1).awaitTermination()
    got = sfeeds.read_verdicts(spark, out).toPandas()
    assert_same(got, Fd.feed_verdicts(spark, base).toPandas(), ["file_id"])


def test_load_volume_resumes_without_counting_twice(spark, scratch):
    base = data_dir("sf0.001")
    readings, batches = read_table(spark, base, "readings"), read_table(spark, base, "reading_batches")
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "counts", "ckpt"))
    for half in (0, 1):
        readings.where(F.col("line_no") % 2 == half).write.mode("append").parquet(landing)
        sread.start_load_volume_stream(spark, landing, out, ckpt).awaitTermination()
    want = (readings.join(batches.select("batch_id", "provider"), "batch_id", "left")
            .groupBy("provider", F.date_trunc("hour", "loaded_at").alias("hour"))
            .agg(F.count("*").alias("rows"), F.count_distinct("batch_id").alias("batches")))
    assert_same(sread.read_load_volume(spark, out, batches).toPandas(), want.toPandas(), ["provider", "hour"])


def test_yearly_stream_resumes_with_revised_means(spark, scratch):
    base = data_dir("sf0.001")
    readings = read_table(spark, base, "readings")
    landing, state, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "state", "yearly", "ckpt"))
    for half in (0, 1):
        readings.where(F.col("line_no") % 2 == half).write.mode("append").parquet(landing)
        sread.start_yearly_stream(spark, landing, state, out, ckpt).awaitTermination()
    want = (S.current_readings(spark, base).groupBy("series_id", F.year("obs_time").alias("year"))
            .agg(F.count("*").alias("rows"), F.avg("sp500").alias("avg_sp500"), F.avg("pe10").alias("avg_pe10")))
    assert_same(sread.read_yearly(spark, out).toPandas(), want.toPandas(), ["series_id", "year"])


@pytest.mark.parametrize("written, plain", [
    (Fd.validation_log_run, Fd.validation_log),
    (Fd.feed_findings_run, Fd.feed_findings),
    (Fd.student_marks_run, Fd.student_marks),
    (S.rejected_readings_run, S.rejected_readings),
])
def test_written_results_equal_the_computed_ones(spark, written, plain):
    base = data_dir("sf0.001")
    for _ in range(2):  # a second run keeps to its own rows
        got = written(spark, base)
    want = plain(spark, base)
    assert got.columns == want.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
