"""Series jobs over the landed ``readings`` table (and ``series``, ``reading_batches``).

Each function takes a session and the folder holding the landed tables and returns a
DataFrame; the ``*_job`` functions also write their outputs. Every job starts from the same
typed entry step (``current_readings``), which partitions rows by (series, time bucket) once;
fills and scans then run without moving rows again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.operators import coverage, gaps, periods, prices, readings as rd, scan, stats
from tidyfeed.operators.readings import BUCKET, METRICS
from tidyfeed.sources.sinks import chart_feed_sink, csv_sink
from tidyfeed.plans import incremental
from tidyfeed.session import run_dir
from tidyfeed.sources.tables import csv_scan, read_table

SERIES_COLUMNS = ["series_id", "obs_time", *METRICS]


def _current(spark: SparkSession, base: str) -> DataFrame:
    return rd.current_readings_bucketed(read_table(spark, base, "readings"))


def current_readings(spark: SparkSession, base: str) -> DataFrame:
    """One current row per series and observation time, typed."""
    return _current(spark, base).drop(BUCKET)


def rejected_readings(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows whose date or metric text does not parse, with a reason."""
    return rd.rejected_readings(read_table(spark, base, "readings"))


def metric_null_counts(spark: SparkSession, base: str) -> DataFrame:
    """Gaps per series and metric before any fill."""
    return gaps.null_counts(_current(spark, base))


def metric_means(spark: SparkSession, base: str) -> DataFrame:
    """Whole-series mean of every metric, nulls skipped."""
    return gaps.column_means(_current(spark, base))


def fill_series_mean(spark: SparkSession, base: str) -> DataFrame:
    """Nulls filled with the series' mean of that metric."""
    return gaps.fill_series_mean(_current(spark, base)).select(*SERIES_COLUMNS)


def running_metric_sums(spark: SparkSession, base: str) -> DataFrame:
    """Running sum of each metric from the start of its series, with the row's serial."""
    run = scan.running_sums(_current(spark, base), {f"run_{m}": F.col(m) for m in METRICS})
    return run.select("series_id", "obs_time", F.col("serial").cast("bigint").alias("serial"),
                      *[f"run_{m}" for m in METRICS])


def fill_pe10_constant(spark: SparkSession, base: str) -> DataFrame:
    """Missing pe10 becomes 16.851; nothing else changes."""
    return gaps.fill_constant(current_readings(spark, base), {"pe10": gaps.PE10_FILL}).select(
        *SERIES_COLUMNS)


def cleaned_series(spark: SparkSession, base: str, keep_bucket: bool = False) -> DataFrame:
    """The cleaning job's result (running-mean fill, pe10 constant), not written."""
    cleaned = gaps.clean_series(_current(spark, base))
    return cleaned.select(*SERIES_COLUMNS, *([BUCKET] if keep_bucket else []))


def clean_series(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned series: one row per current reading."""
    return cleaned_series(spark, base)


def clean_series_job(spark: SparkSession, base: str, out: str, quarantine: str | None = None,
                     mode: str = "error") -> DataFrame:
    """Clean the series and write it as a headered CSV folder (failing if it exists);
    unparseable rows go to ``quarantine`` as parquet when given."""
    cleaned = cleaned_series(spark, base)
    csv_sink(cleaned, out, mode)
    if quarantine:
        rejected_readings(spark, base).write.mode(mode).parquet(quarantine)
    return cleaned


def read_cleaned_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a cleaned series written by ``clean_series_job`` back with its types."""
    raw = csv_scan(spark, path)
    return raw.select(F.col("series_id").cast("bigint"),
                      F.col("obs_time").try_cast("timestamp_ntz").alias("obs_time"),
                      *[F.col(m).try_cast("double").alias(m) for m in METRICS])


def _yearly(spark: SparkSession, base: str) -> DataFrame:
    return periods.yearly_avg(cleaned_series(spark, base))


def yearly_means(spark: SparkSession, base: str) -> DataFrame:
    """Mean of each cleaned metric per series and calendar year, with the year's rank,
    sorted by series and year (the yearly table is small: one row per series and year)."""
    return _yearly(spark, base).orderBy("series_id", "year")


def yearly_preview(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The first ``n`` years of each series' yearly means."""
    return _yearly(spark, base).where(F.col("rank") <= n).select(
        "series_id", "year", "rank", "avg_sp5000", "avg_pe10")


def period_means_unrounded(spark: SparkSession, base: str) -> DataFrame:
    """Five-present-year group means of yearly means, unrounded, keyed by group number."""
    return periods.period_avg(_yearly(spark, base))


def five_year_report(spark: SparkSession, base: str) -> DataFrame:
    """Rounded five-year means with start-year labels, from the cleaned series."""
    return periods.five_year_report(_yearly(spark, base))


def five_year_report_job(spark: SparkSession, cleaned_path: str, out: str,
                         mode: str = "error") -> DataFrame:
    """Read the cleaned CSV folder, build the report, write it as a headered CSV folder."""
    report = periods.five_year_report(periods.yearly_avg(read_cleaned_csv(spark, cleaned_path)))
    csv_sink(report, out, mode)
    return report


def chart_feed(spark: SparkSession, base: str) -> DataFrame:
    """The report reshaped into labelled (series_id, year, series, value) rows."""
    return periods.chart_series(five_year_report(spark, base))


def chart_feed_job(spark: SparkSession, base: str, out: str, fmt: str = "json",
                   mode: str = "error") -> DataFrame:
    """Raw readings to chart feed, written for the charting tool."""
    feed = chart_feed(spark, base)
    chart_feed_sink(feed, out, fmt, mode)
    return feed


def filled_values(spark: SparkSession, base: str) -> DataFrame:
    """Every missing metric value with its delivered text, what the cleaning job fills in, and the rule."""
    return gaps.filled_values(rd.current_readings_bucketed(read_table(spark, base, "readings"), texts=True))


def gapless_monthly_series(spark: SparkSession, base: str) -> DataFrame:
    """Every series with one row per calendar month, holes plugged from the previous two monthly readings."""
    return gaps.gapless_months(_current(spark, base))


def gapless_monthly_job(spark: SparkSession, base: str, out: str, mode: str = "error") -> DataFrame:
    """Write the gap-free monthly series as a parquet table."""
    months = gapless_monthly_series(spark, base)
    months.write.mode(mode).parquet(out)
    return months


def gapless_monthly_run(spark: SparkSession, base: str) -> DataFrame:
    """Write the gap-free monthly series into a fresh folder and return what was written."""
    out = run_dir(spark, "gapless-monthly")
    months = gapless_monthly_job(spark, base, out)
    return spark.read.schema(months.schema).parquet(out)


def five_year_report_changes(spark: SparkSession, base: str,
                             since: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Figures of the five-year report that late batches and revisions have changed since a time.

    An earlier year that lands late moves all later groups of its series, so all their figures show.
    """
    by = ["edition", "series_id"]
    cleaned = gaps.clean_series(rd.reading_editions(read_table(spark, base, "readings"), since), by)
    return periods.report_changes(periods.five_year_report(periods.yearly_avg(cleaned, by=by), by=by))


def five_year_report_evidence(spark: SparkSession, base: str) -> DataFrame:
    """How much of each five-year figure rests on readings and how much on fills, and its value without fills."""
    return periods.report_evidence(gaps.clean_series(_current(spark, base).withColumns({f"_was_{m}": F.col(m) for m in METRICS})))


def fill_accuracy_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Per series and metric, how close each fill rule comes to readings that are known."""
    return gaps.fill_backtest(_current(spark, base))


def chart_line_points(spark: SparkSession, base: str) -> DataFrame:
    """The points of every cleaned series that its line chart needs."""
    return prices.chart_line_points(cleaned_series(spark, base, keep_bucket=True))


def inflation_adjusted(spark: SparkSession, base: str) -> DataFrame:
    """Every reading's real price, dividend and earnings, and pe10, recomputed from its series' own inflation."""
    return prices.inflation_adjusted(_current(spark, base))


def inflation_adjusted_job(spark: SparkSession, base: str, out: str, mode: str = "error") -> DataFrame:
    """Write the inflation-adjusted series as a parquet table."""
    adjusted = inflation_adjusted(spark, base)
    adjusted.write.mode(mode).parquet(out)
    return adjusted


def inflation_adjusted_run(spark: SparkSession, base: str) -> DataFrame:
    """Write the inflation-adjusted series into a fresh folder and return what was written."""
    out = run_dir(spark, "inflation-adjusted")
    adjusted = inflation_adjusted_job(spark, base, out)
    return spark.read.schema(adjusted.schema).parquet(out)


def composite_index(spark: SparkSession, base: str) -> DataFrame:
    """One monthly index of the prices of all series."""
    return prices.composite_index(_current(spark, base))


def composite_index_job(spark: SparkSession, base: str, out: str, fmt: str = "json", mode: str = "error") -> DataFrame:
    """Write the monthly index for the charting tool."""
    index = composite_index(spark, base)
    chart_feed_sink(index, out, fmt, mode)
    return index


def composite_index_run(spark: SparkSession, base: str) -> DataFrame:
    """Write the monthly index as JSON lines into a fresh folder and return what was written."""
    out = run_dir(spark, "composite-index")
    index = composite_index_job(spark, base, out)
    return spark.read.schema(index.schema).json(out)


def clean_series_prev2(spark: SparkSession, base: str) -> DataFrame:
    """Each null becomes the mean of the two latest observed values before it."""
    return gaps.fill_prev2_mean(_current(spark, base)).select(*SERIES_COLUMNS)


def clean_series_prev2_job(spark: SparkSession, base: str, out: str, mode: str = "error") -> DataFrame:
    """Write the previous-two fill of the series as a parquet table."""
    filled = clean_series_prev2(spark, base)
    filled.write.mode(mode).parquet(out)
    return filled


def fill_prev2_recursive(spark: SparkSession, base: str) -> DataFrame:
    """Each null becomes the mean of the two previous values, filled ones included."""
    return gaps.fill_prev2_recursive(_current(spark, base)).select(*SERIES_COLUMNS)


def readings_with_period_means(spark: SparkSession, base: str) -> DataFrame:
    """Every cleaned row with its five-year group's unrounded means attached."""
    cleaned = cleaned_series(spark, base)
    by_year = periods.periods_by_year(periods.yearly_avg(cleaned))
    return periods.attach_period_means(cleaned, by_year)


def calendar_five_year_means(spark: SparkSession, base: str) -> DataFrame:
    """Five-year means in fixed calendar buckets, for comparison with positional groups."""
    return periods.calendar_buckets(_yearly(spark, base))


def yearly_change(spark: SparkSession, base: str) -> DataFrame:
    """Year-over-year change of yearly mean price and earnings."""
    return periods.yearly_change(_yearly(spark, base))


def rolling_five_year_means(spark: SparkSession, base: str, years: int = 5) -> DataFrame:
    """Trailing ``years``-year mean of each cleaned metric at every reading."""
    return periods.rolling_means(cleaned_series(spark, base, keep_bucket=True), years)


def series_gap_runs(spark: SparkSession, base: str) -> DataFrame:
    """Every run of consecutive missing values per series and metric."""
    return gaps.gap_runs(_current(spark, base))


def reading_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Every series and time whose delivered text changed between versions."""
    return rd.reading_revisions(read_table(spark, base, "readings"))


def batch_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Declared row counts of batches against landed rows."""
    return rd.batch_reconciliation(read_table(spark, base, "reading_batches"),
                                   read_table(spark, base, "readings"))


def late_readings(spark: SparkSession, base: str) -> DataFrame:
    """Batches that landed rows older than what their series had already received."""
    return rd.late_readings(read_table(spark, base, "readings"))


def series_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per catalog series: span, row count, null shares and last load."""
    return coverage.series_coverage(read_table(spark, base, "series"), current_readings(spark, base))


def missing_periods(spark: SparkSession, base: str) -> DataFrame:
    """Calendar months absent from monthly series between first and last reading."""
    return coverage.missing_months(read_table(spark, base, "series"), current_readings(spark, base))


def intraday_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Daily open, close, high, low and bar count of intraday series."""
    return coverage.intraday_daily_summary(read_table(spark, base, "series"),
                                           current_readings(spark, base))


def approx_metric_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of price per series."""
    return stats.approx_quantiles(current_readings(spark, base))


def trend_fit_per_series(spark: SparkSession, base: str) -> DataFrame:
    """Straight-line trend of yearly mean log price against year per series."""
    return stats.trend_fit(_yearly(spark, base))


def next_period_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Forecast of each series' next five-year period means, in chart-feed form."""
    return stats.next_period_forecast(period_means_unrounded(spark, base))


def reading_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Readings far from their series' trailing one-year behaviour."""
    return stats.reading_anomalies(_current(spark, base))


def incremental_clean(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned series kept current by upserting the landed batches one by one (landing
    order), in a fresh state folder under the shared folder."""
    return incremental.incremental_clean_job(
        spark, read_table(spark, base, "readings"), read_table(spark, base, "reading_batches"),
        run_dir(spark, "incremental-clean"))


def fill_rule_comparison(spark: SparkSession, base: str) -> DataFrame:
    """How far the cleaning job's fills are from the previous-two rule on the same gaps.

    Per series and metric: gaps (null current readings), how many each rule fills, and the
    mean and largest absolute difference where both fill. Both fills run on one lineage over
    the bucketed current readings, so rows shuffle once.
    """
    cur = _current(spark, base).withColumns({f"_o_{m}": F.col(m) for m in METRICS})
    cleaned = gaps.clean_series(cur)
    both = gaps.fill_prev2_mean(cleaned.withColumns(
        {**{f"_clean_{m}": F.col(m) for m in METRICS}, **{m: F.col(f"_o_{m}") for m in METRICS}}))
    per_metric = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"_o_{m}").isNull().alias("gap"),
                 F.col(f"_clean_{m}").alias("c"), F.col(m).alias("p"))
        for m in METRICS])).alias("x")
    long = both.select("series_id", per_metric).select("series_id", "x.*").where("gap")
    diff = F.abs(F.col("c") - F.col("p"))
    return long.groupBy("series_id", "metric").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.count("c").alias("filled_running"),
        F.count("p").alias("filled_prev2"),
        F.avg(diff).alias("mean_abs_diff"),
        F.max(diff).alias("max_abs_diff"))


def clean_series_run(spark: SparkSession, base: str) -> DataFrame:
    """Run the cleaning job into a fresh folder under the shared folder (quarantine beside
    it) and return the cleaned series as read back from the written CSV."""
    work = run_dir(spark, "clean-series")
    clean_series_job(spark, base, f"{work}/cleaned", quarantine=f"{work}/quarantine")
    return read_cleaned_csv(spark, f"{work}/cleaned")


def five_year_report_run(spark: SparkSession, base: str) -> DataFrame:
    """Run cleaning then averaging through their written CSV folders; return the report as
    read back from its CSV folder."""
    work = run_dir(spark, "five-year-report")
    clean_series_job(spark, base, f"{work}/cleaned")
    five_year_report_job(spark, f"{work}/cleaned", f"{work}/report")
    report = csv_scan(spark, f"{work}/report")
    return report.select(F.col("series_id").cast("bigint"), F.col("year").cast("bigint"),
                         *[F.col(c).try_cast("double").alias(c) for c in report.columns[2:]])


def chart_feed_run(spark: SparkSession, base: str) -> DataFrame:
    """Write the chart feed as JSON lines into a fresh folder and return what was written."""
    work = run_dir(spark, "chart-feed")
    chart_feed_job(spark, base, f"{work}/chart", fmt="json")
    return spark.read.schema("series_id bigint, year bigint, series string, value double").json(
        f"{work}/chart")


def clean_series_prev2_run(spark: SparkSession, base: str) -> DataFrame:
    """Write the previous-two fill into a fresh folder and return what was written."""
    out = run_dir(spark, "clean-series-prev2")
    filled = clean_series_prev2_job(spark, base, out)
    return spark.read.schema(filled.schema).parquet(out)


def rejected_readings_run(spark: SparkSession, base: str) -> DataFrame:
    """Write unparseable rows to a fresh quarantine folder and return what was written."""
    out = run_dir(spark, "quarantine")
    rejected = rejected_readings(spark, base)
    rejected.write.parquet(out)
    return spark.read.schema(rejected.schema).parquet(out)
