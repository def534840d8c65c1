"""Feed validation jobs over ``feed_files``, ``feed_lines`` and ``feed_contracts``.

The validation run rebuilds records from landed lines, measures every file, finds the
contract version in force at delivery, judges layout and preamble, and checks the cells of
files that passed. ``FeedRun`` holds the plan of each stage for the reports below; every stage
is lazy, and Spark reuses shuffles that appear more than once in a report.
"""

from __future__ import annotations

import os
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyfeed.functions.messages import finding_message
from tidyfeed.operators import cells, contracts, deliveries, layout, records as rec
from tidyfeed.operators.contracts import CONTRACT_KEYS, PREAMBLE_KEYS
from tidyfeed.session import run_dir, shared_dir
from tidyfeed.sources import files as file_source
from tidyfeed.sources.sinks import append_validation_log, read_validation_log, write_partitioned
from tidyfeed.sources.tables import read_table


class FeedRun:
    """The stages of one validation run over the landed feed tables in ``base``."""

    def __init__(self, spark: SparkSession, base: str | None = None, *,
                 files: DataFrame | None = None, lines: DataFrame | None = None,
                 contract_table: DataFrame | None = None, strict: bool = False):
        self.spark = spark
        self.base = base
        self.strict = strict
        self._files, self._lines, self._contracts = files, lines, contract_table

    @cached_property
    def files(self) -> DataFrame:
        return self._files if self._files is not None else read_table(self.spark, self.base, "feed_files")

    @cached_property
    def lines(self) -> DataFrame:
        return self._lines if self._lines is not None else read_table(self.spark, self.base, "feed_lines")

    @cached_property
    def parsed_contracts(self) -> DataFrame:
        table = (self._contracts if self._contracts is not None
                 else read_table(self.spark, self.base, "feed_contracts"))
        return contracts.parse_contracts(table)

    @cached_property
    def files_with_contract(self) -> DataFrame:
        return contracts.contract_as_of(self.files, self.parsed_contracts)

    @cached_property
    def records(self) -> DataFrame:
        return rec.file_records(self.lines)

    @cached_property
    def profiles(self) -> DataFrame:
        return layout.file_profiles(self.records, self.files_with_contract, self.strict)

    @cached_property
    def preambles(self) -> DataFrame:
        return layout.file_preambles(self.records)

    @cached_property
    def judged_records(self) -> DataFrame:
        return layout.judged_records(self.records, self.files_with_contract, self.strict)

    @cached_property
    def checked(self) -> DataFrame:
        """``judged`` with the number of error findings of each file, from one pass over the records."""
        profiles = layout.checked_profiles(self.judged_records, self.files_with_contract, cells.record_errors(self.strict))
        return layout.feed_verdicts(self.files_with_contract, profiles)

    @cached_property
    def judged(self) -> DataFrame:
        """The verdicts with each file's measured header and footer and its first records."""
        return layout.feed_verdicts(self.files_with_contract, self.profiles)

    @cached_property
    def verdicts(self) -> DataFrame:
        return self.judged.drop(*layout.MEASURES)

    @cached_property
    def body(self) -> DataFrame:
        return cells.body_records(layout.passed_records(self.judged_records))

    @cached_property
    def body_cells(self) -> DataFrame:
        return cells.body_cells(self.body)

    def findings(self, strict: bool | None = None) -> DataFrame:
        return cells.cell_findings(self.body, self.strict if strict is None else strict)

    def feed_names(self) -> DataFrame:
        return self.files.select("file_id", "feed_name")


def parsed_contracts(spark: SparkSession, base: str) -> DataFrame:
    """Every contract version with its validity interval and four expected values as text."""
    return FeedRun(spark, base).parsed_contracts


def contract_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Each delivered file with the contract version in force at delivery."""
    return FeedRun(spark, base).files_with_contract.select(
        "file_id", "feed_name", "delivered_at", "contract_id", "version")


def file_records(spark: SparkSession, base: str) -> DataFrame:
    """Numbered CSV records of every delivered file."""
    return FeedRun(spark, base).records


def file_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Measured layout of every delivered file."""
    return FeedRun(spark, base).profiles.drop("head")


def file_preambles(spark: SparkSession, base: str) -> DataFrame:
    """Key/value pairs each file states in its first four records."""
    return FeedRun(spark, base).preambles.select("file_id", "key", "value", "bad")


def feed_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdict of every delivered file against its contract in force."""
    return FeedRun(spark, base).verdicts


def feed_findings(spark: SparkSession, base: str) -> DataFrame:
    """Cell findings on every file that passed."""
    return FeedRun(spark, base).findings(strict=False)


def feed_findings_strict(spark: SparkSession, base: str) -> DataFrame:
    """Cell findings plus marks out of range, on the files that passed."""
    return FeedRun(spark, base).findings(strict=True)


def finding_messages(spark: SparkSession, base: str) -> DataFrame:
    """Findings rendered as log message text."""
    return cells.finding_messages(FeedRun(spark, base).findings())


def passed_file_bodies(spark: SparkSession, base: str) -> DataFrame:
    """Body records of the files that passed."""
    return FeedRun(spark, base).body.drop("header_names")


def body_cells(spark: SparkSession, base: str) -> DataFrame:
    """One row per body cell of passed files, with its column name."""
    return FeedRun(spark, base).body_cells


def digit_cells(spark: SparkSession, base: str) -> DataFrame:
    """All-digit body cells of passed files, parsed."""
    return cells.digit_cells(FeedRun(spark, base).body_cells)


def validation_log(spark: SparkSession, base: str, run: FeedRun | None = None) -> DataFrame:
    """One log row per delivered file: stated preamble, expected contract, column names,
    verdict and error count."""
    run = run or FeedRun(spark, base)
    fc = run.files_with_contract
    expected = F.when(
        F.col("contract_id").isNotNull(),
        F.map_from_entries(F.filter(
            F.array(*[F.struct(F.lit(PREAMBLE_KEYS[k]).alias("k"), F.col(k).alias("v"))
                      for k in CONTRACT_KEYS]),
            lambda e: e["v"].isNotNull())))
    joined = fc.select("file_id", "file_name", "contract_id", *CONTRACT_KEYS).join(run.checked.select(
        "file_id", layout.preamble_map().alias("_pre"), "header_names", "passed", "reason", "errors"), "file_id", "left")
    return joined.select(
        "file_id", "file_name",
        F.coalesce(F.col("_pre"), F.create_map().cast("map<string,string>")).alias("preamble"),
        expected.alias("expected"),
        F.col("header_names").alias("column_names"),
        "passed", "reason",
        F.coalesce(F.col("errors"), F.lit(0)).alias("errors"))


def validation_job(spark: SparkSession, base: str, log_path: str, run_id: str) -> DataFrame:
    """Run the validation over every delivered file and append the run to the log.

    ``<log_path>/files`` gets one row per file (stated preamble, expected contract, column
    names, verdict, error count) and ``<log_path>/findings`` the error findings of passed
    files with their messages; each is one append per run, tagged with ``run_id``.
    """
    run = FeedRun(spark, base)
    log = validation_log(spark, base, run)
    append_validation_log(log, os.path.join(log_path, "files"), run_id)
    errors = run.findings().where(F.col("severity") == "error")
    append_validation_log(errors.withColumn("message", finding_message()),
                          os.path.join(log_path, "findings"), run_id)
    return run.verdicts


def _logged(report: DataFrame, log: str) -> DataFrame:
    """Append ``report`` to a log in the shared folder, where earlier runs stay, and return the
    rows of this run as written."""
    path, run_id = os.path.join(shared_dir(report.sparkSession), "validation-log", log), uuid.uuid4().hex
    append_validation_log(report, path, run_id)
    return read_validation_log(report, path, run_id)


def validation_log_run(spark: SparkSession, base: str) -> DataFrame:
    """Log one validation run over every delivered file."""
    return _logged(validation_log(spark, base), "files")


def monthly_validation_job(spark: SparkSession, base: str, log_path: str) -> DataFrame:
    """Validate the files of every month as a run of its own, and return the log's rows of all runs.

    A run covers the files delivered in its month and has that month (``2025-01``) as its id. A verdict
    depends on its file alone, so all runs are judged in one pass and appended together.
    """
    run = FeedRun(spark, base)
    log = validation_log(spark, base, run)
    month = F.date_format("delivered_at", "yyyy-MM")
    append_validation_log(log.join(run.files.select("file_id", month.alias("run_id")), "file_id"), log_path, F.col("run_id"))
    return read_validation_log(log, log_path)


def validation_run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Validate month by month into a new log, and sum up every run from what the log holds."""
    log = monthly_validation_job(spark, base, run_dir(spark, "monthly-validation-log"))
    return deliveries.run_summary(log).select(F.to_date("run_id", "yyyy-MM").alias("run_month"), "*").drop("run_id")


def contract_drafts(spark: SparkSession, base: str) -> DataFrame:
    """The layout each feed's files really have, per contract version, as a contract text."""
    run = FeedRun(spark, base)
    return layout.contract_drafts(run.records, run.files_with_contract)


def student_results(spark: SparkSession, base: str) -> DataFrame:
    """One result per feed and student, each subject counted once however often it was delivered."""
    return cells.student_results(student_marks(spark, base), read_table(spark, base, "feed_files"))


def feed_verdicts_run(spark: SparkSession, base: str) -> DataFrame:
    """Judge every delivered file and log the verdicts."""
    return _logged(feed_verdicts(spark, base), "verdicts")


def feed_findings_run(spark: SparkSession, base: str) -> DataFrame:
    """Check the cells of every file that passed, log the errors and return all findings."""
    found, out = feed_findings(spark, base), run_dir(spark, "feed-findings")
    found.write.parquet(out)
    written = spark.read.schema(found.schema).parquet(out)
    _logged(written.where("severity = 'error'"), "findings")
    return written


def rejected_files(spark: SparkSession, base: str) -> DataFrame:
    """Files that failed validation, with feed, delivery time and reason."""
    run = FeedRun(spark, base)
    failed = run.verdicts.where(~F.col("passed")).select("file_id", "reason")
    return run.files.join(failed, "file_id").select(
        "file_id", "feed_name", "file_name", "delivered_at", "business_date", "reason")


def cell_rule_counts(spark: SparkSession, base: str) -> DataFrame:
    """How often each cell rule fires per feed over passed files."""
    run = FeedRun(spark, base)
    f = run.findings().join(run.feed_names(), "file_id")
    return f.groupBy("feed_name", "rule").agg(
        F.count(F.lit(1)).alias("findings"), F.count_distinct("file_id").alias("files"))


def feed_daily_pass_rate(spark: SparkSession, base: str) -> DataFrame:
    """Files received, passed and pass rate per feed and delivery date."""
    run = FeedRun(spark, base)
    v = run.verdicts.join(run.files.select("file_id", "delivered_at"), "file_id")
    daily = v.groupBy("feed_name", F.to_date("delivered_at").alias("day")).agg(
        F.count(F.lit(1)).alias("files"), F.count_if("passed").alias("passed"))
    return daily.withColumn("pass_rate", F.col("passed") / F.col("files"))


def reject_reasons_by_feed(spark: SparkSession, base: str) -> DataFrame:
    """Failed files per feed, contract version and reason."""
    v = FeedRun(spark, base).verdicts.where(~F.col("passed"))
    return v.groupBy("feed_name", "contract_id", "reason").agg(F.count(F.lit(1)).alias("files"))


def worst_files_top10(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` passed files with the most error findings (ties by smaller file_id)."""
    run = FeedRun(spark, base)
    scored = run.checked.where(F.col("passed")).select("file_id", "feed_name", "errors")
    top = scored.orderBy(F.desc("errors"), "file_id").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("errors"), "file_id")).cast("int").alias("rank"),
                      "file_id", "feed_name", "errors")


def mark_stats_by_column(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, min and max of valid marks per feed and column name."""
    run = FeedRun(spark, base)
    marks = cells.digit_cells(run.body_cells, "column_name").where(F.col("in_range")).join(
        run.feed_names(), "file_id")
    return marks.groupBy("feed_name", "column_name").agg(
        F.count(F.lit(1)).alias("marks"), F.avg("number").alias("mean_mark"),
        F.min("number").alias("min_mark"), F.max("number").alias("max_mark"))


def student_marks(spark: SparkSession, base: str) -> DataFrame:
    """Long typed marks of passed files' body records."""
    run = FeedRun(spark, base)
    return cells.student_marks(run.body)


def student_marks_job(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the marks table partitioned by feed and business date; reloading the same files
    rewrites the same partitions with the same rows."""
    run = FeedRun(spark, base)
    parts = ["feed_name", "business_date"]
    # Records meet by partition before they become many marks each, so a partition is a few files and not one per task.
    body = run.body.join(run.files.select("file_id", *parts), "file_id").hint("rebalance", *[F.col(c) for c in parts])
    marks = cells.student_marks(body, *parts)
    write_partitioned(marks, out, parts)
    return marks


def student_marks_run(spark: SparkSession, base: str) -> DataFrame:
    """Load the marks table into a fresh folder under the shared folder and return it as written."""
    out = run_dir(spark, "student-marks")
    marks = student_marks_job(spark, base, out)
    return spark.read.schema(marks.schema).parquet(out).drop("feed_name", "business_date")


def approx_distinct_students(spark: SparkSession, base: str) -> DataFrame:
    """Distinct student ids and body records per feed with a passed file.

    Ids are counted exactly at every size: records first collapse to one row per feed and id, which
    spreads even the largest feed over all tasks.
    """
    run = FeedRun(spark, base)
    # Records around the body count for nothing, but a feed whose passed files have no body shows by them.
    body = (F.col("pos") > F.col("header_pos")) & (F.col("pos") < F.col("footer_pos"))
    ids = layout.passed_records(run.judged_records).join(run.feed_names(), "file_id").groupBy(
        "feed_name", F.when(body, F.try_element_at("cells", F.lit(1))).alias("sid")).agg(F.count_if(body).alias("n"))
    return ids.groupBy("feed_name").agg(F.count(F.when(F.col("sid") != "", 1)).alias("students"),
                                        F.sum("n").alias("body_rows"))


def wrong_version_files(spark: SparkSession, base: str) -> DataFrame:
    """Rejected files that fit another version of their feed's contract: their layout changed too early or too late."""
    run = FeedRun(spark, base)
    return layout.wrong_version_files(run.records, run.files, run.judged, run.parsed_contracts)


def header_drift(spark: SparkSession, base: str) -> DataFrame:
    """Files whose header names differ from their feed's usual header."""
    run = FeedRun(spark, base)
    return deliveries.header_drift(run.profiles, run.files)


def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Files that repeat an earlier delivery of the same feed line for line."""
    run = FeedRun(spark, base)
    return deliveries.duplicate_deliveries(run.files, run.lines)


def missing_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Business dates with no delivery between a feed's first and last."""
    return deliveries.missing_deliveries(FeedRun(spark, base).files)


def late_files(spark: SparkSession, base: str, max_days: int = 7) -> DataFrame:
    """Files delivered more than ``max_days`` after their business date."""
    return deliveries.late_files(FeedRun(spark, base).files, max_days)


def validate_folder(spark: SparkSession, folder: str, contract_path: str, feed_name: str = "feed",
                    strict: bool = False, glob: str = "*.csv") -> tuple[DataFrame, DataFrame]:
    """Validate every CSV file under ``folder`` against one contract file.

    Returns (verdicts, findings). Files are listed (zero-byte ones included), their lines
    read and numbered per file, and judged exactly as landed feeds are; one bad file never
    fails the run. With ``strict`` the record count covers the true body and marks out of
    range are reported.
    """
    run = FeedRun(spark, files=file_source.list_files(spark, folder, feed_name, glob),
                  lines=file_source.read_lines(spark, folder, glob),
                  contract_table=file_source.contract_scan(spark, contract_path, feed_name),
                  strict=strict)
    names = run.files.select("file_id", "file_name")
    return (run.verdicts.join(names, "file_id"),
            run.findings().join(names, "file_id"))
