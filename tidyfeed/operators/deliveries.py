"""Delivery audits: late files, missing business dates, resent files and header drift.

Feeds are few and fixed (one contract catalog), but one feed may send a third of all files,
so nothing here shuffles files by feed alone: per-feed tables are grouped with map-side
partial aggregation and broadcast back, and file contents are compared through fingerprints
keyed by (feed, content), which spread evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyfeed.operators.layout import REASONS
from tidyfeed.operators.records import distinct_lines


def late_files(files: DataFrame, max_days: int = 7) -> DataFrame:
    """Files delivered more than ``max_days`` calendar days after their business date."""
    lag = F.datediff(F.to_date("delivered_at"), F.col("business_date")).cast("int")
    return files.where(F.col("business_date").isNotNull()).select(
        "file_id", "feed_name", "business_date", "delivered_at", lag.alias("lag_days")
    ).where(F.col("lag_days") > max_days)


def missing_deliveries(files: DataFrame) -> DataFrame:
    """Calendar dates between a feed's first and last business date that no file carries."""
    dated = files.where(F.col("business_date").isNotNull()).select("feed_name", "business_date")
    span = dated.groupBy("feed_name").agg(F.min("business_date").alias("lo"),
                                         F.max("business_date").alias("hi"))
    days = span.select("feed_name", F.explode(F.sequence("lo", "hi")).alias("business_date"))
    return days.join(dated, ["feed_name", "business_date"], "left_anti")


def header_drift(profiles: DataFrame, files: DataFrame) -> DataFrame:
    """Files whose header names differ from their feed's usual header (the most frequent;
    ties to the array that sorts first)."""
    heads = profiles.where(F.col("header_names").isNotNull()).select("file_id", "header_names").join(
        files.select("file_id", "feed_name"), "file_id")
    counts = heads.groupBy("feed_name", "header_names").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("feed_name").orderBy(F.desc("n"), "header_names")
    usual = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        "feed_name", F.col("header_names").alias("usual_header"))
    # One row per feed: the feed catalog is fixed, so this side is bounded.
    return heads.join(F.broadcast(usual), "feed_name").where(
        F.col("header_names") != F.col("usual_header")).select(
        "file_id", "feed_name", "header_names", "usual_header")


def duplicate_deliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files that repeat an earlier file of the same feed line for line.

    Each file gets an order-free fingerprint (line count and two independent sums of
    per-line hashes of (line_no, line)); files sharing feed and fingerprint are candidates
    and the earliest is the original. Every candidate is then checked line by line against
    its original only, so a hash collision can never report a false copy and no pairs
    within a group are formed.
    """
    uniq = distinct_lines(lines)
    prints = uniq.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.hash("line", "line_no").cast("decimal(38,0)")).alias("_h2"))
    keyed = files.select("file_id", "feed_name", "delivered_at").join(prints, "file_id")
    fp = ["feed_name", "_n", "_h1", "_h2"]
    originals = keyed.groupBy(*fp).agg(
        F.min_by("file_id", F.struct("delivered_at", "file_id")).alias("original_file_id"))
    candidates = keyed.join(originals, fp).where(F.col("file_id") != F.col("original_file_id"))

    cand_lines = candidates.select("file_id", "original_file_id").join(uniq, "file_id")
    orig_lines = uniq.select(F.col("file_id").alias("original_file_id"), "line_no",
                             F.col("line").alias("_orig"))
    mismatched = (cand_lines.join(orig_lines, ["original_file_id", "line_no"], "left")
                  .where(~F.col("line").eqNullSafe(F.col("_orig")))
                  .select("file_id").distinct())
    confirmed = candidates.join(mismatched, "file_id", "left_anti")
    return confirmed.select("file_id", "feed_name", "original_file_id", "delivered_at")


def run_summary(log: DataFrame) -> DataFrame:
    """Files judged, passed and rejected by reason, and error findings, per ``run_id`` of the validation log."""
    return log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("files"), F.count_if("passed").alias("passed"),
        *[F.count_if(F.col("reason") == reason).alias(reason) for reason in REASONS],
        F.sum("errors").alias("errors"))
