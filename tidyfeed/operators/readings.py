"""Typed entry step for raw metric readings and the audits built on it.

Raw readings arrive as text exactly as the batch files held them, with exact copies (a batch
landed twice), revisions (a later batch re-sends a series and date) and late batches (old
dates landing after newer ones). ``current_readings`` keeps one row per series and
observation time; the audits explain what was resolved on the way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyfeed.functions.text import is_bad_number, parse_number, parse_obs_time

# The nine metric columns of a reading, in table order.
METRICS = ["sp500", "dividend", "earnings", "cpi", "long_rate", "real_price",
           "real_dividend", "real_earnings", "pe10"]

# Internal column holding the time bucket that splits a series into bounded slices.
BUCKET = "_bucket"
# Series with more landed rows than this are cut into buckets; all others stay in one piece.
LONG_SERIES = 100_000
# The bucket of a series in one piece (no time has this number).
WHOLE = -1_000_000_000


def time_bucket(ts, hours: int = 1):
    """Bucket number of an observation time: whole ``hours`` since 1970-01-01.

    Buckets cut one series into slices bounded by the span of a bucket, however many rows
    the series holds, so per-series scans never put a whole series into one task. The
    number is computed from calendar fields, so it does not depend on the session time zone.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    h = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(t)
    b = F.floor(h / hours).cast("bigint") if hours != 1 else h
    # Never null for a real time; declaring it so keeps joins on the bucket from adding
    # inferred null filters that would stop branches from sharing one shuffle of rows.
    return F.coalesce(b, F.lit(0).cast("bigint"))


def typed_readings(readings: DataFrame) -> DataFrame:
    """Parse observation text to ``obs_time`` and the nine metric texts to doubles.

    Rows whose obs_date cannot be parsed keep a null ``obs_time``; callers set them aside.
    """
    return readings.select(
        "series_id",
        parse_obs_time("obs_date").alias("obs_time"),
        *[parse_number(m).alias(m) for m in METRICS],
        "batch_id", "line_no", "loaded_at",
    )


def deal_by_series(rows: DataFrame, bucket_hours: int = 1, long_series: int = LONG_SERIES) -> DataFrame:
    """Add the bucket column to rows with ``obs_time`` and hash-partition them by (series_id, bucket).

    Only series with more than ``long_series`` rows are cut by time. Most series are short, and with few
    readings an hour a table of their buckets would be as large as the rows themselves. There are at most
    (all rows / ``long_series``) long series, so their list is sent to every task.
    """
    long = rows.groupBy("series_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > long_series).select(
        "series_id", F.lit(True).alias("_long"))
    bucket = F.when(F.col("_long"), time_bucket("obs_time", bucket_hours)).otherwise(F.lit(WHOLE).cast("bigint"))
    return rows.join(F.broadcast(long), "series_id", "left").withColumn(BUCKET, bucket).drop("_long").repartition(
        "series_id", BUCKET)


def _dealt(readings: DataFrame, bucket_hours: int = 1) -> DataFrame:
    """Landed rows that name a time, hash-partitioned by (series_id, bucket).

    Only the observation time is parsed before the shuffle (it is part of the key); metric texts
    travel as landed, as they are about as small as doubles.
    """
    timed = (readings
             .select("series_id", parse_obs_time("obs_date").alias("obs_time"), *METRICS,
                     "batch_id", "line_no", "loaded_at")
             .where(F.col("obs_time").isNotNull()))
    return deal_by_series(timed, bucket_hours)


def _version():
    """A landed row in the order in which versions of a series and time replace each other."""
    return F.struct("loaded_at", "batch_id", "line_no", *METRICS)


def current_readings_bucketed(readings: DataFrame, bucket_hours: int = 1, texts: bool = False) -> DataFrame:
    """Current readings plus the internal bucket column, hash-partitioned by
    (series_id, bucket) so the ordered scans that follow need no further shuffle of rows.

    Of all versions of a series and time the one latest by loaded_at, then batch_id, then
    line_no wins; exact copies are identical and collapse. Only the winning version's texts are
    parsed. With ``texts`` they are kept beside the values, as ``<metric>_text``.
    """
    cur = _dealt(readings, bucket_hours).groupBy("series_id", BUCKET, "obs_time").agg(F.max(_version()).alias("v"))
    return cur.select("series_id", "obs_time", *[parse_number(F.col(f"v.{m}")).alias(m) for m in METRICS],
                      F.col("v.batch_id").alias("batch_id"), F.col("v.loaded_at").alias("loaded_at"),
                      BUCKET, *[F.col(f"v.{m}").alias(f"{m}_text") for m in METRICS if texts])


def reading_editions(readings: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Current readings as they stood before ``cutoff`` and as they stand now, in one pass.

    ``edition`` is ``old`` (only rows loaded before the cutoff count) or ``new`` (all rows). Series
    that received nothing since the cutoff are left out: both editions would be the same.
    """
    moved = readings.where(F.col("loaded_at") >= F.lit(cutoff).cast("timestamp_ntz")).select("series_id").distinct()
    early = F.when(F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz"), _version())
    both = (_dealt(readings.join(moved, "series_id", "left_semi")).groupBy("series_id", BUCKET, "obs_time")
            .agg(F.max(early).alias("old"), F.max(_version()).alias("new")))
    stacked = both.select("series_id", "obs_time", BUCKET, F.explode(F.array(*[
        F.struct(F.lit(e).alias("edition"), F.col(e).alias("v")) for e in ("old", "new")])).alias("e"))
    return stacked.where("e.v is not null").select(
        F.col("e.edition").alias("edition"), "series_id", "obs_time",
        *[parse_number(F.col(f"e.v.{m}")).alias(m) for m in METRICS], BUCKET)


def current_readings(readings: DataFrame) -> DataFrame:
    """One current row per series and observation time, metrics typed as doubles."""
    return current_readings_bucketed(readings).drop(BUCKET)


def rejected_readings(readings: DataFrame) -> DataFrame:
    """Quarantine: raw rows whose date or metric text cannot be parsed, with a reason.

    ``bad_time`` when obs_date does not parse (null included), else ``bad_number`` when any
    metric text is present, not blank, and not a number. Every input row is judged on its
    own, so copies appear as often as they landed. No shuffle.
    """
    bad_cols = F.filter(
        F.array(*[F.when(is_bad_number(m), F.lit(m)) for m in METRICS]),
        lambda x: x.isNotNull(),
    )
    time_ok = parse_obs_time("obs_date").isNotNull()
    out = readings.select(
        "series_id", "obs_date", "batch_id", "line_no",
        F.when(~time_ok, F.lit("bad_time"))
        .when(F.size(bad_cols) > 0, F.lit("bad_number")).alias("reason"),
        F.when(~time_ok, F.array().cast("array<string>")).otherwise(bad_cols).alias("bad_columns"),
    )
    return out.where(F.col("reason").isNotNull())


def _distinct_landed(readings: DataFrame) -> DataFrame:
    """Landed rows with exact copies (same batch_id and line_no) collapsed to one."""
    return readings.dropDuplicates(["batch_id", "line_no"])


def reading_revisions(readings: DataFrame) -> DataFrame:
    """Every series and time whose delivered text changed between consecutive versions.

    Versions are ordered by loaded_at, batch_id, line_no; comparison is exact on the raw text
    (null differs from any text). The window is keyed by (series, time), which spreads even
    the largest series evenly.
    """
    rows = (_distinct_landed(readings)
            .withColumn("obs_time", parse_obs_time("obs_date"))
            .where(F.col("obs_time").isNotNull()))
    w = Window.partitionBy("series_id", "obs_time").orderBy("loaded_at", "batch_id", "line_no")
    with_prev = rows.select(
        "series_id", "obs_time", "batch_id", "loaded_at",
        F.lag("batch_id").over(w).alias("old_batch_id"),
        F.row_number().over(w).alias("version"),
        *[F.col(m) for m in METRICS],
        *[F.lag(m).over(w).alias(f"old_{m}") for m in METRICS],
    ).where(F.col("version") > 1)
    changes = F.filter(
        F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(f"old_{m}").alias("old_text"),
                     F.col(m).alias("new_text"))
            for m in METRICS
        ]),
        lambda s: ~s["old_text"].eqNullSafe(s["new_text"]),
    )
    return (with_prev
            .select("series_id", "obs_time", "old_batch_id", "batch_id", "loaded_at",
                    F.explode(changes).alias("c"))
            .select("series_id", "obs_time", F.col("c.metric").alias("metric"), "old_batch_id",
                    F.col("batch_id").alias("new_batch_id"), F.col("c.old_text").alias("old_text"),
                    F.col("c.new_text").alias("new_text"), F.col("loaded_at").alias("new_loaded_at")))


def batch_reconciliation(batches: DataFrame, readings: DataFrame) -> DataFrame:
    """Declared row count of each batch against what landed, copies counted apart."""
    per_line = readings.groupBy("batch_id", "line_no").agg(F.count(F.lit(1)).alias("n"))
    landed = per_line.groupBy("batch_id").agg(
        F.sum("n").alias("landed_rows"), F.count(F.lit(1)).alias("distinct_rows"))
    manifest = batches.select("batch_id", "declared_rows", F.lit(True).alias("_has_manifest"))
    joined = manifest.join(landed, "batch_id", "full_outer")
    landed_rows = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint")
    distinct_rows = F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("_has_manifest").isNull(), F.lit("missing_manifest"))
              .when(landed_rows == 0, F.lit("empty"))
              .when(F.col("declared_rows").isNull(), F.lit("unknown"))
              .when(F.col("declared_rows") == distinct_rows, F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return joined.select("batch_id", "declared_rows", landed_rows.alias("landed_rows"),
                         distinct_rows.alias("distinct_rows"),
                         (landed_rows - distinct_rows).alias("copies"), status.alias("status"))


def late_readings(readings: DataFrame) -> DataFrame:
    """Batches holding rows older than what their series had already received.

    A row is late when a row of its series loaded strictly earlier has a later obs_time. The
    newest time seen before each load instant is a running max over the small table of
    (series, loaded_at) maxima, joined back to the rows; no window runs over raw rows.
    """
    rows = (_distinct_landed(readings)
            .select("series_id", "batch_id", "loaded_at",
                    parse_obs_time("obs_date").alias("obs_time"))
            .where(F.col("obs_time").isNotNull()))
    per_load = rows.groupBy("series_id", "loaded_at").agg(F.max("obs_time").alias("max_time"))
    w = (Window.partitionBy("series_id").orderBy("loaded_at")
         .rowsBetween(Window.unboundedPreceding, -1))
    seen_before = per_load.select("series_id", "loaded_at",
                                  F.max("max_time").over(w).alias("seen_before"))
    flagged = rows.join(seen_before, ["series_id", "loaded_at"]).withColumn(
        "late", F.coalesce(F.col("obs_time") < F.col("seen_before"), F.lit(False)))
    per_batch = flagged.groupBy("batch_id").agg(
        F.min("series_id").alias("series_id"),
        F.count_if("late").alias("late_rows"),
        F.min(F.when(F.col("late"), F.col("obs_time"))).alias("earliest_late_time"),
        F.min("loaded_at").alias("loaded_at"),
    )
    return per_batch.where(F.col("late_rows") > 0).select(
        "batch_id", "series_id", "late_rows", "earliest_late_time", "loaded_at")
