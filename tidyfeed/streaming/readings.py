"""Streaming forms of the series jobs over reading files landing in a folder.

Readings arrive as parquet files of raw rows (every column text, as landed). Late rows for
old dates and revisions are normal, so the jobs never drop a row for lateness:

* ``start_clean_stream``: each micro-batch quarantines unparseable rows and upserts the
  rest into the cleaned-series state table (``plans.incremental.apply_rows``);
* ``start_yearly_stream``: the same upsert of current readings, then the yearly means of
  the touched series partitions are recomputed from the state and replaced;
* ``start_load_volume_stream``: a stateful streaming aggregate of landed rows per hour of
  arrival and batch; readers join the batch manifest as it stands by then.

Progress lives in the query checkpoint (in the shared folder); per-micro-batch writes are
keyed by the epoch id and replace, never append, so a restarted query that replays an epoch
leaves the same result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyfeed.operators.readings import METRICS, rejected_readings
from tidyfeed.plans.incremental import apply_rows, fold_when_due, read_current, series_part

READINGS_SCHEMA = ("series_id bigint, obs_date string, " + ", ".join(f"{m} string" for m in METRICS)
                   + ", batch_id bigint, line_no bigint, loaded_at timestamp_ntz")


def readings_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw reading rows as they land in ``landing`` (parquet files)."""
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def _overwrite_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(path, f"epoch={epoch_id}"))


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool, mode: str = "append"
           ) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_clean_stream(spark: SparkSession, landing: str, state_dir: str, quarantine: str,
                       checkpoint: str, available_now: bool = True,
                       files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the cleaned series current as reading files land; see module doc."""

    def each(batch: DataFrame, epoch_id: int) -> None:
        _overwrite_epoch(rejected_readings(batch), quarantine, epoch_id)
        apply_rows(spark, state_dir, batch, f"epoch-{epoch_id:08d}")
        fold_when_due(spark, state_dir)

    return _start(readings_stream(spark, landing, files_per_trigger), each, checkpoint, available_now)


def yearly_from_state(state: DataFrame) -> DataFrame:
    """Yearly row count and means of current (unfilled) sp500 and pe10 per series."""
    return state.groupBy("part", "series_id", F.year("obs_time").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("sp500").alias("avg_sp500"),
        F.avg("pe10").alias("avg_pe10"))


def start_yearly_stream(spark: SparkSession, landing: str, state_dir: str, out: str,
                        checkpoint: str, available_now: bool = True,
                        files_per_trigger: int | None = None) -> StreamingQuery:
    """Yearly means over current readings, updated as rows land (late rows included)."""
    def each(batch: DataFrame, epoch_id: int) -> None:
        parts = [r["p"] for r in batch.select(series_part().alias("p")).distinct().collect()]
        apply_rows(spark, state_dir, batch, f"epoch-{epoch_id:08d}")
        fold_when_due(spark, state_dir)
        yearly = yearly_from_state(read_current(spark, state_dir, parts, ["sp500", "pe10"]))
        (yearly.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(out))

    return _start(readings_stream(spark, landing, files_per_trigger), each, checkpoint, available_now)


def read_yearly(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("series_id", "year", "rows", "avg_sp500", "avg_pe10")


def start_load_volume_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                             available_now: bool = True,
                             files_per_trigger: int | None = None) -> StreamingQuery:
    """Landed rows per arrival hour and batch, as a stateful streaming aggregate.

    Each epoch writes the updated keys it emits; the latest value per key is the total.
    """
    counts = (readings_stream(spark, landing, files_per_trigger)
              .groupBy(F.date_trunc("hour", "loaded_at").alias("hour"), "batch_id")
              .agg(F.count(F.lit(1)).alias("rows")))

    def each(batch: DataFrame, epoch_id: int) -> None:
        _overwrite_epoch(batch.withColumn("epoch", F.lit(epoch_id).cast("bigint")), out, epoch_id)

    return _start(counts, each, checkpoint, available_now, mode="update")


def read_load_volume(spark: SparkSession, out: str, batches: DataFrame) -> DataFrame:
    """Rows and distinct batches per provider and hour from the emitted updates.

    ``batches`` is the manifest; the provider is null for batches that it does not have.
    """
    updates = spark.read.parquet(out)
    latest = updates.groupBy("hour", "batch_id").agg(F.max_by("rows", "epoch").alias("rows"))
    return latest.join(batches.select("batch_id", "provider"), "batch_id", "left").groupBy("provider", "hour").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count_distinct("batch_id").alias("batches"))
