"""Validate delivered files as they land.

The delivered-files manifest arrives as a stream of rows (parquet files landing in a
folder); each micro-batch judges its files with the batch validation stages. Lines and
contracts are read anew for every micro-batch, so files and contract versions that land while
the stream runs are seen; of the lines, only those of the arrived files are taken. A verdict
depends only on its own file, so judging files in any grouping gives the batch job's result.
Verdicts and the error findings of passed files are written per epoch with replace
semantics, so a replayed epoch after a restart emits each verdict once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyfeed.plans.feeds import FeedRun
from tidyfeed.sources.tables import read_table

FILES_SCHEMA = ("file_id bigint, feed_name string, file_name string, "
                "delivered_at timestamp_ntz, business_date date")


def start_verdict_stream(spark: SparkSession, landing: str, base: str, out: str, log_path: str,
                         checkpoint: str, available_now: bool = True,
                         files_per_trigger: int | None = None) -> StreamingQuery:
    """Judge the files whose manifest rows land in ``landing``; ``base`` holds the landed
    ``feed_lines`` and ``feed_contracts`` tables. A file's lines must land before its manifest row."""
    reader = spark.readStream.schema(FILES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = reader.parquet(landing)

    def each(batch: DataFrame, epoch_id: int) -> None:
        arrived = batch.dropDuplicates(["file_id"]).persist()
        # The range of ids lets the scan skip row groups before the join sorts out the rest.
        low, high = arrived.agg(F.min("file_id"), F.max("file_id")).first()
        lines = read_table(spark, base, "feed_lines").where(F.col("file_id").between(low, high))
        run = FeedRun(spark, base, files=arrived, lines=lines.join(arrived.select("file_id"), "file_id", "left_semi"))
        run.verdicts.write.mode("overwrite").parquet(os.path.join(out, f"epoch={epoch_id}"))
        errors = run.findings().where(F.col("severity") == "error").withColumn(
            "epoch", F.lit(epoch_id).cast("bigint"))
        errors.write.mode("overwrite").parquet(os.path.join(log_path, f"epoch={epoch_id}"))
        arrived.unpersist()

    writer = files.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_verdicts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).drop("epoch")
