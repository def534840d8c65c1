"""Writing results: CSV folders, chart feeds, partitioned tables and the validation log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def csv_sink(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write a headered CSV folder; by default fail if the target exists."""
    df.write.mode(mode).option("header", True).csv(path)


def chart_feed_sink(df: DataFrame, path: str, fmt: str = "json", mode: str = "error") -> None:
    """Write a long (x, series, value) table for a charting tool as JSON lines or headered CSV."""
    writer = df.write.mode(mode)
    if fmt == "json":
        writer.json(path)
    elif fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        raise ValueError(f"unknown chart feed format {fmt!r}")


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write a parquet table partitioned by ``partition_cols``, replacing only the partitions
    present in ``df``: reloading the same input leaves the table unchanged."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def _flatten_for_log(df: DataFrame) -> DataFrame:
    """Maps become arrays of (key, value) entries so the log stays readable by any engine."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.MapType):
            cols.append(F.map_entries(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def append_validation_log(report: DataFrame, path: str, run_id: str | Column) -> None:
    """Append log rows to the parquet validation log, tagged with the ``run_id`` they belong to.

    The whole run is one append (one write per run, not per finding); earlier runs are kept. With a
    column as ``run_id`` the rows of many runs go in one append.
    """
    (_flatten_for_log(report)
     .withColumn("run_id", F.lit(run_id))
     .withColumn("logged_at", F.current_timestamp())
     .hint("rebalance", F.col("run_id"))
     .write.mode("append").partitionBy("run_id").parquet(path))


def read_validation_log(report: DataFrame, path: str, run_id: str | None = None) -> DataFrame:
    """The rows of one run as the log holds them, with the columns of ``report``; without ``run_id``
    those of all runs, with their ids."""
    fields = _flatten_for_log(report).schema.fields
    schema = T.StructType([*fields, T.StructField("run_id", T.StringType())])
    written = report.sparkSession.read.schema(schema).parquet(path)
    written = written if run_id is None else written.where(F.col("run_id") == run_id)
    return written.select(*["run_id"] * (run_id is None), *[
        F.map_from_entries(f.name).alias(f.name) if isinstance(f.dataType, T.MapType) else f.name
        for f in report.schema.fields])
