"""Reading landed tables and CSV folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One landed table, stored as ``<base>/<name>.parquet``.

    Parquet keeps column pruning and filter pushdown available to every job.
    """
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV file or folder with every column read as text; an empty field is null."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def sized_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The count is run on the (small, dimension-like) input; beyond the bound the frame is
    returned unmarked, so Spark plans a shuffle join and AQE may still pick a broadcast at
    run time from measured sizes.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
