"""Intermediate tables of a run, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidyfeed.session import run_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and read it back.

    Later steps reread files instead of repeating the work, also when executors are lost.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
