"""Builders of small landed tables for tests."""

from __future__ import annotations

import contextlib
import datetime as dt

from pyspark.sql import SparkSession

from tidyfeed.operators.readings import METRICS

READINGS_SCHEMA = ("series_id long, obs_date string, " + ", ".join(f"{m} string" for m in METRICS)
                   + ", batch_id long, line_no long, loaded_at timestamp_ntz")


def readings_frame(spark: SparkSession, rows: list[dict]):
    """Raw readings from dicts; missing metric keys are null, numbers become text."""
    out = []
    for i, r in enumerate(rows):
        out.append((
            r.get("series_id", 1), r["obs_date"],
            *[None if r.get(m) is None else str(r[m]) for m in METRICS],
            r.get("batch_id", 1), r.get("line_no", i + 2),
            r.get("loaded_at", dt.datetime(2024, 1, 1)),
        ))
    return spark.createDataFrame(out, READINGS_SCHEMA)


@contextlib.contextmanager
def settings(spark: SparkSession, **conf):
    """Set session settings for the duration of a block, then restore them."""
    old = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
