"""Python functions on Arrow batches inside tasks, with this package available to them."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package's source to the executors, once per application."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        parent, name = os.path.split(package)
        folder = tempfile.mkdtemp(prefix=f"{name}-source-")
        copy = shutil.copytree(package, os.path.join(folder, "source", name),
                               ignore=shutil.ignore_patterns("__pycache__"))
        context.addPyFile(shutil.make_archive(os.path.join(folder, name), "zip", os.path.dirname(copy), name))
        _shipped.add(context.applicationId)


#: What this worker process keeps for the tasks of one step, as functions that let go of it.
_kept: list[Callable[[], None]] = []
_step = ""


def keep_for_step(release: Callable[[], None]) -> None:
    """Call ``release`` when this worker gets a task of another step.

    Spark's worker processes outlive a step, and what they hold adds up over a long job.
    """
    _kept.append(release)


def start_step(step: str) -> None:
    """Let go of what tasks of other steps left in this worker."""
    global _step
    if step != _step:
        while _kept:
            _kept.pop()()
        pa.default_memory_pool().release_unused()
        _step = step


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` for functions that use this package's modules."""
    ship_package(df.sparkSession)
    step = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_step(step)
        yield from function(batches)

    return df.mapInArrow(run, schema)
