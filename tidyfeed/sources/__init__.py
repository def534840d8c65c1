"""Readers and writers: landed tables, CSV folders, the validation log and chart feeds."""

from tidyfeed.sources.tables import csv_scan, read_table, sized_broadcast
from tidyfeed.sources.sinks import (
    append_validation_log,
    chart_feed_sink,
    csv_sink,
    write_partitioned,
)

__all__ = [
    "append_validation_log",
    "chart_feed_sink",
    "csv_scan",
    "csv_sink",
    "read_table",
    "sized_broadcast",
    "write_partitioned",
]
