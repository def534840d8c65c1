"""CSV records rebuilt from the physical lines of delivered files.

Files land as one row per physical line. A quoted cell may hold a line break, so a record
can span lines: a line continues the previous record while a quoted cell is open. Each line
either settles that state or keeps or flips it, so windows can follow it through a file. Everything is keyed by file: one hash partitioning by ``file_id``
serves the de-duplication, the line window and the record assembly, so the lines shuffle
once. A file is bounded by what one sender wrote; a feed that sends many files spreads over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyfeed.functions.text import csv_cells, leaves_cell_open, nonempty_count


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Lines partitioned by file, with double landings (same file and line number) collapsed.

    Copies follow each other in the order that the records need anyway, so they cost no sort of their own.
    """
    w = Window.partitionBy("file_id").orderBy("line_no")
    seen = lines.repartition("file_id").withColumns({"_nth": F.row_number().over(w), "_last": F.lag("line_no").over(w)})
    return seen.where((F.col("_nth") == 1) | ~F.col("line_no").eqNullSafe(F.col("_last"))).drop("_nth", "_last")


def file_records(lines: DataFrame) -> DataFrame:
    """One row per CSV record: file_id, pos (1-based), cells, width, nonempty.

    A blank line is a record with no cells; files without lines give no rows.
    """
    closed, opened = leaves_cell_open("line", False), leaves_cell_open("line", True)
    uniq = distinct_lines(lines).select("file_id", "line_no", "line", closed.alias("_closed"), opened.alias("_opened"))
    w = Window.partitionBy("file_id").orderBy("line_no")
    earlier, upto = w.rowsBetween(Window.unboundedPreceding, -1), w.rowsBetween(Window.unboundedPreceding, 0)
    # Open before a line: as the last settling line left it, flipped by each flipping line since.
    flips = F.sum((F.col("_closed") & ~F.col("_opened")).cast("int"))
    states = uniq.withColumn("_flips", flips.over(upto)).withColumn(
        "_settled", F.when(F.col("_closed") == F.col("_opened"), F.struct(F.col("_closed").cast("int").alias("open"), "_flips")))
    last = F.last("_settled", ignorenulls=True).over(earlier)
    before = F.coalesce(F.lag("_flips").over(w), F.lit(0)) + F.coalesce(last["open"] - last["_flips"], F.lit(0))
    starts = states.withColumn("_start", before % 2 == 0)
    numbered = starts.select(
        "file_id", "line_no", "line", "_start", F.sum(F.col("_start").cast("int")).over(upto).cast("bigint").alias("pos"),
        (~F.lead("_start").over(w)).alias("_goes_on"))
    # Only the lines of records that span several are gathered; nearly all records are one line.
    whole = Window.partitionBy("file_id", "pos").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    gathered = F.collect_list(F.when(~F.col("_start") | F.col("_goes_on"), F.col("line"))).over(whole)
    records = numbered.withColumn("_lines", gathered).where("_start").select(
        "file_id", "pos", F.when(F.size("_lines") > 0, F.array_join("_lines", "\n"))
        .otherwise(F.coalesce("line", F.lit(""))).alias("_text"))
    cells = records.select("file_id", "pos", csv_cells("_text").alias("cells"))
    return cells.select("file_id", "pos", "cells", F.size("cells").cast("bigint").alias("width"),
                        nonempty_count("cells").cast("bigint").alias("nonempty"))
