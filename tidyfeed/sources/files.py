"""Reading delivered files straight from storage: listings, physical lines and contracts.

Landed tables already hold one row per physical line; these readers produce the same shape
from a folder of CSV files, so the validation stages run unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def normal_path(path_col):
    """A path with its scheme separator in one form (listings write ``file:///x`` where
    scan metadata writes ``file:/x``)."""
    return F.regexp_replace(path_col, r"^([A-Za-z][A-Za-z0-9+.-]*):/+", "$1:/")


def file_id_of(path_col) -> object:
    """A stable 64-bit id for a file path."""
    return F.xxhash64(normal_path(path_col))


def list_files(spark: SparkSession, path: str, feed_name: str, glob: str = "*.csv") -> DataFrame:
    """One row per file under ``path``, in the landed ``feed_files`` shape.

    Zero-byte files yield no rows from any content reader, so the list comes from the
    relation's file listing (metadata only); modification times come from a distributed
    ``binaryFile`` listing that reads no content (a zero-byte file takes the listing time).
    """
    reader = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    paths = reader.text(path).inputFiles()
    listed = spark.createDataFrame([(p,) for p in paths], "path string")
    stamped = reader.format("binaryFile").load(path).select("path", "modificationTime")
    listed = listed.select(normal_path(F.col("path")).alias("path"))
    stamped = stamped.select(normal_path(F.col("path")).alias("path"), "modificationTime")
    return listed.join(stamped, "path", "left").select(
        file_id_of(F.col("path")).alias("file_id"), F.lit(feed_name).alias("feed_name"),
        F.col("path").alias("file_name"),
        F.coalesce(F.col("modificationTime"), F.current_timestamp()).cast("timestamp_ntz")
        .alias("delivered_at"),
        F.lit(None).cast("date").alias("business_date"))


def read_lines(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Physical lines of every file under ``path`` with 1-based line numbers, in the landed
    ``feed_lines`` shape. Line order comes from the split offset and the row position within
    the split; the numbering window runs per file."""
    text = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
            .text(path))
    raw = text.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"))
    w = Window.partitionBy("_path").orderBy("_start", "_pos")
    return raw.select(file_id_of(F.col("_path")).alias("file_id"),
                      F.row_number().over(w).cast("bigint").alias("line_no"), "line")


def contract_scan(spark: SparkSession, path: str, feed_name: str, version: int = 1,
                  valid_from: str = "1900-01-01 00:00:00") -> DataFrame:
    """A contract file read whole as text, in the landed ``feed_contracts`` shape; it is
    parsed later as data (``contracts.parse_contracts``), never evaluated."""
    text = spark.read.text(path, wholetext=True)
    return text.select(
        F.lit(1).cast("bigint").alias("contract_id"), F.lit(feed_name).alias("feed_name"),
        F.lit(version).cast("int").alias("version"),
        F.lit(valid_from).cast("timestamp_ntz").alias("valid_from"),
        F.col("value").alias("config_text"))
