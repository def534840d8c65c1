"""Coverage of series: what each series holds, which months it lacks, intraday daily bars.

Raw rows are always reduced before they meet the series catalog: readings are aggregated
per (series, month) or (series, day) with map-side partial aggregation first, so the one
very large series never lands whole in one task, and only then joined to the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyfeed.sources.tables import sized_broadcast


def series_coverage(series: DataFrame, current: DataFrame) -> DataFrame:
    """Per catalog series: rows, time span, null shares of sp500 and pe10, last load."""
    per = current.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("obs_time").alias("first_time"),
        F.max("obs_time").alias("last_time"),
        F.count_if(F.col("sp500").isNull()).alias("_sp_nulls"),
        F.count_if(F.col("pe10").isNull()).alias("_pe_nulls"),
        F.max("loaded_at").alias("last_loaded_at"))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return series.select("series_id", "series_code", "frequency").join(per, "series_id", "left").select(
        "series_id", "series_code", "frequency", rows.alias("rows"), "first_time", "last_time",
        F.when(rows > 0, F.col("_sp_nulls") / rows).alias("sp500_null_share"),
        F.when(rows > 0, F.col("_pe_nulls") / rows).alias("pe10_null_share"),
        "last_loaded_at")


def missing_months(series: DataFrame, current: DataFrame, frequency: str = "monthly") -> DataFrame:
    """Calendar months absent from series of ``frequency`` between their first and last reading."""
    months = current.select("series_id", F.trunc(F.to_date("obs_time"), "month").alias("month")).distinct()
    monthly = series.where(F.col("frequency") == frequency).select("series_id")
    present = months.join(monthly, "series_id", "left_semi")
    span = present.groupBy("series_id").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    every = span.select("series_id", F.explode(
        F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return every.join(present, ["series_id", "month"], "left_anti")


def intraday_daily_summary(series: DataFrame, current: DataFrame,
                           frequency: str = "intraday") -> DataFrame:
    """Open, close, high, low of sp500 and bar count per intraday series and calendar day.

    The intraday catalog rows are few and fixed, so they are broadcast (behind a size check)
    and the rows are filtered map-side; the day aggregate combines partially per task.
    """
    intraday = sized_broadcast(series.where(F.col("frequency") == frequency).select("series_id"))
    rows = current.join(intraday, "series_id", "left_semi")
    t = F.when(F.col("sp500").isNotNull(), F.col("obs_time"))
    daily = rows.groupBy("series_id", F.to_date("obs_time").alias("day")).agg(
        F.min_by("sp500", t).alias("open"), F.max_by("sp500", t).alias("close"),
        F.max("sp500").alias("high"), F.min("sp500").alias("low"),
        F.count(F.lit(1)).alias("bars"), F.count("sp500").alias("_n"))
    return daily.where(F.col("_n") > 0).drop("_n")
