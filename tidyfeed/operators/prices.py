"""Prices across time and series: inflation-adjusted values, a market-wide index, and points for line charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyfeed.operators.gaps import series_totals
from tidyfeed.operators.readings import BUCKET, METRICS, WHOLE
from tidyfeed.operators.scan import previous_two, trailing_month_sums

# Years of earnings that a cyclically adjusted price-earnings ratio looks back on.
EARNINGS_YEARS = 10
# Width of the chart in pixels.
CHART_WIDTH = 3000


def inflation_adjusted(current: DataFrame, years: int = EARNINGS_YEARS) -> DataFrame:
    """Real price, dividend and earnings of every reading in the money of its series' latest ``cpi``, and pe10.

    ``current`` is ``readings.current_readings_bucketed``. Only ``cpi`` values above 0 count; a reading without
    one takes the latest before it. ``pe10`` is the real price over the mean real earnings of the ``years``
    before the reading, itself left out. It is null where the series' earnings don't reach back so far, or
    where their mean isn't above 0.
    """
    rows = current.select("*", F.when(F.col("cpi") > 0, F.col("cpi")).alias("_cpi"))
    seen = previous_two(rows, ["_cpi"]).withColumn("_at", F.when(F.col("_cpi").isNotNull(), F.struct("obs_time", "_cpi")))
    based = series_totals(seen, {"_latest": ("max", "_at")})
    scale = F.col("_latest._cpi")
    own = F.coalesce("_cpi", "_p1__cpi")
    real = based.select("series_id", "obs_time", BUCKET,
                        *[(F.col(m) * scale / own).alias(f"real_{name}")
                          for m, name in (("sp500", "price"), ("dividend", "dividend"), ("earnings", "earnings"))])
    earned = F.col("real_earnings").isNotNull()
    past = trailing_month_sums(real, {"_sum": F.col("real_earnings"), "_n": earned.cast("bigint")}, 12 * years,
                               own=False)
    first = series_totals(real.withColumn("_earned", F.when(earned, F.col("obs_time"))), {"_first": ("min", "_earned")})
    mean = F.col("_sum") / F.when(F.col("_n") > 0, F.col("_n"))
    reaches = F.col("_first") <= F.col("obs_time") - F.make_ym_interval(F.lit(years), F.lit(0))
    return first.join(past, ["series_id", "obs_time"]).select(
        "series_id", "obs_time", "real_price", "real_dividend", "real_earnings",
        F.when(reaches & (mean > 0), F.col("real_price") / mean).alias("pe10"))


def composite_index(current: DataFrame, start: float = 100.0) -> DataFrame:
    """One index of all series' prices per calendar month, from the first month with a price to the last.

    A series counts in a month if it also has a price (its mean ``sp500`` above 0) in the month before. The
    index moves by the plain mean of their ratios, so a series' own price level has no weight, and stays where no
    series counts. Only the last step, over one row per calendar month, is done in one place.
    """
    prices = current.where(F.col("sp500") > 0).groupBy("series_id", F.trunc("obs_time", "month").alias("month")).agg(
        F.avg("sp500").alias("price"))
    w = Window.partitionBy("series_id").orderBy("month")
    follows = F.lag("month").over(w) == F.add_months("month", -1)
    ratios = prices.select("month", F.when(follows, F.col("price") / F.lag("price").over(w)).alias("ratio"))
    moves = ratios.groupBy("month").agg(F.count("ratio").alias("series_count"), F.avg("ratio").alias("mean_ratio"))
    until = F.coalesce(F.add_months(F.lead("month").over(Window.orderBy("month")), -1), F.col("month"))
    spread = moves.withColumn("_until", until).select(
        "series_count", "mean_ratio", F.posexplode(F.sequence("month", "_until", F.expr("interval 1 month"))).alias("_i", "month"))
    present = F.col("_i") == 0
    every = spread.select("month", F.when(present, F.col("series_count")).otherwise(0).alias("series_count"),
                          F.when(present, F.col("mean_ratio")).alias("mean_ratio"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return every.withColumn("index_value", start * F.coalesce(F.product("mean_ratio").over(so_far), F.lit(1.0)))


def _seconds(time: Column) -> Column:
    """Seconds of a time without zone since 1970; readings have no finer times."""
    return (F.unix_date(F.to_date(time)) * F.lit(86400).cast("bigint") + F.hour(time) * 3600 + F.minute(time) * 60
            + F.second(time))


def chart_line_points(cleaned: DataFrame, width: int = CHART_WIDTH, metrics: Sequence[str] = METRICS) -> DataFrame:
    """The readings that a line chart ``width`` pixels wide needs to look as if it had all of them.

    Of a series' values that fall on one pixel, the earliest, latest, lowest and highest are kept (the first
    of equal ones). ``cleaned`` needs the bucket column. Series in one piece are thinned where their rows are. Of
    long series the rows of a pixel combine before they move, so any length ends as at most ``width`` groups.
    """
    at = cleaned.withColumn("_s", _seconds(F.col("obs_time")))
    spans = series_totals(at, {"_from": ("min", "_s"), "_to": ("max", "_s")})
    pixel = F.expr(f"least({width - 1}, coalesce(({width} * (_s - _from)) div nullif(_to - _from, 0), 0))")

    def kept(m: str) -> Column:
        there, value = F.col(m).isNotNull(), F.col(m).alias("value")
        by_time, by_value = F.when(there, F.struct("obs_time", value)), F.when(there, F.struct(value, "obs_time"))
        falling = F.when(there, F.struct((-F.col(m)).alias("down"), "obs_time", value))
        ends = [F.min(by_time), F.max(by_time), F.min(by_value), F.min(falling)]
        points = F.array(*[F.struct(F.lit(m).alias("metric"), e["obs_time"].alias("obs_time"), e["value"].alias("value"))
                           for e in ends])
        return F.array_distinct(points).alias(m)

    def pixels(rows: DataFrame, *keys: str) -> DataFrame:
        kept_here = rows.groupBy(*keys, pixel.cast("bigint").alias("pixel")).agg(*[kept(m) for m in metrics])
        return kept_here.select("series_id", "pixel", F.explode(F.concat(*metrics)).alias("p"))

    short = pixels(spans.where(F.col(BUCKET) == WHOLE), "series_id", BUCKET)
    points = short.unionByName(pixels(spans.where(F.col(BUCKET) != WHOLE), "series_id")).where("p.obs_time is not null")
    return points.select("series_id", "p.metric", "p.obs_time", "pixel", "p.value")
