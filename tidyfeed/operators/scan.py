"""Ordered scans over long series, split so that no series lands whole in one task.

A window ``partitionBy(series).orderBy(time)`` sends every row of a series to one task; a
single series holding a third of the data then becomes one huge straggler. These scans cut
each long series into time buckets (see ``readings.deal_by_series``) and work in two levels:

1. a small per-bucket table (one row per series and bucket) carries what a bucket
   contributes: row count, sums, last readings;
2. an exclusive prefix over that table (a window per series over buckets, not rows) gives
   what all earlier buckets contribute, and is joined back to the rows;
3. a window per (series, bucket) finishes the scan inside each bucket.

The input must hold the bucket column and should be hash-partitioned by (series, bucket);
``readings.current_readings_bucketed`` produces exactly that, so the row-level steps run
without another shuffle of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidyfeed.operators.readings import BUCKET, WHOLE, time_bucket


def _add(prefix: Column, local: Column) -> Column:
    """Combine an earlier-buckets total with an in-bucket total; null only if both are."""
    return F.coalesce(prefix + local, prefix, local)


def running_sums(df: DataFrame, values: Mapping[str, Column], by: Sequence[str] = ("series_id",),
                 order: str = "obs_time", serial: str | None = "serial", own: bool = True) -> DataFrame:
    """Add ``serial`` (row number within ``by`` ordered by ``order``, from 1) and, for each
    name in ``values``, the running sum of that expression from the first row to this one,
    nulls skipped, null while nothing has been seen. ``order`` must be unique within ``by``.
    Without ``own``, sums end at the row before.
    """
    by = list(by)
    keys = [*by, BUCKET]
    names = list(values)
    per_bucket = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_bn"),
        *[F.sum(values[n]).alias(f"_bs_{n}") for n in names])
    before = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(
        *keys,
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_pn"),
        *[F.sum(f"_bs_{n}").over(before).alias(f"_ps_{n}") for n in names])
    rows = df.join(prefix, keys)
    w = Window.partitionBy(*keys).orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    local = rows.withColumns({
        **({serial: F.col("_pn") + F.row_number().over(w)} if serial else {}),
        **{f"_ls_{n}": F.sum(values[n]).over(upto) for n in names},
    })
    out = local.withColumns({n: _add(F.col(f"_ps_{n}"), F.col(f"_ls_{n}")) for n in names})
    return out.drop("_pn", *[f"_ps_{n}" for n in names], *[f"_ls_{n}" for n in names])


def last_two(metric: str, window: WindowSpec) -> tuple[Column, Column]:
    """The pair (a, b) that a row adds, of its own value of ``metric`` and the one before it, and then
    how to look up the latest such pair before a row. ``window`` orders the rows of a group."""
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    pair = F.when(F.col(metric).isNotNull(), F.struct(F.col(metric).alias("a"), F.last(metric, ignorenulls=True).over(before).alias("b")))
    return pair, F.last(f"_pr_{metric}", ignorenulls=True).over(before)


def previous_two(df: DataFrame, metrics: Sequence[str], by: Sequence[str] = ("series_id",),
                 order: str = "obs_time") -> DataFrame:
    """For each metric ``m`` add ``_p1_m`` and ``_p2_m``: the latest and second-latest non-null
    values of ``m`` at earlier rows of the same ``by`` group (null where there are fewer).
    """
    by = list(by)
    keys = [*by, BUCKET]
    w = Window.partitionBy(*keys).orderBy(order)
    # At each reading: the reading and the reading before it inside the bucket.
    stage1 = df.withColumns({f"_pr_{m}": last_two(m, w)[0] for m in metrics})
    # At each row: the latest such pair strictly before it inside the bucket.
    stage2 = stage1.withColumns({f"_lp_{m}": last_two(m, w)[1] for m in metrics})

    # Per bucket: its last reading and the one before (within the bucket).
    per_bucket = stage1.groupBy(*keys).agg(*[
        F.max_by(f"_pr_{m}", F.when(F.col(m).isNotNull(), F.col(order))).alias(f"_bl_{m}")
        for m in metrics
    ])
    bw = Window.partitionBy(*by).orderBy(BUCKET)
    bbefore = bw.rowsBetween(Window.unboundedPreceding, -1)
    # Per bucket: (last reading, second-last reading) counting all earlier buckets too.
    with_pair = per_bucket.select(*keys, *[
        F.when(F.col(f"_bl_{m}").isNotNull(),
               F.struct(F.col(f"_bl_{m}.a").alias("a"),
                        F.coalesce(F.col(f"_bl_{m}.b"),
                                   F.last(F.col(f"_bl_{m}.a"), ignorenulls=True).over(bbefore)
                                   ).alias("b"))).alias(f"_bp_{m}")
        for m in metrics
    ])
    carry = with_pair.select(*keys, *[
        F.last(f"_bp_{m}", ignorenulls=True).over(bbefore).alias(f"_c_{m}") for m in metrics
    ])

    joined = stage2.join(carry, keys)
    cols = {}
    for m in metrics:
        local, c = F.col(f"_lp_{m}"), F.col(f"_c_{m}")
        cols[f"_p1_{m}"] = F.coalesce(local["a"], c["a"])
        cols[f"_p2_{m}"] = F.when(local["a"].isNotNull(), F.coalesce(local["b"], c["a"])).otherwise(c["b"])
    out = joined.withColumns(cols)
    return out.drop(*[f"_pr_{m}" for m in metrics], *[f"_lp_{m}" for m in metrics],
                    *[f"_c_{m}" for m in metrics])


def trailing_totals(df: DataFrame, values: Mapping[str, Column], days: int,
                    by: Sequence[str] = ("series_id",), order: str = "obs_time",
                    count: str = "window_rows") -> DataFrame:
    """For each row, totals of ``values`` over the rows of its group in the last ``days`` days: those
    whose ``order`` lies after its own less ``days``, and not after its own.

    Totals are differences of two running totals, so pass DECIMAL values to keep them exact. A series in
    one piece has both in one window, where its rows already are; only long series look them up.
    """
    by, names = list(by), list(values)
    kept = [c for c in df.columns if c != BUCKET]
    seconds = (F.unix_date(F.to_date(order)).cast("bigint") * 86400 + F.hour(order) * 3600 + F.minute(order) * 60
               + F.second(order))
    w = Window.partitionBy(*by, BUCKET).orderBy("_at")
    now, gone = w.rowsBetween(Window.unboundedPreceding, 0), w.rangeBetween(Window.unboundedPreceding, -days * 86400)

    def within(value: Column) -> Column:
        return F.sum(value).over(now) - F.coalesce(F.sum(value).over(gone), F.lit(0))

    short = df.where(F.col(BUCKET) == WHOLE).withColumn("_at", seconds).select(
        *kept, within(F.lit(1)).alias(count), *[within(values[n]).alias(n) for n in names])
    start = F.col(order) - F.make_dt_interval(F.lit(days))
    return short.unionByName(_long_trailing_totals(df.where(F.col(BUCKET) != WHOLE), values, start, by, order, count))


def _long_trailing_totals(df: DataFrame, values: Mapping[str, Column], start: Column, by: Sequence[str],
                          order: str, count: str) -> DataFrame:
    """``trailing_totals`` of series cut into buckets, over (start, own order].

    Totals are differences of inclusive running totals: R(own row) - R(start), where R(start)
    is the running total at the latest row at or before ``start``. That as-of lookup runs
    without a per-series window over rows: each row becomes a probe, carrying itself, sent to
    the bucket holding ``start``; probes and rows of a bucket meet in one (series, bucket)
    window, and probes whose bucket has no earlier row take the total of all earlier buckets
    from the small bucket table. The output rows are the probes, so rows are never joined
    back.
    """
    by = list(by)
    keys = [*by, BUCKET]
    names = list(values)
    run = running_sums(df.withColumn("_start", start), values, by, order, serial="_serial")
    own = [c for c in run.columns if c not in (BUCKET, "_start")]
    tot = F.struct(F.col("_serial").alias("n"), *[F.col(n).alias(n) for n in names])
    tot_type = run.select(tot.alias("t")).schema["t"].dataType
    row_type = run.select(F.struct(*own).alias("r")).schema["r"].dataType

    data = run.select(*keys, F.col(order).alias("_k"), F.lit(1).alias("_probe"),
                      tot.alias("_tot"), F.lit(None).cast(row_type).alias("_row"))
    probes = run.select(*by, time_bucket(F.col("_start")).alias(BUCKET), F.col("_start").alias("_k"),
                        F.lit(2).alias("_probe"), F.lit(None).cast(tot_type).alias("_tot"),
                        F.struct(*own).alias("_row"))
    w = Window.partitionBy(*keys).orderBy("_k", "_probe").rowsBetween(Window.unboundedPreceding, 0)
    in_bucket = (data.unionByName(probes)
                 .withColumn("_hit", F.last("_tot", ignorenulls=True).over(w))
                 .where(F.col("_probe") == 2)
                 .select(*keys, "_row", "_hit"))

    # Totals through the end of every bucket, looked up for the probes' buckets.
    ends = run.groupBy(*keys).agg(F.max_by(tot, F.col(order)).alias("_end"))
    asked = run.select(*by, time_bucket(F.col("_start")).alias(BUCKET)).distinct()
    bw = Window.partitionBy(*by).orderBy(BUCKET, "_probe").rowsBetween(Window.unboundedPreceding, -1)
    before = (ends.withColumn("_probe", F.lit(2))
              .unionByName(asked.withColumn("_probe", F.lit(1))
                           .withColumn("_end", F.lit(None).cast(tot_type)))
              .withColumn("_prior", F.last("_end", ignorenulls=True).over(bw))
              .where(F.col("_probe") == 1)
              .select(*keys, "_prior"))

    at_start = in_bucket.join(before, keys, "left").select(
        "_row", F.coalesce(F.col("_hit"), F.col("_prior")).alias("_s"))
    return at_start.select(
        *[F.col(f"_row.{c}").alias(c) for c in own if c != "_serial" and c not in names],
        (F.col("_row._serial") - F.coalesce(F.col("_s.n"), F.lit(0))).alias(count),
        *[(F.col(f"_row.{n}") - F.coalesce(F.col(f"_s.{n}"), F.lit(0))).alias(n) for n in names])


def trailing_month_sums(df: DataFrame, values: Mapping[str, Column], months: int, by: Sequence[str] = ("series_id",),
                        order: str = "obs_time", own: bool = True) -> DataFrame:
    """For each row, sums of ``values`` over the rows of its group in the last ``months`` calendar months:
    those whose ``order`` lies after its own less ``months``, and not after its own. Nulls add nothing.
    Without ``own``, the row itself is left out and one at the very start of the window counts.

    Nothing is subtracted, so a huge value leaves no trace once it is out of the window. Returns ``by``,
    ``order`` and the sums. Series in one piece (see ``readings.deal_by_series``) are summed where they are.
    """
    if BUCKET not in df.columns:
        return _long_trailing_month_sums(df, values, months, by, order, own)
    short = _short_trailing_month_sums(df.where(F.col(BUCKET) == WHOLE), values, months, by, order, own)
    return short.unionByName(_long_trailing_month_sums(df.where(F.col(BUCKET) != WHOLE), values, months, by, order, own))


def _short_trailing_month_sums(df: DataFrame, values: Mapping[str, Column], months: int, by: Sequence[str],
                               order: str, own: bool) -> DataFrame:
    """``trailing_month_sums`` of series in one piece, without moving rows.

    Time is cut into spans as long as the window, so a window is the start of the row's own span and the end of
    the span before. For the end each row is asked once more in that span, with what it has so far.
    """
    by, names = list(by), list(values)
    keys = [*by, BUCKET, "_span"]
    rows = df.select(*by, BUCKET, order, F.floor((F.year(order) * 12 + F.month(order)) / months).alias("_span"),
                     *[F.coalesce(values[n], F.lit(0)).alias(n) for n in names])
    so_far = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    mine = F.struct(order, *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in names])
    twice = rows.withColumn("_mine", mine).withColumn("_is_row", F.explode(F.array(F.lit(1), F.lit(0))))
    is_row = F.col("_is_row") == 1
    asked = twice.select(
        *by, BUCKET, "_is_row", (F.col("_span") + F.col("_is_row") - 1).alias("_span"),
        F.when(is_row, F.col(order)).otherwise(F.col(order) - F.make_ym_interval(F.lit(0), F.lit(months))).alias("_at"),
        F.when(~is_row, F.col("_mine")).alias("_own"), *[F.when(is_row, F.col(n)).otherwise(0).alias(n) for n in names])
    after = Window.partitionBy(*keys).orderBy(F.desc("_at"), "_is_row" if own else F.desc("_is_row")).rowsBetween(
        Window.unboundedPreceding, 0)
    met = asked.select(*by, "_own", *[F.sum(n).over(after).alias(n) for n in names])
    return met.where("_own is not null").select(*by, f"_own.{order}", *[(F.col(f"_own.{n}") + F.col(n)).alias(n) for n in names])


def _long_trailing_month_sums(df: DataFrame, values: Mapping[str, Column], months: int, by: Sequence[str],
                              order: str, own: bool) -> DataFrame:
    """``trailing_month_sums`` of series of any length. A sum has three
    parts: the rows since the start of the row's own month; the whole months before, from a table with a
    row per month; and the end of the month in which the window starts. For the last part each row goes to
    that month with what it has so far, and meets its rows there.
    """
    by, names = list(by), list(values)
    keys = [*by, "_month"]
    rows = df.select(*by, order, (F.year(order) * 12 + F.month(order)).alias("_month"),
                     *[F.coalesce(values[n], F.lit(0)).alias(n) for n in names]).repartition(*keys)
    so_far = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    between = Window.partitionBy(*by).orderBy("_month").rangeBetween(1 - months, -1)
    whole = rows.groupBy(*keys).agg(*[F.sum(n).alias(n) for n in names]).select(
        *keys, *[F.coalesce(F.sum(n).over(between), F.lit(0)).alias(f"_w_{n}") for n in names])
    sums = [F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in names]
    probes = rows.select(*keys, order, *sums).join(whole, keys).select(
        *by, (F.col("_month") - months).alias("_month"),
        (F.col(order) - F.make_ym_interval(F.lit(0), F.lit(months))).alias("_at"), F.lit(0).alias("_is_row"),
        F.struct(order, *[(F.col(n) + F.col(f"_w_{n}")).alias(n) for n in names]).alias("_own"),
        *[F.lit(0).cast(rows.schema[n].dataType).alias(n) for n in names])
    there = rows.select(*keys, F.col(order).alias("_at"), F.lit(1).alias("_is_row"),
                        F.lit(None).cast(probes.schema["_own"].dataType).alias("_own"), *names)
    # From the end of the month back: whoever comes first decides whether a row at the very start counts.
    after = Window.partitionBy(*keys).orderBy(F.desc("_at"), "_is_row" if own else F.desc("_is_row")).rowsBetween(Window.unboundedPreceding, 0)
    met = probes.unionByName(there).select(*by, "_own", *[F.sum(n).over(after).alias(n) for n in names])
    return met.where("_own is not null").select(*by, f"_own.{order}", *[(F.col(f"_own.{n}") + F.col(n)).alias(n) for n in names])
