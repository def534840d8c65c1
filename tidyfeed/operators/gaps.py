"""Gap filling and gap audits for metric series.

All fills keep every row and every observed value; they differ in what a gap becomes:

* ``fill_running_mean``: the cleaning job's rule. A null at row i becomes S / i, where S sums
  the series' observed values in rows 1..i and i counts rows, nulls included. Fills never
  feed later fills and leading gaps stay null.
* ``fill_constant``: a literal per column (the cleaning job gives pe10 16.851).
* ``fill_series_mean``: the series' mean of observed values.
* ``fill_prev2_mean``: the mean of the two latest observed values before the row.
* ``fill_prev2_recursive``: the mean of the two previous values, filled ones included.

Inputs are current readings with the bucket column (``readings.current_readings_bucketed``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyfeed.operators import recurrence
from tidyfeed.operators.readings import BUCKET, METRICS
from tidyfeed.operators.scan import last_two, previous_two, running_sums

# The value the cleaning job gives a missing pe10: the printed mean of the original series.
PE10_FILL = 16.851
# Metrics that the cleaning job fills with the running mean (all but pe10).
RUNNING_FILL_METRICS = [m for m in METRICS if m != "pe10"]


def fill_constant(df: DataFrame, values: Mapping[str, float]) -> DataFrame:
    """Replace nulls with a literal per column; pass numbers (a string skips double columns)."""
    return df.na.fill({k: float(v) for k, v in values.items()})


def fill_running_mean(df: DataFrame, metrics: Sequence[str] = RUNNING_FILL_METRICS,
                      by: Sequence[str] = ("series_id",), order: str = "obs_time") -> DataFrame:
    """A null at row i becomes (sum of observed values in rows 1..i) / i; see module doc."""
    scanned = running_sums(df, {f"_run_{m}": F.col(m) for m in metrics}, by, order, serial="_serial")
    filled = scanned.withColumns({
        m: F.coalesce(F.col(m), F.col(f"_run_{m}") / F.col("_serial")) for m in metrics
    })
    return filled.drop("_serial", *[f"_run_{m}" for m in metrics])


def clean_series(current: DataFrame, by: Sequence[str] = ("series_id",),
                 order: str = "obs_time") -> DataFrame:
    """The cleaning job's fill: running-mean fill of eight metrics, pe10 to 16.851."""
    return fill_constant(fill_running_mean(current, RUNNING_FILL_METRICS, by, order),
                         {"pe10": PE10_FILL})


def filled_values(current: DataFrame) -> DataFrame:
    """Every missing metric value of the current readings with what the cleaning job puts there.

    ``current`` holds the delivered texts too (``readings.current_readings_bucketed(texts=True)``).
    One row per gap: ``raw_text`` as delivered (null, or text that is no number), ``filled_value``
    (null where the gap stays) and the ``rule``. A row carries its gaps through the fill as one short
    list, so nothing is joined back to the readings.
    """
    gap = F.filter(F.array(*[
        F.when(F.col(m).isNull(), F.struct(F.lit(m).alias("metric"), F.col(f"{m}_text").alias("raw_text")))
        for m in METRICS]), lambda g: g.isNotNull())
    marked = current.withColumn("_gaps", gap).drop(*[f"{m}_text" for m in METRICS])
    cleaned = clean_series(marked).where(F.size("_gaps") > 0)
    values = F.create_map(*[c for m in METRICS for c in (F.lit(m), F.col(m))])
    rows = cleaned.select("series_id", "obs_time", values.alias("_values"), F.explode("_gaps").alias("g")).select(
        "series_id", "obs_time", "g.metric", "g.raw_text", F.col("_values")[F.col("g.metric")].alias("filled_value"))
    rule = (F.when(F.col("filled_value").isNull(), "unfilled").when(F.col("metric") == "pe10", "constant")
            .otherwise("running_mean"))
    return rows.withColumn("rule", rule)


def gapless_months(current: DataFrame, metrics: Sequence[str] = METRICS, by: Sequence[str] = ("series_id",),
                   time_col: str = "obs_time") -> DataFrame:
    """One row per calendar month from the first to the last reading of each series, absent months too.

    A metric's monthly reading is the mean of its values in that month. A month without one is a hole
    and becomes the mean of the two latest monthly readings before it (of one, if there is only one).
    Plugged values are not readings, so a run of holes gets one value. ``rows`` counts the month's
    readings and ``plugged`` the holes that got a value.

    Readings are averaged before they are sorted, so a window holds a row per month at most.
    """
    by = list(by)
    months = current.groupBy(*by, F.trunc(time_col, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(m).alias(m) for m in metrics])
    w = Window.partitionBy(*by).orderBy("month")
    # Each month present creates the absent ones that follow it.
    until = F.coalesce(F.add_months(F.lead("month").over(w), -1), F.col("month"))
    spread = months.withColumn("_until", until).select(
        "*", F.posexplode(F.sequence("month", "_until", F.expr("interval 1 month"))).alias("_i", "_month"))
    real = F.col("_i") == 0
    every = spread.select(*by, F.col("_month").alias("month"), F.when(real, F.col("rows")).otherwise(0).alias("rows"),
                          *[F.when(real, F.col(m)).alias(m) for m in metrics])
    pairs = every.withColumns({f"_pr_{m}": last_two(m, w)[0] for m in metrics})
    earlier = pairs.withColumns({f"_lp_{m}": last_two(m, w)[1] for m in metrics})
    plug = {m: F.coalesce((F.col(f"_lp_{m}.a") + F.col(f"_lp_{m}.b")) / 2, F.col(f"_lp_{m}.a")) for m in metrics}
    plugged = sum((F.col(m).isNull() & plug[m].isNotNull()).cast("bigint") for m in metrics)
    return earlier.select(*by, "month", *[F.coalesce(F.col(m), plug[m]).alias(m) for m in metrics], "rows",
                          plugged.alias("plugged"))


def series_totals(df: DataFrame, values: Mapping[str, object], by: Sequence[str] = ("series_id",)
                  ) -> DataFrame:
    """Attach per-series aggregates to every row without a per-series window over rows.

    ``values`` maps an output name to ("sum" | "count" | "min" | "max", column). They are taken per
    (series, bucket), totalled per series over the small bucket table, and joined back on
    (series, bucket), so even the largest series is spread over many tasks.
    """
    keys = [*list(by), BUCKET]
    steps = {"sum": (F.sum, F.sum), "count": (F.count, F.sum), "min": (F.min, F.min), "max": (F.max, F.max)}
    per_bucket = df.groupBy(*keys).agg(*[steps[kind][0](col).alias(f"_b_{n}") for n, (kind, col) in values.items()])
    whole = Window.partitionBy(*list(by))
    totals = per_bucket.select(*keys, *[steps[kind][1](f"_b_{n}").over(whole).alias(n) for n, (kind, _) in values.items()])
    return df.join(totals, keys)


def column_means(current: DataFrame, metrics: Sequence[str] = METRICS,
                 by: Sequence[str] = ("series_id",), prefix: str = "mean_") -> DataFrame:
    """Mean of each metric's observed values per series (null if none): one row per series.

    A plain grouped aggregate: partial aggregation on the map side keeps even the largest
    series from shuffling more than one row per task.
    """
    return current.groupBy(*by).agg(*[F.avg(m).alias(f"{prefix}{m}") for m in metrics])


def fill_series_mean(current: DataFrame, metrics: Sequence[str] = METRICS,
                     by: Sequence[str] = ("series_id",)) -> DataFrame:
    """Replace each null with its series' mean of that metric (null if the series has none)."""
    spec = {}
    for m in metrics:
        spec[f"_s_{m}"] = ("sum", F.col(m))
        spec[f"_n_{m}"] = ("count", F.col(m))
    withtot = series_totals(current, spec, by)
    filled = withtot.withColumns({
        m: F.coalesce(F.col(m), F.col(f"_s_{m}") / F.when(F.col(f"_n_{m}") > 0, F.col(f"_n_{m}")))
        for m in metrics
    })
    return filled.drop(*spec)


def fill_prev2_mean(current: DataFrame, metrics: Sequence[str] = METRICS,
                    by: Sequence[str] = ("series_id",), order: str = "obs_time") -> DataFrame:
    """A null becomes the mean of the two latest observed values before it; with one, that
    value; with none it stays null. Fills are not readings, so a run of nulls gets one value."""
    scanned = previous_two(current, metrics, by, order)
    filled = scanned.withColumns({
        m: F.coalesce(
            F.col(m),
            F.when(F.col(f"_p2_{m}").isNotNull(), (F.col(f"_p1_{m}") + F.col(f"_p2_{m}")) / 2)
            .otherwise(F.col(f"_p1_{m}")))
        for m in metrics
    })
    return filled.drop(*[f"_p1_{m}" for m in metrics], *[f"_p2_{m}" for m in metrics])


def fill_backtest(current: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """How close the cleaning job's fill and the previous-two fill come to values that are known.

    Every value with an earlier one of its series and metric is tested: hidden alone, and filled by both rules.
    One row per series and metric: values ``tested``, their mean size, and the mean absolute error of each rule
    (null if nothing is tested). Both rules look back only, so one pass over the readings tests them all.
    """
    sums = running_sums(current, {f"_run_{m}": F.col(m) for m in metrics}, serial="_serial", own=False)
    rows = previous_two(sums, metrics)
    found = []
    for m in metrics:
        value, first, second = F.col(m), F.col(f"_p1_{m}"), F.col(f"_p2_{m}")
        tested = value.isNotNull() & first.isNotNull()
        cleaning = F.lit(PE10_FILL) if m == "pe10" else F.col(f"_run_{m}") / F.col("_serial")
        previous = F.coalesce((first + second) / 2, first)
        found.append(F.struct(
            F.lit(m).alias("metric"), F.count_if(tested).alias("tested"), F.avg(F.when(tested, F.abs(value))).alias("mean_size"),
            F.avg(F.when(tested, F.abs(cleaning - value))).alias("cleaning_error"),
            F.avg(F.when(tested, F.abs(previous - value))).alias("previous_two_error")))
    return rows.groupBy("series_id").agg(F.array(*found).alias("found")).select("series_id", F.inline("found"))


def null_counts(current: DataFrame, metrics: Sequence[str] = METRICS,
                by: Sequence[str] = ("series_id",), order: str = "obs_time") -> DataFrame:
    """Per series and metric: rows, nulls, and leading nulls (rows before the first value)."""
    seen = running_sums(current, {f"_c_{m}": F.col(m).isNotNull().cast("int") for m in metrics},
                        by, order, serial=None)
    per_series = seen.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(m).isNull()).alias(f"_nulls_{m}") for m in metrics],
        *[F.count_if(F.col(f"_c_{m}") == 0).alias(f"_lead_{m}") for m in metrics],
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"_nulls_{m}").alias("nulls"),
                 F.col(f"_lead_{m}").alias("leading_nulls"))
        for m in metrics
    ])).alias("s")
    return per_series.select(*by, "rows", stacked).select(
        *by, "s.metric", "rows", "s.nulls", "s.leading_nulls")


def gap_runs(current: DataFrame, metrics: Sequence[str] = METRICS,
             by: Sequence[str] = ("series_id",), order: str = "obs_time") -> DataFrame:
    """Every maximal run of consecutive null rows per series and metric.

    Rows of one run share the count of values seen so far, which becomes the run key.
    """
    seen = running_sums(current, {f"_c_{m}": F.col(m).isNotNull().cast("int") for m in metrics},
                        by, order, serial=None)
    nulls = F.filter(F.array(*[
        F.when(F.col(m).isNull(), F.struct(F.lit(m).alias("metric"), F.col(f"_c_{m}").alias("run")))
        for m in metrics
    ]), lambda s: s.isNotNull())
    exploded = seen.select(*by, order, F.explode(nulls).alias("g")).select(
        *by, order, "g.metric", "g.run")
    return exploded.groupBy(*by, "metric", "run").agg(
        F.min(order).alias("start_time"), F.max(order).alias("end_time"),
        F.count(F.lit(1)).alias("length"),
    ).select(*by, "metric", "start_time", "end_time", "length",
             (F.col("run") == 0).alias("leading"))


# --- recursive previous-two fill -------------------------------------------------------------
#
# The rows of a series are cut into chunks of at most ``chunk_rows`` consecutive rows (by
# serial number, so a chunk's size is bounded however long the series is). Each chunk's effect
# on the (last, before-last) state is an affine map (``recurrence``); maps are folded per
# series over the small chunk table, and each chunk then replays its rows from the exact
# incoming state. A series of one chunk has no incoming state, so it needs no map.

# Rows per chunk of the recursive fill: bounds the rows one pandas call holds.
CHUNK_ROWS = 50_000


def fill_prev2_recursive(current: DataFrame, metrics: Sequence[str] = METRICS,
                         order: str = "obs_time", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Each null becomes the mean of the previous two values, filled ones included.

    Series of several chunks first get per-chunk affine maps and a per-series fold over them, each
    bounded by one chunk or the series' chunk table. The replay then runs through all rows in Arrow batches,
    so that many short series share one.
    """
    cloudpickle.register_pickle_by_value(recurrence)
    metrics = list(metrics)
    key = ["series_id", "_chunk"]
    numbered = running_sums(current, {}, ("series_id",), order, serial="_serial")
    # An explicit partition count keeps the Python passes spread over the cluster's shuffle
    # parallelism; adaptive coalescing would otherwise pack small shuffles into few tasks.
    parallelism = int(current.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = numbered.select(
        "series_id", ((F.col("_serial") - 1) / chunk_rows).cast("bigint").alias("_chunk"),
        order, *metrics).repartition(parallelism, "series_id", "_chunk")
    map_fields = ", ".join(
        f"{m}_ep double, {m}_eq double, " + ", ".join(f"{m}_k{i} double" for i in range(6))
        for m in metrics)
    # There are at most (all rows / ``chunk_rows``) series and twice as many chunks here, so both go to every task.
    long = numbered.where(F.col("_serial") == chunk_rows + 1).select("series_id")
    maps = rows.join(F.broadcast(long), "series_id", "left_semi").groupBy(*key).applyInPandas(
        recurrence.chunk_maps_fn(metrics, order), f"series_id long, _chunk long, {map_fields}")
    state_schema = "series_id long, _chunk long, " + ", ".join(
        f"{m}_p double, {m}_q double" for m in metrics)
    states = maps.groupBy("series_id").applyInPandas(recurrence.fold_fn(metrics), state_schema)
    out_schema = "series_id long, obs_time timestamp_ntz, " + ", ".join(f"{m} double" for m in metrics)
    return rows.join(F.broadcast(states), key, "left").sortWithinPartitions(*key, order).mapInPandas(
        recurrence.replay_fn(metrics, order), out_schema)
