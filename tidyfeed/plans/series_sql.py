"""Plain SQL statements (DuckDB dialect) of what the series jobs return, over views named as the landed tables.

Each constant states what one job returns, written the plain single-machine way: windows
over whole series, no buckets. Tests run both and compare. The SQL is built from the metric
list so the nine columns are spelled once.
"""

from __future__ import annotations

from tidyfeed.operators.periods import PERIOD_NAMES, YEARLY_NAMES
from tidyfeed.operators.readings import METRICS

_NUM = r"[+-]?[0-9]+(\.[0-9]+)?"
_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"


def _num(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}, ' '), '{_NUM}') "
            f"THEN TRY_CAST(trim({col}, ' ') AS DOUBLE) END")


def _time(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}, ' '), '{_TIME}') "
            f"THEN TRY_CAST(replace(trim({col}, ' '), 'T', ' ') AS TIMESTAMP) END")


def _list(fmt: str, sep: str = ", ") -> str:
    return sep.join(fmt.format(m=m) for m in METRICS)


_M = _list("{m}")

# Current readings: typed, one row per series and time, latest load wins.
CURRENT_CTE = f"""
typed AS (
  SELECT series_id, {_time('obs_date')} AS obs_time,
         {", ".join(f"{_num(m)} AS {m}" for m in METRICS)},
         batch_id, line_no, loaded_at
  FROM readings
),
cur AS (
  SELECT series_id, obs_time, {_M}, batch_id, loaded_at
  FROM typed WHERE obs_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY series_id, obs_time
                             ORDER BY loaded_at DESC, batch_id DESC, line_no DESC) = 1
)"""

CURRENT_READINGS_SQL = f"WITH {CURRENT_CTE} SELECT * FROM cur"

_FILLED = ", ".join(
    f"COALESCE({m}, SUM({m}) OVER w / row_number() OVER w) AS {m}" if m != "pe10"
    else "COALESCE(pe10, 16.851) AS pe10" for m in METRICS)

CLEAN_CTE = f"""{CURRENT_CTE},
clean AS (
  SELECT series_id, obs_time, {_FILLED}
  FROM cur
  WINDOW w AS (PARTITION BY series_id ORDER BY obs_time
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

CLEAN_SERIES_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

YEARLY_CTE = f"""{CLEAN_CTE},
yearly AS (
  SELECT series_id, year(obs_time) AS year,
         {", ".join(f"AVG({m}) AS {YEARLY_NAMES[m]}" for m in METRICS)},
         row_number() OVER (PARTITION BY series_id ORDER BY year(obs_time)) AS rank
  FROM clean GROUP BY series_id, year(obs_time)
)"""

YEARLY_MEANS_SQL = f"WITH {YEARLY_CTE} SELECT * FROM yearly"

YEARLY_PREVIEW_SQL = f"""WITH {YEARLY_CTE}
SELECT series_id, year, rank, avg_sp5000, avg_pe10 FROM yearly WHERE rank <= 5"""

PERIOD_MEANS_UNROUNDED_SQL = f"""WITH {YEARLY_CTE}
SELECT series_id, (rank - 1) // 5 AS "group", COUNT(*) AS n_years,
       MIN(year) AS first_year, MAX(year) AS last_year,
       {", ".join(f"AVG({YEARLY_NAMES[m]}) AS {PERIOD_NAMES[m]}" for m in METRICS)}
FROM yearly GROUP BY series_id, (rank - 1) // 5"""

REPORT_CTE = f"""{YEARLY_CTE},
report AS (
  SELECT series_id, 5 * ((rank - 1) // 5) + 1871 AS year,
         {", ".join(f"CAST(ROUND(CAST(AVG({YEARLY_NAMES[m]}) AS DECIMAL(28,6)), 2) AS DOUBLE) AS {PERIOD_NAMES[m]}" for m in METRICS)}
  FROM yearly GROUP BY series_id, (rank - 1) // 5
)"""

FIVE_YEAR_REPORT_SQL = f"WITH {REPORT_CTE} SELECT * FROM report"

_CHART = [("avg_sp", "avg_sp"), ("avg_dividend", "avg_dividend"),
          ("avg_real_dividend", "avg_real_dividend"), ("avg_earnings", "avg_earnings"),
          ("avg_real_earning", "avg_real_earnings"), ("avg_pe10", "avg_pe10"),
          ("max_consumer_price_index", "max_consumer_price_index"),
          ("avg_long_interest_rate", "avg_long_interest_rate"), ("avg_real_price", "avg_real_price")]

CHART_FEED_SQL = f"""WITH {REPORT_CTE}
{" UNION ALL ".join(f"SELECT series_id, year, '{label}' AS series, {col} AS value FROM report" for col, label in _CHART)}"""

METRIC_NULL_COUNTS_SQL = f"""WITH {CURRENT_CTE},
seen AS (
  SELECT *, {", ".join(f"COUNT({m}) OVER (PARTITION BY series_id ORDER BY obs_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c_{m}" for m in METRICS)}
  FROM cur
)
{" UNION ALL ".join(f"SELECT series_id, '{m}' AS metric, COUNT(*) AS rows, COUNT(*) - COUNT({m}) AS nulls, COUNT(*) FILTER (WHERE c_{m} = 0) AS leading_nulls FROM seen GROUP BY series_id" for m in METRICS)}"""

METRIC_MEANS_SQL = f"""WITH {CURRENT_CTE}
SELECT series_id, {", ".join(f"AVG({m}) AS mean_{m}" for m in METRICS)} FROM cur GROUP BY series_id"""

FILL_SERIES_MEAN_SQL = f"""WITH {CURRENT_CTE}
SELECT series_id, obs_time, {", ".join(f"COALESCE({m}, AVG({m}) OVER (PARTITION BY series_id)) AS {m}" for m in METRICS)}
FROM cur"""

RUNNING_METRIC_SUMS_SQL = f"""WITH {CURRENT_CTE}
SELECT series_id, obs_time, row_number() OVER w AS serial,
       {", ".join(f"SUM({m}) OVER w AS run_{m}" for m in METRICS)}
FROM cur
WINDOW w AS (PARTITION BY series_id ORDER BY obs_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

FILL_PE10_CONSTANT_SQL = f"""WITH {CURRENT_CTE}
SELECT series_id, obs_time, {", ".join(m if m != "pe10" else "COALESCE(pe10, 16.851) AS pe10" for m in METRICS)}
FROM cur"""

CLEAN_SERIES_PREV2_SQL = f"""WITH {CURRENT_CTE},
prev AS (
  SELECT *, {", ".join(
      f"last_value({m} IGNORE NULLS) OVER b AS p1_{m}, "
      f"nth_value({m}, 2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY obs_time DESC ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS p2_{m}"
      for m in METRICS)}
  FROM cur
  WINDOW b AS (PARTITION BY series_id ORDER BY obs_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT series_id, obs_time, {", ".join(
    f"COALESCE({m}, CASE WHEN p2_{m} IS NOT NULL THEN (p1_{m} + p2_{m}) / 2 ELSE p1_{m} END) AS {m}"
    for m in METRICS)}
FROM prev"""

REJECTED_READINGS_SQL = f"""
WITH t AS (
  SELECT series_id, obs_date, batch_id, line_no,
         {_time('obs_date')} IS NOT NULL AS time_ok,
         list_filter([{", ".join(
             f"CASE WHEN {m} IS NOT NULL AND trim({m}, ' ') <> '' AND NOT regexp_full_match(trim({m}, ' '), '{_NUM}') THEN '{m}' END"
             for m in METRICS)}], lambda x: x IS NOT NULL) AS bad
  FROM readings
)
SELECT series_id, obs_date, batch_id, line_no,
       CASE WHEN NOT time_ok THEN 'bad_time' ELSE 'bad_number' END AS reason,
       CASE WHEN NOT time_ok THEN []::VARCHAR[] ELSE bad END AS bad_columns
FROM t WHERE NOT time_ok OR len(bad) > 0"""

READING_REVISIONS_SQL = f"""
WITH d AS (
  SELECT DISTINCT ON (batch_id, line_no) * FROM readings
), v AS (
  SELECT series_id, {_time('obs_date')} AS obs_time, batch_id, line_no, loaded_at, {_M}
  FROM d
), l AS (
  SELECT *, lag(batch_id) OVER w AS old_batch_id, row_number() OVER w AS version,
         {", ".join(f"lag({m}) OVER w AS old_{m}" for m in METRICS)}
  FROM v WHERE obs_time IS NOT NULL
  WINDOW w AS (PARTITION BY series_id, obs_time ORDER BY loaded_at, batch_id, line_no)
)
{" UNION ALL ".join(
    f"SELECT series_id, obs_time, '{m}' AS metric, old_batch_id, batch_id AS new_batch_id, old_{m} AS old_text, {m} AS new_text, loaded_at AS new_loaded_at FROM l WHERE version > 1 AND old_{m} IS DISTINCT FROM {m}"
    for m in METRICS)}"""

BATCH_RECONCILIATION_SQL = """
WITH landed AS (
  SELECT batch_id, COUNT(*) AS landed_rows, COUNT(DISTINCT line_no) AS distinct_rows
  FROM readings GROUP BY batch_id
)
SELECT COALESCE(b.batch_id, l.batch_id) AS batch_id, b.declared_rows,
       COALESCE(l.landed_rows, 0) AS landed_rows, COALESCE(l.distinct_rows, 0) AS distinct_rows,
       COALESCE(l.landed_rows, 0) - COALESCE(l.distinct_rows, 0) AS copies,
       CASE WHEN b.batch_id IS NULL THEN 'missing_manifest'
            WHEN COALESCE(l.landed_rows, 0) = 0 THEN 'empty'
            WHEN b.declared_rows IS NULL THEN 'unknown'
            WHEN b.declared_rows = COALESCE(l.distinct_rows, 0) THEN 'match'
            ELSE 'mismatch' END AS status
FROM reading_batches b FULL OUTER JOIN landed l ON b.batch_id = l.batch_id"""

LATE_READINGS_SQL = f"""
WITH d AS (
  SELECT DISTINCT ON (batch_id, line_no) series_id, batch_id, loaded_at, {_time('obs_date')} AS obs_time
  FROM readings
), r AS (
  SELECT * FROM d WHERE obs_time IS NOT NULL
), flagged AS (
  SELECT r.*, EXISTS (SELECT 1 FROM r q WHERE q.series_id = r.series_id
                      AND q.loaded_at < r.loaded_at AND q.obs_time > r.obs_time) AS late
  FROM r
)
SELECT batch_id, MIN(series_id) AS series_id, COUNT(*) FILTER (WHERE late) AS late_rows,
       MIN(obs_time) FILTER (WHERE late) AS earliest_late_time, MIN(loaded_at) AS loaded_at
FROM flagged GROUP BY batch_id HAVING COUNT(*) FILTER (WHERE late) > 0"""

SERIES_COVERAGE_SQL = f"""WITH {CURRENT_CTE}
SELECT s.series_id, s.series_code, s.frequency, COUNT(c.series_id) AS rows,
       MIN(c.obs_time) AS first_time, MAX(c.obs_time) AS last_time,
       CASE WHEN COUNT(c.series_id) > 0 THEN (COUNT(c.series_id) - COUNT(c.sp500)) / COUNT(c.series_id) END AS sp500_null_share,
       CASE WHEN COUNT(c.series_id) > 0 THEN (COUNT(c.series_id) - COUNT(c.pe10)) / COUNT(c.series_id) END AS pe10_null_share,
       MAX(c.loaded_at) AS last_loaded_at
FROM series s LEFT JOIN cur c ON s.series_id = c.series_id
GROUP BY s.series_id, s.series_code, s.frequency"""

SERIES_GAP_RUNS_SQL = f"""WITH {CURRENT_CTE},
seen AS (
  SELECT *, {", ".join(f"COUNT({m}) OVER (PARTITION BY series_id ORDER BY obs_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c_{m}" for m in METRICS)}
  FROM cur
)
{" UNION ALL ".join(
    f"SELECT series_id, '{m}' AS metric, MIN(obs_time) AS start_time, MAX(obs_time) AS end_time, COUNT(*) AS length, c_{m} = 0 AS leading FROM seen WHERE {m} IS NULL GROUP BY series_id, c_{m}"
    for m in METRICS)}"""

MISSING_PERIODS_SQL = f"""WITH {CURRENT_CTE},
span AS (
  SELECT c.series_id, date_trunc('month', MIN(c.obs_time)) AS lo, date_trunc('month', MAX(c.obs_time)) AS hi
  FROM cur c JOIN series s ON s.series_id = c.series_id AND s.frequency = 'monthly'
  GROUP BY c.series_id
), months AS (
  SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span
)
SELECT m.series_id, m.month FROM months m
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.series_id = m.series_id
                  AND CAST(date_trunc('month', c.obs_time) AS DATE) = m.month)"""

CALENDAR_FIVE_YEAR_MEANS_SQL = f"""WITH {YEARLY_CTE}
SELECT series_id, CAST(1871 + 5 * floor((year - 1871) / 5) AS INTEGER) AS bucket_start, COUNT(*) AS n_years,
       AVG(avg_sp5000) AS avg_sp, AVG(avg_dividend) AS avg_dividend, AVG(avg_earnings) AS avg_earnings,
       AVG(max_consumer_price_index) AS avg_cpi, AVG(avg_long_interest_rate) AS avg_long_rate,
       AVG(avg_real_price) AS avg_real_price, AVG(avg_real_dividend) AS avg_real_dividend,
       AVG(avg_real_earning) AS avg_real_earnings, AVG(avg_pe10) AS avg_pe10
FROM yearly GROUP BY 1, 2"""

YEARLY_CHANGE_SQL = f"""WITH {YEARLY_CTE}
SELECT series_id, year, lag(year) OVER w AS prev_year, year - lag(year) OVER w AS gap_years,
       CASE WHEN lag(avg_sp5000) OVER w <> 0 THEN avg_sp5000 / lag(avg_sp5000) OVER w - 1 END AS sp_change,
       CASE WHEN lag(avg_earnings) OVER w <> 0 THEN avg_earnings / lag(avg_earnings) OVER w - 1 END AS earnings_change
FROM yearly WINDOW w AS (PARTITION BY series_id ORDER BY year)"""

ROLLING_FIVE_YEAR_MEANS_SQL = f"""WITH {CLEAN_CTE}
SELECT a.series_id, a.obs_time,
       {", ".join(f"AVG(b.{m}) AS roll_{m}" for m in METRICS)},
       COUNT(*) AS window_rows
FROM clean a JOIN clean b ON a.series_id = b.series_id
     AND b.obs_time > a.obs_time - INTERVAL 5 YEAR AND b.obs_time <= a.obs_time
GROUP BY a.series_id, a.obs_time"""

INTRADAY_DAILY_SUMMARY_SQL = f"""WITH {CURRENT_CTE}
SELECT c.series_id, CAST(c.obs_time AS DATE) AS day,
       arg_min(c.sp500, c.obs_time) FILTER (WHERE c.sp500 IS NOT NULL) AS open,
       arg_max(c.sp500, c.obs_time) FILTER (WHERE c.sp500 IS NOT NULL) AS close,
       MAX(c.sp500) AS high, MIN(c.sp500) AS low, COUNT(*) AS bars
FROM cur c JOIN series s ON s.series_id = c.series_id AND s.frequency = 'intraday'
GROUP BY 1, 2 HAVING COUNT(c.sp500) > 0"""

READINGS_WITH_PERIOD_MEANS_SQL = f"""WITH {YEARLY_CTE},
g AS (
  SELECT series_id, year, (rank - 1) // 5 AS grp,
         {", ".join(f"AVG({YEARLY_NAMES[m]}) OVER (PARTITION BY series_id, (rank - 1) // 5) AS p_{m}" for m in METRICS)}
  FROM yearly
)
SELECT c.series_id, c.obs_time, {", ".join(f"c.{m}" for m in METRICS)},
       5 * g.grp + 1871 AS period_start,
       g.p_sp500 AS p_sp, g.p_dividend, g.p_earnings, g.p_cpi, g.p_long_rate, g.p_real_price,
       g.p_real_dividend, g.p_real_earnings, g.p_pe10
FROM clean c JOIN g ON g.series_id = c.series_id AND g.year = year(c.obs_time)"""

TREND_FIT_PER_SERIES_SQL = f"""WITH {YEARLY_CTE},
p AS (SELECT series_id, CAST(year AS DOUBLE) AS x, ln(avg_sp5000) AS y FROM yearly WHERE avg_sp5000 > 0)
SELECT series_id, COUNT(*) AS n_years,
       covar_pop(y, x) / var_pop(x) AS slope,
       AVG(y) - covar_pop(y, x) / var_pop(x) * AVG(x) AS intercept,
       CASE WHEN var_pop(y) > 0 THEN power(corr(y, x), 2) END AS r2
FROM p GROUP BY series_id HAVING COUNT(*) >= 3"""

APPROX_METRIC_QUANTILES_EXACT_SQL = f"""WITH {CURRENT_CTE}
SELECT series_id, COUNT(sp500) AS n,
       quantile_disc(sp500, 0.5) AS p50, quantile_disc(sp500, 0.9) AS p90
FROM cur WHERE sp500 IS NOT NULL GROUP BY series_id"""

STREAM_YEARLY_MEANS_SQL = f"""WITH {CURRENT_CTE}
SELECT series_id, year(obs_time) AS year, COUNT(*) AS rows, AVG(sp500) AS avg_sp500, AVG(pe10) AS avg_pe10
FROM cur GROUP BY 1, 2"""

LOAD_VOLUME_HOURLY_SQL = """
SELECT b.provider, date_trunc('hour', r.loaded_at) AS hour, COUNT(*) AS rows,
       COUNT(DISTINCT r.batch_id) AS batches
FROM readings r LEFT JOIN reading_batches b USING (batch_id) GROUP BY 1, 2"""

FILL_RULE_COMPARISON_SQL = f"""WITH {CLEAN_CTE},
prev AS (
  SELECT *, {", ".join(
      f"last_value({m} IGNORE NULLS) OVER b AS p1_{m}, "
      f"nth_value({m}, 2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY obs_time DESC ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS p2_{m}"
      for m in METRICS)}
  FROM cur
  WINDOW b AS (PARTITION BY series_id ORDER BY obs_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
j AS (
  SELECT p.*, {", ".join(f"c.{m} AS c_{m}" for m in METRICS)}
  FROM prev p JOIN clean c USING (series_id, obs_time)
)
{" UNION ALL ".join(
    f"SELECT series_id, '{m}' AS metric, COUNT(*) AS gaps, COUNT(c_{m}) AS filled_running, "
    f"COUNT(CASE WHEN p2_{m} IS NOT NULL THEN (p1_{m} + p2_{m}) / 2 ELSE p1_{m} END) AS filled_prev2, "
    f"AVG(abs(c_{m} - CASE WHEN p2_{m} IS NOT NULL THEN (p1_{m} + p2_{m}) / 2 ELSE p1_{m} END)) AS mean_abs_diff, "
    f"MAX(abs(c_{m} - CASE WHEN p2_{m} IS NOT NULL THEN (p1_{m} + p2_{m}) / 2 ELSE p1_{m} END)) AS max_abs_diff "
    f"FROM j WHERE {m} IS NULL GROUP BY series_id"
    for m in METRICS)}"""

FILL_PREV2_RECURSIVE_SQL = f"""WITH RECURSIVE {CURRENT_CTE},
num AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY obs_time) AS i FROM cur),
r AS (
  SELECT series_id, i, obs_time, {", ".join(f"{m} AS x_{m}, CAST(NULL AS DOUBLE) AS y_{m}" for m in METRICS)}
  FROM num WHERE i = 1
  UNION ALL
  SELECT n.series_id, n.i, n.obs_time, {", ".join(
      f"COALESCE(n.{m}, CASE WHEN r.x_{m} IS NOT NULL AND r.y_{m} IS NOT NULL THEN (r.x_{m} + r.y_{m}) / 2 "
      f"ELSE r.x_{m} END) AS x_{m}, r.x_{m} AS y_{m}" for m in METRICS)}
  FROM r JOIN num n ON n.series_id = r.series_id AND n.i = r.i + 1
)
SELECT series_id, obs_time, {", ".join(f"x_{m} AS {m}" for m in METRICS)} FROM r"""

FILLED_VALUES_SQL = f"""WITH {CLEAN_CTE},
texts AS (
  SELECT series_id, {_time('obs_date')} AS obs_time, {_M} FROM readings WHERE {_time('obs_date')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY series_id, {_time('obs_date')}
                             ORDER BY loaded_at DESC, batch_id DESC, line_no DESC) = 1
)
{" UNION ALL ".join(f"""SELECT series_id, obs_time, '{m}' AS metric, texts.{m} AS raw_text, clean.{m} AS filled_value,
  CASE WHEN clean.{m} IS NULL THEN 'unfilled' ELSE '{"constant" if m == "pe10" else "running_mean"}' END AS rule
  FROM cur JOIN texts USING (series_id, obs_time) JOIN clean USING (series_id, obs_time) WHERE cur.{m} IS NULL""" for m in METRICS)}"""

_PLUG = {m: f"""(SELECT AVG(v) FROM (SELECT p.{m} AS v FROM months p WHERE p.series_id = e.series_id
  AND p.month < e.month AND p.{m} IS NOT NULL ORDER BY p.month DESC LIMIT 2))""" for m in METRICS}

GAPLESS_MONTHLY_SERIES_SQL = f"""WITH {CURRENT_CTE},
months AS (
  SELECT series_id, CAST(date_trunc('month', obs_time) AS DATE) AS month, COUNT(*) AS n,
         {_list("AVG({m}) AS {m}")}
  FROM cur GROUP BY series_id, date_trunc('month', obs_time)
),
every AS (
  SELECT series_id, CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM months GROUP BY series_id
),
holes AS (
  SELECT e.series_id, e.month, {", ".join(f"m.{x}, CASE WHEN m.{x} IS NULL THEN {_PLUG[x]} END AS plug_{x}" for x in METRICS)},
         COALESCE(m.n, 0) AS rows
  FROM every e LEFT JOIN months m ON m.series_id = e.series_id AND m.month = e.month
)
SELECT series_id, month, {_list("COALESCE({m}, plug_{m}) AS {m}")}, rows,
       {_list("(plug_{m} IS NOT NULL)::BIGINT", " + ")} AS plugged
FROM holes"""


def _report_sql(rows: str) -> str:
    return f"WITH {REPORT_CTE} SELECT * FROM report".replace("FROM readings", f"FROM (SELECT * FROM readings WHERE {rows})")


_FIGURES = " UNION ALL ".join(
    f"SELECT series_id, year, '{PERIOD_NAMES[m]}' AS figure, {PERIOD_NAMES[m]} AS value FROM {{report}}" for m in METRICS)

FIVE_YEAR_REPORT_CHANGES_SQL = f"""WITH before AS ({_report_sql("loaded_at < TIMESTAMP '2026-01-01'")}),
after AS ({_report_sql("true")}),
a AS ({_FIGURES.format(report="before")}), b AS ({_FIGURES.format(report="after")})
SELECT series_id, year, figure, a.value AS old_value, b.value AS new_value,
       CASE WHEN a.value IS NULL THEN 'added' WHEN b.value IS NULL THEN 'removed' ELSE 'revised' END AS change
FROM a FULL JOIN b USING (series_id, year, figure) WHERE a.value IS DISTINCT FROM b.value"""

FIVE_YEAR_REPORT_EVIDENCE_SQL = f"""WITH {REPORT_CTE},
before AS (
  SELECT series_id, year(obs_time) AS year, COUNT(*) AS rows, {_list("AVG({m}) AS b_{m}, COUNT({m}) AS r_{m}")}
  FROM cur GROUP BY series_id, year(obs_time)
),
after AS (SELECT series_id, year(obs_time) AS year, {_list("COUNT({m}) AS n_{m}")} FROM clean GROUP BY series_id, year(obs_time)),
parts AS (
  SELECT series_id, 5 * ((rank - 1) // 5) + 1871 AS year, SUM(rows)::BIGINT AS rows,
         {_list("SUM(r_{m})::BIGINT AS r_{m}, SUM(n_{m})::BIGINT AS n_{m}, CAST(ROUND(CAST(AVG(b_{m}) AS DECIMAL(28,6)), 2) AS DOUBLE) AS b_{m}")}
  FROM yearly JOIN before USING (series_id, year) JOIN after USING (series_id, year) GROUP BY series_id, (rank - 1) // 5
)
{" UNION ALL ".join(f"""SELECT series_id, year, '{PERIOD_NAMES[m]}' AS figure, r_{m} AS readings, n_{m} - r_{m} AS fills,
  rows - n_{m} AS gaps, {PERIOD_NAMES[m]} AS value, b_{m} AS value_without_fills FROM parts JOIN report USING (series_id, year)"""
  for m in METRICS)}"""


def _backtest(m: str) -> str:
    cleaning = "16.851" if m == "pe10" else "earlier / i"
    return f"""SELECT series_id, '{m}' AS metric, COUNT(v) AS tested, AVG(abs(v)) AS mean_size,
  AVG(abs({cleaning} - v)) AS cleaning_error, AVG(abs(COALESCE((p1 + p2) / 2, p1) - v)) AS previous_two_error
FROM (
  SELECT series_id, row_number() OVER b AS i, CASE WHEN COUNT({m}) OVER b > ({m} IS NOT NULL)::INT THEN {m} END AS v,
         SUM({m}) OVER e AS earlier, last_value({m} IGNORE NULLS) OVER e AS p1,
         nth_value({m}, 2 IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY obs_time DESC
                                              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS p2
  FROM cur WINDOW b AS (PARTITION BY series_id ORDER BY obs_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  e AS (PARTITION BY series_id ORDER BY obs_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) GROUP BY series_id"""


FILL_ACCURACY_BACKTEST_SQL = f"WITH {CURRENT_CTE} {' UNION ALL '.join(_backtest(m) for m in METRICS)}"

CHART_LINE_POINTS_SQL = f"""WITH {CLEAN_CTE},
spans AS (SELECT series_id, MIN(epoch_us(obs_time)) AS first, MAX(epoch_us(obs_time)) AS last FROM clean GROUP BY series_id),
long AS ({" UNION ALL ".join(f"SELECT series_id, obs_time, '{m}' AS metric, {m} AS value FROM clean WHERE {m} IS NOT NULL" for m in METRICS)}),
placed AS (
  SELECT long.*, LEAST(2999, COALESCE(3000 * (epoch_us(obs_time) - first)::HUGEINT // NULLIF(last - first, 0), 0))::BIGINT AS pixel
  FROM long JOIN spans USING (series_id)
)
SELECT series_id, metric, obs_time, pixel, value FROM placed
QUALIFY 1 IN (row_number() OVER (PARTITION BY series_id, metric, pixel ORDER BY obs_time),
              row_number() OVER (PARTITION BY series_id, metric, pixel ORDER BY obs_time DESC),
              row_number() OVER (PARTITION BY series_id, metric, pixel ORDER BY value, obs_time),
              row_number() OVER (PARTITION BY series_id, metric, pixel ORDER BY value DESC, obs_time))"""

INFLATION_ADJUSTED_SQL = f"""WITH {CURRENT_CTE},
level AS (
  SELECT series_id, obs_time, sp500, dividend, earnings, last_value(CASE WHEN cpi > 0 THEN cpi END IGNORE NULLS) OVER (w
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS own,
         last_value(CASE WHEN cpi > 0 THEN cpi END IGNORE NULLS) OVER (w
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS base
  FROM cur WINDOW w AS (PARTITION BY series_id ORDER BY obs_time)
),
adjusted AS (
  SELECT series_id, obs_time, sp500 * base / own AS real_price, dividend * base / own AS real_dividend,
         earnings * base / own AS real_earnings FROM level
),
past AS (
  SELECT *, AVG(real_earnings) OVER (PARTITION BY series_id ORDER BY obs_time
              RANGE BETWEEN INTERVAL 10 YEAR PRECEDING AND CURRENT ROW EXCLUDE CURRENT ROW) AS mean,
         MIN(CASE WHEN real_earnings IS NOT NULL THEN obs_time END) OVER (PARTITION BY series_id) AS first
  FROM adjusted
)
SELECT series_id, obs_time, real_price, real_dividend, real_earnings,
       CASE WHEN mean > 0 AND first <= obs_time - INTERVAL 10 YEAR THEN real_price / mean END AS pe10
FROM past"""

COMPOSITE_INDEX_SQL = f"""WITH {CURRENT_CTE},
prices AS (
  SELECT series_id, CAST(date_trunc('month', obs_time) AS DATE) AS month, AVG(sp500) AS price
  FROM cur WHERE sp500 > 0 GROUP BY ALL
),
ratios AS (
  SELECT b.month, b.price / a.price AS ratio
  FROM prices a JOIN prices b ON a.series_id = b.series_id AND b.month = a.month + INTERVAL 1 MONTH
),
every AS (SELECT CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM prices),
moves AS (
  SELECT month, COUNT(ratio) AS series_count, AVG(ratio) AS mean_ratio FROM every LEFT JOIN ratios USING (month) GROUP BY month
)
SELECT *, 100 * COALESCE(product(mean_ratio) OVER (ORDER BY month), 1) AS index_value FROM moves"""
