"""Statistical reports: sketch accuracy, anomaly flags against a brute force, forecasts."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd

from tests.conftest import data_dir, duck
from tidyfeed.operators.readings import BUCKET, time_bucket
from tidyfeed.plans import series as S
from tidyfeed.plans import series_sql as Q


def test_quantiles_are_values_within_one_percent_of_rank(spark):
    base = data_dir("sf0.01")
    got = S.approx_metric_quantiles(spark, base).toPandas().set_index("series_id")
    cur = duck(base).execute(Q.CURRENT_READINGS_SQL).fetchdf()
    for sid, grp in cur.dropna(subset=["sp500"]).groupby("series_id"):
        values = np.sort(grp["sp500"].to_numpy())
        n = len(values)
        row = got.loc[sid]
        assert row["n"] == n
        tol = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = np.flatnonzero(values == row[col]) + 1
            assert len(ranks) and min(abs(ranks - target)) <= tol


def test_anomalies_match_brute_force(spark):
    base = data_dir("sf0.01")
    got = S.reading_anomalies(spark, base).toPandas()
    got_keys = set(zip(got["series_id"], pd.to_datetime(got["obs_time"]), got["metric"]))
    cur = duck(base).execute(Q.CURRENT_READINGS_SQL).fetchdf()
    want = set()
    for m in ["sp500", "pe10"]:
        for sid, grp in cur.groupby("series_id"):
            g = grp.sort_values("obs_time").set_index("obs_time")[m]
            roll = g.rolling("365D", closed="neither")
            mean, std, n = roll.mean(), roll.std(ddof=1), roll.count().fillna(0)
            for t, v in g.items():
                if pd.isna(v) or n[t] < 10:
                    continue
                s = std[t]
                if (s == 0 or pd.isna(s)) and not math.isclose(v, mean[t], rel_tol=1e-12, abs_tol=1e-12):
                    want.add((sid, t, m))
                elif s and s > 0 and abs(v - mean[t]) / s > 4 + 1e-9:
                    want.add((sid, t, m))
    got_sub = {k for k in got_keys if k[2] in ("sp500", "pe10")}
    assert got_sub == want
