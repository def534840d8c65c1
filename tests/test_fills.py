"""Gap fills: hand-worked goldens, a brute-force replay of the recursive fill, properties."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest

from tests.helpers import readings_frame
from tidyfeed.operators import gaps, recurrence, scan
from tidyfeed.operators.readings import BUCKET, current_readings_bucketed

G1 = [None, 10, None, 20, None, None, 40, None]


def _series(spark, values, start=dt.datetime(1871, 1, 1), step=dt.timedelta(days=1), metric="sp500"):
    rows = [{"obs_date": (start + i * step).strftime("%Y-%m-%d %H:%M:%S"), metric: v}
            for i, v in enumerate(values)]
    return current_readings_bucketed(readings_frame(spark, rows))


def _col(df, name):
    return [r[name] for r in df.orderBy("obs_time").collect()]


@pytest.mark.parametrize("step", [dt.timedelta(days=1), dt.timedelta(minutes=7)],
                         ids=["one-row-buckets", "shared-buckets"])
def test_g1_running_sum_and_fill(spark, step):
    cur = _series(spark, G1, step=step)
    run = scan.running_sums(cur, {"s": cur["sp500"]})
    assert _col(run, "s") == [None, 10, 10, 30, 30, 30, 70, 70]
    assert _col(run, "serial") == list(range(1, 9))
    filled = _col(gaps.fill_running_mean(cur, ["sp500"]), "sp500")
    expected = [None, 10, 10 / 3, 20, 6, 5, 40, 8.75]
    assert filled[0] is None
    assert all(math.isclose(a, b) for a, b in zip(filled[1:], expected[1:]))


@pytest.mark.parametrize("step", [dt.timedelta(days=1), dt.timedelta(minutes=7)],
                         ids=["one-row-buckets", "shared-buckets"])
def test_g1_previous_two_and_mean(spark, step):
    cur = _series(spark, G1, step=step)
    prev2 = _col(gaps.fill_prev2_mean(cur, ["sp500"]), "sp500")
    assert prev2 == [None, 10, 10, 20, 15, 15, 40, 30]
    mean = _col(gaps.fill_series_mean(cur, ["sp500"]), "sp500")
    assert all(math.isclose(a, b) for a, b in zip(mean, [70 / 3, 10, 70 / 3, 20, 70 / 3, 70 / 3, 40, 70 / 3]))


def test_cleaning_fills_pe10_with_constant_and_keeps_zero(spark):
    cur = _series(spark, [0, None, -4], metric="earnings")
    out = gaps.clean_series(cur).orderBy("obs_time").collect()
    assert [r["earnings"] for r in out] == [0, 0 / 2, -4]
    assert [r["pe10"] for r in out] == [16.851] * 3


def _brute_recursive(values):
    out, prev1, prev2 = [], None, None
    for v in values:
        if v is None:
            if prev1 is not None and prev2 is not None:
                x = (prev1 + prev2) / 2
            elif prev1 is not None:
                x = prev1
            else:
                x = None
        else:
            x = v
        out.append(x)
        prev2, prev1 = prev1, x
    return out


@pytest.mark.parametrize("chunk_rows", [1, 3, 7, 1000])
def test_recursive_fill_matches_sequential_replay(spark, chunk_rows):
    rng = random.Random(7)
    values = []
    for i in range(120):
        values.append(None if rng.random() < 0.45 or i < 3 else round(rng.uniform(-50, 150), 2))
    values[50:60] = [None] * 10
    cur = _series(spark, values, step=dt.timedelta(minutes=23))
    got = _col(gaps.fill_prev2_recursive(cur, ["sp500"], chunk_rows=chunk_rows), "sp500")
    want = _brute_recursive(values)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert (a is None or (isinstance(a, float) and math.isnan(a))) if b is None else math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_recursive_fill_worked_example(spark):
    # 10, gap, gap, 20, gap: the first gaps repeat 10, the last averages 20 and the fill before it
    cur = _series(spark, [10, None, None, 20, None])
    got = _col(gaps.fill_prev2_recursive(cur, ["sp500"], chunk_rows=2), "sp500")
    assert got == [10, 10, 10, 20, 15]


def test_recursive_fill_takes_many_series_at_once():
    # Series 1 goes on in the second batch; chunk 4 of series 3 starts from what its earlier chunks left.
    nan = math.nan
    rows = [(1, 0, 8.0, nan), (1, 0, nan, nan), (1, 0, 4.0, nan), (1, 0, nan, nan), (2, 0, nan, nan), (2, 0, 3.0, nan),
            (2, 0, nan, nan), (3, 4, nan, 10.0), (3, 4, nan, 10.0)]
    table = pd.DataFrame([(s, c, i, x, p, p + 10) for i, (s, c, x, p) in enumerate(rows)],
                         columns=["series_id", "_chunk", "obs_time", "sp500", "sp500_p", "sp500_q"])
    got = list(recurrence.replay_fn(["sp500"], "obs_time")([table[:3], table[3:]]))
    assert [len(g) for g in got] == [3, 6]
    want = [8, 8, 4, 6, None, 3, 3, 15, 12.5]
    assert [None if math.isnan(x) else x for x in pd.concat(got)["sp500"]] == want


def test_fills_keep_rows_and_observed_values(spark):
    rng = random.Random(3)
    values = [None if rng.random() < 0.3 else float(rng.randint(1, 99)) for _ in range(60)]
    cur = _series(spark, values, step=dt.timedelta(hours=5))
    for fill in (lambda d: gaps.fill_running_mean(d, ["sp500"]),
                 lambda d: gaps.fill_prev2_mean(d, ["sp500"]),
                 lambda d: gaps.fill_series_mean(d, ["sp500"])):
        out = _col(fill(cur), "sp500")
        assert len(out) == len(values)
        assert all(o == v for o, v in zip(out, values) if v is not None)


def test_scan_does_not_depend_on_partitioning(spark):
    rng = random.Random(11)
    values = [None if rng.random() < 0.3 else float(rng.randint(1, 99)) for _ in range(80)]
    cur = _series(spark, values, step=dt.timedelta(minutes=41))
    a = _col(gaps.fill_running_mean(cur, ["sp500"]), "sp500")
    b = _col(gaps.fill_running_mean(cur.repartition(7, BUCKET), ["sp500"]), "sp500")
    assert a == b
