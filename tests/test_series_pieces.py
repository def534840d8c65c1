"""Short series are scanned in one piece, long ones in buckets, with the same results."""

from __future__ import annotations

import datetime as dt

from tests.helpers import readings_frame
from tidyfeed.operators.readings import BUCKET, WHOLE, current_readings_bucketed


def _current(spark):
    # Daily values with gaps and one outlier, made up for the test.
    start = dt.date(2016, 1, 15)
    rows = [{"series_id": s, "obs_date": str(start + dt.timedelta(days=9 * i)), "pe10": i % 7,
             "sp500": None if i % 5 == s else 900 if i == 250 else 10 + i % 4} for s in (1, 2) for i in range(300)]
    return current_readings_bucketed(readings_frame(spark, rows))


def test_short_series_have_one_bucket(spark):
    assert [r[0] for r in _current(spark).select(BUCKET).distinct().collect()] == [WHOLE]
