"""Results do not depend on session settings or on which other files are in a run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import data_dir
from tests.helpers import settings
from tidyfeed.plans import feeds as Fd
from tidyfeed.plans import series as S
from tidyfeed.sources.tables import read_table


VARIANTS = [
    {"spark.sql.ansi.enabled": "false"},
    {"spark.sql.shuffle.partitions": "13"},
    {"spark.sql.files.maxPartitionBytes": "65536", "spark.sql.adaptive.enabled": "false"},
]
JOBS = [(S.clean_series, ["series_id", "obs_time"]), (S.clean_series_prev2, ["series_id", "obs_time"]),
        (S.five_year_report, ["series_id", "year"]), (Fd.feed_verdicts, ["file_id"]),
        (Fd.feed_findings, ["file_id", "pos", "cell_no"])]


@pytest.mark.parametrize("conf", VARIANTS, ids=["ansi-off", "13-partitions", "small-splits"])
@pytest.mark.parametrize("job,key", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_settings_do_not_change_results(spark, conf, job, key):
    base = data_dir("odd")
    expected = job(spark, base).toPandas()
    with settings(spark, **conf):
        got = job(spark, base).toPandas()
    assert_same(got, expected, key)


def test_verdict_depends_only_on_its_own_file(spark):
    base = data_dir("sf0.001")
    full = Fd.feed_verdicts(spark, base).toPandas()
    files = read_table(spark, base, "feed_files")
    some = files.where(F.col("delivered_at") < F.lit("2025-01-01").cast("timestamp_ntz"))
    lines = read_table(spark, base, "feed_lines").join(some.select("file_id"), "file_id", "left_semi")
    run = Fd.FeedRun(spark, files=some, lines=lines,
                     contract_table=read_table(spark, base, "feed_contracts"))
    part = run.verdicts.toPandas()
    expected = full[full["file_id"].isin(set(part["file_id"]))]
    assert len(part) > 0
    assert_same(part, expected, ["file_id"])
