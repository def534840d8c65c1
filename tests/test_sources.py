"""Readers and writers: line numbering across file splits, CSV round trips."""

from __future__ import annotations

from tests.helpers import settings
from tidyfeed.sources import files
from tidyfeed.sources.sinks import chart_feed_sink, csv_sink
from tidyfeed.sources.tables import csv_scan


def test_line_numbers_survive_many_splits(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    lines = [f"{i},name {i},{'x' * (i % 40)}" for i in range(1, 3001)]
    lines[10] = ""  # a blank line keeps its place
    (folder / "big.csv").write_text("\n".join(lines) + "\n")
    (folder / "small.csv").write_text("a,b\nc,d\n")
    with settings(spark, **{"spark.sql.files.maxPartitionBytes": "8192",
                            "spark.sql.files.openCostInBytes": "0"}):
        assert spark.read.text(str(folder)).rdd.getNumPartitions() > 5
        got = files.read_lines(spark, str(folder)).toPandas()
    listed = files.list_files(spark, str(folder), "feed").toPandas()
    big_id = listed.loc[listed["file_name"].str.endswith("big.csv"), "file_id"].iloc[0]
    big = got[got["file_id"] == big_id].sort_values("line_no")
    assert big["line_no"].tolist() == list(range(1, 3001))
    assert big["line"].tolist() == lines


def test_csv_and_chart_round_trips(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", None), (2, "b,c", 1.5)], "id long, s string, v double")
    out = str(tmp_path / "csv")
    csv_sink(df, out)
    back = csv_scan(spark, out).orderBy("id").collect()
    assert [(r["id"], r["s"], r["v"]) for r in back] == [("1", "a", None), ("2", "b,c", "1.5")]
    chart = str(tmp_path / "chart")
    chart_feed_sink(df, chart, fmt="csv")
    assert spark.read.option("header", True).csv(chart).count() == 2
