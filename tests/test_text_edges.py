"""Odd cells, quotes and numbers with results worked out by hand; all rows are made up."""

from tidyfeed.functions.text import digits_only, parse_number, parse_obs_time
from tidyfeed.operators.records import file_records


def test_line_breaks_are_not_part_of_numbers_or_dates(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("13\r",)], "c string")
    got = df.select(digits_only("c"), parse_number("c")).collect()
    assert [tuple(r) for r in got] == [(True, 12.0), (False, None), (False, None)]
    dates = spark.createDataFrame([("2020-01-02\n",)], "c string").select(parse_obs_time("c"))
    assert dates.first()[0] is None


def test_records_with_stray_unclosed_and_long_quotes(spark):
    long = "x" * 100_000
    files = {
        1: ['1,5" pipe,x', "2,b,y", "3,c,z"],
        2: ['1,"two', 'lines, here",x', "2,b,y"],
        3: [f'1,"{long}",x', "2,b,y"],
        4: ["1,a", '2,"open', "3,c", "4,d"],
        5: ['"a ""b"" c",d', '"x"y,"', '",z'],
        6: ['"a,b"x,c', '"a"b"c",', '"",""""'],
    }
    rows = [(f, n, line) for f, lines in files.items() for n, line in enumerate(lines, 1)]
    got = {}
    for r in file_records(spark.createDataFrame(rows, "file_id long, line_no long, line string")).collect():
        got.setdefault(r.file_id, {})[r.pos] = r.cells
    assert got[1] == {1: ["1", '5" pipe', "x"], 2: ["2", "b", "y"], 3: ["3", "c", "z"]}
    assert got[2] == {1: ["1", "two\nlines, here", "x"], 2: ["2", "b", "y"]}
    assert got[3] == {1: ["1", long, "x"], 2: ["2", "b", "y"]}
    assert got[4][1] == ["1", "a"] and set(got[4]) == {1, 2}
    assert got[5] == {1: ['a "b" c', "d"], 2: ["xy", "\n", "z"]}
    assert got[6] == {1: ["a,bx", "c"], 2: ['ab"c"', ""], 3: ["", '"']}
