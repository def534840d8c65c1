"""Student results, contract drafts and run summaries, with results worked out by hand on made-up files."""

from __future__ import annotations

import datetime as dt

from tidyfeed.operators import cells, deliveries, layout
from tidyfeed.operators.contracts import CONTRACT_KEYS

MARKS = "file_id long, pos long, cell_no long, student_id string, first_name string, group_code string, subject string, mark int"


def test_last_delivery_of_a_subject_counts(spark):
    files = [(i, "f", dt.datetime(2025, 1, i)) for i in (1, 2, 3)] + [(4, "g", dt.datetime(2025, 1, 1))]
    first = [(1, 6, 4, "07", "Ann", "A", "maths", 50), (1, 6, 5, "07", "Ann", "A", "art", 0), (1, 7, 4, "7", "Bo", "A", "maths", 9)]
    second = [(2, 6, 4, "07", "Anne", "B", "maths", None), (2, 6, 5, "07", "Anne", "B", "Maths", 80), (2, 8, 4, "", "X", "B", "art", 1),
              (2, 8, 5, "8", "X", "B", None, 1), (2, 8, 6, "8", "X", "B", "", 1)]
    other = [(4, 6, 4, "07", "Cy", "C", "maths", 1)]
    table = spark.createDataFrame(files, "file_id long, feed_name string, delivered_at timestamp_ntz")

    def results(marks):
        return {tuple(r) for r in cells.student_results(spark.createDataFrame(marks, MARKS), table).collect()}

    want = {("f", "07", "Anne", "B", 3, 2, 40.0), ("f", "7", "Bo", "A", 1, 1, 9.0), ("g", "07", "Cy", "C", 1, 1, 1.0)}
    assert results(first + second + other) == want
    assert results(first + second + other + [(3, *m[1:]) for m in second]) == want


def test_drafts_take_the_most_common_layout(spark):
    def records(file_id, body, columns=3):
        widths = [1, 1, 1, 1, columns, *[columns] * body, columns]
        nonempty = [1, 1, 1, 1, columns, *[columns] * body, columns]
        return [(file_id, i, ["x"] * w, w, n) for i, (w, n) in enumerate(zip(widths, nonempty), 1)]

    rows = records(1, 2) + records(2, 2) + records(3, 4) + records(4, 4) + records(5, 1) + records(6, 2)[:4] + records(7, 9)
    contracts = {1: ("05", "8", "3", "2"), 2: ("5", "7", "3", None)}
    files = [(1, "f", 1), (2, "f", 1), (3, "f", 1), (4, "f", 1), (6, "f", 1), (5, "f", 2), (7, "f", None)]
    table = spark.createDataFrame([(*f, *contracts.get(f[2], (None,) * 4)) for f in files],
                                  "file_id long, feed_name string, contract_id long, " + ", ".join(f"{k} string" for k in CONTRACT_KEYS))
    frame = spark.createDataFrame(rows, "file_id long, pos long, cells array<string>, width long, nonempty long")
    got = {r.contract_id: tuple(r)[2:] for r in layout.contract_drafts(frame, table).collect()}

    def text(*values):
        return "{" + ",".join(f'"{k}":"{v}"' for k, v in zip(CONTRACT_KEYS, values)) + "}"

    # Two layouts with two files each: the one with the smaller footer wins. 05 agrees with 5.
    assert got == {1: (4, 2, text(5, 8, 3, 2), True), 2: (1, 1, text(5, 7, 3, 1), False), None: (1, 1, text(5, 15, 3, 9), False)}


def test_run_summary_counts_every_reason(spark):
    log = [("2025-01", True, None, 3), ("2025-01", False, "too_short", 0), ("2025-02", False, "no_contract", 0), ("2025-01", True, None, 0)]
    got = {r.run_id: r.asDict() for r in deliveries.run_summary(
        spark.createDataFrame(log, "run_id string, passed boolean, reason string, errors long")).collect()}
    january = got["2025-01"]
    assert (january["files"], january["passed"], january["too_short"], january["no_contract"], january["errors"]) == (3, 2, 1, 0, 3)
    assert got["2025-02"]["files"] == got["2025-02"]["no_contract"] == 1
