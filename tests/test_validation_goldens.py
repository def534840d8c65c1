"""Hand-worked validation cases: one small file per layout defect, plus its cell findings.

The files and names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tidyfeed.plans import feeds as Fd

CONTRACT = '{"header_record_position":"5","footer_record_position":"10","no_of_columns":"4","no_of_records":"4",}'

GOOD = [
    "Header Record Position=5,,,",
    "Foot Record Position=10,,,",
    "No OfColumns=4,,,",
    "No Of Records=4,,,",
    "Id,First Name,Maths,Physics",
    "1,Ann,100,101",
    "2,bob,,0",
    "3,,007,-5",
    '4,42,9.5,"1,0"',
    "End,,,",
]


def _variant(change: str) -> list[str]:
    lines = list(GOOD)
    if change == "short_footer":
        lines[9] = "End"
    elif change == "ragged_first_body":
        lines[5] = "1,Ann,100"
    elif change == "trailing_blank":
        lines.append("")
    elif change == "padded_value":
        lines[2] = "No OfColumns=04,,,"
    elif change == "swapped_preamble":
        lines[0], lines[1] = lines[1], lines[0]
    elif change == "overridden_pair":
        lines[0] = "Header Record Position=5,No Of Records=9,,"
    elif change == "junk_cell":
        lines[0] = "Header Record Position=5,junk,,"
    elif change == "preamble_only":
        lines = lines[:4]
    elif change == "empty":
        lines = []
    elif change == "quoted_break":
        lines[6:7] = ['2,"bo', 'b",,0']
    return lines


CASES = {
    # change: (passed, reason)
    "none": (True, None),
    "short_footer": (False, "structure_mismatch"),
    "ragged_first_body": (True, None),
    "trailing_blank": (False, "structure_mismatch"),
    "padded_value": (False, "preamble_mismatch"),
    "swapped_preamble": (True, None),
    "overridden_pair": (True, None),
    "junk_cell": (False, "bad_preamble"),
    "preamble_only": (False, "too_short"),
    "empty": (False, "too_short"),
    "quoted_break": (True, None),
}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("landed"))
    files, lines = [], []
    names = list(CASES) + ["no_contract"]
    for i, change in enumerate(names, start=1):
        feed = "orphan_feed" if change == "no_contract" else "test_feed"
        files.append((i, feed, f"landing/{feed}/{change}.csv", dt.datetime(2024, 3, 1, 9, 0),
                      dt.date(2024, 3, 1)))
        for n, text in enumerate(_variant("none" if change == "no_contract" else change), start=1):
            lines.append((i, n, text))
    lines.append((1, 3, GOOD[2]))  # a line landed twice counts once
    spark.createDataFrame(files, "file_id long, feed_name string, file_name string, "
                          "delivered_at timestamp_ntz, business_date date").write.parquet(
        os.path.join(base, "feed_files.parquet"))
    spark.createDataFrame(lines, "file_id long, line_no long, line string").write.parquet(
        os.path.join(base, "feed_lines.parquet"))
    spark.createDataFrame([(1, "test_feed", 1, dt.datetime(2024, 1, 1), CONTRACT)],
                          "contract_id long, feed_name string, version int, "
                          "valid_from timestamp_ntz, config_text string").write.parquet(
        os.path.join(base, "feed_contracts.parquet"))
    return base, {c: i for i, c in enumerate(names, start=1)}


def test_verdicts(spark, landed):
    base, ids = landed
    got = {r["file_id"]: (r["passed"], r["reason"]) for r in Fd.feed_verdicts(spark, base).collect()}
    for change, want in CASES.items():
        assert got[ids[change]] == want, change
    assert got[ids["no_contract"]] == (False, "no_contract")


def test_findings_of_good_file(spark, landed):
    base, ids = landed
    rows = Fd.feed_findings(spark, base).where(f"file_id = {ids['none']}").collect()
    got = sorted((r["pos"], r["cell_no"], r["rule"], r["value"]) for r in rows)
    assert got == [
        (6, 3, "valid_mark", "100"),
        (7, 2, "name_not_capitalized", "bob"),
        (7, 3, "empty_cell", ""),
        (8, 2, "empty_cell", ""),
        (8, 3, "valid_mark", "007"),
        (9, 2, "valid_mark", "42"),
    ]
    strict = Fd.feed_findings_strict(spark, base).where(
        f"file_id = {ids['none']} AND rule = 'mark_out_of_range'").collect()
    assert sorted((r["pos"], r["cell_no"], r["value"]) for r in strict) == [(6, 4, "101"), (7, 4, "0")]


def test_messages(spark, landed):
    base, ids = landed
    rows = Fd.finding_messages(spark, base).where(f"file_id = {ids['none']}").collect()
    got = {(r["pos"], r["cell_no"]): r["message"] for r in rows}
    assert got[(7, 2)] == "in row number 7 cell number 2 bob is not valid"
    assert got[(7, 3)] == "in row 7 cell number 3 value is null"
    assert got[(6, 3)] == "3 valid marks"


def test_quoted_line_break_joins_records(spark, landed):
    base, ids = landed
    recs = {r["pos"]: r["cells"] for r in Fd.file_records(spark, base).where(
        f"file_id = {ids['quoted_break']}").collect()}
    assert len(recs) == 10
    assert recs[7] == ["2", "bo\nb", "", "0"]
    assert recs[9] == ["4", "42", "9.5", "1,0"]


def test_preamble_pairs(spark, landed):
    base, ids = landed
    pre = {(r["file_id"], r["key"]): (r["value"], r["bad"]) for r in Fd.file_preambles(spark, base).collect()}
    assert pre[(ids["overridden_pair"], "No Of Records")] == ("4", False)
    assert pre[(ids["junk_cell"], "Header Record Position")] == ("5", True)


def test_validation_log_appends_one_write_per_run(spark, landed, tmp_path):
    base, ids = landed
    log = str(tmp_path / "log")
    Fd.validation_job(spark, base, log, "run-1")
    Fd.validation_job(spark, base, log, "run-2")
    table = spark.read.parquet(f"{log}/files")
    findings = spark.read.parquet(f"{log}/findings")
    assert findings.where("run_id = 'run-1'").count() == findings.where("run_id = 'run-2'").count() > 0
    per_run = {r["run_id"]: r["count"] for r in table.groupBy("run_id").count().collect()}
    assert per_run == {"run-1": len(ids), "run-2": len(ids)}
    good = table.where(f"run_id = 'run-1' AND file_id = {ids['none']}").first()
    assert good["errors"] == 3 and good["passed"]
    assert {e["key"]: e["value"] for e in good["expected"]}["No OfColumns"] == "4"


def test_validate_folder_of_real_files(spark, tmp_path):
    folder = tmp_path / "incoming"
    folder.mkdir()
    for change in ["none", "short_footer", "ragged_first_body", "junk_cell", "quoted_break"]:
        (folder / f"{change}.csv").write_text("\n".join(_variant(change)) + "\n")
    (folder / "empty.csv").write_text("")
    (folder / "trailing_blank.csv").write_text("\n".join(GOOD) + "\n\n")
    contract = tmp_path / "ext.config"
    contract.write_text(CONTRACT.replace(",", ",\n") + "\n")
    verdicts, findings = Fd.validate_folder(spark, str(folder), str(contract))
    got = {os.path.basename(r["file_name"]): (r["passed"], r["reason"]) for r in verdicts.collect()}
    assert got == {
        "none.csv": (True, None), "short_footer.csv": (False, "structure_mismatch"),
        "ragged_first_body.csv": (True, None), "junk_cell.csv": (False, "bad_preamble"),
        "quoted_break.csv": (True, None), "empty.csv": (False, "too_short"),
        "trailing_blank.csv": (False, "structure_mismatch"),
    }
    good = findings.where(findings.file_name.endswith("none.csv")).count()
    assert good == 6
    strict, _ = Fd.validate_folder(spark, str(folder), str(contract), strict=True)
    got = {os.path.basename(r["file_name"]): (r["passed"], r["reason"]) for r in strict.collect()}
    assert got["short_footer.csv"] == (True, None)
    assert got["ragged_first_body.csv"] == (False, "structure_mismatch")
