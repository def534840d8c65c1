"""Feed validation jobs against their plain SQL statement (DuckDB) on the landed test tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir, duck
from tidyfeed.plans import feeds as Fd
from tidyfeed.plans import feeds_sql as Q

CASES = [
    ("parsed_contracts", Fd.parsed_contracts, Q.PARSED_CONTRACTS_SQL, ["contract_id"]),
    ("contract_as_of", Fd.contract_as_of, Q.CONTRACT_AS_OF_SQL, ["file_id"]),
    ("file_records", Fd.file_records, Q.FILE_RECORDS_SQL, ["file_id", "pos"]),
    ("file_profiles", Fd.file_profiles, Q.FILE_PROFILES_SQL, ["file_id"]),
    ("file_preambles", Fd.file_preambles, Q.FILE_PREAMBLES_SQL, ["file_id", "key"]),
    ("feed_verdicts", Fd.feed_verdicts, Q.FEED_VERDICTS_SQL, ["file_id"]),
    ("feed_findings", Fd.feed_findings, Q.FEED_FINDINGS_SQL, ["file_id", "pos", "cell_no"]),
    ("feed_findings_strict", Fd.feed_findings_strict, Q.FEED_FINDINGS_STRICT_SQL,
     ["file_id", "pos", "cell_no"]),
    ("finding_messages", Fd.finding_messages, Q.FINDING_MESSAGES_SQL, ["file_id", "pos", "cell_no"]),
    ("passed_file_bodies", Fd.passed_file_bodies, Q.PASSED_FILE_BODIES_SQL, ["file_id", "pos"]),
    ("body_cells", Fd.body_cells, Q.BODY_CELLS_SQL, ["file_id", "pos", "cell_no"]),
    ("digit_cells", Fd.digit_cells, Q.DIGIT_CELLS_SQL, ["file_id", "pos", "cell_no"]),
    ("validation_log", Fd.validation_log, Q.VALIDATION_LOG_SQL, ["file_id"]),
    ("rejected_files", Fd.rejected_files, Q.REJECTED_FILES_SQL, ["file_id"]),
    ("cell_rule_counts", Fd.cell_rule_counts, Q.CELL_RULE_COUNTS_SQL, ["feed_name", "rule"]),
    ("feed_daily_pass_rate", Fd.feed_daily_pass_rate, Q.FEED_DAILY_PASS_RATE_SQL, ["feed_name", "day"]),
    ("reject_reasons_by_feed", Fd.reject_reasons_by_feed, Q.REJECT_REASONS_BY_FEED_SQL,
     ["feed_name", "contract_id", "reason"]),
    ("worst_files_top10", Fd.worst_files_top10, Q.WORST_FILES_TOP10_SQL, ["rank"]),
    ("mark_stats_by_column", Fd.mark_stats_by_column, Q.MARK_STATS_BY_COLUMN_SQL,
     ["feed_name", "column_name"]),
    ("student_marks", Fd.student_marks, Q.STUDENT_MARKS_SQL, ["file_id", "pos", "cell_no"]),
    ("header_drift", Fd.header_drift, Q.HEADER_DRIFT_SQL, ["file_id"]),
    ("duplicate_deliveries", Fd.duplicate_deliveries, Q.DUPLICATE_DELIVERIES_SQL, ["file_id"]),
    ("missing_deliveries", Fd.missing_deliveries, Q.MISSING_DELIVERIES_SQL, ["feed_name", "business_date"]),
    ("late_files", Fd.late_files, Q.LATE_FILES_SQL, ["file_id"]),
    ("validation_run_summary", Fd.validation_run_summary, Q.VALIDATION_RUN_SUMMARY_SQL, ["run_month"]),
    ("student_results", Fd.student_results, Q.STUDENT_RESULTS_SQL, ["feed_name", "student_id"]),
    ("contract_drafts", Fd.contract_drafts, Q.CONTRACT_DRAFTS_SQL, ["feed_name", "contract_id"]),
    ("wrong_version_files", Fd.wrong_version_files, Q.WRONG_VERSION_FILES_SQL, ["file_id", "fits_contract_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, query, sql, key):
    base = data_dir(folder)
    actual = query(spark, base).toPandas()
    expected = duck(base).execute(sql).fetchdf()
    assert_same(actual, expected, key)


def test_distinct_students_close_to_exact(spark):
    base = data_dir("sf0.01")
    got = Fd.approx_distinct_students(spark, base).toPandas().set_index("feed_name")
    exact = duck(base).execute(Q.APPROX_DISTINCT_STUDENTS_EXACT_SQL).fetchdf().set_index("feed_name")
    assert sorted(got.index) == sorted(exact.index)
    for feed, row in exact.iterrows():
        g = got.loc[feed]
        assert g["body_rows"] == row["body_rows"]
        if row["students"] < 100:
            assert g["students"] == row["students"]
        else:
            assert abs(g["students"] - row["students"]) <= 0.05 * row["students"]
