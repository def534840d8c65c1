"""Cell checks on the body records of files that passed the layout checks.

Body records lie strictly between the header and the footer, whatever their width. Cells are
numbered from 1; cells missing from a short record are not visited. Per cell the first rule
that applies wins:

============================  ===========================  ============
cell                          finding                      severity
============================  ===========================  ============
empty string                  ``empty_cell``               error
digits, cell 2+, 1..100       ``valid_mark``               info
digits, cell 2+, 0 or >100    (strict) ``mark_out_of_range``  error
other digits                  nothing
cell 2, not upper-case first  ``name_not_capitalized``     error
anything else                 nothing
============================  ===========================  ============

Findings never change a verdict. Records of rejected files are gone before any cell is
exploded, so these files cost nothing beyond their layout check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyfeed.functions.messages import finding_message
from tidyfeed.functions.text import digits_only, starts_upper

MARK_LOW, MARK_HIGH = 1, 100


def body_records(passed: DataFrame) -> DataFrame:
    """Records of passed files (``layout.passed_records``) with header_pos < pos < footer_pos: file_id, pos,
    cells, width, and their file's header_names."""
    body = passed.where((F.col("pos") > F.col("header_pos")) & (F.col("pos") < F.col("footer_pos")))
    return body.select("file_id", "pos", "cells", "width", "header_names")


def body_cells(body: DataFrame) -> DataFrame:
    """One row per body cell with its column name (the header name at that cell number)."""
    exploded = body.select(
        "file_id", "pos", "header_names", F.posexplode("cells").alias("_i", "value"))
    cell_no = (F.col("_i") + 1).cast("bigint")
    return exploded.select(
        "file_id", "pos", cell_no.alias("cell_no"), "value",
        F.try_element_at("header_names", cell_no.cast("int")).alias("column_name"))


def parse_digits(value: Column | str = "value"):
    """The decimal value of an all-digit cell; null when it exceeds 64-bit range."""
    return (F.col(value) if isinstance(value, str) else value).try_cast("bigint")


def digit_cells(cells: DataFrame, *keep: str) -> DataFrame:
    """All-digit cells parsed: value, number, positive, in_range, then the columns to ``keep``."""
    d = cells.where(digits_only("value")).withColumn("number", parse_digits())
    return d.select(
        "file_id", "pos", "cell_no", "value", "number",
        F.coalesce(F.col("number") > 0, F.lit(True)).alias("positive"),
        ((F.col("cell_no") >= 2) & F.coalesce(F.col("number").between(MARK_LOW, MARK_HIGH),
                                              F.lit(False))).alias("in_range"), *keep)


def _rule(strict: bool, v: Column, cell_no: Column) -> Column:
    digits = digits_only(v)
    number = parse_digits(v)
    in_range = F.coalesce(number.between(MARK_LOW, MARK_HIGH), F.lit(False))
    rule = (F.when(v == "", F.lit("empty_cell"))
            .when(digits & (cell_no >= 2) & in_range, F.lit("valid_mark")))
    if strict:
        rule = rule.when(digits & (cell_no >= 2), F.lit("mark_out_of_range"))
    return (rule.when(digits, F.lit(None))
            .when((cell_no == 2) & ~starts_upper(v), F.lit("name_not_capitalized")))


def cell_findings(body: DataFrame, strict: bool = False) -> DataFrame:
    """One finding per flagged body cell: file_id, pos, cell_no, rule, severity, value."""
    cells = body.select("file_id", "pos", F.posexplode("cells").alias("_i", "value")).select(
        "file_id", "pos", (F.col("_i") + 1).cast("bigint").alias("cell_no"), "value")
    flagged = cells.withColumn("rule", _rule(strict, F.col("value"), F.col("cell_no"))).where(F.col("rule").isNotNull())
    return flagged.select(
        "file_id", "pos", "cell_no", "rule",
        F.when(F.col("rule") == "valid_mark", "info").otherwise("error").alias("severity"),
        "value")


def record_errors(strict: bool = False) -> Column:
    """Number of error findings in a record's ``cells``, as ``cell_findings`` lists them.

    Unless ``strict``, only empty cells and cell 2 can have one, so the other cells are looked at no further.
    """
    def wrong(v: Column, i: Column) -> Column:
        found = F.coalesce(_rule(strict, v, i + 1) != "valid_mark", F.lit(False))
        return found if strict else (v == "") | ((i == 1) & found)

    return F.size(F.filter("cells", wrong))


def finding_messages(findings: DataFrame) -> DataFrame:
    """Each finding rendered as the validator's log line."""
    return findings.select("file_id", "pos", "cell_no", "rule", finding_message().alias("message"))


def student_marks(body: DataFrame, *keep: str, first_mark: int = 4, high: int = MARK_HIGH) -> DataFrame:
    """Long typed marks: one row per mark cell (4th onward) of each body record with 4+ cells.

    mark is the cell's number when it is ASCII digits and at most ``high`` (0 counts), else
    null; student_id, first_name and group_code are cells 1-3 as written. The columns to ``keep`` follow.
    """
    exploded = body.where(F.col("width") >= first_mark).select(
        "file_id", "pos", "header_names", *keep,
        F.try_element_at("cells", F.lit(1)).alias("student_id"),
        F.try_element_at("cells", F.lit(2)).alias("first_name"),
        F.try_element_at("cells", F.lit(3)).alias("group_code"),
        F.posexplode("cells").alias("_i", "value"),
    ).where(F.col("_i") >= first_mark - 1)
    cell_no = (F.col("_i") + 1).cast("bigint")
    number = parse_digits()
    return exploded.select(
        "file_id", "pos", cell_no.alias("cell_no"), "student_id", "first_name", "group_code",
        F.try_element_at("header_names", cell_no.cast("int")).alias("subject"),
        F.when(digits_only("value") & (number <= high), number.cast("int")).alias("mark"), *keep)


def student_results(marks: DataFrame, files: DataFrame) -> DataFrame:
    """One result per feed and student from all deliveries of its marks.

    Of the rows of a feed, student and subject only the last delivered counts (by delivered_at, then
    file_id, pos, cell_no), also if its mark is null: that withdraws an earlier mark. Name and group come
    from the student's last row. Rows without a student id or subject are left out; text compares
    exactly. Delivering the last file again changes nothing.
    """
    order = ["delivered_at", "file_id", "pos", "cell_no"]
    rows = (marks.where("student_id != '' and subject != ''")
            .join(files.select("file_id", "feed_name", "delivered_at"), "file_id"))
    latest = rows.groupBy("feed_name", "student_id", "subject").agg(
        F.max(F.struct(*order, "first_name", "group_code", "mark")).alias("last"))
    return latest.groupBy("feed_name", "student_id").agg(
        F.max("last").alias("last"), F.count(F.lit(1)).alias("subjects"),
        F.count("last.mark").alias("marks"), F.avg("last.mark").alias("mean_mark")).select(
        "feed_name", "student_id", "last.first_name", "last.group_code", "subjects", "marks", "mean_mark")
