"""Log message text of a cell finding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finding_message(rule: Column | str = "rule", pos: Column | str = "pos",
                    cell_no: Column | str = "cell_no", value: Column | str = "value") -> Column:
    """The validator's wording for a finding, with single spaces and decimal numbers."""
    rule, pos, cell_no, value = (F.col(c) if isinstance(c, str) else c
                                 for c in (rule, pos, cell_no, value))
    return (
        F.when(rule == "empty_cell",
               F.format_string("in row %d cell number %d value is null", pos, cell_no))
        .when(rule == "name_not_capitalized",
              F.format_string("in row number %d cell number %d %s is not valid", pos, cell_no, value))
        .when(rule == "valid_mark", F.format_string("%d valid marks", cell_no))
        .when(rule == "mark_out_of_range",
              F.format_string("in row %d cell number %d mark %s is out of range", pos, cell_no, value))
    )
