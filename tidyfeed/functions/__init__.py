"""Column expressions (JVM-side, inside whole-stage codegen) shared by the operators."""

from tidyfeed.functions.text import (
    NUMBER_PATTERN,
    OBS_TIME_PATTERN,
    csv_cells,
    digits_only,
    is_bad_number,
    nonempty_count,
    parse_int_text,
    parse_number,
    parse_obs_time,
    leaves_cell_open,
    starts_upper,
)
from tidyfeed.functions.messages import finding_message

__all__ = [
    "NUMBER_PATTERN",
    "OBS_TIME_PATTERN",
    "csv_cells",
    "digits_only",
    "finding_message",
    "is_bad_number",
    "nonempty_count",
    "parse_int_text",
    "parse_number",
    "parse_obs_time",
    "leaves_cell_open",
    "starts_upper",
]
