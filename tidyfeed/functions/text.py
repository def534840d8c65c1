"""Parsing raw text into typed values, as built-in Column expressions.

Every parser is total: text that does not parse becomes null instead of raising, so one bad
row never fails a job (ANSI mode included).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An observation date: YYYY-MM-DD, optionally a space or T and HH:MM:SS.
OBS_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
# A metric number: optional sign, ASCII digits, optionally a point and more digits.
NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# A base-10 integer as a contract states it.
INT_PATTERN = r"\A[+-]?[0-9]+\z"
# A cell of ASCII digits only: no sign, point, space or other scripts' digits.
DIGITS_PATTERN = r"\A[0-9]+\z"
# One CSV cell followed by its comma: a quoted cell (doubled quotes inside), perhaps with more text after
# its closing quote, or plain text. Possessive repeats keep long cells from deepening the regex engine's stack.
CSV_CELL_PATTERN = r'("(?:[^"]++|"")*+"[^,]*+|[^,]*+),'
# The two parts of a quoted cell: what stands between its quotes, and after them.
QUOTED_CELL_PATTERN = r'(?s)\A"((?:[^"]++|"")*+)"(.*)\z'
# A line whose last cell starts with a quote that the line does not close.
OPEN_CELL_PATTERN = (r'\A(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+)?+,)*+"(?:[^"]++|"")*+\z')


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip_spaces(c: Column) -> Column:
    return F.btrim(c, F.lit(" "))


def parse_obs_time(c: Column | str) -> Column:
    """Observation text to TIMESTAMP_NTZ; null unless it names a real date and time.

    Surrounding spaces are ignored; ``T`` may separate date and time; date-only text is
    midnight. Impossible dates such as Feb 30 become null.
    """
    s = _strip_spaces(_col(c))
    return F.when(s.rlike(OBS_TIME_PATTERN),
                  F.regexp_replace(s, "T", " ").try_cast("timestamp_ntz"))


def parse_number(c: Column | str) -> Column:
    """Metric text to DOUBLE; null for anything but a plain signed decimal number."""
    s = _strip_spaces(_col(c))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def is_bad_number(c: Column | str) -> Column:
    """True when the text is present, not blank, and still not a number."""
    s = _strip_spaces(_col(c))
    return s.isNotNull() & (s != "") & ~F.coalesce(s.rlike(NUMBER_PATTERN), F.lit(False))


def parse_int_text(c: Column | str) -> Column:
    """A contract value read as a base-10 integer (``05`` is 5); null if it is not one."""
    s = F.trim(_col(c))
    return F.when(s.rlike(INT_PATTERN), s.try_cast("bigint"))


def digits_only(c: Column | str) -> Column:
    """True for one or more ASCII digits and nothing else."""
    return F.coalesce(_col(c).rlike(DIGITS_PATTERN), F.lit(False))


def starts_upper(c: Column | str) -> Column:
    """True when the first character is an upper-case letter (``É`` counts, ``-`` does not)."""
    return F.coalesce(_col(c).rlike(r"^\p{Lu}"), F.lit(False))


def leaves_cell_open(line: Column | str, inside: bool) -> Column:
    """True when a quoted cell is still open at the end of a line that began ``inside`` one or not.

    Only a quote at the start of a cell opens it; quotes further on in plain text do nothing.
    """
    text = F.concat(F.lit('"'), _col(line)) if inside else _col(line)
    # A line without quotes changes nothing.
    return F.when(_col(line).contains('"'), text.rlike(OPEN_CELL_PATTERN)).when(_col(line).isNotNull(), F.lit(inside))


def nonempty_count(cells: Column | str) -> Column:
    """Number of cells that are not the empty string."""
    return F.size(F.filter(_col(cells), lambda x: x != ""))


def csv_cells(record: Column | str) -> Column:
    """Split one CSV record into its cell values.

    Cells are comma separated; a cell that starts with a quote runs to its closing quote and
    a doubled quote inside stands for one quote. Text between the closing quote and the next
    comma belongs to the cell as it is. Quotes around a cell are removed, nothing is trimmed,
    and an empty record has no cells.
    """
    rec = _col(record)
    raw = F.regexp_extract_all(F.concat(rec, F.lit(",")), F.lit(CSV_CELL_PATTERN), 1)
    unquoted = F.transform(
        raw,
        lambda x: F.when(
            x.startswith('"') & x.rlike(QUOTED_CELL_PATTERN),
            F.concat(F.replace(F.regexp_extract(x, QUOTED_CELL_PATTERN, 1), F.lit('""'), F.lit('"')),
                     F.regexp_extract(x, QUOTED_CELL_PATTERN, 2)),
        ).otherwise(x),
    )
    return (F.when(rec == "", F.array().cast("array<string>")).when(rec.contains('"'), unquoted)
            .otherwise(F.split(rec, ",", -1)))
