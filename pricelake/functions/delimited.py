"""Parse CSV text in a column into lines and cells. Multiline quoted cells are not supported."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

LINE_END_PATTERN = r"\r\n|\n|\r"

# Missing-value markers used in spreadsheet exports.
MISSING_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'
_COMMA_AND_CELL_PATTERN = rf",({_QUOTED_CELL_PATTERN}(?=,|\z)|[^,]*+)"
_MISSING_VALUE_PATTERN = "|".join(re.escape(value) for value in MISSING_VALUES)
_MISSING_FIRST_CELL_PATTERN = (
    rf'^(?:[ \t]*+\z|("?)(?:{_MISSING_VALUE_PATTERN})\1(?:,|\z))'
)


def split_lines(text: Column | str) -> Column:
    """Split text into lines. Splitting on a single character is much faster than on a regex."""
    for line_ending in ("\r\n", "\r"):
        text = replace(text, lit(line_ending), lit("\n"))
    return split(text, "\n")


def _unquote(cell: Column) -> Column:
    inner = substring(cell, 2, length(cell) - 2)
    unescaped = replace(inner, lit('""'), lit('"'))
    return when(cell.rlike(rf"^{_QUOTED_CELL_PATTERN}\z"), unescaped).otherwise(cell)


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells, preserving quoted commas and removing enclosing quotes."""
    raw_cells = regexp_extract_all(
        concat(lit(","), line), lit(_COMMA_AND_CELL_PATTERN), 1
    )
    return when(line.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(line, ",")
    )


def missing_to_null(cell: Column) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return when(~array_contains(lit(list(MISSING_VALUES)), cell), cell)


def has_first_cell(line: Column) -> Column:
    """Check whether the line is non-blank and its first cell is not a missing value."""
    return ~line.rlike(_MISSING_FIRST_CELL_PATTERN)
