"""Parse downloaded CSV sheets in bulk, with one sheet per input row.

Lines are numbered within each row, so these operators need no shuffle and support streaming.
Columns other than ``body`` pass through to the output.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    expr,
    get,
    isnull,
    lit,
    named_struct,
    octet_length,
    regexp_count,
    regexp_extract,
    size,
    sort_array,
    when,
)

from pricelake.functions.delimited import (
    LINE_END_PATTERN,
    has_first_cell,
    missing_to_null,
    split_cells,
    split_lines,
)
from pricelake.functions.evaluation import evaluate_once
from pricelake.functions.text import WHITE_SPACE, blank_to_null, record_id
from pricelake.vocabulary import SERIES_CODES

_INDENT_CHARS = "".join(
    f"\\u{ord(char):04x}" for char in WHITE_SPACE if char not in "\r\n"
)


@dataclass(frozen=True)
class SheetLayout:
    """Expected header layout of a sheet.

    The header is the first line that starts with ``date_column``. Cells beyond ``width`` are
    ignored, and a header with fewer cells is rejected. Other columns are read only if their name
    exactly matches an entry in ``series``.
    """

    date_column: str = "Date"
    width: int = 7
    series: tuple[str, ...] = tuple(SERIES_CODES)


STANDARD_LAYOUT = SheetLayout()


def _passthrough_columns(sheets: DataFrame) -> list[str]:
    return [name for name in sheets.columns if name != "body"]


def _with_header(sheets: DataFrame, layout: SheetLayout) -> DataFrame:
    """Add ``sheet_status``, plus the header cells and ``header_index`` if a header is found."""
    header_prefix = f"[{_INDENT_CHARS}]*+{re.escape(layout.date_column)},"
    header_pattern = rf"^((?:(?!{header_prefix})[^\r\n]*+(?:{LINE_END_PATTERN}))*+)({header_prefix}[^\r\n]*+)"
    preamble, header_line = (
        regexp_extract("body", header_pattern, group) for group in (1, 2)
    )
    has_header = expr("header <> ''")
    header_columns = {
        "header": when(has_header, split_cells(col("header"))),
        "header_index": when(has_header, regexp_count(preamble, lit(LINE_END_PATTERN))),
    }
    status = (
        when(isnull("header"), "NO_HEADER")
        .when(size("header") < layout.width, "TOO_NARROW")
        .when(get("header", 0) != layout.date_column, "NO_DATE_COLUMN")
        .otherwise("OK")
    )
    with_header_line = sheets.withColumn("header", evaluate_once(header_line))
    return with_header_line.withColumns(header_columns).withColumn(
        "sheet_status", status
    )


def locate_headers(
    sheets: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return each sheet's ``header_index`` (zero-based), ``column_count`` and ``sheet_status``."""
    return _with_header(sheets, layout).select(
        *_passthrough_columns(sheets),
        "header_index",
        expr("array_size(header) AS column_count"),
        "sheet_status",
    )


def find_unparseable_sheets(
    sheets: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return sheets with a missing or invalid header, with the reason in ``sheet_status``."""
    invalid_sheets = _with_header(sheets, layout).filter("sheet_status <> 'OK'")
    return invalid_sheets.select(*_passthrough_columns(sheets), "sheet_status")


def _series_column_positions(layout: SheetLayout) -> Column:
    """Return each series' uppercase ``name`` and first zero-based index (``place``), or -1."""
    header = F.slice("header", 1, layout.width)

    def build_position_struct(name: str) -> Column:
        position = array_position(header, name).cast("int") - 1
        return named_struct(lit("place"), position, lit("name"), lit(name.upper()))

    return array(*map(build_position_struct, layout.series))


def _parse_dated_lines(
    sheets: DataFrame, layout: SheetLayout, series_positions: Column
) -> DataFrame:
    """Split the dated lines of valid sheets into ``cells``, computing ``series`` once per sheet."""
    passthrough_columns = _passthrough_columns(sheets)
    data_lines = F.slice(
        split_lines("body"), expr("header_index + 2"), octet_length("body")
    )
    return (
        _with_header(sheets, layout)
        .withColumns(
            {"lines": F.filter(data_lines, has_first_cell), "series": series_positions}
        )
        .withColumn("row_count", array_size("lines"))
        .selectExpr(
            "*",
            "posexplode(if(sheet_status = 'OK', lines, NULL)) AS (line_index, line)",
        )
        .select(
            *passthrough_columns,
            "series",
            "row_count",
            expr("line_index + 1 AS row_no"),
            split_cells(col("line")).alias("cells"),
        )
    )


def parse_wide(sheets: DataFrame, layout: SheetLayout = STANDARD_LAYOUT) -> DataFrame:
    """Parse each dated line into ``row_no``, ``date_text`` and a string column per known series."""
    series_cells = {
        re.sub(r"\W+", "_", name.lower()): expr(f"get(cells, series[{index}].place)")
        for index, name in enumerate(layout.series)
    }
    return _parse_dated_lines(sheets, layout, _series_column_positions(layout)).select(
        *_passthrough_columns(sheets),
        "row_no",
        expr("cells[0] AS date_text"),
        *(missing_to_null(cell).alias(column) for column, cell in series_cells.items()),
    )


def max_record_count(layout: SheetLayout = STANDARD_LAYOUT) -> Column:
    """Return an upper bound on a sheet's record count, based on the line count of ``body``."""
    return regexp_count("body", lit(LINE_END_PATTERN)).cast("long") * len(layout.series)


def unpivot_series(
    sheets: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Unpivot to one record per dated line and known series in the sheet, including empty cells.

    ``ordinal`` is contiguous from 1, numbering one series at a time in header order.
    """
    present_series = F.filter(
        _series_column_positions(layout), lambda series: series["place"] >= 0
    )
    price_text = blank_to_null(missing_to_null(expr("get(cells, one.place)")))
    return (
        _parse_dated_lines(sheets, layout, sort_array(present_series))
        .withColumn("ref_period", blank_to_null(get("cells", 0)))
        .selectExpr("*", "posexplode_outer(series) AS (series_index, one)")
        .filter("one IS NOT NULL")
        .select(
            *_passthrough_columns(sheets),
            expr("bigint(series_index) * row_count + row_no AS ordinal"),
            expr("one.name AS commodity_name"),
            "ref_period",
            price_text.alias("price_text"),
        )
        .withColumn("record_id", record_id("commodity_name", "ref_period", "ordinal"))
    )
