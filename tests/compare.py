"""Helpers for collecting results and comparing them with expected rows or DuckDB queries."""

import math


def records(result):
    """Collect a DataFrame or DuckDB relation as a list of dicts, with timestamps in UTC."""
    return (
        result.toArrow() if hasattr(result, "toArrow") else result.to_arrow_table()
    ).to_pylist()


def _row_sort_key(row):
    return [
        repr(float(f"{value:.6g}")) if isinstance(value, float) else str(value)
        for value in row
    ]


def rows(frame, *columns):
    """Collect a DataFrame as a list of tuples, sorted by their string representation."""
    selected = frame.select(*columns) if columns else frame
    return sorted((tuple(row.values()) for row in records(selected)), key=_row_sort_key)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(frame, expected):
    """Assert that the DataFrame contains exactly the expected tuples or dicts, in any order."""
    columns = frame.columns
    tuples = [
        tuple(map(row.get, columns)) if isinstance(row, dict) else row
        for row in expected
    ]
    actual_rows = rows(frame)
    expected_rows = sorted(tuples, key=_row_sort_key)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(_values_equal, a, b))
    ]
    assert mismatches[:3] == []
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(frame, duck, sql):
    """Assert that the DataFrame's columns, types and rows match a non-empty DuckDB result."""
    expected = duck.sql(sql)
    types = [str(dtype).lower() for dtype in expected.types]
    spark_types = {
        "varchar": "string",
        "integer": "int",
        "timestamp with time zone": "timestamp",
    }
    assert frame.dtypes == [
        (c, spark_types.get(t, t)) for c, t in zip(expected.columns, types)
    ]
    expected_rows = records(expected)
    assert expected_rows
    assert_rows_equal(frame, expected_rows)


def get_physical_plan(frame):
    """Return the physical plan as a string."""
    return frame._jdf.queryExecution().executedPlan().toString()
