"""Month, ordinal day and UTC formatting helpers, all independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    expr,
    lit,
    month,
    substring_index,
    timestamp_add,
    translate,
    trunc,
    unix_date,
    unix_seconds,
    year,
)

_PERIOD_PATTERN = r"^(?!0000)\d{4}-(?:0?[1-9]|1[0-2])\z"
_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()


def is_period(text: Column) -> Column:
    """Check whether ``text`` is exactly a year-month string, such as ``2024-01`` or ``2024-1``."""
    return text.rlike(_PERIOD_PATTERN)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by 1."""
    return year(date_col) * 12 + month(date_col) - 1


def month_from_index(index: Column) -> Column:
    """Convert a ``month_index`` value to the first day of that month."""
    return add_months(expr("DATE '1970-01-01'"), index - 1970 * 12)


def month_label(date_col: Column) -> Column:
    """Format a date as a year-month string, such as ``2024-01``."""
    return substring_index(date_col.cast("string"), "-", 2)


def ordinal_day(date_col: Column | str) -> Column:
    """Return the proleptic Gregorian ordinal of a date, where 0001-01-01 is 1."""
    return unix_date(date_col) + _EPOCH_ORDINAL


def job_timestamp(clock: datetime | None = None) -> Column:
    """Return a job-wide timestamp literal: ``clock`` (UTC if naive), or the current time."""
    clock = clock or datetime.now(timezone.utc)
    return lit(clock if clock.tzinfo else clock.replace(tzinfo=timezone.utc))


def _truncate_to_utc_second(timestamp: Column | str) -> Column:
    epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _truncate_to_utc_second(timestamp).cast("date")


def utc_run_id(timestamp: Column | str) -> Column:
    """The instant in UTC as a run id, such as ``20251002_013000``."""
    return translate(_truncate_to_utc_second(timestamp).cast("string"), " -:", "_")


def format_utc_iso(timestamp: Column | str) -> Column:
    """Format a timestamp as UTC ISO 8601, truncated to seconds: ``2025-10-02T01:30:00+00:00``."""
    return concat(
        translate(_truncate_to_utc_second(timestamp).cast("string"), " ", "T"),
        lit("+00:00"),
    )
