"""Price parsing and fixed-point arithmetic that avoids double rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit, rint, try_divide, when

from pricelake.schemas import PERCENT, PRICE

# Spark's cast alone would also accept "nan", "1d" and hexadecimal numbers.
_NUMBER_PATTERN = (
    r"(?i)^\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)\s*+\z"
)

_PRICE_SUM_TYPE = "decimal(24,4)"

# A tick is one unit in the last decimal place of a stored price.
TICKS_PER_UNIT = 10**PRICE.scale

# Floating-point prices within this distance of an outlier bound or bin edge count as equal to it.
TOLERANCE = 1e-9


def parse_price(text: Column) -> Column:
    """Parse a decimal number or infinity as a double, returning null for any other text."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def zero_if_null_or_negative(price: Column) -> Column:
    """Replace null and negative prices with 0."""
    return greatest(lit(0.0), price)


def is_finite(value: Column | str) -> Column:
    """Check whether ``value`` is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def to_decimal_price(price: Column) -> Column:
    """Cast to the warehouse price type (four decimals, half away from zero); null on overflow."""
    return price.try_cast(PRICE)


def to_ticks(price: Column) -> Column:
    """Convert a stored price to a whole number of ticks.

    Tick values are below 10^14, so a double represents them, their quartiles and IQR bounds exactly.
    """
    return rint(price.cast("double") * TICKS_PER_UNIT)


def from_ticks(ticks: Column) -> Column:
    """Convert ticks to a floating-point price."""
    return ticks / TICKS_PER_UNIT


def sum_prices(price_sql: str) -> Column:
    """Compute the exact sum of stored prices, given a column name or SQL expression.

    Spark sums high-precision decimals using BigDecimal. Splitting the ticks into three 16-bit parts
    and summing them as longs is much faster and cannot overflow below 10^14 rows.
    """
    ticks = f"bigint(rint(double({price_sql}) * {TICKS_PER_UNIT}))"
    parts = {
        1: f"{ticks} & 65535",
        2**16: f"({ticks} >> 16) & 65535",
        2**32: f"{ticks} >> 32",
    }
    total = " + ".join(
        f"CAST(sum({part}) AS DECIMAL(19)) * {weight}" for weight, part in parts.items()
    )
    return expr(f"({total}) * 0.0001").cast(_PRICE_SUM_TYPE)


def mean_price(total: Column, count: Column | str) -> Column:
    """Divide a decimal total by a count, rounding to four decimal places; null if the count is 0.

    Using ``avg`` or a higher-precision total would first round to eight places, causing double
    rounding for some means. The intermediate quotient here keeps eighteen places.
    """
    return try_divide(total.cast(_PRICE_SUM_TYPE), count).cast(PRICE)


def percent_change(current: Column, previous: Column) -> Column:
    """Compute the percent change to two decimal places; null if ``previous`` is null or 0."""
    return try_divide((current - previous) * 100, previous).cast(PERCENT)
