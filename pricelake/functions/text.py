"""String helpers for trimming whitespace, normalizing names and building record ids."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, concat_ws, length, lit, nullif, upper

from pricelake.vocabulary import UNKNOWN

# Spark's trim removes only ASCII spaces. U+3000 is the highest whitespace code point in Unicode.
WHITE_SPACE = "".join(
    chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def blank_to_null(text: Column | str) -> Column:
    """Strip whitespace, returning null if the result is empty."""
    return nullif(strip(text), lit(""))


def normalize_text(text: Column | str) -> Column:
    """Strip and uppercase ``text``, replacing null with an empty string."""
    return coalesce(upper(strip(text)), lit(""))


def normalize_name(text: Column | str) -> Column:
    """Strip and uppercase ``text``, replacing null and blank values with ``UNKNOWN``."""
    return coalesce(upper(blank_to_null(text)), lit(UNKNOWN))


def record_id(
    name: Column | str, period: Column | str, ordinal: Column | str
) -> Column:
    """A record's label within its run, such as ``MEAT_2024-01_3``. It recurs in other runs."""
    return concat_ws("_", name, coalesce(period, lit("NODATE")), ordinal)


def total_length(columns: list[str]) -> Column:
    """Return the combined length of string columns in code points, treating null as empty."""
    return length(concat_ws("", *columns))
