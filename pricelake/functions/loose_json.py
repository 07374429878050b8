"""Extract fields from JSON objects whose values may be of any type.

Spark's JSON readers lose either a value's type (``0`` vs. ``"0"``) or its formatting (``88.70``).
To preserve both, every scalar is rewritten as a tagged string before parsing: the string ``"0"``
becomes ``":0"``, and a number or boolean such as ``88.70`` becomes ``"88.70:"``.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from pricelake.schemas import STRING, struct

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_LITERAL_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false"
_SCALAR_PREFIX_PATTERN = (
    rf'(?:"{_STRING_BODY_PATTERN}"|[^":]++|:(?!\s*+["\dtf-]))*+:\s*+'
)
_NEXT_SCALAR_PATTERN = (
    rf'\G({_SCALAR_PREFIX_PATTERN})(?:"({_STRING_BODY_PATTERN})"|({_LITERAL_PATTERN}))'
)
_EMPTY_VALUE_PATTERN = r"^(?:[\[{]|:\z|false:|-?0(?:\.0++)?(?:[eE][+-]?\d++)?:)"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_tagged_json(payload: Column | str, field_mapping: dict[str, str]) -> Column:
    """Tag and parse a JSON payload for use with ``extract_single_object``.

    ``field_mapping`` maps top-level keys, which may differ only in case, to output field names.
    """
    parse_schema, output_schema = (
        struct(
            items=ArrayType(struct(end=STRING, **dict.fromkeys(names, STRING))),
            broken=STRING,
        )
        for names in (field_mapping, field_mapping.values())
    )
    tagged = regexp_replace(payload, _NEXT_SCALAR_PATTERN, '$1"$3:$2"')
    # The parser ignores trailing content after a complete value. The untagged sentinel is parsed as
    # the second item only if the payload contains exactly one value.
    wrapped = concat(lit('{"items":['), tagged, lit(',{"end":"end"}]}'))
    return from_json(wrapped, parse_schema, _STRICT_JSON_OPTIONS).cast(output_schema)


def extract_single_object(parsed: Column) -> Column:
    """Return a struct of tagged values, or null if the payload is not exactly one JSON object."""
    is_single_object = parsed["broken"].isNull() & (
        get(parsed["items"], 1)["end"] == "end"
    )
    return when(is_single_object, get(parsed["items"], 0))


def first_truthy_scalar(values: Sequence[Column]) -> Column:
    """Return the first tagged value that isn't null, false, 0, empty or nested, else the last."""
    *candidates, fallback = values
    return coalesce(
        *(when(~value.rlike(_EMPTY_VALUE_PATTERN), value) for value in candidates),
        fallback,
    )


def tagged_to_string(value: Column) -> Column:
    """Untag a value: numbers keep their format, booleans are ``True``/``False``, nested is null."""
    return (
        when(value.startswith(":"), substr(value, lit(2)))
        .when(value == "true:", "True")
        .when(value == "false:", "False")
        .when(value.endswith(":"), substring_index(value, ":", 1))
    )


def row_to_json() -> Column:
    """Serialize the entire row as a JSON object, including null fields."""
    return to_json(F.struct("*"), {"ignoreNullFields": "false"})
