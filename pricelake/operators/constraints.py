"""Validate warehouse constraints, which Parquet tables do not enforce."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, inline, isnotnull, lit

from pricelake.operators.dimensions import DIMENSIONS, dimension_ids, members
from pricelake.operators.joins import broadcast_if_files_small, skew_join
from pricelake.operators.star import StarSchema, join_dimension
from pricelake.schemas import GRAIN
from pricelake.vocabulary import DEFAULT_CURRENCY, DEFAULT_UNIT


class Rule(NamedTuple):
    """A column constraint, with a SQL predicate that is true for rows that violate it."""

    name: str
    column: str
    broken_if: str


def _build_column_rules(
    required: Sequence[str], max_lengths: dict[str, int]
) -> list[Rule]:
    return [
        *(Rule("NOT_NULL", column, f"{column} IS NULL") for column in required),
        *(
            Rule("TOO_LONG", name, f"length({name}) > {limit}")
            for name, limit in max_lengths.items()
        ),
    ]


FACT_DEFAULTS = {"currency_code": DEFAULT_CURRENCY, "unit": DEFAULT_UNIT}
FACT_MAX_LENGTHS = {
    "currency_code": 16,
    "unit": 32,
    "source_system": 64,
    "source_record_id": 256,
}
FACT_UNIQUE_KEYS = {"OBSERVATION_ID": ["observation_id"], "GRAIN": GRAIN}

# The price bounds are the first values that round to 10^10 and -0.0001 at four decimal places.
# Spark orders NaN above every number, so NaN is reported as out of range rather than negative.
FACT_RULES = [
    *_build_column_rules([*GRAIN, "price_value", "source_record_id"], FACT_MAX_LENGTHS),
    Rule("OUT_OF_RANGE", "price_value", "abs(price_value) >= 9999999999.99995D"),
    Rule("NEGATIVE", "price_value", "price_value <= -0.00005D"),
    Rule("NOT_FIRST_DAY", "price_month", "dayofmonth(price_month) <> 1"),
]

# These rules require the columns added by ``flag_orphans``.
ORPHAN_RULES = [
    Rule("UNKNOWN_ID", dim.id_column, f"unknown_{dim.name}") for dim in DIMENSIONS
]


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return whether a row violates at least one rule; never null."""
    return expr(f"({' OR '.join(rule.broken_if for rule in rules)}) IS TRUE")


def _build_rule_array(rules: Sequence[Rule], template: str) -> Column:
    entries = ", ".join(
        f"if({template.format(rule.broken_if)},"
        f" struct('{rule.name}' AS rule_name, '{rule.column}' AS column_name), NULL)"
        for rule in rules
    )
    return expr(f"array_compact(array({entries}))")


def violated_rules(rules: Sequence[Rule]) -> Column:
    """Return an array with the ``rule_name`` and ``column_name`` of each rule a row violates."""
    return _build_rule_array(rules, "{}")


def violated_rules_in_group(rules: Sequence[Rule]) -> Column:
    """Return an aggregate expression listing the rules violated by any row in a group."""
    return _build_rule_array(rules, "bool_or({})")


def find_violations(
    df: DataFrame, rules: Sequence[Rule], *columns: Column | str
) -> DataFrame:
    """Return one row per violation, with ``columns``, ``rule_name`` and ``column_name``."""
    return df.filter(violates_any(rules)).select(
        *columns, inline(violated_rules(rules))
    )


def flag_orphans(df: DataFrame, star: StarSchema) -> DataFrame:
    """Add ``unknown_commodity`` and ``unknown_region`` to flag unmatched non-null foreign keys."""
    for dim in DIMENSIONS:
        flag = f"unknown_{dim.name}"
        dim_df = dim.table_in(star).withColumn(flag, lit(False))
        df = join_dimension(df, dim_df, dim.id_column, flag, how="left")
        df = df.withColumn(flag, coalesce(flag, isnotnull(dim.id_column)))
    return df


def find_orphans(df: DataFrame, star: StarSchema, *columns: str) -> DataFrame:
    """Return ``columns``, ``column_name`` and ``missing_id`` for each orphaned foreign key."""
    dim_keys = broadcast_if_files_small(members(star).select("dim_name", "dim_id"))
    return (
        dimension_ids(df, *columns)
        .filter("dim_id IS NOT NULL")
        .join(dim_keys, dim_keys.columns, "left_anti")
        .selectExpr(
            *columns, "concat(dim_name, '_id') AS column_name", "dim_id AS missing_id"
        )
    )


def find_key_conflicts(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each staged row's unique key conflicts with other staged rows or stored facts."""

    def find_conflicts(key_name: str, key: list[str]) -> DataFrame:
        staged_keys = staged.select("entry_id", *key).dropna()
        stored_keys = stored.selectExpr("observation_id AS stored_observation_id", *key)
        conflicting_keys = (
            staged_keys.unionByName(stored_keys, allowMissingColumns=True)
            .groupBy(*key)
            .agg(
                expr("count(entry_id) AS staged_rows"),
                expr("min(stored_observation_id) AS stored_observation_id"),
            )
            .filter("staged_rows > if(stored_observation_id IS NULL, 1, 0)")
        )
        return skew_join(staged_keys, conflicting_keys, key).selectExpr(
            "entry_id",
            f"'{key_name}' AS key_name",
            "staged_rows",
            "stored_observation_id",
        )

    return reduce(
        DataFrame.union, (find_conflicts(*item) for item in FACT_UNIQUE_KEYS.items())
    )


def _find_table_violations(
    df: DataFrame,
    table_name: str,
    rules: Sequence[Rule],
    unique_keys: Sequence[list[str]],
) -> DataFrame:
    """Find a table's rule violations and duplicate keys. The first unique key is the row id."""
    (id_column,) = unique_keys[0]
    violations = find_violations(df, rules, expr(f"{id_column} AS row_id"))
    for key in unique_keys:
        key_counts = df.groupBy(*key).agg(
            expr(f"min({id_column}) AS id"), expr("count(*) AS n")
        )
        violations = violations.union(
            key_counts.filter("n > 1").selectExpr(
                "id", "'NOT_UNIQUE'", f"'{', '.join(key)}'"
            )
        )
    return violations.selectExpr(f"'{table_name}' AS table_name", "*")


def find_star_schema_violations(star: StarSchema) -> DataFrame:
    """Return all fact and dimension constraint violations, by ``table_name`` and ``row_id``."""
    auto_populated_columns = ["observation_id", "ingested_at", *FACT_DEFAULTS]
    fact_rules = [
        *FACT_RULES,
        *_build_column_rules(auto_populated_columns, {}),
        *ORPHAN_RULES,
    ]
    facts = flag_orphans(star.facts, star)
    violations = _find_table_violations(
        facts, "fact_price_monthly", fact_rules, list(FACT_UNIQUE_KEYS.values())
    )
    for dim in DIMENSIONS:
        rules = _build_column_rules(dim.required_columns, dim.max_lengths)
        keys = [[dim.id_column], [dim.code_column]]
        violations = violations.union(
            _find_table_violations(dim.table_in(star), dim.table, rules, keys)
        )
    return violations
