"""Exact quantiles for groups that are too large for a single task.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here each group
is summarised as a bounded list of *value ranges*, and only ranges containing a target rank are
split further. Typical price data needs two scans, and only range counts are shuffled.

A range is a row of ``keys``, ``band`` (the bucket ID), ``low``, ``high`` and ``size``. It covers
``size`` values with minimum ``low`` and maximum ``high``. Ranges within a group never overlap.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from pricelake.functions.numbers import is_finite
from pricelake.operators.joins import broadcast_if_small

QUARTILES = {"q1": 0.25, "q3": 0.75}
SPLIT_WAYS = 65_536

# Each bucket is about 1.6% wider than the previous one; fewer than 100,000 cover all doubles.
_BUCKET_SQL = "int(signum(value) * log1p(abs(value)) * 64)"


def bucketize_values(df: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """Return ``keys``, ``value`` and log-scale bucket ``band`` for finite values with non-null keys."""
    values = df.dropna(subset=keys).select(*keys, value.cast("double").alias("value"))
    # Make the bucket non-nullable so Spark does not recompute it for a join's inferred null filter.
    return values.filter(is_finite("value")).withColumn(
        "band", expr(f"coalesce({_BUCKET_SQL}, 0)")
    )


def _range_aggregates() -> list[Column]:
    return [
        expr("min(value) AS low"),
        expr("max(value) AS high"),
        expr("count(*) AS size"),
    ]


def aggregate_value_ranges(
    values: DataFrame, keys: list[str], *extra_aggregates: Column
) -> DataFrame:
    """Reduce ``bucketize_values`` output to one range per group and bucket, with extra aggregates."""
    return values.groupBy(*keys, "band").agg(*_range_aggregates(), *extra_aggregates)


def split_ranges(
    values: DataFrame,
    ranges: DataFrame,
    keys: list[str],
    kept: list[str],
    *extra_aggregates: Column,
) -> DataFrame:
    """Split large ranges into up to about ``SPLIT_WAYS`` subranges, small ones into distinct values.

    Each subrange inherits the ``kept`` columns of its parent range.
    """
    values_in_range = values.join(ranges, [*keys, "band"]).filter(
        "value BETWEEN low AND high"
    )
    subrange_key = expr(f"""CASE WHEN size <= {SPLIT_WAYS} OR low = high THEN value
                 ELSE floor((value - low) / (high - low) * {SPLIT_WAYS}) END AS part""")
    grouped = values_in_range.groupBy(
        *keys, "band", *kept, expr("low AS whole"), subrange_key
    )
    return grouped.agg(*_range_aggregates(), *extra_aggregates).drop("whole", "part")


def _position(probability: float) -> str:
    return f"((value_count - 1) * {float(probability)!r}D)"


def _contains_rank_sql(rank: str) -> str:
    return f"{rank} BETWEEN first_rank AND first_rank + size - 1"


def _filter_quantile_ranges(
    ranges: DataFrame, keys: list[str], probabilities: Iterable[float]
) -> DataFrame:
    """Derive each range's ``first_rank`` from its parent's and keep those containing a target rank."""
    parent_window = Window.partitionBy(*keys, "first_rank").orderBy("low")
    first_rank = F.sum("size").over(parent_window) + expr("first_rank - size")
    target_ranks = [
        f"{round_func}({_position(p)})"
        for p in probabilities
        for round_func in ("floor", "ceil")
    ]
    return ranges.withColumn("first_rank", first_rank).filter(
        " OR ".join(map(_contains_rank_sql, target_ranks))
    )


def _interpolate_quantile(name: str, probability: float) -> Column:
    position_sql = _position(probability)
    lower_sql = (
        f"max(low) FILTER (WHERE {_contains_rank_sql(f'floor({position_sql})')})"
    )
    upper_sql = f"max(low) FILTER (WHERE {_contains_rank_sql(f'ceil({position_sql})')})"
    return expr(
        f"{lower_sql} + ({upper_sql} - {lower_sql}) * ({position_sql} - floor({position_sql})) AS {name}"
    )


def compute_exact_quantiles(
    df: DataFrame,
    keys: list[str],
    value: Column,
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return one row per group with ``keys``, ``value_count`` and a double column per quantile.

    Quantiles are interpolated linearly at position ``(n - 1) * probability`` of the sorted finite
    values. Groups with a null key or no finite values are omitted.
    """
    values = bucketize_values(df, keys, value)
    return compute_quantiles_from_ranges(
        values, aggregate_value_ranges(values, keys), keys, probabilities
    )


def compute_quantiles_from_ranges(
    values: DataFrame,
    ranges: DataFrame,
    keys: list[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Like ``compute_exact_quantiles``, but reuse precomputed ``aggregate_value_ranges`` output."""
    initial_columns = {
        "value_count": F.sum("size").over(Window.partitionBy(*keys)),
        "first_rank": lit(0).cast("long"),
    }
    ranges = _filter_quantile_ranges(
        ranges.withColumns(initial_columns), keys, probabilities.values()
    )

    while True:
        observation = Observation()
        size_metric = expr("max(if(low < high, size, NULL)) AS size")
        ranges = broadcast_if_small(ranges.observe(observation, size_metric))
        max_unresolved_size = observation.get["size"]
        if max_unresolved_size is None:
            break
        subranges = split_ranges(values, ranges, keys, ["value_count", "first_rank"])
        ranges = _filter_quantile_ranges(subranges, keys, probabilities.values())
        if max_unresolved_size <= SPLIT_WAYS:
            break

    quantiles = (
        _interpolate_quantile(name, probability)
        for name, probability in probabilities.items()
    )
    return ranges.groupBy(*keys, "value_count").agg(*quantiles)
