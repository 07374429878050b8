"""Interquartile range (IQR) outlier and price anomaly detection.

There are two rules. The *outlier* rule, used by the exploration views, flags nothing in a group
with zero IQR. The *anomaly* rule, used by the warehouse, flags every price in such a group that
differs from the quartiles, and always flags negative prices.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, isnan, lit, percentile, when

from pricelake.cluster import checkpoint
from pricelake.functions.numbers import TOLERANCE, from_ticks, is_finite, to_ticks
from pricelake.operators.joins import hot_key_test, join_lookup
from pricelake.operators.quantiles import QUARTILES, compute_exact_quantiles
from pricelake.operators.star import with_commodity, with_region
from pricelake.schemas import SERIES_KEY

IQR_MULTIPLIER = 1.5


def lower_fence(k: float = IQR_MULTIPLIER) -> Column:
    """Compute the lower Tukey fence from the ``q1`` and ``q3`` columns."""
    return expr(f"q1 - {float(k)!r}D * (q3 - q1)")


def upper_fence(k: float = IQR_MULTIPLIER) -> Column:
    """Compute the upper Tukey fence from the ``q1`` and ``q3`` columns."""
    return expr(f"q3 + {float(k)!r}D * (q3 - q1)")


def is_below_fence(value: Column, k: float = IQR_MULTIPLIER) -> Column:
    """Return whether ``value`` is strictly below the lower fence."""
    return value - lower_fence(k) < -TOLERANCE


def is_above_fence(value: Column, k: float = IQR_MULTIPLIER) -> Column:
    """Return whether ``value`` is strictly above the upper fence. False for NaN."""
    return (value - upper_fence(k) > TOLERANCE) & ~isnan(value)


def is_outside_fences(value: Column, k: float = IQR_MULTIPLIER) -> Column:
    """Return whether ``value`` is beyond either fence."""
    return is_below_fence(value, k) | is_above_fence(value, k)


def is_outlier(value: Column, k: float = IQR_MULTIPLIER) -> Column:
    """Evaluate the outlier rule. A null value or null quartiles yield false, never null."""
    return coalesce(expr("q1 < q3") & is_outside_fences(value, k), lit(False))


def filter_anomalies(with_quartiles: DataFrame, value: Column) -> DataFrame:
    """Return the rows flagged by the anomaly rule, labelled with ``anomaly_type``."""
    label = when(value < 0, "NEGATIVE_PRICE").when(
        is_outside_fences(value), "IQR_OUTLIER"
    )
    labelled = with_quartiles.withColumn("anomaly_type", label)
    return labelled.filter("anomaly_type IS NOT NULL").drop(*QUARTILES)


def with_group_quartiles(
    df: DataFrame, keys: list[str], value: Column, **extra_quantiles: float
) -> DataFrame:
    """Add each group's exact ``q1``, ``q3`` and any ``extra_quantiles``, or nulls if unavailable."""
    quartiles = compute_exact_quantiles(
        df, keys, value, {**QUARTILES, **extra_quantiles}
    ).drop("value_count")
    return join_lookup(df, quartiles, keys, "left")


def flag_outliers(
    df: DataFrame,
    keys: list[str],
    column: str = "price_value",
    k: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Add ``is_outlier`` within each group, or over the whole table if ``keys`` is empty."""
    value = col(column)
    with_quartiles = with_group_quartiles(df, keys, value)
    return with_quartiles.select(*df.columns, is_outlier(value, k).alias("is_outlier"))


def compute_fact_quartiles(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the exact quartiles, fences and ``obs_count`` of stored prices per group."""
    tick_quartiles = compute_exact_quantiles(facts, keys, to_ticks(col("price_value")))
    stats = {
        "q1": col("q1"),
        "q3": col("q3"),
        "lower_fence": lower_fence(),
        "upper_fence": upper_fence(),
    }
    return tick_quartiles.select(
        *keys,
        expr("value_count AS obs_count"),
        *(from_ticks(ticks).alias(name) for name, ticks in stats.items()),
    )


def build_anomaly_report(
    facts: DataFrame, commodities: DataFrame, regions: DataFrame
) -> DataFrame:
    """Report facts whose price is negative or outside the fences of the commodity's full history."""
    ticks = to_ticks(col("price_value"))
    anomalies = filter_anomalies(
        with_group_quartiles(facts, ["commodity_id"], ticks), ticks
    )
    report = with_region(with_commodity(anomalies, commodities), regions).select(
        "observation_id",
        "commodity_code",
        "region_code",
        "price_month",
        "price_value",
        "anomaly_type",
    )
    # Sorting reads its input twice, so checkpoint to avoid a second scan of all facts.
    return checkpoint(report).orderBy("commodity_code", "price_month", "observation_id")


def find_staged_anomalies(staged: DataFrame) -> DataFrame:
    """Apply the anomaly rule to unvalidated staged rows, using each commodity's finite prices."""
    price = col("price_value")
    finite_prices = staged.filter("commodity_id IS NOT NULL").filter(is_finite(price))
    return filter_anomalies(
        with_group_quartiles(finite_prices, ["commodity_id"], price), price
    )


def find_series_outliers(facts: DataFrame, k: float = IQR_MULTIPLIER) -> DataFrame:
    """Return facts that are outliers within their series, with the series' ``q1`` and ``q3``.

    Most series are small, so a single window computes their quartiles. Only series with hot keys
    use the distributed quantile algorithm.
    """
    ticks = to_ticks(col("price_value"))
    quartiles = percentile(ticks, list(QUARTILES.values())).over(
        Window.partitionBy(*SERIES_KEY)
    )
    is_hot = hot_key_test(facts, SERIES_KEY)
    small_series = facts if is_hot is None else facts.filter(~is_hot)
    with_quartiles = small_series.withColumn("q", quartiles).selectExpr(
        *facts.columns, "q[0] AS q1", "q[1] AS q3"
    )
    if is_hot is not None:
        with_quartiles = with_quartiles.unionByName(
            with_group_quartiles(facts.filter(is_hot), SERIES_KEY, ticks)
        )
    price_quartiles = {name: from_ticks(col(name)) for name in QUARTILES}
    return with_quartiles.filter(is_outlier(ticks, k)).withColumns(price_quartiles)
