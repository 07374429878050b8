"""Metrics based on price relatives: the ratio of a series' price to its previous month's price.

An average of prices shifts whenever a source is added or removed, and mixes currencies and units.
Relatives avoid both problems. Changes by more than ``max_factor`` in either direction are treated
as data entry errors.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    stddev_samp,
    when,
)

from pricelake.cluster import checkpoint
from pricelake.functions.dates import month_from_index
from pricelake.operators.joins import join_lookup
from pricelake.operators.series import with_previous_priced_month
from pricelake.operators.star import with_commodity

MAX_CHANGE_FACTOR = 3


def _compute_price_relatives(facts: DataFrame, max_factor: int) -> DataFrame:
    """Compute each series' ``log_change`` between consecutive months; null beyond ``max_factor``."""
    larger, smaller = (func("price_value", "prev_price") for func in (greatest, least))
    log_change = expr("ln(double(price_value) / double(prev_price))")
    consecutive = with_previous_priced_month(facts).filter("month = prev_month + 1")
    valid_change = when(larger <= max_factor * smaller, log_change).alias("log_change")
    return consecutive.select("commodity_id", "source_system", "month", valid_change)


def compute_chained_index(
    facts: DataFrame, commodities: DataFrame, max_factor: int = MAX_CHANGE_FACTOR
) -> DataFrame:
    """Compute a chained Jevons index per commodity: 100 times the cumulative product of factors.

    Each monthly factor is the geometric mean of that month's relatives, or 1 if all are excluded.
    Months without relatives are omitted. The window contains one row per month.
    """
    grouped = _compute_price_relatives(facts, max_factor).groupBy(
        "commodity_id", "month"
    )
    changes = grouped.agg(
        expr("count(log_change) AS matched_series"),
        expr("count_if(log_change IS NULL) AS excluded_series"),
        expr("nvl(avg(log_change), 0) AS change"),
    )
    cumulative_change = F.sum("change").over(
        Window.partitionBy("commodity_id").orderBy("month")
    )
    return with_commodity(changes, commodities).select(
        "commodity_code",
        month_from_index(col("month")).alias("month_ref"),
        "matched_series",
        "excluded_series",
        exp("change").alias("monthly_factor"),
        (100 * exp(cumulative_change)).alias("index_value"),
    )


def compute_yearly_volatility(
    facts: DataFrame, commodities: DataFrame, max_factor: int = MAX_CHANGE_FACTOR
) -> DataFrame:
    """Compute the annualised standard deviation of log changes per commodity and year, in percent.

    Volatility is null for a year with only one change.
    """
    valid_changes = _compute_price_relatives(facts, max_factor).filter(
        "log_change IS NOT NULL"
    )
    yearly_stats = valid_changes.groupBy(
        "commodity_id", expr("int(month DIV 12) AS price_year")
    ).agg(
        count("*").alias("change_count"),
        (100 * math.sqrt(12) * stddev_samp("log_change")).alias("volatility_pct"),
    )
    return with_commodity(yearly_stats, commodities).select(
        "commodity_code", *yearly_stats.columns[1:]
    )


def compute_source_deviations(
    facts: DataFrame, max_factor: int = MAX_CHANGE_FACTOR
) -> DataFrame:
    """Measure how each source's monthly changes deviate from the mean change of all other sources.

    Log changes are compared within each commodity and month. ``drift_pct`` is the mean difference
    and ``deviation_pct`` is the root mean square difference. Changes with no other source to
    compare against are excluded, and sources with no comparable changes are omitted.
    """
    group_keys = ["commodity_id", "month"]
    valid_changes = _compute_price_relatives(facts, max_factor).filter(
        "log_change IS NOT NULL"
    )
    source_stats = valid_changes.groupBy(*group_keys, "source_system").agg(
        expr("count(*) AS n"),
        expr("avg(log_change) AS mean"),
        expr("var_pop(log_change) AS variance"),
    )
    source_stats = checkpoint(source_stats)
    totals = source_stats.groupBy(*group_keys).agg(
        expr("sum(n) AS all_n"), expr("sum(n * mean) AS all_sum")
    )
    comparable = join_lookup(source_stats, totals, group_keys).filter("all_n > n")
    deviations = comparable.withColumn(
        "gap", expr("mean - (all_sum - n * mean) / (all_n - n)")
    )
    return deviations.groupBy("source_system").agg(
        expr("sum(n) AS compared_changes"),
        expr("100 * sum(n * gap) / sum(n) AS drift_pct"),
        expr("100 * sqrt(sum(n * (variance + gap * gap)) / sum(n)) AS deviation_pct"),
    )
