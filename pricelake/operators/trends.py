"""Monthly means, changes and rankings over the fact table.

Facts are pre-aggregated before any shuffle, and each window partition has at most one row per
calendar month or per commodity, so even a very large source cannot cause task skew.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    bool_or,
    col,
    count,
    current_date,
    desc,
    expr,
    lag,
    lit,
    row_number,
)

from pricelake.functions.dates import month_start
from pricelake.functions.numbers import mean_price, percent_change, sum_prices
from pricelake.operators.star import StarSchema, with_codes, with_commodity, with_region

TRAILING_MONTHS = 12
TOP_COMMODITIES = 5


def aggregate_price_totals(facts: DataFrame, *keys: str) -> DataFrame:
    """Compute ``price_total``, ``obs_count`` and ``zero_count`` by commodity id, month and ``keys``.

    Aggregating by id before joining the codes is about twice as fast as joining first. Supports
    streaming.
    """
    return facts.groupBy("commodity_id", "price_month", *keys).agg(
        sum_prices("price_value").alias("price_total"),
        expr("count(*) AS obs_count"),
        expr("count_if(price_value = 0) AS zero_count"),
    )


def _compute_monthly_means(
    totals: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    return totals.groupBy(*keys, month_start("price_month").alias("month_ref")).agg(
        expr("sum(obs_count) AS obs_count"),
        mean_price(F.sum("price_total"), F.sum("obs_count")).alias("avg_price"),
        *extra_aggs,
    )


def compute_trend_from_totals(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each month's mean and its change from the group's previous row. Gaps are not filled."""
    prev_avg_price = lag("avg_price").over(
        Window.partitionBy(*keys).orderBy("month_ref")
    )
    pct_change = percent_change(col("avg_price"), col("prev_month_avg_price"))
    means = _compute_monthly_means(totals, keys)
    return means.withColumn("prev_month_avg_price", prev_avg_price).withColumn(
        "mom_pct_change", pct_change
    )


def compute_monthly_trend(facts: DataFrame, commodities: DataFrame) -> DataFrame:
    """Compute each commodity's unweighted monthly mean and its change, sorted by code and month."""
    # The aggregation, window and final sort all reuse one range partitioning.
    partitioned = with_commodity(
        aggregate_price_totals(facts), commodities
    ).repartitionByRange("commodity_code")
    trend = compute_trend_from_totals(partitioned, ["commodity_code"])
    return trend.drop("obs_count").orderBy("commodity_code", "month_ref")


def compute_regional_monthly_trend(star: StarSchema) -> DataFrame:
    """Compute the monthly trend per commodity, region, currency and unit to keep means comparable."""
    keys = ["commodity_code", "region_code", "currency_code", "unit"]
    totals = aggregate_price_totals(star.facts, "region_id", "currency_code", "unit")
    return compute_trend_from_totals(
        with_codes(star._replace(facts=totals)).repartition(*keys), keys
    )


def compute_zero_price_impact(facts: DataFrame, commodities: DataFrame) -> DataFrame:
    """Compare each commodity's mean with and without zero prices, for months that have any."""
    nonzero_mean = mean_price(F.sum("price_total"), expr("sum(obs_count - zero_count)"))
    means = _compute_monthly_means(
        with_commodity(aggregate_price_totals(facts), commodities),
        ["commodity_code"],
        expr("sum(zero_count) AS zero_count"),
        nonzero_mean.alias("avg_price_without_zeros"),
    )
    return means.filter("zero_count > 0").select(
        "commodity_code",
        "month_ref",
        "obs_count",
        "zero_count",
        "avg_price",
        "avg_price_without_zeros",
    )


def compute_yearly_summary(star: StarSchema) -> DataFrame:
    """Compute counts, mean, min and max per commodity, region and year, with category and country."""
    enriched = with_commodity(star.facts, star.commodities, "category")
    enriched = with_region(enriched, star.regions, "country_iso")
    year = expr("year(price_month) AS price_year")
    return enriched.groupBy(
        "commodity_code", "region_code", year, "category", "country_iso"
    ).agg(
        expr("count(*) AS obs_count"),
        expr("count(DISTINCT source_system) AS source_count"),
        mean_price(sum_prices("price_value"), count("*")).alias("avg_price"),
        expr("min(price_value) AS min_price"),
        expr("max(price_value) AS max_price"),
    )


def _most_observed_order() -> list[Column]:
    return [desc("obs_count"), desc("avg_price"), asc("commodity_code")]


def most_observed(
    facts: DataFrame,
    commodities: DataFrame,
    as_of: date | None = None,
    top_n: int = TOP_COMMODITIES,
) -> DataFrame:
    """Return the commodities with the most facts since twelve months before the ``as_of`` month.

    The count is a proxy for traded volume. ``as_of`` defaults to today. Later months are included.
    """
    as_of_date = lit(as_of) if as_of else current_date()
    recent_facts = facts.filter(
        col("price_month") >= add_months(month_start(as_of_date), -TRAILING_MONTHS)
    )
    return (
        with_commodity(recent_facts, commodities)
        .groupBy("commodity_code")
        .agg(
            expr("count(*) AS obs_count"),
            mean_price(sum_prices("price_value"), count("*")).alias("avg_price"),
        )
        .orderBy(*_most_observed_order())
        .limit(top_n)
        .toDF("commodity_code", "obs_count_last_12m", "avg_price_last_12m")
    )


def get_most_observed_history(
    facts: DataFrame, commodities: DataFrame, top_n: int = TOP_COMMODITIES
) -> DataFrame:
    """Rank the most observed commodities over each month with facts and the twelve preceding it."""
    as_of_month = add_months(month_start("price_month"), "months_later").alias(
        "as_of_month"
    )
    trailing_stats = (
        with_commodity(aggregate_price_totals(facts), commodities)
        .selectExpr("*", f"explode(sequence(0, {TRAILING_MONTHS})) AS months_later")
        .groupBy(as_of_month, "commodity_code")
        .agg(
            expr("sum(obs_count) AS obs_count"),
            mean_price(F.sum("price_total"), F.sum("obs_count")).alias("avg_price"),
            expr("bool_or(months_later = 0) AS has_facts"),
        )
    )
    window = Window.partitionBy("as_of_month")
    window_columns = {
        "rank_no": row_number().over(window.orderBy(*_most_observed_order())),
        "has_facts": bool_or("has_facts").over(window),
    }
    return (
        trailing_stats.withColumns(window_columns)
        .filter(f"has_facts AND rank_no <= {top_n:d}")
        .select("as_of_month", "rank_no", "commodity_code", "obs_count", "avg_price")
    )
