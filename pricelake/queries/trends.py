"""Time series and trend queries over stored prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricelake.cluster import new_scratch_path
from pricelake.operators import (
    composites,
    continuity,
    forecasting,
    indices,
    patterns,
    series,
    trends,
)
from pricelake.plans import reports
from pricelake.sources.tables import read_star, read_table
from pricelake.sources.versions import VersionedFolder

AS_OF = date(2024, 12, 15)


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_price_monthly")


def _read_facts_and_commodities(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _facts(spark, data_dir), read_table(spark, data_dir, "dim_commodity")


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commodity's monthly mean price and month-over-month change."""
    return trends.compute_monthly_trend(*_read_facts_and_commodities(spark, data_dir))


def regional_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trend by commodity, region, currency and unit."""
    return trends.compute_regional_monthly_trend(read_star(spark, data_dir))


def most_observed(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the top five commodities by observation count in the trailing year."""
    return trends.most_observed(*_read_facts_and_commodities(spark, data_dir), as_of)


def most_observed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five commodities by trailing-year observation count as of each month."""
    return trends.get_most_observed_history(
        *_read_facts_and_commodities(spark, data_dir)
    )


def series_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored price's change from the previous price in its series."""
    return series.compute_monthly_changes(_facts(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing months within each price series."""
    return series.gaps(_facts(spark, data_dir))


def interpolate_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate missing or zero-imputed prices between priced months of a series."""
    return continuity.interpolate_prices(_facts(spark, data_dir))


def frozen_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potentially stale prices, unchanged in a series for six or more consecutive months."""
    return continuity.find_frozen_prices(_facts(spark, data_dir))


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly chained price index per commodity, controlling for the source mix."""
    return indices.compute_chained_index(*_read_facts_and_commodities(spark, data_dir))


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualized volatility of monthly price changes per commodity and year."""
    return indices.compute_yearly_volatility(
        *_read_facts_and_commodities(spark, data_dir)
    )


def source_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each source's monthly price changes deviate from those of the other sources."""
    return indices.compute_source_deviations(_facts(spark, data_dir))


def zero_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much zero-imputed prices lower the monthly means."""
    return trends.compute_zero_price_impact(
        *_read_facts_and_commodities(spark, data_dir)
    )


def seasonal_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a detrended seasonal price index per commodity and calendar month."""
    return patterns.compute_seasonal_index(
        *_read_facts_and_commodities(spark, data_dir)
    )


def commodity_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation of monthly price changes between pairs of commodities."""
    return patterns.compute_comovement(*_read_facts_and_commodities(spark, data_dir))


def build_curated_layer(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build a curated layer of aggregates and return its summary by commodity, region and year."""
    folder = VersionedFolder(spark, new_scratch_path(spark, "curated"))
    return reports.build_curated(read_star(spark, data_dir), folder, as_of)[
        "yearly_summary"
    ]


def fit_series_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares trend line to each price series."""
    return forecasting.fit_trends(_facts(spark, data_dir))


def learn_composite_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weights of the five sub-indices in each source's composite index."""
    return composites.fit_composite_weights(
        *_read_facts_and_commodities(spark, data_dir)
    )


def forecast_next_month(
    spark: SparkSession, data_dir: str, held_out_year: int = 2024
) -> DataFrame:
    """Return one-month-ahead forecasts for a held-out year and publish them with error metrics."""
    folder = VersionedFolder(spark, new_scratch_path(spark, "forecasts"))
    return reports.backtest_forecasts(_facts(spark, data_dir), folder, held_out_year)[
        "forecasts"
    ]
