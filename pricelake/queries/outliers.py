"""Queries that detect price outliers in stored and staged facts."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import outliers, series, sketches
from pricelake.operators.star import with_commodity
from pricelake.operators.trimming import trim_until_stable
from pricelake.sources.tables import read_star, read_table


def _read_facts_with_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = read_table(spark, data_dir, "fact_price_monthly")
    return with_commodity(facts, read_table(spark, data_dir, "dim_commodity"))


def _read_series_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.select_series_columns(
        read_table(spark, data_dir, "fact_price_monthly")
    )


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored facts whose price is negative or outside their commodity's IQR fences."""
    return outliers.build_anomaly_report(*read_star(spark, data_dir))


def group_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and IQR fences of stored prices per commodity."""
    return outliers.compute_fact_quartiles(
        _read_facts_with_commodity(spark, data_dir), ["commodity_code"]
    )


def approx_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count IQR outliers per commodity, using approximate quartiles for speed."""
    return sketches.approx_outlier_counts(
        _read_facts_with_commodity(spark, data_dir), ["commodity_code"]
    )


def trim_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove outliers from each commodity's prices until none remain."""
    return trim_until_stable(
        _read_facts_with_commodity(spark, data_dir), ["commodity_code"]
    )


def series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored prices that are outliers within their series (commodity, region, source)."""
    return outliers.find_series_outliers(_read_series_prices(spark, data_dir))


def slipped_decimal_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored prices with a suspected decimal shift error and their likely correct value."""
    return series.find_decimal_shift_errors(_read_series_prices(spark, data_dir))


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged price with an outlier flag based on the overall IQR fences."""
    staged = read_table(spark, data_dir, "staged_facts")
    return outliers.flag_outliers(staged.select("entry_id", "price_value"), [])


def flag_outliers_by_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged price with an outlier flag based on its commodity's IQR fences."""
    staged = read_table(spark, data_dir, "staged_facts")
    prices = staged.select("entry_id", "commodity_id", "price_value")
    return outliers.flag_outliers(prices, ["commodity_id"])


def screen_staged_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly report for staged rows, which can still contain negative prices."""
    anomalies = outliers.find_staged_anomalies(
        read_table(spark, data_dir, "staged_facts")
    )
    return anomalies.select(
        "entry_id", "batch_id", "commodity_id", "price_value", "anomaly_type"
    )
