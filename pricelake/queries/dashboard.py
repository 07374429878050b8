"""Dashboard queries. Current prices come from each source's latest processed run."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricelake.cluster import new_scratch_path, run_concurrently
from pricelake.operators import explore, runs, sketches
from pricelake.operators.explore import CommodityDistribution, Selection
from pricelake.plans import reports
from pricelake.sources.tables import read_table
from pricelake.sources.versions import VersionedFolder

STAPLES = ("CEREALS", "OILS", "SUGAR")
SELECT_ALL = Selection()
RECENT_STAPLES = Selection(STAPLES, ("GLOBAL",), 2020, 2024)
DEFAULT_SLICE = Selection((*STAPLES, "UNKNOWN"), ("GLOBAL", "XA_NORTH"), 2020, 2024)
DESCRIBED_COLUMNS = (
    ("staged_facts", "price_value"),
    ("fact_price_monthly", "price_value"),
    ("run_manifests", "row_count"),
)


def current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each source's latest processed run."""
    return runs.get_current_prices(read_table(spark, data_dir, "processed_prices"))


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filter options: commodity codes, region codes, and first and last year."""
    return explore.get_filter_options(current_prices(spark, data_dir))


def slice_prices(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SLICE
) -> DataFrame:
    """Filter the current prices by commodity, region and year range."""
    return current_prices(spark, data_dir).filter(selection.condition())


def slice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and first and last month for three predefined selections."""
    selections = {
        "all": SELECT_ALL,
        "staples": RECENT_STAPLES,
        "none": Selection(commodities=()),
    }
    return explore.summarize_selections(current_prices(spark, data_dir), selections)


def series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line and scatter chart points: month, ordinal day and price."""
    return explore.get_series_points(current_prices(spark, data_dir))


def sample_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of scatter chart points for each commodity."""
    return sketches.sample_scatter_points(current_prices(spark, data_dir))


def approx_monthly_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commodity's monthly range and approximate quartiles for charting many sources."""
    return sketches.approx_monthly_bands(current_prices(spark, data_dir))


def describe_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, median, standard deviation, min and max across all current prices."""
    return explore.describe_prices(current_prices(spark, data_dir))


def describe_column(
    spark: SparkSession,
    data_dir: str,
    choices: Sequence[tuple[str, str]] = DESCRIBED_COLUMNS,
) -> DataFrame:
    """Compute count, mean, median, standard deviation, min and max for each (table, column) pair."""

    def describe(table: str, column: str) -> DataFrame:
        label_columns = lit(table).alias("table_name"), lit(column).alias("column_name")
        stats = explore.describe_column(read_table(spark, data_dir, table), column)
        return stats.select(*label_columns, "*")

    summaries = run_concurrently(
        spark, *(partial(describe, *choice) for choice in choices)
    )
    return reduce(DataFrame.union, summaries)


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the current prices with 40 equal-width bins."""
    return explore.compute_price_histogram(current_prices(spark, data_dir))


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per commodity: quartiles, median, whiskers and flier counts."""
    return CommodityDistribution(current_prices(spark, data_dir)).boxes()


def box_fliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box plot fliers: every current price beyond its commodity's whiskers."""
    return CommodityDistribution(current_prices(spark, data_dir)).fliers()


def outlier_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 200 price outliers with the total outlier count."""
    return CommodityDistribution(current_prices(spark, data_dir)).first_outliers()


def refresh_trend_dashboard(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Publish every trend panel and return the commodities ranked by mean price."""
    folder = VersionedFolder(spark, new_scratch_path(spark, "dashboard"))
    panels = reports.refresh_dashboard(
        current_prices(spark, data_dir), folder, selection
    )
    return panels["ranking"].orderBy("rank_no")


def refresh_exploration_report(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Publish statistics, outliers and chart data and return the statistics per commodity."""
    folder = VersionedFolder(spark, new_scratch_path(spark, "exploration"))
    report = reports.refresh_exploration(
        current_prices(spark, data_dir), folder, selection
    )
    return report["statistics"]
