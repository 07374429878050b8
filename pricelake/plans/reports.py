"""Reporting jobs. Each publishes a set of tables computed from the same input rows."""

from datetime import date

from pyspark.sql import DataFrame

from pricelake.cluster import checkpoint
from pricelake.functions.loose_json import row_to_json
from pricelake.operators import explore, trends
from pricelake.operators.explore import CommodityDistribution, Selection
from pricelake.operators.forecasting import (
    compute_forecast_errors,
    forecast_holdout_year,
)
from pricelake.operators.outliers import build_anomaly_report
from pricelake.operators.star import StarSchema
from pricelake.sources.versions import VersionedFolder

_CHART_COLUMNS = [
    "commodity_code",
    "region_code",
    "source_system",
    "price_month",
    "price_value",
]


def refresh_dashboard(
    prices: DataFrame, folder: VersionedFolder, selection: Selection = Selection()
) -> dict[str, DataFrame]:
    """Publish the data for every trend panel. Filter options come from the unfiltered prices."""
    prices = checkpoint(prices.select(*_CHART_COLUMNS))
    selected = prices.filter(selection.condition())
    distribution = CommodityDistribution(selected)
    return folder.publish(
        filter_choices=lambda: explore.get_filter_options(prices),
        headline=lambda: explore.summarize_selections(
            selected, {"selected": Selection()}
        ),
        line_points=lambda: explore.get_series_points(selected),
        ranking=lambda: explore.rank_by_mean_price(selected),
        boxes=distribution.boxes,
        fliers=distribution.fliers,
    )


def refresh_exploration(
    prices: DataFrame, folder: VersionedFolder, selection: Selection = Selection()
) -> dict[str, DataFrame]:
    """Publish statistics, outliers and chart data for the selected prices."""
    projected = prices.select(*_CHART_COLUMNS, "ordinal", "currency_code")
    selected = checkpoint(projected.filter(selection.condition()))
    distribution = CommodityDistribution(selected)
    return folder.publish(
        overall=lambda: explore.describe_prices(selected).select(
            row_to_json().alias("json")
        ),
        statistics=distribution.statistics,
        outlier_total=distribution.outlier_total,
        first_outliers=distribution.first_outliers,
        boxes=distribution.boxes,
        fliers=distribution.fliers,
        histogram=lambda: explore.compute_price_histogram(selected),
        scatter_points=lambda: explore.get_series_points(selected),
    )


def build_curated(
    star: StarSchema, folder: VersionedFolder, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Publish precomputed warehouse aggregates for downstream consumers."""
    return folder.publish(
        yearly_summary=lambda: trends.compute_yearly_summary(star),
        monthly_trend=lambda: trends.compute_monthly_trend(
            star.facts, star.commodities
        ),
        most_observed=lambda: trends.most_observed(star.facts, star.commodities, as_of),
        anomalies=lambda: build_anomaly_report(*star),
    )


def backtest_forecasts(
    facts: DataFrame, folder: VersionedFolder, holdout_year: int
) -> dict[str, DataFrame]:
    """Publish the ``forecasts`` for a holdout year and their ``errors``."""
    with folder.new_version() as version:
        forecasts = version.write(
            "forecasts", forecast_holdout_year(facts, holdout_year)
        )
        errors = version.write("errors", compute_forecast_errors(forecasts))
    return {"forecasts": forecasts, "errors": errors}
