"""Per-series linear trends and one-month-ahead forecasts from a global autoregressive model."""

from dataclasses import dataclass
from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, dayofmonth, expr, when

from pricelake.functions.numbers import TOLERANCE
from pricelake.operators.quantiles import compute_exact_quantiles
from pricelake.operators.series import (
    apply_series_window,
    select_series_columns,
    with_previous_price,
)
from pricelake.schemas import SERIES_KEY

NUM_LAGS = 6
# Changes above this multiple of the typical magnitude are treated as data entry errors or rebasing.
JUMP_FACTOR = 3

_CHANGE_COLUMNS = [f"change_{lag}" for lag in range(NUM_LAGS + 1)]
_LOG_CHANGE_SQL = "ln(double(price_value) / double(prev_price))"


def fit_trends(facts: DataFrame) -> DataFrame:
    """Fit a linear regression of price on day for each series with at least two positive prices."""
    points = facts.filter("price_value > 0").selectExpr(
        *SERIES_KEY,
        "price_month",
        "double(price_value) AS price",
        "unix_date(price_month) AS day",
    )
    slope_sql = "coalesce(regr_slope(price, day), 0)"
    return (
        points.groupBy(*SERIES_KEY)
        .agg(
            expr("count(*) AS obs_count"),
            expr("max(price_month) AS last_month"),
            expr(
                f"if(abs({slope_sql}) < {TOLERANCE}, 0, {slope_sql}) AS slope_per_day"
            ),
            expr(
                f"avg(price) + {slope_sql} * (max(day) - avg(day)) AS fitted_last_price"
            ),
        )
        .filter("obs_count >= 2")
    )


def _with_lagged_changes(facts: DataFrame) -> DataFrame:
    day = col("day")
    series_window = Window.partitionBy(*SERIES_KEY, day).orderBy("price_month")

    def lagged_change(months: int) -> Column:
        expected_month = add_months(
            F.lag("price_month", months).over(series_window), months
        )
        return when(
            expected_month == col("price_month"),
            F.lag(_CHANGE_COLUMNS[0], months).over(series_window),
        )

    return (
        with_previous_price(facts.withColumn("day", dayofmonth("price_month")), day)
        .filter("add_months(prev_month, 1) = price_month")
        .withColumn(_CHANGE_COLUMNS[0], expr(_LOG_CHANGE_SQL))
        .withColumns(
            {_CHANGE_COLUMNS[lag]: lagged_change(lag) for lag in range(1, NUM_LAGS + 1)}
        )
    )


def build_monthly_lag_features(facts: DataFrame) -> DataFrame:
    """Build lag features for facts with a positive price in both their month and the previous one.

    ``change_0`` is the log change from ``prev_price`` to the current price. ``change_1`` to
    ``change_6`` are its lags, which are null if they reach across a gap in the series.
    """
    features = apply_series_window(
        select_series_columns(facts).filter("price_value > 0"), _with_lagged_changes
    )
    return features.withColumn(_CHANGE_COLUMNS[0], expr(_LOG_CHANGE_SQL))


@dataclass(frozen=True)
class MomentumModel:
    """Autoregressive model of log price changes that ignores lags of magnitude above ``jump``."""

    weights: tuple[float, ...] = (0.0,) * NUM_LAGS
    jump: float = 0.0

    def forecast(self) -> Column:
        """Forecast the price of a ``build_monthly_lag_features`` row using only earlier months."""
        change_sql = " + ".join(
            f"if(abs({name}) <= {self.jump!r}D, {name} * {weight!r}D, 0)"
            for name, weight in zip(_CHANGE_COLUMNS[1:], self.weights)
        )
        clipped_sql = f"greatest(least({change_sql}, {self.jump!r}D), {-self.jump!r}D)"
        return expr(f"double(prev_price) * exp({clipped_sql})")


def train_momentum_model(facts: DataFrame) -> MomentumModel:
    """Fit the weights by ridge regression in a single pass, excluding samples that contain a jump.

    Samples are bucketed by their largest absolute change, and Spark sums the normal equations per
    bucket (a few hundred at most). The median bucket gives the typical magnitude, and only buckets
    within the jump threshold contribute to the fit.
    """
    max_change_sql = (
        f"greatest({', '.join(f'abs({name})' for name in _CHANGE_COLUMNS)})"
    )
    column_pairs = list(combinations_with_replacement(_CHANGE_COLUMNS, 2))
    products_sql = ", ".join(f"sum({left} * {right})" for left, right in column_pairs)
    buckets = sorted(
        build_monthly_lag_features(facts)
        .fillna(0.0, _CHANGE_COLUMNS)
        .filter(f"{max_change_sql} > 0")
        .groupBy(expr(f"exp(ceil(ln({max_change_sql}) * 10) / 10) AS size"))
        .agg(expr("count(*) AS steps"), expr(f"array({products_sql}) AS products"))
        .collect()
    )
    if not buckets:
        return MomentumModel()

    magnitudes, counts, product_sums = map(np.array, zip(*buckets))
    jump_threshold = (
        JUMP_FACTOR * magnitudes[np.searchsorted(np.cumsum(counts), counts.sum() / 2)]
    )
    moments = np.zeros((NUM_LAGS + 1, NUM_LAGS + 1))
    moments[np.triu_indices(NUM_LAGS + 1)] = product_sums[
        magnitudes <= jump_threshold
    ].sum(axis=0)
    moments += np.triu(moments, 1).T
    # The ridge penalty, equivalent to one large change, shrinks the weights when data is scarce.
    weights = np.linalg.solve(
        moments[1:, 1:] + jump_threshold**2 * np.eye(NUM_LAGS), moments[0, 1:]
    )
    # Round so that the model does not depend on floating-point summation order.
    return MomentumModel(tuple(np.round(weights, 6).tolist()), float(jump_threshold))


def forecast_holdout_year(facts: DataFrame, year: int) -> DataFrame:
    """Train on the months before ``year``, then forecast each of its facts one month ahead."""
    month = col("price_month")
    model = train_momentum_model(facts.filter(month < date(year, 1, 1)))
    recent_facts = facts.filter(month.between(date(year - 1, 1, 1), date(year, 12, 31)))
    return (
        build_monthly_lag_features(recent_facts)
        .filter(month >= date(year, 1, 1))
        .select(
            "observation_id",
            "price_month",
            expr("price_value AS actual_price"),
            "prev_price",
            model.forecast().alias("forecast_price"),
        )
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the median relative error of the model and of a naive previous-price baseline."""
    predictions = forecasts.selectExpr(
        "double(actual_price) AS actual",
        "stack(2, 'model', forecast_price, 'previous_price', double(prev_price))"
        " AS (method, guess)",
    )
    relative_error = expr("abs(guess - actual) / actual")
    medians = compute_exact_quantiles(
        predictions, ["method"], relative_error, {"median_error": 0.5}
    )
    return medians.withColumnRenamed("value_count", "forecast_count")
