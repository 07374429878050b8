"""Tests for fitted weights and forecasts, evaluated by their error on held-out or noisy data."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr

from pricelake.operators.composites import fit_composite_weights
from pricelake.operators.forecasting import fit_trends, forecast_holdout_year
from pricelake.plans.reports import backtest_forecasts
from pricelake.queries import trends
from pricelake.queries.trends_sql import FACTS_WITH_COMMODITY, SERIES_KEY
from pricelake.schemas import DIM_COMMODITY_SCHEMA, FACT_SCHEMA
from pricelake.sources.tables import read_table
from pricelake.sources.versions import VersionedFolder
from pricelake.vocabulary import SERIES_CODES
from tests.compare import assert_matches_sql, assert_rows_equal, rows
from tests.samples import make_fact, month

CODES = list(SERIES_CODES.values())


def test_trend_fit_uses_elapsed_days_and_ignores_zero_prices(table):
    series = {
        "rising": {1: "1", 2: "32", 3: "0", 4: "92"},
        "flat": {1: "5", 9: "5"},
        "one": {1: "5"},
    }
    facts = [
        make_fact(1, value, source_system=name, price_month=month(month_number))
        for name, prices in series.items()
        for month_number, value in prices.items()
    ]
    assert_rows_equal(
        fit_trends(table(FACT_SCHEMA, facts)).drop("commodity_id", "region_id"),
        [("rising", 3, month(4), 1.0, 92.0), ("flat", 2, month(9), 0.0, 5.0)],
    )


def test_known_weights_are_recovered_despite_tenfold_errors(table):
    weights = np.array([0.5, 0.0, 0.3, 0.15, 0.05])
    components = np.random.default_rng(1).uniform(80, 160, (30, 5))
    corrupted_prices = np.column_stack([components @ weights, components])
    corrupted_prices[[2, 9, 17], [0, 1, 4]] *= 10
    histories = {
        "mistyped": corrupted_prices,
        "flat": np.ones((12, 6)),
        "short": corrupted_prices[:11],
    }
    facts = [
        make_fact(
            1,
            f"{value:.4f}",
            source_system=name,
            commodity_id=n,
            price_month=month(1, 1990 + year_offset),
        )
        for name, history in histories.items()
        for (year_offset, n), value in np.ndenumerate(history)
    ]
    commodities = table(DIM_COMMODITY_SCHEMA, list(enumerate(CODES)))
    flat_fit, corrupted_fit = rows(
        fit_composite_weights(table(FACT_SCHEMA, facts), commodities)
    )
    assert flat_fit == ("flat", 1, 12, 0.2, 0.2, 0.2, 0.2, 0.2, 0.0)
    assert corrupted_fit[2:] == pytest.approx([30, *weights, 0], abs=1e-4)


def test_fitted_weights_outperform_equal_weights(spark, data_dir, duck):
    monthly_prices = duck.sql(f"""SELECT source_system, region_id,
                   list(price_value::DOUBLE ORDER BY list_position({CODES}, commodity_code))
            FROM {FACTS_WITH_COMMODITY} WHERE price_value > 0 AND list_contains({CODES}, commodity_code)
            GROUP BY source_system, region_id, price_month HAVING count(*) = 6""")
    histories = defaultdict(list)
    for source, region, prices in monthly_prices.fetchall():
        histories[source, region].append(prices)

    actual = rows(trends.learn_composite_weights(spark, data_dir))
    error_ratios = []
    assert {row[:3] for row in actual} == {
        (*k, len(v)) for k, v in histories.items() if len(v) >= 12
    }
    for source, region, _, *weights, reported_error in actual:
        prices = np.array(histories[source, region])
        relative_prices = prices[:, 1:] / prices[:, :1]
        model_error, baseline_error = (
            np.median(np.abs(relative_prices @ w - 1)) for w in (weights, [0.2] * 5)
        )
        assert min(weights) >= 0 and sum(weights) == pytest.approx(1)
        assert reported_error == pytest.approx(model_error, abs=1e-12)
        error_ratios.append(model_error / baseline_error)
    assert max(error_ratios) <= 1 and np.quantile(error_ratios, 0.8) <= 0.5


@pytest.fixture(scope="module")
def forecasts(spark, data_dir):
    return trends.forecast_next_month(spark, data_dir)


def test_forecasts_cover_all_holdout_facts_with_previous_month(forecasts, duck):
    sql = f"""
        SELECT f.observation_id, f.price_month, f.price_value AS actual_price,
               p.price_value AS prev_price
        FROM fact_price_monthly f JOIN fact_price_monthly p USING ({SERIES_KEY})
        WHERE year(f.price_month) = 2024 AND p.price_month = f.price_month - INTERVAL 1 MONTH
          AND f.price_value > 0 AND p.price_value > 0"""
    assert_matches_sql(forecasts.drop("forecast_price"), duck, sql)


def compute_median_relative_errors(forecasts):
    prices = rows(forecasts, "actual_price", "forecast_price", "prev_price")
    actual, *predictions = np.array(prices, dtype=float).T
    assert np.isfinite(predictions).all() and np.min(predictions) > 0
    return np.median(np.abs(predictions - actual) / actual, axis=1)


def test_forecasts_outperform_naive_baseline(forecasts):
    model_error, baseline_error = compute_median_relative_errors(forecasts)
    assert model_error <= 0.85 * baseline_error


def test_forecasts_do_not_leak_current_or_future_prices(
    spark, data_dir, forecasts, tmp_path
):
    perturbed_price_sql = "if(price_month >= '2024-06-01', price_value * (1 + observation_id % 7), price_value)"
    facts = read_table(spark, data_dir, "fact_price_monthly").repartition(3)
    facts = facts.withColumn(
        "price_value", expr(perturbed_price_sql).cast("decimal(14,4)")
    )
    report = backtest_forecasts(facts, VersionedFolder(spark, str(tmp_path)), 2024)
    before, after = (
        rows(
            df.filter("price_month <= '2024-06-01'"), "observation_id", "forecast_price"
        )
        for df in (forecasts, report["forecasts"])
    )
    assert before == after
    reported_errors = [error for *_, error in rows(report["errors"])]
    assert reported_errors == pytest.approx(
        compute_median_relative_errors(report["forecasts"])
    )


def test_forecast_falls_back_to_previous_price_without_history(table):
    facts = table(
        FACT_SCHEMA, [make_fact(n, str(n), price_month=month(n)) for n in (1, 2, 3, 5)]
    )
    actual = rows(
        forecast_holdout_year(facts, 2024), "observation_id", "forecast_price"
    )
    assert actual == [(2, 1.0), (3, 2.0)]
