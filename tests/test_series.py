"""Tests for time series operators, which lag and lead by month even with duplicate months."""

import math
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import explode, expr, lit

from pricelake.operators import patterns, series
from pricelake.operators.forecasting import (
    MomentumModel,
    forecast_holdout_year,
    build_monthly_lag_features,
)
from pricelake.schemas import DIM_COMMODITY_SCHEMA, FACT_SCHEMA
from tests.compare import assert_rows_equal, rows
from tests.samples import COMMODITIES, make_price_history, month

COPIES_AND_PARTITIONS = [(1, 1), (2, 4), (500, 6), (4000, 1), (4000, 4), (4000, 6)]


@pytest.fixture
def repeated(table):
    def replicate_facts(facts, copies, partitions):
        replicated = table(FACT_SCHEMA, facts).withColumn(
            "n", explode(expr(f"sequence(1, {copies})"))
        )
        rekeyed = replicated.withColumn(
            "observation_id", expr(f"observation_id * {copies} + n")
        )
        return rekeyed.drop("n").repartition(partitions)

    return replicate_facts


@pytest.mark.parametrize(("copies", "partitions"), COPIES_AND_PARTITIONS)
def test_detects_decimal_shift_in_every_duplicate(repeated, copies, partitions):
    errors = series.find_decimal_shift_errors(
        repeated(make_price_history([100, 1000, 110]), copies, partitions)
    )
    error_counts = errors.groupBy(
        "price_month", "prev_price", "next_price", "likely_price"
    ).count()
    assert rows(error_counts) == [(month(2, 2023), 100, 110, 100.0, copies)]


@pytest.mark.parametrize(("copies", "partitions"), COPIES_AND_PARTITIONS)
def test_duplicate_months_get_same_forecast(repeated, copies, partitions):
    features = build_monthly_lag_features(
        repeated(make_price_history([100, 110, 132, 99]), copies, partitions)
    )
    forecast = MomentumModel((0.5, 0.25, 0.0, 0.0, 0.0, 0.0), jump=1.0).forecast()
    expected = [100.0, 110 * 1.1**0.5, 132 * 1.2**0.5 * 1.1**0.25]
    assert_rows_equal(
        features.groupBy(forecast.alias("price")).count(),
        [(p, copies) for p in expected],
    )


def test_holdout_forecasts_are_unchanged_by_hot_key_handling(repeated, monkeypatch):
    facts = make_price_history(
        round(100 * math.exp(0.02 * n + 0.05 * math.sin(n)), 2) for n in range(24)
    )
    facts += make_price_history([90, 95], first_id=-2, year=2024)
    baseline = rows(forecast_holdout_year(repeated(facts, 20, 1), 2024))
    monkeypatch.setattr(series, "hot_key_test", lambda *_: lit(True))
    assert_rows_equal(forecast_holdout_year(repeated(facts, 20, 5), 2024), baseline)
    assert len({row[-1] for row in baseline}) == 12


def test_same_month_facts_each_compute_change_from_earlier_month(table):
    facts = make_price_history([8, None, 10, 0, 5]) + make_price_history(
        [None, None, 12], first_id=10
    )
    changes = series.compute_monthly_changes(table(FACT_SCHEMA, facts))
    assert_rows_equal(
        changes.select("observation_id", "prev_month", "prev_price", "pct_change"),
        [
            (0, None, None, None),
            (2, month(1, 2023), 8, 25),
            (12, month(1, 2023), 8, 50),
            (3, month(3, 2023), 12, -100),
            (4, month(4, 2023), 0, None),
        ],
    )


def test_seasonal_index_is_scale_invariant_and_requires_thirteen_months(table):
    july_peak = [10] * 6 + [22] + [10] * 6
    facts = make_price_history(july_peak) + make_price_history([5], first_id=-1)
    facts += make_price_history(
        [3 * price for price in july_peak], 100, source_system="b"
    )
    facts += make_price_history(range(1, 15), 200, source_system="rising")
    facts += make_price_history([0, *july_peak[1:]], 300, source_system="lost")
    facts += make_price_history(
        [*july_peak[:3], None, *july_peak[3:]], 400, source_system="gap"
    )
    facts += make_price_history(july_peak, 500, commodity_id=9)
    result = patterns.compute_seasonal_index(
        table(FACT_SCHEMA, facts), table(DIM_COMMODITY_SCHEMA, COMMODITIES)
    )
    assert_rows_equal(result, [("MEAT", 7, 3, 200.0), ("MEAT", 8, 1, 100.0)])


def test_comovement_matches_spearman_correlation(table, as_if_large):
    rng = random.Random(1)
    meat, oils = ([rng.choice([8, 10, 16, 20]) for _ in range(31)] for _ in range(2))
    facts = make_price_history(meat) + make_price_history(
        [Decimal(price) / 2 for price in oils], 100, commodity_id=2
    )
    facts += make_price_history([7] * 13, 200, commodity_id=3) + make_price_history(
        meat[:12], 300, commodity_id=4
    )
    facts += make_price_history(oils, 400, commodity_id=2, region_id=2)
    commodities = table(
        DIM_COMMODITY_SCHEMA, [*COMMODITIES, (3, "FLAT", "Flat"), (4, "SHORT", "Short")]
    )
    ranks = [pd.Series(prices).pct_change().dropna().rank() for prices in (meat, oils)]
    assert_rows_equal(
        patterns.compute_comovement(table(FACT_SCHEMA, facts), commodities),
        [
            ("FLAT", "MEAT", 12, None),
            ("FLAT", "OILS", 12, None),
            ("MEAT", "OILS", 30, np.corrcoef(*ranks)[0, 1]),
        ],
    )
