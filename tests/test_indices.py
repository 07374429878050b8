"""Tests for price indices and continuity checks, using hand-calculated expected values."""

import math
from datetime import date
from decimal import Decimal

from pricelake.operators import continuity, indices
from pricelake.schemas import DIM_COMMODITY_SCHEMA, FACT_SCHEMA, TABLE_SCHEMAS
from tests.compare import assert_rows_equal, rows
from tests.samples import COMMODITIES, make_price_history, make_manifest, month


def test_new_high_priced_source_does_not_shift_chained_index(table):
    facts = make_price_history([10, 20, 20, 200]) + make_price_history(
        [None, 5000, 1800, 0], 10, source_system="b"
    )
    superseded = make_price_history([999], first_id=-1)
    actual = indices.compute_chained_index(
        table(FACT_SCHEMA, facts + superseded), table(DIM_COMMODITY_SCHEMA, COMMODITIES)
    )
    expected = [(2, 1, 0, 2.0, 200.0), (3, 2, 0, 0.6, 120.0), (4, 0, 1, 1.0, 120.0)]
    assert_rows_equal(
        actual, [("MEAT", month(n, 2023), *metrics) for n, *metrics in expected]
    )


def test_volatility_skips_gaps_and_price_spikes(table):
    facts = make_price_history([10, 20, 10, None, 15, 150]) + make_price_history(
        [7, 8], 10, year=2024
    )
    actual = indices.compute_yearly_volatility(
        table(FACT_SCHEMA, facts), table(DIM_COMMODITY_SCHEMA, COMMODITIES)
    )
    expected_volatility = 100 * math.sqrt(12 * 2) * math.log(2)
    assert_rows_equal(
        actual, [("MEAT", 2023, 2, expected_volatility), ("MEAT", 2024, 1, None)]
    )


def test_source_deviation_baseline_excludes_own_source(table, as_if_large):
    facts = make_price_history([1, 2, 2]) + make_price_history([4, 2], 10, region_id=2)
    facts += make_price_history([5, 10], 20, source_system="b")
    facts += make_price_history([1, 2], 30, source_system="alone", commodity_id=2)
    log_return_pct = 100 * math.log(2)
    expected = [
        ("a", 2, -log_return_pct, math.sqrt(2) * log_return_pct),
        ("b", 1, log_return_pct, log_return_pct),
    ]
    assert_rows_equal(
        indices.compute_source_deviations(table(FACT_SCHEMA, facts)), expected
    )


def test_frozen_price_streak_ends_at_gap_zero_or_price_change(table):
    facts = make_price_history(
        [5, 5, 5, None, 5, 5, 0, 5, 6, 5, 5, 5, 5]
    ) + make_price_history([5, 5], 20)
    actual = continuity.find_frozen_prices(table(FACT_SCHEMA, facts), least_months=3)
    streaks = [
        (month(1, 2023), month(3, 2023), 3),
        (month(10, 2023), month(1, 2024), 4),
    ]
    assert_rows_equal(actual, [(1, 1, "a", Decimal(5), *streak) for streak in streaks])


def test_interpolates_missing_and_zero_prices_without_extrapolating(table):
    facts = make_price_history([0, 10, None, 0, 16, 17, 0]) + make_price_history(
        [3], 20, source_system="b"
    )
    actual = continuity.interpolate_prices(table(FACT_SCHEMA, facts))
    assert_rows_equal(
        actual,
        [(1, 1, "a", month(3, 2023), 12.0, 2), (1, 1, "a", month(4, 2023), 14.0, 2)],
    )


def test_freshness_uses_typical_run_interval_per_source(table):
    run_days = {"daily": [1, 2, 2, 4], "weekly": [1, 8], "once": [3]}
    manifest_rows = [
        make_manifest(5, source, day) for source in run_days for day in run_days[source]
    ]
    manifest_rows += [make_manifest(0, "daily", 12), make_manifest(0, "empty", 1)]
    manifest_rows += [
        {**make_manifest(5, "once"), "partition_ingested_at": "ingested_at=soon"}
    ]
    manifests = table(TABLE_SCHEMAS["run_manifests"], manifest_rows)
    assert rows(continuity.compute_source_freshness(manifests)) == [
        ("daily", 3, date(2025, 5, 4), 1.5, 8, True),
        ("empty", 0, None, None, None, True),
        ("once", 1, date(2025, 5, 3), None, 9, None),
        ("weekly", 2, date(2025, 5, 8), 7, 4, False),
    ]
    historical_freshness = continuity.compute_source_freshness(
        manifests, as_of=date(2025, 5, 3)
    )
    assert rows(historical_freshness)[0] == ("daily", 2, date(2025, 5, 2), 1, 1, False)


def test_empty_inputs_return_no_rows(table):
    facts = table(FACT_SCHEMA, [])
    commodities = table(DIM_COMMODITY_SCHEMA, COMMODITIES)
    results = [
        indices.compute_chained_index(facts, commodities),
        indices.compute_yearly_volatility(facts, commodities),
        indices.compute_source_deviations(facts),
        continuity.find_frozen_prices(facts),
        continuity.interpolate_prices(facts),
        continuity.compute_source_freshness(table(TABLE_SCHEMAS["run_manifests"], [])),
    ]
    assert not any(map(rows, results))
