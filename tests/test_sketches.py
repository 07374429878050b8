"""Check that approximate results match exact results within their stated error bounds."""

import numpy as np
import pytest

from pricelake.operators import sketches
from pricelake.queries import dashboard, lake, outliers
from pricelake.queries.dashboard_sql import FINITE_PRICES
from pricelake.queries.lake_sql import CLEAN_PRICES_SQL
from pricelake.queries.trends_sql import FACTS_WITH_COMMODITY
from pricelake.schemas import PROCESSED_PRICE_SCHEMA
from tests.compare import records, rows
from tests.samples import NAN, make_price


def assert_near_rank(estimate, probability, values):
    values = np.array(values)
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_outlier_counts_are_exact_for_estimated_quartiles(spark, data_dir, duck):
    sql = f"SELECT commodity_code, list(price_value::DOUBLE) FROM {FACTS_WITH_COMMODITY} GROUP BY 1"
    prices = dict(duck.sql(sql).fetchall())
    actual = rows(outliers.approx_outlier_counts(spark, data_dir))
    assert {code: count for code, count, *_ in actual} == {
        c: len(v) for c, v in prices.items()
    }
    for code, _, q1, q3, outlier_count in actual:
        assert_near_rank(q1, 0.25, prices[code])
        assert_near_rank(q3, 0.75, prices[code])
        margin = 1.5 * (q3 - q1) + 1e-9
        assert outlier_count == sum(
            not q1 - margin <= value <= q3 + margin for value in prices[code]
        )


def test_monthly_bands_are_ordered_and_within_rank_error(spark, data_dir, duck):
    sql = f"SELECT commodity_code, price_month, list(price_value) FROM {FINITE_PRICES} GROUP BY ALL"
    prices = {(code, month): values for code, month, values in duck.sql(sql).fetchall()}
    actual = rows(dashboard.approx_monthly_bands(spark, data_dir))
    assert len(actual) == len(prices)
    for code, month, count, *band in actual:
        values = prices[code, month]
        assert (count, band[0], band[-1]) == (len(values), min(values), max(values))
        assert band == sorted(band)
        for estimate, probability in zip(band[1:], (0.25, 0.5, 0.75)):
            assert_near_rank(estimate, probability, values)


def test_band_stays_accurate_when_sketches_are_compressed_and_merged(spark):
    count = 400_000
    permuted_prices = spark.range(count).selectExpr(
        "'MEAT' AS commodity_code",
        "1 AS price_month",
        f"double(id * 7919 % {count}) AS price_value",
    )
    (band,) = rows(
        sketches.approx_monthly_bands(permuted_prices), "q1", "median_price", "q3"
    )
    assert band == pytest.approx(
        [count / 4, count / 2, count * 3 / 4], abs=count / 1000
    )


def test_approx_source_coverage_is_within_five_percent(spark, data_dir, duck):
    expected = duck.sql(
        f"""SELECT commodity_code, year(price_month), count(*), count(DISTINCT source_system),
                   count(DISTINCT (source_system, price_month))
            FROM ({CLEAN_PRICES_SQL}) GROUP BY ALL ORDER BY ALL"""
    ).fetchall()
    actual = rows(lake.approx_source_coverage(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for approx_row, exact_row in zip(actual, expected):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_sample_has_expected_size_and_distribution_per_commodity(spark, data_dir, duck):
    population = records(duck.sql(f"SELECT DISTINCT * FROM {FINITE_PRICES}"))
    sample = records(dashboard.sample_scatter_points(spark, data_dir))
    assert len({(row["source_system"], row["ordinal"]) for row in sample}) == len(
        sample
    )
    assert len(sample) < len(population)
    for code in {row["commodity_code"] for row in population}:
        for column in ("price_value", "price_month"):
            all_values, sample_values = (
                np.sort(
                    [row[column] for row in dataset if row["commodity_code"] == code]
                )
                for dataset in (population, sample)
            )
            assert len(sample_values) == min(len(all_values), 1000)
            cdfs = [
                np.searchsorted(values, all_values, "right") / len(values)
                for values in (all_values, sample_values)
            ]
            assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.1


def test_sample_ignores_row_order_and_duplicates(table):
    prices = [make_price(n, float(n)) for n in range(2_000)]
    skewed_prices = prices[::-1] + [prices[0]] * 5_000 + [make_price(-1, NAN)]
    baseline_sample, skewed_sample = (
        rows(
            sketches.sample_scatter_points(
                table(PROCESSED_PRICE_SCHEMA, input_rows), size=20
            )
        )
        for input_rows in (prices, skewed_prices)
    )
    assert baseline_sample == skewed_sample and len(set(baseline_sample)) == 20
