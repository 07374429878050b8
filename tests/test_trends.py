from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pricelake.functions.numbers import mean_price, sum_prices
from pricelake.operators import series, trends
from pricelake.queries.trends import most_observed
from pricelake.schemas import DIM_COMMODITY_SCHEMA, FACT_SCHEMA
from tests.compare import assert_rows_equal, get_physical_plan, rows
from tests.samples import COMMODITIES, make_fact, month


@pytest.fixture
def commodities(table):
    return table(DIM_COMMODITY_SCHEMA, COMMODITIES)


def test_mom_change_uses_previous_available_month(table, commodities):
    prices = [(5, "50"), (1, "90"), (1, "110"), (2, "110"), (4, "0")]
    facts = [
        make_fact(n, value, price_month=month(m)) for n, (m, value) in enumerate(prices)
    ]
    other_facts = [
        make_fact(8, "1", commodity_id=2),
        make_fact(9, "1", commodity_id=99),
    ]
    trend = trends.compute_monthly_trend(
        table(FACT_SCHEMA, other_facts + facts), commodities
    ).collect()
    assert [
        (row.commodity_code, row.month_ref.month, row.mom_pct_change) for row in trend
    ] == [
        ("MEAT", 1, None),
        ("MEAT", 2, 10),
        ("MEAT", 4, -100),
        ("MEAT", 5, None),
        ("OILS", 1, None),
    ]


def test_mean_price_rounds_once_half_away_from_zero(table):
    cases = [("1", 20_001, "0"), ("1", 20_000, "0.0001"), ("-1", 20_000, "-0.0001")]
    totals_df = table(
        "total decimal(34,4), n long", [(Decimal(total), n) for total, n, _ in cases]
    )
    means = totals_df.select(mean_price(col("total"), "n")).collect()
    assert [mean for (mean,) in means] == [Decimal(mean) for *_, mean in cases]


def test_sum_prices_is_exact_over_full_decimal_range(spark):
    price_expr = "CAST(CAST(xxhash64(id) % 100000000000000 AS DECIMAL(14)) * 0.0001 AS DECIMAL(14, 4))"
    grouped = (
        spark.range(200_000)
        .withColumn("price", expr(price_expr))
        .groupBy(expr("id % 50"))
    )
    assert rows(grouped.agg(sum_prices("price"))) == rows(grouped.agg(F.sum("price")))


def test_trailing_year_includes_thirteen_month_starts_and_has_no_upper_bound(
    table, commodities
):
    months = [month(5, 2023), month(6, 2023), month(6), month(7)]
    meat_facts = [
        make_fact(n, "1", price_month=month_start)
        for n, month_start in enumerate(months)
    ]
    oils_facts = [make_fact(n, "2", commodity_id=2) for n in (7, 8, 9)]
    top_df = trends.most_observed(
        table(FACT_SCHEMA, meat_facts + oils_facts), commodities, date(2024, 6, 15)
    )
    assert [tuple(row) for row in top_df.collect()] == [("OILS", 3, 2), ("MEAT", 3, 1)]


def test_trailing_year_filter_is_pushed_down(spark, data_dir):
    assert "GreaterThanOrEqual(price_month,2023-12-01)" in get_physical_plan(
        most_observed(spark, data_dir)
    )


def test_rankings_exist_only_for_months_with_facts(table, commodities):
    facts = [
        make_fact(1, "1", price_month=month(1, 2023)),
        make_fact(2, "2", commodity_id=2),
        make_fact(3, "2", commodity_id=2, price_month=month(2)),
    ]
    history_df = trends.get_most_observed_history(
        table(FACT_SCHEMA, facts), commodities
    )
    assert rows(history_df.drop("avg_price")) == [
        (month(1, 2023), 1, "MEAT", 1),
        (month(1), 1, "OILS", 1),
        (month(1), 2, "MEAT", 1),
        (month(2), 1, "OILS", 2),
    ]


def test_gaps_are_missing_months_within_each_series(table):
    days = [date(2024, 1, 31), month(2), date(2024, 2, 20), month(6)]
    facts = [make_fact(n, "0", price_month=day) for n, day in enumerate(days)]
    uppercase_source_fact = make_fact(9, "1", source_system="A", price_month=month(4))
    gaps_df = series.gaps(table(FACT_SCHEMA, [*facts, uppercase_source_fact]))
    assert_rows_equal(gaps_df, [(1, 1, "a", month(3), month(5), 3)])
