import json
import math

import pytest

from pricelake.operators import explore
from pricelake.operators.explore import CommodityDistribution, Selection
from pricelake.operators.runs import get_current_prices
from pricelake.plans import reports
from pricelake.queries.dashboard import slice_prices
from pricelake.schemas import PROCESSED_PRICE_SCHEMA
from pricelake.sources.tables import read_table
from pricelake.sources.versions import VersionedFolder
from tests.compare import assert_rows_equal, get_physical_plan, rows
from tests.samples import INF, NAN, month, make_price, write_table


@pytest.fixture
def prices_of(table):
    return lambda values: table(
        PROCESSED_PRICE_SCHEMA, [make_price(n, v) for n, v in enumerate(values)]
    )


def test_current_prices_use_latest_run_day_per_source(table):
    late_arrival = make_price(1, 1.0, day=9, run_id="20250101_000000")
    processed_df = table(
        PROCESSED_PRICE_SCHEMA,
        [late_arrival, make_price(2, 1.0, day=5), make_price(3, 1.0, source="b")],
    )
    assert rows(get_current_prices(processed_df), "ordinal") == [(1,), (3,)]


def test_selection_rejects_reversed_year_range():
    with pytest.raises(ValueError, match="after"):
        Selection(first_year=2024, last_year=2023)


def test_selection_filter_is_pushed_down(spark, data_dir):
    plan = get_physical_plan(slice_prices(spark, data_dir, Selection(first_year=2020)))
    assert "GreaterThanOrEqual(price_month,2020-01-01)" in plan


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([2.0, 4.0, 6.0, 8.0, NAN], (4, 5.0, 5.0, math.sqrt(20 / 3), 2.0, 8.0)),
        ([3.0], (1, 3.0, 3.0, 0.0, 3.0, 3.0)),
        ([INF], (0, None, None, None, None, None)),
    ],
)
def test_overall_statistics(prices_of, values, expected):
    assert_rows_equal(explore.describe_prices(prices_of(values)), [expected])


@pytest.mark.parametrize("kind", ["int", "decimal(14,4)", "float"])
def test_describe_column_supports_numeric_types(spark, kind):
    sizes = spark.range(5).selectExpr(
        f"CAST(nullif(id, 0) AS {kind}) AS `lot.size`", "9 AS value"
    )
    expected = (4, 2.5, 2.5, math.sqrt(5 / 3), 1.0, 4.0)
    assert_rows_equal(explore.describe_column(sizes, "lot.size"), [expected])


def test_ranking_distinguishes_tiny_means_and_breaks_ties_by_code(table):
    groups = {"A": [1e-10], "B": [4e-10], "D": [0.1, 0.2, 0.3], "C": [0.3, 0.2, 0.1]}
    prices = [
        make_price(1, v, commodity_code=code)
        for code, values in groups.items()
        for v in values
    ]
    ranking = explore.rank_by_mean_price(table(PROCESSED_PRICE_SCHEMA, prices))
    assert [row.commodity_code for row in ranking.collect()] == ["C", "D", "B", "A"]


def test_box_plots_and_statistics_for_small_and_zero_iqr_groups(table):
    groups = {"single": [3], "flat": [5, 5, 5, 5, 100], "gap": [1, 100, 101, 102]}
    prices = [
        make_price(1, float(v), commodity_code=c)
        for c, values in groups.items()
        for v in values
    ]
    distribution = CommodityDistribution(table(PROCESSED_PRICE_SCHEMA, prices))
    assert rows(distribution.boxes()) == [
        ("flat", 5, 5, 5, 5, 5, 5, 0, 1),
        ("gap", 4, 75.25, 75.25, 100.5, 101.25, 102, 1, 0),
        ("single", 1, 3, 3, 3, 3, 3, 0, 0),
    ]
    fliers = rows(distribution.fliers(), "commodity_code", "price_value", "flier_side")
    assert fliers == [("flat", 100, "HIGH"), ("gap", 1, "LOW")]
    stats = rows(
        distribution.statistics(), "commodity_code", "outlier_count", "std_price"
    )
    assert [row[1] for row in stats] == [0, 1, 0]
    assert stats[2][2] is None


@pytest.mark.parametrize(
    ("values", "extent", "counts"),
    [
        ([n / 10 for n in range(41)], (0, 4), [1] * 39 + [2]),
        ([7.0, 7.0], (6.5, 7.5), [0] * 20 + [2] + [0] * 19),
        ([0.0, 0.51e308, 1e308], (0, 1e308), [1] + [0] * 19 + [1] + [0] * 18 + [1]),
        ([-1.7e308, 1.7e308], (-1.7e308, 1.7e308), [1] + [0] * 38 + [1]),
    ],
)
def test_histogram_edges_and_counts(prices_of, values, extent, counts):
    bins = sorted(rows(explore.compute_price_histogram(prices_of(values))))
    assert (bins[0][1], bins[-1][2]) == extent
    assert all(extent[0] <= lower < upper <= extent[1] for _, lower, upper, _ in bins)
    assert [count for *_, count in bins] == counts


def test_histogram_and_filter_options_are_empty_without_prices(prices_of):
    assert rows(explore.compute_price_histogram(prices_of([NAN]))) == []
    assert rows(explore.get_filter_options(prices_of([]))) == []


def test_selection_applies_to_all_panels_but_not_filter_options(spark, table, tmp_path):
    selected = [
        make_price(n, value) for n, value in enumerate([10.0, 11.0, 12.0, 13.0, 54.0])
    ]
    excluded = [
        make_price(8, 1.0, commodity_code="OILS"),
        make_price(9, 1.0, price_month=month(12, 2023)),
    ]
    prices = table(PROCESSED_PRICE_SCHEMA, selected + excluded)
    folder = VersionedFolder(spark, str(tmp_path))
    selection = Selection(["MEAT"], ["GLOBAL"], 2024, 2024)
    reports.refresh_dashboard(prices, folder, selection)
    reports.refresh_exploration(prices, folder, selection)

    filter_options = set(rows(folder.latest("filter_choices")))
    assert {("commodity", "OILS", 2), ("first_year", "2023", 1)} <= filter_options
    assert rows(folder.latest("headline")) == [("selected", 5, "2024-01", "2024-01")]
    assert rows(folder.latest("ranking")) == [("MEAT", 1, 5, 20.0)]
    assert json.loads(folder.latest("overall").first().json)["median_price"] == 12
    assert rows(folder.latest("outlier_total")) == [(1,)]
    assert rows(folder.latest("first_outliers"), "price_value") == [(54.0,)]
    assert sum(count for *_, count in rows(folder.latest("histogram"))) == 5
    assert (
        folder.latest("line_points").count()
        == folder.latest("scatter_points").count()
        == 5
    )
    assert rows(folder.latest("fliers"), "price_value", "flier_side") == [
        (54.0, "HIGH")
    ]


@pytest.mark.parametrize(
    "job", [reports.refresh_dashboard, reports.refresh_exploration]
)
def test_report_scans_latest_day_twice_and_older_days_once(
    spark, tmp_path, counting, job
):
    write_table(
        tmp_path,
        "processed_prices",
        [make_price(n, 1.0, day=n % 4 + 1) for n in range(40)],
    )
    instrumented_df, rows_read = counting(
        read_table(spark, str(tmp_path), "processed_prices")
    )
    job(
        get_current_prices(instrumented_df),
        VersionedFolder(spark, str(tmp_path / "report")),
    )
    assert rows_read.value == 40 + 10
