"""Tests for report queries on small tables with hand-computed expected results."""

from decimal import Decimal

import pytest

from pricelake.queries import dashboard, lake, outliers, trends, warehouse
from tests.compare import assert_rows_equal, records
from tests.samples import (
    INF,
    NAN,
    make_fact,
    month,
    make_price,
    make_raw_record,
    make_staged_entry,
    make_sweep,
    write_star,
    write_table,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that queries a star schema of the given facts, plus any named tables."""

    def run_query(query, facts=(), **tables):
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        return query(spark, write_star(tmp_path, facts))

    return run_query


def make_sweep_key(day):
    return tuple(make_sweep(day).values())


def test_quality_report_counts_dropped_zeroed_and_defaulted_records(run):
    populated_fields = {"currency": "", "unit": "kg", "source_url": "u"}
    price_texts = ["0", None, "nan", "1,5", "-2", "-inf", "inf"]
    raw = [
        make_raw_record(n, price_text=text, **populated_fields)
        for n, text in enumerate(price_texts)
    ]
    raw += [make_raw_record(7, commodity_name="Tea")] * 2 + [
        make_raw_record(1, "b", ref_period="2024-13")
    ]
    report_df = run(lake.cleaning_quality_report, raw_records=raw)
    assert_rows_equal(
        report_df, [("a", 9, 0, 2, 3, 2, 1, 2), ("b", 1, 1, 0, 0, 0, 0, 0)]
    )


def test_reports_unmapped_commodity_names(run):
    occurrences = [("a", 3, " tea\xa0")] * 2 + [
        ("b", 1, "TEA"),
        ("a", 2, None),
        ("a", 1, "meat"),
    ]
    raw = [
        make_raw_record(1, source, day, commodity_name=name)
        for source, day, name in occurrences
    ]
    assert_rows_equal(
        run(lake.unmapped_commodity_names, raw_records=raw),
        [
            ("TEA", 3, 2, "2025-05-01", "2025-05-03"),
            ("", 1, 1, "2025-05-02", "2025-05-02"),
        ],
    )


def test_price_revisions_compare_with_previous_available_cleaned_price(run):
    price_text_by_day = {1: "5", 2: "5.00", 4: "6", 5: "n/a"}
    raw = [
        make_raw_record(2, day=day, price_text=text)
        for day, text in price_text_by_day.items()
    ]
    raw += [
        make_raw_record(1, day=2, price_text="99"),
        make_raw_record(1, day=3, ref_period="2024-02"),
    ]
    meat_key = ("a", "MEAT", month(1))
    assert_rows_equal(
        run(lake.price_revisions, raw_records=raw),
        [
            (*meat_key, *make_sweep_key(4), *make_sweep_key(2), 5.0, 6.0),
            (*meat_key, *make_sweep_key(5), *make_sweep_key(4), 6.0, 0.0),
        ],
    )


def test_rebased_run_requires_90_percent_of_prices_rescaled_by_over_1_percent(run):
    prices_by_day = {
        1: [100] * 20,
        2: [101] * 20,
        3: [0] * 20,
        4: [202] * 18 + [101] * 2,
        5: [404] * 17 + [1] * 3,
        6: [808] * 11,
        7: ["inf"] * 11 + [5],
    }
    raw = [
        make_raw_record(n, day=day, ref_period=f"{2000 + n}-01", price_text=str(price))
        for day, prices in prices_by_day.items()
        for n, price in enumerate(prices)
    ]
    assert_rows_equal(
        run(lake.rebased_runs, raw_records=raw + raw[:30]),
        [
            ("a", *make_sweep_key(2), *make_sweep_key(1), 20, 1.01, False),
            ("a", *make_sweep_key(4), *make_sweep_key(2), 20, 2.0, True),
            ("a", *make_sweep_key(5), *make_sweep_key(4), 20, 2.0, False),
            ("a", *make_sweep_key(6), *make_sweep_key(5), 11, 2.0, False),
            ("a", *make_sweep_key(7), *make_sweep_key(6), 0, None, False),
        ],
    )


def test_as_of_prices_ignore_later_runs(run):
    raw = [make_raw_record(1), make_raw_record(2, ref_period="2024-02", price_text="2")]
    raw += [make_raw_record(1, run_day="2025-07-31", run_id="x", price_text="3")]
    later_run_fields = {"run_day": "2025-08-01", "price_text": "9"}
    raw += [
        make_raw_record(n, ref_period=f"2024-0{n}", **later_run_fields) for n in (1, 3)
    ]
    assert_rows_equal(
        run(lake.prices_as_known_on, raw_records=raw),
        [
            ("a", "MEAT", month(1), "2025-07-31", "x", 3.0, 9.0),
            ("a", "MEAT", month(2), *make_sweep_key(1), 2.0, 2.0),
        ],
    )


def test_lineage_reports_run_count_and_latest_price_text(run):
    raw = [make_raw_record(1)] * 2 + [
        make_raw_record(n, day=2, price_text=f" {n}.0") for n in (1, 2)
    ]
    facts = [make_fact(1, "1"), make_fact(2, "1", source_system="A")]
    lineage_df = run(
        lake.trace_fact_lineage,
        facts,
        raw_records=[*raw, make_raw_record(1, "b", day=3)],
    )
    assert_rows_equal(
        lineage_df, [(1, 2, *make_sweep_key(2), " 2.0"), (2, 0, None, None, None)]
    )


def test_detects_unique_key_conflicts_with_stored_and_staged_rows(run):
    entries = [
        make_staged_entry(1, 1.0),
        make_staged_entry(2, 1.0, source_system="A", observation_id=10),
    ]
    entries += [
        make_staged_entry(n, 1.0, batch_id=n, price_month=month(2)) for n in (3, 4)
    ]
    entries += [
        make_staged_entry(n, 1.0, region_id=None, observation_id=7) for n in (5, 6)
    ]
    assert_rows_equal(
        run(warehouse.check_unique_keys, [make_fact(10, "1")], staged_facts=entries),
        [(1, "GRAIN", 1, 10), (2, "OBSERVATION_ID", 1, 10)]
        + [(n, "GRAIN", 2, None) for n in (3, 4)]
        + [(n, "OBSERVATION_ID", 2, None) for n in (5, 6)],
    )


def test_detects_orphans_in_stored_and_staged_facts(run):
    entries = [
        make_staged_entry(1, 1.0, commodity_id=8, region_id=9),
        make_staged_entry(2, NAN, commodity_id=None),
    ]
    facts = [make_fact(1, "1"), make_fact(2, "1", region_id=7)]
    assert_rows_equal(
        run(warehouse.check_orphan_facts, facts, staged_facts=entries),
        [
            ("stored", 2, "region_id", 7),
            ("staged", 1, "commodity_id", 8),
            ("staged", 1, "region_id", 9),
        ],
    )


STORED_FACTS = [make_fact(n, "5", price_month=month(n)) for n in (1, 2, 4)] + [
    make_fact(9, "5", source_system="c")
]
PROCESSED_PRICES = [
    make_price(1, 7.0, day=2),
    make_price(2, 4.99995, day=2),
    make_price(3, 5.00005, day=2, price_month=month(2)),
    make_price(4, 1.0, day=2, price_month=month(3)),
    make_price(5, INF, day=2, commodity_code="UNKNOWN"),
    make_price(1, 5.0, price_month=month(4)),
    make_price(1, INF, "b"),
]


def test_preview_load_reports_row_counts(run):
    assert_rows_equal(
        run(warehouse.preview_load, STORED_FACTS, processed_prices=PROCESSED_PRICES),
        [
            ("a", make_sweep_key(2)[1], 5, 1, 4, 0, 1, 1, 1),
            ("b", make_sweep_key(1)[1], 1, 0, 1, 1, 0, 0, 0),
        ],
    )


def test_reconciliation_reports_lake_and_warehouse_mismatches(run):
    mismatches_df = run(
        warehouse.reconcile_lake_and_warehouse,
        STORED_FACTS,
        processed_prices=PROCESSED_PRICES,
    )
    assert_rows_equal(
        mismatches_df.drop("region_code"),
        [
            ("a", "MEAT", month(2), 2, Decimal("5.0001"), 5, "PRICE_DIFFERS"),
            ("a", "MEAT", month(3), None, 1, None, "LAKE_ONLY"),
            ("a", "MEAT", month(4), 4, None, 5, "WAREHOUSE_ONLY"),
            ("a", "UNKNOWN", month(1), None, None, None, "LAKE_ONLY"),
            ("b", "MEAT", month(1), None, None, None, "LAKE_ONLY"),
        ],
    )


def test_rejected_runs_list_each_violated_constraint(run):
    raw = [
        make_raw_record(1),
        make_raw_record(2, price_text="inf"),
        make_raw_record(3, currency="x" * 17),
    ]
    raw += [
        make_raw_record(1, day=2),
        make_raw_record(2, day=2, commodity_name="Tea", price_text="inf"),
    ]
    assert_rows_equal(
        run(warehouse.refused_raw_runs, raw_records=raw),
        [
            ("a", *make_sweep_key(1), 3, 2, "OUT_OF_RANGE", "price_value"),
            ("a", *make_sweep_key(1), 3, 2, "TOO_LONG", "currency_code"),
        ],
    )


def test_regional_trend_groups_by_region_and_currency(run):
    facts = [
        make_fact(1, "2"),
        make_fact(2, "2.0001", source_system="b"),
        make_fact(3, "3", price_month=month(4)),
    ]
    facts += [make_fact(4, "7", currency_code="usd")]
    facts += [make_fact(5, "8", region_id=2), make_fact(6, "9", region_id=9)]
    assert_rows_equal(
        run(trends.regional_monthly_trend, facts).drop("commodity_code", "unit"),
        [
            ("GLOBAL", "USD", month(1), 2, Decimal("2.0001"), None, None),
            ("GLOBAL", "USD", month(4), 1, 3, Decimal("2.0001"), Decimal("49.99")),
            ("GLOBAL", "usd", month(1), 1, 7, None, None),
            ("NORTH", "USD", month(1), 1, 8, None, None),
        ],
    )


def test_zero_price_impact_reports_means_with_and_without_zeros(run):
    facts = [make_fact(1, "0"), make_fact(2, "1"), make_fact(3, "1", region_id=2)]
    facts += [
        make_fact(4, "0", price_month=month(2)),
        make_fact(5, "4", price_month=month(3)),
    ]
    assert_rows_equal(
        run(trends.zero_price_impact, facts),
        [
            ("MEAT", month(1), 3, 1, Decimal("0.6667"), 1),
            ("MEAT", month(2), 1, 1, 0, None),
        ],
    )


def test_staged_anomalies_are_iqr_outliers_or_negative_prices(run):
    # The first commodity has Q1 = 10 and Q3 = 14, so its IQR bounds are 4 and 20.
    prices = [3.9, 4.0, 10.0, 11.0, 12.0, 13.0, 14.0, 20.0, 20.1, INF, NAN, None]
    entries = [make_staged_entry(n, value) for n, value in enumerate(prices)]
    entries += [
        make_staged_entry(20, -1.0, commodity_id=2),
        make_staged_entry(21, -1.0, commodity_id=None),
    ]
    anomalies_df = run(outliers.screen_staged_anomalies, staged_facts=entries)
    assert_rows_equal(
        anomalies_df.select("entry_id", "anomaly_type"),
        [(0, "IQR_OUTLIER"), (8, "IQR_OUTLIER"), (20, "NEGATIVE_PRICE")],
    )


def test_series_points_are_sorted_by_commodity_and_month(run):
    points = [
        ("OILS", 1, 1.0),
        ("MEAT", 2024, 2.0),
        ("MEAT", 1970, 0.0),
        ("MEAT", 2000, NAN),
    ]
    prices = [
        make_price(n, value, commodity_code=code, price_month=month(1, year))
        for n, (code, year, value) in enumerate(points)
    ]
    actual = records(run(dashboard.series_points, processed_prices=prices))
    sort_keys = [(row["commodity_code"], row["ordinal_day"]) for row in actual]
    assert sort_keys == [("MEAT", 719_163), ("MEAT", 738_886), ("OILS", 1)]
