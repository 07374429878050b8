import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pricelake.operators import outliers, quantiles
from pricelake.operators.trimming import trim_until_stable
from pricelake.queries.outliers import trim_outliers_until_stable
from pricelake.schemas import DIM_COMMODITY_SCHEMA, DIM_REGION_SCHEMA, FACT_SCHEMA
from tests.compare import assert_rows_equal, rows
from tests.samples import COMMODITIES, INF, NAN, REGIONS, make_fact, month

OUTLIER_CASES = {
    "one high": ([20.0, 21.0, 22.0, 23.0, 90.0], [90.0]),
    "on the fence": ([10.0, 11.0, 12.0, 13.0, 16.0], []),
    "on a fence that doubles miss": ([0.1, 0.1, 0.2, 0.3, 0.6], []),
    "no spread": ([5.0, 5.0, 5.0, 5.0, 100.0, INF], []),
    "not numbers": ([1.0, 2.0, 3.0, None, NAN, INF, -INF], [INF, -INF]),
    "nothing finite": ([INF, None], []),
    None: ([20.0, 21.0, 22.0, 23.0, 90.0], []),
}


def test_flags_outliers_using_per_group_iqr_fences(table):
    prices = [
        (name, value) for name, (values, _) in OUTLIER_CASES.items() for value in values
    ]
    flagged_df = outliers.flag_outliers(
        table("name string, price_value double", prices), ["name"]
    )
    assert_rows_equal(
        flagged_df,
        [(name, value, value in OUTLIER_CASES[name][1]) for name, value in prices],
    )


def test_flags_ungrouped_outliers_with_custom_iqr_multiplier(table):
    df = table("x int", [(x,) for x in (10, 11, 12, 13, 15)])
    assert rows(
        outliers.flag_outliers(df, [], "x", k=0.5).filter("is_outlier"), "x"
    ) == [(15,)]


def test_column_without_finite_values_has_no_outliers(table):
    flagged_df = outliers.flag_outliers(
        table("price_value double", [(INF,), (None,)]), []
    )
    assert_rows_equal(flagged_df, [(INF, False), (None, False)])


def test_anomalies_include_negative_prices_and_any_deviation_when_iqr_is_zero(table):
    zero_iqr_facts = [
        make_fact(n, value, price_month=month(9 - n))
        for n, value in enumerate("1555559")
    ]
    wide_iqr_facts = [
        make_fact(10 + n, v, commodity_id=2)
        for n, v in enumerate(["-1", "0", "9", "20", "30"])
    ]
    orphan_facts = [make_fact(20, "900", commodity_id=2, region_id=99)]
    report = outliers.build_anomaly_report(
        table(FACT_SCHEMA, zero_iqr_facts + wide_iqr_facts + orphan_facts),
        table(DIM_COMMODITY_SCHEMA, COMMODITIES),
        table(DIM_REGION_SCHEMA, REGIONS),
    )
    actual = [(row.observation_id, row.anomaly_type) for row in report.collect()]
    assert actual == [(6, "IQR_OUTLIER"), (0, "IQR_OUTLIER"), (10, "NEGATIVE_PRICE")]


def test_iqr_fences_are_exact_at_max_decimal_precision(table):
    def make_series(source, last_fraction):
        fractions = ["0010", "0011", "0012", "0013", last_fraction]
        return [
            make_fact(int(digits), f"9999999999.{digits}", source_system=source)
            for digits in fractions
        ]

    facts = table(
        FACT_SCHEMA,
        make_series("on the fence", "0016") + make_series("beyond it", "0017"),
    )
    assert rows(outliers.find_series_outliers(facts), "observation_id") == [(17,)]


def trim_outliers_iteratively(prices):
    groups = defaultdict(list)
    for key, value in prices:
        groups[key].append(value)
    for key, values in groups.items():
        remaining, passes = sorted(values), 0
        while True:
            positions = (
                divmod((len(remaining) - 1) * quartile, 4) for quartile in (1, 3)
            )
            q1, q3 = (
                remaining[i] + (remaining[i + bool(offset)] - remaining[i]) * offset / 4
                for i, offset in positions
            )
            margin = (q3 - q1) * Decimal("1.5")
            inliers = [
                value for value in remaining if q1 - margin <= value <= q3 + margin
            ]
            if q1 == q3 or inliers == remaining:
                break
            remaining, passes = inliers, passes + 1
        mean = (sum(remaining) / len(remaining)).quantize(
            Decimal("0.0001"), ROUND_HALF_UP
        )
        yield key, passes, len(remaining), len(values) - len(remaining), remaining[
            0
        ], remaining[-1], mean


def test_trimming_matches_reference_implementation(spark, data_dir, duck):
    facts = duck.sql("FROM fact_price_monthly JOIN dim_commodity USING (commodity_id)")
    expected = trim_outliers_iteratively(
        facts.select("commodity_code, price_value").fetchall()
    )
    assert_rows_equal(trim_outliers_until_stable(spark, data_dir), expected)


def test_trimming_is_exact_for_many_passes_and_dense_ranges(table, monkeypatch):
    monkeypatch.setattr(quantiles, "SPLIT_WAYS", 32)
    rng = random.Random(5)
    unscaled_prices = {
        "heavy tail": [int(rng.paretovariate(0.4)) % 10**13 for _ in range(3_000)],
        "doubling": [2**power for power in range(46)],
        "dense": [10**9 + int(rng.gauss(0, 30) ** 3) for _ in range(3_000)],
        "both signs": [int(rng.gauss(0, 9) ** 3) for _ in range(1_000)],
        "flat": [50_000] * 9 + [50_001, 900_000],
        "single": [1],
    }
    prices = [
        (key, Decimal(n).scaleb(-4))
        for key, values in unscaled_prices.items()
        for n in values
    ]
    expected = list(trim_outliers_iteratively(prices))
    assert max(passes for _, passes, *_ in expected) > 8
    facts = table("key string, price_value decimal(14,4)", prices)
    assert_rows_equal(trim_until_stable(facts, ["key"]), expected)
