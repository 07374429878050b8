"""Tests for the skew-handling operators that keep a hot key from overloading a single task."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile, spark_partition_id

from pricelake.cluster import BROADCAST_LIMIT_SETTING, session_setting
from pricelake.operators import quantiles, series
from pricelake.operators.forecasting import forecast_holdout_year
from pricelake.operators.joins import broadcast_if_small, hot_key_test, join_lookup
from pricelake.operators.ordering import latest_per_key, with_row_number
from pricelake.operators.outliers import find_series_outliers
from tests.compare import assert_rows_equal, get_physical_plan, rows
from tests.samples import INF, NAN


@pytest.fixture
def crowded(spark):
    """Return a skewed DataFrame of 30,000 rows, about two thirds of which have key 0."""
    return spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, id % 100, 0) AS key"
    )


def get_largest_partition_share(df):
    sizes = [size for _, size in rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def test_small_lookup_is_broadcast(crowded):
    lookup = crowded.groupBy("key").count()
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(crowded, lookup, ["key"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_avoids_skew_and_matches_plain_join(
    crowded, table, how, as_if_large
):
    keys = range(1, 50) if how == "left_anti" else range(50)
    lookup = table("key int, label string", [(key, f"k{key}") for key in keys])
    joined = join_lookup(crowded, lookup, ["key"], how)
    assert "SortMergeJoin" in get_physical_plan(joined)
    assert rows(joined) == rows(crowded.join(lookup, "key", how))
    assert get_largest_partition_share(joined) < 0.3


def test_hot_key_lookup_rows_are_broadcast_only_when_small(spark, crowded):
    def get_join_plan(label_expr):
        lookup = spark.range(100).selectExpr("id AS key", f"{label_expr} AS label")
        with session_setting(spark, BROADCAST_LIMIT_SETTING, 1000):
            return get_physical_plan(join_lookup(crowded, lookup, ["key"]))

    assert "BroadcastHashJoin" in get_join_plan("'short'")
    assert "BroadcastHashJoin" not in get_join_plan("repeat('long', 1000)")


def test_uniform_distribution_has_no_hot_keys(spark):
    uniform_keys = spark.range(1_000_000).selectExpr("id % 100 AS key")
    assert hot_key_test(uniform_keys, ["key"]) is None


def test_row_numbering_spreads_hot_key_across_partitions(crowded, as_if_large):
    numbered = with_row_number(crowded, ["key"], ["id"], "place")
    row_number = expr("bigint(row_number() OVER (PARTITION BY key ORDER BY id))")
    assert rows(numbered, "id", "key", "place") == rows(
        crowded.withColumn("place", row_number)
    )
    assert get_largest_partition_share(numbered.filter("place > 0")) < 0.5


def test_latest_per_key_applies_group_limit_before_shuffle(crowded):
    pre_shuffle_plan = get_physical_plan(
        latest_per_key(crowded, ["key"], ["id"])
    ).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.fixture
def repeated_facts(crowded):
    """Return ten months of facts in which one series has thousands of rows per month."""
    return crowded.selectExpr(
        "id AS observation_id",
        "1L AS commodity_id",
        "1L AS region_id",
        "string(key) AS source_system",
        "make_date(2024, 1 + pmod(hash(id), 10), 1) AS price_month",
        "CAST(if(id % 997 = 0, 900, 10) + id / 1000 AS DECIMAL(14, 4)) AS price_value",
    )


def test_series_window_spreads_skewed_series_across_partitions(
    repeated_facts, as_if_large
):
    result = series.apply_series_window(repeated_facts, series.with_previous_price)
    prev_expr = """max(struct(price_month, observation_id, price_value)) OVER (
        PARTITION BY source_system ORDER BY unix_date(price_month)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    expected = repeated_facts.selectExpr(
        "*", f"({prev_expr}).price_month", f"({prev_expr}).price_value"
    )
    assert rows(result) == rows(expected)
    assert get_largest_partition_share(result.filter("prev_price > 0")) < 0.4


def test_skewed_series_preserves_outliers_and_forecasts(repeated_facts):
    expected_outliers = repeated_facts.filter("price_value >= 900")
    assert rows(find_series_outliers(repeated_facts), "observation_id") == rows(
        expected_outliers, "observation_id"
    )
    after_january = repeated_facts.filter("month(price_month) > 1")
    assert forecast_holdout_year(repeated_facts, 2024).count() == after_january.count()


def generate_edge_case_groups():
    rng = random.Random(3)
    return {
        "wide": [rng.lognormvariate(0, 30) * rng.choice([-1, 1]) for _ in range(500)],
        "dense": [100 + rng.random() * 1e-6 for _ in range(501)],
        "one crowded value": [5.0] * 400 + [5 + rng.random() / 100 for _ in range(202)],
        "around zero": [-0.0, 0.0, 5e-324, -5e-324, 1e-300, -0.001],
        "extremes": [-1.7e308, -1.0, 0.0, 1.0, 1.7e308],
        "single": [7.0],
        "pair": [1.0, 1000.0],
    }


@pytest.mark.parametrize("split_ways", [16, quantiles.SPLIT_WAYS])
def test_quantiles_are_exact_regardless_of_split_count(table, monkeypatch, split_ways):
    monkeypatch.setattr(quantiles, "SPLIT_WAYS", split_ways)
    groups = generate_edge_case_groups()
    probabilities = {"least": 0, "q1": 0.25, "p60": 0.6, "most": 1}
    invalid_rows = [
        ("pair", None),
        ("pair", NAN),
        ("pair", -INF),
        ("none", INF),
        (None, 1.0),
    ]
    valid_rows = [(key, value) for key, values in groups.items() for value in values]
    df = table("key string, x double", valid_rows + invalid_rows)
    actual = rows(
        quantiles.compute_exact_quantiles(df, ["key"], col("x"), probabilities)
    )
    assert [key for key, *_ in actual] == sorted(groups)
    for key, count, *values in actual:
        assert count == len(groups[key])
        expected = np.quantile(groups[key], list(probabilities.values()))
        assert values == pytest.approx(expected, rel=1e-13, abs=1e-320)


def test_quantiles_match_builtin_percentile_without_broadcast(crowded, as_if_large):
    result = quantiles.compute_exact_quantiles(crowded, ["key"], col("id"))
    builtin_aggs = [F.count("*"), percentile("id", 0.25), percentile("id", 0.75)]
    assert_rows_equal(result, rows(crowded.groupBy("key").agg(*builtin_aggs)))


@pytest.mark.parametrize(
    "nested",
    [
        "sequence(1, n)",
        "array(struct(array(repeat('x', n))))",
        "map(1, repeat('x', n))",
    ],
)
def test_nested_values_count_toward_broadcast_limit(spark, nested):
    def is_broadcast(size):
        lookup = (
            spark.range(3)
            .selectExpr("id", f"{size} AS n")
            .selectExpr("id", f"{nested} AS v")
        )
        return (
            "broadcast"
            in broadcast_if_small(lookup)._jdf.queryExecution().analyzed().toString()
        )

    with session_setting(spark, BROADCAST_LIMIT_SETTING, 1000):
        assert is_broadcast(2) and not is_broadcast(500)
