"""Time series operators. A series is the monthly facts for one commodity, region and source."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    lead,
    sort_array,
    struct,
)

from pricelake.functions.dates import month_index, month_start
from pricelake.functions.numbers import percent_change
from pricelake.operators.joins import hot_key_test, join_lookup
from pricelake.operators.ordering import latest_per_key
from pricelake.operators.star import deduplicate_by_grain
from pricelake.schemas import GRAIN, SERIES_KEY


def apply_series_window(
    facts: DataFrame, add_columns: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a window transformation and add each month's new columns to all of its facts.

    ``add_columns`` always receives one fact per grain (the one with the highest id), so adjacent
    rows are different months and window size is bounded by the number of months. All facts for a
    grain are collected into an array on that row, which needs only one shuffle. For skewed series,
    the results are joined back to the facts instead.
    """
    non_key_columns = [
        "observation_id",
        *(c for c in facts.columns if c not in (*GRAIN, "observation_id")),
    ]

    def apply_with_nested_facts(df: DataFrame) -> DataFrame:
        by_grain = df.repartition(*SERIES_KEY).groupBy(*GRAIN)
        nested = by_grain.agg(collect_list(struct(*non_key_columns)).alias("_facts"))
        with_latest = nested.withColumn("_last", array_max("_facts"))
        windowed = add_columns(with_latest.select(*GRAIN, "_last.*", "_facts")).drop(
            *non_key_columns
        )
        new_columns = [name for name in windowed.columns if name not in nested.columns]
        return windowed.select(*GRAIN, inline("_facts"), *new_columns).select(
            *facts.columns, *new_columns
        )

    is_hot_key = hot_key_test(facts, SERIES_KEY)
    if is_hot_key is None:
        return apply_with_nested_facts(facts)
    skewed_facts = facts.filter(is_hot_key)
    joined = join_lookup(
        skewed_facts,
        add_columns(deduplicate_by_grain(skewed_facts)).drop(*non_key_columns),
        GRAIN,
    )
    return apply_with_nested_facts(facts.filter(~is_hot_key)).unionByName(joined)


def select_series_columns(facts: DataFrame) -> DataFrame:
    """Select only the columns needed by the time series operators."""
    return facts.select("observation_id", *SERIES_KEY, "price_month", "price_value")


def with_previous_price(months: DataFrame, *also_by: Column) -> DataFrame:
    """Add ``prev_month`` and ``prev_price``, looking across gaps. Expects one fact per grain."""
    window = Window.partitionBy(*SERIES_KEY, *also_by).orderBy("price_month")
    lag_columns = {
        "prev_month": F.lag("price_month"),
        "prev_price": F.lag("price_value"),
    }
    return months.withColumns(
        {name: lag.over(window) for name, lag in lag_columns.items()}
    )


def get_positive_monthly_prices(facts: DataFrame) -> DataFrame:
    """Return the last stored positive price per series and ``month`` (a ``month_index``)."""
    month = month_index("price_month").alias("month")
    positive_prices = facts.filter("price_value > 0").select(
        *SERIES_KEY, month, "observation_id", "price_value"
    )
    return latest_per_key(positive_prices, [*SERIES_KEY, "month"], ["observation_id"])


def with_previous_priced_month(facts: DataFrame) -> DataFrame:
    """Return ``get_positive_monthly_prices`` with ``prev_month`` and ``prev_price`` per series."""
    window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    lag_columns = {"prev_month": F.lag("month"), "prev_price": F.lag("price_value")}
    return get_positive_monthly_prices(facts).withColumns(
        {name: lag.over(window) for name, lag in lag_columns.items()}
    )


def compute_monthly_changes(facts: DataFrame) -> DataFrame:
    """Compute each fact's percent change from the previous observed month in its series."""
    return apply_series_window(
        select_series_columns(facts), with_previous_price
    ).select(
        "observation_id",
        "price_month",
        "price_value",
        "prev_month",
        "prev_price",
        percent_change(col("price_value"), col("prev_price")).alias("pct_change"),
    )


def gaps(facts: DataFrame) -> DataFrame:
    """Return each range of missing months between two observed months of a series."""
    months = sort_array(collect_set(month_start("price_month")))
    adjacent_pairs = "arrays_zip(months, slice(months, 2, size(months)))"
    return (
        facts.groupBy(*SERIES_KEY)
        .agg(months.alias("months"))
        .selectExpr(*SERIES_KEY, f"inline({adjacent_pairs}) AS (earlier, later)")
        .filter("add_months(earlier, 1) < later")
        .selectExpr(
            *SERIES_KEY,
            "add_months(earlier, 1) AS gap_start",
            "add_months(later, -1) AS gap_end",
            "int(months_between(later, earlier)) - 1 AS missing_months",
        )
    )


def find_decimal_shift_errors(facts: DataFrame) -> DataFrame:
    """Find prices that differ from both adjacent prices by a power of ten and suggest a fix.

    Null and non-positive prices are ignored. A fact is flagged if shifting its decimal point by
    ``places`` brings it within a factor of 1.5 of the previous and next prices in its series.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy("price_month")
    adjacent_prices = {
        "prev_price": F.lag("price_value").over(window),
        "next_price": lead("price_value").over(window),
    }
    log_ratios = [
        f"log10(double(price_value) / double({name}))" for name in adjacent_prices
    ]
    return (
        apply_series_window(
            facts.filter("price_value > 0"), lambda df: df.withColumns(adjacent_prices)
        )
        .withColumn("places", expr(f"int(rint({log_ratios[0]}))"))
        .filter(
            " AND ".join(
                f"abs({log_ratio} - places) < log10(1.5)" for log_ratio in log_ratios
            )
        )
        .filter("places <> 0")
        .withColumn("likely_price", expr("double(price_value) / pow(10, places)"))
    )
