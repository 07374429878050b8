"""Revisions, point-in-time views and lineage from raw run history, which the warehouse lacks."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    expr,
    lag,
    size,
    struct,
    when,
)

from pricelake.functions.numbers import TOLERANCE, is_finite
from pricelake.operators.joins import skew_join
from pricelake.schemas import PROCESSED_RUN_KEY, RECENCY_COLUMNS, RUN_PARTITION_COLUMNS
from pricelake.vocabulary import UNKNOWN

_OBSERVATION_KEY = ["source_system", "commodity_code", "price_month"]


def _filter_known_commodities(prices: DataFrame) -> DataFrame:
    return prices.filter(f"commodity_code <> '{UNKNOWN}'")


def _latest_price_per_run(prices: DataFrame) -> DataFrame:
    """Return each run's last price per known commodity and month as ``new_price``."""
    grouped = _filter_known_commodities(prices).groupBy(
        *_OBSERVATION_KEY, *RUN_PARTITION_COLUMNS
    )
    return grouped.agg(expr("max_by(price_value, ordinal) AS new_price"))


def find_price_revisions(prices: DataFrame) -> DataFrame:
    """Find prices that changed since the previous run for the same source, commodity and month.

    Rows are first deduplicated to one per run, so window size depends only on the number of runs.
    """
    run_window = Window.partitionBy(*_OBSERVATION_KEY).orderBy(*RUN_PARTITION_COLUMNS)
    return (
        _latest_price_per_run(prices)
        .select(
            *_OBSERVATION_KEY,
            *RUN_PARTITION_COLUMNS,
            lag("run_day").over(run_window).alias("previous_run_day"),
            lag("run_id").over(run_window).alias("previous_run_id"),
            lag("new_price").over(run_window).alias("old_price"),
            "new_price",
        )
        .filter("old_price <> new_price")
    )


def detect_rebased_runs(
    prices: DataFrame, margin: float = 0.01, min_prices: int = 12
) -> DataFrame:
    """Compare each run with its source's previous run to detect a rescaled price history.

    Only finite positive prices are used, and runs without any are skipped. ``factor`` is the median
    ratio of the prices common to both runs. ``is_rebased`` is true if there are at least
    ``min_prices`` ratios, the factor differs from 1 by more than ``margin``, and at least 90% of
    ratios are within a relative ``margin`` of the factor. A run has at most one ratio per known
    commodity and month, regardless of its row count.
    """
    valid_prices = (
        _latest_price_per_run(prices)
        .filter(is_finite("new_price"))
        .filter("new_price > 0")
    )
    run_window = Window.partitionBy(*_OBSERVATION_KEY).orderBy(*RUN_PARTITION_COLUMNS)
    run_key = struct(*RUN_PARTITION_COLUMNS)
    ratio = (col("new_price") / lag("new_price").over(run_window)).alias("ratio")
    ratios = valid_prices.withColumn(
        "step", struct(lag(run_key).over(run_window).alias("since"), ratio)
    )
    runs = ratios.groupBy(*PROCESSED_RUN_KEY).agg(collect_list("step").alias("steps"))
    previous_run = lag(run_key).over(
        Window.partitionBy("source_system").orderBy(*RUN_PARTITION_COLUMNS)
    )
    run_pairs = (
        valid_prices.select(*PROCESSED_RUN_KEY)
        .distinct()
        .withColumn("previous", previous_run)
    )

    margin_sql = f"{margin + TOLERANCE!r}D"
    median_low_sql = "get(ratios, int((n - 1) / 2))"
    median_high_sql = "get(ratios, int(n / 2))"
    inlier_count_sql = f"size(filter(ratios, ratio -> abs(try_divide(ratio, factor) - 1) <= {margin_sql}))"
    return (
        runs.join(run_pairs.filter("previous IS NOT NULL"), PROCESSED_RUN_KEY)
        .withColumn(
            "ratios", expr("sort_array(filter(steps, s -> s.since = previous).ratio)")
        )
        .withColumn("n", size("ratios").cast("long"))
        .withColumn("factor", expr(f"{median_low_sql} / 2 + {median_high_sql} / 2"))
        .selectExpr(
            *PROCESSED_RUN_KEY,
            "previous.run_day AS previous_run_day",
            "previous.run_id AS previous_run_id",
            "n AS compared_prices",
            "factor",
            f"""n >= {min_prices:d} AND abs(factor - 1) > {margin_sql} AND 10 * {inlier_count_sql} >= 9 * n
                AS is_rebased""",
        )
    )


def get_prices_as_of(prices: DataFrame, as_of_date: date) -> DataFrame:
    """Return each price from the latest run on or before ``as_of_date``, with its current value."""
    versioned_price = struct(*RECENCY_COLUMNS, "price_value")
    is_within_cutoff = col("run_day") <= as_of_date.isoformat()
    return (
        _filter_known_commodities(prices)
        .groupBy(*_OBSERVATION_KEY)
        .agg(
            F.max(when(is_within_cutoff, versioned_price)).alias("known"),
            F.max(versioned_price).alias("now"),
        )
        .filter("known IS NOT NULL")
        .selectExpr(
            *_OBSERVATION_KEY,
            "known.run_day",
            "known.run_id",
            "known.price_value AS known_price",
            "now.price_value AS current_price",
        )
    )


def fact_lineage(facts: DataFrame, raw: DataFrame) -> DataFrame:
    """Trace each fact to its source record's raw run count, latest run and latest price text."""
    join_keys = ["source_system", "source_record_id"]
    renamed = raw.withColumnsRenamed(dict(zip(["source_name", "record_id"], join_keys)))
    lineage = renamed.groupBy(*join_keys).agg(
        count_distinct(*RUN_PARTITION_COLUMNS).alias("run_count"),
        F.max(struct(*RECENCY_COLUMNS, "price_text")).alias("newest"),
    )
    return skew_join(
        facts.select("observation_id", *join_keys), lineage, join_keys, "left"
    ).selectExpr(
        "observation_id",
        "coalesce(run_count, 0) AS run_count",
        "newest.run_day",
        "newest.run_id",
        "newest.price_text",
    )
