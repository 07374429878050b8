"""Data continuity: source freshness, frozen price detection and gap interpolation."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    datediff,
    expr,
    lit,
    row_number,
    size,
)

from pricelake.functions.dates import month_from_index
from pricelake.operators.series import (
    get_positive_monthly_prices,
    with_previous_priced_month,
)
from pricelake.schemas import SERIES_KEY

MIN_FROZEN_MONTHS = 6
OVERDUE_FACTOR = 2


def compute_source_freshness(
    manifests: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compare the days since each source's last delivery with its median delivery interval.

    ``as_of`` defaults to the latest manifest date. Empty runs do not count as deliveries, and rows
    without a valid date are ignored. A source is overdue if it has never delivered or its last
    delivery is older than twice its median interval; with only one delivery the flag is null.
    """
    day = "try_cast(substring_index(partition_ingested_at, '=', -1) AS DATE) AS day"
    runs = manifests.selectExpr("source_system", day, "row_count").filter(
        "day IS NOT NULL"
    )
    as_of_day = runs.agg(F.max("day")).scalar() if as_of is None else lit(as_of)
    delivery_dates = expr(
        "sort_array(collect_set(day) FILTER (WHERE row_count > 0)) AS days"
    )
    sources = (
        runs.filter(col("day") <= as_of_day)
        .groupBy("source_system")
        .agg(delivery_dates)
    )
    intervals = "sort_array(array_compact(transform(days, (d, i) -> datediff(get(days, i + 1), d))))"
    median = "(get(gaps, int((size(gaps) - 1) DIV 2)) + get(gaps, int(size(gaps) DIV 2))) / 2"
    metrics = sources.withColumn("gaps", expr(intervals)).select(
        "source_system",
        size("days").alias("delivery_days"),
        array_max("days").alias("last_delivery"),
        expr(median).alias("usual_interval"),
        datediff(as_of_day, array_max("days")).alias("days_silent"),
    )
    is_overdue = f"delivery_days = 0 OR days_silent > {OVERDUE_FACTOR} * usual_interval"
    return metrics.withColumn("is_overdue", expr(is_overdue))


def find_frozen_prices(
    facts: DataFrame, least_months: int = MIN_FROZEN_MONTHS
) -> DataFrame:
    """Find runs of ``least_months`` or more consecutive months with an unchanged price per series.

    A missing month or a month without a positive price ends the run.
    """
    price_window = Window.partitionBy(*SERIES_KEY, "price_value").orderBy("month")
    island_id = col("month") - row_number().over(price_window)
    islands = get_positive_monthly_prices(facts).withColumn("stretch", island_id)
    spans = islands.groupBy(*SERIES_KEY, "price_value", "stretch").agg(
        month_from_index(F.min("month")).alias("first_month"),
        month_from_index(F.max("month")).alias("last_month"),
        count("*").alias("month_count"),
    )
    return spans.filter(col("month_count") >= least_months).drop("stretch")


def interpolate_prices(facts: DataFrame) -> DataFrame:
    """Linearly interpolate the missing or unpriced months between two priced months of a series.

    ``gap_months`` is the length of the gap; longer gaps give less reliable estimates.
    """
    gaps = with_previous_priced_month(facts).filter("month > prev_month + 1")
    missing = gaps.withColumn(
        "missing", expr("explode(sequence(prev_month + 1, month - 1))")
    )
    price_delta = "double(price_value - prev_price) * (missing - prev_month) / (month - prev_month)"
    return missing.select(
        *SERIES_KEY,
        month_from_index(col("missing")).alias("price_month"),
        expr(f"double(prev_price) + {price_delta} AS estimated_price"),
        expr("month - prev_month - 1 AS gap_months"),
    )
