"""Seasonality and commodity co-movement across price series.

Both use ratios within a series, so they are independent of price level, currency and unit.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lag, lead, struct, when

from pricelake.cluster import checkpoint
from pricelake.functions.numbers import TOLERANCE, percent_change, to_ticks
from pricelake.operators.joins import join_lookup
from pricelake.operators.ordering import sort_into_blocks, with_running_sum
from pricelake.operators.quantiles import compute_exact_quantiles
from pricelake.operators.series import get_positive_monthly_prices
from pricelake.operators.star import with_commodity
from pricelake.schemas import SERIES_KEY

MIN_PAIRS = 12

_PAIR_KEY = ["commodity_a", "commodity_b"]


def compute_seasonal_index(facts: DataFrame, commodities: DataFrame) -> DataFrame:
    """Compute 100 times the median price-to-trend ratio per commodity and calendar month.

    The trend is a centred 13-month moving average with half weight on the first and last months.
    Prices with any month missing from that window are excluded.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    month_span = lead("month", 6).over(series_window) - lag("month", 6).over(
        series_window
    )
    endpoint_sum = lead("ticks", 6).over(series_window) + lag("ticks", 6).over(
        series_window
    )
    trend = (
        F.sum("ticks").over(series_window.rowsBetween(-6, 6)) - endpoint_sum / 2
    ) / 12
    monthly_prices = get_positive_monthly_prices(facts).withColumn(
        "ticks", to_ticks(col("price_value"))
    )
    ratios = monthly_prices.withColumn(
        "ratio", when(month_span == 12, col("ticks") / trend)
    )
    commodity_ratios = with_commodity(
        ratios.filter("ratio IS NOT NULL"), commodities
    ).selectExpr("commodity_code", "pmod(month, 12) + 1 AS month_of_year", "ratio")
    keys = ["commodity_code", "month_of_year"]
    medians = compute_exact_quantiles(
        checkpoint(commodity_ratios), keys, col("ratio"), {"median": 0.5}
    )
    return medians.selectExpr(
        *keys, "value_count AS ratio_count", "100 * median AS seasonal_index"
    )


def _count_paired_changes(facts: DataFrame, commodities: DataFrame) -> DataFrame:
    """Count each commodity pair's percent changes (``x``, ``y``), matched on source, region and month.

    Each group has at most one change per commodity, so the dimension size bounds its pair count.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    is_consecutive = lag("month").over(series_window) == col("month") - 1
    change = percent_change(col("price_value"), lag("price_value").over(series_window))
    changes = get_positive_monthly_prices(facts).withColumn(
        "change", when(is_consecutive, change)
    )
    change_list = collect_list(struct("commodity_code", "change")).alias("moves")
    return (
        with_commodity(changes.filter("change IS NOT NULL"), commodities)
        .groupBy("source_system", "region_id", "month")
        .agg(change_list)
        .selectExpr("moves", "inline(moves) AS (commodity_a, x)")
        .selectExpr("commodity_a", "x", "inline(moves) AS (commodity_b, y)")
        .filter("commodity_a < commodity_b")
        .groupBy(*_PAIR_KEY, "x", "y")
        .count()
    )


def compute_comovement(
    facts: DataFrame, commodities: DataFrame, min_pairs: int = MIN_PAIRS
) -> DataFrame:
    """Compute the Spearman correlation of monthly changes for each pair of commodities.

    At least ``min_pairs`` paired observations are required. Ranks come from running counts of the
    distinct changes, which avoids sorting a commodity pair in a single task. Ties get their average
    rank, and the correlation is null if either side is constant.
    """
    joint_counts = checkpoint(_count_paired_changes(facts, commodities))
    totals = joint_counts.groupBy(*_PAIR_KEY).agg(F.sum("count").alias("pair_count"))
    unpivoted = joint_counts.selectExpr(
        *_PAIR_KEY, "count", "stack(2, 'x', x, 'y', y) AS (side, change)"
    )
    keys = [*_PAIR_KEY, "side"]
    tie_counts = unpivoted.groupBy(*keys, "change").agg(F.sum("count").alias("ties"))
    running_counts = with_running_sum(
        sort_into_blocks(tie_counts, keys, ["change"]), keys, "so_far", col("ties")
    )
    eligible = join_lookup(
        running_counts, totals.filter(col("pair_count") >= min_pairs), _PAIR_KEY
    )
    centred_rank_sql = "so_far - (ties + pair_count) / 2 AS rank"
    ranks = checkpoint(eligible.selectExpr(*keys, "change", centred_rank_sql))
    for side in ("x", "y"):
        side_ranks = (
            ranks.filter(col("side") == side)
            .drop("side")
            .toDF(*_PAIR_KEY, side, f"{side}_rank")
        )
        joint_counts = join_lookup(joint_counts, side_ranks, [*_PAIR_KEY, side])

    denominator_sql = (
        "sqrt(sum(count * x_rank * x_rank) * sum(count * y_rank * y_rank))"
    )
    correlation = expr(
        f"try_divide(sum(count * x_rank * y_rank), {denominator_sql}) AS r"
    )
    return (
        joint_counts.groupBy(*_PAIR_KEY)
        .agg(F.sum("count").alias("pair_count"), correlation)
        .selectExpr(
            *_PAIR_KEY,
            "pair_count",
            f"if(abs(r) < {TOLERANCE}, 0, r) AS rank_correlation",
        )
    )
