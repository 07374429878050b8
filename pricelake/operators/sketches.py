"""Approximate aggregates and samples with memory and shuffle costs independent of table size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, percentile_approx

from pricelake.functions.dates import ordinal_day
from pricelake.operators.explore import filter_finite_prices
from pricelake.operators.joins import join_lookup
from pricelake.operators.outliers import is_outside_fences

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 4_000
SAMPLE_SIZE = 1_000

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8 percent.
_SKETCH_BITS = 14


def approx_outlier_counts(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Compute approximate quartiles and an exact count of prices outside their fences per group."""
    price = col("price_value").cast("double")
    quartiles = (
        facts.groupBy(*keys)
        .agg(percentile_approx(price, [0.25, 0.75], QUANTILE_ACCURACY).alias("q"))
        .selectExpr(*keys, "q[0] AS q1", "q[1] AS q3")
    )
    return (
        join_lookup(facts, quartiles, keys)
        .groupBy(*keys)
        .agg(
            expr("count(*) AS obs_count"),
            expr("max(q1) AS q1"),
            expr("max(q3) AS q3"),
            count_if(is_outside_fences(price)).alias("outlier_count"),
        )
    )


def approx_monthly_bands(prices: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate quartiles of finite prices per commodity and month."""
    return (
        filter_finite_prices(prices)
        .groupBy("commodity_code", "price_month")
        .agg(
            expr("count(*) AS price_count"),
            expr("min(price_value) AS min_price"),
            percentile_approx(
                "price_value", [0.25, 0.5, 0.75], QUANTILE_ACCURACY
            ).alias("q"),
            expr("max(price_value) AS max_price"),
        )
        .selectExpr(
            "* EXCEPT (q, max_price)",
            "q[0] AS q1",
            "q[1] AS median_price",
            "q[2] AS q3",
            "max_price",
        )
    )


def approx_source_coverage(prices: DataFrame) -> DataFrame:
    """Count rows and estimate distinct sources and source-months per commodity and year."""

    def build_approx_distinct_sql(columns: str) -> str:
        return (
            f"hll_sketch_estimate(hll_sketch_agg(xxhash64({columns}), {_SKETCH_BITS}))"
        )

    return prices.groupBy(
        "commodity_code", expr("year(price_month) AS price_year")
    ).agg(
        expr("count(*) AS row_count"),
        expr(f"{build_approx_distinct_sql('source_system')} AS source_count"),
        expr(
            f"{build_approx_distinct_sql('source_system, price_month')} AS observation_count"
        ),
    )


def _bottom_n_per_commodity(df: DataFrame, n: int, *order_by: str) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("commodity_code").orderBy(*order_by)
    )
    return df.distinct().withColumn("place", row_number).filter(f"place <= {n:d}")


def sample_scatter_points(
    prices: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Return a uniform, deterministic sample of ``size`` distinct rows per commodity.

    Assumes one run per source. Uses bottom-k sampling on a hash of each row's key. A first scan
    finds the non-empty log-scale hash buckets. The lowest ``size`` of these contain every sampled
    row and few others, so only their rows are shuffled.
    """
    points = filter_finite_prices(prices).select(
        "source_system",
        "ordinal",
        "commodity_code",
        "price_month",
        ordinal_day("price_month").alias("ordinal_day"),
        "price_value",
    )
    hash_sql = f"shiftrightunsigned(xxhash64(source_system, ordinal, {seed:d}), 1)"
    hashed = points.selectExpr(
        "*", f"{hash_sql} AS draw", f"floor(log1p({hash_sql}) * {size:d}) AS cell"
    )
    bucket_cutoffs = (
        _bottom_n_per_commodity(hashed.select("commodity_code", "cell"), size, "cell")
        .groupBy("commodity_code")
        .agg(expr("max(cell) AS last_cell"))
    )
    candidates = join_lookup(hashed, bucket_cutoffs, ["commodity_code"]).filter(
        "cell <= last_cell"
    )
    sampled = _bottom_n_per_commodity(
        candidates, size, "draw", "source_system", "ordinal"
    )
    return sampled.select(*points.columns)
