"""Filters, summary statistics and chart data for processed prices."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    format_string,
    inline,
    lit,
    row_number,
    spark_partition_id,
    struct,
    var_pop,
    when,
)

from pricelake.cluster import checkpoint
from pricelake.functions.dates import month_label, ordinal_day
from pricelake.functions.numbers import TOLERANCE, is_finite
from pricelake.operators.outliers import (
    is_above_fence,
    is_below_fence,
    is_outlier,
    with_group_quartiles,
)
from pricelake.operators.quantiles import (
    bucketize_values,
    compute_quantiles_from_ranges,
    aggregate_value_ranges,
)

HISTOGRAM_BINS = 40
MAX_LISTED_OUTLIERS = 200


@dataclass(frozen=True)
class Selection:
    """A filter on commodities, regions and an inclusive range of years.

    A field left as ``None`` matches all rows; an empty collection matches none.
    """

    commodities: Collection[str] | None = None
    regions: Collection[str] | None = None
    first_year: int | None = None
    last_year: int | None = None

    def __post_init__(self) -> None:
        if (
            None not in (self.first_year, self.last_year)
            and self.first_year > self.last_year
        ):
            raise ValueError(
                f"The first year, {self.first_year}, is after {self.last_year}."
            )

    def condition(self) -> Column:
        """Build the filter predicate. Years become date bounds to allow Parquet filter pushdown."""
        predicate = lit(True)
        if self.commodities is not None:
            predicate &= col("commodity_code").isin(*self.commodities)
        if self.regions is not None:
            predicate &= col("region_code").isin(*self.regions)
        if self.first_year is not None:
            predicate &= col("price_month") >= date(self.first_year, 1, 1).isoformat()
        if self.last_year is not None:
            predicate &= col("price_month") <= date(self.last_year, 12, 31).isoformat()
        return predicate


def filter_finite_prices(prices: DataFrame) -> DataFrame:
    """Keep rows with a finite price, as required for statistics and charts."""
    return prices.filter(is_finite("price_value"))


def get_filter_options(prices: DataFrame) -> DataFrame:
    """Return the filter options: sorted commodity and region codes, and the first and last year."""
    options = prices.selectExpr(
        "stack(3, 'commodity', commodity_code, 'region', region_code, 'years', NULL)"
        " AS (domain, code)",
        "year(price_month) AS year",
    )
    option_map = """
        if(domain = 'years',
           map('first_year', string(min(year)), 'last_year', string(max(year))),
           map(domain, code)) AS listed"""
    domain_window = Window.partitionBy("domain_name").orderBy("domain_value")
    return (
        options.groupBy("domain", "code")
        .agg(expr(option_map))
        .selectExpr("explode(listed) AS (domain_name, domain_value)")
        .withColumn("sort_no", row_number().over(domain_window))
    )


def summarize_selections(
    prices: DataFrame, selections: Mapping[str, Selection]
) -> DataFrame:
    """Compute the row count and first and last month of each named selection in a single scan."""

    def build_summary(name: str, selection: Selection) -> Column:
        month = when(selection.condition(), col("price_month"))
        return struct(
            lit(name).alias("slice_name"),
            count(month).alias("row_count"),
            month_label(F.min(month)).alias("first_month"),
            month_label(F.max(month)).alias("last_month"),
        )

    summaries = array(*(build_summary(*item) for item in selections.items()))
    return prices.agg(summaries.alias("summaries")).select(inline("summaries"))


def get_series_points(prices: DataFrame) -> DataFrame:
    """Return data points for line and scatter charts, sorted by commodity and month."""
    points = filter_finite_prices(prices).select(
        "commodity_code",
        "region_code",
        "source_system",
        "price_month",
        ordinal_day("price_month").alias("ordinal_day"),
        "price_value",
    )
    # The partition id salts the sort, spreading a skewed commodity and month across tasks.
    return points.orderBy("commodity_code", "price_month", spark_partition_id())


def rank_by_mean_price(prices: DataFrame) -> DataFrame:
    """Rank commodities by descending mean price. The global window has one row per commodity."""
    means = (
        filter_finite_prices(prices)
        .groupBy("commodity_code")
        .agg(expr("count(*) AS row_count"), expr("avg(price_value) AS mean_price"))
    )
    # Round to 13 significant digits so that floating-point summation order does not break ties.
    rounded_mean = format_string("%.12e", "mean_price").cast("double")
    rank_window = Window.orderBy(rounded_mean.desc(), "commodity_code")
    rank = row_number().over(rank_window).alias("rank_no")
    return means.select("commodity_code", rank, "row_count", "mean_price").orderBy(
        "rank_no"
    )


def describe_column(df: DataFrame, column: str = "price_value") -> DataFrame:
    """Return one row of summary statistics for the finite values of a numeric column.

    The median is exact, and a single value has a standard deviation of 0. With no values, the count
    is 0 and the rest are null. The other statistics reuse the median computation's first scan.
    """
    values = bucketize_values(df, [], col(f"`{column}`"))
    moments = avg("value").alias("mean"), var_pop("value").alias("variance")
    ranges = checkpoint(aggregate_value_ranges(values, [], *moments))
    median = compute_quantiles_from_ranges(values, ranges, [], {"median": 0.5}).select(
        "median"
    )
    sum_of_squares = "sum(size * (variance + pow(mean - overall, 2)))"
    return (
        ranges.withColumn(
            "overall", expr("sum(size * mean) OVER () / sum(size) OVER ()")
        )
        .withColumn("median", median.scalar())
        .selectExpr(
            "nvl(sum(size), 0) AS value_count",
            "max(overall) AS mean_value",
            "max(median) AS median_value",
            f"sqrt({sum_of_squares} / greatest(sum(size) - 1, 1)) AS std_value",
            "min(low) AS min_value",
            "max(high) AS max_value",
        )
    )


def describe_prices(prices: DataFrame) -> DataFrame:
    """Run ``describe_column`` on prices, replacing ``value`` with ``price`` in the column names."""
    stats = describe_column(prices)
    return stats.toDF(*(name.replace("value", "price") for name in stats.columns))


class CommodityDistribution:
    """Distribution reports on each commodity's finite prices, sharing one quartile computation."""

    def __init__(self, prices: DataFrame) -> None:
        self._price = col("price_value")
        self._rows = with_group_quartiles(
            filter_finite_prices(prices),
            ["commodity_code"],
            self._price,
            median_price=0.5,
        )

    def statistics(self) -> DataFrame:
        """Return summary statistics and outlier counts; ``std_price`` is null for one price."""
        return self._rows.groupBy("commodity_code").agg(
            expr("count(*) AS price_count"),
            expr("avg(price_value) AS mean_price"),
            expr("max(median_price) AS median_price"),
            expr("stddev_samp(price_value) AS std_price"),
            expr("min(price_value) AS min_price"),
            expr("max(price_value) AS max_price"),
            count_if(is_outlier(self._price)).alias("outlier_count"),
        )

    def boxes(self) -> DataFrame:
        """Return box plot statistics. Whiskers end at the most extreme prices within the fences."""
        outlier_flags = {
            "below": is_below_fence(self._price),
            "above": is_above_fence(self._price),
        }
        return (
            self._rows.withColumns(outlier_flags)
            .groupBy("commodity_code")
            .agg(
                expr("count(*) AS price_count"),
                expr("min(if(below, q1, least(q1, price_value))) AS whisker_low"),
                expr("max(q1) AS q1"),
                expr("max(median_price) AS median_price"),
                expr("max(q3) AS q3"),
                expr("max(if(above, q3, greatest(q3, price_value))) AS whisker_high"),
                expr("count_if(below) AS fliers_low"),
                expr("count_if(above) AS fliers_high"),
            )
        )

    def fliers(self) -> DataFrame:
        """Return the outliers beyond the box plot whiskers, each labelled LOW or HIGH."""
        side = when(is_below_fence(self._price), "LOW").when(
            is_above_fence(self._price), "HIGH"
        )
        columns = [
            "commodity_code",
            "region_code",
            "source_system",
            "price_month",
            "price_value",
        ]
        return self._rows.select(*columns, side.alias("flier_side")).filter(
            "flier_side IS NOT NULL"
        )

    def outlier_total(self) -> DataFrame:
        """Return one row with the outlier count across all commodities."""
        return self._rows.agg(count_if(is_outlier(self._price)).alias("total_outliers"))

    def first_outliers(self, limit: int = MAX_LISTED_OUTLIERS) -> DataFrame:
        """Return the first ``limit`` outliers by commodity and month, with the pre-limit total."""
        outliers = self._rows.filter(is_outlier(self._price))
        sort_keys = ["commodity_code", "price_month", "source_system", "ordinal"]
        return (
            outliers.orderBy(*sort_keys)
            .limit(limit)
            .select(
                row_number().over(Window.orderBy(*sort_keys)).alias("list_no"),
                "commodity_code",
                "region_code",
                "price_month",
                "price_value",
                "currency_code",
                self.outlier_total().scalar().alias("total_outliers"),
            )
        )


def compute_price_histogram(prices: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count finite prices in equal-width bins from minimum to maximum, including empty bins.

    Bins include their lower edge, and the last bin includes both edges. If all prices are equal,
    the range is padded by 0.5 on each side. With no finite prices, the result is empty.
    """
    values = filter_finite_prices(prices)
    low, high = values.agg(F.min("price_value"), F.max("price_value")).first()
    bin_count = 0 if low is None else bins
    if low == high:
        low, high = (low or 0.0) - 0.5, (high or 0.0) + 0.5

    # Interpolate edges between the bounds and halve distances to avoid floating-point overflow.
    def edge_sql(index: str) -> str:
        return f"{low!r}D * (1 - ({index}) / {bins}) + {high!r}D * (({index}) / {bins})"

    distance = f"(price_value + {TOLERANCE}) / 2 - {low / 2!r}D"
    fraction = f"nvl(try_divide({distance}, {high / 2 - low / 2!r}D), 0.5D)"
    bin_no = f"least(floor(least({fraction}, 1) * {bins}) + 1, {bins})"
    empty_bins = prices.sparkSession.range(
        1, bin_count + 1, numPartitions=1
    ).selectExpr("id", "0")
    return (
        values.selectExpr(f"{bin_no} AS bin_no", "1 AS hits")
        .union(empty_bins)
        .groupBy("bin_no")
        .agg(expr("sum(hits) AS price_count"))
        .selectExpr(
            "int(bin_no) AS bin_no",
            f"{edge_sql('bin_no - 1')} AS lower_edge",
            f"{edge_sql('bin_no')} AS upper_edge",
            "price_count",
        )
    )
