"""Clean raw text records into typed monthly prices and report data quality metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, create_map, expr, lit, try_element_at

from pricelake.functions.dates import is_period
from pricelake.functions.numbers import parse_price, zero_if_null_or_negative
from pricelake.functions.text import normalize_text
from pricelake.schemas import RECENCY_COLUMNS
from pricelake.vocabulary import (
    COMMODITY_CODES,
    DEFAULT_CURRENCY,
    DEFAULT_UNIT,
    GLOBAL_REGION,
    UNKNOWN,
)


def _lookup_commodity_code(codes: Mapping[str, str]) -> Column:
    code_map = create_map(*(lit(text) for pair in codes.items() for text in pair))
    return coalesce(
        try_element_at(code_map, normalize_text("commodity_name")), lit(UNKNOWN)
    )


def clean_prices(
    raw: DataFrame,
    codes: Mapping[str, str] = COMMODITY_CODES,
    region_code: str = GLOBAL_REGION,
    carried: Sequence[str] = tuple(RECENCY_COLUMNS),
) -> DataFrame:
    """Convert raw records to processed prices without a shuffle; also supports streaming input.

    Only rows without a valid period are dropped. Names missing from ``codes`` map to ``UNKNOWN``;
    missing, malformed and negative prices become 0; duplicates are kept. The ``carried`` columns
    are passed through if present.
    """
    period = col("ref_period")
    return raw.filter(is_period(period)).select(
        expr("source_name AS source_system"),
        *(name for name in carried if name in raw.columns),
        _lookup_commodity_code(codes).alias("commodity_code"),
        lit(region_code).alias("region_code"),
        period.try_cast("date").alias("price_month"),
        zero_if_null_or_negative(parse_price(col("price_text"))).alias("price_value"),
        expr(f"coalesce(currency, '{DEFAULT_CURRENCY}') AS currency_code"),
        expr(f"coalesce(unit, '{DEFAULT_UNIT}') AS unit"),
        expr("coalesce(source_url, '') AS source_url"),
        expr("record_id AS source_record_id"),
    )


def compute_cleaning_metrics(
    raw: DataFrame, codes: Mapping[str, str] = COMMODITY_CODES
) -> DataFrame:
    """Count, per source, the rows that cleaning drops, imputes, clips or fills with defaults."""
    parsed = raw.select(
        "source_name",
        is_period(col("ref_period")).alias("kept"),
        _lookup_commodity_code(codes).alias("code"),
        parse_price(col("price_text")).alias("price"),
        expr("currency IS NULL OR unit IS NULL OR source_url IS NULL AS defaulted"),
    )
    return parsed.groupBy("source_name").agg(
        expr("count(*) AS raw_rows"),
        expr("count_if(kept IS NOT TRUE) AS dropped_rows"),
        expr(f"count_if(kept AND code = '{UNKNOWN}') AS unknown_rows"),
        expr("count_if(kept AND price IS NULL) AS imputed_prices"),
        expr("count_if(kept AND price < 0) AS clipped_prices"),
        expr("count_if(kept AND price = double('inf')) AS infinite_prices"),
        expr("count_if(kept AND defaulted) AS defaulted_rows"),
    )


def find_unmapped_names(
    raw: DataFrame, codes: Mapping[str, str] = COMMODITY_CODES
) -> DataFrame:
    """Return normalised names missing from ``codes``, with counts and first and last run day."""
    return (
        raw.withColumn("normal_name", normalize_text("commodity_name"))
        .filter(~col("normal_name").isin(*codes))
        .groupBy("normal_name")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT source_name) AS source_count"),
            expr("min(run_day) AS first_run_day"),
            expr("max(run_day) AS last_run_day"),
        )
    )
