"""Parse JSON feed items, whose key names vary by feed, into raw records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct

from pricelake.functions.dates import utc_run_id
from pricelake.functions.evaluation import evaluate_once
from pricelake.functions.loose_json import (
    tagged_to_string,
    first_truthy_scalar,
    extract_single_object,
    parse_tagged_json,
)
from pricelake.functions.text import blank_to_null, normalize_name, record_id
from pricelake.operators.ordering import with_row_number
from pricelake.vocabulary import DEFAULT_UNIT

# Candidate JSON keys for each field, in order of precedence.
FIELD_ALIASES = {
    "commodity_name": ("name", "title", "commodity", "product"),
    "symbol": ("symbol", "ticker"),
    "price_text": ("price", "last", "value", "price_index"),
    "currency": ("currency", "ccy"),
    "ref_period": ("Date", "date"),
}


def parse_quote_fields(quotes: DataFrame) -> DataFrame:
    """Add ``is_object`` and a string column for each payload field. Supports streaming."""
    member_names = {
        alias: f"{field}_{rank}"
        for field, aliases in FIELD_ALIASES.items()
        for rank, alias in enumerate(aliases)
    }
    resolved_fields = {
        field: first_truthy_scalar(
            [col(f"item.{member_names[alias]}") for alias in aliases]
        )
        for field, aliases in FIELD_ALIASES.items()
    }
    string_columns = {
        field: blank_to_null(tagged_to_string(col(field))) for field in FIELD_ALIASES
    }
    return (
        quotes.withColumn(
            "item", evaluate_once(parse_tagged_json("payload", member_names))
        )
        .withColumn("item", extract_single_object(col("item")))
        .withColumns({"is_object": isnotnull("item"), **resolved_fields})
        .withColumns(string_columns)
        .withColumn("commodity_name", normalize_name("commodity_name"))
        .drop("item")
    )


def assign_quote_ordinals(parsed_quotes: DataFrame) -> DataFrame:
    """Deduplicate the objects from ``parse_quote_fields`` and number them per source and second."""
    distinct_quotes = (
        parsed_quotes.filter("is_object").drop("is_object", "payload").distinct()
    )
    with_run_id = distinct_quotes.withColumn("run_id", utc_run_id("collected_at"))
    return with_row_number(
        with_run_id, ["source_name", "run_id"], ["quote_id"], "ordinal"
    ).withColumns(
        {
            "unit": lit(DEFAULT_UNIT),
            "record_id": record_id("commodity_name", "ref_period", "ordinal"),
        }
    )


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote with a price for each source and commodity. Supports streaming."""
    quote_struct = struct(
        "quote_id", "collected_at", "price_text", "currency", "ref_period"
    )
    return (
        parse_quote_fields(quotes)
        .filter("price_text IS NOT NULL")
        .groupBy("source_name", "commodity_name")
        .agg(max_by(quote_struct, struct("collected_at", "quote_id")).alias("newest"))
        .select("source_name", "commodity_name", "newest.*")
    )
