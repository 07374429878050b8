"""Declared schemas and key columns of every table, from captured responses to the star schema."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(14, 4)
PERCENT = DecimalType(20, 2)

# A run is one collection from one source. Sources collected together share a run partition.
RUN_PARTITION_COLUMNS = ["run_day", "run_id"]
RAW_RUN_KEY = ["source_name", *RUN_PARTITION_COLUMNS]
PROCESSED_RUN_KEY = ["source_system", *RUN_PARTITION_COLUMNS]
# Within a source, sorting by these columns orders rows from oldest to newest.
RECENCY_COLUMNS = [*RUN_PARTITION_COLUMNS, "ordinal"]
SERIES_KEY = ["commodity_id", "region_id", "source_system"]
# Unique key of the fact table. Sorts are fastest with the highest-cardinality column first.
GRAIN = ["source_system", "commodity_id", "region_id", "price_month"]


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType([*schema, *struct(**columns)])


RULE_LIST_TYPE = ArrayType(struct(rule_name=STRING, column_name=STRING))

LANDING_PAGE_SCHEMA = struct(
    page_id=LONG,
    source_name=STRING,
    url=STRING,
    collected_at=TIMESTAMP,
    http_status=INT,
    html=STRING,
)

PRICE_SHEET_SCHEMA = struct(
    sheet_id=LONG, url=STRING, fetched_at=TIMESTAMP, http_status=INT, body=STRING
)

FETCH_REQUEST_SCHEMA = struct(request_id=LONG, url=STRING, is_page=BOOLEAN)

LOOSE_QUOTE_SCHEMA = struct(
    quote_id=LONG,
    source_name=STRING,
    source_url=STRING,
    collected_at=TIMESTAMP,
    payload=STRING,
)

RAW_TEXT_COLUMNS = [
    "commodity_name",
    "symbol",
    "price_text",
    "currency",
    "ref_period",
    "unit",
    "source_url",
    "collected_at",
    "record_id",
]

RAW_RECORD_SCHEMA = struct(
    source_name=STRING,
    run_day=STRING,
    run_id=STRING,
    ordinal=LONG,
    **dict.fromkeys(RAW_TEXT_COLUMNS, STRING),
)

MANIFEST_SCHEMA = struct(
    source_system=STRING,
    partition_ingested_at=STRING,
    partition_run_id=STRING,
    layer=STRING,
    source_landing_url=STRING,
    ingested_at_utc=STRING,
    row_count=LONG,
    files=struct(csv=STRING, json=STRING, parquet=STRING),
)

LAKE_FILE_SCHEMA = struct(file_path=STRING, size_bytes=LONG, modified_at=TIMESTAMP)

PROCESSED_PRICE_SCHEMA = struct(
    source_system=STRING,
    run_day=STRING,
    run_id=STRING,
    ordinal=LONG,
    commodity_code=STRING,
    region_code=STRING,
    price_month=DATE,
    price_value=DOUBLE,
    currency_code=STRING,
    unit=STRING,
    source_url=STRING,
    source_record_id=STRING,
)

FACT_SCHEMA = struct(
    observation_id=LONG,
    commodity_id=LONG,
    region_id=LONG,
    price_month=DATE,
    price_value=PRICE,
    currency_code=STRING,
    unit=STRING,
    source_system=STRING,
    source_url=STRING,
    ingested_at=TIMESTAMP,
    source_record_id=STRING,
)

# The warehouse also tracks each fact's source run and the type and version of its last change.
TRACKED_FACT_SCHEMA = extend_schema(
    FACT_SCHEMA,
    run_day=STRING,
    run_id=STRING,
    ordinal=LONG,
    change_kind=STRING,
    changed_in=LONG,
)

STAGED_FACT_SCHEMA = struct(
    entry_id=LONG,
    batch_id=LONG,
    entered_at=TIMESTAMP,
    observation_id=LONG,
    commodity_id=LONG,
    region_id=LONG,
    price_month=DATE,
    price_value=DOUBLE,
    currency_code=STRING,
    unit=STRING,
    source_system=STRING,
    source_url=STRING,
    source_record_id=STRING,
)

DIM_COMMODITY_SCHEMA = struct(
    commodity_id=LONG,
    commodity_code=STRING,
    display_name=STRING,
    category=STRING,
    notes=STRING,
)

DIM_REGION_SCHEMA = struct(
    region_id=LONG,
    region_code=STRING,
    region_name=STRING,
    country_iso=STRING,
    notes=STRING,
)

DIM_REQUEST_SCHEMA = struct(
    request_id=LONG,
    dim_name=STRING,
    request_kind=STRING,
    code=STRING,
    display_name=STRING,
    detail_text=STRING,
    new_commodity_id=LONG,
    new_region_id=LONG,
)

TABLE_SCHEMAS = {
    "fetch_requests": FETCH_REQUEST_SCHEMA,
    "landing_pages": LANDING_PAGE_SCHEMA,
    "price_sheets": PRICE_SHEET_SCHEMA,
    "loose_quotes": LOOSE_QUOTE_SCHEMA,
    "raw_records": RAW_RECORD_SCHEMA,
    "run_manifests": MANIFEST_SCHEMA,
    "lake_files": LAKE_FILE_SCHEMA,
    "processed_prices": PROCESSED_PRICE_SCHEMA,
    "fact_price_monthly": FACT_SCHEMA,
    "staged_facts": STAGED_FACT_SCHEMA,
    "dim_commodity": DIM_COMMODITY_SCHEMA,
    "dim_region": DIM_REGION_SCHEMA,
    "dim_requests": DIM_REQUEST_SCHEMA,
}
