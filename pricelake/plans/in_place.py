"""In-place ETL for a lake with one folder per run, without importing or copying the data.

Under the lake root, ``raw/DATASET/ingested_at=DAY/run_id=RUN`` maps to the same path under
``processed``. A dataset's latest run is the one with the highest day, then run id, among the folders
that contain the layer's Parquet file. No other file is opened.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from pricelake.cluster import checkpoint, checkpoint_with_metric
from pricelake.operators.cleaning import clean_prices
from pricelake.operators.ordering import latest_per_key
from pricelake.operators.runs import RUN_FILES
from pricelake.schemas import (
    PROCESSED_PRICE_SCHEMA,
    RAW_RECORD_SCHEMA,
    RECENCY_COLUMNS,
    RUN_PARTITION_COLUMNS,
)
from pricelake.sources import run_folders
from pricelake.sources.files import Location

# Columns of a processed file, in the order they are stored.
PROCESSED_FILE_COLUMNS = [
    "commodity_code",
    "region_code",
    "price_month",
    "price_value",
    "currency_code",
    "unit",
    "source_system",
    "source_url",
    "source_record_id",
]

_UNUSED_COLUMNS = (*RECENCY_COLUMNS, "symbol", "collected_at")
_RAW_FILE_SCHEMA = StructType(
    [field for field in RAW_RECORD_SCHEMA if field.name not in _UNUSED_COLUMNS]
)
_PROCESSED_FILE_SCHEMA = StructType(
    [PROCESSED_PRICE_SCHEMA[name] for name in PROCESSED_FILE_COLUMNS]
)


def _find_latest_files(spark: SparkSession, root: str, layer: str) -> DataFrame:
    file_count = 0
    if Location(spark, f"{root}/{layer}").exists():
        files = run_folders.filter_run_files(
            run_folders.list_files(spark, f"{root}/{layer}")
        )
        data_files = files.filter(col("file_name") == RUN_FILES[layer]["parquet"])
        latest_files = latest_per_key(
            data_files.drop("file_name"), ["dataset"], RUN_PARTITION_COLUMNS
        )
        latest_files, file_count = checkpoint_with_metric(latest_files, count("*"))
    if not file_count:
        raise FileNotFoundError(f"There is no {layer} run under {root}.")
    return latest_files


def write_processed_folders(df: DataFrame, root: str) -> None:
    """Write prices flagged ``is_row`` to their ``folder`` as CSV and Parquet, overwriting old files."""
    output_df = df.withColumn("price_month", col("price_month").cast("timestamp_ntz"))
    schema = output_df.select(*PROCESSED_FILE_COLUMNS).schema
    writer = run_folders.make_csv_and_parquet_writer(RUN_FILES["processed"], schema)
    sort_columns = ["commodity_code", "price_month", "source_record_id"]
    run_folders.write_folders(output_df, f"{root}/processed", sort_columns, writer)


def process_in_place(spark: SparkSession, root: str) -> DataFrame:
    """Clean each dataset's latest raw run and write it to its processed folder, even if empty.

    Returns one row per dataset with the run, ``raw_rows`` and ``is_empty``. Raises FileNotFoundError
    if the lake has no raw run. Raw files and other processed runs are left unchanged.
    """
    latest_files = _find_latest_files(spark, root, "raw")
    files = latest_files.select("file_path", "folder")
    records = checkpoint(
        run_folders.read_parquet_files(files, f"{root}/raw", _RAW_FILE_SCHEMA)
    )
    prices = clean_prices(records, carried=["folder"]).withColumn("is_row", lit(True))
    folder_placeholders = latest_files.selectExpr("folder", "false AS is_row")
    write_processed_folders(
        prices.unionByName(folder_placeholders, allowMissingColumns=True), root
    )
    run_counts = latest_files.join(records.groupBy("folder").count(), "folder", "left")
    return run_counts.selectExpr(
        "dataset",
        *RUN_PARTITION_COLUMNS,
        "nvl(count, 0) AS raw_rows",
        "count IS NULL AS is_empty",
    )


def read_latest_processed(spark: SparkSession, root: str) -> DataFrame:
    """Read each dataset's latest processed file as ``processed_prices`` rows with a null ``ordinal``."""
    files = _find_latest_files(spark, root, "processed").select(
        "file_path", *RUN_PARTITION_COLUMNS
    )
    prices = run_folders.read_parquet_files(
        files, f"{root}/processed", _PROCESSED_FILE_SCHEMA
    )
    return prices.withColumn("ordinal", lit(None).cast("long")).select(
        *PROCESSED_PRICE_SCHEMA.names
    )
