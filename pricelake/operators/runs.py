"""Find and audit runs using their records, their manifests or a file listing of the lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_construct_agg,
    bitmap_count,
    col,
    explode,
    expr,
    min_by,
    split,
    struct,
)

from pricelake.operators.joins import Lookup
from pricelake.operators.ordering import latest_per_key
from pricelake.schemas import RAW_RUN_KEY, RUN_PARTITION_COLUMNS

DAY_PREFIX = "ingested_at="
RUN_PREFIX = "run_id="

# Files required for a complete run in the folder-per-run layout.
RUN_FILES = {
    "raw": {
        "csv": "records.csv",
        "json": "records.json",
        "parquet": "records.parquet",
        "manifest": "_manifest.json",
    },
    "processed": {"csv": "prices_processed.csv", "parquet": "prices_processed.parquet"},
}

_MAX_PRUNING_DAYS = 10_000
_RUN_PATH_PATTERN = (
    rf"^(?:{'|'.join(RUN_FILES)})/[^/]+/{DAY_PREFIX}[^/]+/{RUN_PREFIX}[^/]+/"
)


def get_distinct_runs(records: DataFrame) -> DataFrame:
    """Return one row per raw run, with its minimum URL as ``source_landing_url``."""
    run_urls = records.select(*RAW_RUN_KEY, "source_url").distinct()
    # With a plain min, Spark would optimize away the distinct and sort all records instead.
    min_url = min_by("source_url", "source_url")
    return run_urls.groupBy(*RAW_RUN_KEY).agg(min_url.alias("source_landing_url"))


def newest_runs(df: DataFrame, source_column: str) -> DataFrame:
    """Return the latest run for each source, ordered by ``run_day``, then ``run_id``."""
    return latest_per_key(
        df.select(source_column, *RUN_PARTITION_COLUMNS).distinct(),
        [source_column],
        RUN_PARTITION_COLUMNS,
    )


def prune_to_run_days(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Prune partitions to the days in ``runs``, unless there are too many days for an IN filter."""
    days = runs.select("run_day").distinct().take(_MAX_PRUNING_DAYS + 1)
    if len(days) > _MAX_PRUNING_DAYS:
        return df
    return df.filter(col("run_day").isin([row.run_day for row in days]))


def filter_by_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Semi-join ``df`` on all columns of ``runs``, pruning partitions by run day."""
    run_lookup = Lookup(runs)
    return run_lookup.join(
        prune_to_run_days(df, run_lookup.table), runs.columns, "left_semi"
    )


def get_current_prices(processed: DataFrame) -> DataFrame:
    """Return the processed rows from the latest run of each source."""
    return filter_by_runs(processed, newest_runs(processed, "source_system"))


def _parse_run_file_paths(listing: DataFrame) -> DataFrame:
    run_files = listing.filter(col("file_path").rlike(_RUN_PATH_PATTERN))
    return run_files.withColumn("parts", split("file_path", "/", 5)).selectExpr(
        "parts[0] AS layer",
        "parts[1] AS source_name",
        f"substr(parts[2], {len(DAY_PREFIX) + 1}) AS run_day",
        f"substr(parts[3], {len(RUN_PREFIX) + 1}) AS run_id",
        "get(parts, 4) AS file_name",
        "file_path",
    )


def find_latest_listed_runs(listing: DataFrame) -> DataFrame:
    """Return the latest run with a Parquet file and the count of such runs per layer and source."""
    is_data_file = " OR ".join(
        f"(layer = '{layer}' AND file_name = '{files['parquet']}')"
        for layer, files in RUN_FILES.items()
    )
    return (
        _parse_run_file_paths(listing)
        .filter(is_data_file)
        .groupBy("layer", "source_name")
        .agg(
            F.max(struct(*RUN_PARTITION_COLUMNS, "file_path")).alias("newest"),
            expr("count(*) AS run_count"),
        )
        .select("layer", "source_name", "newest.*", "run_count")
    )


def find_missing_run_files(listing: DataFrame) -> DataFrame:
    """Return one row for each required file missing from the top level of a run folder."""
    missing_files_sql = ", ".join(
        f"if(layer = '{layer}' AND NOT bool_or(file_name = '{name}'), '{name}', NULL)"
        for layer, files in RUN_FILES.items()
        for name in files.values()
    )
    return (
        _parse_run_file_paths(listing)
        .groupBy("layer", *RAW_RUN_KEY)
        .agg(expr(f"array({missing_files_sql}) AS missing_file"))
        .withColumn("missing_file", explode("missing_file"))
        .filter("missing_file IS NOT NULL")
    )


def with_run_key(manifests: DataFrame) -> DataFrame:
    """Add ``source_name``, ``run_day`` and ``run_id``, dropping manifests without a run folder."""
    return manifests.filter(
        f"startswith(partition_ingested_at, '{DAY_PREFIX}')"
        f" AND startswith(partition_run_id, '{RUN_PREFIX}')"
    ).selectExpr(
        "*",
        "source_system AS source_name",
        f"substr(partition_ingested_at, {len(DAY_PREFIX) + 1}) AS run_day",
        f"substr(partition_run_id, {len(RUN_PREFIX) + 1}) AS run_id",
    )


def count_ordinals_per_block(raw: DataFrame, manifests: DataFrame) -> DataFrame:
    """Count rows and distinct ordinals per run and block of 32,768 ordinals.

    Bitmap aggregation gives exact distinct counts without shuffling or storing individual
    ordinals. A run's ``manifest_rows`` is attached to its first block.
    """
    expected_counts = with_run_key(manifests).selectExpr(
        *RAW_RUN_KEY, "row_count AS manifest_rows"
    )
    return (
        raw.select(*RAW_RUN_KEY, "ordinal")
        .unionByName(expected_counts, allowMissingColumns=True)
        .groupBy(*RAW_RUN_KEY, expr("bitmap_bucket_number(nvl(ordinal, 1)) AS block"))
        .agg(
            expr("max(manifest_rows) AS manifest_rows"),
            expr("count(ordinal) AS stored_rows"),
            bitmap_count(bitmap_construct_agg(bitmap_bit_position("ordinal"))).alias(
                "distinct_rows"
            ),
        )
    )


def aggregate_run_totals(block_counts: DataFrame) -> DataFrame:
    """Aggregate the output of ``count_ordinals_per_block`` into totals per run."""
    return block_counts.groupBy(*RAW_RUN_KEY).agg(
        expr("max(manifest_rows) AS manifest_rows"),
        expr("sum(stored_rows) AS stored_rows"),
        expr("sum(distinct_rows) AS distinct_rows"),
    )


def audit_runs(raw: DataFrame, manifests: DataFrame) -> DataFrame:
    """Reconcile runs with their manifests to find unlogged, missing, extra or duplicate rows."""
    status_sql = """
        CASE WHEN manifest_rows IS NULL THEN 'NO_MANIFEST'
             WHEN stored_rows = 0 AND manifest_rows = 0 THEN 'EMPTY'
             WHEN stored_rows = 0 THEN 'NO_DATA'
             WHEN distinct_rows < manifest_rows THEN 'MISSING_ROWS'
             WHEN distinct_rows > manifest_rows THEN 'EXTRA_ROWS'
             WHEN stored_rows > distinct_rows THEN 'REPEATED_ROWS'
             ELSE 'OK' END"""
    return aggregate_run_totals(count_ordinals_per_block(raw, manifests)).withColumn(
        "run_status", expr(status_sql)
    )
