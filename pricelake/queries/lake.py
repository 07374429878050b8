"""Queries over the raw layer: runs, data cleaning and price history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricelake.cluster import new_scratch_path
from pricelake.operators import cleaning, continuity, history, runs, sketches
from pricelake.plans import archive, etl
from pricelake.sources.lake import ProcessedLayer, RawLayer
from pricelake.sources.tables import read_table


def _read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_records")


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each source's latest run in the raw and processed layers from the lake's file listing."""
    return runs.find_latest_listed_runs(read_table(spark, data_dir, "lake_files"))


def incomplete_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files missing from run folders left incomplete by an interrupted job."""
    return runs.find_missing_run_files(read_table(spark, data_dir, "lake_files"))


def audit_run_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw runs with manifests to find unlogged, missing, truncated or duplicated data."""
    manifests = read_table(spark, data_dir, "run_manifests")
    return runs.audit_runs(_read_raw_records(spark, data_dir), manifests)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each source last delivered rows and whether it is overdue for its usual cadence."""
    return continuity.compute_source_freshness(
        read_table(spark, data_dir, "run_manifests")
    )


def archive_raw_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw records as CSV, JSON and Parquet, and return round-trip statistics per format."""
    raw = RawLayer(spark, new_scratch_path(spark, "lake"))
    archive.archive_records(_read_raw_records(spark, data_dir), raw)
    return archive.compute_format_stats(raw)


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all raw records to typed monthly prices with standard commodity codes."""
    return cleaning.clean_prices(_read_raw_records(spark, data_dir))


def cleaning_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per source the data that cleaning silently drops, sets to zero or fills with defaults."""
    return cleaning.compute_cleaning_metrics(_read_raw_records(spark, data_dir))


def unmapped_commodity_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw commodity names that map to UNKNOWN and so are never loaded into the warehouse."""
    return cleaning.find_unmapped_names(_read_raw_records(spark, data_dir))


def etl_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each source's latest raw run into a new processed layer and return its rows."""
    latest_raw_runs = latest_runs(spark, data_dir).filter("layer = 'raw'")
    processed = ProcessedLayer(spark, new_scratch_path(spark, "lake"))
    return etl.process_runs(
        _read_raw_records(spark, data_dir), latest_raw_runs, processed
    ).prices


def backfill_processed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full raw history into a new processed layer and return per-run statistics."""
    processed = ProcessedLayer(spark, new_scratch_path(spark, "lake"))
    return etl.backfill(_read_raw_records(spark, data_dir), processed)


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all price revisions between runs, which upserts overwrite without keeping history."""
    return history.find_price_revisions(clean_prices(spark, data_dir))


def rebased_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with the previous one to detect when a source rescaled its entire history."""
    return history.detect_rebased_runs(clean_prices(spark, data_dir))


def prices_as_known_on(
    spark: SparkSession, data_dir: str, day: date = date(2025, 7, 31)
) -> DataFrame:
    """Return point-in-time prices as of ``day``, alongside their current values."""
    return history.get_prices_as_of(clean_prices(spark, data_dir), day)


def trace_fact_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each stored fact to the retained raw runs that contain its source record."""
    facts = read_table(spark, data_dir, "fact_price_monthly")
    return history.fact_lineage(facts, _read_raw_records(spark, data_dir))


def approx_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of sources and observations per commodity and year."""
    return sketches.approx_source_coverage(clean_prices(spark, data_dir))
