"""Queries that run a streaming job over a table and return its output.

By default, a job processes the available data, writes to a new directory and terminates. Pass the
``root`` of a previous execution to resume it, or a trigger interval ``every`` to run until stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from pricelake.schemas import FACT_SCHEMA
from pricelake.sources.tables import read_documents, read_table, stream_table
from pricelake.sources.warehouse import Warehouse
from pricelake.streaming.collection import (
    FetchHealthJob,
    LatestQuotesJob,
    SheetRecordsJob,
)
from pricelake.streaming.lake import CleanPricesJob, RunCompletionJob
from pricelake.streaming.warehouse import (
    AnomalyAlertJob,
    FactUpsertJob,
    MonthlyTrendJob,
)


def stream_sheet_records(
    spark: SparkSession, data_dir: str, **options: str
) -> DataFrame:
    """Parse records from a stream of downloaded price sheets."""
    downloads = stream_table(spark, data_dir, "price_sheets")
    return SheetRecordsJob(spark, **options).start(downloads).wait().records()


def stream_fetch_health(
    spark: SparkSession, data_dir: str, **options: str
) -> DataFrame:
    """Compute daily counts of failed page requests and pages missing a CSV link."""
    pages = read_documents(spark, data_dir, "landing_pages", stream=True)
    return FetchHealthJob(spark, **options).start(pages).wait().days()


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, **options: str
) -> DataFrame:
    """Return the latest quote per source and commodity, handling duplicate and late events."""
    quotes = read_documents(spark, data_dir, "loose_quotes", stream=True)
    return LatestQuotesJob(spark, **options).start(quotes).wait().board()


def stream_clean_prices(
    spark: SparkSession, data_dir: str, **options: str
) -> DataFrame:
    """Clean and deduplicate raw records as they arrive."""
    records = stream_table(spark, data_dir, "raw_records")
    return CleanPricesJob(spark, **options).start(records).wait().prices()


def stream_run_completion(
    spark: SparkSession, data_dir: str, **options: str
) -> DataFrame:
    """Emit each raw run as ready once its manifest and all of its records have arrived."""
    records = stream_table(spark, data_dir, "raw_records")
    manifests = stream_table(spark, data_dir, "run_manifests")
    return (
        RunCompletionJob(spark, **options).start(records, manifests).wait().ready_runs()
    )


def stream_upsert_facts(
    spark: SparkSession, data_dir: str, **options: str
) -> DataFrame:
    """Upsert incoming processed rows into a copy of the fact table and return it with run IDs."""
    job = FactUpsertJob(spark, **options)
    warehouse = Warehouse(spark, f"{job.root}/warehouse", origin=data_dir)
    job.start(stream_table(spark, data_dir, "processed_prices"), warehouse).wait()
    return (
        warehouse.fact_table.read()
        .select(*FACT_SCHEMA.names, "run_id")
        .drop("ingested_at")
    )


def stream_monthly_trend(
    spark: SparkSession, data_dir: str, **options: str
) -> DataFrame:
    """Update the monthly trend as facts arrive, without dropping late data."""
    facts = stream_table(spark, data_dir, "fact_price_monthly")
    commodities = read_table(spark, data_dir, "dim_commodity")
    return MonthlyTrendJob(spark, **options).start(facts, commodities).wait().trend()


def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, **options: str
) -> DataFrame:
    """Alert on each incoming price that is negative or outside its commodity's IQR fences."""
    staged = stream_table(spark, data_dir, "staged_facts")
    history = read_table(spark, data_dir, "fact_price_monthly")
    return AnomalyAlertJob(spark, **options).start(staged, history).wait().alerts()
