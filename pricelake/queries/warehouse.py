"""Queries that validate, load or maintain the warehouse. All writes go to a working copy."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from pricelake.cluster import checkpoint, new_scratch_path
from pricelake.operators import constraints, loading
from pricelake.operators.dimensions import DIMENSIONS
from pricelake.operators.star import with_commodity, with_region
from pricelake.plans import export, load, maintain
from pricelake.plans.chain import run_etl_and_load
from pricelake.queries.dashboard import current_prices
from pricelake.queries.lake import clean_prices, latest_runs
from pricelake.schemas import FACT_SCHEMA, PROCESSED_RUN_KEY, RUN_PARTITION_COLUMNS
from pricelake.sources.database import embedded_database
from pricelake.sources.lake import ProcessedLayer
from pricelake.sources.tables import read_star, read_table
from pricelake.sources.warehouse import working_copy
from pricelake.vocabulary import GLOBAL_REGION

LOAD_TIME = datetime(2025, 11, 1, tzinfo=timezone.utc)


def check_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate staged rows against the fact table's column constraints and return violations."""
    staged = read_table(spark, data_dir, "staged_facts")
    return constraints.find_violations(
        staged, constraints.FACT_RULES, "entry_id", "batch_id"
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows that would violate the primary key or grain uniqueness if appended."""
    staged = read_table(spark, data_dir, "staged_facts")
    return constraints.find_key_conflicts(
        staged, read_table(spark, data_dir, "fact_price_monthly")
    )


def check_orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored and staged rows that reference a nonexistent commodity or region."""
    star = read_star(spark, data_dir)
    staged = read_table(spark, data_dir, "staged_facts")
    fk_cols = [dim.id_column for dim in DIMENSIONS]
    facts = star.facts.selectExpr(
        "'stored' AS origin", "observation_id AS row_id", *fk_cols
    ).union(staged.selectExpr("'staged'", "entry_id", *fk_cols))
    return constraints.find_orphans(facts, star, "origin", "row_id")


def preview_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each source's latest run, reporting skips, rejections, inserts and price updates."""
    return loading.preview_load(
        current_prices(spark, data_dir), read_star(spark, data_dir)
    )


def refused_raw_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained raw runs that the warehouse would reject, one row per violated rule."""
    _, commodities, regions = read_star(spark, data_dir)
    prices = loading.with_keys(
        clean_prices(spark, data_dir), commodities, regions, GLOBAL_REGION
    )
    results = loading.judge_loads(prices, PROCESSED_RUN_KEY, constraints.FACT_RULES)
    return results.selectExpr(
        *PROCESSED_RUN_KEY, "rows_sent", "bad_rows", "inline(broken_rules)"
    )


def reconcile_lake_and_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discrepancies between the latest processed runs and the stored facts."""
    return loading.reconcile(
        current_prices(spark, data_dir), read_star(spark, data_dir)
    )


def etl_and_load_warehouse(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Process the latest raw runs, load them under region GLOBAL and return the fact table."""
    _, load_result = run_etl_and_load(
        read_table(spark, data_dir, "raw_records"),
        latest_runs(spark, data_dir).filter("layer = 'raw'"),
        ProcessedLayer(spark, new_scratch_path(spark, "lake")),
        working_copy(spark, data_dir),
        clock,
    )
    return load_result.facts.select(*FACT_SCHEMA.names, "change_kind")


def load_regional_prices(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Load the latest processed runs, preserving each row's region, and return the fact table."""
    prices = current_prices(spark, data_dir)
    warehouse = working_copy(spark, data_dir)
    load_result = load.load_runs(prices, warehouse, region_code=None, clock=clock)
    return load_result.facts.select(*FACT_SCHEMA.names, "change_kind")


def load_staged_batches(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIME
) -> DataFrame:
    """Load the manually staged batches whose rows are all valid and return the fact table."""
    staged = read_table(spark, data_dir, "staged_facts")
    load_result = load.load_batches(staged, working_copy(spark, data_dir), clock)
    return load_result.facts.select(*FACT_SCHEMA.names, "change_kind")


def rebuild_warehouse_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from all retained raw runs and return it with run lineage columns."""
    load_result = load.rebuild_facts(
        clean_prices(spark, data_dir), working_copy(spark, data_dir)
    )
    return load_result.facts.select(*FACT_SCHEMA.names, *RUN_PARTITION_COLUMNS).drop(
        "ingested_at"
    )


def publish_facts_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest processed runs to a database and compare rows sent with facts stored.

    The embedded database runs in the driver process, so this query requires local mode. On a
    cluster, call ``export.send_runs`` with a database that the executors can reach.
    """
    with embedded_database(spark) as database:
        database.create_star(
            *(read_table(spark, data_dir, dim.table) for dim in DIMENSIONS)
        )
        report = export.send_runs(current_prices(spark, data_dir), database)
        return checkpoint(export.sent_and_stored(report, database))


def bootstrap_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the named star schema tables, seed standard codes and return all dimension rows."""
    return maintain.bootstrap(working_copy(spark, data_dir, named=True))


def insert_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the requested commodities and regions and return each request's outcome."""
    requests = read_table(spark, data_dir, "dim_requests")
    return maintain.insert_members(requests, working_copy(spark, data_dir))


def restrict_dimension_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete requested dimension rows that no fact references and return each request's outcome."""
    requests = read_table(spark, data_dir, "dim_requests")
    return maintain.delete_members(requests, working_copy(spark, data_dir))


def cascade_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade the requested dimension key updates and return every fact with its IDs and codes."""
    warehouse = working_copy(spark, data_dir)
    maintain.rekey_members(read_table(spark, data_dir, "dim_requests"), warehouse)
    facts, commodities, regions = warehouse.star()
    enriched = with_region(
        with_commodity(facts, commodities, how="left"), regions, how="left"
    )
    return enriched.select(
        "observation_id",
        "commodity_id",
        "region_id",
        "commodity_code",
        "region_code",
        "price_value",
    )


def tune_fact_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimize the fact table layout for reads by month and commodity and return the new table."""
    return maintain.optimize_layout(working_copy(spark, data_dir, named=True))
