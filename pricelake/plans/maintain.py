"""Warehouse maintenance: create the star schema, update dimensions and optimize the data layout."""

from pyspark.sql import DataFrame

from pricelake.cluster import checkpoint, run_concurrently
from pricelake.operators import dimensions
from pricelake.operators.constraints import find_star_schema_violations
from pricelake.operators.dimensions import DIMENSIONS, dimension_tables, members
from pricelake.schemas import LONG, struct
from pricelake.sources.warehouse import FACT_TABLE, Warehouse

VIOLATIONS_TABLE = "violations"
INSERT_REPORT_TABLE = "insert_report"
DELETE_REPORT_TABLE = "delete_report"
REKEY_REPORT_TABLE = "rekey_report"

_MEMBER_KEY = ["dim_name", "code"]


def bootstrap(warehouse: Warehouse) -> DataFrame:
    """Create the three star schema tables from the origin data and seed missing standard codes.

    Existing rows are left unchanged, and their constraint violations are written to the
    ``violations`` table. Returns every dimension member with ``is_new`` and its ``fact_rows`` count.
    """
    star = warehouse.star()
    existing = members(star)
    validated = dimensions.judge_inserts(
        existing, dimensions.standard_requests(warehouse.spark)
    )
    seeds = checkpoint(dimensions.inserted_members(existing, validated))
    tables = warehouse.unwritten_tables()
    if not seeds.isEmpty():
        tables |= dimension_tables(existing.union(seeds))
    with warehouse.new_version() as version:
        version.write_all(
            {**tables, VIOLATIONS_TABLE: find_star_schema_violations(star)}
        )

    return (
        dimensions.members_with_fact_counts(warehouse.star())
        .join(seeds.selectExpr(*_MEMBER_KEY, "true AS is_new"), _MEMBER_KEY, "left")
        .selectExpr(
            *_MEMBER_KEY,
            "dim_id",
            "detail_text",
            "is_new IS TRUE AS is_new",
            "fact_rows",
        )
    )


def insert_members(requests: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Apply dimension insert requests and report each outcome with the stored name and id."""
    existing = members(warehouse.star())
    validated = checkpoint(dimensions.judge_inserts(existing, requests))
    updated = checkpoint(
        existing.union(dimensions.inserted_members(existing, validated))
    )
    report = validated.join(
        updated.selectExpr(*_MEMBER_KEY, "display_name AS name", "dim_id"),
        _MEMBER_KEY,
        "left",
    )
    report = report.selectExpr(
        "request_id",
        *_MEMBER_KEY,
        "outcome",
        "if(outcome = 'INVALID', NULL, name) AS stored_name",
        "if(outcome = 'INVALID', NULL, dim_id) AS dim_id",
    )
    with warehouse.new_version() as version:
        return version.write_all(
            {**dimension_tables(updated), INSERT_REPORT_TABLE: report}
        )[INSERT_REPORT_TABLE]


def delete_members(requests: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Apply the delete requests that would not orphan any facts, and report each request's outcome."""
    star = warehouse.star()
    with warehouse.new_version() as version:
        report = version.write(
            DELETE_REPORT_TABLE, dimensions.judge_deletes(star, requests)
        )
        version.write_all(
            dimension_tables(dimensions.without_deleted(members(star), report))
        )
    return report


def rekey_members(requests: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Atomically update dimension ids, cascading to the facts, and report each request's outcome.

    Each request is evaluated only once. Otherwise a rerun could accept a previously rejected request
    whose target id was freed by the first execution.
    """
    handled_requests = warehouse.folder.appended(
        REKEY_REPORT_TABLE, struct(request_id=LONG)
    )
    new_requests = requests.join(handled_requests, "request_id", "left_anti")
    tables = {
        FACT_TABLE: warehouse.fact_table.read(),
        **{dim.table: warehouse.dimension(dim) for dim in DIMENSIONS},
    }
    validated = dimensions.judge_rekeys(members(warehouse.star()), new_requests)
    with warehouse.new_version() as version:
        report = version.write(REKEY_REPORT_TABLE, validated)
        rekeyed = {
            name: dimensions.apply_rekeys(table, report)
            for name, table in tables.items()
        }
        facts = rekeyed.pop(FACT_TABLE)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace_facts(version, facts),
            lambda: version.write_all(rekeyed),
        )
    return report


def optimize_layout(warehouse: Warehouse) -> DataFrame:
    """Cluster the facts by month and commodity and refresh statistics for all three tables.

    Each file and row group then covers a narrow range of both, enabling data skipping via Parquet
    min/max statistics. Later loads preserve the sort order. Returns the fact table from the catalog.
    """
    if not warehouse.database:
        raise ValueError(
            "Statistics are kept in the catalog, so the warehouse needs a database."
        )
    unwritten_tables = warehouse.unwritten_tables()
    unwritten_tables.pop(FACT_TABLE, None)
    with warehouse.new_version() as version:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace_facts(
                version, warehouse.fact_table.read(), cluster=True
            ),
            lambda: version.write_all(unwritten_tables),
        )
    return warehouse.spark.table(warehouse.table_name(FACT_TABLE))
