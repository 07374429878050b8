"""Load jobs that validate runs or batches and upsert the accepted ones into the fact table."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from pricelake.cluster import run_concurrently
from pricelake.operators.constraints import (
    FACT_DEFAULTS,
    FACT_RULES,
    ORPHAN_RULES,
    violated_rules,
    flag_orphans,
)
from pricelake.operators.loading import (
    as_facts,
    judge_loads,
    with_ids,
    with_keys,
    with_verdicts,
)
from pricelake.schemas import PROCESSED_RUN_KEY, RECENCY_COLUMNS, TRACKED_FACT_SCHEMA
from pricelake.sources.versions import Version
from pricelake.sources.warehouse import Warehouse
from pricelake.vocabulary import GLOBAL_REGION

LOAD_REPORT_TABLE = "load_report"
QUARANTINE_TABLE = "quarantine"


class LoadResult(NamedTuple):
    """The full fact table after a job, and a report with one row per load.

    In ``facts``, ``change_kind`` is this job's effect on each row: INSERTED, UPDATED or KEPT.
    """

    facts: DataFrame
    report: DataFrame


def _build_load_result(
    version: Version, facts: DataFrame, report: DataFrame
) -> LoadResult:
    change_kind = expr(f"if(changed_in = {version.number}, change_kind, 'KEPT')")
    return LoadResult(facts.withColumn("change_kind", change_kind), report)


def _validate_runs(version: Version, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate each run, write the load report, and return it with the accepted rows."""
    report = version.write(
        LOAD_REPORT_TABLE, judge_loads(df, PROCESSED_RUN_KEY, FACT_RULES)
    )
    return report, with_verdicts(df, report, PROCESSED_RUN_KEY).filter("accepted")


def load_runs(
    prices: DataFrame,
    warehouse: Warehouse,
    region_code: str | None = GLOBAL_REGION,
    clock: datetime | None = None,
) -> LoadResult:
    """Upsert processed runs, atomically per run. Rows with unknown codes are skipped.

    ``region_code`` overrides each row's region unless it is None. Rows are deduplicated to the
    latest per grain key. Existing facts keep their ids and are never deleted.
    """
    keyed_prices = with_keys(prices, *warehouse.dimensions(), region_code)
    with warehouse.new_version() as version:
        report, accepted = _validate_runs(version, keyed_prices)
        facts = warehouse.upsert_facts(version, accepted, RECENCY_COLUMNS, clock)
    return _build_load_result(version, facts, report)


def rebuild_facts(
    prices: DataFrame, warehouse: Warehouse, clock: datetime | None = None
) -> LoadResult:
    """Rebuild the fact table as if all runs were loaded into an empty table, oldest first.

    Only the latest accepted row per grain key would remain, so all runs are loaded in one batch.
    """
    keyed_prices = with_keys(prices, *warehouse.dimensions(), GLOBAL_REGION)
    with warehouse.new_version() as version:
        report, accepted = _validate_runs(version, keyed_prices)
        null_id = lit(None).cast("long")
        facts_without_ids = as_facts(accepted, RECENCY_COLUMNS, clock).withColumn(
            "observation_id", null_id
        )
        new_facts = with_ids(facts_without_ids, lit(0))
        facts = warehouse.replace_facts(
            version, warehouse.fact_table.conformed(version, new_facts)
        )
    return _build_load_result(version, facts, report)


def load_batches(
    staged: DataFrame, warehouse: Warehouse, clock: datetime | None = None
) -> LoadResult:
    """Upsert manual batches, atomically per batch, keeping the highest ``entry_id`` per grain key.

    Rows of rejected batches are written to the ``quarantine`` table with the rules they violate.
    """
    rules = [*FACT_RULES, *ORPHAN_RULES]
    null_run_columns = {
        name: lit(None).cast(TRACKED_FACT_SCHEMA[name].dataType)
        for name in RECENCY_COLUMNS
    }
    flagged = flag_orphans(staged.fillna(FACT_DEFAULTS), warehouse.star())
    flagged = flagged.withColumns({"skipped": lit(False), **null_run_columns})
    with warehouse.new_version() as version:
        report = version.write(
            LOAD_REPORT_TABLE, judge_loads(flagged, ["batch_id"], rules)
        )
        validated = with_verdicts(flagged, report, ["batch_id"])
        accepted = validated.filter("accepted").drop("observation_id")
        rejected = validated.filter("NOT accepted").select(
            *staged.columns, violated_rules(rules).alias("broken_rules")
        )
        merged_facts, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.upsert_facts(version, accepted, ["entry_id"], clock),
            lambda: version.write(QUARANTINE_TABLE, rejected),
        )
    return _build_load_result(version, merged_facts, report)
