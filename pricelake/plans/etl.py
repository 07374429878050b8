"""ETL jobs that clean raw runs and write them to the processed layer."""

from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricelake.cluster import checkpoint, run_concurrently
from pricelake.operators.cleaning import clean_prices
from pricelake.operators.joins import join_lookup
from pricelake.operators.runs import filter_by_runs
from pricelake.schemas import PROCESSED_RUN_KEY, RAW_RUN_KEY
from pricelake.sources.lake import ProcessedLayer
from pricelake.vocabulary import UNKNOWN

EMPTY_RUNS_TABLE = "empty_runs"
ROWS_PER_BACKFILL_BATCH = 500_000_000


class EtlResult(NamedTuple):
    """The written prices, a manifest with each processed run's row count, and the empty runs."""

    prices: DataFrame
    manifests: DataFrame
    empty_runs: DataFrame


def process_runs(
    records: DataFrame,
    runs: DataFrame,
    processed: ProcessedLayer,
    clock: datetime | None = None,
) -> EtlResult:
    """Clean the given raw runs and write each under its own day and id, overwriting earlier output.

    Empty runs are reported and skipped without blocking other sources. ``records`` is scanned
    once, pruned to the days of the given runs.
    """
    runs = checkpoint(runs.select(*RAW_RUN_KEY))
    if runs.isEmpty():
        raise FileNotFoundError("There is no raw run to process; collect one first.")
    run_records = checkpoint(
        filter_by_runs(records, runs).drop("symbol", "collected_at")
    )
    runs_with_records = run_records.select(*RAW_RUN_KEY).distinct()
    non_empty_runs, empty_runs = (
        runs.join(runs_with_records, RAW_RUN_KEY, how)
        for how in ("left_semi", "left_anti")
    )
    prices = clean_prices(run_records)
    with processed.folder.new_version() as version:
        written_runs, empty_runs = run_concurrently(
            version.spark,
            lambda: processed.write(
                version, prices, non_empty_runs.toDF(*PROCESSED_RUN_KEY), clock
            ),
            lambda: version.write(EMPTY_RUNS_TABLE, empty_runs),
        )
    return EtlResult(written_runs.rows, written_runs.manifests, empty_runs)


def _iter_day_ranges(runs: DataFrame, rows_per_step: int) -> Iterator[tuple[str, str]]:
    """Split the run days into consecutive ranges of about ``rows_per_step`` raw rows each."""
    daily_counts = runs.groupBy("run_day").agg(F.expr("sum(raw_rows) AS raw_rows"))
    preceding_rows = "sum(raw_rows) OVER (ORDER BY run_day) - raw_rows"
    batches = daily_counts.selectExpr(
        "run_day", f"({preceding_rows}) DIV {rows_per_step:d} AS step"
    )
    ranges = batches.groupBy("step").agg(F.min("run_day"), F.max("run_day"))
    return (
        (first_day, last_day) for _, first_day, last_day in sorted(ranges.collect())
    )


def backfill(
    records: DataFrame,
    processed: ProcessedLayer,
    reprocess: bool = False,
    rows_per_step: int = ROWS_PER_BACKFILL_BATCH,
) -> DataFrame:
    """Process pending raw runs, or all runs if ``reprocess`` is set, and return per-run statistics.

    Runs are published in batches of consecutive days, so an interruption loses at most one batch.
    """
    raw_counts = (
        records.groupBy(*RAW_RUN_KEY).count().toDF(*PROCESSED_RUN_KEY, "raw_rows")
    )
    raw_counts = checkpoint(raw_counts)
    pending_runs = raw_counts if reprocess else processed.without_written(raw_counts)
    for first_day, last_day in _iter_day_ranges(pending_runs, rows_per_step):
        in_batch = col("run_day").between(first_day, last_day)
        runs = pending_runs.filter(in_batch).select(*PROCESSED_RUN_KEY)
        prices = join_lookup(
            clean_prices(records.filter(in_batch)), runs, PROCESSED_RUN_KEY, "left_semi"
        )
        with processed.folder.new_version() as version:
            processed.write(version, prices, runs)

    count_exprs = {
        "processed_rows": "count(*)",
        "zero_prices": "count_if(price_value = 0)",
        "unknown_rows": f"count_if(commodity_code = '{UNKNOWN}')",
    }
    processed_stats = (
        processed.read()
        .groupBy(*PROCESSED_RUN_KEY)
        .agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()),
            F.expr("min(price_month) AS first_month"),
            F.expr("max(price_month) AS last_month"),
        )
    )
    return raw_counts.join(processed_stats, PROCESSED_RUN_KEY, "left").fillna(
        0, list(count_exprs)
    )
