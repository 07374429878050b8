"""Run jobs in sequence. Each publishes before the next starts, so later failures keep its output."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from pricelake.cluster import checkpoint
from pricelake.operators.trends import compute_monthly_trend
from pricelake.plans.collect import Collection, collect_sheets
from pricelake.plans.etl import EtlResult, process_runs
from pricelake.plans.load import LoadResult, load_runs
from pricelake.sources.lake import ProcessedLayer, RawLayer
from pricelake.sources.warehouse import Warehouse


class RefreshResult(NamedTuple):
    """Stage results of a full refresh. ``etl`` and ``load`` are None if there are no raw runs."""

    collection: Collection
    etl: EtlResult | None
    load: LoadResult | None
    trend: DataFrame


def run_etl_and_load(
    records: DataFrame,
    runs: DataFrame,
    processed_layer: ProcessedLayer,
    warehouse: Warehouse | None = None,
    clock: datetime | None = None,
) -> tuple[EtlResult, LoadResult | None]:
    """Process the given raw runs and load the output into ``warehouse``, if provided."""
    etl_result = process_runs(records, runs, processed_layer, clock)
    return etl_result, (
        load_runs(etl_result.prices, warehouse, clock=clock) if warehouse else None
    )


def refresh_from_pages(
    pages: DataFrame,
    sheets: DataFrame,
    lake_path: str,
    warehouse: Warehouse,
    clock: datetime | None = None,
) -> RefreshResult:
    """Collect captured sheets, process and load each source's latest run, and compute the trend."""
    raw_layer = RawLayer(warehouse.spark, lake_path)
    processed_layer = ProcessedLayer(warehouse.spark, lake_path)
    collection_result = collect_sheets(pages, sheets, raw_layer, clock)
    latest_runs = checkpoint(raw_layer.newest_runs())
    etl_result = load_result = None
    if not latest_runs.isEmpty():
        etl_result, load_result = run_etl_and_load(
            raw_layer.read(latest_runs), latest_runs, processed_layer, warehouse, clock
        )
    star = warehouse.star()
    return RefreshResult(
        collection_result,
        etl_result,
        load_result,
        compute_monthly_trend(star.facts, star.commodities),
    )
