"""Command-line interface with one subcommand per job, e.g. ``python -m pricelake etl --lake DIR``.

Job parameters after ``spark`` become CLI options. Parameters without a default are required.
"""

import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pricelake.cluster import checkpoint
from pricelake.commands import run_command
from pricelake.operators.cleaning import clean_prices
from pricelake.operators.explore import Selection
from pricelake.plans import in_place, maintain, reports
from pricelake.plans.archive import archive_records, import_run_folders
from pricelake.plans.capture import capture_requests, capture_sources
from pricelake.plans.chain import run_etl_and_load, refresh_from_pages
from pricelake.plans.collect import Collection, collect_quotes, collect_sheets
from pricelake.plans.etl import ROWS_PER_BACKFILL_BATCH, backfill
from pricelake.plans.export import send_runs
from pricelake.plans.load import load_batches, load_runs, rebuild_facts
from pricelake.queries import (
    collection,
    dashboard,
    lake,
    outliers,
    streams,
    trends,
    warehouse,
)
from pricelake.sources.database import Database
from pricelake.sources.lake import ProcessedLayer, RawLayer
from pricelake.sources.tables import STAR_TABLES, read_table
from pricelake.sources.versions import VersionedFolder
from pricelake.sources.warehouse import Warehouse
from pricelake.vocabulary import GLOBAL_REGION

CATALOG_DATABASE_SETTING = "spark.pricelake.database"

QUERIES = {
    name: function
    for module in (collection, lake, warehouse, trends, outliers, dashboard, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
_STREAMS = [
    name.removeprefix("stream_") for name in QUERIES if name.startswith("stream_")
]

_CLI_OPTIONS = {
    "data": {"help": "folder of input tables, each named NAME.parquet"},
    "lake": {"help": "folder of the raw and processed layers"},
    "warehouse": {"help": "folder of the star schema"},
    "out": {"help": "folder to write to"},
    "sources": {"help": "CSV file with the columns source_name and url"},
    "folders": {"help": "root of a lake that has one folder per run"},
    "clock": {
        "type": datetime.fromisoformat,
        "help": "the job's time; UTC unless it has a zone",
    },
    "as_of": {
        "type": date.fromisoformat,
        "help": "last day of the trailing year; default today",
    },
    "reprocess": {
        "action": "store_true",
        "help": "also redo the runs that are finished",
    },
    "rows_per_step": {
        "type": int,
        "help": "raw rows that a backfill publishes at a time",
    },
    "run_folders": {"action": "store_true", "help": "the lake has one folder per run"},
    "own_regions": {
        "action": "store_true",
        "help": f"use each row's region, not {GLOBAL_REGION}",
    },
    "jdbc_url": {"help": "JDBC address of the database"},
    "jdbc_properties": {
        "type": Path,
        "help": "JSON file of properties such as user and password",
    },
    "commodities": {"nargs": "*", "help": "commodity codes to keep; default all"},
    "regions": {"nargs": "*", "help": "region codes to keep; default all"},
    "years": {
        "nargs": 2,
        "type": int,
        "metavar": ("FIRST", "LAST"),
        "help": "years to keep",
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "stream": {"choices": _STREAMS, "metavar": "NAME", "help": "one of: %(choices)s"},
    "every": {"help": "interval between micro-batches, such as '1 minute'"},
    "statement": {"help": f"Spark SQL over {', '.join(STAR_TABLES)}"},
}


def _show(title: str, df: DataFrame) -> None:
    print(title)
    df.show(truncate=False)


def _show_collection_result(result: Collection) -> None:
    print(f"Records collected: {result.record_count()}")
    _show("Set aside:", result.set_aside)


def _read_captured_tables(
    spark: SparkSession, data: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data, "landing_pages"), read_table(
        spark, data, "price_sheets"
    )


def _read_current_prices(
    spark: SparkSession, lake: str, run_folders: bool = False
) -> DataFrame:
    if run_folders:
        return in_place.read_latest_processed(spark, lake)
    processed = ProcessedLayer(spark, lake)
    if processed.is_empty():
        raise FileNotFoundError(
            f"There is no processed run in {lake}; run the ETL job first."
        )
    return processed.read(processed.newest_runs())


def _open_warehouse(
    spark: SparkSession, root: str, origin: str | None = None
) -> Warehouse:
    return Warehouse(
        spark, root, origin, spark.conf.get(CATALOG_DATABASE_SETTING, "prices")
    )


def _open_database(
    spark: SparkSession, url: str, properties_path: Path | None
) -> Database:
    return Database(
        spark, url, json.loads(properties_path.read_text()) if properties_path else {}
    )


def run_scrape(spark, sources, lake, clock=None):
    """Download each source's landing page and price sheet, and ingest the sheets as raw runs."""
    source_urls = spark.read.csv(sources, header=True).select("source_name", "url")
    capture = capture_sources(
        source_urls, VersionedFolder(spark, f"{lake}/captures"), clock=clock
    )
    _show_collection_result(collect_sheets(*capture, RawLayer(spark, lake), clock))


def run_fetch(spark, data, out, clock=None):
    """Download the requested pages and sheets, including sheets linked from those pages."""
    requests = read_table(spark, data, "fetch_requests")
    responses = capture_requests(
        requests, VersionedFolder(spark, out), clock=clock
    ).responses()
    _show("Responses:", responses.groupBy("is_page", "http_status").count())


def run_collect(spark, data, lake, clock=None):
    """Ingest previously captured pages and sheets as raw runs."""
    _show_collection_result(
        collect_sheets(
            *_read_captured_tables(spark, data), RawLayer(spark, lake), clock
        )
    )


def run_collect_quotes(spark, data, lake, clock=None):
    """Ingest batches of semi-structured feed quotes as raw runs."""
    quotes = read_table(spark, data, "loose_quotes")
    _show_collection_result(collect_quotes(quotes, RawLayer(spark, lake), clock))


def run_archive(spark, data, lake):
    """Archive a table of raw records as raw runs."""
    result = archive_records(
        read_table(spark, data, "raw_records"), RawLayer(spark, lake)
    )
    print(f"Runs written: {result.manifests.count()}")


def run_import_folders(spark, folders, out):
    """Import a lake with a folder-per-run layout into a records table and a run log."""
    result = import_run_folders(folders, VersionedFolder(spark, out))
    _show("Imported:", result.summary())
    _show(
        "Damaged:", result.run_log.filter("is_damaged").select("folder", "record_count")
    )


def run_etl_in_place(spark, folders):
    """Clean each dataset's latest raw run in place, in a lake with a folder-per-run layout."""
    report = in_place.process_in_place(spark, folders)
    _show("Processed:", report.filter("NOT is_empty").drop("is_empty"))
    _show("The newest run is empty:", report.filter("is_empty").drop("is_empty"))


def run_etl(spark, lake, warehouse=None, clock=None):
    """Clean each source's latest raw run and load it into the warehouse, if one is given."""
    raw = RawLayer(spark, lake)
    target = warehouse and _open_warehouse(spark, warehouse)
    runs = checkpoint(raw.newest_runs())
    etl_result, load_result = run_etl_and_load(
        raw.read(runs), runs, ProcessedLayer(spark, lake), target, clock
    )
    _show(
        "Processed:",
        etl_result.manifests.select("source_system", "partition_run_id", "row_count"),
    )
    _show("Failed, because the newest run is empty:", etl_result.empty_runs)
    if load_result:
        _show("Loads:", load_result.report.orderBy("accepted"))


def run_backfill(spark, lake, reprocess=False, rows_per_step=ROWS_PER_BACKFILL_BATCH):
    """Process the full raw history, resuming where a previous backfill stopped."""
    records = RawLayer(spark, lake).read()
    processed = ProcessedLayer(spark, lake)
    _show("Runs:", backfill(records, processed, reprocess, rows_per_step))


def run_refresh(spark, data, lake, warehouse, clock=None):
    """Run ingestion, cleaning and loading end to end, then show the monthly trend."""
    result = refresh_from_pages(
        *_read_captured_tables(spark, data),
        lake,
        _open_warehouse(spark, warehouse),
        clock,
    )
    _show_collection_result(result.collection)
    if result.load:
        _show("Refused loads:", result.load.report.filter("NOT accepted"))
    _show("Monthly trend:", result.trend)


def run_bootstrap(spark, warehouse, data=None):
    """Create the star schema, empty or from existing tables, and seed the standard codes."""
    target = _open_warehouse(spark, warehouse, data)
    _show("Seeded:", maintain.bootstrap(target).filter("is_new"))
    _show("Violations:", target.folder.latest(maintain.VIOLATIONS_TABLE))


def run_load(spark, lake, warehouse, own_regions=False, clock=None):
    """Upsert each source's latest processed run into the fact table."""
    region = None if own_regions else GLOBAL_REGION
    result = load_runs(
        _read_current_prices(spark, lake),
        _open_warehouse(spark, warehouse),
        region,
        clock,
    )
    _show("Loads:", result.report.orderBy("accepted"))


def run_load_staged(spark, data, warehouse, clock=None):
    """Validate manually staged batches and upsert the valid ones."""
    staged_facts = read_table(spark, data, "staged_facts")
    result = load_batches(staged_facts, _open_warehouse(spark, warehouse), clock)
    _show("Batches:", result.report.orderBy("accepted"))


def run_rebuild(spark, lake, warehouse, clock=None):
    """Rebuild the fact table from all retained raw runs."""
    result = rebuild_facts(
        clean_prices(RawLayer(spark, lake).read()),
        _open_warehouse(spark, warehouse),
        clock,
    )
    _show("Refused runs:", result.report.filter("NOT accepted"))


def run_change_dimensions(spark, data, warehouse):
    """Apply the requested dimension changes in order: inserts, key updates, then deletes."""
    requests = read_table(spark, data, "dim_requests")
    target = _open_warehouse(spark, warehouse)
    _show("Inserts:", maintain.insert_members(requests, target))
    _show("Id changes:", maintain.rekey_members(requests, target))
    _show("Deletes:", maintain.delete_members(requests, target))


def run_tune(spark, warehouse):
    """Optimize the fact table layout for reads by month and commodity, and refresh statistics."""
    facts = maintain.optimize_layout(_open_warehouse(spark, warehouse))
    print(f"Facts rewritten: {facts.count()}")


def run_create_database(spark, warehouse, jdbc_url, jdbc_properties=None):
    """Create the star schema in a relational database and load the warehouse's dimensions."""
    database = _open_database(spark, jdbc_url, jdbc_properties)
    database.create_star(*_open_warehouse(spark, warehouse).dimensions())


def run_export(spark, lake, jdbc_url, jdbc_properties=None, clock=None):
    """Upsert each source's latest processed run into a relational database."""
    database = _open_database(spark, jdbc_url, jdbc_properties)
    report = send_runs(_read_current_prices(spark, lake), database, clock=clock)
    _show("Loads:", report.orderBy("accepted"))


def run_curate(spark, warehouse, out, as_of=None):
    """Publish curated aggregate tables from the warehouse."""
    star = _open_warehouse(spark, warehouse).star()
    tables = reports.build_curated(star, VersionedFolder(spark, out), as_of)
    _show("Most observed:", tables["most_observed"])


def run_dashboard(
    spark, lake, out, commodities=None, regions=None, years=(), run_folders=False
):
    """Publish the data for each panel of the trend dashboard."""
    selection = Selection(commodities, regions, *years)
    folder = VersionedFolder(spark, out)
    panels = reports.refresh_dashboard(
        _read_current_prices(spark, lake, run_folders), folder, selection
    )
    _show("Commodities by mean price:", panels["ranking"].orderBy("rank_no"))


def run_explore(
    spark, lake, out, commodities=None, regions=None, years=(), run_folders=False
):
    """Publish statistics, outliers and chart data."""
    selection = Selection(commodities, regions, *years)
    folder = VersionedFolder(spark, out)
    prices = _read_current_prices(spark, lake, run_folders)
    _show(
        "Statistics:",
        reports.refresh_exploration(prices, folder, selection)["statistics"],
    )


def run_query(spark, name, data, out=None):
    """Run a predefined query and show its first rows or write the full result as Parquet."""
    result = QUERIES[name](spark, data)
    if out:
        result.write.parquet(out)
    else:
        _show(f"{name}:", result)


def run_stream(spark, stream, data, out, every=None):
    """Start or resume a stream. Run until caught up, or until stopped if an interval is given."""
    _show(f"{stream}:", QUERIES[f"stream_{stream}"](spark, data, root=out, every=every))


def run_sql(spark, warehouse, statement):
    """Run a SQL query against the star schema and show the first rows."""
    for name, table in zip(STAR_TABLES, _open_warehouse(spark, warehouse).star()):
        table.createOrReplaceTempView(name)
    _show(statement, spark.sql(statement))


_JOBS: list[Callable[..., None]] = [
    run_scrape,
    run_fetch,
    run_collect,
    run_collect_quotes,
    run_archive,
    run_import_folders,
    run_etl_in_place,
    run_etl,
    run_backfill,
    run_refresh,
    run_bootstrap,
    run_load,
    run_load_staged,
    run_rebuild,
    run_change_dimensions,
    run_tune,
    run_create_database,
    run_export,
    run_curate,
    run_dashboard,
    run_explore,
    run_query,
    run_stream,
    run_sql,
]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    run_command(
        "pricelake", "Commodity price jobs on Spark.", _JOBS, _CLI_OPTIONS, argv, spark
    )
