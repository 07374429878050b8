"""Queries over captured pages, downloaded sheets and feed items."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.cluster import new_scratch_path
from pricelake.operators import links, quotes, sheets
from pricelake.plans.chain import refresh_from_pages
from pricelake.plans.collect import collect_quotes, collect_sheets
from pricelake.sources.lake import RawLayer
from pricelake.sources.tables import read_documents, read_table
from pricelake.sources.versions import VersionedFolder
from pricelake.sources.warehouse import working_copy


def _read_sheet_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir, "price_sheets").select("sheet_id", "body")


def _read_pages_and_sheets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    pages = read_documents(spark, data_dir, "landing_pages")
    return pages, read_table(spark, data_dir, "price_sheets")


def discover_csv_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the CSV link from every landing page, regardless of the page's status."""
    pages = read_documents(spark, data_dir, "landing_pages")
    return links.extract_csv_links(pages.select("page_id", "html"))


def csv_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each source's sheet URL changed, since publishers sometimes rename the file."""
    return links.find_link_changes(read_documents(spark, data_dir, "landing_pages"))


def locate_sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the header line after each sheet's preamble and report whether the sheet is parseable."""
    bodies = read_table(spark, data_dir, "price_sheets").select("sheet_id", "body")
    return sheets.locate_headers(bodies)


def unparseable_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheets that cannot be parsed, with their URL and the reason."""
    return sheets.find_unparseable_sheets(
        read_table(spark, data_dir, "price_sheets").drop("fetched_at")
    )


def parse_wide_sheets(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Parse the dated rows of all valid sheets into one string column per known series.

    Unparseable sheets are published with the reason to ``report_dir``, which defaults to a new
    folder whose path is logged.
    """
    report_folder = VersionedFolder(
        spark, report_dir or new_scratch_path(spark, "sheet-report")
    )
    report_folder.publish(unparseable_sheets=unparseable_sheets(spark, data_dir))
    return sheets.parse_wide(_read_sheet_bodies(spark, data_dir))


def unpivot_sheet_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all valid sheets into records with ordinals, one per series and dated row."""
    return sheets.unpivot_series(_read_sheet_bodies(spark, data_dir))


def collection_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each page to its download and report the step at which the collection attempt ended."""
    return links.compute_collection_outcomes(
        *_read_pages_and_sheets(spark, data_dir)
    ).drop("url", "collected_at")


def normalize_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize semi-structured JSON feed items into raw records with ordinals."""
    parsed = quotes.parse_quote_fields(read_documents(spark, data_dir, "loose_quotes"))
    return quotes.assign_quote_ordinals(parsed).select(
        "quote_id",
        "source_name",
        "run_id",
        "ordinal",
        *quotes.FIELD_ALIASES,
        "unit",
        "source_url",
        "record_id",
    )


def collect_raw_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the captured sheets into a new raw layer and return its records."""
    raw = RawLayer(spark, new_scratch_path(spark, "lake"))
    return collect_sheets(*_read_pages_and_sheets(spark, data_dir), raw).records


def collect_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed items into a new raw layer and return its manifests."""
    raw = RawLayer(spark, new_scratch_path(spark, "lake"))
    result = collect_quotes(read_documents(spark, data_dir, "loose_quotes"), raw)
    return result.manifests.selectExpr(
        "* EXCEPT (ingested_at_utc, files)",
        "ingested_at_utc",
        "files.csv AS csv_file",
        "files.json AS json_file",
        "files.parquet AS parquet_file",
    )


def pages_to_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run collection, ETL and load on a copy of the warehouse and return its monthly trend."""
    lake_path = new_scratch_path(spark, "lake")
    warehouse = working_copy(spark, data_dir)
    return refresh_from_pages(
        *_read_pages_and_sheets(spark, data_dir), lake_path, warehouse
    ).trend
