"""Extract CSV links from landing pages and match them to captured downloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, expr, when

from pricelake.cluster import checkpoint
from pricelake.functions.dates import utc_date
from pricelake.functions.markup import find_first_csv_link
from pricelake.operators.ordering import (
    sort_into_blocks,
    with_previous,
    with_running_count,
)
from pricelake.operators.sheets import STANDARD_LAYOUT, SheetLayout, locate_headers


def response_failed() -> Column:
    """Return whether a captured request received an HTTP error status or no response."""
    return expr("http_status IS NULL OR http_status >= 400")


def extract_csv_links(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with its verbatim ``csv_url`` and a ``link_status``."""
    return pages.withColumn("csv_url", find_first_csv_link("html")).selectExpr(
        "* EXCEPT (html)", "if(csv_url IS NULL, 'NO_LINK', 'FOUND') AS link_status"
    )


def extract_usable_links(pages: DataFrame) -> DataFrame:
    """Replace the response columns with ``failed`` and ``csv_url`` (null for failed requests)."""
    is_failed = response_failed()
    link_columns = {
        "failed": is_failed,
        "csv_url": when(~is_failed, find_first_csv_link("html")),
    }
    return pages.withColumns(link_columns).drop("http_status", "html")


def get_download_status(
    sheets: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Apply ``locate_headers`` and set the status of failed downloads to ``SHEET_ERROR``."""
    status = when(response_failed(), "SHEET_ERROR").otherwise(col("sheet_status"))
    return locate_headers(sheets, layout).withColumn("sheet_status", status)


def compute_collection_outcomes(
    pages: DataFrame, sheets: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Match each page to the first download of its link at or after it, and classify the outcome.

    This as-of join unions pages and downloads, sorts them newest first per URL, and forward-fills
    downloads onto pages. That avoids a many-to-many join, however often a URL occurs.
    """
    visits = extract_usable_links(pages).selectExpr(
        "*", "coalesce(csv_url, '') AS address", "collected_at AS instant"
    )
    downloads = get_download_status(sheets, layout).selectExpr(
        "url AS address",
        "fetched_at AS instant",
        "struct(sheet_id, sheet_status) AS download",
    )
    # Sorting reads its input twice, so checkpoint to avoid parsing the documents again.
    events = checkpoint(visits.unionByName(downloads, allowMissingColumns=True))
    newest_first = [desc("instant"), desc_nulls_last("download"), "page_id"]
    blocks = sort_into_blocks(events, ["address"], newest_first)
    matched = with_previous(blocks, ["address"], "found", col("download"))
    return matched.filter("download IS NULL").selectExpr(
        "page_id",
        "source_name",
        "url",
        "collected_at",
        "csv_url",
        "if(csv_url IS NULL, NULL, found.sheet_id) AS sheet_id",
        """CASE WHEN failed THEN 'PAGE_ERROR'
                WHEN csv_url IS NULL THEN 'NO_LINK'
                ELSE coalesce(found.sheet_status, 'NOT_FETCHED') END AS outcome""",
    )


def find_link_changes(pages: DataFrame) -> DataFrame:
    """Return one row per sequence of a source's consecutive pages that link to the same CSV URL."""
    source_key = ["source_name"]
    linked_pages = checkpoint(extract_usable_links(pages.drop("url"))).filter(
        "csv_url IS NOT NULL"
    )
    blocks = sort_into_blocks(linked_pages, source_key, ["collected_at", "page_id"])
    blocks = with_previous(blocks, source_key, "previous_url", col("csv_url"))
    url_changed_sql = "csv_url IS DISTINCT FROM previous_url"
    return (
        with_running_count(blocks, source_key, "stretch_no", expr(url_changed_sql))
        .groupBy(*source_key, "stretch_no", "csv_url")
        .agg(
            expr(f"max(previous_url) FILTER (WHERE {url_changed_sql}) AS previous_url"),
            expr("min(collected_at) AS first_seen"),
            expr("max(collected_at) AS last_seen"),
            expr("count(*) AS page_count"),
        )
    )


def compute_daily_fetch_health(pages: DataFrame) -> DataFrame:
    """Count failed pages and pages with and without a link per UTC day. Supports streaming input."""
    return (
        extract_usable_links(pages)
        .groupBy(utc_date("collected_at").alias("collect_day"))
        .agg(
            expr("count(*) AS page_count"),
            expr("count_if(failed) AS failed_pages"),
            expr("count_if(NOT failed) - count(csv_url) AS linkless_pages"),
            expr("count(csv_url) AS linked_pages"),
        )
    )
