"""The capture job: download each source's landing page, then the sheet that it links to."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from pricelake.functions.dates import job_timestamp
from pricelake.operators.links import extract_usable_links
from pricelake.sources.versions import VersionedFolder
from pricelake.sources.web import Transport, download, extract_host, http_get


class CaptureResult(NamedTuple):
    """Saved responses, with the ``landing_pages`` and ``price_sheets`` schemas plus ``error``."""

    pages: DataFrame
    sheets: DataFrame

    def responses(self) -> DataFrame:
        """Union both tables as ``url``, ``is_page``, ``http_status``, ``body`` and ``error``."""
        sheets = self.sheets.selectExpr(
            "url", "false AS is_page", "http_status", "body", "error"
        )
        return sheets.union(
            self.pages.selectExpr("url", "true", "http_status", "html", "error")
        )


def capture_sources(
    sources: DataFrame,
    folder: VersionedFolder,
    transport: Transport = http_get,
    clock: datetime | None = None,
    extra_sheets: DataFrame | None = None,
) -> CaptureResult:
    """Download the pages and sheets for ``sources``, a table of ``source_name`` and ``url``.

    Pages are saved before their links are followed. Sheet URLs, including those in
    ``extra_sheets``, are deduplicated before downloading. Ids are unique within the capture.
    """
    row_id = monotonically_increasing_id()
    pages = download(sources, transport).select(
        row_id.alias("page_id"),
        "source_name",
        "url",
        job_timestamp(clock).alias("collected_at"),
        "http_status",
        expr("body AS html"),
        "error",
    )
    with folder.new_version() as version:
        pages = version.write("landing_pages", pages)
        sheet_urls = extract_usable_links(pages).selectExpr("csv_url AS url").dropna()
        if extra_sheets is not None:
            sheet_urls = sheet_urls.union(extra_sheets.select("url"))
        sheets = download(sheet_urls.distinct(), transport).select(
            row_id.alias("sheet_id"), "*"
        )
        return CaptureResult(pages, version.write("price_sheets", sheets))


def capture_requests(
    requests: DataFrame,
    folder: VersionedFolder,
    transport: Transport = http_get,
    clock: datetime | None = None,
) -> CaptureResult:
    """Capture each distinct request (``url``, ``is_page``), using the host as the source name."""
    pages = (
        requests.filter("is_page")
        .select(extract_host("url").alias("source_name"), "url")
        .distinct()
    )
    return capture_sources(
        pages, folder, transport, clock, requests.filter("NOT is_page")
    )
