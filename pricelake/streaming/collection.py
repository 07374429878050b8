"""Streaming jobs over collector output: pages, downloads and feed items."""

from typing import Self

from pyspark.sql import DataFrame

from pricelake.cluster import get_shuffle_partitions
from pricelake.functions.dates import utc_date
from pricelake.operators.links import (
    compute_daily_fetch_health,
    get_download_status,
    response_failed,
)
from pricelake.operators.quotes import get_latest_quotes
from pricelake.operators.sheets import unpivot_series
from pricelake.schemas import DATE, INT, LONG, STRING, TIMESTAMP, struct
from pricelake.sources.versions import KeyedTable
from pricelake.streaming.job import StreamJob

_SHEET_RECORD_SCHEMA = struct(
    sheet_id=LONG,
    ordinal=LONG,
    fetch_day=DATE,
    commodity_name=STRING,
    ref_period=STRING,
    price_text=STRING,
    record_id=STRING,
)
_UNUSABLE_DOWNLOAD_SCHEMA = struct(
    sheet_id=LONG,
    url=STRING,
    fetched_at=TIMESTAMP,
    http_status=INT,
    sheet_status=STRING,
)
_DAILY_HEALTH_SCHEMA = struct(
    collect_day=DATE,
    page_count=LONG,
    failed_pages=LONG,
    linkless_pages=LONG,
    linked_pages=LONG,
)
_LATEST_QUOTE_SCHEMA = struct(
    source_name=STRING,
    commodity_name=STRING,
    quote_id=LONG,
    collected_at=TIMESTAMP,
    price_text=STRING,
    currency=STRING,
    ref_period=STRING,
    changed_in=LONG,
)


class SheetRecordsJob(StreamJob):
    """Parses downloaded sheets into records as they arrive. The job is stateless."""

    def start(self, downloads: DataFrame) -> Self:
        """Start consuming a stream of ``price_sheets`` rows."""
        # Range-partition by day to parallelize parsing while keeping the output file count low.
        sheets = (
            downloads.filter(~response_failed())
            .select("sheet_id", utc_date("fetched_at").alias("fetch_day"), "body")
            .repartitionByRange(
                get_shuffle_partitions(self.spark), "fetch_day", "sheet_id"
            )
        )
        unusable = get_download_status(downloads).filter("sheet_status <> 'OK'")
        self._append_to_files(
            "set_aside", unusable.select(*_UNUSABLE_DOWNLOAD_SCHEMA.names)
        )
        return self._append_to_files("records", unpivot_series(sheets), "fetch_day")

    def records(self) -> DataFrame:
        """Return the records written so far, which are partitioned by UTC download date."""
        return self._read_files("records", _SHEET_RECORD_SCHEMA)

    def set_aside(self) -> DataFrame:
        """Return the downloads that failed or could not be parsed, with the reason."""
        return self._read_files("set_aside", _UNUSABLE_DOWNLOAD_SCHEMA)


class FetchHealthJob(StreamJob):
    """Counts failed, linkless and linked pages per day. Its state is one row per day."""

    def start(self, pages: DataFrame) -> Self:
        """Start consuming a stream of ``landing_pages`` rows."""
        return self._for_each_batch(
            compute_daily_fetch_health(pages),
            lambda batch: self.tables.publish(days=batch),
            "complete",
        )

    def days(self) -> DataFrame:
        """Return the latest daily page counts."""
        return self.tables.latest("days", _DAILY_HEALTH_SCHEMA)


class LatestQuotesJob(StreamJob):
    """Maintains the latest quote per source and commodity. Its state is one row per key."""

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.tables,
            "board",
            _LATEST_QUOTE_SCHEMA,
            ["source_name", "commodity_name"],
        )

    def start(self, quotes: DataFrame) -> Self:
        """Start consuming a stream of ``loose_quotes`` rows."""
        return self._for_each_batch(get_latest_quotes(quotes), self._post, "update")

    def _post(self, batch: DataFrame) -> None:
        with self.tables.new_version() as version:
            self._table.upsert(version, batch)

    def board(self) -> DataFrame:
        """Return the latest quote for each source and commodity."""
        return self._table.read().drop("changed_in")
