"""Collection jobs that ingest captured pages and sheets, or feed items, as raw runs.

Both jobs are idempotent: they skip runs that already exist in the raw layer.
"""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from pricelake.cluster import (
    checkpoint,
    run_concurrently,
    get_shuffle_partitions,
    estimate_sort_partitions,
)
from pricelake.functions.dates import utc_date, format_utc_iso, utc_run_id
from pricelake.operators.joins import join_lookup, skew_join
from pricelake.operators.links import compute_collection_outcomes
from pricelake.operators.ordering import latest_per_key
from pricelake.operators.quotes import assign_quote_ordinals, parse_quote_fields
from pricelake.operators.runs import prune_to_run_days, get_distinct_runs
from pricelake.operators.sheets import (
    STANDARD_LAYOUT,
    SheetLayout,
    max_record_count,
    unpivot_series,
)
from pricelake.schemas import (
    LONG,
    LOOSE_QUOTE_SCHEMA,
    RAW_RUN_KEY,
    STRING,
    RUN_PARTITION_COLUMNS,
    struct,
)
from pricelake.sources.lake import RawLayer, WrittenRuns
from pricelake.sources.versions import Version
from pricelake.vocabulary import DEFAULT_CURRENCY, DEFAULT_UNIT

REJECTED_TABLE = "set_aside"

_HANDLED_QUOTES_TABLE = "handled_quotes"
_HANDLED_QUOTE_SCHEMA = struct(run_day=STRING, source_name=STRING, quote_id=LONG)


class Collection(NamedTuple):
    """The records, manifests and rejected inputs that a collection wrote, read back from storage."""

    records: DataFrame
    manifests: DataFrame
    set_aside: DataFrame

    def record_count(self) -> int:
        """Return the number of records added."""
        return self.manifests.agg(zeroifnull(F.sum("row_count"))).first()[0]


def _with_run_columns(df: DataFrame) -> DataFrame:
    """Add ``run_day`` and ``run_id``, derived from ``collected_at`` in UTC."""
    return df.withColumns(
        {
            "run_day": utc_date("collected_at").cast("string"),
            "run_id": utc_run_id("collected_at"),
        }
    )


def _publish(
    raw: RawLayer,
    write_runs: Callable[[Version], WrittenRuns],
    tables: dict[str, DataFrame],
) -> Collection:
    with raw.folder.new_version() as version:
        written_runs, written_tables = run_concurrently(
            version.spark,
            lambda: write_runs(version),
            lambda: version.write_all(tables),
        )
    return Collection(
        written_runs.rows, written_runs.manifests, written_tables[REJECTED_TABLE]
    )


def _estimate_parse_partitions(
    runs: DataFrame, sheets: DataFrame, layout: SheetLayout
) -> int:
    """Estimate the number of partitions needed to sort the runs' parsed records in memory."""
    sheet_sizes = sheets.select("sheet_id", max_record_count(layout).alias("records"))
    sheet_usage = runs.groupBy("sheet_id").count().join(sheet_sizes, "sheet_id")
    record_count = sheet_usage.selectExpr("nvl(sum(count * records), 0)").first()[0]
    return max(
        get_shuffle_partitions(runs.sparkSession),
        estimate_sort_partitions(runs.sparkSession, record_count),
    )


def collect_sheets(
    pages: DataFrame,
    sheets: DataFrame,
    raw: RawLayer,
    clock: datetime | None = None,
    layout: SheetLayout = STANDARD_LAYOUT,
) -> Collection:
    """Write each successful page's sheet as one raw run, and reject other pages with a reason.

    Successful pages are deduplicated by source and second, keeping the highest ``page_id``.
    """
    outcomes = checkpoint(compute_collection_outcomes(pages, sheets, layout))
    successes = latest_per_key(
        _with_run_columns(outcomes.filter("outcome = 'OK'")), RAW_RUN_KEY, ["page_id"]
    )
    runs = raw.without_written(successes).select(
        *RAW_RUN_KEY,
        "sheet_id",
        expr("url AS source_landing_url"),
        format_utc_iso("collected_at").alias("collected_at"),
    )
    runs = checkpoint(runs)

    # Repartition by run before exploding the sheets, so the parsed records are never shuffled and
    # a sheet shared by many runs is not exploded in a single task.
    sheet_bodies = (
        skew_join(runs, sheets.select("sheet_id", "body"), ["sheet_id"])
        .repartitionByRange(
            _estimate_parse_partitions(runs, sheets, layout),
            *RUN_PARTITION_COLUMNS,
            "source_name",
        )
        .sortWithinPartitions(*RUN_PARTITION_COLUMNS, "source_name")
    )
    provenance = {
        "symbol": expr("string(NULL)"),
        "currency": lit(DEFAULT_CURRENCY),
        "unit": lit(DEFAULT_UNIT),
        "source_url": col("source_landing_url"),
    }
    records = unpivot_series(sheet_bodies, layout).withColumns(provenance)
    failures = {REJECTED_TABLE: outcomes.filter("outcome <> 'OK'")}
    return _publish(
        raw,
        lambda version: raw.write(version, records, runs, clock, shuffle=False),
        failures,
    )


def collect_quotes(
    quotes: DataFrame, raw: RawLayer, clock: datetime | None = None
) -> Collection:
    """Write valid feed items as one run per source and second; reject the rest with a ``reason``.

    The reason is NOT_AN_OBJECT, or LATE for a new item whose run is already written and therefore
    immutable. Items stored or rejected by an earlier execution are ignored.
    """
    quotes = _with_run_columns(quotes)
    late_quotes = None
    if not raw.is_empty():
        existing_runs = raw.runs().withColumn("is_late", lit(True))
        flagged = join_lookup(quotes, existing_runs, RAW_RUN_KEY, "left")
        quotes = flagged.filter("is_late IS NULL").drop("is_late")
        late_quotes = flagged.filter("is_late")
        handled = prune_to_run_days(
            raw.folder.appended(_HANDLED_QUOTES_TABLE, _HANDLED_QUOTE_SCHEMA),
            late_quotes,
        )
        late_quotes = checkpoint(
            late_quotes.distinct().join(
                handled, _HANDLED_QUOTE_SCHEMA.names, "left_anti"
            )
        )

    invalid_payload = expr("if(is_object, NULL, payload)")
    parsed = checkpoint(
        parse_quote_fields(quotes).withColumn("payload", invalid_payload)
    )
    records = assign_quote_ordinals(parsed).withColumn(
        "collected_at", format_utc_iso("collected_at")
    )
    quote_columns = [*LOOSE_QUOTE_SCHEMA.names, "run_day"]
    outcomes = parsed.selectExpr(
        *quote_columns, "if(is_object, NULL, 'NOT_AN_OBJECT') AS reason"
    )
    if late_quotes is not None:
        outcomes = outcomes.union(late_quotes.selectExpr(*quote_columns, "'LATE'"))
    tables = {
        REJECTED_TABLE: outcomes.filter("reason IS NOT NULL")
        .drop("run_day")
        .distinct(),
        _HANDLED_QUOTES_TABLE: outcomes.select(*_HANDLED_QUOTE_SCHEMA.names).distinct(),
    }
    return _publish(
        raw,
        lambda version: raw.write(version, records, get_distinct_runs(parsed), clock),
        tables,
    )
