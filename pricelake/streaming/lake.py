"""Streaming jobs over raw records as they land in the lake.

Duplicates can arrive at any time, so both jobs track the ordinals seen for each run in a bitmap of
64-bit words. The bitmaps are stored in a keyed table alongside the output rather than in the state
store. A micro-batch therefore reads only the days it touches, from a bounded number of directories,
regardless of how long the stream has been running.
"""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, expr

from pricelake.cluster import checkpoint, run_concurrently
from pricelake.operators.cleaning import clean_prices
from pricelake.operators.joins import join_lookup
from pricelake.operators.runs import prune_to_run_days, filter_by_runs, with_run_key
from pricelake.schemas import (
    BOOLEAN,
    LONG,
    PROCESSED_PRICE_SCHEMA,
    PROCESSED_RUN_KEY,
    RAW_RUN_KEY,
    STRING,
    extend_schema,
    struct,
)
from pricelake.sources.run_files import (
    range_partition_distinct_rows,
    read_run_files,
    write_run_files,
)
from pricelake.sources.versions import KeyedTable
from pricelake.streaming.job import StreamJob

_WORD = "shiftright(ordinal, 6)"
_BIT = "shiftleft(1L, int(ordinal & 63))"
# Sentinel word index that no ordinal maps to; its row holds run-level metadata.
_RUN_WORD = 2**62

_WRITTEN_STATE_SCHEMA = struct(
    **dict.fromkeys(PROCESSED_RUN_KEY, STRING), word=LONG, bits=LONG, changed_in=LONG
)
_READY_RUN_SCHEMA = struct(**dict.fromkeys(RAW_RUN_KEY, STRING), manifest_rows=LONG)
_RUN_PROGRESS_SCHEMA = extend_schema(
    _READY_RUN_SCHEMA, word=LONG, bits=LONG, announced=BOOLEAN, changed_in=LONG
)


def _repartition_by_run(rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange("run_day", "run_id", rows.columns[0], "word")


class CleanPricesJob(StreamJob):
    """Cleans and deduplicates raw records as they land, writing each exactly once."""

    @property
    def _written(self) -> KeyedTable:
        return KeyedTable(
            self.tables, "written", _WRITTEN_STATE_SCHEMA, [*PROCESSED_RUN_KEY, "word"]
        )

    def start(self, records: DataFrame) -> Self:
        """Start consuming a stream of ``raw_records`` rows."""
        return self._for_each_batch(clean_prices(records), self._append_new)

    def _append_new(self, batch: DataFrame) -> None:
        key = self._written.key
        sort_columns = ["source_system", "commodity_code", "price_month", "ordinal"]
        rows = checkpoint(batch.withColumn("word", expr(_WORD)))
        with_state = join_lookup(
            rows, prune_to_run_days(self._written.read(), rows), key, "left"
        )
        new_rows = with_state.filter(f"nvl(bits, 0) & {_BIT} = 0")
        bitmaps = new_rows.groupBy(*key).agg(
            expr(f"bit_or(nvl(bits, 0) | {_BIT}) AS bits")
        )
        prices = range_partition_distinct_rows(
            new_rows.select(*PROCESSED_PRICE_SCHEMA.names), sort_columns
        )
        with self.tables.new_version() as version:
            run_concurrently(
                self.spark,
                lambda: write_run_files(version, "parquet", prices, sort_columns),
                lambda: self._written.upsert(
                    version, bitmaps, layout=_repartition_by_run
                ),
            )

    def prices(self) -> DataFrame:
        """Return the processed prices written so far."""
        versions = list(self.tables.versions())
        return read_run_files(
            self.tables, versions, "parquet", PROCESSED_PRICE_SCHEMA
        ).drop("version")


class RunCompletionJob(StreamJob):
    """Emits each run once, when its manifest and the declared number of distinct records arrive.

    After a run is emitted, its state is reduced to a single row with no bitmap.
    """

    @property
    def progress(self) -> KeyedTable:
        """The state table of manifests and ordinals seen so far."""
        live = "bits IS NOT NULL OR manifest_rows IS NOT NULL"
        return KeyedTable(
            self.tables,
            "progress",
            _RUN_PROGRESS_SCHEMA,
            [*RAW_RUN_KEY, "word"],
            live=live,
        )

    def start(self, records: DataFrame, manifests: DataFrame) -> Self:
        """Start consuming streams of ``raw_records`` and ``run_manifests`` rows."""
        record_events = records.selectExpr(
            *RAW_RUN_KEY, f"{_WORD} AS word", f"{_BIT} AS bits"
        )
        manifest_events = with_run_key(manifests).selectExpr(
            *RAW_RUN_KEY,
            f"{_RUN_WORD} AS word",
            "row_count AS manifest_rows",
            "false AS announced",
        )
        events = record_events.unionByName(manifest_events, allowMissingColumns=True)
        return self._for_each_batch(events, self._announce)

    def _announce(self, batch: DataFrame) -> None:
        run_aggs = [F.max(name).alias(name) for name in ("manifest_rows", "announced")]

        def merge_bitmaps(rows: DataFrame) -> DataFrame:
            bits = bit_or("bits").alias("bits")
            return checkpoint(rows.groupBy(*RAW_RUN_KEY, "word").agg(bits, *run_aggs))

        updates = merge_bitmaps(batch)
        state = filter_by_runs(
            self.progress.read(), updates.select(*RAW_RUN_KEY).distinct()
        )
        bitmaps = merge_bitmaps(updates.union(state.select(*updates.columns)))
        totals = bitmaps.groupBy(*RAW_RUN_KEY).agg(
            F.sum(bit_count("bits")).alias("rows"), *run_aggs
        )
        complete_runs = checkpoint(
            totals.filter("announced OR manifest_rows BETWEEN 1 AND rows")
        )
        completion_flags = complete_runs.selectExpr(*RAW_RUN_KEY, "true AS announced")
        flagged = join_lookup(
            bitmaps.drop("announced"), completion_flags, RAW_RUN_KEY, "left"
        )
        changes = flagged.withColumn("bits", expr("if(announced, NULL, bits)"))
        newly_ready = complete_runs.filter("announced IS NOT TRUE").select(
            *_READY_RUN_SCHEMA.names
        )
        with self.tables.new_version() as version:
            run_concurrently(
                self.spark,
                lambda: version.write("ready_runs", newly_ready),
                lambda: self.progress.upsert(
                    version, changes, layout=_repartition_by_run
                ),
            )

    def ready_runs(self) -> DataFrame:
        """Return the completed runs emitted so far."""
        return self.tables.appended("ready_runs", _READY_RUN_SCHEMA)
