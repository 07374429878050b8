"""The lake's raw and processed layers: run data in multiple formats, plus a manifest log."""

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, struct, when
from pyspark.sql.types import StructType

from pricelake.cluster import checkpoint, run_concurrently, limit_split_size
from pricelake.functions.dates import job_timestamp, format_utc_iso
from pricelake.operators.joins import join_lookup
from pricelake.operators.ordering import latest_per_key
from pricelake.operators.runs import (
    DAY_PREFIX,
    RUN_PREFIX,
    newest_runs,
    filter_by_runs,
    with_run_key,
)
from pricelake.schemas import (
    LONG,
    MANIFEST_SCHEMA,
    PROCESSED_PRICE_SCHEMA,
    PROCESSED_RUN_KEY,
    RAW_RECORD_SCHEMA,
    RAW_RUN_KEY,
    extend_schema,
)
from pricelake.sources.run_files import (
    get_format_folder,
    range_partition_rows,
    read_run_files,
    write_run_files,
)
from pricelake.sources.versions import Version, VersionedFolder

_MANIFEST_LOG = "manifests"
_LOG_ENTRY_SCHEMA = extend_schema(MANIFEST_SCHEMA, version=LONG)


class WrittenRuns(NamedTuple):
    """The rows and manifests written by one job, read back from storage."""

    rows: DataFrame
    manifests: DataFrame


class Layer:
    """A data lake layer. A run becomes visible once its manifest is logged.

    Rewriting a run logs a newer manifest that supersedes the previous one, even if the new run is
    empty. Files belonging to other runs are not modified.
    """

    name: str
    schema: StructType
    run_key: list[str]
    row_order: list[str]
    text_formats: list[str]

    def __init__(self, spark: SparkSession, lake: str) -> None:
        self.folder = VersionedFolder(spark, f"{lake}/{self.name}")

    def _whole_log(self) -> DataFrame:
        return with_run_key(self.folder.appended(_MANIFEST_LOG, _LOG_ENTRY_SCHEMA))

    def _log(self) -> DataFrame:
        return latest_per_key(self._whole_log(), self.run_key, ["version"])

    def is_empty(self) -> bool:
        """Return True if no write has been committed to this layer."""
        return not any(self.folder.versions(_MANIFEST_LOG))

    def manifests(self) -> DataFrame:
        """Return the current manifest for each run."""
        return self._log().select(*MANIFEST_SCHEMA.names)

    def runs(self) -> DataFrame:
        """Return the key (source, day and id) of every run, including empty runs."""
        return self._log().select(*self.run_key)

    def newest_runs(self) -> DataFrame:
        """Return the key of each source's latest run, even if that run is empty."""
        return newest_runs(self.runs(), self.run_key[0])

    def without_written(self, runs_df: DataFrame) -> DataFrame:
        """Filter ``runs_df`` (one row per run) to the runs not yet written to this layer."""
        return (
            runs_df
            if self.is_empty()
            else runs_df.join(self.runs(), self.run_key, "left_anti")
        )

    def read(
        self, runs_df: DataFrame | None = None, file_format: str = "parquet"
    ) -> DataFrame:
        """Read the given runs, or all by default. Only CSV conflates empty strings and nulls."""
        versions = list(self.folder.versions(_MANIFEST_LOG))
        entry_key = [*self.run_key, "version"]
        if runs_df is not None:
            selected_df = checkpoint(
                self._log().join(runs_df, self.run_key, "left_semi").select(*entry_key)
            )
            version_numbers = {
                row.version
                for row in selected_df.select("version").distinct().collect()
            }
            stored_df = self._files(
                [v for v in versions if v.number in version_numbers], file_format
            )
            df = filter_by_runs(stored_df, selected_df)
        elif len(versions) > 1:
            superseded_df = (
                self._whole_log()
                .select(*entry_key)
                .subtract(self._log().select(*entry_key))
            )
            df = join_lookup(
                self._files(versions, file_format),
                superseded_df,
                entry_key,
                "left_anti",
            )
        else:
            df = self._files(versions, file_format)
        return df.select(*self.schema.names)

    def _files(self, versions: list[Version], file_format: str) -> DataFrame:
        df = read_run_files(self.folder, versions, file_format, self.schema)
        return df.fillna("", self.run_key) if file_format == "csv" else df

    def write(
        self,
        version: Version,
        df: DataFrame,
        runs_df: DataFrame,
        job_time: datetime | None = None,
        shuffle: bool = True,
    ) -> WrittenRuns:
        """Write ``df`` in every format, then log a manifest for each run in ``runs_df``.

        ``runs_df`` has one row per run: its key and, if known, its ``source_landing_url``. The text
        formats are derived from the Parquet output, so ``df`` is shuffled only once. Pass
        ``shuffle=False`` if it is already range-partitioned by run.
        """
        if "source_landing_url" not in runs_df.columns:
            runs_df = runs_df.withColumn("source_landing_url", expr("string(NULL)"))
        sort_columns = [self.run_key[0], *self.row_order]
        df = df.select(*self.schema.names)
        write_run_files(
            version,
            "parquet",
            range_partition_rows(df, sort_columns) if shuffle else df,
            sort_columns,
        )
        stored_df = self._files([version], "parquet").drop("version")
        text_writers = (
            partial(write_run_files, version, fmt, stored_df, sort_columns)
            for fmt in self.text_formats
        )
        with limit_split_size(version.spark):
            run_concurrently(version.spark, *text_writers)
        run_counts_df = runs_df.join(
            stored_df.groupBy(*self.run_key).count(), self.run_key, "left"
        )
        manifests_df = version.write(
            _MANIFEST_LOG, run_counts_df.select(*self._log_entry(version, job_time))
        )
        return WrittenRuns(stored_df, manifests_df.drop("version"))

    def _log_entry(self, version: Version, job_time: datetime | None) -> list[Column]:
        day_partition = concat(lit(DAY_PREFIX), "run_day")
        run_partition = concat(lit(RUN_PREFIX), "run_id")

        def build_path_column(file_format: str) -> Column:
            folder = concat_ws(
                "/",
                lit(version.path(get_format_folder(file_format))),
                day_partition,
                run_partition,
            )
            is_written = file_format in ("parquet", *self.text_formats)
            return when(lit(is_written), folder).alias(file_format)

        return [
            expr(f"{self.run_key[0]} AS source_system"),
            day_partition.alias("partition_ingested_at"),
            run_partition.alias("partition_run_id"),
            expr(f"'{self.name}' AS layer"),
            col("source_landing_url"),
            format_utc_iso(job_timestamp(job_time)).alias("ingested_at_utc"),
            expr("coalesce(count, 0) AS row_count"),
            struct(
                *map(build_path_column, MANIFEST_SCHEMA["files"].dataType.names)
            ).alias("files"),
            expr(f"{version.number}L AS version"),
        ]


class RawLayer(Layer):
    """Raw records as collected, with all values stored as strings."""

    name = "raw"
    schema = RAW_RECORD_SCHEMA
    run_key = RAW_RUN_KEY
    row_order = ["ordinal"]
    text_formats = ["csv", "json"]


class ProcessedLayer(Layer):
    """Cleaned monthly prices, partitioned by the raw run they came from."""

    name = "processed"
    schema = PROCESSED_PRICE_SCHEMA
    run_key = PROCESSED_RUN_KEY
    row_order = ["commodity_code", "price_month", "ordinal"]
    text_formats = ["csv"]
