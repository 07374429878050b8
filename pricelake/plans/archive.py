"""Import existing raw records into a lake and validate the result."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    substring_index,
)
from pyspark.sql.types import StructType

from pricelake.cluster import checkpoint
from pricelake.functions.text import total_length
from pricelake.operators.runs import RUN_FILES, get_distinct_runs
from pricelake.schemas import (
    RAW_RECORD_SCHEMA,
    RAW_RUN_KEY,
    RAW_TEXT_COLUMNS,
    RUN_PARTITION_COLUMNS,
)
from pricelake.sources import run_folders
from pricelake.sources.lake import RawLayer, WrittenRuns
from pricelake.sources.run_files import FORMAT_OPTIONS
from pricelake.sources.versions import VersionedFolder

_RECORD_FILE_SCHEMA = StructType(
    [field for field in RAW_RECORD_SCHEMA if field.name not in RUN_PARTITION_COLUMNS]
)
_FOLDER_KEY = ["folder", "dataset", *RUN_PARTITION_COLUMNS]


def archive_records(records: DataFrame, raw_layer: RawLayer) -> WrittenRuns:
    """Write every run in ``records`` to the raw layer, overwriting runs with the same key."""
    with raw_layer.folder.new_version() as version:
        return raw_layer.write(version, records, get_distinct_runs(records))


def compute_format_stats(raw_layer: RawLayer) -> DataFrame:
    """Compute read-back statistics per format and source. They match if no format lost data."""
    format_dfs = (
        raw_layer.read(file_format=name).withColumn("file_format", lit(name))
        for name in FORMAT_OPTIONS
    )
    return (
        reduce(DataFrame.union, format_dfs)
        .groupBy("file_format", "source_name")
        .agg(
            count_distinct(*RUN_PARTITION_COLUMNS).alias("run_count"),
            expr("count(*) AS row_count"),
            expr("count_if(nvl(price_text, '') = '') AS blank_prices"),
            F.sum(total_length(RAW_TEXT_COLUMNS)).alias("text_chars"),
        )
    )


class ImportedLake(NamedTuple):
    """Tables written by an import. In both, ``folder`` is the run folder's full relative path.

    ``run_log`` has the folder's ``manifest`` (or null) and flags corrupt JSON with ``is_damaged``.
    """

    raw_records: DataFrame
    run_log: DataFrame

    def summary(self) -> DataFrame:
        """Return the imported counts alongside the manifest values for each run folder."""
        return self.run_log.selectExpr(
            *RAW_RUN_KEY,
            "record_count",
            "text_chars",
            "manifest.row_count AS manifest_rows",
            "manifest.files.json AS manifest_json_file",
        )


def _select_json_array_files(files: DataFrame) -> DataFrame:
    """Select each folder's JSON array file, preferring the uncompressed one over the gzipped one."""
    json_name = RUN_FILES["raw"]["json"]
    json_files = files.filter(
        col("file_name").isin(json_name, json_name + run_folders.GZIP_SUFFIX)
    )
    return json_files.groupBy(*_FOLDER_KEY).agg(F.min("file_path").alias("file_path"))


def import_run_folders(root: str, target: VersionedFolder) -> ImportedLake:
    """Import the folder-per-run lake at ``root`` into a records table and a run log.

    The run day and run id come from the folder path. A missing ``source_name`` defaults to the
    dataset path, and a missing ``ordinal`` to the numeric suffix of the record id. Corrupt JSON
    arrays are logged without failing the import. Arrays may be gzipped as ``records.json.gz``.
    """
    files = checkpoint(
        run_folders.filter_run_files(run_folders.list_files(target.spark, root))
    )
    manifest_files = files.filter(col("file_name") == RUN_FILES["raw"]["manifest"])
    chunks = checkpoint(
        run_folders.read_json_arrays(
            _select_json_array_files(files), root, _RECORD_FILE_SCHEMA
        )
    )
    source_name = coalesce("source_name", run_folders.percent_decode(col("dataset")))
    ordinal = coalesce(
        "ordinal", substring_index("record_id", "_", -1).try_cast("long")
    )
    exploded = chunks.select(*_FOLDER_KEY, inline("records"))
    with_defaults = exploded.withColumns(
        {"source_name": source_name, "ordinal": ordinal}
    )

    with target.new_version() as version:
        records = version.write(
            "raw_records", with_defaults.select(*RAW_RECORD_SCHEMA.names, "folder")
        )
        # min over strings forces a sort-based aggregation, so pre-aggregate the records first.
        source_stats = records.groupBy("folder", "source_name").agg(
            count("*").alias("record_count"),
            F.sum(total_length(RAW_TEXT_COLUMNS)).alias("text_chars"),
        )
        folder_stats = source_stats.groupBy("folder").agg(
            F.min("source_name").alias("source_name"),
            *(F.sum(name).alias(name) for name in ("record_count", "text_chars")),
        )
        corrupt_folders = chunks.filter("records IS NULL").selectExpr(
            "folder", "true AS is_damaged"
        )
        manifests = run_folders.read_manifests(
            manifest_files.select("file_path", "folder"), root
        )
        log_df = files.select(*_FOLDER_KEY).distinct()
        for details in (folder_stats, corrupt_folders.distinct(), manifests):
            log_df = log_df.join(details, "folder", "left")
        metric_defaults = {"record_count": 0, "text_chars": 0, "is_damaged": False}
        log_df = log_df.withColumn("source_name", source_name).fillna(metric_defaults)
        run_log = version.write(
            "run_log",
            log_df.select("folder", *RAW_RUN_KEY, *metric_defaults, "manifest"),
        )
    return ImportedLake(records, run_log)
