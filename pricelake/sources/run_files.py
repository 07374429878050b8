"""Read and write data partitioned by day and run id, as Parquet or gzipped CSV or JSON Lines.

The layout is ``version=N/format=FORMAT/ingested_at=DAY/run_id=RUN``. Sources collected together
share a partition, as partitioning by source would create millions of files of a few hundred rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from pricelake.cluster import estimate_sort_partitions
from pricelake.schemas import LONG, STRING, RUN_PARTITION_COLUMNS, extend_schema
from pricelake.sources.tables import empty_table
from pricelake.sources.versions import Version, VersionedFolder

# By default Spark trims CSV values, escapes quotes with a backslash and omits null JSON fields.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "encoding": "UTF-8",
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
}

# Uncompressed text repeats names and URLs on every line and is 10 to 20 times the size of Parquet.
_TEXT_COMPRESSION = {"compression": "gzip", "zlib.compress.level": "THREE"}

# Gzip is not splittable, so keep the files small.
_ROWS_PER_FILE = 2_000_000


def get_format_folder(file_format: str) -> str:
    """Return the folder name for ``file_format`` within a version."""
    return f"format={file_format}"


def range_partition_rows(rows: DataFrame, order: list[str]) -> DataFrame:
    """Range-partition by run day, run id and ``order`` to produce a few similarly sized files.

    The partition count scales with the row count so that each partition can be sorted in memory.
    """
    num_partitions = estimate_sort_partitions(rows.sparkSession, rows.count())
    # Salt with the input partition id to spread heavily duplicated rows across tasks.
    return rows.repartitionByRange(
        num_partitions, *RUN_PARTITION_COLUMNS, *order, spark_partition_id()
    )


def range_partition_distinct_rows(rows: DataFrame, order: list[str]) -> DataFrame:
    """Partition like ``range_partition_rows``, co-locating duplicates to drop them in one shuffle."""
    num_partitions = estimate_sort_partitions(rows.sparkSession, rows.count())
    return rows.repartitionByRange(
        num_partitions, *RUN_PARTITION_COLUMNS, *order
    ).distinct()


def write_run_files(
    version: Version, file_format: str, rows: DataFrame, order: list[str]
) -> None:
    """Write rows partitioned by ``run_day`` and ``run_id``, with each file sorted by ``order``."""
    partition_columns = ["ingested_at", "run_id"]
    options = FORMAT_OPTIONS[file_format] | (
        {} if file_format == "parquet" else _TEXT_COMPRESSION
    )
    (
        rows.withColumnRenamed("run_day", "ingested_at")
        .sortWithinPartitions(*partition_columns, *order)
        .write.options(**options, maxRecordsPerFile=_ROWS_PER_FILE)
        .save(
            version.path(get_format_folder(file_format)),
            file_format,
            partitionBy=partition_columns,
        )
    )


def read_run_files(
    folder: VersionedFolder,
    versions: Sequence[Version],
    file_format: str,
    schema: StructType,
) -> DataFrame:
    """Read ``versions`` in the given format, adding each row's ``version`` number."""
    versioned_schema = extend_schema(schema, version=LONG)
    if not versions:
        return empty_table(folder.spark, versioned_schema)
    stored_schema = StructType(
        [field for field in versioned_schema if field.name != "run_day"]
    )
    rows = folder.spark.read.options(
        **FORMAT_OPTIONS[file_format], basePath=folder.root
    ).load(
        [version.path(get_format_folder(file_format)) for version in versions],
        file_format,
        extend_schema(stored_schema, ingested_at=STRING),
    )
    # Spark reads empty partition values back as null.
    partition_exprs = {
        "run_day": "nvl(ingested_at, '') AS run_day",
        "run_id": "nvl(run_id, '') AS run_id",
    }
    return rows.selectExpr(
        *(partition_exprs.get(name, name) for name in versioned_schema.names)
    )
