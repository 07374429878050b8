"""Lakes that keep one folder per run, ``DATASET/ingested_at=DAY/run_id=RUN``.

The dataset may have any number of levels, and folder names may be percent-encoded. Spark's readers
list files on one machine and silently skip names that start with an underscore or a dot, so here
tasks list the lake and open its files themselves, a piece at a time.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv, fs, parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    regexp_extract,
    replace,
    try_url_decode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelake.cluster import get_shuffle_partitions, estimate_sort_partitions
from pricelake.functions.evaluation import evaluate_once
from pricelake.operators.runs import DAY_PREFIX, RUN_PREFIX
from pricelake.schemas import INT, LAKE_FILE_SCHEMA, MANIFEST_SCHEMA, STRING, struct
from pricelake.sources.files import Location
from pricelake.sources.json_arrays import (
    CHUNK_BYTES,
    array_pieces,
    gzipped_array_pieces,
)

# Opens the named file in a run's folder for writing.
CreateFile = Callable[[str], AbstractContextManager[pa.NativeFile]]
# Writes one folder's files from its record batches.
FolderWriter = Callable[[CreateFile, Iterable[pa.RecordBatch]], None]

GZIP_SUFFIX = ".gz"

_RUN_FILE_PATTERN = (
    rf"(?s)^((?:(.*)/)?{DAY_PREFIX}([^/]*)/{RUN_PREFIX}([^/]*))/([^/]+)\z"
)


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI. Safe to call on executors."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def list_files(spark: SparkSession, root: str, spread_levels: int = 1) -> DataFrame:
    """List all files under ``root`` as ``lake_files`` rows, with paths relative to ``root``.

    Repartitions after each of the first ``spread_levels`` levels, then lists the rest recursively.
    """
    uri = Location(spark, root).uri()
    arrow_schema = to_arrow_schema(LAKE_FILE_SCHEMA)

    def expand_folders(entries_df: DataFrame, recursive: bool) -> DataFrame:
        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = open_file_system(uri)
            for batch in batches:
                sizes = batch["size_bytes"]
                yield batch.filter(sizes.is_valid()).cast(arrow_schema)
                for folder in batch["file_path"].filter(sizes.is_null()).to_pylist():
                    selector = fs.FileSelector(
                        f"{base_path}/{folder}".rstrip("/"), recursive=recursive
                    )
                    file_infos = filesystem.get_file_info(selector)
                    paths = [info.path[len(base_path) + 1 :] for info in file_infos]
                    columns = [
                        paths,
                        [i.size for i in file_infos],
                        [i.mtime for i in file_infos],
                    ]
                    yield pa.record_batch(columns, schema=arrow_schema)

        return entries_df.mapInArrow(list_folders, LAKE_FILE_SCHEMA)

    # An entry with a null size is a folder.
    entries_df = spark.sql("SELECT '', bigint(NULL), timestamp(NULL)").toDF(
        *LAKE_FILE_SCHEMA.names
    )
    for _ in range(spread_levels):
        entries_df = expand_folders(entries_df, False).repartition(
            spark.sparkContext.defaultParallelism
        )
    return expand_folders(entries_df, True).where("size_bytes IS NOT NULL")


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded folder name, leaving it unchanged if the encoding is invalid."""
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return coalesce(when(text.contains("%"), decoded), text)


def filter_run_files(files_df: DataFrame) -> DataFrame:
    """Keep files directly inside a run ``folder`` and parse their paths into columns."""
    folder, dataset, run_day, run_id, file_name = (
        regexp_extract("file_path", _RUN_FILE_PATTERN, group) for group in range(1, 6)
    )
    return files_df.where(col("file_path").rlike(_RUN_FILE_PATTERN)).select(
        "file_path",
        folder.alias("folder"),
        dataset.alias("dataset"),
        percent_decode(run_day).alias("run_day"),
        percent_decode(run_id).alias("run_id"),
        file_name.alias("file_name"),
    )


def _read_files(
    files_df: DataFrame,
    root: str,
    schema: StructType,
    read_file: Callable[[pa.NativeFile, dict], Iterable[pa.RecordBatch]],
) -> DataFrame:
    """Read each ``file_path`` with ``read_file``, casting to ``schema`` and keeping input columns."""
    uri = Location(files_df.sparkSession, root).uri()
    input_schema = to_arrow_schema(files_df.schema)
    output_schema = StructType([*files_df.schema.toNullable(), *schema])
    data_schema = to_arrow_schema(schema)
    arrow_output_schema = to_arrow_schema(output_schema)

    def conform_batch(row: dict, batch: pa.RecordBatch) -> pa.RecordBatch:
        input_columns = [
            pa.repeat(pa.scalar(row[field.name], field.type), len(batch))
            for field in input_schema
        ]
        columns_by_name = dict(zip(batch.schema.names, batch.columns))
        data_columns = [
            columns_by_name.get(f.name, pa.nulls(len(batch))).cast(f.type)
            for f in data_schema
        ]
        return pa.record_batch(
            [*input_columns, *data_columns], schema=arrow_output_schema
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = open_file_system(uri)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with filesystem.open_input_file(
                f"{base_path}/{row['file_path']}"
            ) as stream:
                yield from (
                    conform_batch(row, batch) for batch in read_file(stream, row)
                )

    repartitioned_df = files_df.repartition(
        get_shuffle_partitions(files_df.sparkSession), *files_df.columns
    )
    return repartitioned_df.mapInArrow(read_partition, output_schema)


def read_json_arrays(
    files_df: DataFrame, root: str, schema: StructType, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read each file's JSON array in chunks of a few megabytes, one ``records`` array per chunk.

    A file that is truncated or is not an array of objects adds a row with null ``records``. Complete
    objects before a truncation are kept. Files named ``*.gz`` are decompressed on read.
    """

    def read_chunks(stream: pa.NativeFile, row: dict) -> Iterator[pa.RecordBatch]:
        split_array = (
            gzipped_array_pieces
            if row["file_path"].endswith(GZIP_SUFFIX)
            else array_pieces
        )
        return (
            pa.record_batch({"json": [chunk]})
            for chunk in split_array(stream, chunk_bytes)
        )

    records = from_json("json", f"array<{schema.simpleString()}>")
    json_df = _read_files(files_df, root, struct(json=STRING), read_chunks)
    return json_df.withColumn("records", evaluate_once(records)).drop("json")


def read_manifests(files_df: DataFrame, root: str) -> DataFrame:
    """Parse each file into a ``manifest`` column. Unparseable values are null."""

    def read_text(stream: pa.NativeFile, _row: dict) -> list[pa.RecordBatch]:
        return [
            pa.record_batch({"json": [stream.read().decode("utf-8-sig", "replace")]})
        ]

    json_df = _read_files(files_df, root, struct(json=STRING), read_text)
    return json_df.withColumn("manifest", from_json("json", MANIFEST_SCHEMA)).drop(
        "json"
    )


def read_parquet_files(files_df: DataFrame, root: str, schema: StructType) -> DataFrame:
    """Read each Parquet file and cast it to ``schema``, filling missing columns with nulls.

    Work is distributed by row group, so multiple tasks can read a large file in parallel.
    """

    def list_row_groups(stream: pa.NativeFile, _row: dict) -> list[pa.RecordBatch]:
        return [
            pa.record_batch(
                {"group": range(parquet.ParquetFile(stream).num_row_groups)}
            )
        ]

    def read_row_group(stream: pa.NativeFile, row: dict) -> Iterator[pa.RecordBatch]:
        file = parquet.ParquetFile(stream)
        return file.iter_batches(
            row_groups=[row["group"]], columns=schema.names, use_threads=False
        )

    row_groups_df = _read_files(files_df, root, struct(group=INT), list_row_groups)
    return _read_files(row_groups_df, root, schema, read_row_group).drop("group")


@contextmanager
def _create_atomic_file(
    system: fs.FileSystem, folder: str, name: str
) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename on success, so failed tasks never publish partial files."""
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    system.create_dir(folder)
    with system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    system.move(temp_path, f"{folder}/{name}")


def write_folders(
    df: DataFrame,
    root: str,
    sort_columns: list[str],
    write_folder: FolderWriter,
    columns: Sequence[Column | str] = ("*",),
) -> None:
    """Call ``write_folder`` once per ``folder`` value, with its rows sorted by ``sort_columns``.

    The layout has one file per run and format, so a single task writes each run, batch by batch.
    ``write_folder`` receives ``columns``, which must include ``folder``. They are computed after the
    sort to avoid shuffling large derived columns.
    """
    spark = df.sparkSession
    uri = Location(spark, root).uri()

    def split_by_folder(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        end_offsets = pc.run_end_encode(batch["folder"]).run_ends.to_pylist()
        return (batch[start:end] for start, end in pairwise([0, *end_offsets]))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = open_file_system(uri)
        chunks = (chunk for batch in batches for chunk in split_by_folder(batch))
        for folder, folder_batches in groupby(
            chunks, lambda chunk: chunk["folder"][0].as_py()
        ):
            write_folder(
                partial(_create_atomic_file, filesystem, f"{base_path}/{folder}"),
                folder_batches,
            )
        yield from ()

    num_partitions = max(
        get_shuffle_partitions(spark), estimate_sort_partitions(spark, df.count())
    )
    sorted_df = df.repartition(num_partitions, "folder").sortWithinPartitions(
        "folder", *sort_columns
    )
    write_df = sorted_df.select(*columns).mapInArrow(write_partition, "folder string")
    write_df.write.save(format="noop", mode="append")


def make_csv_and_parquet_writer(
    file_names: dict[str, str], schema: StructType
) -> FolderWriter:
    """Return a CSV and Parquet writer for the ``schema`` columns of rows where ``is_row`` is true.

    Other rows are placeholders that ensure files are created even for folders with no data.
    """
    arrow_schema = to_arrow_schema(schema.toNullable())

    def write_folder(
        create_file: CreateFile, batches: Iterable[pa.RecordBatch]
    ) -> None:
        # Contexts exit in reverse order, so the Parquet file that readers rely on is committed last.
        with (
            create_file(file_names["parquet"]) as parquet_file,
            create_file(file_names["csv"]) as csv_file,
            parquet.ParquetWriter(parquet_file, arrow_schema) as parquet_writer,
            csv.CSVWriter(csv_file, arrow_schema) as csv_writer,
        ):
            for batch in batches:
                data = (
                    batch.filter(batch["is_row"])
                    .select(arrow_schema.names)
                    .cast(arrow_schema)
                )
                parquet_writer.write(data)
                csv_writer.write(data)

    return write_folder
