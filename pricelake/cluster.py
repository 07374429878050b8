"""Cluster utilities for shared storage, checkpointing, partition sizing and concurrent actions."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

BROADCAST_LIMIT_SETTING = "spark.pricelake.broadcastLimitBytes"
SORT_ROWS_SETTING = "spark.pricelake.sortRowsPerTask"

_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_NARROW_ROWS_PER_TASK = 100_000
_DEFAULT_SORT_ROWS = 500_000
_MIN_SORT_ROWS = 10_000
# A price row takes about 250 bytes in a sort, but only 40 in a shuffle and 10 in a Parquet file.
_SHUFFLED_ROW_BYTES, _STORED_ROW_BYTES = 40, 10
_MAX_FILES_PER_SPLIT = 40

Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session that names none falls back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="pricelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/pricelake/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` and compute an aggregate metric in the same Spark job."""
    observation = Observation()
    checkpointed = checkpoint(df.observe(observation, metric.alias("figure")))
    return checkpointed, observation.get["figure"]


def checkpoint_narrow(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of a few numeric columns and coalesce it based on its row count.

    Without coalescing, each step of an iterative job would incur the overhead of hundreds of nearly
    empty tasks and shuffle files.
    """
    checkpointed, row_count = checkpoint_with_metric(df, count("*"))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return checkpointed.coalesce(max(row_count // _NARROW_ROWS_PER_TASK, parallelism))


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate on-disk size from plan statistics without running a job; very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_sort_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(SORT_ROWS_SETTING, str(_DEFAULT_SORT_ROWS)))


def estimate_sort_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate the partition count for an in-memory sort, using all cores given enough rows."""
    min_partitions = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_SORT_ROWS
    )
    return max(math.ceil(row_count / _get_sort_rows_per_task(spark)), min_partitions, 1)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that this library will broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


@contextmanager
def session_setting(spark: SparkSession, name: str, value: int | str) -> Iterator[None]:
    """Temporarily override a session setting that has no equivalent reader or writer option."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def _cap_size_settings(spark: SparkSession, sizes: dict[str, int]) -> Iterator[None]:
    """Temporarily cap settings at the given byte sizes, leaving smaller values unchanged."""
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    with ExitStack() as stack:
        for name, max_bytes in sizes.items():
            if java_utils.byteStringAsBytes(spark.conf.get(name)) > max_bytes:
                stack.enter_context(session_setting(spark, name, max_bytes))
        yield


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the Parquet input split size so that each task can sort in memory."""
    split_bytes = _get_sort_rows_per_task(spark) * _STORED_ROW_BYTES
    sizes = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": split_bytes // _MAX_FILES_PER_SPLIT,
    }
    return _cap_size_settings(spark, sizes)


@contextmanager
def sortable_shuffles(
    spark: SparkSession, row_count: int, file_bytes: int
) -> Iterator[None]:
    """Temporarily size shuffle partitions to sort the given rows plus Parquet bytes in memory."""
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_partitions = estimate_sort_partitions(
        spark, row_count + file_bytes // _STORED_ROW_BYTES
    )
    size_settings = [
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    ]
    with ExitStack() as stack:
        if num_partitions > int(
            spark.conf.get(setting, None) or get_shuffle_partitions(spark)
        ):
            stack.enter_context(session_setting(spark, setting, num_partitions))
        with _cap_size_settings(
            spark,
            dict.fromkeys(
                size_settings, _get_sort_rows_per_task(spark) * _SHUFFLED_ROW_BYTES
            ),
        ):
            yield


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
