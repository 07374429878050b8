"""Ordered window operations that scale to groups of any size.

A standard window sends a whole group to one task. Here the table is range-partitioned into evenly
sized blocks that are windowed independently. One summary row propagates a group's state across
each block boundary.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    last,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from pricelake.cluster import checkpoint
from pricelake.operators.joins import join_lookup

BLOCK_COLUMNS = _BLOCK, _POSITION = "_block", "_position"
_BLOCK_PREFIX_COLUMN = "_carried"


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` values.

    Spark also applies the rank limit before the shuffle, so each task sends at most one row per key.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    ranked = df.withColumn("_rank", row_number().over(window))
    return ranked.filter("_rank = 1").drop("_rank")


def sort_into_blocks(
    df: DataFrame, keys: list[str], order_by: list[Column | str]
) -> DataFrame:
    """Sort by ``keys`` and ``order_by``, which must be unique together, and add ``BLOCK_COLUMNS``.

    Range partition boundaries are sampled, so the result is checkpointed to keep them stable.
    """
    ordered = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    block_columns = {
        _BLOCK: spark_partition_id(),
        _POSITION: monotonically_increasing_id(),
    }
    return checkpoint(ordered.withColumns(block_columns))


def _preceding_rows_window(keys: list[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_block_prefix_aggregate(
    blocks: DataFrame,
    keys: list[str],
    block_aggregate: Column,
    combine: Callable[[str], Column],
) -> DataFrame:
    """Add the combined aggregate of the group's preceding blocks to each row."""
    summaries = blocks.groupBy(*keys, _BLOCK).agg(
        block_aggregate.alias(_BLOCK_PREFIX_COLUMN)
    )
    prefixes = summaries.withColumn(
        _BLOCK_PREFIX_COLUMN,
        combine(_BLOCK_PREFIX_COLUMN).over(_preceding_rows_window(keys, _BLOCK)),
    )
    # Only a block's first group can span earlier blocks, so at most one row per block is broadcast.
    non_null_prefixes = prefixes.filter(f"{_BLOCK_PREFIX_COLUMN} IS NOT NULL")
    return blocks.join(broadcast(non_null_prefixes), [*keys, _BLOCK], "left")


def with_running_sum(
    blocks: DataFrame, keys: list[str], output_column: str, value: Column
) -> DataFrame:
    """Add the running sum of ``value`` within each group. Keys and values must not be null."""
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(_POSITION)
    sum_in_block = F.sum(value).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_prefix = _with_block_prefix_aggregate(blocks, keys, F.sum(value), F.sum)
    return with_prefix.withColumn(
        output_column, sum_in_block + zeroifnull(_BLOCK_PREFIX_COLUMN)
    ).drop(_BLOCK_PREFIX_COLUMN)


def with_running_count(
    blocks: DataFrame, keys: list[str], output_column: str, condition: Column
) -> DataFrame:
    """Add each group's running count of rows matching ``condition``. Keys must not be null."""
    return with_running_sum(
        blocks, keys, output_column, when(condition, 1).otherwise(0)
    )


def with_previous(
    blocks: DataFrame, keys: list[str], output_column: str, value: Column
) -> DataFrame:
    """Add the last non-null ``value`` from the group's preceding rows. Keys must not be null."""

    def last_non_null(column: Column | str) -> Column:
        return last(column, ignorenulls=True)

    previous_in_block = last_non_null(value).over(
        _preceding_rows_window([*keys, _BLOCK], _POSITION)
    )
    last_in_block = max_by(value, when(value.isNotNull(), col(_POSITION)))
    with_prefix = _with_block_prefix_aggregate(
        blocks, keys, last_in_block, last_non_null
    )
    return with_prefix.withColumn(
        output_column, coalesce(previous_in_block, _BLOCK_PREFIX_COLUMN)
    ).drop(_BLOCK_PREFIX_COLUMN)


def with_row_number(
    df: DataFrame, keys: list[str], order_by: list[str], output_column: str
) -> DataFrame:
    """Add ``row_number`` within ``keys`` as a long, without shuffling a whole group to one task.

    Positions within a block are consecutive, so one offset per group and block is sufficient.
    """
    blocks = sort_into_blocks(df, keys, order_by)
    block_stats = blocks.groupBy(*keys, _BLOCK).agg(
        count("*").alias("_rows"), F.min(_POSITION).alias("_first")
    )
    offset = (
        zeroifnull(F.sum("_rows").over(_preceding_rows_window(keys, _BLOCK)))
        - col("_first")
        + 1
    )
    offsets = block_stats.select(*keys, _BLOCK, offset.alias(_BLOCK_PREFIX_COLUMN))
    with_offsets = join_lookup(blocks, offsets, [*keys, _BLOCK])
    return with_offsets.select(
        *df.columns, (col(_POSITION) + col(_BLOCK_PREFIX_COLUMN)).alias(output_column)
    )
