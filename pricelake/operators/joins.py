"""Skew-resistant joins between a large table and a lookup table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from pricelake.cluster import (
    get_broadcast_limit,
    checkpoint_with_metric,
    get_shuffle_partitions,
    estimate_size_bytes,
)

# Keys with fewer rows never overload a task, regardless of their share of the table.
HOT_KEY_MIN_ROWS = 5_000
# Keys with more rows are always hot, even in a session with far too few shuffle partitions.
_ALWAYS_HOT_ROWS = 1_000_000

_SAMPLE_FRACTION = 0.01
_SALTS_PER_TASK = 4
# In-memory size can be this many times the size on disk.
_PARQUET_EXPANSION_FACTOR = 16


def _estimated_bytes_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's in-memory size in bytes, recursing into nested types."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + nvl(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _estimated_bytes_sql(f"{value_sql}.`{f.name}`", f.dataType)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        item_bytes_sql = _estimated_bytes_sql("item", data_type.elementType)
        return f"nvl(aggregate({value_sql}, 16L, (total, item) -> total + {item_bytes_sql}), 16L)"
    if isinstance(data_type, MapType):
        key_bytes_sql = _estimated_bytes_sql(
            f"map_keys({value_sql})", ArrayType(data_type.keyType)
        )
        return (
            key_bytes_sql
            + " + "
            + _estimated_bytes_sql(
                f"map_values({value_sql})", ArrayType(data_type.valueType)
            )
        )
    return "16L"


def _checkpoint_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint ``df`` and check in the same job whether it fits the broadcast limit."""
    row_bytes_sql = " + ".join(
        _estimated_bytes_sql(f"`{f.name}`", f.dataType) for f in df.schema
    )
    checkpointed, size_bytes = checkpoint_with_metric(
        df, expr(f"nvl(sum({row_bytes_sql}), 0)")
    )
    return checkpointed, size_bytes <= get_broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and add a broadcast hint if its measured size is within the limit.

    Adaptive query execution would also find the size, but only after shuffling the other side.
    """
    checkpointed, is_small = _checkpoint_and_check_size(df)
    return broadcast(checkpointed) if is_small else checkpointed


def broadcast_if_files_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table, such as a dimension, if its files are small enough.

    Does not trigger a Spark job. Larger tables and those of unknown size fall back to a shuffle join.
    """
    is_small = estimate_size_bytes(
        table
    ) * _PARQUET_EXPANSION_FACTOR <= get_broadcast_limit(table.sparkSession)
    return broadcast(table) if is_small else table


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` before a shuffle with a semi join, if ``keys_df`` is small enough to broadcast.

    Otherwise ``df`` is returned unchanged, so a subsequent join must still drop unmatched rows.
    """
    checkpointed, is_small = _checkpoint_and_check_size(keys_df)
    return (
        df.join(broadcast(checkpointed), keys_df.columns, "left_semi")
        if is_small
        else df
    )


class Lookup:
    """A derived lookup ``table`` with one row per key, materialised and measured once."""

    def __init__(self, df: DataFrame) -> None:
        self.table, self._is_small = _checkpoint_and_check_size(df)

    def join(self, df: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup, using a broadcast if it is small and ``skew_join`` otherwise.

        If ``keys`` is empty, the lookup must have at most one row, which is added to every row.
        """
        if not keys:
            lookup_row = self.table.select(struct("*")).scalar()
            return df.withColumn("_lookup", lookup_row).select(*df.columns, "_lookup.*")
        if self._is_small:
            return df.join(broadcast(self.table), keys, how)
        return skew_join(df, self.table, keys, how)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Apply ``Lookup.join`` with a lookup table that is used only once."""
    return Lookup(lookup).join(df, keys, how)


def hot_key_test(df: DataFrame, keys: list[str]) -> Column | None:
    """Return a predicate for keys exceeding one task's share of rows, or None if there are none.

    The number of hot keys is bounded by the shuffle partition count. They are detected by sampling,
    so the predicate may choose an execution strategy but must never affect results. It never
    evaluates to null and applies to any table with the same key columns.
    """
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    num_partitions = get_shuffle_partitions(df.sparkSession)
    counts = (
        df.select(key_hash.alias("key"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .count()
    )
    top_counts = dict(counts.orderBy(desc("count")).take(num_partitions + 1))
    rows_per_task = top_counts.pop(None, 0) / _SAMPLE_FRACTION / num_partitions
    min_sample_count = (
        min(max(rows_per_task, HOT_KEY_MIN_ROWS), _ALWAYS_HOT_ROWS) * _SAMPLE_FRACTION
    )
    hot_hashes = [key for key, count in top_counts.items() if count >= min_sample_count]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join on salted keys to spread each key across all tasks, replicating lookup rows per salt."""
    num_salts = _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn(
        "_salt", pmod(F.hash("*", spark_partition_id()), lit(num_salts))
    )
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join to a large lookup with one row per key, handling hot keys separately to avoid skew.

    Hot keys avoid the shuffle through a broadcast join, or use a salted join if their lookup rows
    are too large to broadcast. ``how`` must be inner, left, left_semi or left_anti.
    """
    is_hot = hot_key_test(df, keys)
    if is_hot is None:
        return df.join(lookup.hint("merge"), keys, how)
    hot_lookup, is_small = _checkpoint_and_check_size(lookup.filter(is_hot))
    if is_small:
        hot_joined = df.filter(is_hot).join(broadcast(hot_lookup), keys, how)
    else:
        hot_joined = _salted_join(df.filter(is_hot), hot_lookup, keys, how)
    return hot_joined.union(df.filter(~is_hot).join(lookup.hint("merge"), keys, how))
