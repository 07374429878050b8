"""Aggregation and joins for hash-partitioned n-gram count tables.

A corpus has several n-grams for every six bytes, so one row per n-gram would shuffle many times the
corpus size. Instead, each row holds the n-grams for one ``order``, document ``block`` and hash
``shard``, as compressed arrays of sorted ``keys`` and their ``counts``. In a fully aggregated count
table, ``block`` is null.

A block's n-grams go to at most ``FAN_OUT`` shards, which keeps rows large. If more shards are
needed, a tree aggregation repeatedly sums and reshards groups of ``FAN_OUT`` blocks (keyed by
``team``). Each group therefore holds at most about one block's worth of n-grams, and frequent
n-grams never become hot keys.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, lit

from pricelake.llm.arrays import iter_utf8_bytes, is_new

# Like every shard count, this is a power of two, so finer shards nest within coarser ones.
FAN_OUT = 256
NGRAM_SCHEMA = "block long, order long, shard long, keys binary, counts binary"

_JOINED_SCHEMA = "block long, order long, shard long, counts binary"


def _compress_arrays(columns: Iterator[np.ndarray]) -> pa.Array:
    """Compress 64-bit integer arrays by byte plane, so unused bytes take almost no space."""
    compressor = zstandard.ZstdCompressor(level=1)
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK

    def compress_array(values: np.ndarray) -> bytes:
        planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
        stream = compressor.compressobj(planes.size)
        parts = [
            stream.compress(plane.tobytes()) + stream.flush(flush_mode)
            for plane in planes
        ]
        return b"".join(parts) + stream.flush()

    return pa.array(list(map(compress_array, columns)), pa.binary())


def _decompress_arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    buffers = (
        np.frombuffer(decompress(data), np.uint8) for data in iter_utf8_bytes(column)
    )
    return [planes.reshape(8, -1).T.copy().view("<u8").ravel() for planes in buffers]


def build_ngram_rows(
    block: pa.Scalar, order: int, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.Table:
    """Encode sorted distinct ``keys`` and their ``counts`` as one row per non-empty shard."""
    shard_ids = (keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)
    starts = np.flatnonzero(is_new(shard_ids))
    slices = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
    columns = {
        "block": pa.repeat(block, len(slices)),
        "order": np.full(len(slices), order),
        "shard": shard_ids[starts].astype(np.int64),
        "keys": _compress_arrays(
            np.diff(keys[shard_slice], prepend=np.uint64(0)) for shard_slice in slices
        ),
        "counts": _compress_arrays(counts[shard_slice] for shard_slice in slices),
    }
    return pa.table(columns)


def counts_by_key(joined: pa.Table) -> np.ndarray:
    """Decode the joined counts for one block and n-gram order, sorted by key."""
    return np.concatenate([[], *_decompress_arrays(joined.sort_by("shard")["counts"])])


class _ShardGroup:
    """Rows of one order and shard, with their distinct ``keys`` and each row's key indices."""

    def __init__(self, rows: pa.Table) -> None:
        row_keys = [np.cumsum(deltas) for deltas in _decompress_arrays(rows["keys"])]
        self._rows = rows
        self._sizes = [len(keys) for keys in row_keys]
        self.keys, self._numbers = np.unique(
            np.concatenate(row_keys), return_inverse=True
        )

    def totals(self, row_mask: np.ndarray | None = None) -> np.ndarray:
        counts = np.concatenate(_decompress_arrays(self._rows["counts"]))
        weights = (
            counts if row_mask is None else counts * np.repeat(row_mask, self._sizes)
        )
        return np.bincount(self._numbers, weights)

    def joined_to(self, totals: np.ndarray) -> pa.Table:
        indices_by_row = np.split(self._numbers, np.cumsum(self._sizes)[:-1])
        counts = _compress_arrays(totals[key_indices] for key_indices in indices_by_row)
        return self._rows.select(["block", "order", "shard"]).append_column(
            "counts", counts
        )


def _group_for_partial_sums(ngrams: DataFrame) -> GroupedData:
    with_group_id = ngrams.withColumn("team", expr(f"block DIV {FAN_OUT}"))
    return with_group_id.groupBy("team", "order", "shard")


def _compute_partial_sums(ngrams: DataFrame, num_shards: int) -> DataFrame:
    """Sum counts per block group and reshard them, using the group id as the new ``block``."""

    def sum_counts(rows: pa.Table) -> pa.Table:
        group = _ShardGroup(rows)
        order = rows["order"][0].as_py()
        return build_ngram_rows(
            rows["team"][0], order, group.keys, group.totals(), num_shards
        )

    return _group_for_partial_sums(ngrams).applyInArrow(sum_counts, NGRAM_SCHEMA)


def plan_shard_steps(num_shards: int) -> list[int]:
    """Return the shard count at each aggregation level, from block output up to ``num_shards``."""
    shard_steps = [min(FAN_OUT, num_shards)]
    while shard_steps[-1] < num_shards:
        shard_steps.append(min(shard_steps[-1] * FAN_OUT, num_shards))
    return shard_steps


def build_count_table(ngrams: DataFrame, shard_steps: list[int]) -> DataFrame:
    """Aggregate counts across all blocks into one row per order and shard."""
    for num_shards in shard_steps[1:]:
        ngrams = _compute_partial_sums(ngrams, num_shards)
    return _compute_partial_sums(
        ngrams.withColumn("block", lit(None).cast("long")), shard_steps[-1]
    )


def reshard_table(table: DataFrame, num_shards: int) -> DataFrame:
    """Split an existing count table into a larger number of shards."""
    return _compute_partial_sums(table, num_shards)


def join_counts(
    ngrams: DataFrame, shard_steps: list[int], table: DataFrame | None = None
) -> DataFrame:
    """Look up each row's n-gram ``counts`` in ``table``, defaulting to totals across all blocks."""
    is_self_join = table is None

    def join_shard(rows: pa.Table) -> pa.Table:
        group = _ShardGroup(rows)
        is_block_row = rows["block"].is_valid().to_numpy()
        return group.joined_to(group.totals(is_block_row == is_self_join)).filter(
            is_block_row
        )

    def propagate_counts(rows: pa.Table, joined: pa.Table) -> pa.Table:
        return _ShardGroup(rows).joined_to(counts_by_key(joined))

    if len(shard_steps) == 1:
        combined = ngrams if is_self_join else ngrams.union(table)
        return combined.groupBy("order", "shard").applyInArrow(
            join_shard, _JOINED_SCHEMA
        )
    group_counts = join_counts(
        _compute_partial_sums(ngrams, shard_steps[1]), shard_steps[1:], table
    )
    with_parent_shard = group_counts.withColumn(
        "coarser", expr(f"shard DIV {shard_steps[1] // shard_steps[0]}")
    )
    cogrouped = _group_for_partial_sums(ngrams).cogroup(
        with_parent_shard.groupBy("block", "order", "coarser")
    )
    return cogrouped.applyInArrow(propagate_counts, _JOINED_SCHEMA)
