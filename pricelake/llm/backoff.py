"""Stupid Backoff scoring (Brants et al., 2007) by joining n-grams to their counts.

Documents are hash-partitioned into blocks of a few megabytes, and each block is exploded into its
n-grams. These are aggregated into hash-partitioned count tables and joined to them (see
``count_tables``). The joined counts are regrouped by block, where scores are summed per document.
N-grams are keyed by 64-bit hashes and are never pruned.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, pmod, xxhash64

from pricelake.cluster import checkpoint, get_shuffle_partitions
from pricelake.llm import count_tables
from pricelake.llm.arrays import (
    sizes_to_offsets,
    iter_utf8_bytes,
    extend_hashes,
    hash_words,
    is_new,
    split_words,
)
from pricelake.llm.corpus import deduplicate_by_id

BLOCK_BYTES = 6 * 1024 * 1024

_SCORES_SCHEMA = "doc_id long, n_words long, log10_score double, perplexity double, matches array<long>"


@dataclass(frozen=True)
class NgramCounts:
    """A persistable n-gram count table with one row per ``order`` and ``shard``."""

    table: DataFrame
    order: int
    shards: int


class _DocumentBlock:
    """The word hashes of all documents in a block, concatenated into one flat array."""

    def __init__(self, docs: pa.Table) -> None:
        decompress = zstandard.ZstdDecompressor().decompress
        word_hashes = [
            hash_words(split_words(decompress(data)))
            for data in iter_utf8_bytes(docs["packed"])
        ]
        self.sizes = np.array([len(hashes) for hashes in word_hashes])
        self.owners = np.repeat(np.arange(len(word_hashes), dtype=np.int32), self.sizes)
        self.places = (
            np.arange(len(self.owners)) - sizes_to_offsets(self.sizes)[self.owners]
        )
        self._words = np.concatenate(word_hashes)

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram end positions and hashes. Order 0 yields one empty n-gram per word."""
        ends = np.flatnonzero(self.places >= order - 1)
        keys = np.zeros(len(ends), np.uint64)
        for lag in reversed(range(order)):
            keys = extend_hashes(keys, self._words[ends - lag])
        return ends, keys

    def counts_at_words(
        self, order: int, ngram_counts: np.ndarray, leave_one_out: bool
    ) -> np.ndarray:
        """Scatter the counts of the sorted distinct n-grams to the positions where they end."""
        ends, keys = self.ngrams(order)
        sort_indices = np.argsort(keys)
        packed = np.sort(
            (np.cumsum(is_new(keys[sort_indices])) - 1) << 32 | ends[sort_indices]
        )
        key_indices = packed >> 32
        ends = packed & 0xFFFFFFFF
        counts = np.zeros(len(self.owners))
        counts[ends] = ngram_counts[key_indices]
        if leave_one_out:
            run_ids = np.cumsum(is_new(key_indices) | is_new(self.owners[ends]))
            counts[ends] -= np.bincount(run_ids)[run_ids]
        return counts


def _assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return compressed documents with a ``block`` id, and a shard count near the block count."""

    @arrow_udf("binary")
    def compress_texts(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.array(
            [compress(text.lower()) for text in iter_utf8_bytes(texts)], pa.binary()
        )

    docs = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    total_bytes = docs.agg(
        expr("nvl(sum(nvl(octet_length(text), 0) + 64), 0)")
    ).first()[0]
    num_blocks = max(
        math.ceil(total_bytes / block_bytes), get_shuffle_partitions(docs.sparkSession)
    )
    block = pmod(xxhash64("doc_id"), lit(num_blocks)).alias("block")
    num_shards = 2 ** (num_blocks.bit_length() - 1)
    return (
        docs.select(block, "doc_id", compress_texts("text").alias("packed")),
        num_shards,
    )


def _count_block_ngrams(blocks: DataFrame, order: int, num_shards: int) -> DataFrame:
    """Count the occurrences of each distinct n-gram within each block."""

    def count_block(docs: pa.Table) -> pa.Table:
        block, tables = _DocumentBlock(docs), []
        for length in range(order + 1):
            keys, counts = np.unique(block.ngrams(length)[1], return_counts=True)
            tables.append(
                count_tables.build_ngram_rows(
                    docs["block"][0], length, keys, counts, num_shards
                )
            )
        return pa.concat_tables(tables)

    return blocks.groupBy("block").applyInArrow(count_block, count_tables.NGRAM_SCHEMA)


def count_ngrams(
    docs: DataFrame, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> NgramCounts:
    """Count all n-grams of up to ``order`` words, for use in scoring other documents."""
    blocks, num_shards = _assign_blocks(docs, block_bytes)
    shard_steps = count_tables.plan_shard_steps(num_shards)
    count_table = count_tables.build_count_table(
        _count_block_ngrams(blocks, order, shard_steps[0]), shard_steps
    )
    return NgramCounts(checkpoint(count_table), order, num_shards)


def compute_backoff_scores(
    docs: DataFrame,
    counts: NgramCounts | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score documents against ``counts`` (using its order), or by default all other documents.

    A word's score is the relative frequency of the longest known n-gram ending at it, multiplied by
    ``backoff`` for each context word dropped. An unseen word backs off once more, to
    ``1 / (total word count + 1)``. Text is lowercased (ASCII only) and split on ASCII whitespace.

    Returns one row per document with ``doc_id``, ``n_words``, ``log10_score`` (summed),
    ``perplexity`` and ``matches``, where entry n counts the words scored by an n-gram and entry 0
    counts unseen words. A text that is null or has no words scores 0 with null perplexity. Null and
    duplicate ids are handled by ``deduplicate_by_id``. Empty input returns no rows.
    """
    blocks, num_shards = _assign_blocks(docs, block_bytes)
    count_table, leave_one_out = None, counts is None
    if counts is not None:
        count_table, order, num_shards = (
            counts.table,
            counts.order,
            max(num_shards, counts.shards),
        )
        if num_shards > counts.shards:
            count_table = count_tables.reshard_table(count_table, num_shards)

    def score_block(block_docs: pa.Table, joined: pa.Table) -> pa.Table:
        block = _DocumentBlock(block_docs)

        def lookup_counts(length: int) -> np.ndarray:
            totals = count_tables.counts_by_key(
                joined.filter(joined["order"].to_numpy() == length)
            )
            return block.counts_at_words(length, totals, leave_one_out)

        context_counts = lookup_counts(0)
        frequencies = 1 / (context_counts + 1)
        match_orders = np.zeros(len(context_counts), np.int64)
        for length in range(1, order + 1):
            ngram_counts = lookup_counts(length)
            seen = np.flatnonzero((ngram_counts > 0) & (context_counts > 0))
            frequencies[seen], match_orders[seen] = (
                ngram_counts[seen] / context_counts[seen],
                length,
            )
            context_counts = np.roll(ngram_counts, 1)
        backoff_steps = np.minimum(block.places + 1, order) - match_orders
        word_scores = np.log10(frequencies) + backoff_steps * math.log10(backoff)
        scores = np.bincount(block.owners, word_scores, len(block_docs)).astype(float)
        perplexity = pa.array(
            10 ** (-scores / np.maximum(block.sizes, 1)), mask=block.sizes == 0
        )
        matches = np.bincount(
            block.owners * (order + 1) + match_orders,
            None,
            len(block_docs) * (order + 1),
        )
        columns = [
            block_docs["doc_id"],
            block.sizes,
            scores,
            perplexity,
            np.split(matches, len(block_docs)),
        ]
        return pa.table(
            columns, ["doc_id", "n_words", "log10_score", "perplexity", "matches"]
        )

    shard_steps = count_tables.plan_shard_steps(num_shards)
    joined = count_tables.join_counts(
        _count_block_ngrams(blocks, order, shard_steps[0]), shard_steps, count_table
    )
    return (
        blocks.groupBy("block")
        .cogroup(joined.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )
