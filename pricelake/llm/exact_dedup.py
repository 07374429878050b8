"""Find exact duplicates using composable polynomial fingerprints and chunk-level verification.

A text's fingerprint is the sum of ``byte[i] * HASH_BASE**i`` modulo a prime. Each chunk is hashed
independently and multiplied by ``HASH_BASE**offset``, so the chunks of a large text can be hashed
in parallel and summed. Fingerprints only identify candidate groups; byte comparison confirms them.
"""

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    expr,
    length,
    lit,
    nvl,
    octet_length,
)

from pricelake.cluster import checkpoint, checkpoint_with_metric
from pricelake.llm.arrays import iter_utf8_bytes
from pricelake.llm.corpus import deduplicate_by_id
from pricelake.operators.joins import broadcast_if_small, skew_join

HASH_PRIME = 2**61 - 1
HASH_BASE = 0x1B873593CC9E2D51
CHUNK_BYTES = 64 * 1024

_CANDIDATE_GROUP_KEYS = ["fingerprint", "n_bytes"]
# Powers are split into two limbs so that sums over a chunk of up to 16 MiB fit in 64 bits.
_LIMB_BITS = 31
_MAX_CHUNK_BYTES = 2**24


def normalized_bytes(text: Column, fold_case: bool = True) -> Column:
    """Convert text to UTF-8 bytes, treating null as empty and optionally lowercasing ASCII."""

    @arrow_udf("binary")
    def lowercase_ascii(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                map(bytes.lower, iter_utf8_bytes(texts)), pa.binary(), size=len(texts)
            )

    return lowercase_ascii(text) if fold_case else nvl(text.cast("binary"), lit(b""))


def _split_into_chunks(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``text`` into ``chunk`` rows with a ``start`` offset. Empty text yields one row."""
    other_columns = [name for name in docs.columns if name != "text"]
    offsets_expr = f"sequence(0, greatest(length(bytes) - 1, 0), {chunk_bytes})"
    struct_expr = f"struct(start, substr(bytes, start + 1, {chunk_bytes}) AS chunk)"
    # Bind the bytes to a lambda argument to read them once; a column would be copied per chunk.
    bytes_expr = "array(CAST(nvl(text, '') AS BINARY))"
    chunks_expr = f"transform({bytes_expr}, bytes -> transform({offsets_expr}, start -> {struct_expr}))[0]"
    return docs.selectExpr(*other_columns, f"inline({chunks_expr})")


def _shifted_hash(
    chunk: Column, start: Column, fold_case: bool, chunk_bytes: int, prime: int
) -> Column:
    """Compute the fingerprint term for a chunk of up to ``chunk_bytes`` at offset ``start``."""

    @arrow_udf("long")
    def hash_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        powers = accumulate(
            repeat(HASH_BASE, chunk_bytes - 1),
            lambda acc, x: acc * x % prime,
            initial=1,
        )
        limbs = np.stack(np.divmod(np.fromiter(powers, np.int64), 1 << _LIMB_BITS))

        def hash_chunk(content: bytes, offset: int) -> int:
            values = np.frombuffer(content.lower() if fold_case else content, np.uint8)
            high, low = (limbs[:, : len(values)] @ values).tolist()
            return ((high << _LIMB_BITS) + low) * pow(HASH_BASE, offset, prime) % prime

        for chunks, offsets in batches:
            yield pa.array(
                list(map(hash_chunk, iter_utf8_bytes(chunks), offsets.to_pylist())),
                pa.int64(),
            )

    return hash_batches(chunk, start)


def compute_fingerprints(
    docs: DataFrame,
    fold_case: bool = True,
    chunk_bytes: int = CHUNK_BYTES,
    prime: int = HASH_PRIME,
) -> DataFrame:
    """Compute ``fingerprint`` and ``n_bytes`` per unique ``doc_id``, independent of chunk size."""
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES:
        raise ValueError(f"A chunk must have between 1 and {_MAX_CHUNK_BYTES} bytes.")
    texts = docs.select("doc_id", "text")
    is_large = nvl(octet_length("text"), lit(0)) > chunk_bytes
    large_doc_chunks = _split_into_chunks(
        texts.filter(is_large), chunk_bytes
    ).repartition("doc_id", "start")
    chunks = _split_into_chunks(texts.filter(~is_large), chunk_bytes).union(
        large_doc_chunks
    )
    chunk_hash = _shifted_hash(
        col("chunk"), col("start"), fold_case, chunk_bytes, prime
    )
    hashed_chunks = chunks.select(
        "doc_id", chunk_hash.alias("term"), length("chunk").alias("length")
    )
    return hashed_chunks.groupBy("doc_id").agg(
        (F.sum(col("term").cast("decimal(20,0)")) % prime)
        .cast("long")
        .alias("fingerprint"),
        F.sum("length").alias("n_bytes"),
    )


def _find_duplicate_groups(fingerprints: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for each group of two or more documents."""
    aggregates = F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    return checkpoint(
        fingerprints.groupBy(*group_keys).agg(*aggregates).filter("group_size > 1")
    )


def _find_chunk_mismatches(chunks: DataFrame) -> DataFrame | None:
    """Compare documents in each candidate group chunk by chunk; return None if all match.

    Chunks are aggregated by content, so each task emits a chunk once regardless of its copy count.
    Where an offset has several variants, each is identified by the smallest ``doc_id`` containing
    it. Two documents in a group are equal if and only if their ``versions`` arrays are equal.
    """
    position_keys = [*_CANDIDATE_GROUP_KEYS, "start"]
    variants = chunks.groupBy(*position_keys, "chunk").agg(
        F.min("doc_id").alias("version")
    )
    mismatches = (
        variants.groupBy(*position_keys)
        .count()
        .filter("count > 1")
        .select(*position_keys)
    )
    mismatches, num_mismatches = checkpoint_with_metric(mismatches, count("*"))
    if not num_mismatches:
        return None
    mismatched_variants = checkpoint(variants.join(mismatches, position_keys))
    sorted_versions = expr(
        "sort_array(collect_list(struct(start, version))).version AS versions"
    )
    return (
        skew_join(chunks, mismatched_variants, [*position_keys, "chunk"])
        .groupBy("doc_id")
        .agg(sorted_versions)
    )


def find_exact_duplicates(
    docs: DataFrame,
    fold_case: bool = True,
    chunk_bytes: int = CHUNK_BYTES,
    prime: int = HASH_PRIME,
) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case if ``fold_case`` is set.

    Returns one row per document with ``doc_id``, ``keep_id`` (the largest id with that text),
    ``group_size``, ``kept`` and ``fingerprint``. Neither ``chunk_bytes`` nor hash collisions affect
    the groups.

    Null text is treated as empty. Null and duplicate ids are handled by ``deduplicate_by_id``.
    Empty input returns no rows.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    fingerprints = checkpoint(compute_fingerprints(docs, fold_case, chunk_bytes, prime))
    group_keys = _CANDIDATE_GROUP_KEYS
    groups = _find_duplicate_groups(fingerprints, group_keys)

    candidates = broadcast_if_small(
        skew_join(fingerprints, groups, group_keys, "left_semi")
    )
    chunks = _split_into_chunks(docs.join(candidates, "doc_id"), chunk_bytes)
    normalized_chunks = chunks.withColumn(
        "chunk", normalized_bytes(col("chunk"), fold_case)
    )
    mismatches = _find_chunk_mismatches(normalized_chunks)
    if mismatches is not None:
        with_versions = fingerprints.join(mismatches, "doc_id", "left")
        fingerprints = checkpoint(
            with_versions.withColumn("versions", nvl("versions", array()))
        )
        group_keys = [*group_keys, "versions"]
        groups = _find_duplicate_groups(fingerprints, group_keys)

    return skew_join(fingerprints, groups, group_keys, "left").selectExpr(
        "doc_id",
        "nvl(keep_id, doc_id) AS keep_id",
        "nvl(group_size, 1) AS group_size",
        "nvl(keep_id, doc_id) = doc_id AS kept",
        "fingerprint",
    )
