"""Near-duplicate detection using MinHash LSH, Bayesian pruning and exact verification.

Similar pairs are found in two passes over bounded tiles (see ``tiles``), skipping pairs that are
already connected. The first pass compares each block with itself and its anchors, which resolves
small groups and merges any number of near-identical texts in linear time. The second processes
every bucket that still spans multiple blocks and components, so no candidate is skipped. Buckets
larger than a block are first split by their members' rarest shingles (see ``prefix_filter``). Only
texts with pairwise similarity just below the threshold need quadratic work, in many small tasks.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, zeroifnull

from pricelake.cluster import checkpoint, checkpoint_narrow
from pricelake.llm import tiles
from pricelake.llm.arrays import iter_utf8_bytes, merge_labels, split_words
from pricelake.llm.components import connected_components, with_component
from pricelake.llm.corpus import deduplicate_by_id, filter_by_ids
from pricelake.llm.minhash import (
    SIGNATURE_HASHES,
    MinHashScheme,
    exact_shingle_sets,
    shingle_hashes,
)
from pricelake.llm.prefix_filter import build_prefix_buckets
from pricelake.operators.joins import skew_join

# Shingles per unit of block capacity. Every document counts as at least one unit.
_SHINGLES_PER_WEIGHT_UNIT = 512


def _sketch(text: Column, scheme: MinHashScheme, width: int) -> Column:
    """Compute a text's distinct shingle count and its LSH bucket for each band."""

    @arrow_udf("n_shingles long, buckets array<long>")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        sizes = np.zeros(len(texts), np.int64)
        signatures = np.zeros((len(texts), SIGNATURE_HASHES), np.uint32)
        for row, content in enumerate(iter_utf8_bytes(texts)):
            shingles = shingle_hashes(split_words(content), width)
            sizes[row], signatures[row] = len(shingles), scheme.signature(shingles)
        buckets = pa.array(list(scheme.band_keys(signatures)), pa.list_(pa.int64()))
        return pa.StructArray.from_arrays(
            [pa.array(sizes), buckets], ["n_shingles", "buckets"]
        )

    return sketch_udf(text)


def _shingles(text: Column, width: int) -> Column:
    @arrow_udf("array<long>")
    def shingles_udf(texts: pa.Array) -> pa.Array:
        hashes = (
            shingle_hashes(split_words(content), width)
            for content in iter_utf8_bytes(texts)
        )
        return pa.array(
            [doc_hashes.view(np.int64) for doc_hashes in hashes], pa.list_(pa.int64())
        )

    return shingles_udf(text)


def _make_tile_linker(
    scheme: MinHashScheme, width: int, threshold: float
) -> tiles.TileComparison:
    """Build a function that compares a tile's candidates and emits an edge per merged component."""
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )

    def link_tile(tile: pa.Table, candidate_starts: np.ndarray) -> pa.Table:
        texts = [split_words(content) for content in iter_utf8_bytes(tile["text"])]
        signatures = np.array(
            [scheme.signature(shingle_hashes(words, width)) for words in texts]
        )
        buckets = scheme.band_keys(signatures)
        shingle_sets = exact_shingle_sets(texts, width)
        initial_labels = tile["component"].to_numpy()
        labels = initial_labels.copy()
        for row, start in enumerate(candidate_starts):
            unconnected = start + np.flatnonzero(labels[start:] != labels[row])
            candidates = unconnected[(buckets[unconnected] == buckets[row]).any(axis=1)]
            unpruned = scheme.survivors(signatures, row, candidates)
            if len(unpruned):
                overlap = shingle_sets.overlaps(row, unpruned)
                union_size = (
                    shingle_sets.sizes[row] + shingle_sets.sizes[unpruned] - overlap
                )
                merge_labels(
                    labels,
                    row,
                    unpruned[denominator * overlap >= numerator * union_size],
                )
        edges = np.unique(
            np.stack([initial_labels, labels])[:, initial_labels != labels], axis=1
        )
        return pa.table({"id": edges[0], "component": edges[1]})

    return link_tile


def _build_intra_block_tiles(blocks: DataFrame) -> DataFrame:
    """Build one tile per block, containing the block's documents and their anchors."""
    members = blocks.selectExpr("explode(array(id, anchor)) AS id", "block").distinct()
    return members.selectExpr("*", "block AS low", "block AS high", "id AS component")


def _find_unresolved_members(
    shared_buckets: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return the members of buckets that span multiple blocks and multiple components.

    Members of a bucket's largest component need not be compared with each other, so ``seeks`` is
    true only for the other members.
    """
    joined = shared_buckets.join(assignments, "id")
    members = checkpoint_narrow(joined.select("id", "bucket", "block", "component"))
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("size"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.sum("size").alias("bucket_size"),
        expr("max_by(component, struct(size, component)) AS largest"),
        expr("count(*) > 1 AND min(low) < max(high) AS is_open"),
    )
    unresolved = skew_join(
        members, checkpoint_narrow(bucket_stats.filter("is_open")), ["bucket"]
    )
    flagged = unresolved.selectExpr(
        "id", "bucket", "bucket_size", "component != largest AS seeks"
    )
    return checkpoint_narrow(flagged)


def _flag_oversized_buckets(members: DataFrame, max_bucket_size: int) -> DataFrame:
    """Flag oversized buckets and any that share a member with one, as those fan out as widely."""
    member_ids = members.filter(col("bucket_size") > max_bucket_size).select("id")
    buckets = members.join(member_ids, "id", "left_semi").selectExpr(
        "bucket", "true AS is_crowded"
    )
    flagged = skew_join(
        members, checkpoint_narrow(buckets.distinct()), ["bucket"], "left"
    )
    return checkpoint_narrow(flagged.fillna({"is_crowded": False}))


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_probability: float = 1e-4,
    block_documents: int = 768,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its connected component) and ``kept``. Every match is verified on the full shingle sets, and
    a true match is missed with probability at most ``miss_probability``. ``block_documents`` bounds
    memory per task and does not affect the result.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words yields one shingle. A null or blank text has none and never matches.
    Null and duplicate ids are handled by ``deduplicate_by_id``. Empty input returns no rows.
    """
    scheme = MinHashScheme(threshold, miss_probability)
    docs = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    sketch = _sketch(col("text"), scheme, shingle_words).alias("sketch")
    sketches = checkpoint(
        docs.select("doc_id", sketch).selectExpr("doc_id AS id", "sketch.*")
    )
    members = sketches.filter("n_shingles > 0").selectExpr(
        "id", "explode(buckets) AS bucket"
    )
    shared_buckets = tiles.filter_shared_buckets(members)

    weights = sketches.selectExpr(
        "id", f"greatest(n_shingles, {_SHINGLES_PER_WEIGHT_UNIT}) AS weight"
    )
    block_weight = block_documents * _SHINGLES_PER_WEIGHT_UNIT
    blocks = tiles.with_block(
        tiles.assign_anchors(shared_buckets).join(weights, "id"),
        ["anchor"],
        block_weight,
    )
    texts = checkpoint(filter_by_ids(docs, blocks.select("id")).toDF("id", "text"))
    link_tile = _make_tile_linker(scheme, shingle_words, threshold)

    def find_edges(tiled: DataFrame) -> DataFrame:
        return tiles.compare_in_tiles(
            tiled.join(texts, "id"), link_tile, "id long, component long"
        )

    components = connected_components(find_edges(_build_intra_block_tiles(blocks)))
    assignments = checkpoint_narrow(with_component(blocks, components))
    unresolved = _find_unresolved_members(shared_buckets, assignments)
    largest_bucket_size = unresolved.agg(zeroifnull(F.max("bucket_size"))).first()[0]
    if largest_bucket_size > block_documents:
        flagged = _flag_oversized_buckets(unresolved, block_documents)
        flagged_texts = texts.join(flagged.filter("is_crowded"), "id", "left_semi")
        sets = flagged_texts.select(
            "id", _shingles(col("text"), shingle_words).alias("elements")
        )
        rebucketed = _find_unresolved_members(
            build_prefix_buckets(sets, threshold), assignments
        )
        unresolved = (
            flagged.filter("NOT is_crowded")
            .select(*rebucketed.columns)
            .union(rebucketed)
        )
    if largest_bucket_size:
        unresolved_docs = assignments.drop("block").join(unresolved, "id", "left_semi")
        regrouped = tiles.with_block(
            unresolved_docs, ["anchor", "component"], block_weight
        )
        tiled = tiles.bucket_tiles(unresolved.join(regrouped, "id"))
        new_edges = find_edges(tiled.join(regrouped.select("id", "component"), "id"))
        components = connected_components(components.union(new_edges))
    return with_component(sketches, components).selectExpr(
        "id AS doc_id",
        "n_shingles",
        "component AS component_id",
        "id = component AS kept",
    )
