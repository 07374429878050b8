"""Find near-duplicate embeddings with a spherical-cap filter join and exact cosine verification.

Identical vectors are collapsed into one row with a count. For dense candidate groups, edges between
close members are inferred in bulk (see ``cliques``). All other candidates are compared in
bounded-size tiles (see ``tiles``), which return degrees and a spanning forest rather than pairs.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, lit

from pricelake.cluster import checkpoint, checkpoint_narrow
from pricelake.llm import tiles
from pricelake.llm.arrays import PackedSets, merge_labels
from pricelake.llm.cliques import find_central_cliques
from pricelake.llm.components import connected_components, with_component
from pricelake.llm.corpus import deduplicate_by_id
from pricelake.llm.product_codes import CapFilters, choose_codebook_size, normalize_rows
from pricelake.operators.joins import broadcast_if_small, join_lookup, skew_join

# For smaller anchor groups, pairwise comparison is cheaper than centroid-based clique detection.
_MIN_ANCHOR_GROUP_SIZE = 128

_IS_COMPARABLE = """
    label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> abs(x) < CAST('inf' AS DOUBLE))"""


def _unit_vectors_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and float64 unit vectors for each distinct vector dimension."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        values = vectors.take(rows).flatten().to_numpy().astype(np.float64)
        yield rows, normalize_rows(values.reshape(-1, dimension))


def _matching_filter_ids(embedding: Column, *filter_args: float) -> Column:
    """Return the ids of the filters a vector matches, using ``CapFilters`` with ``filter_args``."""

    @arrow_udf("array<long>")
    def match_filters(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filters = None
        for vectors in batches:
            ids_by_row = np.empty(len(vectors), object)
            for rows, unit_vectors in _unit_vectors_by_dimension(vectors):
                if filters is None or filters.dimension != unit_vectors.shape[1]:
                    filters = CapFilters(unit_vectors.shape[1], *filter_args)
                for row, filter_ids in zip(rows, filters.lists(unit_vectors)):
                    ids_by_row[row] = filter_ids
            yield pa.array(ids_by_row, pa.list_(pa.int64()))

    return match_filters(embedding)


def _normalize_embedding(embedding: Column) -> Column:
    @arrow_udf("array<double>")
    def normalize(vectors: pa.Array) -> pa.Array:
        normalized = np.empty(len(vectors), object)
        for rows, unit_vectors in _unit_vectors_by_dimension(vectors):
            for row, values in zip(rows, unit_vectors):
                normalized[row] = values
        return pa.array(normalized, pa.list_(pa.float64()))

    return normalize(embedding)


def _find_cliques(
    anchored: DataFrame, unique_vectors: DataFrame, threshold: float
) -> DataFrame:
    """Run ``find_central_cliques`` on large groups of vectors that share an anchor."""
    large_groups = (
        anchored.groupBy("anchor").count().where(col("count") >= _MIN_ANCHOR_GROUP_SIZE)
    )
    candidates = broadcast_if_small(
        join_lookup(anchored, large_groups, ["anchor"], "left_semi")
    )
    members = unique_vectors.join(candidates, "id").select(
        "id",
        col("anchor").alias("crowd"),
        _normalize_embedding(col("embedding")).alias("unit"),
        "copies",
    )
    return checkpoint_narrow(find_central_cliques(checkpoint(members), threshold))


def _with_probe_flag(members: DataFrame) -> DataFrame:
    """Flag rows outside each bucket's largest clique as probes; pairs within it need no check."""
    clique_sizes = (
        members.where("clique IS NOT NULL").groupBy("bucket", "clique").count()
    )
    largest_clique = expr("max_by(clique, struct(count, clique)) AS largest")
    with_largest = join_lookup(
        members, clique_sizes.groupBy("bucket").agg(largest_clique), ["bucket"], "left"
    )
    return with_largest.withColumn("seeks", expr("(clique = largest) IS NOT TRUE"))


def _make_tile_linker(threshold: float) -> tiles.TileComparison:
    """Build a tile comparator that returns each matched vector's degree and smallest reachable id.

    Edges within a clique are skipped because their count is derived from the clique size.
    """

    def compare_tile(tile: pa.Table, candidate_starts: np.ndarray) -> pa.Table:
        is_similar = np.zeros((len(tile), len(tile)), bool)
        for rows, unit_vectors in _unit_vectors_by_dimension(
            tile["embedding"].combine_chunks()
        ):
            is_similar[np.ix_(rows, rows)] = unit_vectors @ unit_vectors.T >= threshold
        clique_ids = pc.coalesce(tile["clique"], tile["id"]).to_numpy()
        is_similar &= clique_ids[:, None] != clique_ids
        buckets = tile["buckets"].combine_chunks()
        bucket_codes = pd.factorize(buckets.flatten().to_numpy())[0]
        bucket_sets = PackedSets(bucket_codes, buckets.value_lengths().to_numpy())
        copies = tile["copies"].to_numpy()
        component_ids = tile["id"].to_numpy().copy()
        degrees = np.zeros(len(tile), np.int64)
        for row, start in enumerate(candidate_starts):
            candidates = start + np.flatnonzero(is_similar[row, start:])
            if len(candidates):
                neighbors = candidates[bucket_sets.meets(row, candidates)]
                degrees[row] += copies[neighbors].sum()
                degrees[neighbors] += copies[row]
                merge_labels(component_ids, row, neighbors)
        return pa.table(
            {"id": tile["id"], "reached": component_ids, "links": degrees}
        ).filter(degrees > 0)

    return compare_tile


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    miss_probability: float = 1e-4,
    codebook_size: int | None = None,
    block_vectors: int = 512,
) -> DataFrame:
    """Link rows with the same ``label`` and ``embedding`` cosine similarity >= ``threshold``.

    Returns one row per vector with ``vec_id``, ``n_links`` (direct neighbors), ``component_id``
    (smallest reachable id) and ``kept``. Pairs below the threshold are never linked; a pair above
    it is missed with probability at most about ``miss_probability``. Each product code has
    ``codebook_size ** 3`` filters. The default grows with the row count; thresholds under 0.9 need
    fewer filters. ``block_vectors`` bounds per-task memory and does not affect the result.

    Rows with a null label, or a vector that is null, empty, zero or has a null or non-finite
    element, are never linked; nor are vectors of different dimensions. Null and duplicate ids are
    handled by ``deduplicate_by_id``. Empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "The threshold and the miss probability must lie between 0 and 1."
        )
    df = vectors.select(col("vec_id").cast("long"), "label", "embedding")
    df = deduplicate_by_id(df, "vec_id", "embedding")
    codebook_size = codebook_size or choose_codebook_size(df.count())
    dedup_keys = ["label", "embedding"]
    aggregates = F.min("vec_id").alias("id"), count("*").alias("copies")
    filter_ids = _matching_filter_ids(
        col("embedding"), threshold, miss_probability, codebook_size
    )
    with_filter_ids = (
        df.where(_IS_COMPARABLE)
        .groupBy(*dedup_keys)
        .agg(*aggregates)
        .withColumn("passed", filter_ids)
    )
    buckets_expr = "transform(passed, filter -> xxhash64(label, size(embedding), filter)) AS buckets"
    unique_vectors = checkpoint(
        with_filter_ids.selectExpr(*dedup_keys, "id", "copies", buckets_expr)
    )

    shared_buckets = tiles.filter_shared_buckets(
        unique_vectors.selectExpr("id", "explode(buckets) AS bucket")
    )
    anchored = checkpoint_narrow(tiles.assign_anchors(shared_buckets))
    cliques = _find_cliques(anchored, unique_vectors, threshold)
    clique_members = cliques.select("id", "clique")
    unique_vectors = unique_vectors.join(cliques, "id", "left")
    weighted = anchored.join(clique_members, "id", "left").withColumn("weight", lit(1))
    blocks = tiles.with_block(weighted, ["clique", "anchor"], block_vectors)
    tile_assignments = tiles.bucket_tiles(
        _with_probe_flag(shared_buckets.join(blocks, "id"))
    )
    compare_tile = _make_tile_linker(threshold)
    schema = "id long, reached long, links long"
    matches = checkpoint(
        tiles.compare_in_tiles(
            tile_assignments.join(unique_vectors, "id"), compare_tile, schema
        )
    )

    components = connected_components(
        matches.select("id", "reached").union(clique_members)
    )
    degrees = matches.groupBy("id").agg(F.sum("links").alias("links"))
    results = with_component(unique_vectors, components).join(degrees, "id", "left")
    degree_expr = "nvl(clique_copies, copies) - 1 + nvl(links, 0) AS links"
    results = results.selectExpr(*dedup_keys, "component", degree_expr)
    return skew_join(df, checkpoint(results), dedup_keys, "left").selectExpr(
        "vec_id",
        "nvl(links, 0) AS n_links",
        "nvl(component, vec_id) AS component_id",
        "nvl(component, vec_id) = vec_id AS kept",
    )
