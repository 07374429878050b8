import math
from collections import Counter

import numpy as np
import pytest

from pricelake.llm import queries, tiles
from pricelake.llm.embedding_dedup import find_embedding_duplicates
from pricelake.llm.product_codes import CapFilters, normalize_rows
from tests.compare import assert_rows_equal, rows
from tests.llm.samples import find_connected_components, with_clashing_columns
from tests.samples import INF, NAN

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_embedding_dedup(vectors, labels):
    unit_vectors = normalize_rows(np.array(vectors))
    labels = np.array(labels)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    edges = np.argwhere(np.triu(adjacency, 1)).tolist()
    degrees = Counter(node for edge in edges for node in edge)
    components = find_connected_components(range(len(unit_vectors)), edges)
    return [
        (n, degrees[n], component_id, n == component_id)
        for n, component_id in components.items()
    ]


def test_embedding_dedup_matches_brute_force_on_sample_data(spark, data_dir, duck):
    _, vectors, labels = zip(*duck.sql("FROM embeddings ORDER BY vec_id").fetchall())
    assert_rows_equal(
        queries.embedding_dedup(spark, data_dir),
        brute_force_embedding_dedup(vectors, labels),
    )


@pytest.mark.parametrize("block_vectors", [16, 512])
def test_near_threshold_clusters_and_exact_duplicates_match_brute_force(
    table, block_vectors
):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 64))[np.minimum(rng.integers(0, 90, 500), 59)]
    vectors = centroids + rng.normal(size=centroids.shape) * rng.uniform(
        0.05, 0.2, (500, 1)
    )
    vectors = np.vstack(
        [vectors, vectors[:20], np.repeat(vectors[:1], 200, axis=0)]
    ).tolist()
    labels = rng.integers(0, 2, len(vectors)).tolist()
    input_df = table(VECTOR_SCHEMA, zip(range(len(vectors)), vectors, labels))
    actual = find_embedding_duplicates(input_df, block_vectors=block_vectors)
    assert_rows_equal(actual, brute_force_embedding_dedup(vectors, labels))


@pytest.fixture
def tiled_rows(monkeypatch):
    """Record the input row count of each call to `compare_in_tiles`."""
    row_counts = []
    compare_in_tiles = tiles.compare_in_tiles

    def compare_in_tiles_spy(tiled_df, *args):
        row_counts.append(tiled_df.count())
        return compare_in_tiles(tiled_df, *args)

    monkeypatch.setattr(tiles, "compare_in_tiles", compare_in_tiles_spy)
    return row_counts


def test_cluster_with_dense_core_and_outliers_matches_brute_force(table, as_if_large):
    rng = np.random.default_rng(4)
    noise = rng.normal(size=(700, 64)) * rng.uniform(0.02, 0.22, (700, 1))
    vectors = rng.normal(size=64) + noise
    vectors = np.vstack([vectors, vectors[:50], 3 * vectors[:9]]).tolist()
    labels = rng.integers(0, 2, len(vectors)).tolist()
    input_df = table(VECTOR_SCHEMA, zip(range(len(vectors)), vectors, labels))
    assert_rows_equal(
        find_embedding_duplicates(input_df, block_vectors=64),
        brute_force_embedding_dedup(vectors, labels),
    )


def test_dense_cluster_skips_pairwise_comparison(table, tiled_rows):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=64) + 0.04 * rng.normal(size=(3000, 64))
    input_df = table(
        VECTOR_SCHEMA, [(n, vector, 1) for n, vector in enumerate(vectors.tolist())]
    )
    assert_rows_equal(
        find_embedding_duplicates(input_df), [(n, 2999, 0, n == 0) for n in range(3000)]
    )
    assert tiled_rows == [0]


def test_bucket_tiles_are_independent_of_stripe_size(table):
    schema = "id long, bucket long, bucket_size long, block long, seeks boolean"
    members = table(schema, [(n, 7, 40, n // 4, n < 8) for n in range(40)])
    block_pairs = [(low, high) for low in (0, 1) for high in range(low, 10)]
    expected = [
        (n, n // 4, *tile) for tile in block_pairs for n in range(40) if n // 4 in tile
    ]
    for stripe_size in (6, 1000):
        assert_rows_equal(tiles.bucket_tiles(members, stripe_size), expected)


def test_invalid_or_mismatched_vectors_have_no_duplicates(table):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [INF, 1.0]] * 2
    unmatched_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    unmatched_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    unmatched_rows += [(23, [-1.0, -2.0], 1)]
    duplicate_rows = [
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-310, 2e-310], 1),
    ]
    input_df = table(
        VECTOR_SCHEMA,
        [*unmatched_rows, *duplicate_rows, duplicate_rows[0], (None, [1.0, 2.0], 1)],
    )
    expected = [(n, 0, n, True) for n, *_ in unmatched_rows] + [
        (n, 2, 30, n == 30) for n, *_ in duplicate_rows
    ]
    assert_rows_equal(
        find_embedding_duplicates(with_clashing_columns(input_df)), expected
    )


def test_empty_input_returns_no_rows(table):
    assert rows(find_embedding_duplicates(table(VECTOR_SCHEMA, []))) == []


def test_filter_decoding_matches_exhaustive_search():
    filters = CapFilters(10, 0.9, 0.1, block_words=12)
    vectors = normalize_rows(np.random.default_rng(2).normal(size=(50, 10)))
    all_scores = [
        (a[:, :, None, None] + b[:, None, :, None] + c[:, None, None, :]).reshape(
            len(vectors), -1
        )
        for a, b, c in filters.block_scores(vectors)
    ]
    expected = np.argwhere(np.hstack(all_scores) >= filters.height).tolist()
    assert sorted(map(list, zip(*filters.passed(vectors)))) == expected


@pytest.mark.parametrize("dimension", [3, 64, 384])
def test_filters_are_selective_with_high_recall_at_threshold(dimension):
    filters = CapFilters(dimension, 0.98, 1e-3, block_words=256)
    bases = np.linalg.qr(np.random.default_rng(3).normal(size=(1000, dimension, 2))).Q
    left = bases[..., 0]
    right = bases @ [0.98, math.sqrt(1 - 0.98**2)]
    left_hits, right_hits = (
        set(zip(*filters.passed(vectors))) for vectors in (left, right)
    )
    assert len({row for row, _ in left_hits & right_hits}) >= 995
    assert len(left_hits) < 100 * len(bases)
