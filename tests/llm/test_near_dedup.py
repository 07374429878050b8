import math
import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from pricelake.llm import queries, queries_sql, tiles
from pricelake.llm.components import connected_components
from pricelake.llm.minhash import BATCH_HASHES, MinHashScheme, posterior_at_least
from pricelake.llm.near_dedup import near_duplicates
from pricelake.llm.prefix_filter import build_prefix_buckets
from tests.compare import assert_matches_sql, assert_rows_equal, rows
from tests.llm.samples import (
    apply_random_edits,
    generate_random_text,
    find_connected_components,
    words_of,
)


def shingles(text):
    words = words_of(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_dedup(texts, threshold_pct):
    sets = dict(enumerate(map(shingles, texts)))
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    return [
        (n, len(sets[n]), c, n == c)
        for n, c in find_connected_components(sets, edges).items()
    ]


def test_near_dedup_matches_sql_on_sample_data(spark, data_dir, duck):
    assert_matches_sql(
        queries.near_dedup(spark, data_dir), duck, queries_sql.NEAR_DUPLICATES_SQL
    )


@pytest.mark.parametrize("block_documents", [7, 768])
def test_sparse_clusters_chains_and_shared_passages_match_brute_force(
    documents, block_documents
):
    rng = random.Random(3)
    original = generate_random_text(rng, 200)
    passage = generate_random_text(rng, 80)
    chain = [generate_random_text(rng, 150)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        apply_random_edits(rng, original, rng.randrange(1, 6)) for _ in range(150)
    ] + chain
    texts += [
        f"{passage} {generate_random_text(rng, rng.randrange(3, 30))}"
        for _ in range(60)
    ]
    rng.shuffle(texts)
    actual = near_duplicates(
        documents(enumerate(texts)), 0.85, block_documents=block_documents
    )
    assert_rows_equal(actual, brute_force_near_dedup(texts, 85))


def test_edge_case_texts_and_threshold_boundary_match_brute_force(documents):
    def make_numbered_text(prefix, num_words):
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    rng = random.Random(4)
    long_text = generate_random_text(rng, 60_000)
    texts = [
        None,
        "",
        " \t\n",
        "",
        "a B",
        "A\x0bb",
        "a b c",
        "a\xa0b",
        "É",
        "é",
        "z " * 50,
    ]
    texts += ["z z z z z"]
    texts += [
        make_numbered_text("p", 21),
        make_numbered_text("p", 24),
        make_numbered_text("q", 20),
        make_numbered_text("q", 23),
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 500),
        long_text[:200_000] + generate_random_text(rng, 20_000),
    ]
    docs = documents([*enumerate(texts), (None, "a b"), (4, "a B")])
    assert_rows_equal(near_duplicates(docs, 0.85), brute_force_near_dedup(texts, 85))


def test_large_near_duplicate_cluster_is_resolved_in_first_pass(documents, monkeypatch):
    monkeypatch.delattr(tiles, "bucket_tiles")
    rng = random.Random(5)
    original = generate_random_text(rng, 120)
    texts = [apply_random_edits(rng, original, 2) for _ in range(6000)]
    texts[4321] = original
    actual = near_duplicates(documents(enumerate(texts)), block_documents=50)
    assert rows(actual.groupBy("component_id").count()) == [(0, 6000)]


@pytest.mark.parametrize("kind", ["common passage", "distant variants"])
def test_overlapping_non_duplicates_avoid_all_pairs_comparison(
    documents, monkeypatch, kind
):
    rng = random.Random(8)
    row_counts = []
    bucket_tiles = tiles.bucket_tiles
    base_text = generate_random_text(rng, 100)
    if kind == "common passage":
        texts = [f"{base_text} {generate_random_text(rng, 25)}" for _ in range(3000)]
    else:
        texts = [apply_random_edits(rng, base_text, 4) for _ in range(3000)]
    texts += [f"{text} more" for text in texts[:50]]

    def bucket_tiles_spy(members):
        tiled_df = bucket_tiles(members)
        row_counts.append(tiled_df.count())
        return tiled_df

    monkeypatch.setattr(tiles, "bucket_tiles", bucket_tiles_spy)
    docs = documents(enumerate(texts))
    actual = rows(near_duplicates(docs, 0.85, block_documents=30))
    assert sum(row_counts) < len(texts)
    assert actual == rows(near_duplicates(docs, 0.85, block_documents=len(texts)))


def test_similar_sets_always_share_a_prefix_bucket(table):
    rng = random.Random(9)
    sets = [set(rng.sample(range(12), rng.randrange(1, 11))) for _ in range(300)]
    input_df = table("id long, elements array<long>", enumerate(map(sorted, sets)))
    buckets = defaultdict(set)
    for set_id, bucket in rows(build_prefix_buckets(input_df, 0.7)):
        buckets[set_id].add(bucket)
    for (m, a), (n, b) in combinations(enumerate(sets), 2):
        assert buckets[m] & buckets[n] or 10 * len(a & b) < 7 * len(a | b)


@pytest.mark.parametrize("texts", [[], [None], ["alone"]])
def test_handles_empty_and_single_document_input(documents, texts):
    assert_rows_equal(
        near_duplicates(documents(enumerate(texts))), brute_force_near_dedup(texts, 80)
    )


def test_posterior_matches_normalized_likelihood_tail():
    grid = (np.arange(100_000) + 0.5) / 100_000
    likelihood = grid**24 * (1 - grid) ** 8
    tail = likelihood[grid > 0.8].sum() / likelihood.sum()
    assert posterior_at_least(0.8, 24, 32) == pytest.approx(tail)


@pytest.mark.parametrize("threshold", [0.5, 0.85, 1.0])
def test_banding_and_pruning_stay_within_false_negative_bound(threshold):
    scheme = MinHashScheme(threshold, 1e-3)
    miss_probability = (1 - threshold**scheme.rows) ** scheme.bands
    for num_batches, min_matches in enumerate(scheme.least_matches, 1):
        n = num_batches * BATCH_HASHES
        for matches in range(min_matches):
            miss_probability += (
                math.comb(n, matches)
                * threshold**matches
                * (1 - threshold) ** (n - matches)
            )
    assert miss_probability <= 1e-3


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    scheme = MinHashScheme(0.85, 1e-4)
    rng = np.random.default_rng(6)
    base_hashes = rng.integers(0, 2**64, 200, np.uint64)
    subsets = [
        rng.choice(base_hashes, size, replace=False)
        for size in [170] * 500 + [110] * 500
    ]
    signatures = np.array(
        [scheme.signature(subset) for subset in [base_hashes, *subsets]]
    )
    assert scheme.survivors(signatures, 0, np.arange(1, 1001)).tolist() == list(
        range(1, 501)
    )


def test_connected_components_with_chains_hubs_self_loops_and_duplicate_edges(
    table, as_if_large
):
    chain = random.Random(7).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *pairwise(range(100, 200)),
        (300, 300),
        (-1, 400),
        (400, -1),
    ]
    edges += [(20_000, leaf) for leaf in range(1000, 9000)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(table("a long, b long", [*edges, (None, 5)]))
    assert_rows_equal(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )
