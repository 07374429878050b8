import random
from collections import defaultdict

import pytest

from pricelake.llm import queries, queries_sql
from pricelake.llm.corpus import select_kept_documents
from pricelake.llm.exact_dedup import (
    HASH_BASE,
    HASH_PRIME,
    find_exact_duplicates,
    compute_fingerprints,
)
from tests.compare import assert_matches_sql, assert_rows_equal, rows
from tests.llm.samples import CLASHING_NAMES, ascii_lower, generate_random_text

DEDUP_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def brute_force_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[ascii_lower(text)].append(doc_id)
    return [
        (n, max(ids), len(ids), n == max(ids)) for ids in groups.values() for n in ids
    ]


def test_exact_dedup_matches_sql_on_sample_data(spark, data_dir, duck):
    assert_matches_sql(
        queries.exact_dedup(spark, data_dir), duck, queries_sql.EXACT_DUPLICATES_SQL
    )


@pytest.mark.parametrize("chunk_bytes", [1, 7, 4096])
def test_chunked_fingerprint_matches_full_polynomial_hash(documents, chunk_bytes):
    texts = [None, "", "\0", "Seven b", "Çà et là 😀 " * 20]
    expected = [
        (
            n,
            sum(byte * HASH_BASE**i for i, byte in enumerate(data)) % HASH_PRIME,
            len(data),
        )
        for n, data in enumerate(ascii_lower(text).encode() for text in texts)
    ]
    assert_rows_equal(
        compute_fingerprints(documents(enumerate(texts)), chunk_bytes=chunk_bytes),
        expected,
    )


def test_ignores_only_ascii_case_at_any_text_length(documents):
    long_text = generate_random_text(random.Random(1), 60_000)
    texts = [
        None,
        "",
        " ",
        "Abc",
        "aBC",
        "abc ",
        "É",
        "é",
        "a\0",
        "a",
        long_text,
        long_text.upper(),
    ]
    texts += [f"{long_text}x", f"{long_text}y"]
    assert_rows_equal(
        find_exact_duplicates(documents(enumerate(texts))).select(*DEDUP_COLUMNS),
        brute_force_exact_dedup(texts),
    )


def test_fingerprint_collisions_are_resolved_by_comparing_chunks(documents):
    rng = random.Random(2)
    texts = ["".join(rng.choices("aAb", k=rng.choice([0, 5, 6]))) for _ in range(300)]
    actual = find_exact_duplicates(documents(enumerate(texts)), chunk_bytes=2, prime=5)
    assert_rows_equal(actual.select(*DEDUP_COLUMNS), brute_force_exact_dedup(texts))


def test_handles_skewed_duplicate_group(spark, as_if_large):
    text_expr = "if(id % 3 = 0, 'hot', string(id)) AS text"
    docs = spark.range(30_000).selectExpr("id AS doc_id", text_expr)
    texts = [str(n) if n % 3 else "hot" for n in range(30_000)]
    assert_rows_equal(
        find_exact_duplicates(docs).select(*DEDUP_COLUMNS),
        brute_force_exact_dedup(texts),
    )


def test_case_sensitive_dedup_with_null_and_duplicate_ids(documents):
    docs = documents(
        [(None, "a"), (1, "a"), (1, "a"), (2, "A"), (3, "0"), (3, "a"), (3, "a")]
    )
    actual = find_exact_duplicates(docs, fold_case=False)
    assert rows(actual, *DEDUP_COLUMNS) == [
        (1, 3, 2, False),
        (2, 2, 1, True),
        (3, 3, 2, True),
    ]
    assert rows(select_kept_documents(docs, actual)) == [
        (doc_id, text, None, None, None, *CLASHING_NAMES)
        for doc_id, text in [(2, "A"), (3, "a")]
    ]


def test_empty_input_returns_no_rows(documents):
    assert rows(find_exact_duplicates(documents([]))) == []
