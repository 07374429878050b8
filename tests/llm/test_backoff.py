import math
import random
from collections import Counter
from dataclasses import replace

import pytest

from pricelake.llm import count_tables, queries, queries_sql
from pricelake.llm.backoff import compute_backoff_scores, count_ngrams
from tests.compare import assert_matches_sql, assert_rows_equal, rows
from tests.llm.samples import generate_random_text, words_of


def compute_backoff_score(text, corpus, order):
    counts = Counter()
    for words in map(words_of, corpus):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))

    def score_ngram(ngram):
        if not ngram:
            return 1 / (counts[()] + 1), 0
        if counts[ngram]:
            return counts[ngram] / counts[ngram[:-1]], len(ngram)
        score, length = score_ngram(ngram[1:])
        return 0.4 * score, length

    words = words_of(text)
    word_scores = [
        score_ngram(tuple(words[max(i - order, 0) : i]))
        for i in range(1, len(words) + 1)
    ]
    log_score = sum(math.log10(score) for score, _ in word_scores)
    matches = Counter(n for _, n in word_scores)
    perplexity = 10 ** (-log_score / len(words)) if words else None
    return (
        len(words),
        float(log_score),
        perplexity,
        [matches[n] for n in range(order + 1)],
    )


def test_backoff_scores_match_sql_on_sample_data(spark, data_dir, duck):
    actual = queries.backoff_perplexity(spark, data_dir)
    assert_matches_sql(actual, duck, queries_sql.BACKOFF_SCORES_SQL)


def test_score_from_stored_counts_matches_manual_calculation(
    spark, documents, tmp_path
):
    counts = count_ngrams(
        documents(enumerate(["the cat sat", "The cat ran", "a dog sat down"]))
    )
    counts.table.write.parquet(f"{tmp_path}/counts")
    stored_counts = replace(counts, table=spark.read.parquet(f"{tmp_path}/counts"))
    word_scores = [2 / 10, 2 / 2, 1 / 2, 0.4 * 1 / 2, 0.4**2 * 1 / 10, 0.4**3 / 11]
    log_score = math.log10(math.prod(word_scores))
    actual = compute_backoff_scores(
        documents([(1, "the cat sat down a hill")]), stored_counts
    )
    assert_rows_equal(actual, [(1, 6, log_score, 10 ** (-log_score / 6), [1, 2, 2, 1])])


@pytest.mark.parametrize(("order", "block_bytes"), [(1, 10**6), (3, 5_000), (5, 10**6)])
def test_leave_one_out_scores_match_reference(documents, order, block_bytes):
    rng = random.Random(order)
    texts = [
        generate_random_text(rng, rng.randrange(40), vocabulary=12) for _ in range(12)
    ]
    texts += [None, "", " \n", "W1", "unheard of", texts[0]]
    texts += ["w1 " * 5000, generate_random_text(rng, 20_000, 30)]
    docs = documents([*enumerate(texts), (0, texts[0]), (None, "unheard of")])
    expected = [
        (n, *compute_backoff_score(t, texts[:n] + texts[n + 1 :], order))
        for n, t in enumerate(texts)
    ]
    assert_rows_equal(
        compute_backoff_scores(docs, order=order, block_bytes=block_bytes), expected
    )


def test_scores_are_independent_of_block_grouping(documents, monkeypatch):
    monkeypatch.setattr(count_tables, "FAN_OUT", 4)
    rng = random.Random(6)
    texts = [generate_random_text(rng, 60, vocabulary=15) for _ in range(40)]
    docs = documents(enumerate(texts))
    expected = [
        (n, *compute_backoff_score(t, texts[:n] + texts[n + 1 :], 3))
        for n, t in enumerate(texts)
    ]
    assert_rows_equal(compute_backoff_scores(docs, block_bytes=300), expected)

    expected = [
        (n, *compute_backoff_score(text, texts[:30], 3)) for n, text in enumerate(texts)
    ]
    for counting_bytes, scoring_bytes in [(200, 10**6), (10**6, 200)]:
        counts = count_ngrams(docs.filter("doc_id < 30"), block_bytes=counting_bytes)
        assert_rows_equal(
            compute_backoff_scores(docs, counts, block_bytes=scoring_bytes), expected
        )


def test_handles_empty_input_and_empty_counts(documents):
    assert rows(compute_backoff_scores(documents([]))) == []
    actual = compute_backoff_scores(
        documents([(1, "a b")]), count_ngrams(documents([]))
    )
    assert_rows_equal(actual, [(1, *compute_backoff_score("a b", [], 3))])
