import math
import random
from collections import defaultdict

import pytest

from pricelake.llm import queries, recipe
from pricelake.llm.mixing import named_weights, plan_mix, repeat_documents
from tests.compare import get_physical_plan, records, rows
from tests.llm.samples import CLASHING_NAMES, words_of


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = {}
    remaining_budget = 1.5 * sum(sizes.values())
    for source in sorted(sizes, key=lambda source: sizes[source] / weights[source]):
        targets[source] = min(
            2 * sizes[source],
            remaining_budget * weights[source] / sum(weights.values()),
        )
        remaining_budget -= targets[source]
        del weights[source]
    return targets


def validate_plan_by_source(plan, input_rows):
    """Check the plan's sizes, targets and copy counts, and return its rows grouped by source."""
    by_source = defaultdict(list)
    by_doc_id = {row["doc_id"]: row for row in records(plan)}
    assert len(by_doc_id) == len(input_rows)
    for doc_id, text, _, source in input_rows:
        assert by_doc_id[doc_id]["size"] == len(words_of(text))
        by_source[source].append(by_doc_id[doc_id])
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row["source_size"] == sizes[source] and 0 <= row["copies"] <= 2
            for row in source_rows
        )
        assert [row["target"] for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        sampled_words = sum(row["copies"] * row["size"] for row in source_rows)
        assert (
            abs(sampled_words - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )
    return by_source


def test_source_mix_approximates_targets_on_sample_data(spark, data_dir, duck):
    input_rows = duck.sql("SELECT doc_id, text, lang, source FROM documents").fetchall()
    mix = queries.source_mix(spark, data_dir)
    assert "Python" not in get_physical_plan(mix)
    for source_rows in validate_plan_by_source(mix, input_rows).values():
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            source_rows[0]["target"], rel=0.01
        )


def test_exponentially_tilted_rates_meet_targets_regardless_of_partitioning(
    documents, as_if_large
):
    rng = random.Random(1)
    sources = ["", "A", "hot", "hot", "hot", "hot", "z", "￿", "😀", None]
    input_rows = [
        (n, "w\t" * int(rng.lognormvariate(3, 1.2)), None, rng.choice(sources))
        for n in range(3000)
    ]
    input_rows += [(-1, None, None, "without words"), (-2, "w " * 200_000, None, "hot")]
    plan = recipe.plan_source_mix(
        documents([*input_rows, input_rows[0], (None, "w", None, "A")])
    )
    for source_rows in validate_plan_by_source(plan, input_rows).values():
        expected_words = sum(row["rate"] * row["size"] for row in source_rows)
        assert expected_words == pytest.approx(source_rows[0]["target"], rel=2e-6)
        assert all(abs(row["copies"] - row["rate"]) <= 1 for row in source_rows)
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in source_rows
            if 1e-300 < row["rate"] < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    repartitioned_plan = recipe.plan_source_mix(
        documents(input_rows[::-1]).repartition(3)
    )
    assert rows(repartitioned_plan, "doc_id", "copies") == rows(
        plan, "doc_id", "copies"
    )


def test_repeat_documents_expands_copies_and_drops_unweighted_sources(documents):
    docs = documents([(n, "two words", None, "abc"[n // 10]) for n in range(30)])
    mixed = repeat_documents(
        docs, plan_mix(docs, named_weights({"a": 5, "b": 1}), max_copies=3)
    )
    assert rows(mixed.groupBy("source").agg({"text": "count"})) == [("a", 25), ("b", 5)]
    assert set(rows(mixed, *CLASHING_NAMES)) == {tuple(CLASHING_NAMES)}


def test_oversized_budget_is_capped_at_max_copies(documents):
    docs = documents([(1, "a b", None, "a"), (2, "c", None, "b"), (3, "", None, "b")])
    plan = plan_mix(docs, named_weights({}, default=1.0), total_share=9)
    assert rows(plan, "doc_id", "target", "copies") == [(1, 4, 2), (2, 2, 2), (3, 2, 0)]


def test_handles_empty_input_and_null_text(documents):
    assert rows(recipe.plan_source_mix(documents([]))) == []
    assert rows(recipe.plan_source_mix(documents([(1, None)]))) == [(1, 0, 0, 0, 0, 0)]
