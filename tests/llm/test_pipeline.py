import random
from collections import Counter

import corpus_pipeline
from pricelake.llm.corpus import DOCUMENT_COLUMNS
from tests.compare import records, rows
from tests.llm.samples import apply_random_edits


def run_stages(spark, docs, data_dir, output_dir):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
        yield docs


def test_each_stage_processes_previous_stage_output(
    spark, data_dir, duck, documents, tmp_path
):
    input_rows = duck.sql("FROM documents").fetchall()
    high_quality = "SELECT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1 AND lang = 'en'"
    words = " ".join(
        text for (text,) in duck.sql(f"{high_quality} ORDER BY doc_id").fetchall()
    ).split(" ")
    rng = random.Random(1)
    synthetic_text = " ".join(rng.sample(words, 400))
    # Inject a synthetic text, its exact and near duplicates, and deliberately corrupted text.
    injected_rows = [
        (-4, synthetic_text),
        (-3, synthetic_text),
        (-3, synthetic_text),
        (-2, synthetic_text + " " + apply_random_edits(rng, "a b", 1)),
    ]
    injected_rows += [
        (-1, "BUY!! ### " * 200),
        (-5, None),
        (-6, ""),
        (None, synthetic_text),
    ]
    *stage_outputs, pieces = run_stages(
        spark, documents(input_rows + injected_rows), data_dir, tmp_path
    )

    assert all(df.columns == DOCUMENT_COLUMNS for df in stage_outputs)
    high_quality, exact_deduped, near_deduped, mixed = (
        Counter(n for (n,) in rows(df, "doc_id")) for df in stage_outputs
    )
    retained_ids = [
        [n for n in range(-6, 0) if n in ids]
        for ids in (high_quality, exact_deduped, near_deduped)
    ]
    assert retained_ids == [[-4, -3, -2], [-3, -2], [-3]]
    assert set(mixed) <= set(near_deduped) < set(exact_deduped) < set(high_quality)
    assert len(near_deduped) > 0.6 * len(input_rows) and set(near_deduped.values()) == {
        1
    }
    assert set(mixed.values()) == {1, 2}
    assert (
        Counter(piece["doc_id"] for piece in records(pieces) if piece["start"] == 0)
        == mixed
    )


def test_pipeline_handles_empty_tables(spark, duck, tmp_path):
    for name in ("documents", "labels"):
        duck.sql(f"FROM {name} LIMIT 0").write_parquet(f"{tmp_path}/{name}.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in pieces.columns and rows(pieces) == []


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch, stopped
):
    stage_calls = []

    def make_filter_stage(divisor):
        def stage(_spark, docs, _data_dir):
            stage_calls.append(divisor)
            return docs.filter(docs.doc_id % divisor == 0)

        return f"by_{divisor}", stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_filter_stage(2), make_filter_stage(3), make_filter_stage(5)],
    )
    with stopped("version=2"):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    resumed = rows(corpus_pipeline.run(spark, data_dir, str(tmp_path)))
    assert stage_calls == [2, 3, 3, 5]
    assert resumed and resumed == rows(corpus_pipeline.run(spark, data_dir))
