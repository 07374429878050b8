"""Tests for model persistence and the CLI. All credentials are fake test data."""

import hashlib

import pytest
from pyspark.sql.functions import col

from pricelake.llm import jobs, model_files, recipe
from pricelake.llm.__main__ import main
from pricelake.llm.language import fit_language_model
from pricelake.llm.lattice import Vocabulary
from pricelake.llm.quality import (
    compute_document_statistics,
    fit_quality_model,
    text_statistics,
)
from pricelake.sources.versions import VersionedFolder
from tests.compare import assert_rows_equal, get_physical_plan, rows


def test_saved_classifiers_match_freshly_fitted_models(spark, data_dir, tmp_path):
    path_args = ["--data", data_dir, "--models", f"{tmp_path}/models"]
    main(["train", *path_args], spark)
    main(["classify", *path_args, "--out", f"{tmp_path}/out"], spark)

    docs, labels = (
        spark.read.parquet(f"{data_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    quality_model = fit_quality_model(compute_document_statistics(docs), labels)
    prediction = fit_language_model(docs, recipe.load_language_vocabulary()).identify(
        col("text")
    )
    expected_df = docs.select(
        "doc_id",
        quality_model.score(text_statistics(docs.text)),
        prediction.alias("guess"),
    )
    expected = [
        (doc_id, score, *prediction.values())
        for doc_id, score, prediction in rows(expected_df)
    ]
    assert_rows_equal(
        VersionedFolder(spark, f"{tmp_path}/out").latest("scores"), expected
    )

    model_path = f"{tmp_path}/models/version=1/{jobs.LANGUAGE}"
    with pytest.raises(ValueError, match="another vocabulary"):
        model_files.read_language_model(spark, model_path, Vocabulary([b"ab"]))


def test_models_trained_on_empty_data_can_be_saved_and_loaded(
    spark, documents, table, tmp_path
):
    models = VersionedFolder(spark, str(tmp_path))
    vocabulary = Vocabulary([])
    docs = documents([(1, "some words"), (2, None)])
    with pytest.raises(FileNotFoundError, match="train one first"):
        jobs.classify(docs, vocabulary, models)
    jobs.train_classifiers(
        documents([]), table("doc_id long, quality int", []), vocabulary, models
    )
    scores = jobs.classify(docs, vocabulary, models)
    assert rows(scores) == [(1, 0.5, "und", 0), (2, 0, "und", 0)]
    assert "Exchange" not in get_physical_plan(scores)


def test_cli_lists_candidates_trains_filter_and_redacts_secrets(
    spark, documents, tmp_path
):
    values = [
        hashlib.md5(bytes([n])).hexdigest() if n % 2 else "changeme" for n in range(60)
    ]
    texts = [f"log in with password={value} today" for value in values]
    documents(enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    data_arg = f"--data={tmp_path}"
    models_arg = f"--models={tmp_path}/models"
    out_arg = f"--out={tmp_path}/out"

    main(["list-candidates", data_arg, out_arg], spark)
    results = VersionedFolder(spark, f"{tmp_path}/out")
    labelled = results.latest("candidates").withColumn(
        "is_secret", col("value") != "changeme"
    )
    labelled.write.parquet(f"{tmp_path}/labelled")
    main(["train-secret-filter", f"--findings={tmp_path}/labelled", models_arg], spark)
    main(["redact", data_arg, models_arg, out_arg], spark)

    expected_texts = [
        "log in with password=<SECRET> today" if n % 2 else t
        for n, t in enumerate(texts)
    ]
    redacted = results.latest("documents.parquet").select("doc_id", "text")
    assert_rows_equal(redacted, list(enumerate(expected_texts)))


def test_cli_publishes_full_result_of_named_query(spark, documents, tmp_path):
    documents([(1, "Same"), (2, "same"), (3, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        ["query", "--name=exact_dedup", f"--data={tmp_path}", f"--out={tmp_path}/out"],
        spark,
    )
    published = VersionedFolder(spark, f"{tmp_path}/out").latest("exact_dedup")
    assert rows(published, "doc_id", "keep_id") == [(1, 2), (2, 2), (3, 3)]
