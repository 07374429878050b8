"""Jobs that train the classifiers once and apply the stored models to other corpora.

Models and results are published as versions, so an interrupted job exposes no partial output and
is safe to rerun.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricelake.llm import model_files
from pricelake.llm.corpus import filter_by_ids
from pricelake.llm.language import fit_language_model
from pricelake.llm.lattice import Vocabulary
from pricelake.llm.quality import (
    compute_document_statistics,
    fit_quality_model,
    text_statistics,
)
from pricelake.llm.secret_scan import fit_secret_filter, redact_secrets, scan_secrets
from pricelake.sources.versions import VersionedFolder

QUALITY = "quality_model"
LANGUAGE = "language_model"
SECRET_FILTER = "secret_filter"


def _get_latest_model_path(models: VersionedFolder, name: str) -> str:
    for version in models.versions(name):
        return version.path(name)
    raise FileNotFoundError(f"{models.root} holds no {name}; train one first.")


def train_classifiers(
    docs: DataFrame, labels: DataFrame, vocabulary: Vocabulary, models: VersionedFolder
) -> None:
    """Train the quality and language models and publish both in a single version.

    The quality model is trained on ``labels`` and the language model on the ``lang`` column.
    """
    labelled_docs = filter_by_ids(
        docs.select("doc_id", "text"), labels.select("doc_id")
    )
    quality_model = fit_quality_model(
        compute_document_statistics(labelled_docs), labels
    )
    language_model = fit_language_model(docs, vocabulary)
    with models.new_version() as version:
        model_files.write_quality_model(
            models.spark, quality_model, version.path(QUALITY)
        )
        model_files.write_language_model(
            models.spark, language_model, version.path(LANGUAGE)
        )


def classify(
    docs: DataFrame, vocabulary: Vocabulary, models: VersionedFolder
) -> DataFrame:
    """Return ``doc_id``, ``quality``, ``lang`` and ``lang_score`` per row using the latest models.

    Runs in a single scan with no shuffle. Null and empty texts get quality 0 and language ``und``.
    """
    quality_model = model_files.read_quality_model(
        models.spark, _get_latest_model_path(models, QUALITY)
    )
    language_model = model_files.read_language_model(
        models.spark, _get_latest_model_path(models, LANGUAGE), vocabulary
    )
    scored = docs.select(
        "doc_id",
        quality_model.score(text_statistics(col("text"))).alias("quality"),
        language_model.identify(col("text")).alias("guess"),
    )
    return scored.selectExpr(
        "doc_id", "quality", "guess.lang", "guess.score AS lang_score"
    )


def train_secret_filter(findings: DataFrame, models: VersionedFolder) -> None:
    """Train a random forest on labelled findings with ``fit_secret_filter`` and publish it."""
    forest = fit_secret_filter(findings)
    with models.new_version() as version:
        model_files.write_forest(models.spark, forest, version.path(SECRET_FILTER))


def redact(
    docs: DataFrame, models: VersionedFolder, output: VersionedFolder
) -> DataFrame:
    """Redact secrets using the latest secret filter and return the findings.

    Publishes ``findings`` and the redacted ``documents`` as a new version of ``output``.
    """
    forest = model_files.read_forest(
        models.spark, _get_latest_model_path(models, SECRET_FILTER)
    )
    with output.new_version() as version:
        findings = version.write("findings.parquet", scan_secrets(docs, forest))
        version.write("documents.parquet", redact_secrets(docs, findings))
    return findings
