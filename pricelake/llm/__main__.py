"""CLI for corpus jobs, e.g. ``python -m pricelake.llm train --data DIR --models DIR``.

Job parameters after ``spark`` become CLI options, as in ``pricelake.cli``.
"""

import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pricelake.commands import run_command
from pricelake.llm import jobs, queries, recipe
from pricelake.llm.corpus import read_corpus_table
from pricelake.llm.secret_scan import find_candidates
from pricelake.sources.versions import VersionedFolder

_QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}

_CLI_OPTIONS = {
    "data": {
        "help": "folder with documents.parquet, and labels or embeddings where needed"
    },
    "models": {"help": "folder of the trained models"},
    "findings": {"help": "Parquet table of candidates with a boolean column is_secret"},
    "out": {"help": "folder to publish the result in, as a new version"},
    "name": {"choices": sorted(_QUERIES), "help": "the ready-made query"},
    "tokenizers": {"help": "folder of public tokenizer files; default $TOKENIZER_DIR"},
}


def run_query(spark, name, data, out):
    """Run a predefined query and publish the full result."""
    VersionedFolder(spark, out).publish(**{name: _QUERIES[name](spark, data)})


def run_train(spark, data, models, tokenizers=None):
    """Train and save the quality and language classifiers."""
    docs, labels = (
        read_corpus_table(spark, data, name) for name in ("documents", "labels")
    )
    vocabulary = recipe.load_language_vocabulary(tokenizers)
    jobs.train_classifiers(docs, labels, vocabulary, VersionedFolder(spark, models))


def run_classify(spark, data, models, out, tokenizers=None):
    """Publish quality and language predictions for every document using the saved classifiers."""
    docs = read_corpus_table(spark, data, "documents")
    scores = jobs.classify(
        docs,
        recipe.load_language_vocabulary(tokenizers),
        VersionedFolder(spark, models),
    )
    VersionedFolder(spark, out).publish(scores=scores)


def run_list_candidates(spark, data, out):
    """Publish candidate secrets for labelling. The output contains their values in plaintext."""
    candidates = find_candidates(read_corpus_table(spark, data, "documents"))
    VersionedFolder(spark, out).publish(candidates=candidates)


def run_train_secret_filter(spark, findings, models):
    """Train and save the random forest that separates real secrets from false positives."""
    jobs.train_secret_filter(
        spark.read.parquet(findings), VersionedFolder(spark, models)
    )


def run_redact(spark, data, models, out):
    """Redact secrets and publish the redacted documents along with the secrets' locations."""
    docs = read_corpus_table(spark, data, "documents")
    jobs.redact(docs, VersionedFolder(spark, models), VersionedFolder(spark, out))


_JOBS = [
    run_query,
    run_train,
    run_classify,
    run_list_candidates,
    run_train_secret_filter,
    run_redact,
]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    run_command(
        "pricelake.llm", "Text corpus jobs on Spark.", _JOBS, _CLI_OPTIONS, argv, spark
    )


if __name__ == "__main__":
    main()
