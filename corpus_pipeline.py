"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``labels`` tables. Every stage except the last returns rows of ``docs`` with the
``documents`` schema. Extra columns are dropped, and empty input produces empty output.

When run as a script, it takes that directory and a new output directory for the padded sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pricelake.cluster import new_scratch_path
from pricelake.llm import recipe
from pricelake.llm.corpus import (
    DOCUMENT_COLUMNS,
    select_kept_documents,
    read_corpus_table,
    filter_by_ids,
)
from pricelake.llm.exact_dedup import find_exact_duplicates
from pricelake.llm.mixing import repeat_documents
from pricelake.llm.near_dedup import near_duplicates
from pricelake.llm.packing import assemble_sequences
from pricelake.llm.quality import (
    compute_document_statistics,
    fit_quality_model,
    filter_by_quality,
)
from pricelake.session import build_session
from pricelake.sources.tables import repartition_if_few_splits
from pricelake.sources.versions import VersionedFolder


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents in ``sf_dir`` and drop low-scoring rows.

    Rows whose text is null or has no words are dropped. With no labels, all other rows are kept.
    """
    corpus, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(
        compute_document_statistics(filter_by_ids(corpus, labels.select("doc_id"))),
        labels,
    )
    return filter_by_quality(docs.select(*DOCUMENT_COLUMNS), model, recipe.MIN_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Drop null ids and keep one row per id."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return select_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates (80% five-word shingle overlap), keeping each cluster's smallest id.

    Texts that are null or have no words are kept. Null ids are dropped, and ids are deduplicated.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return select_kept_documents(docs, near_duplicates(docs, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Copies keep the same id.

    Rows with a null id, null text or no words are dropped. Duplicate input ids count once.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return repeat_documents(docs, recipe.plan_source_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into chunks with tokens and sequence positions."""
    return recipe.pack(docs)


STAGES = [
    ("quality", drop_poor_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Output is written to ``work_dir``, which defaults to a new path in the shared directory. Pass
    the ``work_dir`` of an interrupted run on the same input to skip its completed stages.
    """
    folder = VersionedFolder(spark, work_dir or new_scratch_path(spark, "corpus"))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not any(folder.versions(name)):
            folder.publish(**{name: stage(spark, docs, sf_dir)})
        docs = repartition_if_few_splits(folder.latest(name))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("out", help="new folder for the sequences")
    parser.add_argument(
        "--work", help="folder for the stages' results; name it again to resume"
    )
    args = parser.parse_args()
    chunks = run(build_session(), args.data, args.work)
    assemble_sequences(chunks, recipe.SEQUENCE_TOKENS).write.parquet(args.out)


if __name__ == "__main__":
    main()
