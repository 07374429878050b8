"""Corpus table readers and document conventions shared by all operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct, to_json, xxhash64

from pricelake.operators.joins import broadcast_if_small
from pricelake.operators.ordering import latest_per_key
from pricelake.sources.tables import repartition_if_few_splits

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``embeddings`` from a ``NAME.parquet`` file or folder."""
    return repartition_if_few_splits(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path to a public tokenizer file in ``directory`` (default ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def assign_fold(id_col: str, num_folds: int) -> Column:
    """Assign a deterministic holdout fold from the CRC-32 of the id cast to a string."""
    return crc32(col(id_col).cast("string")) % num_folds


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``content_col`` for each id.

    Ids are normally unique, so the id column is checked first to avoid shuffling full rows.
    """
    valid_rows = df.filter(col(id_col).isNotNull())
    if valid_rows.groupBy(id_col).count().filter("count > 1").count() == 0:
        return valid_rows
    with_struct = valid_rows.select(id_col, content_col, struct("*").alias("row"))
    with_tiebreaker = with_struct.withColumn("tie_break", xxhash64(to_json("row")))
    return latest_per_key(with_tiebreaker, [id_col], [content_col, "tie_break"]).select(
        "row.*"
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join documents to a one-column id table. Texts are shuffled only if it is large."""
    return docs.join(broadcast_if_small(ids.toDF("doc_id")), "doc_id", "left_semi")


def select_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Deduplicate documents by id and drop those with ``kept`` false, preserving all columns."""
    dropped_ids = broadcast_if_small(keep_flags.filter("NOT kept").select("doc_id"))
    return deduplicate_by_id(docs).join(dropped_ids, "doc_id", "left_anti")
