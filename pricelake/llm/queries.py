"""Predefined queries over a directory of ``documents``, ``labels`` and ``embeddings`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from pricelake.cluster import checkpoint
from pricelake.llm import recipe
from pricelake.llm.backoff import compute_backoff_scores
from pricelake.llm.corpus import assign_fold, deduplicate_by_id, read_corpus_table
from pricelake.llm.embedding_dedup import find_embedding_duplicates
from pricelake.llm.exact_dedup import find_exact_duplicates, normalized_bytes
from pricelake.llm.language import fit_language_model
from pricelake.llm.licenses import scan_licenses
from pricelake.llm.near_dedup import near_duplicates
from pricelake.llm.quality import compute_document_statistics, fit_quality_model


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licence texts and notices in each document to determine training eligibility."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a fifth of the labels."""
    doc_stats = checkpoint(
        compute_document_statistics(read_corpus_table(spark, data_dir, "documents"))
    )
    held_out = assign_fold("doc_id", 5) == 0
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    score = fit_quality_model(doc_stats, labels).score(col("statistics")).alias("score")
    scored = doc_stats.select("doc_id", held_out.alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= recipe.MIN_QUALITY).cast("int")
    )


def language_id(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 3) == 1
    vocabulary = recipe.load_language_vocabulary(tokenizer_dir)
    prediction = fit_language_model(docs.filter(~held_out), vocabulary).identify(
        col("text")
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return scored.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id of each document's retained copy and the SHA-256 of its normalised text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = sha2(normalized_bytes(col("text")), 256).alias("text_sha256")
    digests = deduplicate_by_id(docs).select("doc_id", digest)
    return find_exact_duplicates(docs).drop("fingerprint").join(digests, "doc_id")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.85."""
    return near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.85
    )


def backoff_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity under a leave-one-out trigram model."""
    return compute_backoff_scores(read_corpus_table(spark, data_dir, "documents")).drop(
        "matches"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its CRC-32 checksum."""
    pieces = recipe.pack(read_corpus_table(spark, data_dir, "documents"), tokenizer_dir)
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match and group vectors with the same label and a cosine similarity of at least 0.98."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count the recipe samples from each document, with its source's target."""
    plan = recipe.plan_source_mix(read_corpus_table(spark, data_dir, "documents"))
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )
