"""Language identification with unigram models, marginalizing over segmentations.

All languages share a fixed public vocabulary, and each has its own subword piece probabilities.
A word's likelihood is the sum over its segmentations, a text's likelihood is the product over its
words, and Bayes' rule gives the language posterior. Words are lowercased runs of letters. Runs
longer than 64 characters, as in scripts without spaces, are split into multiple words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    explode,
    lit,
    lower,
    nvl,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)

from pricelake.cluster import checkpoint
from pricelake.llm.arrays import iter_batch_slices
from pricelake.llm.lattice import Lattice, Vocabulary

UNDETERMINED = "und"
# The model takes about 0.4 MB per language and is serialized to every task.
MAX_LANGUAGES = 500

_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]{0,63}"
_WORDS_PER_BATCH = 2_000_000
_WORDS_PER_LATTICE = 20_000


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(nvl(text, lit(""))), lit(_WORD_PATTERN), 0)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with a log prior and a row of piece log probabilities per language."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.ListArray) -> np.ndarray:
        """Return log-likelihoods with one row per tokenized text and one column per language.

        Each distinct word is scored only once.
        """
        encoded = texts.flatten().cast(pa.large_binary()).dictionary_encode()
        word_scores = np.zeros((len(self.languages), len(encoded.dictionary)))
        for start in range(0, len(encoded.dictionary), _WORDS_PER_LATTICE):
            batch = slice(start, start + _WORDS_PER_LATTICE)
            lattice = Lattice(encoded.dictionary[batch].to_pylist(), self.vocabulary)
            word_scores[:, batch] = [
                lattice.log_likelihoods(row) for row in self.log_probabilities
            ]
        text_ids = np.repeat(np.arange(len(texts)), texts.value_lengths().to_numpy())
        word_ids = encoded.indices.to_numpy()
        return np.stack(
            [np.bincount(text_ids, row[word_ids], len(texts)) for row in word_scores],
            axis=1,
        )

    def _guesses(self, texts: pa.ListArray) -> pa.StructArray:
        log_joint = self.log_likelihoods(texts) + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_words = texts.value_lengths().to_numpy() > 0
        labels = np.where(
            has_words, np.array(self.languages)[log_joint.argmax(axis=1)], UNDETERMINED
        )
        columns = [
            pa.array(labels.tolist()),
            pa.array(np.where(has_words, posterior, 0.0)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])

    def identify(self, text: Column) -> Column:
        """Return a struct of the full text's most likely ``lang`` and its posterior ``score``.

        Ties resolve to the first language in code point order. Returns ``und`` with a score of 0
        if the text is null or has no letters, or if the model has no languages.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))

        @arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            batch_slices = iter_batch_slices(
                texts.value_lengths().to_numpy(), _WORDS_PER_BATCH
            )
            return pa.concat_arrays(
                [self._guesses(texts[batch]) for batch in batch_slices]
            )

        return predict_language(_words(text))


def _expected_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute expected piece counts per language over all word segmentations (the E-step)."""

    def count_pieces(batches):
        totals = np.zeros(model.log_probabilities.shape)
        for batch in batches:
            for lang_idx in np.unique(batch["language"]):
                lang_batch = batch.filter(batch["language"].to_numpy() == lang_idx)
                lattice = Lattice(lang_batch["word"].to_pylist(), model.vocabulary)
                word_freqs = lang_batch["count"].to_numpy()
                totals[lang_idx] += lattice.expected_counts(
                    model.log_probabilities[lang_idx], word_freqs
                )
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "uses": totals.flat[nonzero_indices]}
        )

    partition_counts = word_counts.mapInArrow(count_pieces, "cell long, uses double")
    aggregated = (
        partition_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros(model.log_probabilities.shape)
    counts.flat[aggregated["cell"].to_numpy()] = aggregated["uses"].to_numpy()
    return counts


def fit_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    documents_per_language: int = 5_000,
    iterations: int = 3,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Fit piece probabilities from ``text`` and ``lang`` using expectation-maximization (EM).

    Priors are estimated from all rows. Piece probabilities are estimated from full texts, with
    larger languages downsampled to about ``documents_per_language`` by a hash of ``doc_id``.
    ``smoothing`` is added to every piece count. Rows with a null language or no letters are
    ignored, and duplicate rows are each counted. If no rows remain, the model has no languages.
    """
    has_letter = col("text").rlike(r"\p{L}")
    labelled = docs.select("doc_id", "text", "lang").filter(
        col("lang").isNotNull() & has_letter
    )
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    languages = list(doc_counts)
    priors = np.array(list(doc_counts.values())) / sum(doc_counts.values())

    def build_model(counts: np.ndarray) -> LanguageModel:
        probabilities = (counts + smoothing) / (counts + smoothing).sum(
            axis=1, keepdims=True
        )
        return LanguageModel(
            vocabulary, languages, np.log(priors), np.log(probabilities)
        )

    model = build_model(np.zeros((len(languages), len(vocabulary.pieces))))
    if not languages:
        return model
    lang_idx = array_position(lit(languages), col("lang")).cast("int") - 1
    hash_bucket = pmod(xxhash64("doc_id"), lit(list(doc_counts.values()))[lang_idx])
    words = labelled.filter(hash_bucket < documents_per_language).select(
        lang_idx.alias("language"), explode(_words(col("text"))).alias("word")
    )
    word_counts = checkpoint(
        words.groupBy("language", col("word").cast("binary")).count()
    )
    for _ in range(iterations):
        model = build_model(_expected_counts(word_counts, model))
    return model
