"""A quality classifier: regularised quadratic discriminant analysis of document statistics."""

import math
import operator
import unicodedata
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, covar_pop, make_valid_utf8

from pricelake.cluster import checkpoint

# Ratio features and their approximate values in ordinary prose. These serve as priors for additive
# smoothing, so that very short texts do not get extreme values.
PROSE_CHARACTER_SHARES = {
    "capitals": 0.03,
    "digits": 0.005,
    "sentence_marks": 0.025,
    "symbols": 0.002,
    "spaces": 0.16,
    "line_breaks": 0.005,
}
PROSE_WORD_SHARES = {
    "short_words": 0.4,
    "long_words": 0.1,
    "repeated_words": 0.25,
    "commonest_word": 0.07,
    "doubled_words": 0.005,
}
STATISTICS = ["words", *PROSE_CHARACTER_SHARES, *PROSE_WORD_SHARES]

_ADDED_WORDS, _ADDED_CHARACTERS = 10, 60
_SHORT_WORD, _LONG_WORD = 3, 10
_SENTENCE_MARKS = ".,;:?'\"()-’“”«»。、，"
_CAPITAL, _DIGIT, _SENTENCE_MARK, _SYMBOL, _SPACE, _LINE_BREAK, _OTHER_LETTER = range(7)
# Higher code points are clipped to this ideograph, as nearly all assigned ones are ideographs too.
_CODE_POINT_LIMIT = 0x20000


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return _LINE_BREAK if character == "\n" else _SPACE
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _OTHER_LETTER
    if category[0] == "N":
        return _DIGIT
    return _SENTENCE_MARK if character in _SENTENCE_MARKS else _SYMBOL


def _count_text_features(text: str, char_classes: np.ndarray) -> list[int]:
    """Return the character and word counts, followed by the raw count for each ratio feature."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    class_counts = np.bincount(
        char_classes.take(code_points, mode="clip"), minlength=_OTHER_LETTER
    )
    words = text.lower().split()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = Counter(words)
    return [
        len(text),
        len(words),
        *class_counts[:_OTHER_LETTER].tolist(),
        np.count_nonzero(lengths <= _SHORT_WORD),
        np.count_nonzero(lengths >= _LONG_WORD),
        len(words) - len(word_counts),
        max(word_counts.values(), default=0),
        sum(map(operator.eq, words, words[1:])),
    ]


def _smoothed_shares(
    counts: np.ndarray, totals: np.ndarray, priors: dict, pseudocount: int
) -> np.ndarray:
    """Smooth the proportions and apply the variance-stabilising arcsine square root transform."""
    return np.arcsin(
        np.sqrt(
            (counts + pseudocount * np.array([*priors.values()]))
            / (totals + pseudocount)
        )
    )


def text_statistics(text: Column) -> Column:
    """Compute the transformed ``STATISTICS`` array over the full text, treating null as empty."""
    char_classes = np.array(
        [_classify_character(chr(p)) for p in range(_CODE_POINT_LIMIT + 1)], np.uint8
    )

    @arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        counts = np.array(
            [
                _count_text_features(content.as_py() or "", char_classes)
                for content in texts
            ]
        )
        num_chars, num_words, char_counts, word_counts = np.hsplit(
            counts, [1, 2, 2 + _OTHER_LETTER]
        )
        columns = [
            np.log1p(num_words),
            _smoothed_shares(
                char_counts, num_chars, PROSE_CHARACTER_SHARES, _ADDED_CHARACTERS
            ),
            _smoothed_shares(word_counts, num_words, PROSE_WORD_SHARES, _ADDED_WORDS),
        ]
        return pa.array(list(np.hstack(columns)), pa.list_(pa.float64()))

    return statistics_udf(make_valid_utf8(text))


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian density weighted by its class prior, stored using its inverse Cholesky factor."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_weight: float

    @classmethod
    def of(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> "ClassDensity":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(factor),
            math.log(prior) - np.log(factor.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        mahalanobis = np.square((features - self.mean) @ self.inverse_factor.T).sum(
            axis=1
        )
        return self.log_weight - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Class densities for the labels seen in training: 0 for low and 1 for high quality."""

    densities: dict[int, ClassDensity]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of ``features``."""
        if len(self.densities) < 2:
            return np.full(len(features), float(next(iter(self.densities), 0.5)))
        log_odds = self.densities[1].log_density(features) - self.densities[
            0
        ].log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, statistics: Column) -> Column:
        """Return the probability that a text is high quality, or 0 if it has no words."""

        @arrow_udf("double")
        def quality_udf(rows: pa.Array) -> pa.Array:
            features = rows.flatten().to_numpy().reshape(-1, len(STATISTICS))
            return pa.array(
                np.where(features[:, 0] > 0, self.probabilities(features), 0.0)
            )

        return quality_udf(statistics)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` for every row, including duplicate and null ids."""
    return docs.select("doc_id", text_statistics(col("text")).alias("statistics"))


def _class_moments(
    examples: DataFrame,
) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Compute the count, mean and covariance of each label's statistics in one aggregation."""
    exploded = examples.selectExpr(
        "quality", "statistics", "posexplode(statistics) AS (row, value)"
    )
    covariances = [
        covar_pop("value", col("statistics")[i]) for i in range(len(STATISTICS))
    ]
    aggs = (
        F.count("*").alias("n"),
        avg("value").alias("mean"),
        array(*covariances).alias("cov"),
    )
    moment_rows = sorted(exploded.groupBy("quality", "row").agg(*aggs).collect())
    by_label = {
        label: [row for row in moment_rows if row.quality == label] for label in (0, 1)
    }
    return {
        label: (
            rows[0].n,
            np.array([r.mean for r in rows]),
            np.array([r.cov for r in rows]),
        )
        for label, rows in by_label.items()
        if rows
    }


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    pooling: float = 0.3,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit a quality model on the output of ``compute_document_statistics``.

    Uses every row that has at least one word and a ``quality`` in ``labels``. Each class's
    covariance is shrunk toward the pooled covariance by ``pooling``, and then toward the pooled
    variances by ``shrinkage`` (following Friedman, 1989).

    Labels other than 0 and 1 are ignored, as are documents with conflicting labels. Duplicate
    labels count once. Every text with words scores as the only class if just one is present, or
    0.5 if there are none.
    """
    valid_labels = (
        labels.select("doc_id", "quality").filter("quality IN (0, 1)").groupBy("doc_id")
    )
    consistent_labels = valid_labels.agg(avg("quality").alias("quality")).filter(
        "quality IN (0, 1)"
    )
    # Checkpoint so that the filter does not recompute the statistics.
    examples = checkpoint(
        doc_stats.select("doc_id", "statistics").join(consistent_labels, "doc_id")
    )
    moments = _class_moments(examples.filter("statistics[0] > 0"))
    total = sum(count for count, _, _ in moments.values())
    pooled = sum(
        count / total * covariance for count, _, covariance in moments.values()
    )
    densities = {}
    for label, (count, mean, covariance) in moments.items():
        blended = (1 - pooling) * covariance + pooling * pooled
        # The epsilon prevents a zero-variance feature from making the matrix singular.
        shrunk = (1 - shrinkage) * blended + np.diag(
            shrinkage * pooled.diagonal() + 1e-6
        )
        densities[label] = ClassDensity.of(mean, shrunk, count / total)
    return QualityModel(densities)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep rows scoring at least ``min_score``. Preserves all columns and needs no shuffle."""
    return docs.filter(model.score(text_statistics(col("text"))) >= min_score)
