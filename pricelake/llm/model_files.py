"""Save and load fitted models as small Parquet tables, to train once and score many corpora.

All I/O goes through Spark, so any storage that Spark supports can be used. Existing paths are
never overwritten.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricelake.llm.forest import Forest
from pricelake.llm.language import LanguageModel
from pricelake.llm.lattice import Vocabulary
from pricelake.llm.quality import STATISTICS, ClassDensity, QualityModel

_DENSITY_SCHEMA = """label int, statistics array<string>, mean array<double>,
    inverse_factor array<array<double>>, log_weight double"""
_LANGUAGE_SCHEMA = (
    "lang string, vocabulary string, log_prior double, log_probabilities array<double>"
)
_TREE_SCHEMA = "number int, tree string"


def _table(spark: SparkSession, ddl: str, *columns: list) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.table(list(columns), schema.names), schema
    ).coalesce(1)


def write_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Write one row per label, with its mean and inverse Cholesky factor."""
    densities = model.densities.values()
    _table(
        spark,
        _DENSITY_SCHEMA,
        list(model.densities),
        [STATISTICS] * len(densities),
        [density.mean.tolist() for density in densities],
        [density.inverse_factor.tolist() for density in densities],
        [density.log_weight for density in densities],
    ).write.parquet(path)


def read_quality_model(spark: SparkSession, path: str) -> QualityModel:
    """Load a quality model, raising ``ValueError`` if its features differ from ``STATISTICS``."""
    rows = spark.read.schema(_DENSITY_SCHEMA).parquet(path).collect()
    if any(row.statistics != STATISTICS for row in rows):
        raise ValueError(
            f"The model in {path} was fitted on other statistics; train it again."
        )
    densities = {
        row.label: ClassDensity(
            np.array(row.mean), np.array(row.inverse_factor), row.log_weight
        )
        for row in rows
    }
    return QualityModel(densities)


def write_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write one row per language. The vocabulary itself is not stored, only its digest."""
    digests = [model.vocabulary.digest()] * len(model.languages)
    model_params = model.log_priors.tolist(), list(model.log_probabilities)
    _table(
        spark, _LANGUAGE_SCHEMA, model.languages, digests, *model_params
    ).write.parquet(path)


def read_language_model(
    spark: SparkSession, path: str, vocabulary: Vocabulary
) -> LanguageModel:
    """The stored model, unless it was fitted over another vocabulary."""
    table = spark.read.schema(_LANGUAGE_SCHEMA).parquet(path).toArrow().sort_by("lang")
    if set(table["vocabulary"].to_pylist()) - {vocabulary.digest()}:
        raise ValueError(f"The model in {path} was fitted over another vocabulary.")
    flat_log_probs = table["log_probabilities"].combine_chunks().flatten().to_numpy()
    log_probs = flat_log_probs.reshape(len(table), len(vocabulary.pieces))
    languages = table["lang"].to_pylist()
    log_priors = table["log_prior"].to_numpy()
    return LanguageModel(vocabulary, languages, log_priors, log_probs)


def write_forest(spark: SparkSession, forest: Forest, path: str) -> None:
    """Write one row per tree, serialised as a SQL expression."""
    _table(
        spark, _TREE_SCHEMA, list(range(len(forest.trees))), forest.trees
    ).write.parquet(path)


def read_forest(spark: SparkSession, path: str) -> Forest:
    """Load a forest. Its trees are executed as SQL, so only load trusted files."""
    return Forest(
        [
            row.tree
            for row in sorted(spark.read.schema(_TREE_SCHEMA).parquet(path).collect())
        ]
    )
