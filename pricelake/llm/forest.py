"""A random forest trained with Spark ML and evaluated as a plain SQL expression."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr

from pricelake.cluster import checkpoint

_ROWS_PER_TASK = 250_000
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Forest:
    """Decision trees serialized as SQL expressions that map the feature columns to 0 or 1."""

    trees: list[str]

    def vote_share(self) -> Column:
        """Return the fraction of trees that predict 1."""
        vote_sum = f"aggregate(array({', '.join(self.trees)}), 0D, (total, vote) -> total + vote)"
        return expr(vote_sum) / len(self.trees)


def _tree_to_sql(nodes: Iterator[tuple[str, str, str]], feature_cols: list[str]) -> str:
    """Consume the next subtree from the pre-order iterator ``nodes`` and convert it to SQL."""
    feature_idx, threshold, prediction = next(nodes)
    if prediction:
        return f"{prediction}D"
    left = _tree_to_sql(nodes, feature_cols)
    right = _tree_to_sql(nodes, feature_cols)
    return f"if(`{feature_cols[int(feature_idx)]}` <= {threshold}D, {left}, {right})"


def fit_forest(
    train_df: DataFrame,
    feature_cols: list[str],
    label_col: str,
    num_trees: int,
    max_depth: int,
    seed: int = 0,
) -> Forest:
    """Train a random forest on all rows with a non-null boolean label. Features must not be null.

    Rows are repartitioned and sorted first, so the model does not depend on input partitioning.
    With no training rows, the model always predicts 1.
    """
    features = array(*(col(name).cast("double") for name in feature_cols)).alias(
        "features"
    )
    labelled = checkpoint(
        train_df.select(features, col(label_col).cast("double").alias("label")).dropna()
    )
    row_count = labelled.count()
    if not row_count:
        return Forest(["1D"])
    weighted = labelled.groupBy("features", "label").count()
    repartitioned = weighted.repartition(
        row_count // _ROWS_PER_TASK + 1, "features", "label"
    )
    ordered = repartitioned.sortWithinPartitions("features", "label")
    estimator = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, weightCol="count", seed=seed
    )
    model = estimator.fit(
        checkpoint(ordered.withColumn("features", array_to_vector("features")))
    )
    nodes = iter(_NODE_PATTERN.findall(model.toDebugString))
    return Forest([_tree_to_sql(nodes, feature_cols) for _ in range(num_trees)])
