"""Estimate the sub-index weights of each source's composite index."""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, pandas_udf

from pricelake.cluster import get_shuffle_partitions
from pricelake.operators.star import with_commodity
from pricelake.schemas import DOUBLE, struct
from pricelake.vocabulary import COMPONENT_CODES, COMPOSITE_CODE

MIN_COMPLETE_MONTHS = 12

_REWEIGHTING_ITERATIONS = 5
_FIT_COLUMNS = [*(f"{code.lower()}_weight" for code in COMPONENT_CODES), "median_error"]
_SUBSETS = np.array(list(product((1.0, 0.0), repeat=len(COMPONENT_CODES)))[:-1])


def _least_squares_weights(
    deviations: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Solve weighted least squares for non-negative component weights that sum to 1.

    The optimum is the unconstrained solution for some subset of components, so all are evaluated.
    """
    identity = np.eye(deviations.shape[1])
    moments = (deviations * sample_weights[:, None]).T @ deviations
    moments = moments / (np.trace(moments) or 1.0) + 1e-12 * identity
    in_subset = _SUBSETS[:, :, None] * _SUBSETS[:, None, :]
    solutions = np.linalg.solve(
        np.where(in_subset, moments, identity), _SUBSETS[:, :, None]
    )
    candidates = solutions[:, :, 0].clip(min=0)
    candidates /= candidates.sum(axis=1, keepdims=True)
    return candidates[np.argmin(((candidates @ moments) * candidates).sum(axis=1))]


def _robust_fit(deviations: np.ndarray) -> list[float]:
    """Return the best weights and their median error, iteratively down-weighting outlier months."""
    weights = np.full(deviations.shape[1], 1 / deviations.shape[1])
    fits = []
    for _ in range(_REWEIGHTING_ITERATIONS + 1):
        errors = np.abs(deviations @ weights)
        median_error = np.median(errors)
        fits.append([*weights, median_error])
        sample_weights = (1 + (errors / (2 * median_error + 1e-12)) ** 2) ** -2
        weights = _least_squares_weights(deviations, sample_weights)
    return min(fits, key=lambda fit: fit[-1])


def _fit_histories(histories: pd.Series) -> pd.DataFrame:
    fits = [
        _robust_fit(deviations.reshape(-1, len(COMPONENT_CODES)))
        for deviations in histories
    ]
    return pd.DataFrame(fits, columns=_FIT_COLUMNS)


def fit_composite_weights(facts: DataFrame, commodities: DataFrame) -> DataFrame:
    """Fit composite index weights per source and region and report their median error.

    Uses only months in which all six prices are positive. The fit is robust to mistyped prices and
    never worse than equal weights. Each group has at most one row per calendar month.
    """
    group_keys = ["source_system", "region_id"]
    index_commodities = commodities.where(
        col("commodity_code").isin(COMPOSITE_CODE, *COMPONENT_CODES)
    )

    def price_sql(code: str) -> str:
        return f"max(double(price_value)) FILTER (WHERE commodity_code = '{code}')"

    # The weights sum to 1, so a month's relative error is the weighted sum of these deviations.
    deviations = ", ".join(
        f"{price_sql(code)} / {price_sql(COMPOSITE_CODE)} - 1"
        for code in COMPONENT_CODES
    )
    fit_udf = pandas_udf(_fit_histories, struct(**dict.fromkeys(_FIT_COLUMNS, DOUBLE)))
    return (
        with_commodity(facts.where("price_value > 0"), index_commodities)
        .groupBy(*group_keys, "price_month")
        .agg(expr(f"array({deviations}) AS gaps"))
        .where("forall(gaps, gap -> gap IS NOT NULL)")
        .repartition(get_shuffle_partitions(facts.sparkSession), *group_keys)
        .groupBy(*group_keys)
        .agg(
            expr("count(*) AS month_count"),
            expr("flatten(sort_array(collect_list(gaps))) AS history"),
        )
        .where(f"month_count >= {MIN_COMPLETE_MONTHS}")
        .withColumn("fit", fit_udf("history"))
        .select(*group_keys, "month_count", "fit.*")
    )
