"""Prefix filtering: split large groups of sets by their rarest elements, keeping all similar pairs.

Elements are ordered globally by ascending frequency. Two sets can overlap only from their first
common element onward, so that element must be in both prefixes for them to be similar (Xiao et al.,
2008). Texts that share only boilerplate, or that each differ too much from a common original, have
no prefix element in common.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, size

from pricelake.cluster import checkpoint_narrow
from pricelake.llm.tiles import filter_shared_buckets
from pricelake.operators.joins import skew_join

# Keeps floating-point error from excluding a pair exactly at the threshold.
_TOLERANCE_FACTOR = 1 + 1e-5


def build_prefix_buckets(sets: DataFrame, threshold: float) -> DataFrame:
    """Map sets (``id`` and distinct ``elements``) to their prefix buckets (``id`` and ``bucket``).

    Any two sets with a Jaccard similarity of at least ``threshold`` share a bucket.
    """
    with_sizes = sets.withColumn("size", size("elements"))
    elements = checkpoint_narrow(
        with_sizes.selectExpr("id", "size", "explode(elements) AS bucket")
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("bucket_size"), "bucket")
    max_overlap = row_number().over(frequency_window)
    max_match_size = max_overlap * (1 + 1 / threshold) * _TOLERANCE_FACTOR - col("size")
    bounds = filter_shared_buckets(elements).withColumn(
        "largest_partner", max_match_size
    )
    prefixes = checkpoint_narrow(
        bounds.filter(col("largest_partner") >= threshold * col("size"))
    )
    min_sizes = checkpoint_narrow(
        prefixes.groupBy("bucket").agg(F.min("size").alias("smallest"))
    )
    candidates = skew_join(prefixes, min_sizes, ["bucket"]).filter(
        "largest_partner >= smallest"
    )
    return candidates.select("id", "bucket")
