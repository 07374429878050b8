"""Detect cliques of mutually similar vectors without pairwise comparisons.

Angular distance satisfies the triangle inequality. If vectors lie within half the threshold angle
of a common direction, every pair of them meets the threshold, regardless of the group's size.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pricelake.cluster import checkpoint_narrow
from pricelake.operators.joins import join_lookup

# Keeps floating-point error from admitting a vector just beyond the half angle.
_MARGIN = 1e-9


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Compute the element-wise sum of each group's unit vectors and the L2 norm of that sum."""
    coordinates = members.selectExpr("crowd", "posexplode(unit) AS (place, value)")
    sums = coordinates.groupBy("crowd", "place").agg(F.sum("value").alias("value"))
    return sums.groupBy("crowd").agg(
        expr("sort_array(collect_list(struct(place, value))).value AS centre"),
        expr("sqrt(sum(value * value)) AS centre_length"),
    )


def find_central_cliques(members: DataFrame, threshold: float) -> DataFrame:
    """Find the vectors close enough to their group's centroid direction to form a clique.

    Expects a unique ``id``, ``crowd`` (group key), ``unit`` (unit vector) and ``copies`` (count).
    Returns ``id``, ``clique`` (smallest member id) and ``clique_copies`` (total member copies).
    """
    dot_product = expr(
        "aggregate(zip_with(unit, centre, (a, b) -> a * b), 0D, (sum, x) -> sum + x)"
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _MARGIN
    with_centroids = join_lookup(members, _compute_centroids(members), ["crowd"])
    near_centroid = with_centroids.filter(
        dot_product > half_angle_cosine * col("centre_length")
    )
    clique_members = checkpoint_narrow(near_centroid.select("id", "crowd", "copies"))
    aggregates = F.min("id").alias("clique"), F.sum("copies").alias("clique_copies")
    cliques = join_lookup(
        clique_members, clique_members.groupBy("crowd").agg(*aggregates), ["crowd"]
    )
    return cliques.select("id", "clique", "clique_copies")
