"""Co-locate the members of hash buckets for comparison without materialising every pair.

Items that share buckets are sorted together and split into *blocks* of bounded weight. A *tile* is
a pair of blocks (possibly the same block twice) and holds only the items that share a bucket with
an item on the other side. Each candidate pair is therefore compared in exactly one tile, however
many buckets it shares, and even a heavily skewed bucket is split into small tasks.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_list,
    count,
    expr,
    flatten,
    struct,
)

from pricelake.cluster import checkpoint_narrow
from pricelake.operators.joins import skew_join
from pricelake.operators.ordering import sort_into_blocks, with_running_sum

# Takes a tile's rows and, for each row, the index of the first later row to compare it with.
TileComparison = Callable[[pa.Table, np.ndarray], pa.Table]


def filter_shared_buckets(members: DataFrame) -> DataFrame:
    """Keep the (``id``, ``bucket``) rows of buckets with multiple members; add ``bucket_size``."""
    sizes = members.groupBy("bucket").agg(count("*").alias("bucket_size"))
    shared_buckets = checkpoint_narrow(sizes.filter("bucket_size > 1"))
    return checkpoint_narrow(skew_join(members, shared_buckets, ["bucket"]))


def assign_anchors(members: DataFrame) -> DataFrame:
    """Assign each ``id`` an ``anchor``: the item in its buckets with the largest total bucket size.

    Among near-duplicates, this is the original or the variant most similar to it.
    """
    scored = members.withColumn(
        "reach", F.sum("bucket_size").over(Window.partitionBy("id"))
    )
    best = F.max(struct("reach", col("id").alias("leader"))).alias("best")
    bucket_anchors = checkpoint_narrow(
        scored.groupBy("bucket").agg(best).select("bucket", "best.*")
    )
    candidates = skew_join(members, bucket_anchors, ["bucket"])
    return candidates.groupBy("id").agg(
        F.max(struct("reach", "leader"))["leader"].alias("anchor")
    )


def with_block(items: DataFrame, order: list[str], block_weight: int) -> DataFrame:
    """Add a ``block`` index that groups sorted items into runs weighing about ``block_weight``."""
    sorted_items = sort_into_blocks(checkpoint_narrow(items), [], [*order, "id"])
    cumulative = with_running_sum(sorted_items, [], "so_far", col("weight"))
    block = expr(f"(so_far - weight) DIV {block_weight} AS block")
    return checkpoint_narrow(cumulative.select(*items.columns, block))


def bucket_tiles(members: DataFrame, stripe_members: int = 16_384) -> DataFrame:
    """Assign items to tiles using ``id``, ``bucket``, ``bucket_size``, ``block`` and ``seeks``.

    Two members of a bucket form a candidate pair if either has ``seeks`` set for that bucket.
    Returns ``id``, ``block`` and the tile's blocks ``low`` and ``high``. Buckets are salted with
    one stripe per ``stripe_members`` members, so no task enumerates all tiles of a large bucket.
    """
    bucket_blocks = members.groupBy("bucket", "block").agg(
        collect_list("id").alias("ids"),
        bool_or("seeks").alias("seeks"),
        expr(f"max(bucket_size) DIV {stripe_members} + 1 AS stripes"),
    )
    bucket_blocks = checkpoint_narrow(bucket_blocks)
    probes = bucket_blocks.filter("seeks").selectExpr(
        "bucket",
        "explode(sequence(1, stripes)) AS stripe",
        "block AS other",
        "ids AS other_ids",
    )
    salted = bucket_blocks.withColumn(
        "stripe", expr("pmod(xxhash64(block), stripes) + 1")
    )
    block_pairs = salted.join(probes, ["bucket", "stripe"]).filter(
        "NOT seeks OR block <= other"
    )
    sides = block_pairs.selectExpr(
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "stack(2, block, ids, other, other_ids) AS (side, side_ids)",
    )
    # Items share many buckets, so deduplicate each side's ids before exploding them.
    distinct_ids = array_distinct(flatten(collect_list("side_ids"))).alias("ids")
    by_side = sides.groupBy("low", "high", "side").agg(distinct_ids)
    return by_side.selectExpr("explode(ids) AS id", "side AS block", "low", "high")


def compare_in_tiles(
    placed: DataFrame, compare: TileComparison, schema: str
) -> DataFrame:
    """Apply ``compare`` to each tile. Tiles of two different blocks skip same-block pairs."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("id", "ascending")])
        if tile["low"][0] == tile["high"][0]:
            return compare(tile, np.arange(len(tile)) + 1)
        is_low = tile["block"].to_numpy() == tile["low"].to_numpy()
        return compare(tile, np.where(is_low, is_low.sum(), len(tile)))

    return placed.groupBy("low", "high").applyInArrow(compare_tile, schema)
