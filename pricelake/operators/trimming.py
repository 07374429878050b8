"""Iteratively remove outliers until none remain.

A naive implementation would scan the table several times per pass. Because each pass leaves a
contiguous slice of the sorted prices, all passes can instead be simulated on a group's value ranges
(see ``quantiles``). Ranges containing a quartile or an IQR fence are split and the simulation is
repeated until the result is exact. This takes two or three scans regardless of the number of passes.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr
from pyspark.sql.types import BooleanType

from pricelake.cluster import checkpoint
from pricelake.functions.numbers import (
    TICKS_PER_UNIT,
    from_ticks,
    mean_price,
    to_decimal_price,
    sum_prices,
    to_ticks,
)
from pricelake.operators.joins import broadcast_if_small
from pricelake.operators.outliers import IQR_MULTIPLIER
from pricelake.operators.quantiles import (
    bucketize_values,
    split_ranges,
    aggregate_value_ranges,
)
from pricelake.schemas import INT, extend_schema


class _SortedRanges:
    """Rank and value lookups over sorted ranges, tracking which ranges needed interpolation."""

    def __init__(self, ranges: pa.Table) -> None:
        self.low, self.high, self.size = (
            ranges[c].to_numpy() for c in ("low", "high", "size")
        )
        self.first_rank = np.cumsum(self.size) - self.size
        self.guessed = np.zeros(len(ranges), dtype=bool)

    def _note_guess(self, index: int) -> None:
        # The exact result may lie just past a range boundary, so split the adjacent ranges too.
        self.guessed[max(index - 1, 0) : index + 2] = True

    def value_at(self, rank: int) -> float:
        index = np.searchsorted(self.first_rank, rank, "right") - 1
        width = self.high[index] - self.low[index]
        if width == 0:
            return self.low[index]
        self._note_guess(index)
        return self.low[index] + width * (rank - self.first_rank[index]) / (
            self.size[index] - 1
        )

    def quantile(self, start: int, stop: int, fraction: float) -> float:
        position = start + (stop - start - 1) * fraction
        lower = self.value_at(math.floor(position))
        upper = self.value_at(math.ceil(position))
        return lower + (upper - lower) * (position % 1)

    def rank_of(self, value: float, side: str) -> int:
        """Count the values less than ``value``, including equal values if ``side`` is "right"."""
        index = np.searchsorted(self.high, value, side)
        if index == np.searchsorted(self.low, value, side):
            return int(self.size[:index].sum())
        self._note_guess(index)
        fraction = (value - self.low[index]) / (self.high[index] - self.low[index])
        return int(self.first_rank[index] + 1 + fraction * (self.size[index] - 2))


def _simulate_trim_passes(ranges: pa.Table, k: float) -> pa.Table:
    """Simulate trimming on one group's ranges, adding ``kept``, ``in_doubt`` and ``passes``."""
    ranges = ranges.sort_by("low")
    prices = _SortedRanges(ranges)
    start, stop, passes = 0, int(prices.size.sum()), 0
    while start < stop:
        q1 = prices.quantile(start, stop, 0.25)
        q3 = prices.quantile(start, stop, 0.75)
        inlier_bounds = (
            max(start, prices.rank_of(q1 - k * (q3 - q1), "left")),
            min(stop, prices.rank_of(q3 + k * (q3 - q1), "right")),
        )
        if q1 == q3 or inlier_bounds == (start, stop):
            break
        start, stop = inlier_bounds
        passes += 1
    inlier_mask = (prices.first_rank >= start) & (prices.first_rank < stop)
    return (
        ranges.append_column("kept", pa.array(inlier_mask))
        .append_column(
            "in_doubt", pa.array(prices.guessed & (prices.low < prices.high))
        )
        .append_column("passes", pa.array(np.full(len(ranges), passes, dtype=np.int32)))
    )


def trim_until_stable(
    facts: DataFrame, keys: list[str], k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Count the passes that removed outliers and summarize the remaining prices per group."""
    values = bucketize_values(facts, keys, to_ticks(col("price_value")))
    price_total = sum_prices(f"value / {TICKS_PER_UNIT}").alias("price_total")
    ranges = aggregate_value_ranges(values, keys, price_total)
    simulation_fields = {
        "kept": BooleanType(),
        "in_doubt": BooleanType(),
        "passes": INT,
    }
    schema = extend_schema(ranges.schema, **simulation_fields)

    while True:
        observation = Observation()
        simulated = ranges.groupBy(*keys).applyInArrow(
            lambda group: _simulate_trim_passes(group, k), schema
        )
        simulated = checkpoint(
            simulated.observe(observation, expr("count_if(in_doubt) AS ranges"))
        )
        if not observation.get["ranges"]:
            break
        unresolved = simulated.filter("in_doubt").select(
            *keys, "band", "low", "high", "size"
        )
        subranges = split_ranges(
            values, broadcast_if_small(unresolved), keys, [], price_total
        )
        ranges = (
            simulated.filter("NOT in_doubt")
            .drop(*simulation_fields)
            .unionByName(subranges)
        )

    inlier_count = expr("sum(if(kept, size, 0))")
    inlier_total = expr("sum(price_total) FILTER (WHERE kept)")
    return simulated.groupBy(*keys).agg(
        expr("max(passes) AS round_count"),
        inlier_count.alias("kept_rows"),
        expr("sum(if(kept, 0, size)) AS removed_rows"),
        to_decimal_price(from_ticks(expr("min(low) FILTER (WHERE kept)"))).alias(
            "min_price"
        ),
        to_decimal_price(from_ticks(expr("max(high) FILTER (WHERE kept)"))).alias(
            "max_price"
        ),
        mean_price(inlier_total, inlier_count).alias("avg_price"),
    )
