"""The star schema's three tables and the joins between them."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from pricelake.operators.joins import broadcast_if_files_small
from pricelake.operators.ordering import latest_per_key
from pricelake.schemas import GRAIN


class StarSchema(NamedTuple):
    """A point-in-time snapshot of the fact table and its dimensions."""

    facts: DataFrame
    commodities: DataFrame
    regions: DataFrame


def deduplicate_by_grain(facts: DataFrame) -> DataFrame:
    """Keep the fact with the highest id for each grain key. A valid fact table is unchanged."""
    return latest_per_key(facts, GRAIN, ["observation_id"])


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    join_key: str,
    *columns: str,
    how: str = "inner"
) -> DataFrame:
    """Join a dimension's ``columns`` on ``join_key``, broadcasting it if small to avoid a shuffle."""
    return df.join(
        broadcast_if_files_small(dimension.select(join_key, *columns)), join_key, how
    )


def with_commodity(
    facts: DataFrame, commodities: DataFrame, *extra_columns: str, how: str = "inner"
) -> DataFrame:
    """Add ``commodity_code`` and any ``extra_columns``, dropping unmatched facts by default."""
    return join_dimension(
        facts, commodities, "commodity_id", "commodity_code", *extra_columns, how=how
    )


def with_region(
    facts: DataFrame, regions: DataFrame, *extra_columns: str, how: str = "inner"
) -> DataFrame:
    """Add ``region_code`` and any ``extra_columns``, dropping unmatched facts by default."""
    return join_dimension(
        facts, regions, "region_id", "region_code", *extra_columns, how=how
    )


def with_codes(star: StarSchema) -> DataFrame:
    """Inner-join the facts to both dimensions to add the commodity and region codes."""
    return with_region(with_commodity(star.facts, star.commodities), star.regions)
