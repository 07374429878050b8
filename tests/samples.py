"""Test data builders. All names, URLs and prices are fictional."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pricelake.schemas import TABLE_SCHEMAS

INF, NAN = float("inf"), float("nan")
HEADER = "Date,Food Price Index,Meat,Dairy,Cereals,Oils,Sugar"
COMMODITIES = [(1, "MEAT", "Meat", "livestock", None), (2, "OILS", "Oils", None, None)]
REGIONS = [(1, "GLOBAL", "World", None, None), (2, "NORTH", "North", "XA", "a note")]


def make_timestamp(seconds=0):
    return datetime(2025, 10, 2, 1, 30, tzinfo=timezone.utc) + timedelta(
        seconds=seconds
    )


def month(number, year=2024):
    return date(year, number, 1)


def make_sweep(day):
    return {"run_day": f"2025-05-{day:02}", "run_id": f"202505{day:02}_223000"}


def make_raw_record(ordinal, source="a", day=1, **overrides):
    defaults = {
        "commodity_name": "Meat",
        "price_text": "1",
        "ref_period": "2024-01",
        "record_id": "r",
    }
    return {
        "source_name": source,
        **make_sweep(day),
        "ordinal": ordinal,
        **defaults,
        **overrides,
    }


def make_manifest(row_count, source="a", day=1):
    return {
        "source_system": source,
        "partition_ingested_at": f"ingested_at={make_sweep(day)['run_day']}",
        "partition_run_id": f"run_id={make_sweep(day)['run_id']}",
        "row_count": row_count,
    }


_PROVENANCE = {
    "currency_code": "USD",
    "unit": "kg",
    "source_url": "u",
    "source_record_id": "r",
}
_GRAIN = {
    "commodity_id": 1,
    "region_id": 1,
    "price_month": month(1),
    "source_system": "a",
}


def make_price(ordinal, value, source="a", day=1, **overrides):
    defaults = {
        "commodity_code": "MEAT",
        "region_code": "GLOBAL",
        "price_month": month(1),
    }
    run_fields = {"source_system": source, **make_sweep(day), "ordinal": ordinal}
    return {**run_fields, **defaults, **_PROVENANCE, "price_value": value, **overrides}


def make_fact(observation_id, value, **overrides):
    fields = {
        "observation_id": observation_id,
        "price_value": Decimal(value),
        "ingested_at": make_timestamp(),
    }
    return {**_GRAIN, **_PROVENANCE, **fields, **overrides}


def make_price_history(prices, first_id=0, year=2023, **overrides):
    """Build fact rows for consecutive months starting in January, skipping None prices."""
    return [
        make_fact(
            first_id + n,
            str(value),
            price_month=month(n % 12 + 1, year + n // 12),
            **overrides,
        )
        for n, value in enumerate(prices)
        if value is not None
    ]


def make_staged_entry(entry_id, value, batch_id=1, **overrides):
    fields = {"entry_id": entry_id, "batch_id": batch_id, "price_value": value}
    return {**_GRAIN, **_PROVENANCE, **fields, **overrides}


def write_table(data_dir, name, rows):
    """Append rows to a table in ``data_dir`` as a new Parquet file."""
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"part-{part_number}.parquet"
    )


def write_star(data_dir, facts, commodities=COMMODITIES, regions=REGIONS):
    """Write the star schema's fact and dimension tables to ``data_dir`` and return its path."""
    write_table(data_dir, "fact_price_monthly", facts)
    write_table(data_dir, "dim_commodity", commodities)
    write_table(data_dir, "dim_region", regions)
    return str(data_dir)
