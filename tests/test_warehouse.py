"""Tests for warehouse constraints, loads and maintenance."""

import os
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from pricelake.functions.numbers import to_decimal_price
from pricelake.operators import constraints
from pricelake.plans import load
from pricelake.queries.collection import pages_to_monthly_trend
from pricelake.queries.dashboard import current_prices
from pricelake.queries.trends_sql import MONTHLY_TREND_SQL
from pricelake.queries.warehouse_sql import FACTS_AFTER_ETL_SQL
from pricelake.schemas import (
    GRAIN,
    STAGED_FACT_SCHEMA,
)
from pricelake.sources import catalog
from pricelake.sources.tables import read_star
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows_equal, records, rows
from tests.samples import (
    COMMODITIES,
    INF,
    NAN,
    make_timestamp,
    make_fact,
    month,
    make_price,
    make_staged_entry,
    write_star,
)


def test_to_decimal_price_rounds_from_shortest_float_representation(table):
    ties = [
        f"{integer_part}.{n:04}5"
        for integer_part in (0, -1, 127, 9_999_999_998)
        for n in range(0, 9999, 7)
    ]
    prices_df = table("text string", [(text,) for text in ties]).withColumn(
        "price", to_decimal_price(col("text").cast("double"))
    )
    assert_rows_equal(
        prices_df,
        [(t, Decimal(t).quantize(Decimal("0.0001"), ROUND_HALF_UP)) for t in ties],
    )


def test_fact_constraints_flag_values_just_past_their_limits(table):
    cases = [
        ({"price_value": -0.00004, "currency_code": None, "unit": "😀" * 32}, []),
        (
            {"price_value": 9999999999.99994, "source_system": "", "source_url": None},
            [],
        ),
        ({"price_value": -0.00005}, ["NEGATIVE"]),
        ({"price_value": 9999999999.99995}, ["OUT_OF_RANGE"]),
        ({"price_value": NAN}, ["OUT_OF_RANGE"]),
        ({"price_value": -INF}, ["NEGATIVE", "OUT_OF_RANGE"]),
        ({"price_value": None, "price_month": None}, ["NOT_NULL", "NOT_NULL"]),
        ({"price_month": date(2024, 1, 15)}, ["NOT_FIRST_DAY"]),
        ({"currency_code": "x" * 16 + " "}, ["TOO_LONG"]),
    ]
    entries_df = table(
        STAGED_FACT_SCHEMA,
        [
            make_staged_entry(n, 1.0, **overrides)
            for n, (overrides, _) in enumerate(cases)
        ],
    )
    violations_df = constraints.find_violations(
        entries_df, constraints.FACT_RULES, "entry_id"
    ).drop("column_name")
    assert_rows_equal(
        violations_df,
        [
            (n, rule)
            for n, (_, violated_rules) in enumerate(cases)
            for rule in violated_rules
        ],
    )


def test_end_to_end_pipeline_matches_stepwise_reference(spark, data_dir, duck):
    pages, sheets = (
        records(duck.table(name)) for name in ("landing_pages", "price_sheets")
    )
    records_by_run = brute_force.build_collected_runs(pages, sheets)
    paths = [
        f"raw/{source}/ingested_at={run_id[:4]}-{run_id[4:6]}-{run_id[6:8]}/run_id={run_id}/records.parquet"
        for source, run_id in records_by_run
    ]
    duck.register("lake_files", pa.table({"file_path": paths}))
    duck.register("raw_records", pa.Table.from_pylist(sum(records_by_run.values(), [])))
    duck.register("fact_price_monthly", duck.sql(FACTS_AFTER_ETL_SQL).to_arrow_table())
    assert_matches_sql(pages_to_monthly_trend(spark, data_dir), duck, MONTHLY_TREND_SQL)


def test_reports_star_schema_violations(spark, tmp_path):
    facts = [
        make_fact(1, "1"),
        make_fact(2, "1"),
        make_fact(2, "-1", region_id=9, unit=None),
    ]
    commodities = [*COMMODITIES, (3, "MEAT", None)]
    star = read_star(
        spark, write_star(tmp_path, facts, commodities, [(1, "GLOBAL", "World", "XYZ")])
    )
    assert rows(constraints.find_star_schema_violations(star)) == [
        ("dim_commodity", 1, "NOT_UNIQUE", "commodity_code"),
        ("dim_commodity", 3, "NOT_NULL", "display_name"),
        ("dim_region", 1, "TOO_LONG", "country_iso"),
        ("fact_price_monthly", 1, "NOT_UNIQUE", ", ".join(GRAIN)),
        ("fact_price_monthly", 2, "NEGATIVE", "price_value"),
        ("fact_price_monthly", 2, "NOT_NULL", "unit"),
        ("fact_price_monthly", 2, "NOT_UNIQUE", "observation_id"),
        ("fact_price_monthly", 2, "UNKNOWN_ID", "region_id"),
    ]
