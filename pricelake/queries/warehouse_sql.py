"""DuckDB SQL for the warehouse queries. Surrogate keys generated by a job are returned as null."""

from pricelake.queries.dashboard_sql import CURRENT_PRICES
from pricelake.queries.lake_sql import (
    CLEAN_PRICES_SQL,
    LATEST_RUNS_CLEANED_SQL,
    NEWEST_FIRST,
)
from pricelake.queries.trends_sql import STAR_JOIN

GRAIN = "commodity_id, region_id, price_month, source_system"
_RUN_KEY = "source_system, run_day, run_id"

# Cast via text to use the price's shortest decimal representation.
_STORED_PRICE = "try_cast(price_value::TEXT AS DECIMAL(14, 4))"
_RULES = [
    *(
        ("NOT_NULL", column, f"{column} IS NULL")
        for column in [*GRAIN.split(", "), "price_value", "source_record_id"]
    ),
    ("TOO_LONG", "currency_code", "length(currency_code) > 16"),
    ("TOO_LONG", "unit", "length(unit) > 32"),
    ("TOO_LONG", "source_system", "length(source_system) > 64"),
    ("TOO_LONG", "source_record_id", "length(source_record_id) > 256"),
    (
        "OUT_OF_RANGE",
        "price_value",
        f"price_value IS NOT NULL AND {_STORED_PRICE} IS NULL",
    ),
    ("NEGATIVE", "price_value", f"coalesce({_STORED_PRICE}, price_value) < 0"),
    ("NOT_FIRST_DAY", "price_month", "day(price_month) <> 1"),
]
IS_INVALID = f"coalesce({' OR '.join(condition for _, _, condition in _RULES)}, false)"


def with_dimension_ids(prices_sql: str) -> str:
    """Return SQL that adds dimension ids to processed prices, dropping rows with unknown codes."""
    return f"""(SELECT prices.*, commodity_id, region_id FROM {prices_sql} prices
                JOIN dim_commodity USING (commodity_code) JOIN dim_region USING (region_code))"""


def _with_global_region(prices_sql: str) -> str:
    return with_dimension_ids(
        f"(SELECT * REPLACE ('GLOBAL' AS region_code) FROM ({prices_sql}))"
    )


def latest_valid_per_grain(
    source_sql: str, batch_key: str = _RUN_KEY, order_by: str = NEWEST_FIRST
) -> str:
    """Return SQL for the latest row per grain key, excluding batches with any invalid row."""
    return f"""(
        SELECT * REPLACE ({_STORED_PRICE} AS price_value)
        FROM (SELECT * FROM {source_sql} QUALIFY NOT bool_or({IS_INVALID}) OVER (PARTITION BY {batch_key}))
        QUALIFY row_number() OVER (PARTITION BY {GRAIN} ORDER BY {order_by}) = 1
    )"""


def _merged(incoming_sql: str) -> str:
    return f"""
        WITH incoming AS {incoming_sql}
        SELECT *, 'KEPT' AS change_kind FROM fact_price_monthly ANTI JOIN incoming USING ({GRAIN})
        UNION ALL
        SELECT f.observation_id, commodity_id, region_id, price_month, i.price_value,
               coalesce(i.currency_code, 'INDEX_POINTS'), coalesce(i.unit, 'index_points'),
               source_system, i.source_url, TIMESTAMPTZ '2025-11-01 00:00:00+00',
               i.source_record_id, if(f.observation_id IS NULL, 'INSERTED', 'UPDATED')
        FROM incoming i LEFT JOIN fact_price_monthly f USING ({GRAIN})"""


FACT_ROW_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT entry_id, batch_id, '{rule}' AS rule_name, '{column}' AS column_name
        FROM staged_facts WHERE {condition}""" for rule, column, condition in _RULES
)

KEY_CLASHES_SQL = "\nUNION ALL\n".join(
    f"""SELECT entry_id, '{name}' AS key_name, count(*) OVER (PARTITION BY {key}) AS staged_rows,
               stored_observation_id
        FROM staged_facts
        LEFT JOIN (SELECT observation_id AS stored_observation_id, {key} FROM fact_price_monthly)
            USING ({key})
        WHERE {key.replace(",", " IS NOT NULL AND")} IS NOT NULL
        QUALIFY staged_rows > 1 OR stored_observation_id IS NOT NULL"""
    for name, key in {"OBSERVATION_ID": "observation_id", "GRAIN": GRAIN}.items()
)

ORPHAN_FACTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{origin}' AS origin, {row_id} AS row_id, '{dim}_id' AS column_name,
               {dim}_id AS missing_id
        FROM {table} ANTI JOIN dim_{dim} USING ({dim}_id) WHERE {dim}_id IS NOT NULL"""
    for origin, table, row_id in [
        ("stored", "fact_price_monthly", "observation_id"),
        ("staged", "staged_facts", "entry_id"),
    ]
    for dim in ["commodity", "region"]
)

LOAD_PREVIEW_SQL = f"""
WITH runs AS (
    SELECT source_system, run_id, count(*) AS rows_read FROM {CURRENT_PRICES} GROUP BY ALL
), sent AS (
    SELECT source_system, count(*) AS sent, count(*) FILTER ({IS_INVALID}) AS bad
    FROM {with_dimension_ids(CURRENT_PRICES)} GROUP BY 1
), grains AS (
    SELECT source_system, count(*) FILTER (f.price_value IS NULL) AS added,
           count(*) FILTER (f.price_value <> w.price_value) AS repriced,
           count(*) FILTER (f.price_value = w.price_value) AS same
    FROM {latest_valid_per_grain(with_dimension_ids(CURRENT_PRICES))} w
    LEFT JOIN fact_price_monthly f USING ({GRAIN}) GROUP BY 1
)
SELECT runs.*, rows_read - coalesce(sent, 0) AS rows_skipped, coalesce(sent, 0) AS rows_sent,
       coalesce(bad, 0) AS bad_rows, coalesce(added, 0) AS new_grains,
       coalesce(repriced, 0) AS repriced_grains, coalesce(same, 0) AS same_grains
FROM runs LEFT JOIN sent USING (source_system) LEFT JOIN grains USING (source_system)
"""

_REJECTIONS = "\nUNION ALL\n".join(
    f"""SELECT {_RUN_KEY}, count(*) AS rows_sent, count(*) FILTER (is_bad) AS bad_rows,
               '{rule}' AS rule_name, '{column}' AS column_name
        FROM sent GROUP BY 1, 2, 3 HAVING bool_or({condition})"""
    for rule, column, condition in _RULES
)

REFUSED_RUNS_SQL = f"""
WITH sent AS (SELECT *, {IS_INVALID} AS is_bad FROM {_with_global_region(CLEAN_PRICES_SQL)})
{_REJECTIONS}
"""

RECONCILIATION_SQL = f"""
WITH lake AS (
    SELECT source_system, commodity_code, region_code, price_month, ordinal,
           {_STORED_PRICE} AS lake_price
    FROM {CURRENT_PRICES}
    QUALIFY row_number() OVER (PARTITION BY source_system, commodity_code, region_code, price_month
                               ORDER BY ordinal DESC) = 1
), facts AS (
    SELECT * FROM {STAR_JOIN} WHERE source_system IN (SELECT source_system FROM processed_prices)
)
SELECT source_system, commodity_code, region_code, price_month, observation_id, lake_price,
       price_value AS stored_price,
       CASE WHEN observation_id IS NULL THEN 'LAKE_ONLY' WHEN ordinal IS NULL THEN 'WAREHOUSE_ONLY'
            ELSE 'PRICE_DIFFERS' END AS difference
FROM lake FULL JOIN facts USING (source_system, commodity_code, region_code, price_month)
WHERE (lake_price = price_value) IS NOT TRUE
"""

FACTS_AFTER_ETL_SQL = _merged(
    latest_valid_per_grain(_with_global_region(LATEST_RUNS_CLEANED_SQL))
)

FACTS_AFTER_REGIONAL_LOAD_SQL = _merged(
    latest_valid_per_grain(with_dimension_ids(CURRENT_PRICES))
)

_BATCHES_WITHOUT_ORPHANS = f"""(
    SELECT * FROM staged_facts WHERE batch_id NOT IN (
        SELECT batch_id FROM staged_facts
        JOIN ({ORPHAN_FACTS_SQL}) ON origin = 'staged' AND row_id = entry_id)
)"""

FACTS_AFTER_STAGED_LOAD_SQL = _merged(
    latest_valid_per_grain(_BATCHES_WITHOUT_ORPHANS, "batch_id", "entry_id DESC")
)

REBUILT_FACTS_SQL = f"""
SELECT NULL::BIGINT AS observation_id, commodity_id, region_id, price_month, price_value,
       currency_code, unit, source_system, source_url, source_record_id, run_day, run_id
FROM {latest_valid_per_grain(_with_global_region(CLEAN_PRICES_SQL))}
"""

SENT_AND_STORED_SQL = f"""
WITH sent AS (
    SELECT source_system, if(bool_or({IS_INVALID}), 0, count(*)) AS sent
    FROM {_with_global_region(CURRENT_PRICES)} GROUP BY 1
), kept AS (
    SELECT source_system, count(*) AS facts, sum(price_value) AS total
    FROM {latest_valid_per_grain(_with_global_region(CURRENT_PRICES))} GROUP BY 1
)
SELECT source_system, coalesce(sent, 0) AS rows_sent, coalesce(facts, 0) AS stored_rows,
       coalesce(total, 0)::DECIMAL(28, 4) AS price_sum
FROM (SELECT DISTINCT source_system FROM processed_prices)
LEFT JOIN sent USING (source_system) LEFT JOIN kept USING (source_system)
"""

_MEMBERS = """(
    SELECT 'commodity' AS dim_name, commodity_code AS code, commodity_id AS dim_id,
           display_name AS stored_name, category AS stored_detail,
           (SELECT count(*) FROM fact_price_monthly f WHERE f.commodity_id = d.commodity_id)
               AS facts
    FROM dim_commodity d
    UNION ALL
    SELECT 'region', region_code, region_id, region_name, country_iso,
           (SELECT count(*) FROM fact_price_monthly f WHERE f.region_id = d.region_id)
    FROM dim_region d
)"""

SEEDED_DIMENSIONS_SQL = f"""
WITH standard(dim_name, code, detail_text) AS (
    VALUES ('region', 'GLOBAL', NULL), ('region', 'BR_SOUTH', 'BR'),
           ('region', 'BR_CENTER_WEST', 'BR'), ('region', 'US_MIDWEST', 'US'),
           ('commodity', 'FOOD_PRICE_INDEX', 'composite_index'), ('commodity', 'MEAT', 'livestock'),
           ('commodity', 'DAIRY', 'livestock'), ('commodity', 'CEREALS', 'crops'),
           ('commodity', 'OILS', 'oils_fats'), ('commodity', 'SUGAR', 'sugar')
)
SELECT dim_name, code, dim_id, if(dim_id IS NULL, detail_text, stored_detail) AS detail_text,
       dim_id IS NULL AS is_new, coalesce(facts, 0) AS fact_rows
FROM {_MEMBERS} FULL JOIN standard USING (dim_name, code)
"""

INSERT_OUTCOMES_SQL = f"""
WITH asked AS (
    SELECT *, coalesce(length(code) <= if(dim_name = 'region', 32, 64)
                       AND length(display_name) <= 128
                       AND length(coalesce(detail_text, '')) <= if(dim_name = 'region', 2, 64),
                       false) AS is_valid
    FROM dim_requests LEFT JOIN {_MEMBERS} USING (dim_name, code)
    WHERE request_kind = 'insert' AND dim_name IN ('commodity', 'region')
)
SELECT request_id, dim_name, code,
       CASE WHEN NOT is_valid THEN 'INVALID'
            WHEN dim_id IS NULL AND row_number() OVER rivals = 1 THEN 'INSERTED'
            ELSE 'EXISTS' END AS outcome,
       if(is_valid, coalesce(stored_name, first_value(display_name) OVER rivals), NULL)
           AS stored_name,
       if(is_valid, dim_id, NULL) AS dim_id
FROM asked WINDOW rivals AS (PARTITION BY dim_name, code, is_valid ORDER BY request_id)
"""

DELETE_OUTCOMES_SQL = f"""
SELECT request_id, dim_name, code, coalesce(facts, 0) AS fact_rows,
       CASE WHEN dim_id IS NULL THEN 'UNKNOWN_CODE' WHEN facts > 0 THEN 'BLOCKED'
            ELSE 'DELETED' END AS outcome
FROM dim_requests LEFT JOIN {_MEMBERS} USING (dim_name, code)
WHERE request_kind = 'delete' AND dim_name IN ('commodity', 'region')
"""

REKEYED_FACTS_SQL = f"""
WITH stored AS {_MEMBERS}, counting AS (
    SELECT dim_name, dim_id, if(dim_name = 'region', new_region_id, new_commodity_id) AS new_id
    FROM dim_requests JOIN stored USING (dim_name, code) WHERE request_kind = 'rekey'
    QUALIFY row_number() OVER (PARTITION BY dim_name, code ORDER BY request_id DESC) = 1
), moves AS (
    SELECT dim_name, new_id, min(dim_id) AS old_id
    FROM counting ANTI JOIN (SELECT dim_name, dim_id AS new_id FROM stored) USING (dim_name, new_id)
    WHERE new_id IS NOT NULL GROUP BY ALL HAVING count(*) = 1
)
SELECT observation_id, coalesce(c.new_id, commodity_id) AS commodity_id,
       coalesce(r.new_id, region_id) AS region_id, commodity_code, region_code, price_value
FROM fact_price_monthly
LEFT JOIN dim_commodity USING (commodity_id) LEFT JOIN dim_region USING (region_id)
LEFT JOIN moves c ON c.dim_name = 'commodity' AND c.old_id = commodity_id
LEFT JOIN moves r ON r.dim_name = 'region' AND r.old_id = region_id
"""

STORED_FACTS_SQL = "SELECT * FROM fact_price_monthly"
