"""DuckDB SQL for the queries over the raw layer."""

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x85]"
# DuckDB's upper() maps characters one-to-one, so handle common multi-character mappings explicitly.
_NORMALIZED_NAME = f"""upper(replace(replace(
    regexp_replace(coalesce(commodity_name, ''), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'),
    'ß', 'SS'), 'ﬁ', 'FI'))"""
_NUMBER_PATTERN = r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)"
_KNOWN_NAMES = "('FOOD PRICE INDEX', 'MEAT', 'DAIRY', 'CEREALS', 'OILS', 'SUGAR')"

_PARSED_RECORDS = rf"""(
    SELECT *, {_NORMALIZED_NAME} AS normal_name,
           if(normal_name IN {_KNOWN_NAMES}, replace(normal_name, ' ', '_'), 'UNKNOWN') AS code,
           coalesce(regexp_full_match(ref_period, '[0-9]{{4}}-(0?[1-9]|1[0-2])')
                    AND ref_period NOT LIKE '0000%', false) AS kept,
           try_cast(regexp_extract(price_text, '^[ \t-\r]*({_NUMBER_PATTERN})[ \t-\r]*$', 1, 'i') AS DOUBLE)
               AS price
    FROM raw_records
)"""

CLEAN_PRICES_SQL = f"""
SELECT source_name AS source_system, run_day, run_id, ordinal, code AS commodity_code,
       'GLOBAL' AS region_code, try_cast(ref_period || '-01' AS DATE) AS price_month,
       if(price > 0, price, 0) AS price_value, coalesce(currency, 'INDEX_POINTS') AS currency_code,
       coalesce(unit, 'index_points') AS unit, coalesce(source_url, '') AS source_url,
       record_id AS source_record_id
FROM {_PARSED_RECORDS} WHERE kept
"""

CLEANING_QUALITY_SQL = f"""
SELECT source_name, count(*) AS raw_rows, count(*) FILTER (NOT kept) AS dropped_rows,
       count(*) FILTER (kept AND code = 'UNKNOWN') AS unknown_rows,
       count(*) FILTER (kept AND price IS NULL) AS imputed_prices,
       count(*) FILTER (kept AND price < 0) AS clipped_prices,
       count(*) FILTER (kept AND price > 0 AND isinf(price)) AS infinite_prices,
       count(*) FILTER (kept AND currency || unit || source_url IS NULL) AS defaulted_rows
FROM {_PARSED_RECORDS} GROUP BY 1
"""

UNMAPPED_NAMES_SQL = f"""
SELECT normal_name, count(*) AS row_count, count(DISTINCT source_name) AS source_count,
       min(run_day) AS first_run_day, max(run_day) AS last_run_day
FROM {_PARSED_RECORDS} WHERE code = 'UNKNOWN' GROUP BY 1
"""

_RUN_FILES = """(
    SELECT file_path, unnest(regexp_extract(file_path,
               '(?s)^(raw|processed)/([^/]+)/ingested_at=([^/]+)/run_id=([^/]+)/(.*)$',
               ['layer', 'source_name', 'run_day', 'run_id', 'file_name']))
    FROM lake_files
)"""

LATEST_RUNS_SQL = f"""
SELECT layer, source_name, run_day, run_id, file_path,
       count(*) OVER (PARTITION BY layer, source_name) AS run_count
FROM {_RUN_FILES}
WHERE layer || '/' || file_name IN ('raw/records.parquet', 'processed/prices_processed.parquet')
QUALIFY row_number() OVER (PARTITION BY layer, source_name ORDER BY run_day DESC, run_id DESC) = 1
"""

INCOMPLETE_RUNS_SQL = f"""
WITH required(layer, missing_file) AS (
    VALUES ('raw', 'records.csv'), ('raw', 'records.json'), ('raw', 'records.parquet'),
           ('raw', '_manifest.json'), ('processed', 'prices_processed.csv'),
           ('processed', 'prices_processed.parquet')
)
SELECT layer, source_name, run_day, run_id, missing_file
FROM {_RUN_FILES} JOIN required USING (layer)
EXCEPT SELECT layer, source_name, run_day, run_id, file_name FROM {_RUN_FILES}
"""

RUN_AUDIT_SQL = """
WITH stored AS (
    SELECT source_name, run_day, run_id, count(*) AS total, count(DISTINCT ordinal) AS ordinals
    FROM raw_records GROUP BY ALL
), logged AS (
    SELECT DISTINCT source_system AS source_name, partition_ingested_at[13:] AS run_day,
           partition_run_id[8:] AS run_id, row_count AS manifest_rows
    FROM run_manifests
    WHERE starts_with(partition_ingested_at, 'ingested_at=')
      AND starts_with(partition_run_id, 'run_id=')
)
SELECT source_name, run_day, run_id, manifest_rows, coalesce(total, 0) AS stored_rows,
       coalesce(ordinals, 0) AS distinct_rows,
       CASE WHEN manifest_rows IS NULL THEN 'NO_MANIFEST'
            WHEN total IS NULL THEN if(manifest_rows = 0, 'EMPTY', 'NO_DATA')
            WHEN ordinals < manifest_rows THEN 'MISSING_ROWS'
            WHEN ordinals > manifest_rows THEN 'EXTRA_ROWS'
            WHEN total > ordinals THEN 'REPEATED_ROWS' ELSE 'OK' END AS run_status
FROM stored FULL JOIN logged USING (source_name, run_day, run_id)
"""

LATEST_RUNS_CLEANED_SQL = f"""
SELECT * FROM ({CLEAN_PRICES_SQL})
WHERE (source_system, run_day, run_id) IN
      (SELECT (source_name, run_day, run_id) FROM ({LATEST_RUNS_SQL}) WHERE layer = 'raw')
"""

BACKFILL_SUMMARY_SQL = f"""
SELECT source_name AS source_system, run_day, run_id, count(*) AS raw_rows,
       count(*) FILTER (kept) AS processed_rows,
       count(*) FILTER (kept AND coalesce(price, 0) <= 0) AS zero_prices,
       count(*) FILTER (kept AND code = 'UNKNOWN') AS unknown_rows,
       min(try_cast(ref_period || '-01' AS DATE)) FILTER (kept) AS first_month,
       max(try_cast(ref_period || '-01' AS DATE)) FILTER (kept) AS last_month
FROM {_PARSED_RECORDS} GROUP BY 1, 2, 3
"""

_OBSERVATION_KEY = "source_system, commodity_code, price_month"
_KNOWN_PRICES = (
    f"(SELECT * FROM ({CLEAN_PRICES_SQL}) WHERE commodity_code <> 'UNKNOWN')"
)
NEWEST_FIRST = "run_day DESC, run_id DESC, ordinal DESC"

PRICE_REVISIONS_SQL = f"""
SELECT {_OBSERVATION_KEY}, run_day, run_id, lag(run_day) OVER by_run AS previous_run_day,
       lag(run_id) OVER by_run AS previous_run_id, lag(new_price) OVER by_run AS old_price,
       new_price
FROM (SELECT {_OBSERVATION_KEY}, run_day, run_id, arg_max(price_value, ordinal) AS new_price
      FROM {_KNOWN_PRICES} GROUP BY ALL)
WINDOW by_run AS (PARTITION BY {_OBSERVATION_KEY} ORDER BY run_day, run_id)
QUALIFY old_price <> new_price
"""

PRICES_AS_KNOWN_SQL = f"""
SELECT {_OBSERVATION_KEY}, run_day, run_id, price_value AS known_price, current_price
FROM (SELECT *, first_value(price_value) OVER (PARTITION BY {_OBSERVATION_KEY}
                                               ORDER BY {NEWEST_FIRST}) AS current_price
      FROM {_KNOWN_PRICES})
WHERE run_day <= '2025-07-31'
QUALIFY row_number() OVER (PARTITION BY {_OBSERVATION_KEY} ORDER BY {NEWEST_FIRST}) = 1
"""

FACT_LINEAGE_SQL = f"""
SELECT observation_id, count(DISTINCT (run_day, run_id)) FILTER (run_id IS NOT NULL) AS run_count,
       first(run_day ORDER BY {NEWEST_FIRST}) AS run_day,
       first(run_id ORDER BY {NEWEST_FIRST}) AS run_id,
       first(price_text ORDER BY {NEWEST_FIRST}) AS price_text
FROM fact_price_monthly
LEFT JOIN raw_records ON source_name = source_system AND record_id = source_record_id
GROUP BY 1
"""

FORMAT_FIGURES_SQL = """
SELECT unnest(['csv', 'json', 'parquet']) AS file_format, *
FROM (SELECT source_name, count(DISTINCT (run_day, run_id)) AS run_count, count(*) AS row_count,
             count(*) - count(nullif(price_text, '')) AS blank_prices,
             sum(length(concat(commodity_name, symbol, price_text, currency, ref_period, unit,
                               source_url, collected_at, record_id)))::BIGINT AS text_chars
      FROM raw_records GROUP BY 1)
"""

REBASED_RUNS_SQL = f"""
WITH usable AS (
    SELECT {_OBSERVATION_KEY}, run_day, run_id, arg_max(price_value, ordinal) AS price
    FROM {_KNOWN_PRICES} GROUP BY ALL HAVING isfinite(price) AND price > 0
), numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY source_system ORDER BY run_day, run_id) AS n
    FROM usable
), runs AS (
    SELECT DISTINCT source_system, run_day, run_id, n FROM numbered
), ratios AS (
    SELECT source_system, a.n, a.price / b.price AS ratio,
           median(ratio) OVER (PARTITION BY source_system, a.n) AS middle
    FROM numbered a JOIN numbered b USING ({_OBSERVATION_KEY}) WHERE a.n = b.n + 1
)
SELECT a.source_system, a.run_day, a.run_id, b.run_day AS previous_run_day,
       b.run_id AS previous_run_id, count(ratio) AS compared_prices, max(middle) AS factor,
       count(ratio) >= 12 AND abs(max(middle) - 1) > 0.01 + 1e-9
           AND 10 * count(*) FILTER (abs(ratio / middle - 1) <= 0.01 + 1e-9) >= 9 * count(ratio)
           AS is_rebased
FROM runs a LEFT JOIN ratios USING (source_system, n)
JOIN runs b ON b.source_system = a.source_system AND a.n = b.n + 1
GROUP BY 1, 2, 3, 4, 5
"""

SOURCE_FRESHNESS_SQL = """
WITH runs AS (
    SELECT source_system, row_count, try_cast(partition_ingested_at[13:] AS DATE) AS day
    FROM run_manifests WHERE day IS NOT NULL
), deliveries AS (
    SELECT source_system, day, day - lag(day) OVER (PARTITION BY source_system ORDER BY day) AS gap
    FROM runs WHERE row_count > 0 GROUP BY 1, 2
)
SELECT source_system, count(day)::INT AS delivery_days, max(day) AS last_delivery,
       median(gap) AS usual_interval,
       ((SELECT max(day) FROM runs) - max(day))::INT AS days_silent,
       count(day) = 0 OR (SELECT max(day) FROM runs) - max(day) > 2 * median(gap) AS is_overdue
FROM (SELECT DISTINCT source_system FROM runs) LEFT JOIN deliveries USING (source_system) GROUP BY 1
"""
