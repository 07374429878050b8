"""DuckDB SQL for the final output of the streaming queries. Newly generated IDs appear as null."""

from pricelake.queries.lake_sql import CLEAN_PRICES_SQL, RUN_AUDIT_SQL
from pricelake.queries.outliers_sql import IS_OUTSIDE_FENCES
from pricelake.queries.warehouse_sql import (
    GRAIN,
    IS_INVALID,
    latest_valid_per_grain,
    with_dimension_ids,
)

DISTINCT_CLEAN_PRICES_SQL = f"SELECT DISTINCT * FROM ({CLEAN_PRICES_SQL})"

READY_RUNS_SQL = f"""
SELECT source_name, run_day, run_id, manifest_rows FROM ({RUN_AUDIT_SQL})
WHERE manifest_rows BETWEEN 1 AND distinct_rows
"""

ANOMALY_ALERTS_SQL = f"""
SELECT entry_id, commodity_id, price_value,
       if(price < 0, 'NEGATIVE_PRICE', 'IQR_OUTLIER') AS anomaly_type
FROM (SELECT *, price_value AS price FROM staged_facts)
LEFT JOIN (SELECT commodity_id, quantile_cont(price_value::DOUBLE, 0.25) AS q1,
                  quantile_cont(price_value::DOUBLE, 0.75) AS q3
           FROM fact_price_monthly GROUP BY 1) USING (commodity_id)
WHERE price < 0 OR {IS_OUTSIDE_FENCES}
"""

_VALID_ROWS = (
    f"(SELECT * FROM {with_dimension_ids('processed_prices')} WHERE NOT {IS_INVALID})"
)

FACTS_AFTER_STREAM_SQL = f"""
WITH incoming AS {latest_valid_per_grain(_VALID_ROWS)}
SELECT * EXCLUDE (ingested_at), NULL::TEXT AS run_id
FROM fact_price_monthly ANTI JOIN incoming USING ({GRAIN})
UNION ALL
SELECT observation_id, commodity_id, region_id, price_month, i.price_value, i.currency_code, i.unit,
       source_system, i.source_url, i.source_record_id, run_id
FROM incoming i LEFT JOIN fact_price_monthly USING ({GRAIN})
"""
