"""DuckDB SQL for the outlier queries. Stored prices are scaled by 10,000 for exact comparison."""

from pricelake.queries.trends_sql import FACTS_WITH_COMMODITY, SERIES_KEY

IS_BELOW_FENCE = "price < q1 - 1.5 * (q3 - q1) - 1e-9"
IS_ABOVE_FENCE = "price > q3 + 1.5 * (q3 - q1) + 1e-9"
IS_OUTSIDE_FENCES = f"(NOT isnan(price) AND ({IS_BELOW_FENCE} OR {IS_ABOVE_FENCE}))"

_SCALED_PRICE = "(price_value * 10000)::BIGINT::DOUBLE"


def with_quartiles(relation: str, price: str, group_key: str) -> str:
    """Build a subquery adding ``price`` and each group's finite-price quartiles to ``relation``."""
    window_clause = f"FILTER (isfinite({price})) OVER (PARTITION BY {group_key})"
    return f"""(SELECT *, {price} AS price, quantile_cont({price}, 0.25) {window_clause} AS q1,
                       quantile_cont({price}, 0.75) {window_clause} AS q3 FROM {relation})"""


_STAGED_BY_COMMODITY = with_quartiles("staged_facts", "price_value", "commodity_id")
_ANOMALY_TYPE = "if(price < 0, 'NEGATIVE_PRICE', 'IQR_OUTLIER') AS anomaly_type"

ANOMALY_REPORT_SQL = f"""
SELECT observation_id, commodity_code, region_code, price_month, price_value, {_ANOMALY_TYPE}
FROM {with_quartiles("fact_price_monthly", _SCALED_PRICE, "commodity_id")}
JOIN dim_commodity USING (commodity_id) JOIN dim_region USING (region_id)
WHERE price < 0 OR {IS_OUTSIDE_FENCES}
ORDER BY commodity_code, price_month, observation_id
"""

GROUP_QUARTILES_SQL = f"""
SELECT commodity_code, count(*) AS obs_count, max(q1) / 10000 AS q1, max(q3) / 10000 AS q3,
       max(q1 - 1.5 * (q3 - q1)) / 10000 AS lower_fence,
       max(q3 + 1.5 * (q3 - q1)) / 10000 AS upper_fence
FROM {with_quartiles(FACTS_WITH_COMMODITY, _SCALED_PRICE, "commodity_code")} GROUP BY 1
"""

SERIES_OUTLIERS_SQL = f"""
SELECT observation_id, {SERIES_KEY}, price_month, price_value, q1 / 10000 AS q1, q3 / 10000 AS q3
FROM {with_quartiles("fact_price_monthly", _SCALED_PRICE, SERIES_KEY)}
WHERE q1 < q3 AND {IS_OUTSIDE_FENCES}
"""

OVERALL_OUTLIER_FLAGS_SQL = f"""
SELECT entry_id, price_value, coalesce(q1 < q3 AND {IS_OUTSIDE_FENCES}, false) AS is_outlier
FROM {with_quartiles("staged_facts", "price_value", "NULL")}
"""

COMMODITY_OUTLIER_FLAGS_SQL = f"""
SELECT entry_id, commodity_id, price_value,
       coalesce(commodity_id IS NOT NULL AND q1 < q3 AND {IS_OUTSIDE_FENCES}, false) AS is_outlier
FROM {_STAGED_BY_COMMODITY}
"""

STAGED_ANOMALIES_SQL = f"""
SELECT entry_id, batch_id, commodity_id, price_value, {_ANOMALY_TYPE}
FROM {_STAGED_BY_COMMODITY}
WHERE commodity_id IS NOT NULL AND isfinite(price) AND (price < 0 OR {IS_OUTSIDE_FENCES})
"""

SLIPPED_DECIMAL_POINTS_SQL = f"""
WITH priced AS (
    SELECT observation_id, {SERIES_KEY}, price_month, price_value
    FROM fact_price_monthly WHERE price_value > 0
), months AS (
    SELECT {SERIES_KEY}, price_month,
           lag(arg_max(price_value, observation_id)) OVER by_month AS prev_price,
           lead(arg_max(price_value, observation_id)) OVER by_month AS next_price
    FROM priced GROUP BY {SERIES_KEY}, price_month
    WINDOW by_month AS (PARTITION BY {SERIES_KEY} ORDER BY price_month)
), neighbours AS (FROM priced JOIN months USING ({SERIES_KEY}, price_month))
SELECT *, price_value / pow(10, places) AS likely_price
FROM (SELECT *, unnest(range(-14, 15))::INT AS places FROM neighbours)
WHERE places <> 0 AND likely_price < 1.5 * prev_price AND prev_price < 1.5 * likely_price
  AND likely_price < 1.5 * next_price AND next_price < 1.5 * likely_price
"""
