"""DuckDB SQL for the dashboard queries."""

from pricelake.queries.outliers_sql import (
    IS_ABOVE_FENCE,
    IS_BELOW_FENCE,
    IS_OUTSIDE_FENCES,
    with_quartiles,
)

CURRENT_PRICES_SQL = """
SELECT * FROM processed_prices
QUALIFY rank() OVER (PARTITION BY source_system ORDER BY run_day DESC, run_id DESC) = 1
"""

CURRENT_PRICES = f"({CURRENT_PRICES_SQL})"
FINITE_PRICES = f"(SELECT * FROM {CURRENT_PRICES} WHERE isfinite(price_value))"
_PRICES_WITH_QUARTILES = with_quartiles(FINITE_PRICES, "price_value", "commodity_code")

FILTER_DOMAINS_SQL = f"""
WITH prices AS {CURRENT_PRICES}, choices(domain_name, domain_value) AS (
    SELECT 'commodity', commodity_code FROM prices
    UNION SELECT 'region', region_code FROM prices
    UNION SELECT 'first_year', year(min(price_month))::TEXT FROM prices
    UNION SELECT 'last_year', year(max(price_month))::TEXT FROM prices
)
SELECT *, row_number() OVER (PARTITION BY domain_name ORDER BY domain_value)::INT AS sort_no
FROM choices WHERE domain_value IS NOT NULL
"""

SLICE_PRICES_SQL = f"""
SELECT * FROM {CURRENT_PRICES}
WHERE commodity_code IN ('CEREALS', 'OILS', 'SUGAR', 'UNKNOWN')
  AND region_code IN ('GLOBAL', 'XA_NORTH') AND year(price_month) BETWEEN 2020 AND 2024
"""

SLICE_SUMMARY_SQL = f"""
SELECT slice_name, count(price_month) AS row_count,
       strftime(min(price_month), '%Y-%m') AS first_month,
       strftime(max(price_month), '%Y-%m') AS last_month
FROM (VALUES ('all'), ('staples'), ('none')) slices(slice_name)
LEFT JOIN {CURRENT_PRICES}
  ON slice_name = 'all'
  OR (slice_name = 'staples' AND commodity_code IN ('CEREALS', 'OILS', 'SUGAR')
      AND region_code = 'GLOBAL' AND year(price_month) BETWEEN 2020 AND 2024)
GROUP BY 1
"""

SERIES_POINTS_SQL = f"""
SELECT commodity_code, region_code, source_system, price_month,
       (price_month - DATE '0001-01-01' + 1)::INT AS ordinal_day, price_value
FROM {FINITE_PRICES} ORDER BY commodity_code, price_month
"""

DESCRIBE_PRICES_SQL = f"""
SELECT count(*) AS price_count, avg(price_value) AS mean_price,
       median(price_value) AS median_price,
       if(count(*) = 1, 0, stddev_samp(price_value)) AS std_price,
       min(price_value) AS min_price, max(price_value) AS max_price
FROM {FINITE_PRICES}
"""

COMMODITY_STATISTICS_SQL = f"""
SELECT commodity_code, count(*) AS price_count, avg(price) AS mean_price,
       median(price) AS median_price, stddev_samp(price) AS std_price, min(price) AS min_price,
       max(price) AS max_price, count(*) FILTER (q1 < q3 AND {IS_OUTSIDE_FENCES}) AS outlier_count
FROM {_PRICES_WITH_QUARTILES} GROUP BY 1
"""

COMMODITY_RANKING_SQL = f"""
SELECT commodity_code,
       row_number() OVER (ORDER BY avg(price_value) DESC, commodity_code)::INT AS rank_no,
       count(*) AS row_count, avg(price_value) AS mean_price
FROM {FINITE_PRICES} GROUP BY 1 ORDER BY rank_no
"""

PRICE_HISTOGRAM_SQL = f"""
WITH prices AS {FINITE_PRICES}, extent AS (
    SELECT if(min(price_value) = max(price_value), 0.5, 0) AS margin,
           min(price_value) - margin AS low, max(price_value) + margin AS high
    FROM prices HAVING count(*) > 0
), bins AS (
    SELECT bin_no::INT AS bin_no, low + (high - low) * (bin_no - 1) / 40 AS lower_edge,
           if(bin_no = 40, high, low + (high - low) * bin_no / 40) AS upper_edge
    FROM (SELECT *, unnest(range(1, 41)) AS bin_no FROM extent)
)
SELECT bins.*, count(price_value) AS price_count
FROM bins LEFT JOIN prices
  ON price_value >= lower_edge - 1e-9 AND (price_value < upper_edge - 1e-9 OR bin_no = 40)
GROUP BY ALL
"""

BOX_SUMMARY_SQL = f"""
SELECT commodity_code, count(*) AS price_count,
       least(q1, min(price) FILTER (NOT {IS_BELOW_FENCE})) AS whisker_low, q1,
       median(price) AS median_price, q3,
       greatest(q3, max(price) FILTER (NOT {IS_ABOVE_FENCE})) AS whisker_high,
       count(*) FILTER ({IS_BELOW_FENCE}) AS fliers_low, count(*) FILTER ({IS_ABOVE_FENCE}) AS fliers_high
FROM {_PRICES_WITH_QUARTILES} GROUP BY commodity_code, q1, q3
"""

OUTLIER_LISTING_SQL = f"""
SELECT row_number() OVER (ORDER BY commodity_code, price_month, source_system, ordinal)::INT
           AS list_no,
       commodity_code, region_code, price_month, price_value, currency_code,
       count(*) OVER () AS total_outliers
FROM {_PRICES_WITH_QUARTILES} WHERE q1 < q3 AND {IS_OUTSIDE_FENCES} QUALIFY list_no <= 200
"""

BOX_FLIERS_SQL = f"""
SELECT commodity_code, region_code, source_system, price_month, price_value,
       if({IS_BELOW_FENCE}, 'LOW', 'HIGH') AS flier_side
FROM {_PRICES_WITH_QUARTILES} WHERE {IS_OUTSIDE_FENCES}
"""

_COLUMN_STATISTICS_TEMPLATE = """
SELECT '{0}' AS table_name, '{1}' AS column_name, count(*) AS value_count, avg(x) AS mean_value,
       median(x) AS median_value, if(count(*) = 1, 0, stddev_samp(x)) AS std_value,
       min(x) AS min_value, max(x) AS max_value
FROM (SELECT {1}::DOUBLE AS x FROM {0}) WHERE isfinite(x)
"""

COLUMN_STATISTICS_SQL = f"""
{_COLUMN_STATISTICS_TEMPLATE.format("staged_facts", "price_value")}
UNION ALL {_COLUMN_STATISTICS_TEMPLATE.format("fact_price_monthly", "price_value")}
UNION ALL {_COLUMN_STATISTICS_TEMPLATE.format("run_manifests", "row_count")}
"""
