"""DuckDB SQL for the trend queries. Uses integer math, as DuckDB divides decimals as doubles."""


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Build SQL that rounds a ratio of integers to the nearest integer, half away from zero."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    return f"(sign({dividend} * {divisor}) * ((2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))))"


def mean(price: str = "price_value") -> str:
    """Build a SQL aggregate for the mean of a stored price, rounded to four decimal places."""
    scaled_mean = rounded_ratio(f"sum(({price} * 10000)::BIGINT)", f"count({price})")
    return f"({scaled_mean}::DECIMAL(18, 0) * 0.0001)::DECIMAL(14, 4)"


def _pct_change(current: str, previous: str) -> str:
    scaled_curr, scaled_prev = (
        f"({price} * 10000)::HUGEINT" for price in (current, previous)
    )
    basis_points = rounded_ratio(
        f"({scaled_curr} - {scaled_prev}) * 10000", scaled_prev
    )
    return f"({basis_points}::DECIMAL(22, 0) * 0.01)::DECIMAL(20, 2)"


FACTS_WITH_COMMODITY = "fact_price_monthly JOIN dim_commodity USING (commodity_id)"
STAR_JOIN = f"{FACTS_WITH_COMMODITY} JOIN dim_region USING (region_id)"
SERIES_KEY = "commodity_id, region_id, source_system"
_MONTH = "date_trunc('month', price_month)::DATE"

MONTHLY_TREND_SQL = f"""
SELECT *, lag(avg_price) OVER (PARTITION BY commodity_code ORDER BY month_ref)
              AS prev_month_avg_price,
       {_pct_change("avg_price", "prev_month_avg_price")} AS mom_pct_change
FROM (SELECT commodity_code, {_MONTH} AS month_ref, {mean()} AS avg_price
      FROM {FACTS_WITH_COMMODITY} GROUP BY 1, 2)
ORDER BY commodity_code, month_ref
"""

REGIONAL_MONTHLY_TREND_SQL = f"""
SELECT *, lag(avg_price) OVER (PARTITION BY commodity_code, region_code, currency_code, unit
                               ORDER BY month_ref) AS prev_month_avg_price,
       {_pct_change("avg_price", "prev_month_avg_price")} AS mom_pct_change
FROM (SELECT commodity_code, region_code, currency_code, unit, {_MONTH} AS month_ref,
             count(*) AS obs_count, {mean()} AS avg_price
      FROM {STAR_JOIN} GROUP BY 1, 2, 3, 4, 5)
"""

MOST_OBSERVED_SQL = f"""
SELECT commodity_code, count(*) AS obs_count_last_12m, {mean()} AS avg_price_last_12m
FROM {FACTS_WITH_COMMODITY}
WHERE price_month >= DATE '2023-12-01'
GROUP BY 1 ORDER BY 2 DESC, 3 DESC, 1 LIMIT 5
"""

MOST_OBSERVED_HISTORY_SQL = f"""
WITH facts AS (SELECT commodity_code, {_MONTH} AS month_ref, price_value FROM {FACTS_WITH_COMMODITY}),
windows AS (
    SELECT as_of_month, commodity_code, count(*) AS obs_count, {mean()} AS avg_price
    FROM (SELECT DISTINCT month_ref AS as_of_month FROM facts)
    JOIN facts ON month_ref BETWEEN as_of_month - INTERVAL 12 MONTH AND as_of_month
    GROUP BY 1, 2
)
SELECT as_of_month,
       row_number() OVER (PARTITION BY as_of_month
                          ORDER BY obs_count DESC, avg_price DESC, commodity_code)::INT AS rank_no,
       commodity_code, obs_count, avg_price
FROM windows QUALIFY rank_no <= 5
"""

SERIES_MONTHLY_CHANGE_SQL = f"""
SELECT *, {_pct_change("price_value", "prev_price")} AS pct_change
FROM (SELECT f.observation_id, f.price_month, f.price_value,
             p.price_month AS prev_month, p.price_value AS prev_price
      FROM fact_price_monthly f
      ASOF LEFT JOIN (SELECT {SERIES_KEY}, price_month,
                             arg_max(price_value, observation_id) AS price_value
                      FROM fact_price_monthly GROUP BY ALL) p
        ON f.commodity_id = p.commodity_id AND f.region_id = p.region_id
       AND f.source_system = p.source_system AND f.price_month > p.price_month)
"""

SERIES_GAPS_SQL = f"""
SELECT {SERIES_KEY}, (month_ref + INTERVAL 1 MONTH)::DATE AS gap_start,
       (next_month - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', month_ref, next_month) - 1)::INT AS missing_months
FROM (SELECT *, lead(month_ref) OVER (PARTITION BY {SERIES_KEY} ORDER BY month_ref) AS next_month
      FROM (SELECT DISTINCT {SERIES_KEY}, {_MONTH} AS month_ref FROM fact_price_monthly))
WHERE missing_months > 0
"""

ZERO_PRICE_IMPACT_SQL = f"""
SELECT commodity_code, {_MONTH} AS month_ref, count(*) AS obs_count,
       count(*) FILTER (price_value = 0) AS zero_count, {mean()} AS avg_price,
       {mean("nullif(price_value, 0)")} AS avg_price_without_zeros
FROM {FACTS_WITH_COMMODITY} GROUP BY 1, 2 HAVING zero_count > 0
"""

YEARLY_SUMMARY_SQL = f"""
SELECT commodity_code, region_code, year(price_month)::INT AS price_year, category, country_iso,
       count(*) AS obs_count, count(DISTINCT source_system) AS source_count, {mean()} AS avg_price,
       min(price_value) AS min_price, max(price_value) AS max_price
FROM {STAR_JOIN} GROUP BY 1, 2, 3, 4, 5
"""

SERIES_TRENDS_SQL = f"""
WITH points AS (
    SELECT *, price_value::DOUBLE AS price,
           price_month - max(price_month) OVER (PARTITION BY {SERIES_KEY}) AS days_after_last
    FROM fact_price_monthly WHERE price_value > 0
)
SELECT {SERIES_KEY}, count(*) AS obs_count, max(price_month) AS last_month,
       if(abs(regr_slope(price, days_after_last)) < 1e-9, 0, regr_slope(price, days_after_last))
           AS slope_per_day,
       regr_intercept(price, days_after_last) AS fitted_last_price
FROM points GROUP BY ALL HAVING count(*) >= 2
"""

_PRICED_MONTHS = f"""
    SELECT commodity_code, {SERIES_KEY}, {_MONTH} AS month_ref,
           arg_max(price_value, observation_id) AS price
    FROM {FACTS_WITH_COMMODITY} WHERE price_value > 0 GROUP BY ALL"""

SEASONAL_INDEX_SQL = f"""
WITH months AS ({_PRICED_MONTHS}), ratios AS (
    SELECT m.commodity_code, m.month_ref, 12 * m.price / sum(
               n.price * if(abs(date_diff('month', m.month_ref, n.month_ref)) = 6, 0.5, 1)) AS ratio
    FROM months m JOIN months n USING ({SERIES_KEY})
    WHERE abs(date_diff('month', m.month_ref, n.month_ref)) <= 6
    GROUP BY {SERIES_KEY}, m.commodity_code, m.month_ref, m.price HAVING count(*) = 13
)
SELECT commodity_code, month(month_ref)::INT AS month_of_year, count(*) AS ratio_count,
       100 * median(ratio) AS seasonal_index
FROM ratios GROUP BY 1, 2
"""

COMOVEMENT_SQL = f"""
WITH months AS ({_PRICED_MONTHS}), changes AS (
    SELECT m.commodity_code, source_system, region_id, m.month_ref,
           {_pct_change("m.price", "p.price")} AS change
    FROM months m JOIN months p USING ({SERIES_KEY}) WHERE m.month_ref = p.month_ref + INTERVAL 1 MONTH
), ranked AS (
    SELECT a.commodity_code AS commodity_a, b.commodity_code AS commodity_b,
           rank() OVER by_a + count(*) OVER by_a AS x, rank() OVER by_b + count(*) OVER by_b AS y
    FROM changes a JOIN changes b USING (source_system, region_id, month_ref)
    WHERE a.commodity_code < b.commodity_code
    WINDOW by_a AS (PARTITION BY a.commodity_code, b.commodity_code ORDER BY a.change),
           by_b AS (PARTITION BY a.commodity_code, b.commodity_code ORDER BY b.change)
)
SELECT commodity_a, commodity_b, count(*) AS pair_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y)
            THEN if(abs(corr(x, y)) < 1e-9, 0, corr(x, y)) END AS rank_correlation
FROM ranked GROUP BY 1, 2 HAVING count(*) >= 12
"""

_SERIES_MONTHS = f"""
    SELECT {SERIES_KEY}, {_MONTH} AS month_ref, arg_max(price_value, observation_id) AS price
    FROM fact_price_monthly WHERE price_value > 0 GROUP BY ALL"""

_PRICE_RELATIVES = f"""
WITH months AS ({_SERIES_MONTHS}), relatives AS (
    SELECT {SERIES_KEY}, m.month_ref, m.price::DOUBLE / p.price::DOUBLE AS factor,
           m.price <= 3 * p.price AND p.price <= 3 * m.price AS is_usable
    FROM months m JOIN months p USING ({SERIES_KEY}) WHERE m.month_ref = p.month_ref + INTERVAL 1 MONTH
)"""

CHAINED_INDEX_SQL = f"""{_PRICE_RELATIVES}
SELECT *, 100 * product(monthly_factor) OVER (PARTITION BY commodity_code ORDER BY month_ref)
          AS index_value
FROM (
    SELECT commodity_code, month_ref, count(*) FILTER (is_usable) AS matched_series,
           count(*) FILTER (NOT is_usable) AS excluded_series,
           coalesce(exp(avg(ln(factor)) FILTER (is_usable)), 1) AS monthly_factor
    FROM relatives JOIN dim_commodity USING (commodity_id) GROUP BY 1, 2
)
"""

YEARLY_VOLATILITY_SQL = f"""{_PRICE_RELATIVES}
SELECT commodity_code, year(month_ref)::INT AS price_year, count(*) AS change_count,
       100 * sqrt(12 * var_samp(ln(factor))) AS volatility_pct
FROM relatives JOIN dim_commodity USING (commodity_id) WHERE is_usable GROUP BY 1, 2
"""

SOURCE_DEVIATIONS_SQL = f"""{_PRICE_RELATIVES}
SELECT source_system, count(*) AS compared_changes, 100 * avg(gap) AS drift_pct,
       100 * sqrt(avg(gap * gap)) AS deviation_pct
FROM (
    SELECT source_system, ln(factor) - avg(ln(factor)) OVER (
               PARTITION BY commodity_id, month_ref ORDER BY source_system
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP) AS gap
    FROM relatives WHERE is_usable
)
WHERE gap IS NOT NULL GROUP BY 1
"""

FROZEN_PRICES_SQL = f"""
WITH months AS ({_SERIES_MONTHS}), starts AS (
    SELECT *, (lag(price) OVER w = price AND lag(month_ref) OVER w + INTERVAL 1 MONTH = month_ref)
              IS NOT TRUE AS is_start
    FROM months WINDOW w AS (PARTITION BY {SERIES_KEY} ORDER BY month_ref)
), stretches AS (
    SELECT *, max(month_ref) FILTER (is_start) OVER (PARTITION BY {SERIES_KEY} ORDER BY month_ref)
              AS first_month
    FROM starts
)
SELECT {SERIES_KEY}, price AS price_value, first_month, max(month_ref) AS last_month,
       count(*) AS month_count
FROM stretches GROUP BY ALL HAVING count(*) >= 6
"""

INTERPOLATED_PRICES_SQL = f"""
WITH months AS ({_SERIES_MONTHS}), spans AS (
    SELECT *, lead(price) OVER w AS next_price,
           date_diff('month', month_ref, lead(month_ref) OVER w) AS span
    FROM months WINDOW w AS (PARTITION BY {SERIES_KEY} ORDER BY month_ref)
)
SELECT {SERIES_KEY}, (month_ref + to_months(step::INT))::DATE AS price_month,
       (price::DOUBLE * (span - step) + next_price::DOUBLE * step) / span AS estimated_price,
       (span - 1)::INT AS gap_months
FROM (SELECT *, unnest(range(1, span)) AS step FROM spans)
"""
