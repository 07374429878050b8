"""Compare each query expressible in SQL with its reference SQL on the input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import expr

from pricelake.queries import (
    dashboard,
    dashboard_sql,
    lake,
    lake_sql,
    outliers,
    outliers_sql,
    streams,
    streams_sql,
    trends,
    trends_sql,
    warehouse,
    warehouse_sql,
)
from tests.compare import assert_matches_sql, get_physical_plan, rows

FULL_RESULT_QUERIES = {
    lake.latest_runs: lake_sql.LATEST_RUNS_SQL,
    lake.incomplete_runs: lake_sql.INCOMPLETE_RUNS_SQL,
    lake.audit_run_manifests: lake_sql.RUN_AUDIT_SQL,
    lake.source_freshness: lake_sql.SOURCE_FRESHNESS_SQL,
    lake.archive_raw_formats: lake_sql.FORMAT_FIGURES_SQL,
    lake.clean_prices: lake_sql.CLEAN_PRICES_SQL,
    lake.cleaning_quality_report: lake_sql.CLEANING_QUALITY_SQL,
    lake.unmapped_commodity_names: lake_sql.UNMAPPED_NAMES_SQL,
    lake.etl_latest_runs: lake_sql.LATEST_RUNS_CLEANED_SQL,
    lake.backfill_processed_runs: lake_sql.BACKFILL_SUMMARY_SQL,
    lake.price_revisions: lake_sql.PRICE_REVISIONS_SQL,
    lake.rebased_runs: lake_sql.REBASED_RUNS_SQL,
    lake.prices_as_known_on: lake_sql.PRICES_AS_KNOWN_SQL,
    lake.trace_fact_lineage: lake_sql.FACT_LINEAGE_SQL,
    warehouse.check_fact_rows: warehouse_sql.FACT_ROW_VIOLATIONS_SQL,
    warehouse.check_unique_keys: warehouse_sql.KEY_CLASHES_SQL,
    warehouse.check_orphan_facts: warehouse_sql.ORPHAN_FACTS_SQL,
    warehouse.preview_load: warehouse_sql.LOAD_PREVIEW_SQL,
    warehouse.refused_raw_runs: warehouse_sql.REFUSED_RUNS_SQL,
    warehouse.reconcile_lake_and_warehouse: warehouse_sql.RECONCILIATION_SQL,
    warehouse.publish_facts_to_database: warehouse_sql.SENT_AND_STORED_SQL,
    warehouse.restrict_dimension_deletes: warehouse_sql.DELETE_OUTCOMES_SQL,
    warehouse.cascade_dimension_keys: warehouse_sql.REKEYED_FACTS_SQL,
    warehouse.tune_fact_layout: warehouse_sql.STORED_FACTS_SQL,
    trends.monthly_trend: trends_sql.MONTHLY_TREND_SQL,
    trends.regional_monthly_trend: trends_sql.REGIONAL_MONTHLY_TREND_SQL,
    trends.most_observed: trends_sql.MOST_OBSERVED_SQL,
    trends.most_observed_history: trends_sql.MOST_OBSERVED_HISTORY_SQL,
    trends.series_monthly_change: trends_sql.SERIES_MONTHLY_CHANGE_SQL,
    trends.series_gaps: trends_sql.SERIES_GAPS_SQL,
    trends.interpolate_missing_prices: trends_sql.INTERPOLATED_PRICES_SQL,
    trends.frozen_prices: trends_sql.FROZEN_PRICES_SQL,
    trends.chained_price_index: trends_sql.CHAINED_INDEX_SQL,
    trends.price_volatility: trends_sql.YEARLY_VOLATILITY_SQL,
    trends.source_deviations: trends_sql.SOURCE_DEVIATIONS_SQL,
    trends.zero_price_impact: trends_sql.ZERO_PRICE_IMPACT_SQL,
    trends.seasonal_price_index: trends_sql.SEASONAL_INDEX_SQL,
    trends.commodity_comovement: trends_sql.COMOVEMENT_SQL,
    trends.build_curated_layer: trends_sql.YEARLY_SUMMARY_SQL,
    trends.fit_series_trends: trends_sql.SERIES_TRENDS_SQL,
    outliers.anomaly_report: outliers_sql.ANOMALY_REPORT_SQL,
    outliers.group_quartiles: outliers_sql.GROUP_QUARTILES_SQL,
    outliers.series_outliers: outliers_sql.SERIES_OUTLIERS_SQL,
    outliers.slipped_decimal_points: outliers_sql.SLIPPED_DECIMAL_POINTS_SQL,
    outliers.flag_outliers: outliers_sql.OVERALL_OUTLIER_FLAGS_SQL,
    outliers.flag_outliers_by_commodity: outliers_sql.COMMODITY_OUTLIER_FLAGS_SQL,
    outliers.screen_staged_anomalies: outliers_sql.STAGED_ANOMALIES_SQL,
    dashboard.current_prices: dashboard_sql.CURRENT_PRICES_SQL,
    dashboard.filter_domains: dashboard_sql.FILTER_DOMAINS_SQL,
    dashboard.slice_prices: dashboard_sql.SLICE_PRICES_SQL,
    dashboard.slice_summary: dashboard_sql.SLICE_SUMMARY_SQL,
    dashboard.series_points: dashboard_sql.SERIES_POINTS_SQL,
    dashboard.describe_prices: dashboard_sql.DESCRIBE_PRICES_SQL,
    dashboard.describe_column: dashboard_sql.COLUMN_STATISTICS_SQL,
    dashboard.price_histogram: dashboard_sql.PRICE_HISTOGRAM_SQL,
    dashboard.box_summary: dashboard_sql.BOX_SUMMARY_SQL,
    dashboard.box_fliers: dashboard_sql.BOX_FLIERS_SQL,
    dashboard.outlier_listing: dashboard_sql.OUTLIER_LISTING_SQL,
    dashboard.refresh_trend_dashboard: dashboard_sql.COMMODITY_RANKING_SQL,
    dashboard.refresh_exploration_report: dashboard_sql.COMMODITY_STATISTICS_SQL,
    streams.stream_clean_prices: streams_sql.DISTINCT_CLEAN_PRICES_SQL,
    streams.stream_run_completion: streams_sql.READY_RUNS_SQL,
    streams.stream_monthly_trend: trends_sql.MONTHLY_TREND_SQL,
    streams.stream_anomaly_alerts: streams_sql.ANOMALY_ALERTS_SQL,
}

FACT_TABLE_QUERIES = {
    warehouse.etl_and_load_warehouse: warehouse_sql.FACTS_AFTER_ETL_SQL,
    warehouse.load_regional_prices: warehouse_sql.FACTS_AFTER_REGIONAL_LOAD_SQL,
    warehouse.load_staged_batches: warehouse_sql.FACTS_AFTER_STAGED_LOAD_SQL,
    streams.stream_upsert_facts: streams_sql.FACTS_AFTER_STREAM_SQL,
}

DIMENSION_QUERIES = {
    warehouse.bootstrap_warehouse: warehouse_sql.SEEDED_DIMENSIONS_SQL,
    warehouse.insert_dimension_rows: warehouse_sql.INSERT_OUTCOMES_SQL,
}


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir):
    """Build the selected queries concurrently, since each mostly waits on small Spark jobs."""
    tests = [test for test in request.session.items if test.module is request.module]
    queries = [
        test.callspec.params["query"] for test in tests if hasattr(test, "callspec")
    ]
    pool = ThreadPoolExecutor(3)
    futures = {query: pool.submit(query, spark, data_dir) for query in queries}
    yield lambda query: futures[query].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", FULL_RESULT_QUERIES)
def test_full_result_matches_sql(query, result_of, duck):
    result = result_of(query)
    plan = get_physical_plan(result)
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )
    assert_matches_sql(result, duck, FULL_RESULT_QUERIES[query])


def mask_new_ids(facts, max_existing_id):
    ids = rows(facts, "observation_id")
    assert len(set(ids)) == len(ids) and (None,) not in ids
    masked_id = expr(f"if(observation_id > {max_existing_id}, NULL, observation_id)")
    return facts.withColumn("observation_id", masked_id)


@pytest.mark.parametrize("query", FACT_TABLE_QUERIES)
def test_fact_table_matches_sql_with_unique_new_ids(query, result_of, duck):
    [(max_id,)] = duck.sql(
        "SELECT max(observation_id) FROM fact_price_monthly"
    ).fetchall()
    assert_matches_sql(
        mask_new_ids(result_of(query), max_id), duck, FACT_TABLE_QUERIES[query]
    )


def test_rebuilt_fact_table_matches_sql_with_unique_positive_ids(spark, data_dir, duck):
    facts = warehouse.rebuild_warehouse_from_raw(spark, data_dir)
    assert_matches_sql(mask_new_ids(facts, 0), duck, warehouse_sql.REBUILT_FACTS_SQL)


@pytest.mark.parametrize("query", DIMENSION_QUERIES)
def test_dimension_rows_match_sql_with_unique_new_ids(query, result_of, duck):
    result = result_of(query)
    members = set(rows(result.dropna(subset="dim_id"), "dim_name", "dim_id", "code"))
    assert len({member[:2] for member in members}) == len(members)
    [(max_commodity_id,)] = duck.sql(
        "SELECT max(commodity_id) FROM dim_commodity"
    ).fetchall()
    [(max_region_id,)] = duck.sql("SELECT max(region_id) FROM dim_region").fetchall()
    masked_id = expr(
        f"if(dim_id > if(dim_name = 'region', {max_region_id}, {max_commodity_id}), NULL, dim_id)"
    )
    assert_matches_sql(
        result.withColumn("dim_id", masked_id), duck, DIMENSION_QUERIES[query]
    )
