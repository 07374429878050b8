"""Tests that streaming results are independent of micro-batch boundaries and job restarts."""

import os
import re
import shutil
import time
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest

from pricelake.cluster import SORT_ROWS_SETTING, run_concurrently, session_setting
from pricelake.queries import streams
from pricelake.schemas import DIM_COMMODITY_SCHEMA, FACT_SCHEMA
from pricelake.sources import versions
from pricelake.sources.files import Location
from pricelake.sources.tables import STAR_TABLES, stream_table
from pricelake.streaming import lake
from pricelake.streaming.collection import (
    FetchHealthJob,
    LatestQuotesJob,
    SheetRecordsJob,
)
from pricelake.streaming.lake import CleanPricesJob, RunCompletionJob
from pricelake.streaming.warehouse import AnomalyAlertJob, MonthlyTrendJob
from tests import brute_force
from tests.compare import assert_rows_equal, get_physical_plan, records, rows
from tests.samples import (
    COMMODITIES,
    HEADER,
    INF,
    NAN,
    make_timestamp,
    make_fact,
    make_manifest,
    month,
    make_price,
    make_raw_record,
    make_staged_entry,
    write_table,
)


@pytest.fixture
def arriving(spark, tmp_path):
    """Return a helper that appends one file per batch to a table and reads it as a stream."""

    def append_batches(table_name, *batches):
        for batch in batches:
            write_table(tmp_path / "inbox", table_name, batch)
        return stream_table(
            spark, str(tmp_path / "inbox"), table_name, files_per_batch=1
        )

    return append_batches


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


def test_stream_sheet_records_matches_reference(spark, data_dir, duck):
    expected = [
        {**sheet, **record, "fetch_day": sheet["fetched_at"].date()}
        for sheet in records(duck.table("price_sheets"))
        if not brute_force.is_failed_response(sheet)
        for record in brute_force.parse_sheet_records(sheet["body"])
    ]
    assert_rows_equal(streams.stream_sheet_records(spark, data_dir), expected)


def test_stream_fetch_health_matches_reference(spark, data_dir, duck):
    counts = Counter(
        (
            p["collected_at"].date(),
            brute_force.is_failed_response(p),
            brute_force.get_usable_link(p) is not None,
        )
        for p in records(duck.table("landing_pages"))
    )
    outcomes = [(True, False), (False, False), (False, True)]
    counts_by_day = {
        day: [counts[day, *outcome] for outcome in outcomes] for day, *_ in counts
    }
    expected = [
        (day, sum(day_counts), *day_counts) for day, day_counts in counts_by_day.items()
    ]
    assert_rows_equal(streams.stream_fetch_health(spark, data_dir), expected)


def test_stream_latest_quotes_matches_reference(spark, data_dir, duck):
    quotes = brute_force.build_quote_records(records(duck.table("loose_quotes")))
    quotes.sort(key=lambda quote: (quote["collected_at"], quote["quote_id"]))
    latest_quotes = {
        (q["source_name"], q["commodity_name"]): q for q in quotes if q["price_text"]
    }
    assert_rows_equal(
        streams.stream_latest_quotes(spark, data_dir), latest_quotes.values()
    )


@pytest.mark.parametrize(
    ("query", "names"),
    [
        (streams.stream_sheet_records, ["price_sheets"]),
        (streams.stream_fetch_health, ["landing_pages"]),
        (streams.stream_latest_quotes, ["loose_quotes"]),
        (streams.stream_clean_prices, ["raw_records"]),
        (streams.stream_run_completion, ["raw_records", "run_manifests"]),
        (streams.stream_upsert_facts, ["processed_prices"]),
        (streams.stream_monthly_trend, ["fact_price_monthly"]),
        (streams.stream_anomaly_alerts, ["staged_facts"]),
    ],
)
def test_reads_new_file_with_year_old_modification_time(
    spark, tmp_path, root, query, names
):
    source_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    input_dir = str(tmp_path)
    for name in set(STAR_TABLES).difference(names):
        shutil.copy(f"{source_dir}/{name}.parquet", input_dir)
    for batch_index, mtime in enumerate([time.time(), time.time() - 365 * 86_400]):
        for name in names:
            source_table = pq.read_table(f"{source_dir}/{name}.parquet")
            path = f"{input_dir}/{name}.parquet/{batch_index}"
            os.makedirs(os.path.dirname(path), exist_ok=True)
            pq.write_table(source_table[batch_index::2], path)
            os.utime(path, (mtime, mtime))
        if not batch_index:
            query(spark, input_dir, root=root)
    jobs = (
        partial(query, spark, input_dir, root=job_root) for job_root in (root, None)
    )
    resumed_rows, fresh_rows = (
        rows(df.drop("observation_id")) for df in run_concurrently(spark, *jobs)
    )
    assert resumed_rows == fresh_rows


def test_parses_sheets_once_and_quarantines_invalid_sheets(spark, arriving, root):
    body = f"{HEADER}\n2024-01"
    job = SheetRecordsJob(spark, root)
    first_batch = [
        (1, "u", make_timestamp(), 200, body),
        (2, "u", make_timestamp(), 500, body),
    ]
    job.start(arriving("price_sheets", first_batch)).wait()
    late_batch = [
        (3, "u", make_timestamp(-9e6), 200, body),
        (4, "u", make_timestamp(), 200, "<html>"),
    ]
    job.start(arriving("price_sheets", late_batch)).wait()
    assert rows(job.records().groupBy("sheet_id").count()) == [(1, 6), (3, 6)]
    assert rows(job.set_aside(), "sheet_id", "sheet_status") == [
        (2, "SHEET_ERROR"),
        (4, "NO_HEADER"),
    ]


def test_late_page_is_counted_once_on_its_event_date(spark, arriving, root, stopped):
    job = FetchHealthJob(spark, root)
    first_batch = [
        (1, "a", "u", make_timestamp(), 200, "<a href=x.csv>"),
        (2, "a", "u", make_timestamp(9e6), None, None),
    ]
    with stopped():
        job.start(arriving("landing_pages", first_batch)).wait()
    job.start(
        arriving("landing_pages", [(3, "a", "u", make_timestamp(), 200, "")])
    ).wait()
    assert rows(job.days()) == [
        (make_timestamp().date(), 2, 0, 1, 1),
        (make_timestamp(9e6).date(), 1, 1, 0, 0),
    ]


def test_late_quote_does_not_overwrite_newer_quote(spark, arriving, root, stopped):
    def make_quote(quote_id, name, seconds, json_fields):
        return (
            quote_id,
            "a",
            "u",
            make_timestamp(seconds),
            f'{{"name": "{name}", {json_fields}}}',
        )

    first_batch = [
        make_quote(1, "meat", 5, '"price": 1'),
        make_quote(2, "oils", 5, '"price": 2, "ccy": "USD"'),
    ]
    second_batch = [
        make_quote(3, " Meat", 1, '"price": 3'),
        make_quote(4, "OILS", 5, '"price": "n/a"'),
    ]
    unpriced_quote = make_quote(5, "meat", 9, '"price": 0')
    job = LatestQuotesJob(spark, root)
    with stopped("version=2"):
        job.start(
            arriving("loose_quotes", first_batch, [*second_batch, unpriced_quote])
        ).wait()
    job.start(arriving("loose_quotes")).wait()
    assert rows(job.board(), "quote_id", "price_text", "currency") == [
        (1, "1", None),
        (4, "n/a", None),
    ]


def test_deduplicates_records_across_batches_and_restarts(
    spark, arriving, root, stopped
):
    job = CleanPricesJob(spark, root)
    first_batch = [
        make_raw_record(1),
        make_raw_record(1),
        make_raw_record(2, ref_period="footnote"),
    ]
    with stopped("version=2"):
        job.start(
            arriving("raw_records", first_batch, [make_raw_record(1, day=2)])
        ).wait()
    job.start(arriving("raw_records", [make_raw_record(1), make_raw_record(3)])).wait()
    actual = rows(job.prices(), "run_day", "ordinal")
    assert actual == [("2025-05-01", 1), ("2025-05-01", 3), ("2025-05-02", 1)]


def test_emits_run_once_after_manifest_and_all_records_arrive(spark, arriving, root):
    job = RunCompletionJob(spark, root)

    def process_batch(ordinals_by_source, expected_counts):
        raw_records = [
            make_raw_record(n, source)
            for source, ordinals in ordinals_by_source.items()
            for n in ordinals
        ]
        manifests = [
            make_manifest(count, source) for source, count in expected_counts.items()
        ]
        job.start(
            arriving("raw_records", raw_records), arriving("run_manifests", manifests)
        ).wait()
        return [source for source, *_ in rows(job.ready_runs())]

    batch_ordinals = {"whole": [1], "halved": [1], "unlogged": [1], "short": [1, 1]}
    assert process_batch(
        batch_ordinals, {"whole": 1, "halved": 2, "short": 2, "empty": 0}
    ) == ["whole"]
    batch_ordinals = {"whole": [1, 2], "halved": [50_000], "short": [1]}
    assert process_batch(batch_ordinals, {"whole": 1, "unlogged": 1}) == [
        "halved",
        "unlogged",
        "whole",
    ]
    assert rows(job.progress.read().filter("bits IS NOT NULL"), "source_name") == [
        ("short",)
    ]


@pytest.mark.parametrize("kind", [CleanPricesJob, RunCompletionJob])
def test_long_running_stream_deduplicates_without_accessing_more_versions(
    spark, arriving, root, monkeypatch, kind
):
    monkeypatch.setattr(versions, "REWRITE_EVERY", 3)
    job = kind(spark, root)
    accessed_versions = set()
    original_init = Location.__init__

    def spy_init(location, session, path):
        accessed_versions.update(re.findall(r"version=\d+", path))
        original_init(location, session, path)

    def process_batches(*sources):
        accessed_versions.clear()
        records_stream = arriving(
            "raw_records", *([make_raw_record(1, source)] for source in sources)
        )
        manifests_stream = arriving(
            "run_manifests", *([make_manifest(1, source)] for source in sources)
        )
        (
            job.start(records_stream)
            if kind is CleanPricesJob
            else job.start(records_stream, manifests_stream)
        ).wait()
        return len(accessed_versions)

    monkeypatch.setattr(Location, "__init__", spy_init)
    process_batches(*"abc")
    fourth_batch_version_count = process_batches("d")
    process_batches(*"ef")
    assert process_batches("a") == fourth_batch_version_count
    output_df = job.prices() if kind is CleanPricesJob else job.ready_runs()
    assert [source for source, *_ in rows(output_df)] == list("abcdef")


def test_late_fact_updates_monthly_average_and_next_mom_change(
    spark, table, arriving, root, stopped
):
    job = MonthlyTrendJob(spark, root)
    commodities_df = table(DIM_COMMODITY_SCHEMA, COMMODITIES)
    first_batch = [make_fact(1, "10"), make_fact(2, "30", price_month=month(3))]
    with stopped():
        job.start(arriving("fact_price_monthly", first_batch), commodities_df).wait()
    job.start(
        arriving("fact_price_monthly", [make_fact(3, "30")]), commodities_df
    ).wait()
    assert rows(job.trend(), "avg_price", "mom_pct_change") == [(20, None), (30, 50)]


def test_emits_one_alert_per_anomaly(spark, table, arriving, root):
    job = AnomalyAlertJob(spark, root)
    history_df = table(FACT_SCHEMA, [make_fact(1, "5")])
    first_batch = [
        make_staged_entry(1, 5.0),
        make_staged_entry(2, 5.1),
        make_staged_entry(3, NAN),
        make_staged_entry(4, None),
    ]
    job.start(arriving("staged_facts", first_batch), history_df).wait()
    second_batch = [
        make_staged_entry(5, INF),
        make_staged_entry(6, -1.0, commodity_id=None),
        make_staged_entry(7, 900.0, commodity_id=2),
    ]
    job.start(arriving("staged_facts", second_batch), history_df).wait()
    alerts = rows(job.alerts(), "entry_id", "anomaly_type")
    assert alerts == [(2, "IQR_OUTLIER"), (5, "IQR_OUTLIER"), (6, "NEGATIVE_PRICE")]


def test_job_with_trigger_interval_runs_until_stopped(spark, arriving, root):
    job = CleanPricesJob(spark, root, every="1 second").start(
        arriving("raw_records", [make_raw_record(1)])
    )
    (query,) = job.queries
    try:
        query.processAllAvailable()
        arriving("raw_records", [make_raw_record(2)])
        query.processAllAvailable()
        assert query.isActive
    finally:
        job.stop()
    assert rows(job.prices(), "ordinal") == [(1,), (2,)]


def test_deduplication_and_sort_share_one_shuffle(spark, arriving, root, monkeypatch):
    plans, original_write = [], lake.write_run_files

    def spy_write(version, file_format, prices, order):
        plans.append(get_physical_plan(prices))
        original_write(version, file_format, prices, order)

    monkeypatch.setattr(lake, "write_run_files", spy_write)
    records_stream = arriving(
        "raw_records", [make_raw_record(n % 50) for n in range(200)]
    )
    with session_setting(spark, SORT_ROWS_SETTING, 20):
        job = CleanPricesJob(spark, root).start(records_stream).wait()
    assert_rows_equal(job.prices().select("ordinal"), [(n,) for n in range(50)])
    (plan,) = plans
    after_shuffle, before_shuffle = re.split(r"\bExchange", plan)
    assert "Aggregate" in after_shuffle and "Aggregate" not in before_shuffle
