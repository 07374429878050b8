"""Tests for the data lake layers and the jobs that write them."""

import gzip
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pricelake.cluster import SORT_ROWS_SETTING, session_setting
from pricelake.operators import runs
from pricelake.plans import archive, etl
from pricelake.plans.collect import collect_quotes, collect_sheets
from pricelake.queries import collection
from pricelake.schemas import (
    LAKE_FILE_SCHEMA,
    LANDING_PAGE_SCHEMA,
    LOOSE_QUOTE_SCHEMA,
    MANIFEST_SCHEMA,
    PRICE_SHEET_SCHEMA,
    RAW_RECORD_SCHEMA,
    RAW_RUN_KEY,
    RAW_TEXT_COLUMNS,
)
from pricelake.sources.lake import ProcessedLayer, RawLayer
from pricelake.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_rows_equal, get_physical_plan, records, rows
from tests.samples import (
    HEADER,
    make_timestamp,
    make_manifest,
    month,
    make_raw_record,
    make_sweep,
    write_table,
)

# Synthetic values that often fail to round-trip through text formats.
EDGE_CASE_TEXTS = [
    " x ",
    "a\rb",
    "a\r\nb",
    "\n",
    '"',
    'a\\"b',
    "x\\",
    "a,b",
    "nan",
    "#x",
    "価😀",
    None,
]


def read_gzip_text(path):
    return gzip.decompress(path.read_bytes()).decode()


def count_rows_per_task(lake_dir):
    """Count the Parquet rows written by each task, using the task number in the file names."""
    counts = Counter()
    for file in lake_dir.glob("*/*/format=parquet/*/*/part-*"):
        counts[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    return list(counts.values())


def test_edge_case_text_round_trips_in_every_format(spark, table, tmp_path):
    edge_case_rows = [
        make_raw_record(1, **dict.fromkeys(RAW_TEXT_COLUMNS, text))
        for text in EDGE_CASE_TEXTS
    ]
    edge_case_runs = [
        make_raw_record(1, "", run_day="", run_id="007"),
        make_raw_record(1, run_day="a/b=c%20 d"),
    ]
    input_rows = edge_case_rows + edge_case_runs + edge_case_rows[:1]
    raw_layer = RawLayer(spark, str(tmp_path))
    archive.archive_records(table(RAW_RECORD_SCHEMA, input_rows), raw_layer)
    for file_format in ("parquet", "csv", "json"):
        assert_rows_equal(raw_layer.read(file_format=file_format), input_rows)

    files = (
        raw_layer.manifests()
        .filter("partition_ingested_at = 'ingested_at=2025-05-01'")
        .first()
        .files
    )
    (json_file,) = Path(files.json).glob("*.json.gz")
    assert '"symbol":null' in read_gzip_text(json_file) and "価" in read_gzip_text(
        json_file
    )
    assert all(Path(folder).is_dir() for folder in files)


def test_csv_and_json_outputs_are_compressed(spark, table, tmp_path):
    raw_layer = RawLayer(spark, str(tmp_path))
    processed_layer = ProcessedLayer(spark, str(tmp_path))
    archive.archive_records(
        table(RAW_RECORD_SCHEMA, [make_raw_record(n) for n in range(1000)]), raw_layer
    )
    etl.process_runs(raw_layer.read(), raw_layer.runs(), processed_layer)
    text_files = sorted(
        file for file in tmp_path.rglob("part-*") if file.suffix != ".parquet"
    )
    assert [len(read_gzip_text(file).splitlines()) for file in text_files] == [
        1001,
        1001,
        1000,
    ]
    assert all(
        5 * file.stat().st_size < len(read_gzip_text(file)) for file in text_files
    )


def test_archive_parallelism_scales_with_record_count(spark, table, tmp_path):
    raw_df = table(RAW_RECORD_SCHEMA, [make_raw_record(n) for n in range(2000)])
    with session_setting(spark, SORT_ROWS_SETTING, 100):
        archive.archive_records(raw_df, RawLayer(spark, str(tmp_path)))
    assert (
        sum(count_rows_per_task(tmp_path)) == 2000
        and max(count_rows_per_task(tmp_path)) < 200
    )


def test_min_url_per_run_deduplicates_before_sorting(table):
    input_rows = [
        make_raw_record(1, source_url=url) for url in ("y", None, "x", "y")
    ] + [make_raw_record(1, "b")]
    actual = runs.get_distinct_runs(table(RAW_RECORD_SCHEMA, input_rows))
    assert "HashAggregate" in get_physical_plan(actual).rpartition("Sort ")[2]
    assert rows(actual, "source_name", "source_landing_url") == [
        ("a", "x"),
        ("b", None),
    ]


def test_run_overwrite_is_atomic_and_preserves_other_runs(
    spark, table, tmp_path, stopped
):
    raw_layer = RawLayer(spark, str(tmp_path))
    other_rows = [make_raw_record(1, "b"), make_raw_record(1, day=2)]
    old_rows = [make_raw_record(1), make_raw_record(2)]
    new_rows = [make_raw_record(3)]
    archive.archive_records(table(RAW_RECORD_SCHEMA, old_rows + other_rows), raw_layer)
    with stopped():
        archive.archive_records(table(RAW_RECORD_SCHEMA, new_rows), raw_layer)
    assert_rows_equal(raw_layer.read(), old_rows + other_rows)
    archive.archive_records(table(RAW_RECORD_SCHEMA, new_rows), raw_layer)
    assert_rows_equal(raw_layer.read(), new_rows + other_rows)
    assert_rows_equal(raw_layer.read(raw_layer.newest_runs()), other_rows)
    assert rows(raw_layer.manifests(), "row_count") == [(1,)] * 3


def test_collected_records_match_reference_implementation(spark, data_dir, duck):
    pages, sheets = (
        records(duck.table(name)) for name in ("landing_pages", "price_sheets")
    )
    expected = [
        row
        for run in brute_force.build_collected_runs(pages, sheets).values()
        for row in run
    ]
    assert_rows_equal(collection.collect_raw_runs(spark, data_dir), expected)


def test_collection_logs_empty_runs_reports_failures_and_is_idempotent(
    spark, table, tmp_path
):
    def make_page(page_id, source, href, status=200):
        return (
            page_id,
            source,
            f"page {page_id}",
            make_timestamp(page_id / 10),
            status,
            f"<a href={href}>",
        )

    page_rows = [
        make_page(1, "a", "empty.csv"),
        make_page(2, "a", "full.csv"),
        make_page(3, "b", "empty.csv"),
    ]
    pages = table(
        LANDING_PAGE_SCHEMA,
        [*page_rows, make_page(4, "a", "full.csv", 503), make_page(5, "c", "gone.csv")],
    )
    downloads = [
        (1, "full.csv", make_timestamp(5), 200, f"{HEADER}\n2024-01"),
        (2, "empty.csv", make_timestamp(5), 200, HEADER),
    ]
    sheets = table(PRICE_SHEET_SCHEMA, downloads)
    raw_layer = RawLayer(spark, str(tmp_path))

    first_result = collect_sheets(pages, sheets, raw_layer, make_timestamp(60))
    assert first_result.record_count() == 6
    assert rows(first_result.set_aside, "page_id", "outcome") == [
        (4, "PAGE_ERROR"),
        (5, "NOT_FETCHED"),
    ]
    assert collect_sheets(pages, sheets, raw_layer).record_count() == 0
    assert raw_layer.read().count() == 6
    assert rows(
        raw_layer.manifests(), "source_landing_url", "row_count", "ingested_at_utc"
    ) == [
        ("page 2", 6, "2025-10-02T01:31:00+00:00"),
        ("page 3", 0, "2025-10-02T01:31:00+00:00"),
    ]


def test_collection_parallelism_scales_with_sheet_line_count(spark, table, tmp_path):
    page_rows = [
        (n, f"s{n}", f"page {n}", make_timestamp(), 200, "<a href=all.csv>")
        for n in range(40)
    ]
    download = (1, "all.csv", make_timestamp(5), 200, HEADER + "\n2024-01" * 10)
    pages = table(LANDING_PAGE_SCHEMA, page_rows)
    sheets = table(PRICE_SHEET_SCHEMA, [download])
    with session_setting(spark, SORT_ROWS_SETTING, 120):
        collect_sheets(pages, sheets, RawLayer(spark, str(tmp_path)))
    assert (
        sum(count_rows_per_task(tmp_path)) == 2400
        and max(count_rows_per_task(tmp_path)) < 240
    )


def test_quote_manifests_count_json_objects_per_batch(spark, data_dir, duck):
    quotes = records(duck.table("loose_quotes"))
    row_counts = Counter(
        (r["source_name"], r["run_id"]) for r in brute_force.build_quote_records(quotes)
    )
    batches = {(q["source_name"], f"{q['collected_at']:%Y%m%d_%H%M%S}") for q in quotes}
    manifests = collection.collect_quote_runs(spark, data_dir)
    assert_rows_equal(
        manifests.select("source_system", "partition_run_id", "row_count"),
        [
            (source, f"run_id={run_id}", row_counts[source, run_id])
            for source, run_id in batches
        ],
    )


def test_quote_collection_quarantines_non_object_payloads_and_preserves_earlier_runs(
    spark, table, tmp_path
):
    initial_quotes = [
        (1, "a", "z", make_timestamp(), "{}"),
        (1, "a", "z", make_timestamp(), "{}"),
        (2, "a", "y", make_timestamp(0.5), "[]"),
    ]
    raw_layer = RawLayer(spark, str(tmp_path))
    first_result = collect_quotes(table(LOOSE_QUOTE_SCHEMA, initial_quotes), raw_layer)
    assert rows(first_result.set_aside) == [(*initial_quotes[2], "NOT_AN_OBJECT")]
    second_result = collect_quotes(
        table(
            LOOSE_QUOTE_SCHEMA,
            [*initial_quotes, (3, "a", "x", make_timestamp(1), None)],
        ),
        raw_layer,
    )
    assert rows(second_result.manifests, "row_count") == [(0,)]
    assert rows(raw_layer.manifests(), "source_landing_url", "row_count") == [
        ("x", 0),
        ("y", 1),
    ]
    assert rows(raw_layer.read(file_format="csv"), "record_id") == [
        ("UNKNOWN_NODATE_1",)
    ]


def test_late_quote_for_committed_run_is_quarantined_once(spark, table, tmp_path):
    initial_quote = (1, "a", "u", make_timestamp(), "{}")
    late_quote = (2, "a", "u", make_timestamp(0.5), '{"price": 3}')
    raw_layer = RawLayer(spark, str(tmp_path))
    collect_quotes(table(LOOSE_QUOTE_SCHEMA, [initial_quote]), raw_layer)
    all_quotes = table(LOOSE_QUOTE_SCHEMA, [initial_quote, late_quote, late_quote])
    assert rows(collect_quotes(all_quotes, raw_layer).set_aside) == [
        (*late_quote, "LATE")
    ]
    assert rows(collect_quotes(all_quotes, raw_layer).set_aside) == []
    assert rows(raw_layer.manifests(), "row_count") == [(1,)]


def test_etl_pushes_down_run_day_filter_and_scans_once(
    spark, table, tmp_path, counting
):
    write_table(
        tmp_path, "raw_records", [make_raw_record(n, day=n % 4 + 1) for n in range(40)]
    )
    raw_df = read_table(spark, str(tmp_path), "raw_records")
    latest_runs = table(RAW_RECORD_SCHEMA, [make_raw_record(1, day=4)]).select(
        *RAW_RUN_KEY
    )
    assert "EqualTo(run_day,2025-05-04)" in get_physical_plan(
        runs.filter_by_runs(raw_df, latest_runs)
    )
    instrumented_df, rows_read = counting(raw_df)
    etl.process_runs(instrumented_df, latest_runs, ProcessedLayer(spark, str(tmp_path)))
    assert rows_read.value == 10


def test_etl_writes_sorted_rows_and_reports_empty_runs(spark, table, tmp_path):
    observations = [
        ("Oils", "2024-01", "inf"),
        ("Meat", "2024-02", "1e-7"),
        ("Meat", "2024-01", "3"),
    ]
    input_rows = [
        make_raw_record(
            n, commodity_name=name, ref_period=period, price_text=text, source_url="u"
        )
        for n, (name, period, text) in enumerate(observations)
    ]
    raw_df = table(RAW_RECORD_SCHEMA, [*input_rows, make_raw_record(1, "b")])
    processed_layer = ProcessedLayer(spark, str(tmp_path))
    latest_runs = table(
        RAW_RECORD_SCHEMA, [make_raw_record(1), make_raw_record(1, "b", day=2)]
    ).select(*RAW_RUN_KEY)
    result = etl.process_runs(raw_df, latest_runs, processed_layer)

    assert rows(result.empty_runs) == [("b", *make_sweep(2).values())]
    assert rows(result.manifests, "source_system", "layer", "row_count") == [
        ("a", "processed", 3)
    ]
    assert (
        rows(processed_layer.read(file_format="csv"))
        == rows(processed_layer.read())
        == rows(result.prices)
    )
    (file,) = Path(result.manifests.first().files.parquet).glob("*.parquet")
    assert pq.ParquetFile(file).read()["ordinal"].to_pylist() == [2, 1, 0]
    with pytest.raises(FileNotFoundError, match="no raw run"):
        etl.process_runs(raw_df, latest_runs.limit(0), processed_layer)


def test_backfill_resumes_and_can_overwrite_run_with_empty_result(
    spark, table, tmp_path, stopped
):
    processed_layer = ProcessedLayer(spark, str(tmp_path))
    with stopped("version=2"):
        etl.backfill(
            table(RAW_RECORD_SCHEMA, [make_raw_record(1), make_raw_record(1, day=2)]),
            processed_layer,
            rows_per_step=1,
        )
    assert rows(processed_layer.runs(), "run_day") == [("2025-05-01",)]

    updated_df = table(
        RAW_RECORD_SCHEMA,
        [make_raw_record(1, ref_period="none"), make_raw_record(1, day=2)],
    )
    resumed_df = etl.backfill(updated_df, processed_layer)
    assert rows(resumed_df, "processed_rows", "first_month") == [(1, month(1))] * 2
    reprocessed_df = etl.backfill(updated_df, processed_layer, reprocess=True)
    assert rows(reprocessed_df, "processed_rows", "first_month") == [
        (0, None),
        (1, month(1)),
    ]


def test_audit_counts_ordinals_exactly_across_bitmap_buckets(table):
    ordinals = [-40_000, -1, 0, 1, 32_768, 32_769, 2**40]
    manifest_counts = {"OK": 7, "MISSING_ROWS": 8, "EXTRA_ROWS": 0, "REPEATED_ROWS": 7}
    raw_rows = [
        make_raw_record(n, source)
        for source in [*manifest_counts, "NO_MANIFEST"]
        for n in ordinals
    ]
    manifest_counts |= {"EMPTY": 0, "NO_DATA": 3}
    manifest_rows = [
        make_manifest(count, source) for source, count in manifest_counts.items()
    ] * 2
    unprefixed_manifest = {
        **make_manifest(7, "NO_MANIFEST"),
        "partition_run_id": make_sweep(1)["run_id"],
    }
    audit = runs.audit_runs(
        table(RAW_RECORD_SCHEMA, [*raw_rows, make_raw_record(0, "REPEATED_ROWS")]),
        table(MANIFEST_SCHEMA, [*manifest_rows, unprefixed_manifest]),
    )
    statuses = sorted([*manifest_counts, "NO_MANIFEST"])
    assert rows(audit, "source_name", "run_status") == list(zip(statuses, statuses))


def test_run_files_must_match_path_pattern_exactly(table):
    paths = [
        "processed/a/ingested_at=1/run_id=9/prices_processed.parquet",
        "processed/a/ingested_at=1/run_id=9/prices_processed.csv",
        "processed/a/ingested_at=1-2/run_id=0/prices_processed.parquet",
        "processed/a/ingested_at=1-2/run_id=0/old/prices_processed.csv",
        "processed/a/ingested_at=3/run_id=0/Prices_processed.parquet",
        "processed/a/ingested_at=3/run_id=0/prices_processed.csv",
        "processed/a/ingested_at=4/run_id=/prices_processed.parquet",
        "copy/processed/a/ingested_at=5/run_id=0/prices_processed.parquet",
        "stray",
    ]
    listing = table(LAKE_FILE_SCHEMA, [(path,) for path in paths])
    assert rows(runs.find_latest_listed_runs(listing)) == [
        ("processed", "a", "1-2", "0", paths[2], 2)
    ]
    assert rows(runs.find_missing_run_files(listing), "run_day", "missing_file") == [
        ("1-2", "prices_processed.csv"),
        ("3", "prices_processed.parquet"),
    ]
