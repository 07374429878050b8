"""Tests that sort parallelism scales with row count, regardless of the session's split size."""

import csv
import gzip

import pyarrow.parquet as pq

from pricelake.cluster import SORT_ROWS_SETTING, session_setting
from pricelake.plans.etl import process_runs
from pricelake.plans.load import load_runs
from pricelake.schemas import RAW_RECORD_SCHEMA
from pricelake.sources.lake import ProcessedLayer
from tests.samples import make_raw_record


def test_large_run_is_written_as_small_sorted_csv_part_files(spark, table, tmp_path):
    raw_rows = [
        make_raw_record(n, ref_period=f"{2024 - n % 30}-01") for n in range(2000)
    ]
    records_df = table(RAW_RECORD_SCHEMA, raw_rows)
    layer = ProcessedLayer(spark, str(tmp_path))
    with session_setting(spark, SORT_ROWS_SETTING, 100):
        process_runs(records_df, records_df.limit(1), layer)
    csv_texts = (
        gzip.decompress(file.read_bytes()).decode()
        for file in tmp_path.rglob("*.csv.gz")
    )
    months_per_file = [
        [row["price_month"] for row in csv.DictReader(text.splitlines())]
        for text in csv_texts
    ]
    assert (
        sum(map(len, months_per_file)) == 2000 and max(map(len, months_per_file)) < 200
    )
    assert all(months == sorted(months) for months in months_per_file)
