"""Tests for listing, importing and in-place processing of lakes with one folder per run."""

import csv
import gzip
import io
import json
from datetime import datetime

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricelake.cli import main
from pricelake.operators.cleaning import clean_prices
from pricelake.plans import archive, in_place
from pricelake.sources.json_arrays import array_pieces
from pricelake.sources.run_folders import list_files
from pricelake.sources.versions import VersionedFolder
from tests.compare import rows
from tests.samples import make_manifest, month, make_price

RUN_PATH = "ingested_at=2025-05-01/run_id=007"


def write_files(root, files):
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        if isinstance(content, str):
            (root / path).write_text(content)
        elif isinstance(content, bytes):
            (root / path).write_bytes(content)
        else:
            content.to_parquet(root / path, index=False, row_group_size=2)
    return str(root)


@pytest.fixture
def imported(spark, tmp_path):
    lake = tmp_path / "old lake"
    target = VersionedFolder(spark, str(tmp_path / "tables"))
    return lambda files: archive.import_run_folders(write_files(lake, files), target)


def test_lists_and_imports_run_folders(spark, tmp_path, imported):
    records = [
        {"commodity_name": "Café\n", "record_id": "1"},
        {"symbol": None, "record_id": "2"},
    ]
    manifest = {**make_manifest(2), "files": {"json": "records.json"}}
    files = {
        f"a b+c/{RUN_PATH}/records.json": json.dumps(records, indent=2),
        f"a b+c/{RUN_PATH}/records.csv": "not,json",
        f"a b+c/{RUN_PATH}/_manifest.json": json.dumps(manifest, indent=2),
        "x%2Fy/ingested_at=2025-05-02/run_id=8/records.json": "[]",
        "x%2Fy/ingested_at=2025-05-02/run_id=8/old/records.json": json.dumps(records),
        "notes.txt": "",
    }
    lake = imported(files)
    listing = list_files(spark, str(tmp_path / "old lake"), spread_levels=2)
    expected_sizes = sorted((path, len(text)) for path, text in files.items())
    assert rows(listing, "file_path", "size_bytes") == expected_sizes
    assert rows(lake.summary()) == [
        ("a b+c", "2025-05-01", "007", 2, 7, 2, "records.json"),
        ("x/y", "2025-05-02", "8", 0, 0, None, None),
    ]
    assert rows(lake.raw_records, "record_id", "ordinal") == [("1", 1), ("2", 2)]


def test_import_logs_hidden_duplicate_and_corrupt_run_folders(imported):
    def make_records_json(source):
        records = [{"source_name": source, "record_id": f"r_{n}"} for n in (1, 2)]
        return json.dumps(records, indent=2)

    json_by_prefix = {
        "_x/": make_records_json("_x"),
        ".y/": make_records_json(None),
        "": make_records_json(""),
        "publisher/dataset/": make_records_json("publisher_dataset"),
        "a/": make_records_json("a"),
        "backup/a/": make_records_json("a"),
        # Simulated corruption: one truncated file and two that are not JSON arrays of objects.
        "cut/": make_records_json("cut")[:-20],
        "empty/": "",
        "garbled/": "[{record_id}]",
    }
    lake = imported(
        {
            f"{prefix}{RUN_PATH}/records.json": text
            for prefix, text in json_by_prefix.items()
        }
    )
    actual = rows(lake.run_log, "folder", "source_name", "record_count", "is_damaged")
    assert {folder.removesuffix(RUN_PATH): tuple(rest) for folder, *rest in actual} == {
        "_x/": ("_x", 2, False),
        ".y/": (".y", 2, False),
        "": ("", 2, False),
        "publisher/dataset/": ("publisher_dataset", 2, False),
        "a/": ("a", 2, False),
        "backup/a/": ("a", 2, False),
        "cut/": ("cut", 1, True),
        "empty/": ("empty", 0, True),
        "garbled/": ("garbled", 0, True),
    }


def test_imports_gzipped_arrays_once_and_logs_corruption(imported):
    text = json.dumps([{"unit": "価", "record_id": f"r_{n}"} for n in (1, 2)], indent=2)
    compressed = gzip.compress(text.encode())
    files = {
        f"packed/{RUN_PATH}/records.json.gz": compressed,
        f"both/{RUN_PATH}/records.json.gz": compressed,
        f"both/{RUN_PATH}/records.json": text,
        # Simulated corruption: one file truncated in its second object and one that is not gzip.
        f"cut/{RUN_PATH}/records.json.gz": gzip.compress(
            text.encode(), compresslevel=0
        )[:-20],
        f"garbled/{RUN_PATH}/records.json.gz": text,
    }
    run_log = imported(files).run_log
    assert rows(run_log, "source_name", "record_count", "text_chars", "is_damaged") == [
        ("both", 2, 8, False),
        ("cut", 1, 4, True),
        ("garbled", 0, 0, True),
        ("packed", 2, 8, False),
    ]


@pytest.mark.parametrize("piece_bytes", [1, 7, 100, 10**6])
def test_splits_arrays_into_bounded_chunks_at_object_boundaries(piece_bytes):
    records = [
        {"a": text, "b": {"c": [{}]}}
        for text in ['"}', "\\", '\\"{', "},{", "]", "価😀"]
    ] * 5
    payload = ("﻿ " + json.dumps(records, indent=1, ensure_ascii=False) + "\n").encode()
    chunks = list(array_pieces(io.BytesIO(payload), piece_bytes))
    assert [record for chunk in chunks for record in json.loads(chunk)] == records
    assert max(map(len, chunks)) < piece_bytes + 100
    for end in range(0, len(payload) - 2, 13):
        *valid_chunks, last_chunk = array_pieces(io.BytesIO(payload[:end]), piece_bytes)
        recovered = [record for chunk in valid_chunks for record in json.loads(chunk)]
        assert (
            last_chunk is None and recovered == records[: payload[:end].count(b"\n }")]
        )


def make_raw_file_data(source, *raw_rows):
    """Build raw records as a small pandas job would: no run, ordinal, symbol or collection time."""
    df = pd.DataFrame(raw_rows, columns=["commodity_name", "ref_period", "price_text"])
    metadata = {
        "source_name": source,
        "source_url": "u",
        "currency": None,
        "unit": None,
    }
    return df.assign(**metadata, record_id=[f"r{n}" for n in range(len(df))])


def make_processed_file_data(source, price):
    df = pd.DataFrame([make_price(1, price, source)])[in_place.PROCESSED_FILE_COLUMNS]
    return df.astype({"price_month": "datetime64[ns]"})


RAW_ROWS = [
    ("Sugar", "2024-01", "1"),
    ("tea", "2024-03", None),
    (" meat", "2024-02", "inf"),
]
RAW_ROWS += [("Meat", "2024-01", "88.5"), ("Meat", "note", "1")]


def test_cleans_raw_file_without_run_columns(spark, tmp_path):
    root = write_files(
        tmp_path,
        {"records.parquet": make_raw_file_data("a", *RAW_ROWS).astype("string")},
    )
    cleaned = clean_prices(spark.read.parquet(root))
    assert sorted(cleaned.columns) == sorted(in_place.PROCESSED_FILE_COLUMNS)
    assert rows(cleaned, "commodity_code", "price_value", "region_code", "unit")[
        2:
    ] == [
        ("SUGAR", 1.0, "GLOBAL", "index_points"),
        ("UNKNOWN", 0.0, "GLOBAL", "index_points"),
    ]


def test_processes_latest_runs_in_place(spark, tmp_path, capsys):
    older_run = "ingested_at=2025-04-30/run_id=9"
    newer_run = "ingested_at=2025-05-02/run_id=0"
    files = {
        f"raw/publisher/index/{RUN_PATH}/records.parquet": make_raw_file_data(
            "a", *RAW_ROWS
        ),
        f"raw/publisher/index/{older_run}/records.parquet": "never opened",
        f"raw/publisher/index/{newer_run}/records.csv": "a run without its Parquet file",
        f"processed/publisher/index/{older_run}/prices_processed.parquet": "never opened",
        f"raw/_b/{RUN_PATH}/records.parquet": make_raw_file_data("b", RAW_ROWS[-1]),
        f"processed/_b/{RUN_PATH}/prices_processed.parquet": make_processed_file_data(
            "b", 2.0
        ),
        f"raw/c/{RUN_PATH}/records.parquet": make_raw_file_data("c"),
        f"processed/c/{newer_run}/prices_processed.parquet": make_processed_file_data(
            "c", 3.0
        ),
    }
    root = write_files(tmp_path / "lake", files)
    before = {path: (tmp_path / "lake" / path).read_bytes() for path in files}

    for _ in range(2):
        report = rows(
            in_place.process_in_place(spark, root), "dataset", "raw_rows", "is_empty"
        )
        assert report == [
            ("_b", 1, False),
            ("c", 0, True),
            ("publisher/index", 5, False),
        ]
        latest_prices = in_place.read_latest_processed(spark, root)
        assert rows(
            latest_prices, "source_system", "run_id", "commodity_code", "price_month"
        ) == [
            ("a", "007", "MEAT", month(1)),
            ("a", "007", "MEAT", month(2)),
            ("a", "007", "SUGAR", month(1)),
            ("a", "007", "UNKNOWN", month(3)),
            ("c", "0", "MEAT", month(1)),
        ]

    changed = [
        path
        for path in files
        if (tmp_path / "lake" / path).read_bytes() != before[path]
    ]
    assert changed == [f"processed/_b/{RUN_PATH}/prices_processed.parquet"]
    csv_path, parquet_path = sorted(
        (tmp_path / "lake/processed/publisher/index" / RUN_PATH).iterdir()
    )
    output = pq.ParquetFile(parquet_path).read()
    assert output.column_names == in_place.PROCESSED_FILE_COLUMNS
    assert output["price_value"].to_pylist() == [88.5, float("inf"), 1.0, 0.0]
    assert output["price_month"][0] == pa.scalar(datetime(2024, 1, 1))
    csv_rows = csv.DictReader(csv_path.read_text().splitlines())
    assert [float(row["price_value"]) for row in csv_rows] == output[
        "price_value"
    ].to_pylist()
    main(
        ["dashboard", "--run-folders", "--lake", root, "--out", f"{tmp_path}/panels"],
        spark,
    )
    assert "45.75" in capsys.readouterr().out


@pytest.mark.parametrize(
    "files", [{"notes.txt": ""}, {f"raw/a/{RUN_PATH}/records.csv": ""}]
)
def test_raises_when_lake_has_no_raw_run(spark, tmp_path, files):
    with pytest.raises(FileNotFoundError, match="no raw run"):
        in_place.process_in_place(spark, write_files(tmp_path, files))
