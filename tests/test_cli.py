import pytest

from pricelake.cli import main
from tests.samples import HEADER, make_timestamp, write_table


def test_pipeline_runs_end_to_end(spark, tmp_path, capsys):
    write_table(
        tmp_path,
        "landing_pages",
        [(1, "a", "page", make_timestamp(), 200, "<a href=x.csv>")],
    )
    write_table(
        tmp_path,
        "price_sheets",
        [(1, "x.csv", make_timestamp(), 200, f"{HEADER}\n2024-01,1,2,3")],
    )
    lake_args = ["--lake", f"{tmp_path}/lake"]
    warehouse_args = ["--warehouse", f"{tmp_path}/warehouse"]

    def run_cli(*args):
        main(args, spark)
        return capsys.readouterr().out

    assert "Records collected: 6" in run_cli(
        "collect", "--data", str(tmp_path), *lake_args
    )
    with pytest.raises(FileNotFoundError, match="no processed run"):
        run_cli("load", *lake_args, *warehouse_args)
    assert "US_MIDWEST" in run_cli("bootstrap", *warehouse_args)
    run_cli("etl", *lake_args, *warehouse_args, "--clock", "2025-11-01")
    select_totals = "SELECT concat_ws(' ', count(*), sum(price_value), max(unix_seconds(ingested_at)))"
    statement = f"{select_totals} FROM fact_price_monthly"
    assert "6 6.0000 1761955200" in run_cli(
        "sql", *warehouse_args, "--statement", statement
    )


def test_runs_query_by_name(spark, data_dir, tmp_path):
    main(
        [
            "query",
            "--name",
            "most_observed",
            "--data",
            data_dir,
            "--out",
            f"{tmp_path}/top",
        ],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/top").count() == 5


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["etl"])
    assert "--lake" in capsys.readouterr().err
