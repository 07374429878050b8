import os
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelake.cluster import BROADCAST_LIMIT_SETTING, session_setting
from pricelake.schemas import TABLE_SCHEMAS
from pricelake.session import build_session
from pricelake.sources.files import Location

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.sql.maxMetadataStringLength": "2000",
            # Results must not depend on the session time zone, so test with a non-UTC zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_dir / "shared"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def duck(data_dir):
    """Yield a DuckDB connection with a view for each input table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        yield connection


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows (tuples or partial dicts)."""

    def create_df(schema, rows):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def counting(spark):
    """Return a wrapper that counts the rows read from a run table after predicate pushdown."""

    def with_row_counter(df):
        rows_read = spark.sparkContext.accumulator(0)

        @udf("boolean")
        def count_row(_ordinal):
            rows_read.add(1)
            return True

        return df.where(count_row("ordinal")), rows_read

    return with_row_counter


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables by disabling broadcast joins and AQE partition coalescing."""
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        session_setting(spark, BROADCAST_LIMIT_SETTING, -1),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        yield


@pytest.fixture
def stopped(monkeypatch):
    """Return a context manager that fails a job just before it commits a matching version path."""

    @contextmanager
    def fail_before_commit(path_substring=""):
        create_marker = Location.create_marker

        def create_marker_or_fail(location):
            if (
                location.uri().endswith("_COMPLETE")
                and path_substring in location.uri()
            ):
                raise InterruptedError("stopped by the test")
            create_marker(location)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Location, "create_marker", create_marker_or_fail)
            yield

    return fail_before_commit
