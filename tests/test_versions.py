"""Tests for versioned folders and the shared working directory used by jobs."""

from types import SimpleNamespace

import pytest

from pricelake.cluster import new_scratch_path, get_shared_dir
from pricelake.schemas import LONG, STRING, struct
from pricelake.sources.versions import KeyedTable, VersionedFolder
from tests.compare import rows


def test_publish_is_atomic_across_tables(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.latest("a")
    folder.publish(a=spark.range(1), b=spark.range(1))
    with pytest.raises(Exception, match="broken"):
        folder.publish(
            a=spark.range(2),
            b=spark.range(1).selectExpr("int(raise_error('broken')) x"),
        )
    folder.publish(b=spark.range(3))
    assert (folder.latest("a").count(), folder.latest("b").count()) == (1, 3)


def test_upserts_are_merged_on_read_until_compaction(spark, table, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    keyed_table = KeyedTable(
        folder, "t", struct(key=STRING, value=LONG, changed_in=LONG), ["key"]
    )
    expected = {}
    for changes in [{"a": 1, "b": 1}, {"a": 2}, {"c": 3}, {"b": 4}]:
        with folder.new_version() as version:
            keyed_table.upsert(
                version,
                table("key string, value long", changes.items()),
                rewrite_every=3,
            )
        expected |= changes
        assert rows(keyed_table.read(), "key", "value") == sorted(expected.items())
    assert [version.number for version in folder.versions("t")] == [3]


def make_fake_cluster_session(conf):
    """Return a minimal SparkSession stub with a YARN master and the given configuration."""
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_requires_and_uses_configured_checkpoint_dir():
    configured_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_session, "lake").startswith(
        "hdfs:///shared/pricelake/lake-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session({}))
