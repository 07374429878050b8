"""Atomic, versioned writes of Parquet tables, so an interrupted job never exposes partial output.

Each job writes to a new numbered directory and creates a completion marker last. Readers ignore
directories without the marker. Nothing is overwritten or deleted, so concurrent readers are
unaffected. Only one job may write to a versioned folder at a time.
"""

import logging
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from pricelake.cluster import run_concurrently, limit_split_size, estimate_size_bytes
from pricelake.operators.joins import broadcast_if_small
from pricelake.operators.ordering import latest_per_key
from pricelake.sources.files import Location
from pricelake.sources.tables import empty_table

# Pass a factory if building the DataFrame triggers Spark jobs, so those also run concurrently.
TableOrFactory = DataFrame | Callable[[], DataFrame]

# A keyed table is compacted into a full snapshot at least once per this many upserts.
REWRITE_EVERY = 20

_STARTED, _COMPLETE = "_STARTED", "_COMPLETE"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """The output directory for the tables of a single job execution."""

    spark: SparkSession
    root: str
    number: int

    def path(self, name: str) -> str:
        return f"{self.root}/version={self.number}/{name}"

    def holds(self, name: str) -> bool:
        return Location(self.spark, self.path(name)).exists()

    def note(self, name: str, value: int) -> None:
        """Store an integer as version metadata, encoded in the name of an empty marker file."""
        Location(self.spark, self.path(f"_{name}={value}")).create_marker()

    def noted(self, name: str) -> int | None:
        """Return the metadata value stored under ``name``, or None if it is not set."""
        children = Location(self.spark, self.path("")).child_names()
        entries = (child.partition("=") for child in children)
        return next(
            (int(value) for key, _, value in entries if key == f"_{name}"), None
        )

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        return self.spark.read.load(self.path(name), "parquet", schema)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame that reads the written files."""
        df.write.parquet(self.path(name))
        return self.read(name, df.schema)

    def write_all(self, tables: dict[str, TableOrFactory]) -> dict[str, DataFrame]:
        """Write tables concurrently and return DataFrames that read the written files."""

        def write_table(name: str, table: TableOrFactory) -> DataFrame:
            return self.write(name, table() if callable(table) else table)

        writes = (partial(write_table, name, table) for name, table in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes)))


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of versions, in which a newer table supersedes older ones of the same name."""

    spark: SparkSession
    root: str
    _known: list[int] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def _numbers(self) -> list[int]:
        """Return ascending version numbers, listing the root once and then probing for new ones."""
        if not self._known:
            names = Location(self.spark, self.root).child_names()
            matches = (re.fullmatch(r"version=(\d+)", name) for name in names)
            self._known[:] = sorted(int(match[1]) for match in matches if match)
        while count := len(self._known):
            next_number = self._known[count - 1] + 1
            if not Version(self.spark, self.root, next_number).holds(_STARTED):
                break
            self._known[count : count + 1] = [next_number]
        return self._known

    def versions(self, table_name: str | None = None) -> Iterator[Version]:
        """Yield committed versions, newest first, optionally only those containing a table."""
        for number in reversed(self._numbers()):
            version = Version(self.spark, self.root, number)
            if version.holds(_COMPLETE) and (
                table_name is None or version.holds(table_name)
            ):
                yield version

    @contextmanager
    def new_version(self) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        version = Version(
            self.spark, self.root, max(self._numbers()[-1:], default=0) + 1
        )
        Location(self.spark, version.path(_STARTED)).create_marker()
        yield version
        Location(self.spark, version.path(_COMPLETE)).create_marker()
        log.info("Published %s", version.path(""))

    def publish(self, **tables: TableOrFactory) -> dict[str, DataFrame]:
        """Publish tables atomically and return DataFrames that read the written files."""
        with self.new_version() as version:
            return version.write_all(tables)

    def latest(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table's latest version. If ``schema`` is given, a missing table reads as empty."""
        for version in self.versions(name):
            return version.read(name, schema)
        if schema is None:
            raise FileNotFoundError(f"No complete version in {self.root} holds {name}.")
        return empty_table(self.spark, schema)

    def appended(self, name: str, schema: StructType) -> DataFrame:
        """Return the union of a table's rows across all committed versions."""
        paths = [version.path(name) for version in self.versions(name)]
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in a versioned folder that supports upserts by key.

    Every upsert writes a delta, and some also write a full snapshot. Readers apply later deltas to
    the latest snapshot. ``schema`` ends with ``changed_in``, the version that wrote the row.
    A row that fails the SQL predicate ``live`` is a tombstone.
    """

    folder: VersionedFolder
    name: str
    schema: StructType
    key: list[str]
    initial_path: str | None = None
    live: str = "true"

    @property
    def _changes(self) -> str:
        return f"{self.name}_changes"

    def last_change(self) -> Version | None:
        """Return the latest version that wrote to this table."""
        names = self.name, self._changes
        return next(
            (v for v in self.folder.versions() if any(map(v.holds, names))), None
        )

    def paths(self) -> tuple[str | None, list[str]]:
        """Return the latest snapshot path and the paths of the deltas written since."""
        delta_paths = []
        for version in self.folder.versions():
            if version.holds(self.name):
                return version.path(self.name), delta_paths
            if version.holds(self._changes):
                delta_paths.append(version.path(self._changes))
        return self.initial_path, delta_paths

    def _stored(self, *paths: str | None) -> DataFrame:
        spark = self.folder.spark
        if not any(paths):
            return empty_table(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def _bytes(self, *paths: str | None) -> int:
        return estimate_size_bytes(self._stored(*paths))

    def file_bytes(self) -> int:
        """Return the size in bytes of the current snapshot and delta files."""
        snapshot_path, delta_paths = self.paths()
        return self._bytes(*filter(None, [snapshot_path, *delta_paths]))

    def _merged(self, whole: str | None, delta_paths: list[str]) -> DataFrame:
        snapshot = self._stored(whole)
        if not delta_paths:
            return snapshot
        changes = self._stored(*delta_paths)
        latest = (
            latest_per_key(changes, self.key, ["changed_in"])
            if len(delta_paths) > 1
            else changes
        )
        unchanged = snapshot.join(
            broadcast_if_small(changes.select(*self.key)), self.key, "left_anti"
        )
        return unchanged.select(*self.schema.names).union(latest.filter(self.live))

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._merged(*self.paths())

    def conformed(self, version: Version, changes: DataFrame) -> DataFrame:
        """Set ``changed_in`` to the version number and select this table's columns."""
        versioned = changes.withColumn("changed_in", lit(version.number).cast("long"))
        return versioned.select(*self.schema.names)

    def upsert(
        self,
        version: Version,
        changes: DataFrame,
        rewrite_every: int | None = None,
        rewrite_ratio: float | None = None,
        layout: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Upsert ``changes``, which must be unique by key, and return the resulting table.

        A full snapshot is written every ``rewrite_every`` upserts, or sooner if the deltas reach
        ``rewrite_ratio`` of the snapshot size. If given, ``layout`` is applied to the new snapshot.
        """
        snapshot_path, delta_paths = self.paths()
        # Deduplicating by key sorts each input split before any shuffle.
        with limit_split_size(changes.sparkSession):
            version.write(self._changes, self.conformed(version, changes))
        delta_paths.append(version.path(self._changes))
        merged = self._merged(snapshot_path, delta_paths)
        ratio_reached = rewrite_ratio is not None and (
            self._bytes(*delta_paths) >= rewrite_ratio * self._bytes(snapshot_path)
        )
        if ratio_reached or len(delta_paths) >= (rewrite_every or REWRITE_EVERY):
            return version.write(self.name, layout(merged) if layout else merged)
        return merged
