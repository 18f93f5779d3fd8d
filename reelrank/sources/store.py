"""Versioned result tables with atomic commits, on plain Parquet.

Each commit writes to a new directory, ``s<shelf>/v<number>-<id>/<table>/``, and becomes visible only once the version
has a ``_COMMITTED`` marker. Nothing is overwritten, renamed or deleted, so after an interrupted run readers still see
the previous version, even on object stores. A store supports one writer at a time. Versions before the last multiple
of ``SNAPSHOT_INTERVAL`` can safely be deleted, unless they contain append-only tables.

A shelf is a directory that groups a fixed number of versions, starting with a snapshot. Only reads of append-only
tables list versions in earlier shelves, so micro-batches do not slow down as versions accumulate.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from reelrank.plans.joins import lookup_join, semi_join
from reelrank.plans.staging import scratch_path, stage, write_table
from reelrank.sources import filesystem

COMMIT_MARKER = "_COMMITTED"
# Keyed tables are written as a full snapshot every 16 versions, and as deltas in between.
SNAPSHOT_INTERVAL = 16
SNAPSHOTS_PER_SHELF = 16


class VersionedStore:
    """A directory of numbered versions, each containing the same set of tables.

    If ``path`` is omitted, the store uses a scratch directory that lasts for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or scratch_path(spark)

    def _folders(self, all_shelves: bool = False) -> dict[int, str]:
        """Map committed versions to directories, oldest first. Defaults to the latest shelf that has a commit."""
        shelf_glob = f"{self.path}/s[0-9]*"
        shelf_paths = (
            [shelf_glob]
            if all_shelves
            else reversed(filesystem.find(self.spark, shelf_glob))
        )
        listings = (
            filesystem.find(self.spark, f"{shelf_path}/v[0-9]*/{COMMIT_MARKER}")
            for shelf_path in shelf_paths
        )
        version_dirs = (
            marker.removesuffix(f"/{COMMIT_MARKER}")
            for marker in next(filter(None, listings), [])
        )
        return {
            int(version_dir.rpartition("/v")[2].partition("-")[0]): version_dir
            for version_dir in version_dirs
        }

    def _required_folders(self, all_shelves: bool = False) -> dict[int, str]:
        if version_dirs := self._folders(all_shelves):
            return version_dirs
        raise FileNotFoundError(f"Nothing has been committed to {self.path}.")

    def _latest_folder(self) -> str:
        return self._required_folders().popitem()[1]

    def n_versions(self) -> int:
        """Return the number of committed versions, which is also the next version number."""
        return max(self._folders(), default=-1) + 1

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Open the next version for writing. Its tables become visible atomically if the block exits without error."""
        version = self.n_versions()
        shelf_index = version // (SNAPSHOTS_PER_SHELF * SNAPSHOT_INTERVAL)
        version_dir = (
            f"{self.path}/s{shelf_index:08d}/v{version:010d}-{uuid.uuid4().hex}"
        )
        yield Commit(self, version, version_dir)
        filesystem.touch(self.spark, f"{version_dir}/{COMMIT_MARKER}")

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Commit a single-table version and return the stored table."""
        with self.commit() as commit:
            return commit.write(name, df, partition_by)

    def location(self, name: str) -> str:
        """Return the Parquet path of a table's latest version."""
        return f"{self._latest_folder()}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table that is written in full on every commit."""
        return self.spark.read.parquet(self.location(name))

    def read_together(self, *names: str) -> list[DataFrame]:
        """Read several tables from the same version, even if a writer commits concurrently."""
        version_dir = self._latest_folder()
        return [self.spark.read.parquet(f"{version_dir}/{name}") for name in names]

    def read_appended(self, name: str) -> DataFrame:
        """Read an append-only table across all versions."""
        version_dirs = self._required_folders(all_shelves=True)
        return self.spark.read.parquet(
            *(f"{version_dir}/{name}" for version_dir in version_dirs.values())
        )

    def _since_snapshot(self, name: str) -> list[DataFrame]:
        """Return a keyed table's latest snapshot, followed by the delta of each later version."""
        dirs = self._required_folders()
        latest = max(dirs)
        paths = [
            f"{dirs[version]}/{name}"
            for version in range(latest - latest % SNAPSHOT_INTERVAL, latest + 1)
        ]
        schema = self.spark.read.parquet(paths[0]).schema
        return [self.spark.read.schema(schema).parquet(path) for path in paths]

    def read_keyed(self, name: str, keys: Sequence[str]) -> DataFrame:
        """Read a table maintained with ``Commit.upsert`` by merging later deltas into its latest snapshot."""
        snapshot, *deltas = self._since_snapshot(name)
        return (
            _upsert(snapshot, _get_latest_records(deltas, keys), keys)
            if deltas
            else snapshot
        )

    def read_matching(
        self, name: str, keys: Sequence[str], lookup_df: DataFrame
    ) -> DataFrame:
        """Read the rows of a keyed table that match ``lookup_df``, which has some or all of the key columns.

        The table is not shuffled as long as ``lookup_df`` is small. With only a few keys, only the Parquet pages that
        contain them are read.
        """
        versions = self._since_snapshot(name)
        return _get_latest_records(versions, keys, lambda df: semi_join(df, lookup_df))


@dataclass(frozen=True)
class Commit:
    """An in-progress version. Reads from ``store`` return the previous version until this one is committed."""

    store: VersionedStore
    version: int
    folder: str

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table's rows for this version and return the stored data."""
        return write_table(df, f"{self.folder}/{name}", partition_by)

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert or replace rows of a keyed table. Keys must be unique and not null."""
        if self.version > 0 and self.version % SNAPSHOT_INTERVAL == 0:
            rows = _upsert(self.store.read_keyed(name, keys), stage(rows), keys)
        self.write(name, rows.sortWithinPartitions(*keys))


def _get_latest_records(
    versions: list[DataFrame],
    keys: Sequence[str],
    filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the latest record for each key across ``versions``, after applying ``filter_fn``."""
    if len(versions) == 1:
        return filter_fn(versions[0])
    versioned_dfs = (
        df.withColumn("_version", lit(version)) for version, df in enumerate(versions)
    )
    latest_row = max_by(struct(*versions[0].columns), "_version").alias("_row")
    return (
        filter_fn(reduce(DataFrame.unionByName, versioned_dfs))
        .groupBy(*keys)
        .agg(latest_row)
        .select("_row.*")
    )


def _upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    unchanged_df = lookup_join(target_df, updates_df.select(*keys), keys, "left_anti")
    return unchanged_df.unionByName(updates_df).select(*target_df.columns)
