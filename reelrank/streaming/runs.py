"""Helpers for running streaming queries with exactly-once semantics across restarts."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelrank.plans.staging import scratch_path, scratch_scope, stage
from reelrank.sources.store import Commit, VersionedStore

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = Lock()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, so a query can copy them when it starts."""
    with _settings_lock:
        unset_keys = [
            key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class StreamRun:
    """Output location and trigger settings for a streaming job.

    Attributes:
        output_dir: Directory for the tables and the checkpoint. Reusing the directory of an earlier run resumes
            that run. If None, the results last only for the lifetime of the application.
        files_per_batch: Maximum number of input files per micro-batch, or None for all available files.
        poll_interval: Trigger interval, e.g. ``"1 minute"``, to run until stopped, or None to stop once caught up.
    """

    output_dir: str | None = None
    files_per_batch: int | None = None
    poll_interval: str | None = None

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
    ) -> StreamingQuery:
        """Start a query with the RocksDB state store, unless the session configures another provider."""
        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        with _state_store_defaults(spark):
            return (
                writer.option("checkpointLocation", checkpoint_dir)
                .trigger(**trigger)
                .start()
            )

    def commit_batches(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, Commit], None],
        output_mode: str = "append",
    ) -> VersionedStore:
        """Commit one store version per micro-batch using ``process_batch``, and return the store when the stream ends.

        Batch n becomes version n. On restart, Spark replays the last batch. If its version is already committed,
        ``process_batch`` is skipped; otherwise it reruns against the same previous version.
        """
        spark = stream_df.sparkSession
        store = VersionedStore(spark, self.output_dir)

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                # Materializing the batch updates Spark's state exactly once, which replayed batches also need. Reading
                # it back in the caller's session restores adaptive query execution, which stateful streams disable.
                path = scratch_path(spark)
                batch_df.write.parquet(path)
                if store.n_versions() <= batch_id:
                    with store.commit() as commit:
                        process_batch(
                            spark.read.schema(batch_df.schema).parquet(path), commit
                        )

        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            commit_batch
        )
        await_all([self.start(spark, writer, f"{store.path}/checkpoint")])
        return store


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the others."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def with_stored_rows(
    commit: Commit, table_name: str, keys: Sequence[str], df: DataFrame, join_key: str
) -> DataFrame:
    """Union ``df`` with the keyed table's stored rows that match on ``join_key``, keeping the columns of ``df``."""
    if commit.version == 0:
        return df
    df = stage(df)
    stored_df = commit.store.read_matching(
        table_name, keys, df.select(join_key).distinct()
    )
    return df.unionByName(stored_df.select(*df.columns))


def add_to_totals(
    commit: Commit, table_name: str, key: str, increments: DataFrame
) -> DataFrame:
    """Return updated totals for the keys in ``increments`` by adding each non-key column to its stored value."""
    sum_exprs = (
        F.sum(column).alias(column) for column in increments.columns if column != key
    )
    return (
        with_stored_rows(commit, table_name, [key], increments, key)
        .groupBy(key)
        .agg(*sum_exprs)
    )
