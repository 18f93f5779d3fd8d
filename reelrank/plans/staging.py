"""Materialization of intermediate results that are used more than once.

Results are written as Parquet to the shared directory set by ``spark.checkpoint.dir``. This truncates lineage,
survives executor loss, and gives the optimizer actual sizes instead of estimates.
"""

import gc
import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Event, Lock, Thread
from time import sleep

from pyspark.sql import Column, DataFrame, Row, SparkSession

from reelrank.plans.limits import get_limits, count_chunks, task_slots
from reelrank.sources.filesystem import ScratchFolder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
CLEANUP_INTERVAL_SECONDS = 15
# PySpark releases JVM object references in the background, about once a second.
RELEASE_DELAY_SECONDS = 1.5

_releasing: Counter[SparkSession] = Counter()
_releasing_lock = Lock()
_current_scope: ContextVar[ScratchFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="reelrank-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


@cache
def _application_scratch(spark: SparkSession, parent: str) -> ScratchFolder:
    return ScratchFolder(spark, parent)


def scratch_path(spark: SparkSession) -> str:
    """Return a new path in the shared directory, valid until the enclosing ``scratch_scope`` or application ends."""
    folder = _current_scope.get() or _application_scratch(spark, shared_folder(spark))
    return f"{folder.path}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything staged within the block on exit, so that loops and streams do not accumulate files."""
    folder = ScratchFolder(spark, shared_folder(spark))
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query in the block, unless the session already configures it.

    Otherwise Spark keeps shuffle files until the driver runs garbage collection, so they accumulate in long jobs.
    """
    with _releasing_lock:
        if (
            manages_cleanup := spark in _releasing
            or spark.conf.get(SHUFFLE_CLEANUP, None) is None
        ):
            spark.conf.set(SHUFFLE_CLEANUP, True)
            _releasing[spark] += 1
    try:
        yield
    finally:
        if manages_cleanup:
            with _releasing_lock:
                _releasing[spark] -= 1
                if not _releasing[spark]:
                    del _releasing[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP)


@contextmanager
def sweeping(spark: SparkSession) -> Iterator[None]:
    """Trigger driver garbage collection periodically during the block, and once more when it completes.

    Nothing else frees the shuffle files and cached blocks that a Spark ML estimator no longer needs. Spark's own
    periodic GC runs only every 30 minutes, and a running application cannot change that interval.
    """
    jvm_gc = spark.sparkContext._jvm.System.gc
    stop_event = Event()

    def run_periodic_gc() -> None:
        while not stop_event.wait(CLEANUP_INTERVAL_SECONDS):
            jvm_gc()

    Thread(target=run_periodic_gc, daemon=True).start()
    try:
        yield
    finally:
        stop_event.set()
    gc.collect()
    sleep(RELEASE_DELAY_SECONDS)
    jvm_gc()


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``frame`` to a new Parquet directory and return a DataFrame that reads it back."""
    with releasing_shuffles(frame.sparkSession):
        frame.write.parquet(path, partitionBy=list(partition_by) or None)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stage(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in the shared directory and return the staged DataFrame."""
    return write_table(frame, scratch_path(frame.sparkSession))


def stage_and_measure(frame: DataFrame, *aggregates: Column) -> tuple[DataFrame, Row]:
    """Stage ``frame`` and return it with the given aggregates computed over all rows."""
    staged = stage(frame)
    return staged, staged.agg(*aggregates).first()


def stage_and_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``frame`` and return it with its row count."""
    staged = stage(frame)
    return staged, staged.count()


def count_waves(frame: DataFrame, n_bytes: int) -> int:
    """Return the number of batches needed for work that shuffles about ``n_bytes`` in total."""
    return count_chunks(n_bytes, get_limits(frame).wave_bytes * task_slots(frame))


def stage_in_batches(
    spark: SparkSession, n_batches: int, compute_batch: Callable[[int], DataFrame]
) -> DataFrame:
    """Stage ``compute_batch(0)``, ``compute_batch(1)`` and so on as one table.

    Each batch's intermediate and shuffle files are deleted before the next batch starts, which bounds disk usage.
    """
    paths = [scratch_path(spark) for _ in range(n_batches)]
    for batch_index, path in enumerate(paths):
        with scratch_scope(spark):
            schema = write_table(compute_batch(batch_index), path).schema
    return spark.read.schema(schema).parquet(*paths)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block. Unlike staging, this preserves its partitioning."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
