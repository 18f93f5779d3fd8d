"""Size thresholds at which operators switch from a simple plan to one that partitions the work."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

SETTING_PREFIX = "spark.reelrank."


@dataclass(frozen=True)
class Limits:
    """Size thresholds, each of which can be overridden by the Spark config ``spark.reelrank.<name>``.

    They select between plans that give the same exact results. For approximate search, ``tile_vectors`` also
    affects the index layout, and therefore which entries are missed.

    Attributes:
        broadcast_bytes: maximum measured size of a broadcast table.
        group_rows: maximum number of rows of one key assigned to a single task.
        tile_vectors: maximum number of dense vectors searched by one task.
        few_queries: maximum number of search texts or seeds handled by a full scan, without an index.
        wave_bytes: approximate shuffle budget per batch and task slot for steps that heavily replicate their input.
    """

    broadcast_bytes: int = 32 * 2**20
    group_rows: int = 500_000
    tile_vectors: int = 131_072
    few_queries: int = 256
    wave_bytes: int = 384 * 2**20


def get_limits(df: DataFrame) -> Limits:
    """Return the thresholds configured for the session of ``df``."""
    conf = df.sparkSession.conf
    return Limits(
        *(
            int(conf.get(SETTING_PREFIX + field.name, str(field.default)))
            for field in fields(Limits)
        )
    )


def task_slots(df: DataFrame) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def count_chunks(total: int, chunk_size: int) -> int:
    """Return the number of chunks of at most ``chunk_size`` needed for ``total`` items, with a minimum of 1."""
    return max(1, -(-total // chunk_size))
