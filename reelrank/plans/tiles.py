"""Partitioning into tiles: numbered groups of bounded size, each processed by a task as one matrix operation."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelrank.plans.limits import count_chunks, shuffle_partitions, task_slots

TASKS_PER_SLOT = 32
ROWS_PER_TASK = 4_000_000
ROWS_PER_ARROW_BATCH = 65_536


def count_tiles(df: DataFrame, n_rows: int, rows_per_tile: int) -> int:
    """Return the number of tiles needed, rounded up to a multiple of the task slot count to balance the load."""
    slots = task_slots(df)
    return slots * count_chunks(n_rows, rows_per_tile * slots)


def max_tile_tasks(df: DataFrame) -> int:
    """Return the maximum number of tasks for tiled work. Beyond this number, tiles share tasks."""
    return max(TASKS_PER_SLOT * task_slots(df), shuffle_partitions(df))


def repartition_for_output(
    df: DataFrame, keys: list[str], n_output_rows: int
) -> DataFrame:
    """Repartition by non-skewed keys before a step that expands the input to about ``n_output_rows`` rows.

    Spark sizes tasks by input bytes, which would give such a step too little parallelism.
    """
    return df.repartition(
        min(count_tiles(df, n_output_rows, ROWS_PER_TASK), max_tile_tasks(df)), *keys
    )


def partition_by_tile(df: DataFrame, n_tiles: int) -> DataFrame:
    """Partition by the 0-based integer column ``tile``.

    Tiles are assigned to tasks round-robin. Hashing would leave some tasks with several tiles and others with none,
    and adaptive query execution would coalesce partitions that are small in bytes but compute-heavy.
    """
    return df.repartitionById(max(2, min(n_tiles, max_tile_tasks(df))), "tile")


def pack_tiles(
    df: DataFrame, n_tiles: int, order: list[str], n_groups: int | None = None
) -> DataFrame:
    """Sort each tile's rows and serialize them as Arrow batches, for tiles that tasks read repeatedly.

    Spark then passes a tile as a few binary values instead of converting it row by row on every read.
    With ``n_groups``, tiles are grouped round-robin: ``tile`` then holds the group id and ``place`` the tile id.
    """

    def serialize_tile(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        ordered = table.drop_columns("tile").sort_by(
            [(name, "ascending") for name in order]
        )
        payloads = [
            _serialize(batch) for batch in ordered.to_batches(ROWS_PER_ARROW_BATCH)
        ]
        return pa.table(
            {
                "tile": pa.repeat(key[0], len(payloads)),
                "number": range(len(payloads)),
                "parcel": payloads,
            }
        )

    packed = (
        partition_by_tile(df, n_tiles)
        .groupBy("tile")
        .applyInArrow(serialize_tile, "tile int, number bigint, parcel binary")
    )
    if n_groups is None:
        return partition_by_tile(packed, n_tiles)
    return partition_by_tile(
        packed.withColumns({"place": col("tile"), "tile": col("tile") % n_groups}),
        n_groups,
    )


def unpack_tile(packed: pa.Table) -> pa.Table:
    """Deserialize one non-empty tile produced by ``pack_tiles``, preserving row order."""
    payloads = packed.sort_by("number")["parcel"]
    return pa.concat_tables(
        pa.ipc.open_stream(payload.as_buffer()).read_all() for payload in payloads
    )


def _serialize(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()
