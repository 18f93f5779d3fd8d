"""Route queries to the item cells they probe, so that each tile is a single matrix product of bounded size."""

from dataclasses import dataclass, replace
from itertools import accumulate
from math import sumprod
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, sequence

from reelrank.operators.dense_tiles import search_tile
from reelrank.plans.joins import bucket, lookup_join
from reelrank.plans.limits import get_limits, count_chunks
from reelrank.plans.tiles import (
    ROWS_PER_TASK,
    count_tiles,
    partition_by_tile,
    repartition_for_output,
)

# ``rank`` is local to one block.
SCORE_SCHEMA = "query_id bigint, k int, item_id bigint, score double, rank int"
MIN_QUERY_GROUP_SIZE = 256
RESULTS_PER_TILE = 2**21


def _lookup_by_cell(values: list[int]) -> Column:
    """Look up each row's value in a list indexed by ``cell``."""
    return expr(f"array({', '.join(map(str, values))})[cell]")


def _replicate_rows(
    df: DataFrame,
    key: str,
    rows_per_cell: list[int],
    copies_per_cell: list[int],
    index_col: str,
) -> DataFrame:
    """Replicate each row by its cell's copy count, adding a zero-based copy index as ``index_col``."""
    n_copies = sumprod(rows_per_cell, copies_per_cell)
    if n_copies > max(ROWS_PER_TASK, 2 * sum(rows_per_cell)):
        df = repartition_for_output(df, [key], n_copies)
    copies_per_row = _lookup_by_cell(copies_per_cell)
    return df.filter(copies_per_row > 0).withColumn(
        index_col, explode(sequence(lit(0), copies_per_row - 1))
    )


@dataclass(frozen=True)
class ItemBlocks:
    """Items partitioned into numbered cells, with large cells split into blocks that fit in a task.

    Attributes:
        items: ``(item_id, vector, cell, block)``.
        n_items: the number of items in each cell.
        n_blocks: the number of blocks in each cell.
        excluded: ``(query_id, item_id, cell, block)`` for the items to exclude from each query's results, or None.
    """

    items: DataFrame
    n_items: list[int]
    n_blocks: list[int]
    excluded: DataFrame | None

    @classmethod
    def cut(
        cls,
        items: DataFrame,
        items_per_cell: dict[int, int],
        excluded: DataFrame | None,
    ) -> "ItemBlocks":
        """Split ``(item_id, vector, cell)`` into blocks. ``excluded`` holds ``(query_id, item_id)`` pairs."""
        block_size = get_limits(items).tile_vectors
        n_items = [
            items_per_cell.get(cell, 0) for cell in range(max(items_per_cell) + 1)
        ]
        n_blocks = [count_chunks(count, block_size) for count in n_items]
        items = items.withColumn("block", bucket(_lookup_by_cell(n_blocks), "item_id"))
        if excluded is not None:
            excluded = lookup_join(
                excluded, items.drop("vector"), "item_id", reused=True
            )
        return cls(items, n_items, n_blocks, excluded)

    def shelved(self, cell_groups: list[list[int]]) -> "ItemBlocks":
        """Merge each group of cells into one cell, storing the original cell's position in the group as ``place``.

        A query is then shuffled once per group instead of once per cell, with a ``mask`` of the positions to search.
        """
        group_ids = [0] * len(self.n_items)
        positions = [0] * len(self.n_items)
        for group_id, cells in enumerate(cell_groups):
            for position, cell in enumerate(cells):
                group_ids[cell], positions[cell] = group_id, position
        return ItemBlocks(
            self.items.withColumn("place", _lookup_by_cell(positions)).withColumn(
                "cell", _lookup_by_cell(group_ids)
            ),
            [sum(self.n_items[cell] for cell in cells) for cells in cell_groups],
            [max(self.n_blocks[cell] for cell in cells) for cells in cell_groups],
            (
                None
                if self.excluded is None
                else self.excluded.withColumn("cell", _lookup_by_cell(group_ids))
            ),
        )

    def for_queries(self, condition: Column) -> "ItemBlocks":
        """Return the same items with the exclusions filtered by a condition on ``query_id``."""
        return (
            self
            if self.excluded is None
            else replace(self, excluded=self.excluded.filter(condition))
        )

    def score(
        self, probes: DataFrame, probes_per_cell: dict[int, int], max_k: int
    ) -> DataFrame:
        """Score probes ``(query_id, vector, k, floor, cell)``, keeping each block's top ``k`` at or above ``floor``.

        The result has ``SCORE_SCHEMA``. Each cell's queries are split into groups (``party``) according to its probe
        count, and a tile pairs one query group with one block. This avoids skew: a cell that every query probes is
        spread across the whole cluster instead of running in one task.
        """
        n_probes = [probes_per_cell.get(cell, 0) for cell in range(len(self.n_blocks))]
        n_query_groups = self._count_parties(n_probes, max_k)
        *tile_offsets, n_tiles = accumulate(
            map(mul, n_query_groups, self.n_blocks), initial=0
        )
        tile = (
            _lookup_by_cell(tile_offsets)
            + col("block") * _lookup_by_cell(n_query_groups)
            + col("party")
        ).alias("tile")

        queries = self._with_exclusions(
            _replicate_rows(probes, "query_id", n_probes, self.n_blocks, "block"),
            probes,
        )
        queries = queries.withColumn(
            "party", bucket(_lookup_by_cell(n_query_groups), "query_id")
        )
        items = _replicate_rows(
            self.items, "item_id", self.n_items, n_query_groups, "party"
        )
        mask_cols, place_cols = (
            (["mask"], ["place"]) if "place" in items.columns else ([], [])
        )
        queries = queries.select(
            tile, "query_id", "vector", "k", "floor", "excluded_id", *mask_cols
        )
        items = items.select(
            tile, "item_id", col("vector").alias("item_vector"), *place_cols
        )
        query_tiles = partition_by_tile(queries, n_tiles)
        item_tiles = partition_by_tile(items, n_tiles)
        return (
            query_tiles.groupBy("tile")
            .cogroup(item_tiles.groupBy("tile"))
            .applyInArrow(search_tile, SCORE_SCHEMA)
        )

    def _count_parties(self, n_probes: list[int], max_k: int) -> list[int]:
        tile_vectors = get_limits(self.items).tile_vectors
        # With fewer blocks, each block receives a larger share of a query's exclusions.
        max_queries = count_chunks(tile_vectors * min(sum(self.n_blocks), 4), 4)
        max_group_size = min(
            max_queries, count_chunks(RESULTS_PER_TILE, min(max_k, tile_vectors))
        )
        n_block_probes = sumprod(n_probes, self.n_blocks)
        balanced_size = count_chunks(
            n_block_probes, count_tiles(self.items, n_block_probes, max_group_size)
        )
        group_size = max(balanced_size, min(MIN_QUERY_GROUP_SIZE, max_group_size))
        return [count_chunks(count, group_size) if count else 0 for count in n_probes]

    def _with_exclusions(self, queries: DataFrame, probes: DataFrame) -> DataFrame:
        """Append one row per excluded pair, routed only to its own tile, to avoid replicating whole histories."""
        queries = queries.withColumn("excluded_id", lit(None).cast("long"))
        if self.excluded is None:
            return queries
        join_keys = ["query_id", "cell"]
        applicable = lookup_join(
            self.excluded, probes.select(*join_keys), join_keys, "left_semi"
        ).distinct()
        # Use an empty array rather than null: Spark converts long runs of null arrays to Arrow very slowly.
        exclusions = applicable.withColumnRenamed("item_id", "excluded_id").withColumn(
            "vector", array()
        )
        return queries.unionByName(exclusions, allowMissingColumns=True)
