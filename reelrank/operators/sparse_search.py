"""Dot products between sparse vectors stored in long format.

Queries are ``(query_id, term, weight)`` and items are ``(item_id, term, weight)``. A term identifies a vector
dimension, such as a word in a plot or a user who rated the movie.
"""

from math import prod

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    rint,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reelrank.operators.crowded_tiles import is_crowded, search_crowded_tile
from reelrank.operators.sparse_tiles import search_tile
from reelrank.plans.concurrency import run_concurrently
from reelrank.plans.joins import bucket, join_many_to_many, lookup_join
from reelrank.plans.limits import get_limits, count_chunks, task_slots
from reelrank.plans.ranking import top_k
from reelrank.plans.staging import stage, stage_and_count
from reelrank.plans.tiles import (
    max_tile_tasks,
    partition_by_tile,
    repartition_for_output,
)

SCORE_SCHEMA = "query_id bigint, item_id bigint, score double, n_shared bigint"
GROUPS_PER_BLOCK = 4
JOINED_BLOCKS_PER_TASK = 8


def as_queries(weights: DataFrame, id_col: str = "movie_id") -> DataFrame:
    """Project a weights table to the query schema."""
    return weights.select(col(id_col).alias("query_id"), "term", "weight")


def as_items(weights: DataFrame, id_col: str = "movie_id") -> DataFrame:
    """Project a weights table to the item schema."""
    return weights.select(col(id_col).alias("item_id"), "term", "weight")


def l2_normalize(weights: DataFrame, id_col: str) -> DataFrame:
    """Scale each vector in a staged table to unit L2 norm, regardless of its size. Zero vectors stay zero."""
    norms = stage(
        weights.groupBy(id_col).agg(
            sqrt(F.sum(col("weight") * col("weight"))).alias("length")
        )
    )
    normalized = coalesce(try_divide("weight", "length"), lit(0.0))
    return lookup_join(weights, norms, id_col, reused=True).select(
        id_col, "term", normalized.alias("weight")
    )


def score_all_pairs(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Return a ``SCORE_SCHEMA`` row for each query-item pair that shares a term. Intended for small query sets."""
    return (
        join_many_to_many(
            items, queries.withColumnRenamed("weight", "query_weight"), "term"
        )
        .groupBy("query_id", "item_id")
        .agg(
            F.sum(col("query_weight") * col("weight")).alias("score"),
            count("*").alias("n_shared"),
        )
    )


def fingerprint() -> Column:
    """Aggregate a vector's rows into a 128-bit hash that is the same for identical vectors."""
    weight = rint(col("weight") * 1e12)
    return concat_ws(
        ":", bit_xor(xxhash64("term", weight)), bit_xor(xxhash64(weight, "term"))
    )


def drop_excess_duplicates(items: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest ids among duplicate vectors. Lower ids win ties, so the rest cannot be in a top ``k``."""
    fingerprints = items.groupBy("item_id").agg(fingerprint().alias("fingerprint"))
    retained_ids = stage(
        top_k(fingerprints, ["fingerprint"], ["item_id"], k).select("item_id")
    )
    return lookup_join(items, retained_ids, "item_id", reused=True)


def score_top_k_candidates(
    queries: DataFrame, items: DataFrame, longest_list: int | None = None
) -> DataFrame:
    """Return ``SCORE_SCHEMA`` rows that include each query's top ``k`` among the items sharing a term with it.

    ``queries`` must have an additional ``k`` column, and both inputs should be cheap to scan.

    Both inputs are partitioned into blocks, and each term's weights within a block are packed into one posting list
    row. Joining these rows on the term gives each tile (a pair of query and item blocks) exactly the terms its blocks
    share. A task searches a tile, using an exact bound to prune pairs for frequent terms (see ``sparse_tiles``), and
    returns only ``k`` rows per query. The caller ranks the results across all tiles.

    The number of tiles grows with the product of the input sizes. If no term has more than ``longest_list`` items, a
    query block can instead receive the full posting lists of its terms, so total work scales only with the queries.
    """
    n_query_rows, n_item_rows = run_concurrently(
        items.sparkSession, queries.count, items.count
    )
    block_rows = GROUPS_PER_BLOCK * get_limits(items).group_rows
    n_query_blocks, n_item_blocks = count_blocks(
        n_query_rows, n_item_rows, block_rows, longest_list
    )
    n_query_blocks = max(n_query_blocks, count_chunks(task_slots(items), n_item_blocks))

    query_postings = _pack_posting_lists(
        queries, "query", n_query_blocks, ["weight", "k"]
    )
    item_postings = _pack_posting_lists(items, "item", n_item_blocks, ["weight"])
    join_keys = ["term"]
    # The task that joins a term replicates its rows once per block on the other side.
    fan_out = max(n_query_blocks, n_item_blocks)
    skew_threshold = max(fan_out, JOINED_BLOCKS_PER_TASK * block_rows // fan_out)
    if n_query_rows + n_item_rows > skew_threshold:
        frequencies = (
            queries.select("term")
            .unionAll(items.select("term"))
            .groupBy("term")
            .count()
        )
        skewed_terms, n_skewed_terms = stage_and_count(
            frequencies.filter(col("count") > skew_threshold)
        )
        if n_skewed_terms:
            query_postings = _replicate_per_tile(
                query_postings, skewed_terms, "query", "item", n_item_blocks
            )
            item_postings = _replicate_per_tile(
                item_postings, skewed_terms, "item", "query", n_query_blocks
            )
            join_keys += ["query_lane", "item_lane"]
    n_copies = n_query_rows * n_item_blocks + n_item_rows * n_query_blocks
    lists = repartition_for_output(query_postings, join_keys, n_copies).join(
        repartition_for_output(item_postings, join_keys, n_copies).hint("merge"),
        join_keys,
    )

    # When a task handles multiple tiles, assign them from the same query block so it can merge their lists locally.
    tasks_per_block = min(
        n_item_blocks, count_chunks(max_tile_tasks(items), n_query_blocks)
    )
    tile = col("query_block") * tasks_per_block + col("item_block") % tasks_per_block
    lists = lists.withColumn("tile", tile).drop(*join_keys, "query_block")
    tiles = partition_by_tile(lists, n_query_blocks * tasks_per_block).groupBy(
        "tile", "item_block"
    )
    return tiles.applyInArrow(_search, SCORE_SCHEMA)


def _search(lists: pa.Table) -> pa.Table:
    return search_crowded_tile(lists) if is_crowded(lists) else search_tile(lists)


def count_blocks(
    n_query_rows: int, n_item_rows: int, block_rows: int, longest_list: int | None
) -> tuple[int, int]:
    """Return the query and item block counts that give the fewest tiles with at most ``block_rows`` rows per side."""
    grid = count_chunks(n_query_rows, block_rows), count_chunks(n_item_rows, block_rows)
    if longest_list is None or longest_list > block_rows:
        return grid
    return min(
        grid, (count_chunks(n_query_rows * longest_list, block_rows), 1), key=prod
    )


def _pack_posting_lists(
    vectors: DataFrame, side: str, n_blocks: int, fields: list[str]
) -> DataFrame:
    """Return one row per term and block, with the block's ids and fields for that term as parallel arrays."""
    return (
        vectors.groupBy("term", bucket(n_blocks, f"{side}_id").alias(f"{side}_block"))
        .agg(collect_list(struct(col(f"{side}_id").alias("id"), *fields)).alias("rows"))
        .select(
            "term",
            f"{side}_block",
            *(col("rows")[name].alias(f"{side}_{name}s") for name in ["id", *fields]),
        )
    )


def _replicate_per_tile(
    lists: DataFrame,
    skewed_terms: DataFrame,
    side: str,
    other_side: str,
    n_other_blocks: int,
) -> DataFrame:
    """Salt the join key of skewed terms by tile, so that no single task fans a term out to all tiles."""
    is_skewed = col("count").isNotNull()
    other_blocks = when(is_skewed, sequence(lit(0), lit(n_other_blocks - 1))).otherwise(
        lit([-1])
    )
    return lookup_join(lists, skewed_terms, "term", "left", costly=True).select(
        *lists.columns,
        when(is_skewed, col(f"{side}_block")).otherwise(-1).alias(f"{side}_lane"),
        explode(other_blocks).alias(f"{other_side}_lane"),
    )
