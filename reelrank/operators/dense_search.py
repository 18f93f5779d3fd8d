"""Top-k maximum inner product search over dense vectors, either exact or approximate with a target recall."""

import logging
from dataclasses import dataclass, replace
from math import sumprod

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    inline,
    lit,
    struct,
    xxhash64,
)

from reelrank.functions.vectors import ranking_order, l2_normalize
from reelrank.operators.cones import (
    QUERY_COLUMNS,
    Cones,
    select_probe_cells,
    select_remaining_cells,
    place_in_cones,
)
from reelrank.operators.ellipsoids import OuterShell, find_outer_shell
from reelrank.operators.item_blocks import ItemBlocks
from reelrank.plans.arrow import flatten_lists, list_lengths, to_matrix
from reelrank.plans.concurrency import run_concurrently
from reelrank.plans.joins import bucket, lookup_join
from reelrank.plans.limits import get_limits, count_chunks
from reelrank.plans.ranking import top_k
from reelrank.plans.staging import (
    count_waves,
    stage,
    stage_and_count,
    stage_and_measure,
    stage_in_batches,
)
from reelrank.plans.tiles import repartition_for_output

log = logging.getLogger(__name__)

INITIAL_PROBES = 2
MAX_EXTRA_DUPLICATES = 500
CALIBRATION_QUERIES = 1000
# Estimated shuffle bytes of a probe: per vector element (the query plus its share of replicated items) and per result.
BYTES_PER_ELEMENT, BYTES_PER_RESULT = 24, 16


@dataclass(frozen=True)
class _Vectors:
    """A staged DataFrame of queries or items, with its row count."""

    rows: DataFrame
    count: int

    @classmethod
    def staged(cls, rows: DataFrame) -> "_Vectors":
        return cls(*stage_and_count(rows))


def top_k_by_dot_product(
    queries: DataFrame,
    items: DataFrame,
    size: int,
    excluded: DataFrame | None = None,
    recall: float | None = None,
) -> DataFrame:
    """Return the top-k items for each query as ``(query_id, rank, item_id, score)``.

    Items are ranked by descending score, with ties broken by lower id. Scores are exact even in approximate search.

    Items are indexed by cones, and each query probes only the relevant cells. Exact search skips the index when one
    side fits in a tile: that side is replicated to the blocks of the other, with the same result. It also skips the
    index for queries whose top-k provably lies in the single tile of items farthest from the centre.

    Args:
        queries: ``(query_id, vector, k)``.
        items: ``(item_id, vector)``.
        size: the vector dimension.
        excluded: ``(query_id, item_id)`` pairs to exclude from the results; duplicates are allowed.
        recall: the target recall, or None for exact search. Does not affect the number of results per query.
    """
    vector = col("vector").cast("array<double>")
    initial_threshold = lit(-np.inf).alias("floor")
    active_queries = queries.filter(col("k") >= 1).select(
        "query_id", vector, col("k").cast("int"), initial_threshold
    )
    (active_queries, [n_queries, max_k]), staged_items = run_concurrently(
        queries.sparkSession,
        lambda: stage_and_measure(
            active_queries, F.count("*"), coalesce(F.max("k"), lit(1))
        ),
        lambda: _Vectors.staged(items.select("item_id", vector)),
    )
    search = _CandidateSearch(
        size,
        min(max_k, max(1, staged_items.count)),
        excluded,
        recall,
        get_limits(items).tile_vectors,
    )
    return search.lists(_Vectors(active_queries, n_queries), staged_items).select(
        "query_id", "rank", "item_id", "score"
    )


def find_cosine_neighbors(
    vectors: DataFrame, size: int, k: int, recall: float | None = None
) -> DataFrame:
    """Return the ``k`` other rows with the highest cosine similarity to each ``(id, vector)``. Zero vectors score 0."""
    normalized = vectors.toDF("id", "vector").select(
        "id", l2_normalize("vector", size).alias("vector")
    )
    queries = normalized.select(
        col("id").alias("query_id"), "vector", lit(k + 1).alias("k")
    )
    matches = top_k_by_dot_product(
        queries, normalized.withColumnRenamed("id", "item_id"), size, recall=recall
    )
    neighbors = matches.filter(col("query_id") != col("item_id")).drop("rank")
    return top_k(neighbors, ["query_id"], ranking_order("score", "item_id"), k).select(
        *matches.columns
    )


@dataclass(frozen=True)
class _CandidateSearch:
    """Strategies for finding scored candidates (``item_blocks.SCORE_SCHEMA``) that include each query's top-k."""

    size: int
    largest_k: int
    excluded: DataFrame | None
    recall: float | None
    tile_vectors: int

    def rank(self, scores: DataFrame) -> DataFrame:
        ranked = top_k(
            scores.drop("rank"),
            ["query_id"],
            ranking_order("score", "item_id"),
            self.largest_k,
        )
        return ranked.filter("rank <= k")

    def lists(self, queries: _Vectors, items: _Vectors) -> DataFrame:
        """Return each query's ranked top-k. Results from a single block are already final and need no shuffle."""
        if self.recall is None and items.count <= self.tile_vectors:
            return self._scan(queries, items)
        if shell := self._rim(queries, items):
            return self._search_from_rim(queries, shell)
        return self.rank(self.scores(queries, items))

    def _rim(self, queries: _Vectors, items: _Vectors) -> OuterShell | None:
        is_large_and_exact = (
            self.recall is None and min(queries.count, items.count) > self.tile_vectors
        )
        return (
            find_outer_shell(queries.rows, queries.count, items.rows, items.count)
            if is_large_and_exact
            else None
        )

    def _search_from_rim(self, queries: _Vectors, shell: OuterShell) -> DataFrame:
        """Search the outer shell, then search the inner items only for queries whose top-k could still change.

        As the item count grows, a one-tile shell gets thinner and leaves more queries unresolved. While many remain,
        recurse on the outer shell of the inner items instead of searching all of them.
        """
        blocks = ItemBlocks.cut(
            shell.outer.withColumn("cell", lit(0)),
            {0: shell.outer.count()},
            self.excluded,
        )
        outer_results = self._visit(blocks, queries.rows.withColumn("cell", lit(0)))
        unresolved = _Vectors.staged(
            shell.unsettled(
                _update_score_thresholds(queries.rows, outer_results).select(
                    *QUERY_COLUMNS
                )
            )
        )
        if unresolved.count == 0:
            return outer_results
        unresolved_ids = unresolved.rows.select("query_id")
        excluded = (
            None
            if self.excluded is None
            else stage(
                lookup_join(self.excluded, unresolved_ids, "query_id", "left_semi")
            )
        )
        search = replace(self, excluded=excluded)
        inner = _Vectors(shell.inner, shell.inner.count())
        next_shell = search._rim(unresolved, inner)
        inner_results = (
            search._search_from_rim(unresolved, next_shell)
            if next_shell
            else search.scores(unresolved, inner)
        )
        merged = stage(
            self.rank(
                inner_results.unionByName(
                    lookup_join(outer_results, unresolved_ids, "query_id", "left_semi")
                )
            )
        )
        return lookup_join(
            outer_results, unresolved_ids, "query_id", "left_anti"
        ).unionByName(merged)

    def scores(self, queries: _Vectors, items: _Vectors) -> DataFrame:
        """Return scored candidates, capping large groups of duplicate vectors first because no index can split them.

        Ties are broken by lower id, so a query needs the later items of a group only if it excludes the earlier ones.
        The few queries with that many exclusions scan the remaining duplicates separately.
        """
        min_count = min(queries.count, items.count)
        if min_count == 0 or (self.recall is None and min_count <= self.tile_vectors):
            return self._scan(queries, items)
        n_extra = min(MAX_EXTRA_DUPLICATES, count_chunks(self.tile_vectors, 16))
        duplicates = _find_duplicate_vectors(
            items.rows, more_than=self.largest_k + n_extra
        )
        if duplicates.count == 0:
            return self._search_cones(queries, items)
        retained_duplicates = top_k(
            duplicates.rows, ["fingerprint"], ["item_id"], self.largest_k + n_extra
        )
        excess_duplicates = stage(
            duplicates.rows.join(retained_duplicates, "item_id", "left_anti")
        )
        scores = self._search_cones(
            queries,
            _Vectors.staged(items.rows.join(excess_duplicates, "item_id", "left_anti")),
        )
        if self.excluded is None:
            return scores
        exclusion_counts = (
            lookup_join(self.excluded, duplicates.rows, "item_id")
            .distinct()
            .groupBy("query_id", "fingerprint")
            .count()
        )
        fallback_queries = queries.rows.join(
            exclusion_counts.filter(col("count") > n_extra), "query_id", "left_semi"
        )
        fallback_items = items.rows.join(excess_duplicates, "item_id", "left_semi")
        return scores.unionByName(
            self._scan(
                _Vectors.staged(fallback_queries), _Vectors.staged(fallback_items)
            )
        )

    def _scan(self, queries: _Vectors, items: _Vectors) -> DataFrame:
        blocks = ItemBlocks.cut(
            items.rows.withColumn("cell", lit(0)), {0: items.count}, self.excluded
        )
        return blocks.score(
            queries.rows.withColumn("cell", lit(0)), {0: queries.count}, self.largest_k
        )

    def _search_cones(self, queries: _Vectors, items: _Vectors) -> DataFrame:
        """Probe the top-ranked cells, then every other cell whose upper bound reaches the current k-th best score.

        With a target ``recall``, the initial probe count is calibrated to meet it, and only queries with fewer than
        k results get a second pass.
        """
        indexed_items, cones = place_in_cones(items.rows, items.count, self.size)
        blocks = ItemBlocks.cut(
            indexed_items, _count_rows_per_cell(indexed_items), self.excluded
        )
        n_probes = INITIAL_PROBES
        if self.recall is not None:
            sample = _Vectors.staged(
                queries.rows.sample(
                    min(1.0, CALIBRATION_QUERIES / queries.count), seed=0
                )
            )
            ground_truth = lookup_join(
                self.rank(self._scan(sample, items)),
                indexed_items.drop("vector"),
                "item_id",
                costly=True,
            )
            n_probes = _calibrate_probe_count(
                sample.rows, ground_truth, cones, self.recall
            )
            log.info(
                "Visiting %d of %d cells per query for a recall of %.2f",
                n_probes,
                len(cones.cells),
                self.recall,
            )

        partitioned_queries = repartition_for_output(
            queries.rows, ["query_id"], queries.count * len(cones.cells)
        )
        routed = stage(select_probe_cells(partitioned_queries, cones, n_probes))
        initial_results = self._visit(
            blocks, routed.select(*QUERY_COLUMNS, explode("cells").alias("cell"))
        )
        unresolved = _update_score_thresholds(routed, initial_results)
        if self.recall is not None:
            unresolved = unresolved.filter(col("floor") == -np.inf)
        cell_groups = cones.shelves(blocks.n_items, self.tile_vectors)
        rerouted = stage(select_remaining_cells(unresolved, cones, cell_groups))
        probes = rerouted.select(
            *QUERY_COLUMNS, inline(arrays_zip("shelves", "masks")).alias("cell", "mask")
        )
        return self._visit(blocks.shelved(cell_groups), probes, initial_results)

    def _visit(
        self,
        blocks: ItemBlocks,
        probes: DataFrame,
        previous_scores: DataFrame | None = None,
    ) -> DataFrame:
        """Score the probes, merge in ``previous_scores`` and stage the ranked top-k in batches of queries."""
        cell_counts = _count_rows_per_cell(probes)
        n_block_probes = sumprod(
            cell_counts.values(), (blocks.n_blocks[cell] for cell in cell_counts)
        )
        n_batches = count_waves(
            probes,
            n_block_probes
            * (BYTES_PER_ELEMENT * self.size + BYTES_PER_RESULT * self.largest_k),
        )
        batch_cell_counts = {
            cell: count_chunks(count, n_batches) for cell, count in cell_counts.items()
        }

        def search_batch(batch_id: int) -> DataFrame:
            in_batch = bucket(n_batches, lit("wave"), "query_id") == batch_id
            scores = blocks.for_queries(in_batch).score(
                probes.filter(in_batch), batch_cell_counts, self.largest_k
            )
            if previous_scores is None:
                return scores if blocks.n_blocks == [1] else self.rank(scores)
            return self.rank(scores.unionByName(previous_scores.filter(in_batch)))

        return stage_in_batches(probes.sparkSession, n_batches, search_batch)


def _update_score_thresholds(queries: DataFrame, results: DataFrame) -> DataFrame:
    """Raise the score threshold (``floor``) of each query that has k results to its k-th best score."""
    kth_scores = results.filter("rank = k").select("query_id", "score")
    return (
        queries.join(kth_scores, "query_id", "left")
        .withColumn("floor", greatest("floor", "score"))
        .drop("score")
    )


def _find_duplicate_vectors(items: DataFrame, more_than: int) -> _Vectors:
    """Return ``(item_id, fingerprint)`` for items whose vector's occurrence count exceeds ``more_than``."""
    fingerprint = concat_ws(":", xxhash64("vector"), xxhash64(lit(1), "vector")).alias(
        "fingerprint"
    )
    hashed_items = items.select("item_id", fingerprint)
    duplicate_hashes = stage(
        hashed_items.groupBy("fingerprint").count().filter(col("count") > more_than)
    )
    return _Vectors.staged(
        lookup_join(hashed_items, duplicate_hashes, "fingerprint", "left_semi")
    )


def _count_rows_per_cell(df: DataFrame) -> dict[int, int]:
    return dict(df.groupBy("cell").count().collect())


def _calibrate_probe_count(
    sample: DataFrame, ground_truth: DataFrame, cones: Cones, recall: float
) -> int:
    """Return how many cells to probe, in priority order, to reach ``recall`` on the sampled queries."""
    hits = ground_truth.groupBy("query_id", "cell").count()
    hits_per_query = hits.groupBy("query_id").agg(
        collect_list(struct("cell", "count")).alias("hits")
    )
    sample_hits = (
        sample.join(hits_per_query, "query_id")
        .select("vector", "hits.cell", "hits.count")
        .toArrow()
    )
    if len(sample_hits) == 0:
        return INITIAL_PROBES
    cell_ranks = np.argsort(cones.by_promise(to_matrix(sample_hits["vector"])), axis=1)
    query_idx = np.repeat(
        np.arange(len(sample_hits)), list_lengths(sample_hits["cell"])
    )
    hit_ranks = cell_ranks[
        query_idx, np.searchsorted(cones.cells, flatten_lists(sample_hits["cell"]))
    ]
    cumulative_hits = np.bincount(
        hit_ranks, flatten_lists(sample_hits["count"])
    ).cumsum()
    return int(np.searchsorted(cumulative_hits, recall * cumulative_hits[-1])) + 1
