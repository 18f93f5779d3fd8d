"""Exact top-k search within one tile, run by each task of ``item_blocks.ItemBlocks.score``.

Items are scanned in bands of decreasing radius. The radius gives an upper bound on their scores (see ``ellipsoids``),
so a query is pruned as soon as no remaining item can reach its threshold, the current k-th best score.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.functions.vectors import SCORE_SCALE
from reelrank.operators.ellipsoids import Ellipsoid
from reelrank.operators.leaders import TopKAccumulator, threshold_below
from reelrank.plans.arrow import to_matrix, values

FIRST_BAND, LATER_BANDS = 2048, 8192
SEGMENT_SIZE = 16
SCORES_PER_STEP = 2**20


def search_tile(rows: pa.Table, items: pa.Table) -> pa.Table:
    """Return each query's top-k items in the tile as ``(query_id, k, item_id, score, rank)``.

    ``rows`` holds both queries and exclusions; exclusions have a non-null ``excluded_id``. If the items have a
    ``place`` column, a query searches only those whose ``place`` bit is set in its ``mask``.
    """
    if len(rows) == 0 or len(items) == 0:
        return pa.table({})
    tile = _Tile(rows, items)
    for cell_queries, cell_items in tile.places():
        item_vectors = tile.items[cell_items]
        query_vectors = tile.queries[cell_queries]
        ellipsoid = Ellipsoid.around(item_vectors, query_vectors)
        radii, (bases, gains) = ellipsoid.radii(
            item_vectors
        ), ellipsoid.bases_and_gains(query_vectors)
        for band_idx in np.split(
            np.argsort(-radii), range(FIRST_BAND, len(cell_items), LATER_BANDS)
        ):
            band = cell_items[band_idx]
            active_queries = cell_queries[
                bases + gains * radii[band_idx[0]] >= tile.board.floors[cell_queries]
            ]
            if len(active_queries) == 0:
                break
            query_idx, item_idx, scores = map(
                np.concatenate,
                zip(*tile.scan(active_queries, band[np.argsort(tile.item_ids[band])])),
            )
            tile.board.add(query_idx, tile.item_ids[item_idx], scores)
    if not (results := tile.board.best()):
        return pa.table({})
    query_idx = results[0]
    ranks = (
        np.arange(1, len(query_idx) + 1) - np.searchsorted(query_idx, query_idx)
    ).astype(np.int32)
    columns = [tile.query_ids[query_idx], tile.wanted[query_idx], *results[1:], ranks]
    return pa.table(columns, ["query_id", "k", "item_id", "score", "rank"])


class _Tile:
    """A tile stored as NumPy arrays, with queries and items addressed by index."""

    def __init__(self, rows: pa.Table, items: pa.Table):
        queries = rows.filter(rows["excluded_id"].is_null())
        exclusions = rows.filter(rows["excluded_id"].is_valid())
        self.query_ids = values(queries["query_id"])
        self.queries = to_matrix(queries["vector"])
        self.item_ids = values(items["item_id"])
        self.items = to_matrix(items["item_vector"])
        self.wanted = values(queries["k"])
        self.board = TopKAccumulator(
            self.wanted, threshold_below(values(queries["floor"]))
        )
        is_cell_group = "place" in items.column_names
        self.masks = (
            values(queries["mask"])
            if is_cell_group
            else np.ones(len(queries), np.int64)
        )
        self.item_places = (
            values(items["place"]) if is_cell_group else np.zeros(len(items), np.int64)
        )
        excluded_query_idx = values(
            pc.index_in(exclusions["query_id"], queries["query_id"])
        )
        excluded_item_idx = values(
            pc.index_in(exclusions["excluded_id"], items["item_id"])
        )
        query_order = np.argsort(excluded_query_idx)
        self.excluding = excluded_query_idx[query_order]
        self.excluded = excluded_item_idx[query_order]

    def places(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query indices and item indices of each probed cell."""
        for cell_bit in np.unique(self.item_places):
            if len(cell_queries := np.flatnonzero(self.masks >> cell_bit & 1)):
                yield cell_queries, np.flatnonzero(self.item_places == cell_bit)

    def scan(
        self, active_queries: np.ndarray, band: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(query indices, item indices, scores)`` that include each active query's top-k within ``band``.

        ``band`` must be sorted by item id. A query's top-k items lie within the k segments with the highest maximum
        scores, so only those segments are examined.
        """
        excluded_item_idx, excluded_query_idx = self._exclusions_within(
            band, active_queries
        )
        item_vectors = np.pad(
            self.items[band], [(0, -len(band) % SEGMENT_SIZE), (0, 0)]
        )
        batch_size = SCORES_PER_STEP // len(item_vectors)
        for start in range(0, len(active_queries), batch_size):
            queries = active_queries[start : start + batch_size]
            scores = item_vectors @ self.queries[queries].T
            batch_slice = slice(
                *np.searchsorted(excluded_query_idx, [start, start + batch_size])
            )
            scores[len(band) :] = scores[
                excluded_item_idx[batch_slice], excluded_query_idx[batch_slice] - start
            ] = -np.inf
            segments = scores.reshape(-1, SEGMENT_SIZE, len(queries))
            selected, thresholds = _select_top_segments(
                segments.max(axis=1).T, self.wanted[queries], self.board.floors[queries]
            )
            query_idx, segment_idx = np.nonzero(selected)
            candidate_scores = segments[segment_idx, :, query_idx]
            hits, offsets = np.nonzero(
                (candidate_scores >= thresholds[query_idx, None])
                & (candidate_scores > -np.inf)
            )
            yield queries[query_idx[hits]], band[
                segment_idx[hits] * SEGMENT_SIZE + offsets
            ], candidate_scores[hits, offsets]

    def _exclusions_within(
        self, band: np.ndarray, active_queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the excluded pairs as indices into ``band`` and ``active_queries``, sorted by query index."""
        item_positions = np.full(len(self.items), -1)
        query_positions = np.full(len(self.queries), -1)
        item_positions[band], query_positions[active_queries] = np.arange(
            len(band)
        ), np.arange(len(active_queries))
        excluded_item_idx = item_positions[self.excluded]
        excluded_query_idx = query_positions[self.excluding]
        in_scope = (excluded_item_idx >= 0) & (excluded_query_idx >= 0)
        return excluded_item_idx[in_scope], excluded_query_idx[in_scope]


def _select_top_segments(
    max_scores: np.ndarray, k_per_query: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of each query's top-k segments that reach its threshold, and the updated thresholds.

    Ties are broken by lower segment index. ``thresholds`` is updated in place.
    """
    selected = max_scores >= thresholds[:, None]
    overflow_idx = np.flatnonzero(selected.sum(axis=1) > k_per_query)
    keys = np.rint(max_scores[overflow_idx] * SCORE_SCALE)
    k = k_per_query[overflow_idx, None]
    kth_key = np.take_along_axis(np.sort(keys, axis=1), max_scores.shape[1] - k, axis=1)
    is_above = keys > kth_key
    is_tied = keys == kth_key
    selected[overflow_idx] = is_above | (
        is_tied & (is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True))
    )
    thresholds[overflow_idx] = threshold_below(kth_key[:, 0] / SCORE_SCALE)
    return selected, thresholds
