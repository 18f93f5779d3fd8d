"""A cone index for maximum inner product search (MIPS) over dense vectors.

Items are clustered by direction and bucketed by norm. Each resulting cell lies within a cone whose half-angle and
maximum norm give an upper bound on its items' scores. See Ram and Gray, "Maximum Inner-Product Search using Cone
Trees" (2012), and Teflioudi et al., "LEMP: Fast Retrieval of Large Entries in a Matrix Product" (2015).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, percentile_approx, when

from reelrank.functions.vectors import cosine, norm, l2_normalize
from reelrank.operators.leaders import threshold_below
from reelrank.plans.arrow import (
    to_list_column,
    to_matrix,
    run_indices,
    run_starts,
    values,
    to_vector_column,
)
from reelrank.plans.limits import get_limits, count_chunks
from reelrank.plans.staging import stage

# Caps the cell metadata collected to the driver. Larger inputs get larger cells, which are split into blocks.
MAX_CELLS = 16_384
CELLS_PER_TILE = 16
# The cells a query probes in a shard are encoded as a bitmask in one non-negative bigint.
CELLS_PER_SHARD = 63
SAMPLED_ITEMS_PER_CELL = 64
ANGLE_TOLERANCE = 1e-6
# K-means compares squared distances with only about six digits of precision.
DISTANCE_TOLERANCE = 1e-5
ROUTED_CELLS_PER_STEP = 2**21
QUERY_COLUMNS = ["query_id", "vector", "k", "floor"]


@dataclass(frozen=True)
class Cones:
    """Bounding cones of the non-empty cells, as parallel arrays. ``centres`` holds their direction cluster centroids."""

    cells: np.ndarray
    axes: np.ndarray
    openings: np.ndarray
    longest: np.ndarray
    mean_length: np.ndarray
    centres: np.ndarray

    def by_promise(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell indices for each vector, sorted by descending expected score."""
        return np.argsort(-(vectors @ self.axes.T) * self.mean_length, axis=1)

    def score_bounds(self, vectors: np.ndarray) -> np.ndarray:
        """Return an upper bound on item scores for each (vector, cell) pair."""
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        directions = _normalize_rows(vectors)
        angles = np.arccos(np.clip(directions @ self.axes.T, -1, 1))
        min_angles = np.clip(angles - self.openings - ANGLE_TOLERANCE, 0, np.pi / 2)
        boundary_cosines = np.maximum(
            1 - self._distances_to_borders(directions) ** 2 / 2, 0
        )
        return norms * self.longest * np.minimum(np.cos(min_angles), boundary_cosines)

    def _distances_to_borders(self, directions: np.ndarray) -> np.ndarray:
        """Return each query's distance to the hyperplane bisecting its nearest centroid and each cell's centroid.

        Items are assigned to their nearest centroid, so this is a lower bound on the distance to the cell's items.
        """
        sq_norms = np.einsum("ij,ij->i", self.centres, self.centres)
        relative_sq_dists = sq_norms - 2 * directions @ self.centres.T
        nearest = relative_sq_dists.argmin(axis=1)
        margins = np.maximum(
            relative_sq_dists
            - (relative_sq_dists.min(axis=1, keepdims=True) + DISTANCE_TOLERANCE),
            0,
        )
        centroid_dists = np.sqrt(
            sq_norms
            + (sq_norms[nearest, None] + DISTANCE_TOLERANCE)
            - 2 * self.centres[nearest] @ self.centres.T
        )
        return margins / (2 * centroid_dists)

    def shelves(self, items_per_cell: list[int], max_items: int) -> list[list[int]]:
        """Pack nearby cells into task-sized shards, each sorted by descending maximum norm.

        A cell with more than ``max_items`` items gets its own shard.
        """
        shards, remaining_capacity = [], -1
        for cell in self.cells[
            _kd_tree_order(self.axes * self.longest[:, None])
        ].tolist():
            if (
                items_per_cell[cell] > remaining_capacity
                or len(shards[-1]) == CELLS_PER_SHARD
            ):
                shards.append([])
                remaining_capacity = max_items
            shards[-1].append(cell)
            remaining_capacity -= items_per_cell[cell]
        max_norm_by_cell = dict(zip(self.cells.tolist(), self.longest))
        return [
            sorted(shard, key=max_norm_by_cell.get, reverse=True) for shard in shards
        ]


def _kd_tree_order(points: np.ndarray) -> np.ndarray:
    """Return point indices in k-d tree order, recursively splitting at the median of the highest-variance dimension."""
    order = np.argsort(points[:, points.var(axis=0).argmax()], kind="stable")
    if len(points) <= 2:
        return order
    return np.concatenate(
        [half[_kd_tree_order(points[half])] for half in np.array_split(order, 2)]
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def place_in_cones(
    items: DataFrame, n_items: int, size: int
) -> tuple[DataFrame, Cones]:
    """Assign a ``cell`` to each ``(item_id, vector)`` row. Cells are fitted on a sample; their cones cover all items."""
    n_cells = min(
        MAX_CELLS,
        max(
            isqrt(n_items) // 2,
            count_chunks(n_items * CELLS_PER_TILE, get_limits(items).tile_vectors),
        ),
    )
    item_features = items.withColumns(
        {
            "length": norm("vector", size),
            "features": array_to_vector(l2_normalize("vector", size)),
        }
    )
    sample = stage(
        item_features.sample(
            min(1.0, SAMPLED_ITEMS_PER_CELL * n_cells / n_items), seed=0
        )
    )

    n_buckets = isqrt(n_cells)
    # Cast to float so norms that differ only by rounding error, such as those of unit vectors, share a bucket.
    rounded_norm = col("length").cast("float")
    quantiles = [bucket / n_buckets for bucket in range(1, n_buckets + 1)]
    bucket_bounds = sorted(
        set(sample.agg(percentile_approx(rounded_norm, quantiles)).first()[0])
    )
    bucket = F.size(
        F.filter(
            lit(bucket_bounds[:-1]).cast("array<float>"),
            lambda bound: rounded_norm > bound,
        )
    )
    kmeans_model = KMeans(
        k=max(2, n_cells // len(bucket_bounds)), maxIter=6, initMode="random", seed=0
    ).fit(sample)
    assigned_items = stage(
        kmeans_model.transform(item_features).select(
            "item_id",
            "vector",
            "length",
            "prediction",
            (col("prediction") * len(bucket_bounds) + bucket).alias("cell"),
        )
    )

    centroids = np.array(kmeans_model.clusterCenters())
    axes = _normalize_rows(centroids)
    cluster_axes = items.sparkSession.createDataFrame(
        pa.table(
            {
                "prediction": np.arange(len(axes), dtype=np.int32),
                "axis": to_vector_column(axes),
            }
        )
    )
    axis_cosine = when(col("length") > 0, cosine("vector", "axis", size)).otherwise(1.0)
    cell_stats = (
        assigned_items.join(broadcast(cluster_axes), "prediction")
        .groupBy("cell", "prediction")
        .agg(F.min(axis_cosine), F.max("length"), avg("length"))
        .toArrow()
        .sort_by("cell")
    )
    cells, cluster_ids, min_cosines, max_norms, mean_norms = (
        values(column) for column in cell_stats.columns
    )
    half_angles = np.arccos(np.clip(min_cosines, -1, 1))
    cones = Cones(
        cells,
        axes[cluster_ids],
        half_angles,
        max_norms,
        mean_norms,
        centroids[cluster_ids],
    )
    return assigned_items.select("item_id", "vector", "cell"), cones


def select_probe_cells(queries: DataFrame, cones: Cones, n_cells: int) -> DataFrame:
    """Add a ``cells`` column with each query's top ``n_cells`` cells by expected score."""

    def select_cells(batch: pa.RecordBatch) -> pa.RecordBatch:
        top_cells = cones.cells[
            cones.by_promise(to_matrix(batch["vector"]))[:, :n_cells]
        ]
        return batch.select(QUERY_COLUMNS).append_column(
            "cells", to_vector_column(top_cells)
        )

    return _route_queries(queries, cones, select_cells, "cells array<int>")


def select_remaining_cells(
    queries: DataFrame, cones: Cones, shards: list[list[int]]
) -> DataFrame:
    """Replace each query's ``cells`` with the unprobed cells whose score bound ties with or exceeds its ``floor``.

    The ``shelves`` column holds the shard ids, and ``masks`` holds a bitmask of the selected cell positions per shard.
    """
    order = np.searchsorted(cones.cells, np.concatenate(shards))
    shard_sizes = np.array(list(map(len, shards)))
    bits = 1 << run_indices(np.zeros_like(shard_sizes), shard_sizes)

    def select_cells(batch: pa.RecordBatch) -> pa.RecordBatch:
        is_candidate = (
            cones.score_bounds(to_matrix(batch["vector"]))
            >= threshold_below(values(batch["floor"]))[:, None]
        )
        np.put_along_axis(
            is_candidate,
            np.searchsorted(cones.cells, to_matrix(batch["cells"])),
            False,
            axis=1,
        )
        masks = np.add.reduceat(
            is_candidate[:, order] * bits, run_starts(shard_sizes), axis=1
        )
        shard_ids = np.nonzero(masks)[1].astype(np.int32)
        counts = np.count_nonzero(masks, axis=1)
        routed = batch.select(QUERY_COLUMNS).append_column(
            "shelves", to_list_column(shard_ids, counts)
        )
        return routed.append_column("masks", to_list_column(masks[masks != 0], counts))

    return _route_queries(
        queries, cones, select_cells, "shelves array<int>, masks array<bigint>"
    )


def _route_queries(
    queries: DataFrame,
    cones: Cones,
    select_cells: Callable[[pa.RecordBatch], pa.RecordBatch],
    extra_schema: str,
) -> DataFrame:
    chunk_size = count_chunks(ROUTED_CELLS_PER_STEP, len(cones.cells))

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                yield select_cells(batch.slice(start, chunk_size))

    return queries.mapInArrow(
        route_batches,
        f"query_id bigint, vector array<double>, k int, floor double, {extra_schema}",
    )
