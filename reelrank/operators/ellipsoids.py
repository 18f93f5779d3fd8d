"""Upper bounds on dot products, based on an item's distance from the item centroid.

A query's score with an item is its score with the centre plus its score with the item's offset from the centre. The
second term is at most the query's *gain* times the item's *radius*. Both are norms along axes scaled to tighten the
bound, as in Li et al., "FEXIPRO: Fast and Exact Inner Product Retrieval in Recommender Systems" (2017). The bound
holds for any centre and axes, so they can be fitted on a sample without affecting the results.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from reelrank.operators.leaders import threshold_below
from reelrank.plans.arrow import to_matrix, values
from reelrank.plans.limits import get_limits
from reelrank.plans.staging import stage_and_measure

RIDGE = 1e-4
ROUNDING_TOLERANCE = 1e-9
SAMPLED_ITEMS, SAMPLED_QUERIES = 10_000, 200
# The shell boundary is an approximate quantile, so target slightly less than one tile.
SHELL_TILE_FRACTION = 0.9
# Minimum fraction of queries the outer shell must resolve to be worth searching first.
MIN_RESOLVED_FRACTION = 0.5


@dataclass(frozen=True)
class Ellipsoid:
    """An ellipsoid defined by a centre and a matrix of scaled axes, one per column."""

    centre: np.ndarray
    axes: np.ndarray

    @classmethod
    def around(cls, items: np.ndarray, queries: np.ndarray) -> "Ellipsoid":
        """Fit an ellipsoid whose axes balance the second moments of the item offsets and the query directions."""
        items = items[np.isfinite(items).all(axis=1)]
        norms = np.linalg.norm(queries, axis=1)
        has_valid_norm = np.isfinite(norms) & (norms > 0)
        centre = items.sum(axis=0) / max(len(items), 1)
        item_cholesky = _second_moment_sqrt(items - centre)
        query_cholesky = _second_moment_sqrt(
            queries[has_valid_norm] / norms[has_valid_norm, None]
        )
        rotation, singular_values, _ = np.linalg.svd(item_cholesky.T @ query_cholesky)
        return cls(centre, item_cholesky @ rotation / np.sqrt(singular_values))

    def radii(self, items: np.ndarray) -> np.ndarray:
        """Return each item's distance from the centre, measured along the scaled axes."""
        return np.linalg.norm(
            (items - self.centre) @ np.linalg.inv(self.axes).T, axis=1
        )

    def bases_and_gains(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the coefficients of each query's score upper bound, ``base + gain * radius``."""
        bases = queries @ self.centre + ROUNDING_TOLERANCE * (
            np.abs(queries) @ np.abs(self.centre)
        )
        return bases, np.linalg.norm(queries @ self.axes, axis=1) * (
            1 + ROUNDING_TOLERANCE
        )

    def reaches(
        self, radius: float, queries: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return whether an item within ``radius`` could meet or exceed each query's score threshold."""
        bases, gains = self.bases_and_gains(queries)
        return bases + gains * radius >= threshold_below(thresholds)


def _second_moment_sqrt(vectors: np.ndarray) -> np.ndarray:
    """Return a Cholesky factor of the normalized second moments, regularized to be well-conditioned at any rank."""
    moments = vectors.T @ vectors
    identity = np.eye(vectors.shape[1])
    trace = np.trace(moments)
    return (
        np.linalg.cholesky(moments / trace + RIDGE * identity)
        if 0 < trace < np.inf
        else identity
    )


@dataclass(frozen=True)
class OuterShell:
    """Items ``(item_id, vector)`` split at ``radius`` into ``outer`` (about one tile) and ``inner`` (the rest)."""

    ellipsoid: Ellipsoid
    radius: float
    outer: DataFrame
    inner: DataFrame

    def unsettled(self, queries: DataFrame) -> DataFrame:
        """Filter to queries whose score threshold (``floor``) an inner item could still meet or exceed."""
        is_unresolved = partial(self.ellipsoid.reaches, self.radius)
        return _map_batches(
            queries,
            lambda batch: batch.filter(
                is_unresolved(to_matrix(batch["vector"]), values(batch["floor"]))
            ),
        )


def find_outer_shell(
    queries: DataFrame, n_queries: int, items: DataFrame, n_items: int
) -> OuterShell | None:
    """Return the outer shell of an item set larger than one tile, or None if it resolves too few sampled queries."""
    sampled_queries = _sample(queries, n_queries, SAMPLED_QUERIES)
    query_vectors = to_matrix(sampled_queries["vector"])
    ellipsoid = Ellipsoid.around(
        to_matrix(_sample(items, n_items, SAMPLED_ITEMS)["vector"]), query_vectors
    )

    def add_radius(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column(
            "radius", pa.array(ellipsoid.radii(to_matrix(batch["vector"])))
        )

    inner_fraction = 1 - SHELL_TILE_FRACTION * get_limits(items).tile_vectors / n_items
    radius_quantile = percentile_approx(
        "radius", inner_fraction, max(10_000, int(20 / (1 - inner_fraction)))
    )
    with_radius, [radius] = stage_and_measure(
        _map_batches(items, add_radius, "radius double"), radius_quantile
    )
    is_outer = col("radius") > radius
    shell = OuterShell(
        ellipsoid,
        radius,
        with_radius.filter(is_outer).drop("radius"),
        with_radius.filter(~is_outer).drop("radius"),
    )

    outer_vectors, k_per_query = shell.outer.select("vector").toArrow(), values(
        sampled_queries["k"]
    )
    if len(outer_vectors) < k_per_query.max():
        return None
    outer_vectors = to_matrix(outer_vectors["vector"])
    thresholds = np.array(
        [
            np.partition(outer_vectors @ query, -k)[-k]
            for query, k in zip(query_vectors, k_per_query)
        ]
    )
    thresholds = np.maximum(thresholds, values(sampled_queries["floor"]))
    return (
        shell
        if 1 - ellipsoid.reaches(radius, query_vectors, thresholds).mean()
        >= MIN_RESOLVED_FRACTION
        else None
    )


def _sample(df: DataFrame, n_rows: int, sample_size: int) -> pa.Table:
    return df.sample(min(1.0, sample_size / n_rows), seed=0).toArrow()


def _map_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    *extra_fields: str,
) -> DataFrame:
    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(transform, filter(len, batches))

    return df.mapInArrow(
        transform_batches, ", ".join([*map(" ".join, df.dtypes), *extra_fields])
    )
