"""Explain each recommendation by the user's rating that contributes most to its score.

A user's vector is ``inverse(A) * sum(rating * y)``, where ``A`` is their regularized ``sum(y y')``. The score of a
candidate ``c`` therefore decomposes into one contribution per rated movie, ``rating * (y . z)``, where
``z = inverse(A) * c`` is the user-weighted candidate vector. See section 5 of Hu et al., "Collaborative Filtering for
Implicit Feedback Datasets".

Users are hash-partitioned into tiles. Each task solves its users' linear systems and compares the contributions
locally, so neither is shuffled. Only rating histories too large for one task fall back to joins.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, broadcast, col, concat, count_if, struct

from reelrank.functions.ratings import RATING_KEY_COLS
from reelrank.functions.vectors import SCORE_SCALE, dot, score_key
from reelrank.operators.catalog import filter_listed_movies
from reelrank.operators.factor_model import FactorModel, vector_size
from reelrank.operators.least_squares import (
    add_moments,
    fold_in,
    solve,
    solve_runs,
    stack_runs,
    user_moments,
)
from reelrank.operators.ratings import usable
from reelrank.plans.arrow import to_matrix, values, to_vector_column
from reelrank.plans.joins import bucket, fits_broadcast, lookup_join, lookup_join_all
from reelrank.plans.limits import get_limits
from reelrank.plans.staging import stage, stage_and_count, stage_and_measure
from reelrank.plans.tiles import count_tiles, pack_tiles, partition_by_tile, unpack_tile

EXPLANATION_SCHEMA = "user_id bigint, rank int, movie_id bigint, score double, because_id bigint, contribution double"
USER_VECTOR_SCHEMA = "user_id bigint, features array<double>"
GROUPS_PER_TILE = 2


def recommend_with_explanations(
    catalog: DataFrame,
    ratings: DataFrame,
    movie_factors: DataFrame,
    k: int,
    reg_param: float,
) -> DataFrame:
    """Fit user vectors to ``movie_factors`` and return explained recommendations with ``EXPLANATION_SCHEMA``.

    ``because_id`` is the rated movie that contributes most to the score, with ties broken by lower id.
    """
    n_factors = vector_size(movie_factors)
    history = usable(ratings)
    max_group_rows = get_limits(ratings).group_rows
    movie_factors = movie_factors.select("movie_id", "features")
    is_skewed = col("count") > max_group_rows
    rating_counts, [n_rows, n_skewed] = stage_and_measure(
        history.groupBy("user_id").count(), F.sum(col("count") + k), count_if(is_skewed)
    )
    skewed_user_ids = rating_counts.filter(is_skewed).select("user_id")
    regular_history = (
        lookup_join(history, skewed_user_ids, "user_id", "left_anti")
        if n_skewed
        else history
    )
    n_tiles = count_tiles(ratings, n_rows or 0, GROUPS_PER_TILE * max_group_rows)
    tile = bucket(n_tiles, "user_id")
    rated_movies = lookup_join(regular_history, movie_factors, "movie_id").withColumn(
        "tile", tile
    )
    tiles = partition_by_tile(
        stage(pack_tiles(rated_movies, n_tiles, order=RATING_KEY_COLS)), n_tiles
    ).groupBy("tile")

    user_factors = tiles.applyInArrow(
        lambda packed_ratings: _RatingHistories(packed_ratings).fit(reg_param),
        USER_VECTOR_SCHEMA,
    )
    if n_skewed:
        skewed_history = stage(
            lookup_join(history, skewed_user_ids, "user_id", "left_semi")
        )
        user_factors = user_factors.unionByName(
            fold_in(skewed_history, movie_factors, n_factors, reg_param).drop(
                "n_ratings"
            )
        )
    recs = stage(
        FactorModel(user_factors, movie_factors, n_factors).recommend(
            catalog, ratings, k
        )
    )
    candidates = filter_listed_movies(movie_factors, recs).withColumnRenamed(
        "features", "candidate"
    )

    recs_by_tile = _with_candidates(recs.withColumn("tile", tile), candidates, n_tiles)
    explanations = tiles.cogroup(recs_by_tile).applyInArrow(
        lambda packed_ratings, tile_recs: _explain_tile(
            packed_ratings, tile_recs, reg_param
        ),
        EXPLANATION_SCHEMA,
    )
    if not n_skewed:
        return explanations
    skewed_recs = lookup_join_all(
        recs, [(skewed_user_ids, "user_id"), (candidates, "movie_id")]
    )
    return explanations.unionByName(
        _explain_by_joins(
            skewed_recs, skewed_history, movie_factors, n_factors, reg_param
        )
    )


def _with_candidates(
    recs: DataFrame, candidates: DataFrame, n_tiles: int
) -> GroupedData:
    """Group recommendations by tile and join their ``candidate`` vectors, after the shuffle where possible."""
    if fits_broadcast(candidates):
        return (
            partition_by_tile(recs, n_tiles)
            .join(broadcast(candidates), "movie_id")
            .groupBy("tile")
        )
    return partition_by_tile(
        lookup_join(recs, candidates, "movie_id"), n_tiles
    ).groupBy("tile")


def _explain_tile(
    packed_ratings: pa.Table, recs: pa.Table, reg_param: float
) -> pa.Table:
    return (
        _RatingHistories(packed_ratings).explain(recs, reg_param)
        if len(packed_ratings) and len(recs)
        else pa.table({})
    )


class _RatingHistories:
    """One tile's ratings, stored per user as a contiguous run of distinct movies sorted by id."""

    def __init__(self, packed_ratings: pa.Table):
        ratings = unpack_tile(packed_ratings)
        user_ids = values(ratings["user_id"])
        movie_ids = values(ratings["movie_id"])
        pair_starts = np.flatnonzero(
            np.concatenate(
                [
                    [True],
                    (user_ids[1:] != user_ids[:-1]) | (movie_ids[1:] != movie_ids[:-1]),
                ]
            )
        )
        self.users, self._starts, self._lengths = np.unique(
            user_ids[pair_starts], return_index=True, return_counts=True
        )
        pair_counts = np.diff(pair_starts, append=len(ratings))
        self._movies, self._n_ratings = movie_ids[pair_starts].astype(
            np.int64
        ), np.add.reduceat(pair_counts, self._starts)
        self._vectors = (
            to_matrix(ratings["features"])[pair_starts] * np.sqrt(pair_counts)[:, None]
        )
        self._targets = np.add.reduceat(
            values(ratings["rating"]), pair_starts, dtype=np.float64
        ) / np.sqrt(pair_counts)

    def fit(self, reg_param: float) -> pa.Table:
        """Fit each user's vector by regularized least squares and return ``(user_id, features)``."""
        features = np.empty((len(self.users), self._vectors.shape[1]))
        for user_idx, batch in stack_runs(self._vectors, self._targets, self._lengths):
            features[user_idx] = solve_runs(
                batch, reg_param * self._n_ratings[user_idx]
            )
        return pa.table(
            {
                "user_id": self.users.astype(np.int64),
                "features": to_vector_column(features),
            }
        )

    def explain(self, recs: pa.Table, reg_param: float) -> pa.Table:
        """Return ``EXPLANATION_SCHEMA`` rows for the recommendations of this tile's users."""
        recs = recs.filter(np.isin(values(recs["user_id"]), self.users))
        if len(recs) == 0:
            return pa.table({})
        ranks = values(recs["rank"])
        candidates = to_matrix(recs["candidate"])
        row_lookup = np.full((len(self.users), ranks.max()), -1)
        row_lookup[np.searchsorted(self.users, values(recs["user_id"])), ranks - 1] = (
            np.arange(len(recs))
        )
        contributor_ids = np.empty(len(recs), np.int64)
        top_contributions = np.empty(len(recs))
        for user_idx, batch in stack_runs(self._vectors, self._targets, self._lengths):
            rated_vectors = batch[:, :, :-1]
            targets = batch[:, :, -1:]
            rec_idx = row_lookup[user_idx]
            penalties = (
                reg_param
                * self._n_ratings[user_idx, None, None]
                * np.eye(rated_vectors.shape[2])
            )
            contributions = (
                rated_vectors
                @ np.linalg.solve(
                    rated_vectors.mT @ rated_vectors + penalties, candidates[rec_idx].mT
                )
                * targets
            )
            keys = np.rint(contributions * SCORE_SCALE)
            keys[np.arange(batch.shape[1]) >= self._lengths[user_idx, None]] = -np.inf
            best_idx = keys.argmax(axis=1)
            has_rec = rec_idx >= 0
            contributor_ids[rec_idx[has_rec]] = self._movies[
                self._starts[user_idx, None] + best_idx
            ][has_rec]
            top_contributions[rec_idx[has_rec]] = np.take_along_axis(
                contributions, best_idx[:, None], axis=1
            )[:, 0][has_rec]
        explanations = recs.select(
            ["user_id", "rank", "movie_id", "score"]
        ).append_column("because_id", [contributor_ids])
        return explanations.append_column("contribution", [top_contributions])


def _explain_by_joins(
    recs: DataFrame,
    history: DataFrame,
    movie_factors: DataFrame,
    n_factors: int,
    reg_param: float,
) -> DataFrame:
    """Return ``EXPLANATION_SCHEMA`` rows for histories of any size. ``recs`` must have a ``candidate`` column."""
    rec_cols = ["user_id", "rank", "movie_id", "score"]
    moments = add_moments(
        user_moments(history, movie_factors), n_factors
    ).withColumnRenamed("id", "user_id")
    # Reuse the user's normal equations, with the candidate vector as the right-hand side.
    augmented_rows = (
        array_append(
            F.slice("moments", i * (n_factors + 1) + 1, n_factors), col("candidate")[i]
        )
        for i in range(n_factors)
    )
    systems = recs.withColumn("candidate", col("candidate").cast("array<double>")).join(
        moments, "user_id"
    )
    weighted_candidates = solve(
        systems.withColumn("moments", concat(*augmented_rows)).drop("candidate"),
        n_factors,
        reg_param,
    )
    weighted_candidates = stage(
        weighted_candidates.select(*rec_cols, col("features").alias("view"))
    )

    rating_totals = (
        history.groupBy(*RATING_KEY_COLS)
        .agg(F.sum("rating").alias("total"))
        .withColumnRenamed("movie_id", "because_id")
    )
    lookups = [
        (movie_factors.withColumnRenamed("movie_id", "because_id"), "because_id"),
        (weighted_candidates, "user_id"),
    ]
    contributions = lookup_join_all(rating_totals, lookups, costly=True).withColumn(
        "share", col("total") * dot("features", "view", n_factors)
    )
    top_contributor = F.min(struct(-score_key("share"), "because_id", "share")).alias(
        "best"
    )
    explanations = contributions.groupBy(*rec_cols).agg(top_contributor)
    return explanations.select(
        *rec_cols, "best.because_id", col("best.share").alias("contribution")
    )
