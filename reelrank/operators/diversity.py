"""Diversity re-ranking of recommendations by maximal marginal relevance (Carbonell and Goldstein, 1998)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, sort_array, struct

from reelrank.functions.text import genre_set
from reelrank.functions.vectors import SCORE_SCALE
from reelrank.operators.catalog import filter_listed_movies
from reelrank.plans.arrow import list_lengths, run_starts, values
from reelrank.plans.joins import fits_broadcast, lookup_join
from reelrank.plans.staging import stage_and_count
from reelrank.plans.tiles import repartition_for_output

# Task memory used by one candidate and its genres, as a multiple of a typical row.
ROWS_PER_ENTRY = 4


def diversify(candidates: DataFrame, movies: DataFrame, k: int) -> DataFrame:
    """Greedily select ``k`` movies from each user's bounded pool of ``(user_id, movie_id, score)`` candidates.

    Each step selects the highest ``gain``: the score minus the maximum genre similarity (Jaccard index) to any movie
    already selected. Ties are broken by lower id. Returns ``(user_id, rank, movie_id, score, gain)``.
    """
    candidates, n_candidates = stage_and_count(
        candidates.select("user_id", "movie_id", "score")
    )
    genres = filter_listed_movies(
        movies.select("movie_id", genre_set("genres").alias("genres")), candidates
    )
    if fits_broadcast(genres):
        with_genres = repartition_for_output(
            candidates, ["user_id"], n_candidates * ROWS_PER_ENTRY
        ).join(broadcast(genres), "movie_id")
    else:
        with_genres = repartition_for_output(
            lookup_join(candidates, genres, "movie_id"),
            ["user_id"],
            n_candidates * ROWS_PER_ENTRY,
        )
    sorted_pool = sort_array(collect_list(struct("movie_id", "score", "genres")))

    def rerank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _select_diverse_movies(batch, k)

    return (
        with_genres.groupBy("user_id")
        .agg(sorted_pool.alias("pool"))
        .mapInArrow(
            rerank_batches,
            "user_id bigint, rank int, movie_id bigint, score double, gain double",
        )
    )


def _select_diverse_movies(users: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
    """Yield one batch of selected movies per rank, vectorized across users."""
    pool_sizes = list_lengths(users["pool"])
    user_idx = np.repeat(np.arange(len(users)), pool_sizes)
    movie_ids, scores, genres = pc.list_flatten(users["pool"]).flatten()
    movie_ids = values(movie_ids)
    scores = values(scores)
    n_genres = list_lengths(genres)
    # Flatten to one element per (candidate, genre), then map each to its distinct (user, genre) pair.
    candidate_idx = np.repeat(np.arange(len(scores)), n_genres)
    encoded_genres = pc.list_flatten(genres).dictionary_encode()
    user_genre_keys = user_idx[candidate_idx] * len(encoded_genres.dictionary) + values(
        encoded_genres.indices
    )
    user_genres, user_genre_idx = np.unique(user_genre_keys, return_inverse=True)

    penalties = np.zeros(len(scores))
    for rank in range(1, min(k, pool_sizes.max()) + 1):
        gains = scores - penalties
        keys = np.rint(gains * SCORE_SCALE)
        best_idx = np.flatnonzero(
            (keys == np.maximum.reduceat(keys, run_starts(pool_sizes))[user_idx])
            & (keys > -np.inf)
        )
        active_users, first_per_user = np.unique(user_idx[best_idx], return_index=True)
        selected = best_idx[first_per_user]
        ranks = np.full(len(selected), rank, dtype=np.int32)
        yield pa.record_batch(
            [
                values(users["user_id"])[active_users],
                ranks,
                movie_ids[selected],
                scores[selected],
                gains[selected],
            ],
            ["user_id", "rank", "movie_id", "score", "gain"],
        )

        selected_genre_mask = np.zeros(len(user_genres))
        selected_genre_mask[user_genre_idx[np.isin(candidate_idx, selected)]] = 1
        intersection_sizes = np.bincount(
            candidate_idx, selected_genre_mask[user_genre_idx], len(scores)
        )
        union_sizes = (
            n_genres
            + np.bincount(active_users, n_genres[selected], len(users))[user_idx]
            - intersection_sizes
        )
        penalties = np.maximum(
            penalties, intersection_sizes / np.maximum(union_sizes, 1)
        )
        penalties[selected] = np.inf
