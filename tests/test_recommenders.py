"""Tests for recommenders with no SQL equivalent: ranking logic is checked exactly, quality on held-out data."""

import numpy as np
import pyarrow as pa
import pytest
from reelrank.jobs import serving
from reelrank.jobs.common_sql import GENRE_SET, UNSEEN_SCORES, rank
from reelrank.operators.als_settings import AlsSettings
from reelrank.plans.staging import stage
from tests.support import assert_same_rows, group_by_first_column, sql_rows

FAST_ALS_SETTINGS = AlsSettings(n_factors=4, n_iterations=3)


def test_diversify_recommendations_matches_greedy_reference(either_spark, odd_dir):
    candidates_sql = f"""
        WITH {UNSEEN_SCORES}
        SELECT user_id, movie_id, score, {GENRE_SET}, {rank("user_id", "movie_id")}
        FROM unseen_scores JOIN movies USING (movie_id) QUALIFY rank <= 20"""
    expected = []
    for user_id, candidates in group_by_first_column(
        sql_rows(candidates_sql, odd_dir)
    ).items():
        remaining, selected_genres = {
            movie_id: (score, set(genres)) for movie_id, score, genres, _ in candidates
        }, []
        while remaining and len(selected_genres) < 10:
            gains = {
                movie_id: score
                - max(
                    (
                        len(genres & other) / (len(genres | other) or 1)
                        for other in selected_genres
                    ),
                    default=0,
                )
                for movie_id, (score, genres) in remaining.items()
            }
            best_id = min(
                gains, key=lambda movie_id: (-round(gains[movie_id], 6), movie_id)
            )
            score, genres = remaining.pop(best_id)
            selected_genres.append(genres)
            row = (
                user_id,
                np.int32(len(selected_genres)),
                best_id,
                score,
                gains[best_id],
            )
            expected.append(
                dict(zip(["user_id", "rank", "movie_id", "score", "gain"], row))
            )
    actual = serving.diversify_recommendations(either_spark, odd_dir, pool_size=20)
    assert_same_rows(actual, pa.Table.from_pylist(expected))
