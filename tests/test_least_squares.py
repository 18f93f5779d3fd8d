"""Tests comparing the exact least-squares jobs with a NumPy reference on the edge-case dataset."""

import numpy as np
import pyarrow as pa
import pytest

from reelrank.jobs import serving
from reelrank.jobs.common_sql import EVENTS, USABLE
from reelrank.streaming.ratings import stream_user_factors
from tests.support import assert_same_rows, group_by_first_column, solve_ridge, sql_rows

HISTORY_SQL = f"WITH {USABLE} SELECT user_id, movie_id, rating FROM usable"
FEED_SQL = f"WITH {EVENTS} SELECT user_id, movie_id, rating FROM events"


def solve_factors(ratings: list[tuple], fixed_factors: dict) -> dict:
    """Solve for a factor vector per ``id`` from ``(id, other_id, rating)`` rows, holding the other side fixed."""
    return {
        key: solve_ridge(
            [fixed_factors[other_id] for other_id, _ in rows],
            [rating for _, rating in rows],
        )
        for key, rows in group_by_first_column(ratings).items()
    }


def reference_warm_start(input_dir: str, n_iterations: int) -> pa.Table:
    ratings = sql_rows(HISTORY_SQL, input_dir) + sql_rows(FEED_SQL, input_dir)
    movie_factors = {movie_id: np.zeros(8) for _, movie_id, _ in ratings} | dict(
        sql_rows("FROM movie_factors", input_dir)
    )
    for _ in range(n_iterations):
        user_factors = solve_factors(ratings, movie_factors)
        movie_factors = solve_factors(
            [(movie_id, user_id, rating) for user_id, movie_id, rating in ratings],
            user_factors,
        )
    return pa.Table.from_pylist(
        [
            {"side": side, "id": key, "position": np.int32(position), "value": value}
            for side, factors in (("user", user_factors), ("movie", movie_factors))
            for key, vector in factors.items()
            for position, value in enumerate(vector, start=1)
        ]
    )


def test_stream_user_factors_uses_historical_and_streamed_ratings(
    either_spark, odd_dir
):
    movie_factors = dict(sql_rows("FROM movie_factors", odd_dir))
    events = [row for row in sql_rows(FEED_SQL, odd_dir) if row[1] in movie_factors]
    ratings = events + [
        row
        for row in sql_rows(HISTORY_SQL, odd_dir)
        if row[1] in movie_factors and row[0] in group_by_first_column(events)
    ]
    expected = [
        {
            "user_id": user_id,
            "position": np.int32(position),
            "value": value,
            "n_ratings": len(group_by_first_column(ratings)[user_id]),
        }
        for user_id, vector in solve_factors(ratings, movie_factors).items()
        for position, value in enumerate(vector, start=1)
    ]
    assert_same_rows(
        stream_user_factors(either_spark, odd_dir), pa.Table.from_pylist(expected)
    )


def test_because_you_rated_returns_top_contributor_to_each_refitted_score(
    either_spark, odd_dir
):
    def rank_movies(values: dict) -> list:
        return sorted(
            values, key=lambda movie_id: (-round(values[movie_id], 6), movie_id)
        )

    movie_factors = dict(sql_rows("FROM movie_factors", odd_dir))
    catalog = {
        movie_id for (movie_id,) in sql_rows("SELECT movie_id FROM movies", odd_dir)
    } & movie_factors.keys()
    rated_pairs = set(sql_rows("SELECT user_id, movie_id FROM ratings", odd_dir))
    actual = serving.because_you_rated(either_spark, odd_dir)
    expected = []
    for user_id, history in group_by_first_column(
        row for row in sql_rows(HISTORY_SQL, odd_dir) if row[1] in movie_factors
    ).items():
        rated_vectors = [movie_factors[movie_id] for movie_id, _ in history]
        user_vector = solve_ridge(rated_vectors, [rating for _, rating in history])
        components = {
            rated_id: solve_ridge(
                rated_vectors,
                [rating * (movie_id == rated_id) for movie_id, rating in history],
            )
            for rated_id, _ in history
        }
        scores = {
            movie_id: user_vector @ movie_factors[movie_id]
            for movie_id in catalog
            if (user_id, movie_id) not in rated_pairs
        }
        for rank, movie_id in enumerate(rank_movies(scores)[:10], start=1):
            contributions = {
                rated_id: component @ movie_factors[movie_id]
                for rated_id, component in components.items()
            }
            top_contributor = rank_movies(contributions)[0]
            row = (
                user_id,
                np.int32(rank),
                movie_id,
                scores[movie_id],
                top_contributor,
                contributions[top_contributor],
            )
            expected.append(dict(zip(actual.columns, row)))
    assert_same_rows(actual, pa.Table.from_pylist(expected))
