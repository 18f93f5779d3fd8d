"""Tests for trained models: coverage is checked exactly, accuracy by held-out error."""

from dataclasses import replace
from math import cos, sin

import numpy as np
import pytest

from reelrank.jobs import evaluation, evaluation_sql
from reelrank.jobs.common_sql import EVENTS, SPLITS, USABLE
from reelrank.operators.als_settings import AlsSettings
from reelrank.operators.ratings import usable
from tests.support import assert_same_rows, run_sql, write_tables

FAST_ALS_SETTINGS = AlsSettings(n_factors=4, n_iterations=4)
TEST_BASELINE = f"""
    WITH {SPLITS}, train AS (FROM splits WHERE split = 'train')
    SELECT sqrt(avg((rating - (SELECT avg(rating) FROM train)) ^ 2)) FROM splits
    WHERE split = 'test' AND user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train)"""
BASELINE_WHERE_BOTH_MODELS_SCORE = f"""
    WITH {USABLE}, {EVENTS}
    SELECT count(*), sqrt(avg((rating - (SELECT avg(rating) FROM usable)) ^ 2)) FROM events
    WHERE user_id IN (SELECT user_id FROM usable SEMI JOIN user_factors USING (user_id))
      AND movie_id IN (SELECT movie_id FROM usable SEMI JOIN movie_factors USING (movie_id))"""


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    """Write a synthetic rank-3 rating matrix with ids beyond the 32-bit range and return its directory."""
    ratings = [
        (
            user * 2**33,
            -movie * 2**33,
            3 + sin(user) * sin(2 * movie) + cos(3 * user) * cos(5 * movie),
            None,
        )
        for user in range(300)
        for movie in range(60)
    ]
    return write_tables(tmp_path_factory.mktemp("planted"), ratings=ratings)


def test_compare_recommenders_baselines_match_sql_on_edge_cases(spark, odd_dir):
    metrics = evaluation.compare_recommenders(spark, odd_dir, FAST_ALS_SETTINGS)
    assert_same_rows(
        metrics.drop("als_rmse"), run_sql(evaluation_sql.BASELINE_ERRORS, odd_dir)
    )


def test_als_has_lower_rmse_than_content_and_mean_baselines(spark, small_dir):
    metrics = evaluation.compare_recommenders(spark, small_dir).first()
    assert metrics.als_rmse < min(metrics.content_rmse, metrics.mean_rmse)
