"""Tests that large vector searches and model fits do bounded work per query and still return exact results."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelrank.jobs import evaluation, evaluation_sql, serving
from reelrank.operators import dense_search
from reelrank.operators.cones import place_in_cones
from reelrank.operators.diversity import diversify
from reelrank.operators.ellipsoids import Ellipsoid
from reelrank.operators.factor_model import FactorModel
from reelrank.plans.arrow import to_matrix, to_vector_column
from tests.support import assert_same_rows, physical_plan, run_sql, write_tables
from tests.test_footprints import session_with_limits, record_calls
from tests.test_vector_search import brute_force_top_k


def vector_table(
    spark: SparkSession, vectors: np.ndarray, *column_names: str
) -> DataFrame:
    return spark.createDataFrame(
        pa.table(
            [np.arange(len(vectors)), to_vector_column(vectors)], list(column_names)
        )
    )


def test_because_you_rated_avoids_aggregation_and_matches_long_history_path(
    spark, odd_dir
):
    explanations = serving.because_you_rated(spark, odd_dir)
    assert "Aggregate" not in physical_plan(explanations)
    assert_same_rows(
        explanations,
        serving.because_you_rated(session_with_limits(spark, group_rows=8), odd_dir),
    )


def test_cone_bounds_prune_cells_and_shards_for_unit_vectors(spark):
    session = session_with_limits(spark, tile_vectors=1000)
    unit_vectors = np.random.default_rng(0).normal(size=(16_000, 8))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    assignments, cones = place_in_cones(
        vector_table(session, unit_vectors, "item_id", "vector"),
        len(unit_vectors),
        size=8,
    )
    assignments = assignments.toArrow()
    scores = unit_vectors[:100] @ to_matrix(assignments["vector"]).T
    bounds = cones.score_bounds(unit_vectors[:100])
    assert (
        scores <= bounds[:, np.searchsorted(cones.cells, assignments["cell"])] + 1e-9
    ).all()

    is_candidate = bounds >= np.sort(scores, axis=1)[:, [-3]]
    shards = cones.shelves(np.bincount(assignments["cell"]).tolist(), 1000)
    assert is_candidate.mean() < 0.1
    assert (
        np.mean(
            [
                is_candidate[:, np.searchsorted(cones.cells, shard)].any(axis=1)
                for shard in shards
            ]
        )
        < 0.6
    )


def test_diversify_shuffles_candidates_once_without_genres(spark):
    def run_diversify(session: SparkSession) -> DataFrame:
        movies = session.range(2000).selectExpr(
            "id AS movie_id", "concat(id % 2, '|x', id % 3) AS genres"
        )
        candidates = session.range(600).selectExpr(
            "id div 6 AS user_id", "id % 6 AS movie_id", "sin(id) AS score"
        )
        return diversify(candidates, movies, 3)

    actual = run_diversify(session_with_limits(spark, broadcast_bytes=1000))
    _, shuffle_subplan = physical_plan(actual).split("Exchange hashpartitioning")
    assert "genres" not in shuffle_subplan[: shuffle_subplan.index("BroadcastExchange")]
    assert_same_rows(
        actual, run_diversify(session_with_limits(spark, broadcast_bytes=0))
    )


def test_ellipsoid_radii_bound_scores_of_degenerate_and_offset_items():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(300, 4))
    queries = np.vstack([rng.normal(size=(50, 4)), np.zeros(4)])
    for items in (
        points,
        points * [1, 0, 1e-9, 1e6],
        points * 0 + 3,
        points + 1e12,
        points[:1],
    ):
        ellipsoid = Ellipsoid.around(items[:100], queries[-3:])
        intercepts, slopes = ellipsoid.bases_and_gains(queries)
        assert (
            queries @ items.T
            <= intercepts[:, None] + np.outer(slopes, ellipsoid.radii(items))
        ).all()


def assert_resolved_in_outer_shell(
    spark: SparkSession, monkeypatch, query_col: str, item_col: str, search_fn
) -> None:
    """Assert that results are exact and that few queries search beyond the outer shell.

    Edge cases include a zero vector, a query that excludes most items and one that excludes all but three.
    """
    score_calls = record_calls(monkeypatch, dense_search._CandidateSearch, "scores")
    session = session_with_limits(spark, tile_vectors=400)
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(450, 3))
    items = rng.normal(size=(1500, 3)) * [1, 2, 0.5] + 5
    queries[0], items[1::2][:100] = 0, items[::2][:100]
    scores = queries @ items.T
    is_excluded = rng.random((450, 1500)) < 0.02
    is_excluded[1], is_excluded[2, 3:] = scores[1] > np.quantile(scores[1], 0.4), True
    factors = {
        key: vector_table(session, vectors, key, "features")
        for key, vectors in ((query_col, queries), (item_col, items))
    }
    ratings = session.createDataFrame(
        pa.table(list(np.nonzero(is_excluded)), [query_col, item_col])
    )

    actual = search_fn(
        FactorModel(factors["user_id"], factors["movie_id"], 3),
        factors["movie_id"],
        ratings,
        5,
    )
    query_ids, ranks, item_ids = np.array(
        brute_force_top_k(scores, ~is_excluded, np.arange(1500), np.full(450, 5))
    ).T
    assert_same_rows(
        actual,
        pa.table(
            [query_ids, ranks.astype(np.int32), item_ids, scores[query_ids, item_ids]],
            actual.columns,
        ),
    )
    [(_, unresolved, _)] = score_calls
    assert 3 <= unresolved.count < 45


def test_recommend_resolves_most_users_in_outer_shell(spark, monkeypatch):
    assert_resolved_in_outer_shell(
        spark, monkeypatch, "user_id", "movie_id", FactorModel.recommend
    )


def test_recommendation_diversity_avoids_sort_merge_join_with_large_catalog(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path,
        movies=[
            (movie_id, "", f"a{movie_id % 3}|b{movie_id % 2}", None, None)
            for movie_id in range(300)
        ],
        movie_factors=[(movie_id, [float(movie_id)] * 8) for movie_id in range(300)],
        user_factors=[(user_id, [1.0] * 8) for user_id in range(20)],
        ratings=[(0, 299, 5.0, None)],
    )
    metrics = evaluation.recommendation_diversity(
        session_with_limits(spark, broadcast_bytes=2000), input_dir
    )
    assert "SortMergeJoin" not in physical_plan(metrics)
    assert_same_rows(
        metrics, run_sql(evaluation_sql.RECOMMENDATION_DIVERSITY, input_dir)
    )


def test_audiences_resolves_most_movies_in_outer_shell(spark, monkeypatch):
    assert_resolved_in_outer_shell(
        spark, monkeypatch, "movie_id", "user_id", FactorModel.audiences
    )


def test_searches_next_shell_without_indexing_when_many_queries_are_unresolved(
    spark, monkeypatch
):
    shell_search_calls = record_calls(
        monkeypatch, dense_search._CandidateSearch, "_search_from_rim"
    )
    index_calls = record_calls(monkeypatch, dense_search, "place_in_cones")
    session = session_with_limits(spark, tile_vectors=200)
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(1000, 2))
    items = rng.normal(size=(3000, 2))
    scores = queries @ items.T
    is_excluded = rng.random((1000, 3000)) < 0.02
    actual = dense_search.top_k_by_dot_product(
        vector_table(session, queries, "query_id", "vector").withColumn(
            "k", expr("if(query_id < 350, 35, 1)")
        ),
        vector_table(session, items, "item_id", "vector"),
        size=2,
        excluded=session.createDataFrame(
            pa.table(list(np.nonzero(is_excluded)), ["query_id", "item_id"])
        ),
    )
    query_ids, ranks, item_ids = np.array(
        brute_force_top_k(
            scores, ~is_excluded, np.arange(3000), np.repeat([35, 1], [350, 650])
        )
    ).T
    assert_same_rows(
        actual,
        pa.table(
            [query_ids, ranks.astype(np.int32), item_ids, scores[query_ids, item_ids]],
            actual.columns,
        ),
    )
    assert len(shell_search_calls) >= 2 and not index_calls
