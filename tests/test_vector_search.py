"""Test dense and sparse search against brute force, including ties, duplicates, negative values and exclusions."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from reelrank.jobs.common_sql import PLOTS, WEIGHTS
from reelrank.operators import dense_tiles
from reelrank.operators.cones import place_in_cones
from reelrank.operators.dense_search import top_k_by_dot_product
from reelrank.operators.sparse_search import (
    score_all_pairs,
    as_items,
    as_queries,
    count_blocks,
    score_top_k_candidates,
)
from reelrank.plans.arrow import to_matrix, to_vector_column
from reelrank.plans.limits import SETTING_PREFIX
from tests.support import assert_same_rows


def brute_force_top_k(
    scores: np.ndarray, allowed: np.ndarray, item_ids: np.ndarray, k: np.ndarray
) -> list[tuple]:
    """Return each query's top-k allowed items as ``(query, rank, item)`` tuples, using score matrix indices."""
    results = []
    for query, row in enumerate(scores):
        ranked_items = sorted(
            np.flatnonzero(allowed[query]),
            key=lambda item: (-round(row[item], 6), item_ids[item]),
        )
        results += [
            (query, rank, item)
            for rank, item in enumerate(ranked_items[: max(0, k[query])], start=1)
        ]
    return results


def generate_edge_case_vectors(rng: np.random.Generator, count: int) -> np.ndarray:
    """Generate vectors with varying norms, of which about a third are identical and some are zero vectors."""
    vectors = rng.normal(size=(count, 3)) * rng.lognormal(size=(count, 1))
    vectors[::3], vectors[1::17] = [2.0, -1.0, 3.0], 0
    return vectors


@pytest.mark.parametrize(
    ("tile_vectors", "n_items"), [(100_000, 12_000), (150, 1500), (64, 1500)]
)
def test_dense_search_matches_brute_force(spark, monkeypatch, tile_vectors, n_items):
    monkeypatch.setattr("reelrank.operators.item_blocks.ROWS_PER_TASK", 100)
    session = spark.newSession()
    session.conf.set(SETTING_PREFIX + "tile_vectors", tile_vectors)
    rng = np.random.default_rng(1)
    queries = generate_edge_case_vectors(rng, 120)
    items = generate_edge_case_vectors(rng, n_items)
    item_ids = rng.permutation(n_items) * 2**33 - 2**40
    k = rng.choice([0, 1, 7, 40], len(queries))
    scores = queries @ items.T
    excluded = (rng.random(scores.shape) < 0.05) | (
        scores == scores.max(axis=1, keepdims=True)
    ) & (scores != 0)
    excluded[2, 5:], k[2] = True, 40
    excluded_queries, excluded_items = np.nonzero(excluded)

    actual = top_k_by_dot_product(
        session.createDataFrame(
            pa.table(
                {"query_id": range(120), "vector": to_vector_column(queries), "k": k}
            )
        ),
        session.createDataFrame(
            pa.table({"item_id": item_ids, "vector": to_vector_column(items)})
        ),
        size=3,
        excluded=session.createDataFrame(
            pa.table(
                {"query_id": excluded_queries, "item_id": item_ids[excluded_items]}
            )
        ),
    )
    query, rank, item = np.array(brute_force_top_k(scores, ~excluded, item_ids, k)).T
    expected = [query, rank.astype(np.int32), item_ids[item], scores[query, item]]
    assert_same_rows(
        actual, pa.table(expected, ["query_id", "rank", "item_id", "score"])
    )


@pytest.mark.parametrize("magnitude", [1e-4, 1.0, 1e15])
def test_dense_tile_returns_full_top_k_regardless_of_score_magnitude(magnitude):
    rng = np.random.default_rng(4)
    queries = magnitude * rng.normal(size=(200, 3))
    items = magnitude * rng.normal(size=(2500, 3))
    item_ids = rng.permutation(2500)
    k = np.full(200, 10, np.int32)
    query_cols = {
        "query_id": range(200),
        "vector": to_vector_column(queries),
        "k": k,
        "floor": np.full(200, -np.inf),
    }
    actual = dense_tiles.search_tile(
        pa.table(query_cols | {"excluded_id": pa.nulls(200, pa.int64())}),
        pa.table({"item_id": item_ids, "item_vector": to_vector_column(items)}),
    )
    query, _, item = np.array(
        brute_force_top_k(queries @ items.T, np.ones((200, 2500), bool), item_ids, k)
    ).T
    assert_same_rows(
        actual.select(["query_id", "item_id"]),
        pa.table({"query_id": query, "item_id": item_ids[item]}),
    )


def test_cone_upper_bounds_hold_for_all_items_and_prune_most_cells(spark):
    session = spark.newSession()
    session.conf.set(SETTING_PREFIX + "tile_vectors", 640)
    rng = np.random.default_rng(2)
    items = pa.table(
        {
            "item_id": range(4000),
            "vector": to_vector_column(generate_edge_case_vectors(rng, 4000)),
        }
    )
    assigned_items, cones = place_in_cones(session.createDataFrame(items), 4000, size=3)
    assigned_items = assigned_items.toArrow()
    queries = rng.normal(size=(50, 3))

    scores = queries @ to_matrix(assigned_items["vector"]).T
    bounds = cones.score_bounds(queries)
    assert len(assigned_items) == 4000
    assert (
        scores <= bounds[:, np.searchsorted(cones.cells, assigned_items["cell"])] + 1e-9
    ).all()
    assert (bounds >= np.sort(scores, axis=1)[:, [-10]]).mean() < 0.25


USER_MOVIE_JOIN = (
    "found JOIN user_factors a USING (user_id) JOIN movie_factors b USING (movie_id)"
)
USER_USER_JOIN = "found JOIN user_factors a USING (user_id) JOIN user_factors b ON b.user_id = similar_id"
PLOT_SCORES = f"""
    WITH {PLOTS}, {WEIGHTS} SELECT any_value(score), sum(a.weight * b.weight)
    FROM found JOIN weights a USING (movie_id) JOIN weights b ON b.movie_id = similar_id AND b.term = a.term
    GROUP BY a.movie_id, b.movie_id"""


def test_sparse_top_k_tile_count_scales_linearly_and_scores_match_all_pairs(spark):
    assert [count_blocks(n, n, 1000, None) for n in (10**5, 2 * 10**5)] == [
        (100, 100),
        (200, 200),
    ]
    assert [count_blocks(n, n, 1000, 16) for n in (10**5, 2 * 10**5)] == [
        (1600, 1),
        (3200, 1),
    ]

    session = spark.newSession()
    session.conf.set(SETTING_PREFIX + "group_rows", 20)
    columns = (
        "id div 3 AS movie_id",
        "id * 7 % 200 AS term",
        "1 / (2 + id % 11) AS weight",
    )
    weights = session.range(600).selectExpr(*columns)
    queries = as_queries(weights).withColumn("k", lit(100))
    items = as_items(weights)
    assert_same_rows(
        score_top_k_candidates(queries, items, longest_list=3),
        score_all_pairs(queries, items),
    )
