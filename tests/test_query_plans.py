"""Tests for the scan and shuffle behavior that jobs depend on to scale."""

import pytest
from pyspark.sql.functions import col

from reelrank.jobs import evaluation, serving
from reelrank.operators.text_neighbors import (
    find_catalog_neighbors,
    build_top_k_queries,
)
from reelrank.operators.tfidf import SortedTextIndex, TextIndex
from reelrank.operators.titles import TitleIndex
from reelrank.plans.joins import stage_sorted, semi_join
from reelrank.sources.store import VersionedStore
from reelrank.sources.tables import Tables
from tests.support import assert_same_rows, create_df, count_scanned_rows


def executed_plans(spark) -> dict[int, str]:
    """Return the physical plans of the application's last 50 queries, keyed by execution id."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    queries = status_store.executionsList(
        max(status_store.executionsCount() - 50, 0), 50
    )
    return {
        query.executionId(): query.physicalPlanDescription()
        for query in map(queries.apply, range(queries.size()))
    }


@pytest.mark.parametrize("job", [evaluation.rmse, serving.predict_ratings])
def test_ratings_are_scanned_once_to_plan_and_once_to_score_without_broadcast(
    splitting_spark, odd_dir, job
):
    last_execution_id = max(executed_plans(splitting_spark), default=-1)
    job(splitting_spark, odd_dir).collect()
    plans = [
        plan
        for execution_id, plan in executed_plans(splitting_spark).items()
        if execution_id > last_execution_id
    ]
    assert sum("/ratings.parquet" in plan for plan in plans) == 2


def test_title_ngrams_have_no_string_columns(spark, odd_dir):
    assert (
        "string"
        not in dict(
            TitleIndex.build(Tables(spark, odd_dir)["movies"]).grams.dtypes
        ).values()
    )


def test_point_lookup_prunes_pages_of_keyed_and_sorted_tables(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(600_000, numPartitions=2).select(
        (col("id") * 7919 % 600_000).alias("key"), "id"
    )
    store = VersionedStore(session)
    lookup_keys = create_df(session, [(7919,)], "key bigint")
    with store.commit() as commit:
        commit.upsert("table", df, ["key"])
    for actual in (
        store.read_matching("table", ["key"], lookup_keys),
        semi_join(stage_sorted(df, "key"), lookup_keys),
    ):
        assert count_scanned_rows(actual) < 50_000 and actual.collect() == [(7919, 1)]


def test_single_seed_lookup_prunes_pages_of_sorted_text_index(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    columns = (
        "id div 3 AS movie_id",
        "concat('w', id % 100003) AS term",
        "6L AS df",
        "1 / (2 + id % 11) AS weight",
    )
    index = TextIndex(
        session.range(200_000).toDF("movie_id"),
        None,
        session.range(600_000).selectExpr(*columns),
    )
    seeds = create_df(session, [(7919,)], "movie_id bigint")
    pruned_index = SortedTextIndex.of(index).around(seeds)
    queries = build_top_k_queries(seeds, 10)
    assert count_scanned_rows(pruned_index.weights) < 50_000
    assert_same_rows(
        find_catalog_neighbors(pruned_index, queries),
        find_catalog_neighbors(index, queries),
    )
