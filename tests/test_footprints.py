"""Tests that large jobs limit peak disk and memory usage, and that batching does not change their results."""

from pathlib import Path
from time import monotonic, sleep

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from reelrank.operators import dense_search
from reelrank.operators.als_settings import AlsSettings
from reelrank.operators.item_blocks import ItemBlocks
from reelrank.plans.arrow import to_vector_column
from reelrank.plans.limits import SETTING_PREFIX
from reelrank.plans.staging import SHUFFLE_CLEANUP, stage

FAST_ALS_SETTINGS = AlsSettings(n_factors=2, n_iterations=1, n_blocks=2)


def session_with_limits(spark: SparkSession, **limits: int) -> SparkSession:
    session = spark.newSession()
    for name, value in limits.items():
        session.conf.set(SETTING_PREFIX + name, value)
    return session


def generate_ratings(spark: SparkSession, n_rows: int = 1500) -> DataFrame:
    """Generate ratings from -1 to 5 with duplicate user-movie pairs and skewed user activity."""
    user_expr = "pmod(xxhash64(id), 1 + id % 200) AS user_id"
    movie_expr = "pmod(xxhash64(id, 1), 150) * 8589934592 AS movie_id"
    return spark.range(n_rows).selectExpr(
        user_expr, movie_expr, "double(pmod(xxhash64(id, 2), 7) - 1) AS rating"
    )


def record_calls(monkeypatch, target: object, name: str) -> list[tuple]:
    """Spy on a callable and return a list that collects the positional arguments of each subsequent call."""
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target,
        name,
        lambda *args, **kwargs: calls.append(args) or original(*args, **kwargs),
    )
    return calls


def shuffles_on_disk(spark: SparkSession) -> set[str]:
    local_dirs = (
        spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    return {
        file.name.split("_")[1]
        for local_dir in local_dirs
        for file in Path(local_dir.getPath()).glob("*/shuffle_*.data")
    }


def count_remaining_shuffles(
    spark: SparkSession, existing_shuffles: set[str], max_remaining: int = 0
) -> int:
    """Count new shuffles still on disk, waiting up to three seconds for Spark's asynchronous cleanup."""
    deadline = monotonic() + 3
    while (
        len(remaining := shuffles_on_disk(spark) - existing_shuffles) > max_remaining
        and monotonic() < deadline
    ):
        sleep(0.1)
    return len(remaining)


def test_stage_removes_shuffle_files_and_restores_config(spark):
    session = spark.newSession()
    existing_shuffles = shuffles_on_disk(spark)
    staged = stage(generate_ratings(session).groupBy("movie_id").count())
    assert count_remaining_shuffles(spark, existing_shuffles) == 0
    assert staged.count() == 150 and session.conf.get(SHUFFLE_CLEANUP, None) is None
    session.conf.set(SHUFFLE_CLEANUP, False)
    stage(staged)
    assert session.conf.get(SHUFFLE_CLEANUP, None) == "false"


def test_queries_are_batched_and_shuffled_once_per_shard_when_pruning_is_weak(
    spark, monkeypatch
):
    monkeypatch.setattr(dense_search, "count_waves", lambda *_: 2)
    score_calls = record_calls(monkeypatch, ItemBlocks, "score")
    session = session_with_limits(spark, tile_vectors=200)
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(250, 16))
    items = rng.normal(size=(600, 16))
    ranked_items = np.argsort(-queries @ items.T, axis=1)
    actual = dense_search.top_k_by_dot_product(
        session.createDataFrame(
            pa.table(
                {
                    "query_id": range(250),
                    "vector": to_vector_column(queries),
                    "k": [5] * 250,
                }
            )
        ),
        session.createDataFrame(
            pa.table({"item_id": range(600), "vector": to_vector_column(items)})
        ),
        size=16,
        excluded=session.createDataFrame(
            pa.table({"query_id": range(250), "item_id": ranked_items[:, 0]})
        ),
    )
    assert [row.item_id for row in sorted(actual.collect())] == ranked_items[
        :, 1:6
    ].ravel().tolist()
    assert len(score_calls) == 4 and sum(
        probes.count() for _, probes, *_ in score_calls
    ) <= 250 * (dense_search.INITIAL_PROBES + 4)
