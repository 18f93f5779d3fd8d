"""Tests for correctness and skew handling in the join, ranking and staging helpers."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    greatest,
    lit,
    repeat,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from reelrank.plans.concurrency import run_concurrently
from reelrank.plans.joins import (
    fits_broadcast,
    join_many_to_many,
    lookup_join,
    replicate_per_key,
    combine_summaries,
)
from reelrank.plans.limits import SETTING_PREFIX
from reelrank.plans.ranking import MAP_SIDE_RANK_LIMIT, add_row_number, top_k
from reelrank.plans.staging import scratch_scope, shared_folder, stage, stage_and_count
from tests.support import assert_same_rows, physical_plan


def create_skewed_df(spark, n_rows: int = 3000) -> DataFrame:
    """Create a DataFrame in which a third of the rows have key 0 and some keys are null."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 50 != 1, col("id") % 200)
    return spark.range(n_rows).select(key.alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(either_spark, how):
    df = create_skewed_df(either_spark).unionAll(create_skewed_df(either_spark, 10))
    lookup_df = either_spark.range(300).select(
        (col("id") % 150).alias("key"), col("id").alias("value")
    )
    assert_same_rows(
        lookup_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(SETTING_PREFIX + "broadcast_bytes", 0)
    session.conf.set(SETTING_PREFIX + "group_rows", 20)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    joined = lookup_join(
        create_skewed_df(session), session.range(200).toDF("key"), "key"
    )
    hot_key_counts = (
        joined.groupBy("key", spark_partition_id()).count().filter("key = 0")
    )
    total_rows, max_partition_rows = hot_key_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows > 1000 > 3 * max_partition_rows


def test_lookup_join_splits_duplicate_rows_with_adaptive_execution(spark):
    session = spark.newSession()
    session.conf.set(SETTING_PREFIX + "broadcast_bytes", 0)
    session.conf.set(SETTING_PREFIX + "group_rows", 1000)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    duplicates = session.range(400_000, numPartitions=8).select(
        greatest(100 - col("id"), lit(0)).alias("key")
    )
    joined = lookup_join(duplicates, session.range(200).toDF("key"), "key", "left")
    total_rows, max_partition_rows = (
        joined.groupBy(spark_partition_id())
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    assert total_rows == 400_000 > 3 * max_partition_rows


def test_many_to_many_join_handles_hot_key_on_both_sides(either_spark):
    left = create_skewed_df(either_spark, 600)
    right = create_skewed_df(either_spark, 300).withColumnRenamed("id", "other")
    assert_same_rows(join_many_to_many(left, right, "key"), left.join(right, "key"))


def test_fits_broadcast_accounts_for_variable_length_values(spark):
    session = spark.newSession()
    session.conf.set(SETTING_PREFIX + "broadcast_bytes", 5000)
    df = session.range(10)
    long_text = repeat(lit("x"), 1000)
    assert fits_broadcast(df.withColumn("text", lit("short")))
    assert fits_broadcast(df.limit(0))
    for large_value in (
        long_text,
        sequence(lit(1), lit(100)),
        array(struct(long_text.alias("text"))),
    ):
        assert not fits_broadcast(df.withColumn("value", large_value))


def test_replicate_per_key_covers_all_keys_across_multiple_batches(either_spark):
    replicated = replicate_per_key(
        either_spark.range(7), either_spark.range(2500).toDF("key")
    )
    assert replicated.count() == replicated.distinct().count() == 7 * 2500


def test_combine_summaries_preserves_nulls(spark):
    combined = combine_summaries(
        spark.range(3).agg(count("*").alias("n")),
        spark.range(0).agg(F.max("id").alias("top")),
    )
    assert [tuple(row) for row in combined.collect()] == [(3, None)]


@pytest.mark.parametrize("by", [["key"], []])
def test_add_row_number_matches_window_function(spark, by):
    df = create_skewed_df(spark).dropna()
    order_by = [(col("id") % 4).desc(), "id"]
    expected = df.withColumn(
        "number",
        row_number().over(Window.partitionBy(*by).orderBy(*order_by)).cast("long"),
    )
    assert_same_rows(add_row_number(df, by, order_by, "number"), expected)


@pytest.mark.parametrize("k", [3, MAP_SIDE_RANK_LIMIT + 1])
def test_top_k_matches_window_function_for_small_and_large_k(spark, k):
    df = create_skewed_df(spark, 6000).dropna()
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy(desc("id")))
    )
    assert_same_rows(
        top_k(df, ["key"], [desc("id")], k), ranked.filter(col("rank") <= k)
    )


def test_top_k_applies_group_limit_before_shuffle(spark):
    assert (
        "Partial"
        in physical_plan(top_k(create_skewed_df(spark), ["key"], ["id"], 5)).split(
            "Exchange"
        )[1]
    )


def test_staged_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    unscoped_df = stage(spark.range(5))
    with scratch_scope(spark):
        [(scoped_df, n_rows)] = run_concurrently(
            spark, lambda: stage_and_count(spark.range(9))
        )
        staged_file = Path(scoped_df.inputFiles()[0].removeprefix("file://"))
        assert n_rows == 9 and staged_file.is_relative_to(
            shared_folder(spark).removeprefix("file:")
        )
    assert not staged_file.exists()
    assert unscoped_df.count() == 5


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
