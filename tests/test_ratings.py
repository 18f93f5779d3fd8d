"""Tests for sampling, splitting and estimating the size of the rating history."""

import pytest

from reelrank.jobs import serving
from reelrank.operators.ratings import (
    append,
    as_ratings,
    fold_number,
    in_sample,
    split_name,
    usable,
)
from reelrank.sources.tables import Tables
from tests.support import assert_same_rows, physical_plan


def test_splits_are_independent_of_partitioning_and_weight_scale(spark, small_dir):
    ratings = usable(Tables(spark, small_dir)["ratings"])
    repartitioned = ratings.repartition(5).withColumn("split", split_name([6, 2, 2]))
    assert_same_rows(repartitioned, ratings.withColumn("split", split_name()))
    assert ratings.filter(in_sample(0.1)).select(split_name()).distinct().count() == 3


@pytest.mark.parametrize(
    ("rule", "argument"),
    [
        (in_sample, 1.5),
        (split_name, [1, 1]),
        (split_name, [1, -1, 1]),
        (fold_number, 1),
    ],
)
def test_rejects_invalid_fractions_weights_and_fold_counts(rule, argument):
    with pytest.raises(ValueError):
        rule(argument)


def test_columns_are_mapped_and_unioned_by_name(spark):
    raw = spark.createDataFrame(
        [("4.5", "2", "1"), ("n/a", "2", "1")],
        "stars string, film string, person string",
    )
    extra = spark.createDataFrame(
        [(3.0, 20, 10)], "rating double, movie_id bigint, user_id bigint"
    )
    combined = append(as_ratings(raw, "person", "film", "stars"), extra)
    assert sorted(combined.collect()) == [(1, 2, 4.5), (10, 20, 3.0)]


def test_predict_ratings_prunes_columns_and_avoids_shuffle(spark, small_dir):
    plan = physical_plan(serving.predict_ratings(spark, small_dir))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint>" in plan
    assert "hashpartitioning" not in plan and "Python" not in plan
