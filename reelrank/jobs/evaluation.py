"""Recommender evaluation jobs: rating prediction error, cold-start coverage and ranking quality."""

from dataclasses import replace
from itertools import accumulate
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    size,
    try_divide,
    when,
)

from reelrank.functions.ratings import RATING_KEY_COLS, has_both_ids, is_liked
from reelrank.functions.text import genre_set
from reelrank.operators.accuracy import rmse_of
from reelrank.operators.als import TrainingSet
from reelrank.operators.als_settings import AlsSettings
from reelrank.operators.catalog import as_catalog, filter_listed_movies
from reelrank.operators.factor_model import FactorModel
from reelrank.operators.profiles import predict_by_content
from reelrank.operators.ratings import (
    mean_rating,
    seen_pairs,
    split_name,
    usable,
    get_valid_events,
)
from reelrank.operators.requests import DEFAULT_TOP_K
from reelrank.operators.tfidf import TextIndex
from reelrank.plans.concurrency import run_concurrently
from reelrank.plans.joins import lookup_join, lookup_join_all, combine_summaries
from reelrank.plans.staging import stage
from reelrank.sources.tables import Tables

SIDES = ("user", "movie")
ACTIVITY_BANDS = (1, 10, 100, 1000)


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's RMSE on historical ratings and count the ratings it cannot score."""
    tables = Tables(spark, data_dir)
    predictions = FactorModel.in_service(tables).predict(
        usable(tables["ratings"]), keep_unknown=True
    )
    return predictions.agg(
        rmse_of().alias("rmse"),
        count("prediction").alias("n_scored"),
        count_if(isnull("prediction")).alias("n_dropped"),
    )


def rmse_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's RMSE and coverage on new ratings, grouped by user and movie activity band.

    A band is the number of valid historical ratings, rounded down to 0, 1, 10, 100 or 1000.
    """
    tables = Tables(spark, data_dir)
    history = usable(tables["ratings"])
    band = greatest(
        *(
            when(count("*") >= lower_bound, lower_bound)
            for lower_bound in ACTIVITY_BANDS
        )
    )
    bands = [
        (
            stage(history.groupBy(f"{side}_id").agg(band.alias(f"{side}_band"))),
            f"{side}_id",
        )
        for side in SIDES
    ]
    events = FactorModel.in_service(tables).predict(
        get_valid_events(tables["new_ratings"]), keep_unknown=True
    )
    events = lookup_join_all(events, bands, "left", costly=True).fillna(
        {"user_band": 0, "movie_band": 0}
    )
    return events.groupBy("user_band", "movie_band").agg(
        count("*").alias("n_events"),
        count("prediction").alias("n_scored"),
        rmse_of().alias("rmse"),
    )


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the held-out ratings that evaluation drops because their user or movie is not in the training set."""
    pairs = stage(
        usable(Tables(spark, data_dir)["ratings"])
        .groupBy(*RATING_KEY_COLS)
        .count()
        .withColumn("split", split_name())
    )
    train = pairs.filter("split = 'train'")
    held_out = pairs.filter("split <> 'train'")
    known_id_lookups = [
        (
            stage(
                train.select(f"{side}_id", lit(True).alias(f"{side}_known")).distinct()
            ),
            f"{side}_id",
        )
        for side in SIDES
    ]
    held_out = lookup_join_all(held_out, known_id_lookups, "left").fillna(False)
    return held_out.groupBy("split", "user_known", "movie_known").agg(
        F.sum("count").alias("n_ratings"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
    )


def ranking_metrics(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute precision, recall and NDCG at ``k`` for the stored model's recommendations against new ratings.

    A movie is relevant to a user if it was eligible for recommendation and they rated it 4 to 5 in ``new_ratings``.
    Recommendations are generated only for users with a relevant movie, and metrics are averaged over those users.
    """
    tables = Tables(spark, data_dir)
    model = FactorModel.in_service(tables)
    catalog = tables["movies"]
    positives = (
        tables["new_ratings"]
        .filter(has_both_ids() & is_liked())
        .select(*RATING_KEY_COLS)
    )
    positives = lookup_join(
        positives.distinct(), model.users.select("user_id"), "user_id", "left_semi"
    )
    positives = stage(
        lookup_join(
            positives,
            model.candidates(catalog).select("movie_id"),
            "movie_id",
            "left_semi",
        )
    )
    eval_users = stage(positives.select("user_id").distinct())
    seen = stage(
        lookup_join(
            seen_pairs(tables["ratings"]), eval_users, "user_id", "left_semi"
        ).distinct()
    )
    recs = replace(
        model, users=model.users.join(eval_users, "user_id", "left_semi")
    ).recommend(catalog, seen, k)

    ideal_dcg = lit(list(accumulate(1 / log2(rank + 1) for rank in range(1, k + 1))))
    per_user = (
        positives.join(seen, RATING_KEY_COLS, "left_anti")
        .join(recs, RATING_KEY_COLS, "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_relevant"),
            count("rank").alias("n_hits"),
            coalesce(F.sum(1 / F.log2(col("rank") + 1)), lit(0.0)).alias("gain"),
        )
    )
    return per_user.agg(
        count("*").alias("n_users"),
        coalesce(F.sum("n_hits"), lit(0)).alias("n_hits"),
        avg(col("n_hits") / k).alias(f"precision_at_{k}"),
        avg(col("n_hits") / col("n_relevant")).alias(f"recall_at_{k}"),
        avg(col("gain") / ideal_dcg[least("n_relevant", lit(k)) - 1]).alias(
            f"ndcg_at_{k}"
        ),
    )


def recommendation_diversity(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Measure the diversity and catalog coverage of the stored model's top-``k`` recommendations."""
    tables = Tables(spark, data_dir)
    catalog = tables["movies"]
    recs = stage(
        FactorModel.in_service(tables).recommend(catalog, tables["ratings"], k)
    )
    genres = filter_listed_movies(
        catalog.select("movie_id", genre_set("genres").alias("genres")), recs
    )
    per_user = (
        lookup_join(recs, genres, "movie_id")
        .groupBy("user_id")
        .agg(size(array_distinct(flatten(collect_list("genres")))).alias("n_genres"))
    )
    per_movie = recs.groupBy("movie_id").agg(
        count("*").alias("n_lists"), F.sum("score").alias("total_score")
    )
    metrics = combine_summaries(
        per_user.agg(count("*").alias("n_users"), avg("n_genres").alias("mean_genres")),
        per_movie.agg(
            count("*").alias("n_movies"),
            F.max("n_lists").alias("most_lists"),
            (F.sum("total_score") / F.sum("n_lists")).alias("mean_score"),
        ),
    )

    def safe_divide(numerator: str, denominator: Column) -> Column:
        return when(col("n_users") > 0, try_divide(numerator, denominator))

    return metrics.select(
        "n_users",
        "n_movies",
        safe_divide("n_movies", lit(catalog.count())).alias("coverage"),
        safe_divide("most_lists", col("n_users")).alias("top_movie_share"),
        "mean_score",
        "mean_genres",
    )


def compare_recommenders(
    spark: SparkSession, data_dir: str, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Compare the RMSE of genre similarity, ALS and a global mean baseline on the same test set."""
    tables = Tables(spark, data_dir)
    ratings = stage(
        usable(tables["ratings"]).withColumn("is_test", split_name() == "test")
    )
    train = ratings.filter(~col("is_test"))
    test = ratings.filter("is_test")

    def predict_by_genre() -> DataFrame:
        index = TextIndex.build(
            as_catalog(tables["movies"], feature_cols=["genres"]), tables["stop_words"]
        )
        return stage(
            predict_by_content(index, train, test).withColumnRenamed(
                "prediction", "by_content"
            )
        )

    model, content_predictions = run_concurrently(
        spark, lambda: TrainingSet.of(train).fit(settings), predict_by_genre
    )
    global_mean = lit(mean_rating(train)).cast("double")
    return lookup_join(
        model.predict(test), content_predictions, RATING_KEY_COLS, "left", costly=True
    ).agg(
        count("*").alias("n_scored"),
        rmse_of(global_mean).alias("mean_rmse"),
        rmse_of(coalesce("by_content", global_mean)).alias("content_rmse"),
        rmse_of().alias("als_rmse"),
    )
