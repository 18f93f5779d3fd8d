"""Batch predictions and top-k rankings from the serving model, for all users or all movies."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.ratings import RATING_KEY_COLS
from reelrank.operators.als_settings import AlsSettings
from reelrank.operators.catalog import attach_titles
from reelrank.operators.dense_search import find_cosine_neighbors
from reelrank.operators.diversity import diversify
from reelrank.operators.explanations import recommend_with_explanations
from reelrank.operators.factor_model import FactorModel, vector_size
from reelrank.operators.requests import DEFAULT_RECALL, DEFAULT_TOP_K
from reelrank.sources.store import VersionedStore
from reelrank.sources.tables import Tables


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the rating history with the stored model, dropping rows whose user or movie is not in the model."""
    tables = Tables(spark, data_dir)
    return FactorModel.in_service(tables).predict(
        tables["ratings"].select(*RATING_KEY_COLS)
    )


def recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Write the top ``k`` unseen movies for each known user to the ``recommendations`` table."""
    tables = Tables(spark, data_dir)
    recommendations = FactorModel.in_service(tables).recommend(
        tables["movies"], tables["ratings"], k
    )
    with_titles = attach_titles(recommendations, tables["movies"]).select(
        "user_id", "rank", "movie_id", "title", "score"
    )
    return VersionedStore(spark, output_dir).publish("recommendations", with_titles)


def approx_recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Return each known user's approximate top ``k`` unseen movies, probing only a few cells of a large catalog."""
    tables = Tables(spark, data_dir)
    recommendations = FactorModel.in_service(tables).recommend(
        tables["movies"], tables["ratings"], k, recall
    )
    return recommendations.select("user_id", "movie_id", "rank", "score")


def because_you_rated(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    reg_param: float = AlsSettings.reg_param,
) -> DataFrame:
    """Recommend movies from each user's ratings, with the rated movie that contributes most to each prediction."""
    tables = Tables(spark, data_dir)
    return recommend_with_explanations(
        tables["movies"], tables["ratings"], tables["movie_factors"], k, reg_param
    )


def audience_per_movie(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` users per movie by predicted rating, excluding users who have already rated it."""
    tables = Tables(spark, data_dir)
    return FactorModel.in_service(tables).audiences(
        tables["movies"], tables["ratings"], k
    )


def diversify_recommendations(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K, pool_size: int = 50
) -> DataFrame:
    """Rerank each user's top ``pool_size`` unseen movies to reduce genre overlap, and return the top ``k``."""
    tables = Tables(spark, data_dir)
    candidates = FactorModel.in_service(tables).recommend(
        tables["movies"], tables["ratings"], pool_size
    )
    return diversify(candidates, tables["movies"], k)


def similar_movies_by_factors(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each catalog movie's ``k`` nearest neighbors by cosine similarity of their latent factors."""
    tables = Tables(spark, data_dir)
    movie_factors = tables["movie_factors"]
    catalog_factors = movie_factors.join(tables["movies"], "movie_id", "left_semi")
    return find_cosine_neighbors(catalog_factors, vector_size(movie_factors), k).toDF(
        "movie_id", "rank", "similar_id", "score"
    )


def approx_similar_users(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Return each user's ``k`` approximate nearest neighbors by cosine similarity of their latent factors."""
    user_factors = Tables(spark, data_dir)["user_factors"]
    neighbors = find_cosine_neighbors(
        user_factors, vector_size(user_factors), k, recall
    ).toDF("user_id", "rank", "similar_id", "score")
    return neighbors.select("user_id", "similar_id", "rank", "score")
