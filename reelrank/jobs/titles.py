"""Resolve title searches to movies and create new users from requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    contains,
    count,
    count_distinct,
    lit,
    lower,
)

from reelrank.operators import newcomers
from reelrank.operators.catalog import attach_titles
from reelrank.operators.ratings import append
from reelrank.operators.requests import DEFAULT_TOP_K, as_requests
from reelrank.operators.spelling import top_k_fuzzy_matches
from reelrank.operators.titles import find_titles, resolve_seeds, list_title_matches
from reelrank.plans.joins import lookup_join, replicate_per_key
from reelrank.plans.staging import stage
from reelrank.sources.tables import Tables


def match_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered list of the movies whose title contains each request's search text."""
    tables = Tables(spark, data_dir)
    return list_title_matches(tables["movies"], as_requests(tables["requests"]))


def resolve_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to a single seed movie, or report why it could not be resolved."""
    tables = Tables(spark, data_dir)
    resolved = resolve_seeds(tables["movies"], as_requests(tables["requests"]))
    return resolved.select("request_id", "status", "n_matches", "seed_id")


def resolve_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a large search log and resolve each search to one movie, or report why it could not be resolved."""
    tables = Tables(spark, data_dir)
    searches = stage(as_requests(tables["searches"], id_col="search_id").distinct())
    return resolve_seeds(tables["movies"], searches).select(
        col("request_id").alias("search_id"),
        "status",
        "n_matches",
        col("seed_id").alias("movie_id"),
    )


def suggest_titles(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Suggest the ``k`` closest titles by edit distance for each search text that no title contains.

    ``n_searches`` counts the distinct searches for the text. See ``spelling.find_fuzzy_matches`` for match criteria.
    """
    tables = Tables(spark, data_dir)
    movies = tables["movies"]
    searches = as_requests(tables["searches"], id_col="search_id").dropna(subset="text")
    search_counts = stage(
        searches.groupBy("text").agg(count_distinct("request_id").alias("n_searches"))
    )
    unmatched = search_counts.join(
        find_titles(movies, search_counts).select("text").distinct(),
        "text",
        "left_anti",
    )
    suggestions = top_k_fuzzy_matches(movies, unmatched, k).join(search_counts, "text")
    output_cols = (
        col("text").alias("search_text"),
        "rank",
        "movie_id",
        "title",
        "distance",
        "n_searches",
    )
    return attach_titles(suggestions, movies).select(*output_cols)


def allocate_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request a user id that does not appear in the rating history."""
    tables = Tables(spark, data_dir)
    max_user_id = newcomers.largest_user_id(tables["ratings"])
    return newcomers.allocate_user_ids(
        tables["requests"].select("request_id"), max_user_id
    )


def seed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request a new user id and give each of its title matches the maximum rating."""
    tables = Tables(spark, data_dir)
    max_user_id = newcomers.largest_user_id(tables["ratings"])
    new_users = newcomers.enroll(
        tables["movies"], as_requests(tables["requests"]), max_user_id
    )
    return new_users.ratings.select("request_id", "movie_id", "user_id", "rating")


def rating_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training ratings for the current requests, including the new users' seed ratings."""
    training = append(Tables(spark, data_dir)["ratings"], seed_ratings(spark, data_dir))
    return training.agg(count("*").alias("n_ratings"))


def unseen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-matching catalog movies for each request that has at least one title match.

    These are the candidate pairs an external model would have to score. Built-in recommenders never materialize them.
    """
    tables = Tables(spark, data_dir)
    movies = tables["movies"]
    requests = as_requests(tables["requests"])
    matched_texts = stage(find_titles(movies, requests).select("text").distinct())
    matched_requests = lookup_join(
        requests.select("request_id", "text"), matched_texts, "text", "left_semi"
    )
    titles = movies.select("movie_id", coalesce(lower("title"), lit("")).alias("title"))
    return (
        replicate_per_key(titles, matched_requests)
        .filter(~contains("title", "text"))
        .select("request_id", "movie_id")
    )
