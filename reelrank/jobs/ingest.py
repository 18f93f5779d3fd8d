"""Ingest partner CSV batches and other raw tables into typed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelrank.operators.catalog import as_catalog, feature_text
from reelrank.operators.ratings import as_ratings, usable
from reelrank.plans.concurrency import run_concurrently
from reelrank.sources.deliveries import (
    get_valid_records,
    parse_movies,
    parse_ratings,
    profile_columns,
    get_rejected_records,
)
from reelrank.sources.store import VersionedStore
from reelrank.sources.tables import Tables


def ingest_rating_batch(records: DataFrame, store: VersionedStore) -> DataFrame:
    """Write a batch to the ``ratings`` and ``quarantine`` tables and return each record's validation status."""
    parsed = parse_ratings(records)
    with store.commit() as commit:
        commit.write("ratings", get_valid_records(parsed))
        commit.write("quarantine", get_rejected_records(parsed))
    return parsed.select("line_id", "status", "user_id", "movie_id", "rating")


def ingest_movie_batch(
    records: DataFrame,
    store: VersionedStore,
    id_col: str,
    title_col: str,
    feature_cols: Sequence[str],
) -> DataFrame:
    """Write a batch to the ``catalog`` and ``quarantine`` tables and return each record's validation status."""
    feature_mapping = {
        f"feature_{index}": name for index, name in enumerate(feature_cols)
    }
    parsed = parse_movies(records, {"title": title_col, **feature_mapping}, id_col)
    parsed = parsed.withColumn("features", feature_text(list(feature_mapping))).drop(
        *feature_mapping
    )
    with store.commit() as commit:
        commit.write("catalog", get_valid_records(parsed))
        commit.write("quarantine", get_rejected_records(parsed))
    return parsed.select("line_id", "status", "movie_id", "title", "features")


def ingest_ratings_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw rating records into a typed table, quarantining invalid ones with their file, raw text and reason."""
    return ingest_rating_batch(
        Tables(spark, data_dir)["rating_csv"], VersionedStore(spark, output_dir)
    )


def ingest_movies_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    id_col: str = "movieId",
    title_col: str = "title",
    feature_cols: Sequence[str] = ("genres", "overview"),
) -> DataFrame:
    """Load raw movie records into a catalog of id, title and feature text, quarantining invalid ones.

    Records are deduplicated by id, keeping the latest.
    """
    records = Tables(spark, data_dir)["movie_csv"]
    return ingest_movie_batch(
        records, VersionedStore(spark, output_dir), id_col, title_col, feature_cols
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's schema from all its values, to show which files would load with the wrong types."""
    tables = Tables(spark, data_dir)

    def profile_source(source: str) -> DataFrame:
        return profile_columns(tables[source]).select(lit(source).alias("source"), "*")

    movie_profile, rating_profile = run_concurrently(
        spark, lambda: profile_source("movie_csv"), lambda: profile_source("rating_csv")
    )
    return movie_profile.unionByName(rating_profile)


def load_items(
    spark: SparkSession,
    data_dir: str,
    feature_cols: Sequence[str] = ("genres", "credits", "overview"),
) -> DataFrame:
    """Load the catalog for the recommenders: id, title, and the feature columns concatenated into one string."""
    return as_catalog(Tables(spark, data_dir)["movies"], feature_cols=feature_cols)


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load user, movie and rating as model input, keeping rows with non-null ids and a finite rating."""
    return usable(as_ratings(Tables(spark, data_dir)["ratings"]))
