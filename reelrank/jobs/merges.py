"""Incrementally merge new data into the stored ratings and catalog.

A merge writes only changed rows, each with its ``action`` and commit version (``merged_in``).
Merges are idempotent.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from reelrank.functions.ratings import RATING_KEY_COLS
from reelrank.operators.latest_ratings import latest_per_pair, rating_changes
from reelrank.operators.ratings import append
from reelrank.plans.staging import stage
from reelrank.sources.deliveries import get_latest_movies
from reelrank.sources.store import VersionedStore
from reelrank.sources.tables import Tables

log = logging.getLogger(__name__)

MOVIE_UPDATE_COLS = ("title", "genres", "overview")


def _initialize_table(store: VersionedStore, table_name: str, df: DataFrame) -> None:
    if store.n_versions() == 0:
        store.publish(
            table_name, df.withColumns({"action": lit("inserted"), "merged_in": lit(0)})
        )


def _commit_changes(
    store: VersionedStore, table_name: str, key_cols: list[str], changes: DataFrame
) -> DataFrame:
    """Upsert the changes and return the full table, with the ``action`` that this merge took on each row."""
    with store.commit() as commit:
        commit.upsert(
            table_name, changes.withColumn("merged_in", lit(commit.version)), key_cols
        )
    action = when(col("merged_in") == commit.version, col("action")).otherwise("kept")
    return (
        store.read_keyed(table_name, key_cols)
        .withColumn("action", action)
        .drop("merged_in")
    )


def _merge_action(is_new: Column) -> Column:
    return when(is_new, "inserted").otherwise("updated").alias("action")


def merge_ratings(store: VersionedStore, events: DataFrame) -> DataFrame:
    """Upsert rating events into the ``ratings`` table. A late-arriving event never overwrites a newer rating."""
    latest_events = stage(latest_per_pair(events))
    changes = rating_changes(
        latest_events,
        store.read_matching(
            "ratings", RATING_KEY_COLS, latest_events.select(*RATING_KEY_COLS)
        ),
    )
    changes = changes.select("*", _merge_action(isnull("previous_rating"))).drop(
        "previous_rating"
    )
    return _commit_changes(store, "ratings", RATING_KEY_COLS, changes).select(
        *RATING_KEY_COLS, "rating", "rated_at", "action"
    )


def merge_movies(store: VersionedStore, updates: DataFrame) -> DataFrame:
    """Upsert ``MOVIE_UPDATE_COLS`` into the ``movies`` table by ``movie_id``, preserving existing credits."""
    previous = store.read_matching("movies", ["movie_id"], updates.select("movie_id"))
    previous = previous.select(
        "movie_id", "credits", struct(*MOVIE_UPDATE_COLS).alias("previous")
    )
    changes = (
        updates.join(previous, "movie_id", "left")
        .filter(~struct(*MOVIE_UPDATE_COLS).eqNullSafe(col("previous")))
        .select(
            "movie_id",
            "title",
            "genres",
            "credits",
            "overview",
            _merge_action(isnull("previous")),
        )
    )
    return _commit_changes(store, "movies", ["movie_id"], changes)


def upsert_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new ratings into the stored history, keeping the latest rating per user and movie.

    The first run initializes the table from the history; later runs only merge.
    """
    tables = Tables(spark, data_dir)
    store = VersionedStore(spark, output_dir)
    _initialize_table(store, "ratings", latest_per_pair(tables["ratings"]))
    return merge_ratings(store, tables["new_ratings"])


def upsert_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a CSV batch of new and updated movies into the stored catalog. No rows are deleted.

    The first run initializes the catalog; later runs only merge. Invalid records are skipped and their count is logged.
    """
    tables = Tables(spark, data_dir)
    store = VersionedStore(spark, output_dir)
    _initialize_table(store, "movies", tables["movies"])
    return merge_movies(
        store, get_latest_movies(tables["movie_csv"], *MOVIE_UPDATE_COLS)
    )


def append_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the union of valid historical and new ratings to the ``training`` table, without deduplicating."""
    tables = Tables(spark, data_dir)
    training = VersionedStore(spark, output_dir).publish(
        "training", append(tables["ratings"], tables["new_ratings"])
    )
    log.info("The training table has %d rows", training.count())
    return training
