"""A matrix factorization model that predicts ratings as the dot product of user and movie factors."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode, size

from reelrank.functions.vectors import dot
from reelrank.operators.dense_search import top_k_by_dot_product
from reelrank.operators.ratings import seen_pairs
from reelrank.plans.concurrency import run_concurrently
from reelrank.plans.joins import lookup_join_all
from reelrank.sources.store import VersionedStore
from reelrank.sources.tables import Tables


def vector_size(*tables: DataFrame, default: int = 8) -> int:
    """Return the length of the ``features`` arrays in the first non-empty table, or ``default`` if all are empty."""
    for table in tables:
        if first_row := table.select(size("features")).first():
            return first_row[0]
    return default


def explode_features(vectors: DataFrame) -> DataFrame:
    """Explode ``features`` into one row per element, with its 1-based ``position`` and its ``value``."""
    exploded = vectors.select("*", posexplode("features").alias("position", "value"))
    return exploded.withColumn("position", col("position") + 1).drop("features")


@dataclass(frozen=True)
class FactorModel:
    """User and movie factors. Predictions use double precision and are not clipped to the rating scale.

    Attributes:
        users: ``(user_id, features)``.
        movies: ``(movie_id, features)``.
        n_factors: the length of every ``features`` array.
    """

    users: DataFrame
    movies: DataFrame
    n_factors: int

    @classmethod
    def of(cls, users: DataFrame, movies: DataFrame) -> "FactorModel":
        """Build a model from its factor tables, inferring the number of factors."""
        return cls(users, movies, vector_size(movies, users))

    @classmethod
    def in_service(cls, tables: Tables) -> "FactorModel":
        """Load the serving model from a data folder's ``user_factors`` and ``movie_factors`` tables."""
        return cls.of(tables["user_factors"], tables["movie_factors"])

    @classmethod
    def load(cls, store: VersionedStore) -> "FactorModel":
        """Load the latest model saved to ``store``."""
        return cls.of(*store.read_together("user_factors", "movie_factors"))

    def save(self, store: VersionedStore) -> "FactorModel":
        """Commit both tables as one version, so that readers never mix two models. Returns the stored model."""
        with store.commit() as commit:
            users, movies = run_concurrently(
                store.spark,
                lambda: commit.write("user_factors", self.users),
                lambda: commit.write("movie_factors", self.movies),
            )
        return FactorModel(users, movies, self.n_factors)

    def stacked(self) -> DataFrame:
        """Union both factor tables, keyed by ``side`` (``user`` or ``movie``) and ``id``."""
        users = self.users.select(lit("user").alias("side"), "*").withColumnRenamed(
            "user_id", "id"
        )
        movies = self.movies.select(lit("movie").alias("side"), "*").withColumnRenamed(
            "movie_id", "id"
        )
        return users.unionByName(movies)

    def with_vectors(self, pairs: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add ``user_vector`` and ``movie_vector``. Rows missing either are dropped unless ``keep_unknown`` is set."""
        how = "left" if keep_unknown else "inner"
        users = self.users.select("user_id", col("features").alias("user_vector"))
        movies = self.movies.select("movie_id", col("features").alias("movie_vector"))
        return lookup_join_all(pairs, [(users, "user_id"), (movies, "movie_id")], how)

    def predict(self, pairs: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add a ``prediction``. Rows with an unknown user or movie are dropped, or get null with ``keep_unknown``."""
        prediction = dot("user_vector", "movie_vector", self.n_factors)
        return self.with_vectors(pairs, keep_unknown).select(
            *pairs.columns, prediction.alias("prediction")
        )

    def candidates(self, catalog: DataFrame) -> DataFrame:
        """Return the factors of the movies eligible for recommendation: those also present in ``catalog``."""
        return self.movies.join(
            catalog.select("movie_id"), "movie_id", "left_semi"
        ).select("movie_id", "features")

    def recommend(
        self,
        catalog: DataFrame,
        ratings: DataFrame,
        k: Column | int,
        recall: float | None = None,
    ) -> DataFrame:
        """Return each user's top ``k`` movies as ``(user_id, rank, movie_id, score)``, excluding pairs in ``ratings``.

        ``k`` may be a column of ``users``. For ``recall`` see ``dense_search.top_k_by_dot_product``.
        """
        return top_k_by_dot_product(
            self.users.select("user_id", "features", lit(k)).toDF(
                "query_id", "vector", "k"
            ),
            self.candidates(catalog).toDF("item_id", "vector"),
            self.n_factors,
            seen_pairs(ratings).toDF("query_id", "item_id"),
            recall,
        ).toDF("user_id", "rank", "movie_id", "score")

    def audiences(self, catalog: DataFrame, ratings: DataFrame, k: int) -> DataFrame:
        """Return each candidate movie's top ``k`` users as ``(movie_id, rank, user_id, score)``.

        Pairs already in ``ratings`` are excluded.
        """
        return top_k_by_dot_product(
            self.candidates(catalog).toDF("query_id", "vector").withColumn("k", lit(k)),
            self.users.select("user_id", "features").toDF("item_id", "vector"),
            self.n_factors,
            seen_pairs(ratings).toDF("item_id", "query_id"),
        ).toDF("movie_id", "rank", "user_id", "score")
