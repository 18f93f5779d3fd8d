"""TF-IDF vectors in long format, with one row per movie and term.

Spark ML's text stages would give different scores: ``IDF`` lacks the final ``+ 1``, ``HashingTF`` has hash collisions,
and ``CountVectorizer`` caps the vocabulary and holds it on one machine. Here the vocabulary is a table of any size.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, log, sqrt

from reelrank.functions.text import extract_terms
from reelrank.plans.joins import stage_sorted, lookup_join, push_down_keys
from reelrank.plans.staging import cached, stage
from reelrank.plans.tiles import repartition_for_output

TERMS_PER_TEXT = 100

# A DataFrame with a ``word`` column, an iterable of words, or None for Spark's English list. Words must be lowercase.
StopWords = DataFrame | Iterable[str] | None


def tokenize(catalog: DataFrame) -> DataFrame:
    """Return ``(movie_id, term)`` for each occurrence of a term in the ``features`` text."""
    return catalog.select("movie_id", explode(extract_terms("features")).alias("term"))


def remove_stop_words(df: DataFrame, stop_words: StopWords) -> DataFrame:
    """Drop the rows whose ``term`` is a stop word."""
    if isinstance(stop_words, DataFrame):
        return lookup_join(
            df, stop_words.select(col("word").alias("term")), "term", "left_anti"
        ).select(*df.columns)
    words = (
        StopWordsRemover.loadDefaultStopWords("english")
        if stop_words is None
        else list(stop_words)
    )
    return df.filter(~col("term").isin(words))


def count_terms(catalog: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return term frequencies as ``(movie_id, term, n_occurrences)``.

    The texts are shuffled before tokenizing: they are smaller than their exploded terms, and the same partitioning
    serves both this aggregation and any later per-movie step.
    """
    by_movie = repartition_for_output(
        catalog.select("movie_id", "features"),
        ["movie_id"],
        catalog.count() * TERMS_PER_TEXT,
    )
    tokens = remove_stop_words(tokenize(by_movie), stop_words)
    return tokens.groupBy("movie_id", "term").agg(count("*").alias("n_occurrences"))


def inverse_document_frequency(n_movies: int) -> Column:
    """Return the smoothed IDF of a term that occurs in ``df`` of ``n_movies`` movies."""
    return log((1 + n_movies) / (1 + col("df"))) + 1


def learn_vocabulary(term_counts: DataFrame, n_movies: int) -> DataFrame:
    """Build the vocabulary as ``(term, n_occurrences, df, idf)``. ``n_movies`` includes movies without terms."""
    return (
        term_counts.groupBy("term")
        .agg(F.sum("n_occurrences").alias("n_occurrences"), count("*").alias("df"))
        .withColumn("idf", inverse_document_frequency(n_movies))
    )


def compute_tfidf_weights(term_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``(movie_id, term, df, weight)``, L2-normalized per movie after dropping out-of-vocabulary terms."""
    raw_weight = col("n_occurrences") * col("idf")
    norm = sqrt(F.sum(raw_weight * raw_weight).over(Window.partitionBy("movie_id")))
    known_terms = lookup_join(
        term_counts, vocabulary.select("term", "df", "idf"), "term"
    )
    return known_terms.select(
        "movie_id", "term", "df", (raw_weight / norm).alias("weight")
    )


@dataclass(frozen=True)
class TextIndex:
    """A catalog's text as unit-length TF-IDF vectors, whose dot product is their cosine similarity.

    Attributes:
        movies: the ``movie_id`` of every movie, with or without terms.
        vocabulary: the output of ``learn_vocabulary``.
        weights: the output of ``compute_tfidf_weights``.
    """

    movies: DataFrame
    vocabulary: DataFrame
    weights: DataFrame

    @classmethod
    def build(cls, catalog: DataFrame, stop_words: StopWords = None) -> "TextIndex":
        """Index the ``features`` text of a catalog."""
        with cached(count_terms(catalog, stop_words)) as term_counts:
            vocabulary = stage(learn_vocabulary(term_counts, catalog.count()))
            return cls(
                catalog.select("movie_id"),
                vocabulary,
                stage(compute_tfidf_weights(term_counts, vocabulary)),
            )

    @property
    def shared_weights(self) -> DataFrame:
        """The weights of terms in more than one movie. Only these affect the similarity of two different catalog movies."""
        return self.weights.filter(col("df") > 1)

    def vectorize(self, new_movies: DataFrame) -> DataFrame:
        """Compute weights for movies outside the catalog using this vocabulary, which already excludes stop words."""
        return stage(
            compute_tfidf_weights(
                count_terms(new_movies, stop_words=[]), self.vocabulary
            )
        )


@dataclass(frozen=True)
class SortedTextIndex:
    """A ``TextIndex`` whose shared weights are stored sorted by movie and by term, for serving many small batches."""

    by_movie: DataFrame
    by_term: TextIndex

    @classmethod
    def of(cls, index: TextIndex) -> "SortedTextIndex":
        """Stage two copies of the shared weights, one sorted by ``movie_id`` and one by ``term``."""
        weights = index.shared_weights
        n_rows = weights.count()
        return cls(
            stage_sorted(weights, "movie_id", n_rows),
            replace(index, weights=stage_sorted(weights, "term", n_rows)),
        )

    def around(self, seeds: DataFrame) -> TextIndex:
        """Return an index covering the shared terms of each ``movie_id`` in ``seeds``. With few seeds, pushdown skips most other rows."""
        seed_terms = push_down_keys(self.by_movie, seeds, "movie_id")
        return replace(
            self.by_term,
            weights=push_down_keys(self.by_term.weights, seed_terms, "term"),
        )
