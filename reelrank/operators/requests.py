"""Recommendation requests and their results."""

import logging
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from reelrank.functions.text import search_text
from reelrank.operators.catalog import require_columns

log = logging.getLogger(__name__)

DEFAULT_TOP_K = 10
# Target recall of approximate searches, relative to the exact results.
DEFAULT_RECALL = 0.95


def create_single_request(
    spark: SparkSession, movie_name: str, choice: int = 1
) -> DataFrame:
    """Create a request table for one user-entered title. ``choice`` selects among multiple matching titles."""
    if not movie_name:
        raise ValueError("The movie name is empty.")
    return spark.createDataFrame(
        pa.table({"request_id": [1], "movie_name": [movie_name], "choice": [choice]})
    )


def to_request_table(spark: SparkSession, requests: DataFrame | str) -> DataFrame:
    """Return a request table unchanged, or create one from a single title."""
    return (
        requests
        if isinstance(requests, DataFrame)
        else create_single_request(spark, requests)
    )


def as_requests(
    requests: DataFrame, top_k: int = DEFAULT_TOP_K, id_col: str = "request_id"
) -> DataFrame:
    """Project a table with unique ids and a ``movie_name`` to ``(request_id, text, choice, k)``.

    ``text`` is the title search string, or null if the input is empty. The ``choice`` and ``top_k`` columns are
    optional; when missing or null, they default to the first match and the ``top_k`` argument.
    """
    require_columns(requests, [id_col, "movie_name"], "the requests")

    def column_or_default(name: str, default: int) -> Column:
        return (
            coalesce(name, lit(default)) if name in requests.columns else lit(default)
        )

    return requests.select(
        col(id_col).alias("request_id"),
        search_text("movie_name").alias("text"),
        column_or_default("choice", 1).alias("choice"),
        column_or_default("top_k", top_k).alias("k"),
    )


@dataclass(frozen=True)
class Answers:
    """The results of a batch of requests.

    Attributes:
        recommendations: the ranked movies for the resolved requests.
        skipped: ``(request_id, status)`` for unresolved requests: ``invalid``, ``no_match`` or ``bad_choice``.
        catalog: the movies that were searched, in the format ``titles.list_title_matches`` expects.
    """

    recommendations: DataFrame
    skipped: DataFrame
    catalog: DataFrame


def report_skipped(requests: DataFrame) -> DataFrame:
    """Log how many requests have a ``status`` other than ``resolved``, and return their ids and statuses."""
    skipped = requests.filter(col("status") != "resolved").select(
        "request_id", "status"
    )
    if counts := dict(skipped.groupBy("status").count().collect()):
        log.warning(
            "Skipped requests: %s",
            ", ".join(f"{counts[status]} {status}" for status in sorted(counts)),
        )
    return skipped
