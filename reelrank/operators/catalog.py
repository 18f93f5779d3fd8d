"""Map input columns to the movie catalog schema and look up titles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, concat_ws

from reelrank.functions.text import null_if_empty
from reelrank.plans.joins import fits_broadcast, lookup_join
from reelrank.plans.staging import stage


def require_columns(
    df: DataFrame, required_cols: Sequence[str], dataset_name: str
) -> None:
    """Raise ``ValueError`` if ``df`` is missing any required column."""
    if missing := [name for name in required_cols if name not in df.columns]:
        raise ValueError(
            f"There is no column {', '.join(missing)} in {dataset_name}, only {', '.join(df.columns)}."
        )


def feature_text(feature_cols: Sequence[str]) -> Column:
    """Concatenate the non-empty column values with single spaces, or return null if there are none."""
    return null_if_empty(
        concat_ws(
            " ",
            *(null_if_empty(col(f"`{name}`").cast("string")) for name in feature_cols),
        )
    )


def as_catalog(
    movies: DataFrame,
    id_col: str = "movie_id",
    title_col: str = "title",
    feature_cols: Sequence[str] = (),
) -> DataFrame:
    """Project any table of movies with unique ids to ``(movie_id, title, features)``."""
    require_columns(movies, [id_col, title_col, *feature_cols], "the catalog")
    return movies.select(
        col(f"`{id_col}`").cast("long").alias("movie_id"),
        col(f"`{title_col}`").cast("string").alias("title"),
        feature_text(feature_cols).alias("features"),
    )


def filter_listed_movies(movies: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Return the rows of ``movies`` that appear in ``recommendations``, which should already be stored or staged.

    Recommendations tend to repeat the same movies, so this subset can often be broadcast when the full catalog cannot.
    """
    return stage(
        movies.join(
            recommendations.select("movie_id").distinct(), "movie_id", "left_semi"
        )
    )


def attach_titles(recommendations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each movie's ``title``. The join key may be heavily skewed, as one movie can appear in nearly every list."""
    titles = catalog.select("movie_id", "title")
    if fits_broadcast(titles):
        return recommendations.join(broadcast(titles), "movie_id")
    recommendations = stage(recommendations)
    return lookup_join(
        recommendations, filter_listed_movies(titles, recommendations), "movie_id"
    )
