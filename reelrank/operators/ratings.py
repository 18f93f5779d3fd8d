"""Cleaning, sampling, splitting and combining rating tables."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, floor, lit

from reelrank.functions.ratings import (
    RATING_KEY_COLS,
    has_both_ids,
    is_usable,
    pair_uniform_hash,
)
from reelrank.operators.catalog import require_columns

RATING_COLUMNS = [*RATING_KEY_COLS, "rating"]
DEFAULT_SEED = 42
DEFAULT_SPLIT = (0.6, 0.2, 0.2)


def as_ratings(
    df: DataFrame,
    user_col: str = "user_id",
    movie_col: str = "movie_id",
    rating_col: str = "rating",
) -> DataFrame:
    """Project a ratings table to ``(user_id, movie_id, rating)``. Non-numeric values become null."""
    require_columns(df, [user_col, movie_col, rating_col], "the ratings")
    return df.select(
        col(f"`{user_col}`").try_cast("long").alias("user_id"),
        col(f"`{movie_col}`").try_cast("long").alias("movie_id"),
        col(f"`{rating_col}`").try_cast("double").alias("rating"),
    )


def usable(ratings: DataFrame) -> DataFrame:
    """Return ``(user_id, movie_id, rating)`` for rows with both ids and a finite rating. Duplicates are kept."""
    return ratings.filter(is_usable()).select(*RATING_COLUMNS)


def get_valid_events(events: DataFrame) -> DataFrame:
    """Filter like ``usable`` and deduplicate redelivered events, which repeat the same ``event_id`` and values."""
    return (
        events.filter(is_usable())
        .select("event_id", *RATING_COLUMNS)
        .distinct()
        .drop("event_id")
    )


def seen_pairs(ratings: DataFrame) -> DataFrame:
    """Return ``(user_id, movie_id)`` for every row with both ids, regardless of its rating. Duplicates are kept."""
    return ratings.filter(has_both_ids()).select(*RATING_KEY_COLS)


def append(ratings: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """Union the valid rows of both tables by column name, without deduplicating."""
    return usable(ratings).unionByName(usable(new_ratings))


def mean_rating(ratings: DataFrame) -> float | None:
    """Return the mean of already validated ratings, the baseline any model must beat, or None if there are none."""
    return ratings.agg(avg("rating")).first()[0]


def in_sample(fraction: float, seed: int = DEFAULT_SEED) -> Column:
    """Return whether a rating is in the deterministic sample. A larger fraction gives a superset."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The sample fraction must lie between 0 and 1, not {fraction}."
        )
    return pair_uniform_hash("sample", seed) < fraction


def split_name(
    weights: Sequence[float] = DEFAULT_SPLIT, seed: int = DEFAULT_SEED
) -> Column:
    """Deterministically assign a rating to ``train``, ``validation`` or ``test`` in proportion to the three weights."""
    if len(weights) != 3 or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(
            f"A split needs three non-negative weights with a positive sum, not {weights}."
        )
    # Exact arithmetic gives (6, 2, 2) and (0.6, 0.2, 0.2) identical boundaries.
    train, validation, test = (Fraction(str(weight)) for weight in weights)
    total = train + validation + test
    pair_hash = pair_uniform_hash("split", seed)
    split_index = (pair_hash >= float(train / total)).cast("int") + (
        pair_hash >= float((train + validation) / total)
    ).cast("int")
    return lit(["train", "validation", "test"])[split_index]


def fold_number(n_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Return a rating's zero-based cross-validation fold."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}.")
    return floor(pair_uniform_hash("split", seed) * n_folds).cast("int")
