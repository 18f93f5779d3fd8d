"""Column expressions for rating rows with the columns ``user_id``, ``movie_id`` and ``rating``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, conv, lit, md5, substring

RATING_KEY_COLS = ["user_id", "movie_id"]
FAVORITE_RATING = 5.0


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite; null for null input. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def has_both_ids() -> Column:
    """Check whether ``user_id`` and ``movie_id`` are both non-null."""
    return col("user_id").isNotNull() & col("movie_id").isNotNull()


def is_usable() -> Column:
    """Check whether a row is valid for training: it has both ids and a finite rating. Never returns null."""
    return has_both_ids() & col("rating").isNotNull() & is_finite("rating")


def is_liked() -> Column:
    """Check whether the rating counts as positive feedback (four to five stars)."""
    return col("rating").between(4.0, FAVORITE_RATING)


def pair_uniform_hash(salt: str, seed: int) -> Column:
    """Hash the salt, seed and (user, movie) pair to a deterministic uniform value in [0, 1).

    Unlike ``rand()``, this is stable across task retries and file layout changes. Duplicate ratings of a pair
    get the same value, which prevents leakage between training and test sets. Different salts produce
    independent values.
    """
    digest = md5(concat_ws(":", lit(f"{salt}:{seed}"), "user_id", "movie_id"))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / float(2**32)
