"""Column expressions for titles, descriptions and genre lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    split,
)

# A term is a maximal run of two or more Unicode letters, numbers or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}+"


def extract_terms(text: Column | str) -> Column:
    """Tokenize text into lowercase terms, with one array element per occurrence."""
    return regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def search_text(query: Column | str) -> Column:
    """Lowercase a title search query without trimming it. Return null if it is empty."""
    return null_if_empty(lower(query))


def genre_set(genres: Column | str) -> Column:
    """Split a ``|``-separated list into distinct non-empty genre names. Return an empty array for null input."""
    names = split(coalesce(genres, lit("")), r"\|")
    return array_distinct(array_remove(names, ""))
