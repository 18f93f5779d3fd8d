"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelrank.llm.corpus import SCHEMAS
from tests.support import create_df

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key kept score size bucket origin position label count n spans lines numbers weight group".split()


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate synthetic text that shares no word trigram with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Return the text with the words at the given positions altered."""
    return " ".join(
        word + "x" * (position in positions)
        for position, word in enumerate(text.split())
    )


def documents(spark: SparkSession, rows: Iterable[str | None | tuple]) -> DataFrame:
    """Build a documents DataFrame from texts (IDs from 0) or full or partial ``(doc_id, text, lang, source)`` rows."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_df(
        spark,
        [(*row, *(0, "", "en", "web", None)[len(row) :]) for row in rows],
        SCHEMAS["documents"],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )
