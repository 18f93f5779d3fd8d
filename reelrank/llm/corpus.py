"""Text corpus table schemas and helpers for joining per-document results back to the source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from reelrank.plans.joins import lookup_join

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Build a composite join key from the document id and a hash of its text.

    Unlike ``doc_id`` alone, the key is null-safe in joins and distinguishes rows with the same id but different text.
    """
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("digest")
    )


def wrap_rows_in_struct(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct alongside the given columns, to avoid collisions with input column names."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def anti_join_by_key(
    docs: DataFrame, excluded_keys: DataFrame, key: Column
) -> DataFrame:
    """Drop rows of ``docs`` whose ``key`` is in the ``key`` column of ``excluded_keys``, assumed cheap to read."""
    return lookup_join(
        wrap_rows_in_struct(docs, key=key),
        excluded_keys.select("key"),
        "key",
        "left_anti",
    ).select("row.*")
