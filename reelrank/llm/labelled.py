"""Deterministic hold-out splits and size-limited sampling of labelled training documents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from reelrank.llm.text_arrays import sanitized_text
from reelrank.plans.staging import stage


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total bytes of untruncated text in a labelled training sample."""

    rows: int
    text_bytes: int


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` equals ``fold``; false for null ids."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold, lit(False)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, seed: int = 42
) -> DataFrame:
    """Sample ``(doc_id, label, text)`` from documents labelled 0 or 1 in ``labels``, a ``(doc_id, label)`` table.

    Documents are selected in id hash order until a limit is reached. Texts that individually exceed the byte limit are
    skipped, as are null ids and non-binary labels. Rows are deduplicated by id, keeping the maximum label and the
    maximum text.
    """
    valid_labels = labels.filter(col("label").cast("double").isin(0, 1)).groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(F.max(col("label").cast("int")).alias("label"))
    order = [xxhash64(lit(seed), "doc_id"), "doc_id"]
    sampled = stage(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(*order)
        .limit(limits.rows)
    )
    texts = docs.select("doc_id", sanitized_text()).join(broadcast(sampled), "doc_id")
    texts = stage(texts.groupBy("doc_id", "label").agg(F.max("text").alias("text")))
    sizes = texts.select("doc_id", octet_length("text").alias("size")).filter(
        col("size") <= limits.text_bytes
    )
    totals = sizes.withColumn("total", F.sum("size").over(Window.orderBy(*order)))
    return texts.join(
        broadcast(
            stage(totals.filter(col("total") <= limits.text_bytes).select("doc_id"))
        ),
        "doc_id",
    )
