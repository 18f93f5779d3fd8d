"""Build a training mix from raw documents: quality filtering, line dedup, near dedup, decontamination and mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output of
the previous stage. Results are written to shared storage and read back, so losing an executor only requires
recomputing part of one stage.

Every stage returns only the columns of ``documents``; the last also adds ``copy``. Empty input produces empty output,
long texts are never truncated, and rows are not dropped for a null ``lang``, ``source``, ``n_chars`` or ``doc_id``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from reelrank.llm.corpus import WORD, read_table
from reelrank.llm.decontamination import drop_contaminated
from reelrank.llm.jobs import rotating_weights
from reelrank.llm.line_templates import TreeSettings, drop_recurring_lines
from reelrank.llm.mixing import mix_sources
from reelrank.llm.near_duplicates import drop_near_duplicates
from reelrank.llm.quality_rules import drop_low_quality
from reelrank.plans.staging import scratch_path, scratch_scope, stage, write_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicate rows are treated alike."""
    return drop_low_quality(docs.select(COLUMNS))


def _drop_boilerplate_lines(docs: DataFrame, settings: TreeSettings) -> DataFrame:
    cleaned = drop_recurring_lines(docs.select(COLUMNS), settings)
    is_changed = col("n_dropped_lines") > 0
    n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
    return (
        cleaned.filter(~is_changed | col("text").rlike(WORD))
        .withColumn("n_chars", n_chars)
        .select(COLUMNS)
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines, update ``n_chars``, and drop documents that have no words left.

    Texts that were already null or empty pass through, and duplicate rows are treated alike. Passages shared by only a
    few documents are deferred to the next stage, since removing them here would hide near duplicates.
    """
    return _drop_boilerplate_lines(docs, TreeSettings(passage_tokens=None))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the smallest id in each near-duplicate cluster. Texts with no words are all kept.

    As with recurring lines, any passage the remaining documents still share is kept only in the first document.
    """
    return _drop_boilerplate_lines(
        stage(drop_near_duplicates(docs.select(COLUMNS))), TreeSettings()
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample ``docs`` by source weight, preserving the total word count. Each row appears zero to three times."""
    return mix_sources(docs.select(COLUMNS), rotating_weights(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        path = scratch_path(spark)
        with scratch_scope(spark):
            docs = write_table(transform(spark, docs, sf_dir), path)
    return docs
