"""Jobs that run each operator on the tables in a corpus directory, using production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from reelrank.llm.corpus import read_table
from reelrank.llm.decontamination import find_leaks
from reelrank.llm.labelled import in_fold
from reelrank.llm.line_templates import drop_recurring_lines
from reelrank.llm.mixing import plan_mix
from reelrank.llm.near_duplicates import SimilaritySettings, duplicate_groups
from reelrank.llm.personal_data import find_personal_data
from reelrank.llm.personal_patterns import PATTERN_KINDS
from reelrank.llm.quality_classifier import fit_quality_classifier
from reelrank.llm.quality_rules import evaluate_quality
from reelrank.llm.token_counts import count_tokens
from reelrank.llm.toxicity import fit_toxicity
from reelrank.llm.web_archives import Archive
from reelrank.plans.ranking import add_row_number
from reelrank.plans.staging import scratch_path, stage_and_count

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
DECISION_THRESHOLD = 0.3


def rotating_weights(docs: DataFrame) -> DataFrame:
    """Return ``(source, weight)``, cycling through weights 1, 2, 3 over sources in code point order, nulls last."""
    sources, n_sources = stage_and_count(docs.select("source").distinct())
    numbered = add_row_number(
        sources, [], [asc_nulls_last("source")], "number", largest_group=n_sources
    )
    return numbered.select("source", ((col("number") - 1) % 3 + 1).alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sampled word count per document for a corpus-sized mix, with at most three copies of each."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, rotating_weights(docs)).drop("budget")


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages to ``output_dir`` or a scratch directory, then read them back and return record metadata."""
    archive = Archive(spark, output_dir or scratch_path(spark))
    records = archive.read_records(archive.write(read_table(spark, data_dir, "pages")))
    payload_bytes = coalesce(length("payload"), "payload_bytes").alias("payload_bytes")
    return records.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each benchmark item found in each document."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def _load_training_labels(
    spark: SparkSession, data_dir: str, column: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col(column).alias("label"))
    )


def _classify_scores(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained with one of five label folds held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_quality_classifier(
        docs, _load_training_labels(spark, data_dir, "quality", held_out)
    )
    return _classify_scores(model.score(docs), held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a grammar model trained with one of four label folds held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_toxicity(
        docs, _load_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _classify_scores(model.score(docs), held_out)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag context overflows. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: fixed-pattern match counts, a digest of those matches, and all ``kind:start:end`` spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilaritySettings(shingle_words=4)
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove recurring lines from each document's text and count the dropped lines."""
    return drop_recurring_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules for its language and source."""
    results = evaluate_quality(read_table(spark, data_dir, "documents"))
    return results.withColumn("outlying", array_join("outlying", ","))
