"""Test the corpus jobs on the sample tables against reference SQL, brute force and held-out labels."""

import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when
from tokenizers import Tokenizer

from reelrank.llm import jobs, jobs_sql
from reelrank.llm.__main__ import main
from reelrank.llm.corpus import read_table
from reelrank.llm.personal_patterns import PATTERN_KINDS
from reelrank.plans.staging import stage
from tests.llm.support import documents, collect_sorted
from tests.llm.test_near_duplicates import brute_force_groups
from tests.llm.test_personal_data import reference_spans
from tests.support import assert_same_rows, run_sql, sql_rows


@pytest.fixture(scope="module")
def texts(medium_dir) -> dict[int, str]:
    return dict(
        sql_rows("SELECT doc_id, text FROM documents ORDER BY doc_id", medium_dir)
    )


@pytest.fixture(scope="module")
def wordless_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("wordless")
    docs = documents(spark, [None, "", " \n"])
    docs.write.parquet(f"{data_dir}/documents.parquet")
    docs.selectExpr("doc_id AS item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    docs.selectExpr("doc_id", "0 AS quality", "1 AS toxic").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_source_mix_allocates_all_words_and_meets_targets_within_tolerance(
    spark, medium_dir
):
    mix_plan = stage(jobs.source_mix(spark, medium_dir))
    expected_sizes = run_sql(jobs_sql.DOCUMENT_AND_SOURCE_SIZES, medium_dir)
    assert_same_rows(mix_plan.select(expected_sizes.column_names), expected_sizes)
    sources = (
        mix_plan.groupBy("source", "source_size", "target")
        .agg(F.sum("taken"), F.max("size"))
        .collect()
    )
    assert sum(row.target for row in sources) == pytest.approx(
        sum(row.source_size for row in sources)
    )
    assert all(
        abs(sampled_size - target) <= max_doc_size / 2
        for _, _, target, sampled_size, max_doc_size in sources
    )


def test_archive_round_trip_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        jobs.archive_round_trip(spark, medium_dir),
        run_sql(jobs_sql.ARCHIVE_RECORDS, medium_dir),
    )


def test_quality_counts_match_reference_sql_and_verdicts_match_labels(
    spark, medium_dir
):
    verdicts = stage(jobs.quality_verdicts(spark, medium_dir))
    expected = run_sql(jobs_sql.QUALITY_COUNTS, medium_dir)
    assert_same_rows(verdicts.select(expected.column_names), expected)
    labelled_df = verdicts.filter("NOT base_failed").join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    assert (
        labelled_df.agg(
            avg((col("kept") == (col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.98
    )


def test_detects_all_verbatim_benchmark_items_with_few_extra_matches(spark, medium_dir):
    verbatim_sql = "SELECT doc_id, item_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
    verbatim_pairs = set(sql_rows(verbatim_sql, medium_dir))
    detected_pairs = {
        row[:2] for row in jobs.benchmark_leaks(spark, medium_dir).collect()
    }
    assert verbatim_pairs <= detected_pairs and len(detected_pairs) < 1.2 * len(
        verbatim_pairs
    )


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, job, label
):
    scores = stage(job(spark, medium_dir))
    labelled_df = scores.join(read_table(spark, medium_dir, "labels"), "doc_id")
    confusion_matrix = Counter(
        map(tuple, labelled_df.filter("held_out").select(label, "predicted").collect())
    )
    assert all(
        confusion_matrix[y, y] >= 3 * max(confusion_matrix[y, 1 - y], 1) for y in (0, 1)
    )

    flipped_label = when(col("held_out"), 1 - col(label)).otherwise(col(label))
    labelled_df.withColumn(label, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert_same_rows(job(spark, str(tmp_path)), scores)


def test_token_counts_match_tokenizers_library(spark, medium_dir, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )
    counts = map(
        len, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    )
    expected = [
        (doc_id, len(text.encode()), n, n > 1024)
        for (doc_id, text), n in zip(texts.items(), counts)
    ]
    assert collect_sorted(jobs.token_counts(spark, medium_dir)) == expected


def test_pii_digests_match_reference_patterns(spark, medium_dir, texts):
    report = collect_sorted(jobs.personal_data_report(spark, medium_dir))
    assert [row[0] for row in report] == list(texts)
    for doc_id, *counts, digest, reported_spans in report:
        spans = sorted(
            reference_spans(texts[doc_id]),
            key=lambda span: (span[1], PATTERN_KINDS.index(span[0])),
        )
        entries = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        ]
        assert digest == hashlib.sha256(",".join(entries).encode()).hexdigest()
        assert set(entries) <= set(reported_spans.split(","))
        assert not reported_spans or any(map(str.isdigit, texts[doc_id]))


def test_near_duplicate_groups_match_brute_force(spark, small_dir):
    expected = brute_force_groups(
        dict(sql_rows("SELECT doc_id, text FROM documents", small_dir)), 4
    )
    assert collect_sorted(jobs.near_duplicate_groups(spark, small_dir)) == expected


def test_boilerplate_removal_drops_frequent_lines_without_altering_remaining_lines(
    spark, medium_dir, texts
):
    cleaned = collect_sorted(jobs.texts_without_boilerplate(spark, medium_dir))
    assert [row[0] for row in cleaned] == list(texts)
    assert (
        max(
            Counter(
                line for _, text, _ in cleaned for line in set(text.splitlines())
            ).values()
        )
        < 5
    )
    for doc_id, text, n_dropped in cleaned:
        original_lines = iter(texts[doc_id].splitlines())
        assert all(line in original_lines for line in text.splitlines())
        assert len(text.splitlines()) + n_dropped == len(texts[doc_id].splitlines())


@pytest.mark.parametrize(
    "job",
    [
        jobs.source_mix,
        jobs.benchmark_leaks,
        jobs.quality_scores,
        jobs.token_counts,
        jobs.personal_data_report,
        jobs.toxicity_scores,
        jobs.near_duplicate_groups,
        jobs.texts_without_boilerplate,
        jobs.quality_verdicts,
    ],
)
def test_cli_handles_corpus_of_null_and_blank_documents(
    spark, wordless_dir, tmp_path, job
):
    main([job.__name__, wordless_dir, str(tmp_path / "result")])
    doc_ids = [
        row.doc_id for row in spark.read.parquet(str(tmp_path / "result")).collect()
    ]
    assert sorted(doc_ids) == ([] if job is jobs.benchmark_leaks else [0, 1, 2])
