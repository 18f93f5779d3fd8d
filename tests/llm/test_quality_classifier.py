"""Tests that the classifier generalises through subword features and its training sample respects the size limits."""

from pyspark.sql.functions import lit

from reelrank.llm.labelled import SampleLimits, labelled_sample
from reelrank.llm.quality_classifier import ClassifierSettings, fit_quality_classifier
from tests.llm.support import (
    documents,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import create_df

LABEL_SCHEMA = "doc_id bigint, label int"


def test_classifies_unseen_words_by_suffix_and_scores_edge_case_rows(spark):
    def make_text(seed: int, n_words: int = 20) -> str:
        return generate_text(seed, n_words).replace(" ", "ly " if seed % 2 else "zz ")

    labels = create_df(
        spark,
        [(n, n % 2) for n in range(60)] + [(0, 0), (60, None), (None, 1), (999, 1)],
        LABEL_SCHEMA,
    )
    edge_case_rows = [
        (200, None),
        (201, ""),
        (202, make_text(2, 200_000)),
        (203, make_text(3)),
        (203, make_text(3)),
        (None, make_text(5)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*map(make_text, range(100)), *edge_case_rows])
    )
    scores = collect_sorted(
        fit_quality_classifier(docs, labels, ClassifierSettings(min_steps=1000)).score(
            docs
        )
    )
    assert [round(score) for _, score in scores[60:100]] == [
        n % 2 for n in range(60, 100)
    ]
    (
        null_score,
        empty_score,
        long_score,
        original_score,
        duplicate_score,
        null_id_score,
    ) = (score for _, score in scores[100:])
    assert (
        0 <= null_score == empty_score <= 1
        and long_score < 0.5 < original_score == duplicate_score
        and null_id_score > 0.5
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, ["x" * 100] * 50)
    labels = docs.select("doc_id", lit(1).alias("label"))
    row_limited_sample = collect_sorted(
        labelled_sample(docs, labels, SampleLimits(rows=7, text_bytes=10**6))
    )
    assert len(row_limited_sample) == 7
    assert (
        collect_sorted(
            labelled_sample(
                docs.repartition(3), labels, SampleLimits(rows=40, text_bytes=799)
            )
        )
        == row_limited_sample
    )


def test_empty_tables(spark):
    model = fit_quality_classifier(
        documents(spark, []), create_df(spark, [], LABEL_SCHEMA)
    )
    assert model.score(documents(spark, [])).collect() == []
    assert collect_sorted(model.score(documents(spark, ["anything"]))) == [(0, 0.5)]
