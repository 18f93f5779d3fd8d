"""Tests for exact quality counts, quantile sketch error bounds and per-group outlier thresholds."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from reelrank.llm.quality_rules import COUNT_COLS, drop_low_quality, evaluate_quality
from reelrank.llm.quantile_sketch import RELATIVE_ERROR, merge, quantiles, sketch
from reelrank.plans.limits import SETTING_PREFIX
from tests.llm.support import (
    documents,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import create_df, physical_plan


def test_counts_match_hand_computed_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0, True),
        " \n \n": (0, 0, 0, 0, 0, True),
        "a b c x a b c": (7, 7, 0, 0, 6, True),
        "x x x x": (4, 4, 0, 0, 4, True),
        "<😀>\xa0#\n\n<😀>\xa0#\n<😀>\xa0# ": (3, 15, 9, 1, 0, True),
        " ".join(f"{n:02}" for n in range(49)): (49, 98, 0, 0, 0, True),
        " ".join(f"{n:02}" for n in [*range(39), *range(13)]): (
            52,
            104,
            0,
            0,
            26,
            False,
        ),
        " ".join(f"{n:02}" for n in [*range(38), *range(13)]): (
            51,
            102,
            0,
            0,
            26,
            True,
        ),
        "a b " * 100_000: (200_000, 200_000, 0, 0, 200_000, True),
    }
    results = evaluate_quality(documents(spark, cases)).select(
        "doc_id", *COUNT_COLS, "base_failed"
    )
    assert [row[1:] for row in collect_sorted(results)] == list(cases.values())


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 4000), np.zeros(1000))
    df = create_df(
        spark,
        [(n % 7, "all", x) for n, x in enumerate(values)],
        "part int, whole string, x double",
    )
    probabilities = {"q1": 0.1, "q5": 0.5, "q9": 0.99}
    actual = quantiles(
        merge(sketch(df, ["whole", "part"], col("x")), ["whole"]),
        ["whole"],
        probabilities,
    ).first()
    expected = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert actual.n == 5000 and actual[2:] == pytest.approx(
        expected, rel=RELATIVE_ERROR
    )


def test_outlier_thresholds_are_computed_per_group(either_spark):
    def make_code_text(seed: int) -> str:
        return generate_text(seed).replace(" ", "# ")

    def make_long_word_text(seed: int) -> str:
        return generate_text(seed).replace(" ", "ungen ")

    rows = [(n, generate_text(n), "en", "news") for n in range(150)] + [
        (n, make_code_text(n), "en", None) for n in range(150, 185)
    ]
    rows += [(n, make_long_word_text(n), None, "news") for n in range(185, 220)]
    passing = [
        (300, make_long_word_text(300), None, "tiny"),
        (301, generate_text(301), "rare", "tiny"),
        (None, generate_text(302), "en", "news"),
    ]
    failing = [
        (400, make_code_text(400), "en", "news"),
        (400, make_code_text(400), "en", "news"),
        (401, make_long_word_text(401), "en", "tiny"),
    ]
    failing += [
        (402, make_code_text(402), "rare", "tiny"),
        (None, None, "en", "news"),
        (403, "", "en", "news"),
    ]
    docs = with_conflicting_columns(documents(either_spark, rows + passing + failing))
    filtered = drop_low_quality(docs)
    assert filtered.columns == docs.columns
    assert (
        collect_sorted(filtered.select("doc_id", "text", "lang", "source"))
        == rows + passing
    )


def test_text_is_not_shuffled_when_rejected_documents_exceed_broadcast_limit(spark):
    session = spark.newSession()
    session.conf.set(SETTING_PREFIX + "broadcast_bytes", 1000)
    filtered = drop_low_quality(
        documents(session, [generate_text(n, 10 + n % 2 * 70) for n in range(400)])
    )
    assert not any(
        node in physical_plan(filtered)
        for node in ("Python", "Arrow", "hashpartitioning")
    )
    assert collect_sorted(filtered.select("doc_id")) == [(n,) for n in range(1, 400, 2)]


def test_empty_table(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
