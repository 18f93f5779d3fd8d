"""Tests hash-threshold mixing against a per-source sort, and targets against hand-computed budget allocations."""

from collections import Counter

from pyspark.sql.functions import lit

from reelrank.llm import mixing
from reelrank.llm.jobs import rotating_weights
from reelrank.llm.mixing import mix_sources, plan_mix
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import group_by_first_column, physical_plan


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 100, "c": 890}
    docs = documents(
        spark,
        [
            (doc_id, "w " * size, "en", source)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
    )
    # "a" exceeds its cap first, at 500 words. Redistribution then raises "b" from 250 to 485, also above its cap.
    plan = plan_mix(docs, {"a": 2, "b": 1, "c": 1, "absent": 9})
    assert collect_sorted(plan.select("source", "target", "taken")) == [
        ("a", 30, 30),
        ("b", 300, 300),
        ("c", 670, 890),
    ]


def test_thresholds_select_prefix_closest_to_target_and_samples_nest_across_budgets(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "BITS_PER_HISTOGRAM", 4)
    docs = documents(
        spark,
        [
            (n, "w " * (n % 17), "en", "hot" if n % 3 else f"s{n % 2}")
            for n in range(900)
        ],
    )
    positions = dict(docs.select("doc_id", mixing._hash_position(42)).collect())
    plan = plan_mix(
        docs.repartition(5), {"hot": 1, "s0": 2, "s1": 1}, budgets=[0.3, 0.9]
    ).collect()

    for (_, _, target), rows in group_by_first_column(
        ((row.source, row.budget, row.target), row) for row in plan
    ).items():
        sorted_rows = sorted(
            (row for (row,) in rows), key=lambda row: positions[row.doc_id]
        )
        prefix_sums = [0]
        for row in sorted_rows * 3:
            prefix_sums.append(prefix_sums[-1] + row.size)
        assert abs(sum(row.taken for row in sorted_rows) - target) == min(
            abs(total - target) for total in prefix_sums
        )
        assert [row.copies for row in sorted_rows] == sorted(
            (row.copies for row in sorted_rows), reverse=True
        )
    copies = {(row.doc_id, row.budget): row.copies for row in plan}
    assert all(copies[doc_id, 0.3] <= copies[doc_id, 0.9] <= 3 for doc_id in positions)

    mix = mix_sources(docs, {"hot": 1, "s0": 2, "s1": 1}, budget=0.9)
    assert Counter(row.doc_id for row in mix.collect()) == Counter(
        {n: copies[n, 0.9] for n in positions}
    )
    assert not any(
        node in physical_plan(mix)
        for node in ("Python", "Arrow", "Sort", "hashpartitioning")
    )


def test_weights_rotate_in_code_point_order_with_null_last(either_spark):
    docs = documents(
        either_spark,
        [(0, "", "en", source) for source in (None, "b", "😀", "B", "￮", "b")],
    )
    assert dict(rotating_weights(docs).collect()) == {
        "B": 1,
        "b": 2,
        "￮": 3,
        "😀": 1,
        None: 2,
    }


def test_edge_case_rows(either_spark):
    rows = [
        (1, None, None, None),
        (2, "a\x0bb\xa0c", "en", None),
        (None, "x y", "en", "unweighted"),
    ]
    rows += [(3, "w " * 100_000, "en", "big")] * 2 + [(4, "", "en", "wordless")]
    docs = with_conflicting_columns(documents(either_spark, rows))
    weights = {None: 1, "big": 1, "wordless": 1}
    assert collect_sorted(
        plan_mix(docs, weights).select("doc_id", "size", "target", "taken")
    ) == [
        (1, 0, 6, 0),
        (2, 2, 6, 6),
        *[(3, 100_000, 199_998, 100_000)] * 2,
        (4, 0, 0, 0),
        (None, 2, 0, 0),
    ]
    mix = mix_sources(docs.withColumn("copy", lit("old")), weights)
    assert collect_sorted(
        mix.filter("doc_id = 2").select("copy", *CONFLICTING_COLUMNS)
    ) == [(n, *CONFLICTING_COLUMNS) for n in (1, 2, 3)]


def test_empty_table(spark):
    assert plan_mix(documents(spark, []), {}).collect() == []
