"""Test SimHash fingerprints and the Hamming index against brute force, and detection of injected benchmark items."""

import numpy as np
import pytest

from reelrank.llm.corpus import SCHEMAS
from reelrank.llm.decontamination import LeakSettings, drop_contaminated, find_leaks
from reelrank.llm.simhash import HammingIndex, SlidingFingerprints
from tests.llm.support import (
    documents,
    replace_words,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import create_df, physical_plan


def benchmark(spark, items):
    return create_df(spark, list(items), SCHEMAS["benchmark"])


@pytest.mark.parametrize(("size", "stride"), [(1, 1), (14, 2), (255, 3), (600, 32)])
def test_sliding_fingerprints_match_bitwise_majority(size, stride):
    features = np.random.default_rng(0).integers(2**64, size=1500, dtype=np.uint64)
    bits = features[:, None] >> np.arange(64, dtype=np.uint64) & 1
    majorities = (
        2 * bits[start : start + size].sum(axis=0) > size
        for start in range(0, 1501 - size, stride)
    )
    expected = [
        sum(1 << int(bit) for bit in np.flatnonzero(majority))
        for majority in majorities
    ]
    assert (
        SlidingFingerprints(features, size).windows(size, stride).tolist() == expected
    )


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=300, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % 14]) for n in range(3000)
    ]
    queries = np.tile(fingerprints, 10) ^ np.array(flip_masks, np.uint64)
    expected = set(
        map(
            tuple,
            np.argwhere(
                np.bitwise_count(queries[:, None] ^ fingerprints) <= radius
            ).tolist(),
        )
    )
    assert expected and HammingIndex(fingerprints, radius).search(queries) == expected


def test_detects_verbatim_items_across_lengths_offsets_and_shards(spark):
    items = {n: generate_text(n, n) for n in [*range(5, 140), 700, 3000]}
    docs = [
        (
            n,
            f"{generate_text(-n - 5000, n % 37)} {item} {generate_text(n + 9000, n % 3)}",
        )
        for n, item in items.items()
    ]
    docs = documents(
        spark, docs + [(-n, generate_text(n + 20_000, 500)) for n in range(1, 50)]
    )
    for settings in (LeakSettings(), LeakSettings(shard_words=5000)):
        leaks = find_leaks(docs, benchmark(spark, items.items()), settings)
        assert collect_sorted(leaks.drop("first_word")) == [(n, n, 1.0) for n in items]


def test_detects_lightly_edited_items_but_not_half_items(spark):
    items = {n: generate_text(n, 60) for n in range(100)}
    docs = [
        (
            n,
            f"{generate_text(n + 100, n)} {replace_words(item, 30)} {generate_text(n + 200)}",
        )
        for n, item in items.items()
    ]
    docs += [
        (n + 100, f"{item[: len(item) // 2]} {generate_text(n + 300)}")
        for n, item in items.items()
    ]
    leaks = find_leaks(
        documents(spark, docs), benchmark(spark, items.items())
    ).collect()
    assert len(leaks) >= 95
    assert all(
        row.doc_id == row.item_id and row.similarity == pytest.approx(51 / 56)
        for row in leaks
    )


def test_verifies_documents_shorter_than_item_window(spark):
    items = {n: generate_text(n, n).split() for n in (14, 32, 64, 320)}
    rows = [
        (n, " ".join(part))
        for n, words in items.items()
        for part in (words[: -n // 16], words[-(-n // 16) :])
    ]
    half_items = [(-n, " ".join(words[: n // 2])) for n, words in items.items()]
    docs = documents(
        spark, [*rows[:4], (0, generate_text(0, 40_000)), *rows[4:], *half_items]
    ).coalesce(1)
    benchmark_df = benchmark(
        spark, [(n, " ".join(words)) for n, words in items.items()]
    )
    expected = [
        (n, n, pytest.approx((len(text.split()) - 4) / (n - 4)), 0) for n, text in rows
    ]
    assert collect_sorted(find_leaks(docs, benchmark_df)) == expected
    assert collect_sorted(drop_contaminated(docs, benchmark_df)) == collect_sorted(
        docs.filter("doc_id <= 0")
    )


def test_downweights_text_shared_by_all_items(spark):
    preamble = generate_text(0, 100)
    items = [(n, f"{preamble} {generate_text(n, 12)}") for n in range(1, 60)]
    docs = documents(spark, [f"{preamble} {generate_text(99, 12)}", items[7][1]])
    assert collect_sorted(
        find_leaks(docs, benchmark(spark, items)).select("doc_id", "item_id")
    ) == [(1, 8)]


def test_handles_edge_case_rows(either_spark):
    item = "Die Straße führt über sieben Brücken nach Hause"
    items = benchmark(
        either_spark,
        [
            (1, item),
            (1, item),
            (2, None),
            (3, ""),
            (4, "nach Hause"),
            (None, generate_text(5, 20)),
        ],
    )
    reformatted = item.upper().replace(" ", " —\n")
    rows = [
        (1, None),
        (2, ""),
        (3, reformatted),
        (3, reformatted),
        (None, generate_text(5, 20)),
        (None, "nach Hause"),
    ]
    docs = with_conflicting_columns(
        documents(either_spark, [*rows, (4, f"{generate_text(6, 100_000)} {item}")])
    )
    assert collect_sorted(find_leaks(docs, items)) == [
        (3, 1, 1, 0),
        (3, 1, 1, 0),
        (4, 1, 1, 100_000),
        (None, None, 1, 0),
    ]
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert collect_sorted(clean_df.select("doc_id", "text")) == [
        (1, None),
        (2, ""),
        (None, "nach Hause"),
    ]


@pytest.mark.parametrize("shard_words", [150, 1000])
def test_keeps_clean_rows_and_avoids_shuffle_for_single_shard(
    splitting_spark, shard_words
):
    items = benchmark(splitting_spark, [(n, generate_text(n, 30)) for n in range(10)])
    docs = documents(
        splitting_spark,
        [f"{generate_text(n + 100)} {generate_text(n, 30)}" for n in range(20)],
    )
    clean_df = drop_contaminated(docs, items, LeakSettings(shard_words=shard_words))
    assert ("Exchange" in physical_plan(clean_df)) == (shard_words < 300)
    assert collect_sorted(clean_df) == collect_sorted(docs.filter("doc_id >= 10"))


def test_handles_empty_tables(spark):
    assert (
        find_leaks(
            documents(spark, []), benchmark(spark, [(1, generate_text(1))])
        ).collect()
        == []
    )
    assert (
        find_leaks(documents(spark, [generate_text(1)]), benchmark(spark, [])).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [generate_text(1), None]), benchmark(spark, [])
        ).count()
        == 2
    )
