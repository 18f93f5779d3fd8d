"""Tests near-duplicate groups against an all-pairs comparison, and sketches against their theoretical accuracy."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import near_duplicates
from reelrank.llm.components import connected_components
from reelrank.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    duplicate_groups,
)
from reelrank.llm.overlap_bounds import find_candidate_endpoints
from reelrank.llm.set_sketches import intersection_sizes, similarity_sketches
from reelrank.llm.text_arrays import string_hashes
from tests.llm.support import (
    documents,
    replace_words,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import create_df


def brute_force_groups(texts: dict[int, str | None], n: int) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id, kept)`` rows by comparing the shingles of all document pairs."""
    shingles, groups = {}, {doc_id: {doc_id} for doc_id in texts}
    for doc_id, text in texts.items():
        words = re.findall(rb"\S+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[start : start + n])
            for start in range(max(len(words) - n + 1, bool(words)))
        }
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= 80 * (len(a) + len(b) - overlap):
            groups |= dict.fromkeys(
                groups[id_a] | groups[id_b], groups[id_a] | groups[id_b]
            )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in sorted(texts)
    ]


def test_groups_match_brute_force_when_buckets_span_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)
    rng = random.Random(0)
    chain = [
        replace_words(generate_text(1, 200), *range(0, 15 * n, 5)) for n in range(13)
    ]
    near_threshold = [
        replace_words(generate_text(2, 150), *rng.sample(range(150), rng.randint(2, 4)))
        for _ in range(150)
    ]
    at_and_below_threshold = [
        generate_text(3, 43),
        generate_text(3, 53),
        generate_text(4, 42),
        generate_text(4, 52),
    ]
    texts = (
        chain
        + near_threshold
        + at_and_below_threshold
        + [generate_text(5)] * 60
        + [generate_text(n) for n in range(10, 40)]
    )
    texts += [
        "A b",
        "a\tB",
        "b a",
        "Ä b",
        "ä b",
        "a b c",
        "x " * 50,
        "x x x x",
        "x x x",
    ]
    texts = dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    expected = brute_force_groups(texts, 4)
    assert (
        collect_sorted(
            duplicate_groups(
                documents(spark, texts.items()), SimilaritySettings(shingle_words=4)
            )
        )
        == expected
    )


def test_shared_passage_causes_no_pair_explosion_or_missed_duplicates(
    spark, monkeypatch
):
    tiles = []
    original_remaining_tiles = near_duplicates._remaining_tiles

    def spy_remaining_tiles(*tables):
        tiles.append(original_remaining_tiles(*tables))
        return tiles[-1]

    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 4)
    monkeypatch.setattr(near_duplicates, "_remaining_tiles", spy_remaining_tiles)
    non_duplicates = [
        f"{generate_text(1, 170)} {generate_text(n, 25 + n % 40)}"
        for n in range(100, 400)
    ]
    connected_via_passage = [
        f"{generate_text(2, 170)} {generate_text(n, 25 + n % 25)}"
        for n in range(400, 500)
    ] + [generate_text(2, 170)]
    two_groups = [
        f"{generate_text(3, 150)} {generate_text(4 + n % 2, 45)} {n}"
        for n in range(200)
    ]
    texts = dict(enumerate(non_duplicates + connected_via_passage + two_groups))
    assert collect_sorted(
        duplicate_groups(documents(spark, texts.items()))
    ) == brute_force_groups(texts, 5)
    [(n_pairs,)] = tiles[0].selectExpr("sum(size(left) * size(right))").collect()
    assert n_pairs < len(texts) * SimilaritySettings.n_bands


def test_overlap_bounds_at_thresholds(either_spark):
    def make_text(unique_prefix: str, n_shared: int) -> str:
        return " ".join(f"{unique_prefix * (n >= n_shared)}{n}" for n in range(45))

    rows = [
        (1, 1, make_text("a", 40)),
        (2, 2, make_text("b", 40)),
        (3, 3, make_text("c", 39)),
        (4, 4, make_text("d", 36)),
    ]
    rows += [(5, 5, make_text("e", 35)), (6, 5, make_text("e", 35)), (7, 7, None)]
    texts = create_df(either_spark, rows, "doc_id bigint, group bigint, text string")
    assert collect_sorted(find_candidate_endpoints(texts, 1, 80)) == [
        (1, False),
        (2, False),
        (3, True),
        (4, True),
    ]


def test_edge_case_rows(splitting_spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (None, "a b"),
        (5, "a b"),
        (5, "a b"),
        (6, "A B"),
    ]
    docs = with_conflicting_columns(
        documents(
            splitting_spark,
            [*rows, (8, long_text), (7, replace_words(long_text, 5000))],
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated.select("doc_id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
        (7,),
        (None,),
    ]


def test_empty_table(spark):
    assert duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_of_long_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(500, 700)),
        (800, 800),
    ]
    expected = {node: 0 for node in range(1, 200)} | {
        node: 500 for node in [*range(501, 700), 1000]
    }
    assert (
        dict(
            connected_components(
                create_df(spark, edges, "a bigint, b bigint")
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_sketches_estimate_jaccard_similarity(size):
    elements = np.random.default_rng(size).integers(
        2**64, size=(300, size), dtype=np.uint64
    )
    full_sketches = similarity_sketches(elements.ravel(), np.full(300, size), 160)
    subset_sketches = similarity_sketches(
        elements[:, size // 5 :].ravel(), np.full(300, size - size // 5), 160
    )
    estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.8, abs=0.01)
        and estimates.std() < 1.15 * (0.8 * 0.2 / 160) ** 0.5
    )
    assert (
        similarity_sketches(elements[7], np.array([size]), 160) == full_sketches[7]
    ).all()


def test_single_element_fills_every_bin():
    sketch_a, sketch_b = similarity_sketches(
        np.array([1, 2], np.uint64), np.array([1, 1]), 160
    )
    assert not (sketch_a == sketch_b).any()


def test_intersection_sizes_of_sets_spanning_multiple_matrix_products():
    sets = [np.arange(0, 30_000, step, dtype=np.uint64) for step in (2, 3, 5)]
    assert intersection_sizes(sets[:2], sets[1:]).tolist() == [
        [5000, 3000],
        [10_000, 2000],
    ]


def test_string_hashes_are_sensitive_to_suffix_and_order():
    strings = [
        "",
        "\0",
        "a",
        "a\0",
        "a" * 8,
        "a" * 9,
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
    ]
    strings += ["a" * 999 + "b", "a" * 1000]
    hashes = string_hashes(pa.array(strings))
    assert (
        len(set(hashes)) == len(strings)
        and (string_hashes(pa.array(strings[::-1])[2:]) == hashes[::-1][2:]).all()
    )
