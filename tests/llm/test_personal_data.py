"""Tests PII patterns against reference regexes, and the semi-Markov CRF against brute force and held-out sentences.

All names, numbers, addresses and keys here are synthetic test data.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import personal_data, span_features
from reelrank.llm.personal_data import (
    find_personal_data,
    fit_span_model,
    mask_personal_data,
)
from reelrank.llm.personal_examples import generate_synthetic_examples
from reelrank.llm.personal_patterns import pattern_spans
from reelrank.llm.semi_markov import SemiMarkovModel, expected_counts
from reelrank.llm.span_features import Tokens
from tests.llm.support import (
    documents,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"@@..-+ ()aé_0",
    "a.b",
    "x@y.z",
    "1.2",
    "255",
    "256",
    "0001",
    "4111111111111111",
    "+49 30",
    "123456",
]


def reference_spans(text: str) -> set[tuple[str, int, int]]:
    """Return the spans of the fixed PII patterns using conventional backtracking regexes."""

    def get_reversed_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)][::-1]

    def passes_luhn(value: str) -> bool:
        return (
            sum(get_reversed_digits(value)[::2])
            + sum(
                sum(divmod(2 * digit, 10)) for digit in get_reversed_digits(value)[1::2]
            )
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(get_reversed_digits(value)) <= 19
            and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(get_reversed_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return {
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    }


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4).map("".join))
def test_patterns_match_reference_regexes(text):
    assert sorted(pattern_spans(text)) == sorted(reference_spans(text))


def test_patterns_do_not_backtrack_over_long_runs():
    runs = ["a" * 10**6, "1" * 10**6, "1 " * 10**6, "a@" * 10**5, "9" * 9000 + ".1.1.1"]
    assert pattern_spans(" x ".join(runs)) == []


def test_decoding_and_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(6, 3, 2))
    adjacency = rng.normal(size=(2, 2))

    def iter_segmentations(min_start: int) -> Iterator[list[tuple]]:
        yield []
        for start, end_offset, kind in np.ndindex(scores.shape):
            if min_start <= start < 6 - end_offset:
                yield from (
                    [(start, end_offset + 1, kind), *rest]
                    for rest in iter_segmentations(start + end_offset + 1)
                )

    def get_adjacent_kinds(path: list[tuple]) -> list[tuple]:
        return [
            (left[2], right[2])
            for left, right in zip(path, path[1:])
            if left[0] + left[1] == right[0]
        ]

    def score_path(path: list[tuple]) -> float:
        return sum(
            scores[start, length - 1, kind] for start, length, kind in path
        ) + sum(adjacency[pair] for pair in get_adjacent_kinds(path))

    paths = list(iter_segmentations(0))
    path_weights = np.exp([score_path(path) for path in paths])
    marginals = np.zeros_like(scores)
    transitions = np.zeros_like(adjacency)
    for path, probability in zip(paths, path_weights / path_weights.sum()):
        for start, length, kind in path:
            marginals[start, length - 1, kind] += probability
        for pair in get_adjacent_kinds(path):
            transitions[pair] += probability
    actual_marginals, actual_transitions = expected_counts(scores[None], adjacency)
    assert actual_marginals[0] == pytest.approx(
        marginals
    ) and actual_transitions == pytest.approx(transitions)

    candidates = [(*path[0], score_path(path)) for path in paths if len(path) == 1]
    assert SemiMarkovModel(None, None, adjacency).best_path(candidates) == max(
        paths, key=score_path
    )


def test_masking_depends_on_context(spark):
    cases = {
        "Write to jo@mail.example.com or +1 (535) 555-5412.": "Write to [EMAIL] or [PHONE].",
        "Yesterday Dr. Ilse Marwood left 42 Quince Street for good.": "Yesterday Dr. [PERSON] left [ADDRESS] for good.",
        "I was born on 1984-03-12, it opened on 2001-05-06.": "I was born on [BIRTHDATE], it opened on 2001-05-06.",
        "Please call 555-013-2277, or try jo [at] example [dot] org": "Please call [TELEPHONE], or try [MAILBOX]",
        f'Set token = "{"3fa9" * 10}" after commit {"77c0" * 10}': f'Set token = "[SECRET]" after commit {"77c0" * 10}',
        "Licensed under the Apache License, Version 2.0": "Licensed under the Apache License, Version 2.0",
        "Parcel 4111111111111112 weighs 12.5 kg.": "Parcel 4111111111111112 weighs 12.5 kg.",
    }
    assert [
        text for _, text in collect_sorted(mask_personal_data(documents(spark, cases)))
    ] == list(cases.values())


def test_precision_and_recall_on_held_out_sentences(spark):
    examples = [
        (text, spans)
        for text, spans in generate_synthetic_examples(600, seed=7)
        if not pattern_spans(text)
    ]
    expected = {(n, *span) for n, (_, spans) in enumerate(examples) for span in spans}
    rows = find_personal_data(
        documents(spark, [text for text, _ in examples])
    ).collect()
    predicted = {(doc_id, *span) for doc_id, spans in rows for span in spans}
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_learns_new_entity_type_from_annotations(spark):
    rows = [
        (f"{word} B-{n:04} {generate_text(n, 3)}", n)
        for n in range(200)
        for word in ("badge", "model")
    ]
    annotated = [
        (text, [("badge", 6, 12)] if text.startswith("badge") else None)
        for text, _ in rows
    ] + [(None, None)]
    schema = (
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    model = fit_span_model(spark.createDataFrame(annotated, schema))
    masked = mask_personal_data(
        documents(spark, ["badge B-7777 was lost", "model B-7777 was sold"]), model
    )
    assert collect_sorted(masked) == [
        (0, "badge [BADGE] was lost"),
        (1, "model B-7777 was sold"),
    ]


def test_spans_far_from_any_digit_or_cue_are_learned_and_masked(spark):
    def make_example(n: int) -> tuple[str, list[tuple]]:
        name = generate_text(n, 2).title()
        street = f"{generate_text(n + 500, 1).title()} Street"
        text = f"{generate_text(n + 1000, 4)} {name} was born in Leeds and lives on {street} {generate_text(n + 1500, 3)}"
        spans = [
            ("person", text.index(name), len(name)),
            ("address", text.index(street), len(street)),
        ]
        return text, [(kind, start, start + length) for kind, start, length in spans]

    schema = (
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    model = fit_span_model(
        spark.createDataFrame(list(map(make_example, range(200))), schema)
    )
    template = f"{generate_text(1)} {{}} was born in Leeds and lives on {{}} {generate_text(2)}"
    masked = mask_personal_data(
        documents(spark, [template.format("Maria Lopez", "Baker Street")]), model
    )
    assert collect_sorted(masked) == [(0, template.format("[PERSON]", "[ADDRESS]"))]


def test_pruning_keeps_all_candidates_found_by_exhaustive_scoring():
    crf = personal_data.default_span_model().field
    tokens = Tokens(
        [
            f"{generate_text(n, n % 20)} {text}"
            for n, (text, _) in enumerate(generate_synthetic_examples(600, seed=3))
        ]
    )
    candidate_starts = np.concatenate(
        list(personal_data._iter_candidate_starts(crf, tokens))
    )
    expected = crf.promising(tokens.segments(tokens.openers(0, len(tokens))))
    assert expected and crf.promising(tokens.segments(candidate_starts)) == expected
    assert len(candidate_starts) < len(tokens) / 10


def test_plain_words_are_featurized_in_batch_and_match_per_token_features():
    characters = [chr(code) for code in range(0x500)]
    text = (
        " ".join(f"{c} \tA{c} {c}a x{c}y" for c in characters)
        + " Mr mr MR Señor Straße née at May"
    )
    tokens = span_features.SPACED_TOKEN.findall(text)
    batch_features = span_features._featurize_tokens(
        pa.array(tokens, pa.large_string())
    )
    assert batch_features.tolist() == [
        list(span_features._featurize_token(token)) for token in tokens
    ]

    span_features._featurize_token.cache_clear()
    Tokens([" ".join(f"W{'o' * n}rd w{'ö' * n}rd" for n in range(1, 100))])
    assert span_features._featurize_token.cache_info().misses < 5


def test_edge_case_rows(spark):
    long_text = "7, " * 5000 + generate_text(0, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "😀 1.2.3.4@a.bc"),
        (3, "😀 1.2.3.4@a.bc"),
        (4, long_text + " a@b.c"),
        (None, "none"),
    ]
    overlapping_spans = [("email", 2, 14), ("ip", 2, 9)]
    expected = [
        (1, []),
        (2, []),
        (3, overlapping_spans),
        (3, overlapping_spans),
        (4, [("email", len(long_text) + 1, len(long_text) + 6)]),
        (None, []),
    ]
    assert (
        collect_sorted(
            find_personal_data(with_conflicting_columns(documents(spark, rows)))
        )
        == expected
    )


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
