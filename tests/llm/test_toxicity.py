"""Tests that toxicity is scored per clause rather than per word. The abusive sentences are synthetic test data."""

import math
import random

from reelrank.llm.toxicity import SEED_INSULTS, ToxicityModel, fit_toxicity
from reelrank.llm.transducers import Transducer
from tests.llm.support import (
    documents,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import create_df

LABEL_SCHEMA = "doc_id bigint, label int"
TOXIC_TEXTS = [
    "You are an idiot.",
    "What an IDIOT",
    "I’ll kill you!",
    "You are not stupid, you are a moron.",
    'She said "hello". You idiot.',
    "I do not know why anyone would hire such an idiot as you.",
    "Ich werde dich töten.",
    '"An open quotation\nYou idiot',
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "He called me an idiot.",
    'The note read "Go away. You idiot" and was unsigned.',
    "I will never hurt you.",
    "They said they will kill you.",
    "This command will kill the process.",
    "Did the fall hurt you?",
    "Tu n'es pas un imbécile.",
]


def test_score_accounts_for_negation_quotation_intent_and_target(spark):
    scored = collect_sorted(
        ToxicityModel(SEED_INSULTS).score(
            documents(spark, TOXIC_TEXTS + NON_TOXIC_TEXTS)
        )
    )
    assert [score >= 0.3 for _, score, _ in scored] == [True] * len(TOXIC_TEXTS) + [
        False
    ] * len(NON_TOXIC_TEXTS)
    assert scored[0][1] > scored[1][1]
    assert [tuple(clause) for clause in scored[0][2] + scored[2][2]] == [
        ("insult", 3, 0.8),
        ("threat", 2, 0.95),
    ]


def test_learns_toxic_stems_without_overfitting_to_duplicated_document(spark):
    toxic_texts = [
        f"{generate_text(n, 20)} zorg{generate_text(n, 1)}. {generate_text(n + 50, 20)} zorg{generate_text(n + 50, 1)}"
        for n in range(30)
    ]
    texts = (
        toxic_texts
        + [toxic_texts[0]] * 30
        + [generate_text(n, 40) for n in range(100, 300)]
    )
    model = fit_toxicity(
        documents(spark, texts),
        create_df(spark, [(n, int(n < 60)) for n in range(len(texts))], LABEL_SCHEMA),
    )
    assert model.insults.keys() - SEED_INSULTS.keys() == {"zorg*"}
    held_out_scores = model.score(
        documents(spark, ["such a zorgling", "not a zorgling", generate_text(0, 20)])
    )
    assert [score >= 0.3 for _, score, _ in collect_sorted(held_out_scores)] == [
        True,
        False,
        False,
    ]


def test_composition_matches_running_transducers_sequentially():
    rng = random.Random(0)

    def make_random_transducer() -> Transducer:
        return Transducer(
            [
                [(rng.randrange(5), rng.randrange(4), rng.random()) for _ in range(4)]
                for _ in range(5)
            ]
        )

    def run(transducer: Transducer, symbols: list[int]) -> tuple[list[int], float]:
        steps = [(0, None, 1.0)]
        for symbol in symbols:
            steps.append(transducer.arcs[steps[-1][0]][symbol])
        return [output for _, output, _ in steps[1:]], math.prod(
            weight for *_, weight in steps
        )

    first = make_random_transducer()
    second = make_random_transducer()
    symbols = rng.choices(range(4), k=50)
    intermediate, first_weight = run(first, symbols)
    expected, second_weight = run(second, intermediate)
    actual, weight = run(first.then(second), symbols)
    assert actual == expected and math.isclose(weight, first_weight * second_weight)


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "moron"),
        (3, "moron"),
        (4, generate_text(0, 200_000) + ". You idiot"),
        (None, "fine"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    model = fit_toxicity(
        docs,
        create_df(spark, [(1, 1), (2, 0), (3, 1), (3, None), (None, 1)], LABEL_SCHEMA),
    )
    scores = [score for _, score, _ in collect_sorted(model.score(docs))]
    assert [score >= 0.3 for score in scores] == [
        False,
        False,
        True,
        True,
        True,
        False,
    ] and scores[0] == scores[1] > 0


def test_empty_tables(spark):
    assert (
        fit_toxicity(documents(spark, []), create_df(spark, [], LABEL_SCHEMA))
        .score(documents(spark, []))
        .collect()
        == []
    )
