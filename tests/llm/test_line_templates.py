"""Tests that lines matching a recurring template are dropped and all other lines are unchanged."""

import pytest

from reelrank.llm import line_templates
from reelrank.llm.line_templates import (
    TreeSettings,
    drop_recurring_lines,
    find_boilerplate,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import physical_plan

NAMES = "ann bob cy dee eve flo".split()


def test_generalises_variable_fields_and_separates_templates_in_same_leaf(spark):
    pages = [
        [
            f"Posted by {name} in the general forum today",
            generate_text(n),
            f"Posted by our  staff writer {name} for subscribers",
            f"Page {n} of {n + 7}",
            f"{n}.5 {n * 3}",
            "seen in four pages" if n < 4 else "twice in one page\ntwice in one page",
            generate_text(99, 60),
        ]
        for n, name in enumerate(NAMES)
    ]
    docs = documents(spark, ["\n".join(page) for page in pages])
    assert set(
        collect_sorted(find_boilerplate(docs).templates.drop("template_id"))
    ) == {
        ("Page <*> of <*>", 6, 0),
        ("Posted by <*> in the general forum today", 6, 0),
        ("Posted by our staff writer <*> for subscribers", 6, 0),
        (generate_text(99, 60), 6, 0),
    }
    cleaned = drop_recurring_lines(docs, TreeSettings(keep_first=False))
    expected = [
        (n, "\n".join([page[1], page[4], page[5]]), 4) for n, page in enumerate(pages)
    ]
    assert (
        collect_sorted(cleaned.select("doc_id", "text", "n_dropped_lines")) == expected
    )
    assert not any(
        node in physical_plan(cleaned)
        for node in ("Python", "Arrow", "hashpartitioning")
    )


@pytest.mark.parametrize("small_passes", [False, True])
def test_finds_template_despite_more_frequent_lines_in_same_branches(
    spark, monkeypatch, small_passes
):
    if small_passes:
        monkeypatch.setattr(line_templates, "LINES_PER_PASS", 1)
    # The bylines are synthetic test data.
    lines = [
        f"Posted by {name} in the {generate_text(n, 1)} forum"
        for n, name in enumerate(NAMES)
    ]
    lines += ["Posted by staff in the news room"] * 9 + [
        "Posted by guests in the sports hall"
    ] * 7
    boilerplate = find_boilerplate(
        documents(spark, [*lines, "Posted by nobody in the small hours"])
    )
    assert collect_sorted(boilerplate.templates.drop("template_id")) == [
        ("Posted by <*> in the <*> forum", 6, 0),
        ("Posted by guests in the sports hall", 7, 15),
        ("Posted by staff in the news room", 9, 6),
    ]
    assert collect_sorted(boilerplate.dropped.select("key.doc_id")) == [
        (n,) for n in range(22) if n not in (0, 6, 15)
    ]


def test_lines_over_fifty_tokens_count_as_recurring_in_two_documents(spark):
    passage = generate_text(100, 51)
    line = generate_text(101, 50)
    repeated_line = f"{generate_text(102)}\n{generate_text(102)}"
    texts = [
        f"{generate_text(n)}\n{shared}"
        for n, shared in enumerate([passage] * 2 + [line] * 4 + [repeated_line])
    ]
    cleaned = drop_recurring_lines(documents(spark, texts)).select("doc_id", "text")
    assert collect_sorted(cleaned) == list(
        enumerate([texts[0], generate_text(1), *texts[2:]])
    )


def test_lines_are_staged_as_strings_not_token_arrays(spark, monkeypatch):
    schemas, original_stage = [], line_templates.stage
    monkeypatch.setattr(
        line_templates,
        "stage",
        lambda df: schemas.append(df.schema.simpleString()) or original_stage(df),
    )
    boilerplate = find_boilerplate(
        documents(spark, [f"Posted by {name} in the general forum" for name in NAMES])
    )
    assert collect_sorted(boilerplate.templates.select("template")) == [
        ("Posted by <*> in the general forum",)
    ]
    assert schemas and not any("array<string>" in schema for schema in schemas)


def test_edge_case_rows(either_spark):
    body = "\n".join(generate_text(n, 6) for n in range(5000))
    rows = [
        (None, "footer"),
        (1, None),
        (2, ""),
        (3, "footer\r\n\n \nown\r"),
        (4, " footer"),
        (4, " footer"),
    ]
    rows += [
        (5, body + "\nfooter" * 5000),
        (6, "footer\n"),
        *[(7, "one document, many rows")] * 6,
    ]
    cleaned = drop_recurring_lines(
        with_conflicting_columns(documents(either_spark, rows))
    )
    assert collect_sorted(
        cleaned.select("doc_id", "text", "n_dropped_lines", *CONFLICTING_COLUMNS)
    ) == [
        (*row, *CONFLICTING_COLUMNS)
        for row in [
            (1, None, 0),
            (2, "", 0),
            (3, "\n \nown\r", 1),
            (4, "", 1),
            (4, "", 1),
            (5, body, 5000),
            (6, "", 1),
        ]
        + [(7, "one document, many rows", 0)] * 6
        + [(None, "footer", 0)]
    ]


def test_empty_table(spark):
    assert drop_recurring_lines(documents(spark, [])).collect() == []
