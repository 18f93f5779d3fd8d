"""Detect and mask personal data (PII).

Regex patterns detect email addresses, IP addresses, card numbers and international phone numbers. In the remaining
text, a semi-Markov conditional random field (CRF) detects entities that have no fixed format or depend on context: a
date is personal only as a date of birth, and a long hexadecimal number only as a key. The CRF processes every token and
prunes only the segments that its own weights rule out.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from reelrank.llm.personal_examples import generate_synthetic_examples
from reelrank.llm.personal_patterns import PATTERN_KINDS, Span, pattern_spans
from reelrank.llm.semi_markov import SemiMarkovModel, fit_semi_markov
from reelrank.llm.span_features import Tokens
from reelrank.llm.text_arrays import map_texts, sanitized_text

N_SYNTHETIC_EXAMPLES = 2000
TOKENS_PER_BATCH = 2048
TOKENS_PER_BOUND = 2**18
# Bounds and scores sum the same weights in different orders. This tolerance far exceeds the resulting rounding error.
ROUNDING_TOLERANCE = 0.01
SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SpanModel:
    """A fitted CRF and the names of the entity kinds it predicts."""

    kinds: list[str]
    field: SemiMarkovModel


def fit_span_model(
    annotated: DataFrame, max_rows: int = 2_000, seed: int = 42
) -> SpanModel:
    """Fit a model on at most ``max_rows`` rows of ``(text, spans)``, with spans in the ``find_personal_data`` format.

    A span at any position is used for training if it covers up to ``MAX_SPAN_TOKENS`` whole tokens on one line and
    overlaps no regex match. Sampled texts are never truncated, so memory grows with their total length.
    """
    rows = annotated.select(sanitized_text(), "spans")
    sample = rows.orderBy(xxhash64(lit(seed), "text", "spans")).limit(max_rows)
    return _fit(
        [
            (text, [tuple(span) for span in spans or []])
            for text, spans in sample.collect()
        ],
        seed,
    )


@cache
def default_span_model() -> SpanModel:
    """Return the model for the entity kinds in ``personal_examples``, fitted on synthetic sentences on first use."""
    return _fit(generate_synthetic_examples(N_SYNTHETIC_EXAMPLES))


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return ``(doc_id, spans)`` per row of ``docs``; a span is ``(kind, start, end)`` in code points, end exclusive.

    Spans are sorted by start, then by ``PATTERN_KINDS`` order. Regex spans may overlap each other, while model spans
    never overlap any span. A null or empty text has no spans, null ids are passed through, and duplicate rows are
    preserved. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    find = partial(_find_spans, model or default_span_model())
    schema = "spans array<struct<kind: string, start: bigint, end: bigint>>"
    return map_texts(
        docs, lambda texts: {"spans": pa.array(find(texts), SPANS_ARROW_TYPE)}, schema
    )


def mask_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return ``(doc_id, text)`` with each span from ``find_personal_data`` replaced by its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. A null text becomes an empty string.
    """
    find = partial(_find_spans, model or default_span_model())
    return map_texts(
        docs,
        lambda texts: {"text": list(map(_mask_spans, texts.to_pylist(), find(texts)))},
        "text string",
    )


def _iter_gaps(
    text: str, spans: Iterable[Span]
) -> Iterator[tuple[int, int, str | None]]:
    """Yield the start and end of each range outside the spans, with the kind of the span that follows it."""
    position = 0
    for kind, start, end in spans:
        if start >= position:
            yield position, start, kind
        position = max(position, end)
    yield position, len(text), None


def _mask_spans(text: str, spans: list[Span]) -> str:
    return "".join(
        text[start:end] + (f"[{kind.upper()}]" if kind else "")
        for start, end, kind in _iter_gaps(text, spans)
    )


def _sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(
        spans, key=lambda span: (span[1], [*PATTERN_KINDS, span[0]].index(span[0]))
    )


def _iter_passages(text: str, excluded_spans: list[Span]) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, passage)`` for each non-empty part of the text outside ``excluded_spans``."""
    return (
        (start, text[start:end])
        for start, end, _ in _iter_gaps(text, excluded_spans)
        if start < end
    )


def _iter_candidate_starts(
    crf: SemiMarkovModel, tokens: Tokens
) -> Iterator[np.ndarray]:
    """Yield batches of start tokens where a segment of any kind reaches the CRF's score threshold.

    The best score at a token is its opening score plus its best body score. Bodies depend only on token shapes, which
    repeat so often in prose that scoring each distinct shape sequence once saves most of the work.
    """

    def iter_batches(starts: np.ndarray) -> Iterator[np.ndarray]:
        return (
            starts[offset : offset + TOKENS_PER_BATCH]
            for offset in range(0, len(starts), TOKENS_PER_BATCH)
        )

    def max_body_scores(starts: np.ndarray) -> np.ndarray:
        bodies = tokens.bodies(starts)
        return np.maximum.reduceat(
            crf.scores(bodies.features), np.flatnonzero(bodies.lengths == 1)
        )

    for offset in range(0, len(tokens), TOKENS_PER_BOUND):
        starts = tokens.openers(offset, offset + TOKENS_PER_BOUND)
        if len(starts):
            _, unique_idx, inverse_idx = np.unique(
                tokens.body_keys(starts), return_index=True, return_inverse=True
            )
            bounds = np.concatenate(
                list(map(max_body_scores, iter_batches(starts[unique_idx])))
            )[inverse_idx]
            bounds += crf.scores(tokens.openings(starts))
            yield from iter_batches(
                starts[(bounds > crf.floor - ROUNDING_TOLERANCE).any(axis=1)]
            )


def _find_spans(model: SpanModel, texts: pa.Array) -> list[list[Span]]:
    spans, locations, passages = [], [], []
    # Every regex pattern requires a digit or an at sign.
    can_match = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    for text_idx, text in enumerate(texts.to_pylist()):
        spans.append(_sort_spans(pattern_spans(text)) if can_match[text_idx] else [])
        for offset, passage in _iter_passages(text, spans[text_idx]):
            locations.append((text_idx, offset))
            passages.append(passage)

    tokens = Tokens(passages)
    candidates = defaultdict(list)
    for starts in _iter_candidate_starts(model.field, tokens):
        for candidate in model.field.promising(tokens.segments(starts)):
            candidates[locations[tokens.passage[candidate[0]]]].append(candidate)
    for (text_idx, offset), passage_candidates in candidates.items():
        for first_token, length, kind in model.field.best_path(passage_candidates):
            start = int(tokens.starts[first_token])
            end = int(tokens.ends[first_token + length - 1])
            spans[text_idx].append((model.kinds[kind], offset + start, offset + end))
    return list(map(_sort_spans, spans))


def _fit(examples: list[tuple[str, list[Span]]], seed: int = 42) -> SpanModel:
    kinds = sorted({kind for _, spans in examples for kind, _, _ in spans})
    sequences = []
    for text, spans in examples:
        for offset, passage in _iter_passages(text, _sort_spans(pattern_spans(text))):
            tokens = Tokens([passage])
            segments = tokens.segments(tokens.openers(0, len(tokens)))
            starts, ends = (
                tokens.starts[segments.starts],
                tokens.ends[segments.starts + segments.lengths - 1],
            )
            entities = [
                (segments.starts[match], segments.lengths[match], kinds.index(kind))
                for kind, start, end in spans
                for match in np.flatnonzero(
                    (starts == start - offset) & (ends == end - offset)
                )
            ]
            sequences.append((segments, entities))
    return SpanModel(
        kinds, fit_semi_markov(sequences if kinds else [], len(kinds), seed=seed)
    )
