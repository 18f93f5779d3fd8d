"""Clause-level toxicity scoring with a weighted finite-state grammar and an insult lexicon learned from labels.

"You are an idiot" is abusive, while "you are not an idiot" and "he called me an idiot" generally are not, despite
containing the same word. ``clause_grammar`` distinguishes these cases. This module learns which words and stems are
insults, runs the grammar over each text, and combines clause weights as independent probabilities (noisy-OR).
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from reelrank.llm.clause_grammar import CLASS_WORDS, Symbol, abuse_grammar
from reelrank.llm.labelled import SampleLimits, labelled_sample
from reelrank.llm.text_arrays import map_texts, owners, split_words, text_chunks
from reelrank.llm.transducers import Transducer
from reelrank.plans.arrow import run_starts, values
from reelrank.plans.staging import stage_and_measure

# Common English, German, French and Spanish insults. Learned weights override this default weight.
SEED_INSULTS = dict.fromkeys(
    "idiot moron imbecile stupid bastard asshole dummkopf arschloch imbécile connard idiota estúpido".split(),
    0.8,
)
# A lexicon entry is either a whole word or a stem of one of these lengths followed by the suffix wildcard.
STEM_LENGTHS = range(3, 9)
SUFFIX_WILDCARD = "*"
# Once this many distinct insults are matched in a toxic document, its other words add no gain during lexicon selection.
# The limit is doubled for entries with a weight of at least HIGH_CONFIDENCE_WEIGHT.
N_EXPLANATORY_WORDS = 2
HIGH_CONFIDENCE_WEIGHT = 0.7
# Pseudocount of non-toxic documents added to each entry, so a rare entry cannot flag a text as toxic on its own.
SMOOTHING_COUNT = 3
CLAUSE_KINDS = {
    int(Symbol.INSULTING_CLAUSE): "insult",
    int(Symbol.THREATENING_CLAUSE): "threat",
}
CLAUSES_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "last_token": pa.int64(), "weight": pa.float64()})
)


@dataclass(frozen=True)
class LexiconSettings:
    """Thresholds for adding a word or stem to the insult lexicon.

    Attributes:
        min_documents: minimum number of distinct toxic texts containing the entry.
        min_effect: minimum increase in the toxic rate, scaled so that 0 is the overall rate and 1 is always toxic.
        min_words: minimum number of words in toxic texts that the entry covers beyond higher-ranked entries.
        sample: size limits for the labelled sample.
    """

    min_documents: int = 2
    min_effect: float = 0.3
    min_words: int = 3
    sample: SampleLimits = SampleLimits(rows=12_000, text_bytes=48 * 2**20)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of insult probabilities, plus the base toxicity rate for texts that contain no insults."""

    insults: Mapping[str, float]
    base_rate: float = 0.01

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score, clauses)`` for each row of ``docs``, scoring only its text.

        ``clauses`` lists the ``kind``, ``last_token`` and ``weight`` of each match. ``score`` is the probability of
        toxicity: the noisy-OR of the clause weights and the base rate. Null or empty text gets the base rate. Null ids
        and duplicate rows are preserved. Text is never truncated, extra columns are ignored, and empty input produces
        an empty result.
        """
        schema = "score double, clauses array<struct<kind: string, last_token: bigint, weight: double>>"
        return map_texts(docs, partial(_score_texts, self, abuse_grammar()), schema)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: LexiconSettings = LexiconSettings()
) -> ToxicityModel:
    """Learn an insult lexicon from a ``labelled_sample``. With no labelled rows, it contains only ``SEED_INSULTS``."""
    grouped_by_text = labelled_sample(docs, labels, settings.sample).groupBy("text")
    sample, (n_labelled, n_toxic) = stage_and_measure(
        grouped_by_text.agg(
            F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
        ),
        count("*"),
        count_if(col("label") == 1),
    )
    weights = _find_candidate_entries(sample, n_toxic / (n_labelled + 1), settings)
    toxic_docs = sample.filter(col("label") == 1)
    occurrences = toxic_docs.mapInArrow(
        partial(_find_entries, list(weights)),
        "entry string, doc_id bigint, word string",
    )
    selected_entries, n_covered_docs = _select_lexicon_entries(
        occurrences.toArrow(), weights, settings.min_words
    )
    base_rate = (n_toxic - n_covered_docs + 1) / (n_labelled - n_covered_docs + 100)
    return ToxicityModel(
        SEED_INSULTS | {entry: weights[entry] for entry in selected_entries}, base_rate
    )


def _find_candidate_entries(
    sample: DataFrame, toxic_rate: float, settings: LexiconSettings
) -> dict[str, float]:
    """Return the entries correlated with the toxic label, mapped to their smoothed weights."""
    counts = (
        sample.mapInArrow(_count_entries, "entry string, n_toxic bigint, n bigint")
        .groupBy("entry")
        .sum()
    )
    entry = col("entry")
    n_toxic = col("sum(n_toxic)")
    n_docs = col("sum(n)")
    is_open_class = entry.rlike(r"\p{L}") & ~entry.isin(
        " ".join(CLASS_WORDS.values()).split()
    )
    excess = (n_toxic - toxic_rate * n_docs) / (1 - toxic_rate)
    candidates = counts.filter(
        is_open_class
        & (n_toxic >= settings.min_documents)
        & (excess >= settings.min_effect * n_docs)
    )
    return dict(candidates.select(entry, excess / (n_docs + SMOOTHING_COUNT)).collect())


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the flattened token ids and the token count per text. Punctuation is kept."""
    normalized = pc.replace_substring(pc.utf8_lower(texts), "’", "'")
    tokens, n_tokens = split_words(
        pc.replace_substring_regex(normalized, r"[^\pL\pN\pM' ]|\B'|'\B", r" \0 "), " "
    )
    encoded = tokens.dictionary_encode()
    return encoded.dictionary, values(encoded.indices), n_tokens


def _get_token_entries(tokens: pa.Array) -> Iterator[pa.Array]:
    """Yield the entries matching each token: the token itself, then each stem (null if the token is too short)."""
    yield tokens
    lengths = pc.utf8_length(tokens)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(tokens, 0, length), SUFFIX_WILDCARD, ""
        )
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left << 32 | right)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 2**32)


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each entry's toxic and total document frequencies per chunk."""
    for chunk in text_chunks(batches):
        vocabulary, token_ids, n_tokens = _tokenize(chunk["text"])
        doc_indices, token_ids = _distinct_pairs(owners(n_tokens), token_ids)
        for entries in _get_token_entries(vocabulary):
            encoded = entries.dictionary_encode("encode")
            entry_doc_indices, entry_ids = _distinct_pairs(
                doc_indices, values(encoded.indices)[token_ids]
            )
            n_toxic = np.bincount(
                entry_ids, values(chunk["label"])[entry_doc_indices]
            ).astype(np.int64)
            counts = {
                "entry": encoded.dictionary,
                "n_toxic": n_toxic,
                "n": np.bincount(entry_ids),
            }
            yield pa.record_batch(counts).drop_null()


def _find_entries(
    wanted: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct words in each document that match each entry in ``wanted``."""
    for chunk in text_chunks(batches):
        vocabulary, token_ids, n_tokens = _tokenize(chunk["text"])
        doc_indices, token_ids = _distinct_pairs(owners(n_tokens), token_ids)
        for entries in _get_token_entries(vocabulary):
            is_match = values(pc.is_in(entries, pa.array(wanted, pa.string())))[
                token_ids
            ]
            doc_ids = chunk["doc_id"].cast(pa.int64()).take(doc_indices[is_match])
            matched_ids = token_ids[is_match]
            yield pa.record_batch(
                {
                    "entry": entries.take(matched_ids),
                    "doc_id": doc_ids,
                    "word": vocabulary.take(matched_ids),
                }
            )


def _select_lexicon_entries(
    occurrences: pa.Table, weights: dict[str, float], min_words: int
) -> tuple[list[str], int]:
    """Greedily select entries by weighted marginal coverage; return them and the number of toxic documents they match.

    Every rare word in a heavily duplicated toxic document looks like an insult. Real insults also occur in other
    documents, so they are selected first, leaving the spurious entries with no marginal gain.
    """
    matches = defaultdict(list)
    for entry, doc_id, word in zip(
        *(column.to_pylist() for column in occurrences.columns)
    ):
        matches[entry].append((doc_id, word))
    covered: set[tuple[int, str]] = set()
    covered_counts: Counter[int] = Counter()

    def compute_priority(entry: str) -> tuple:
        uncovered_counts = Counter(
            match[0] for match in matches[entry] if match not in covered
        )
        max_words_per_doc = N_EXPLANATORY_WORDS * (
            2 if weights[entry] >= HIGH_CONFIDENCE_WEIGHT else 1
        )
        gain = sum(
            min(n, max(max_words_per_doc - covered_counts[doc_id], 0))
            for doc_id, n in uncovered_counts.items()
        )
        return (
            -gain * weights[entry] ** 2,
            SUFFIX_WILDCARD in entry,
            -len(entry),
            entry,
            gain,
        )

    heap = list(map(compute_priority, matches))
    selected_entries = []
    heapify(heap)
    while heap:
        cached_priority = heappop(heap)
        *_, entry, gain = current_priority = compute_priority(cached_priority[-2])
        if gain < min_words:
            continue
        if current_priority != cached_priority:
            heappush(heap, current_priority)
            continue
        selected_entries.append(entry)
        covered_counts.update(doc_id for doc_id, _ in set(matches[entry]) - covered)
        covered.update(matches[entry])
    return selected_entries, len(covered_counts)


def _lookup_tokens(tokens: pa.Array, table: Mapping[str, float]) -> np.ndarray:
    indices = pc.index_in(tokens, pa.array(table.keys(), pa.string())).fill_null(
        len(table)
    )
    return np.array([*table.values(), 0])[values(indices)]


def _score_texts(model: ToxicityModel, grammar: Transducer, texts: pa.Array) -> dict:
    vocabulary, token_ids, n_tokens = _tokenize(texts)
    word_to_symbol = {
        word: int(symbol)
        for symbol, words in CLASS_WORDS.items()
        for word in words.split()
    }
    symbols = _lookup_tokens(vocabulary, word_to_symbol | {"\n": int(Symbol.LINE_END)})
    token_weights = np.max(
        [
            _lookup_tokens(entries, model.insults)
            for entries in _get_token_entries(vocabulary)
        ],
        axis=0,
    )
    token_weights[symbols != Symbol.OTHER] = 0
    symbols[token_weights > 0] = Symbol.INSULT

    clauses = [[] for _ in n_tokens]
    offsets = run_starts(n_tokens)
    # Skip texts with no INSULT or VIOLENCE symbol, since the grammar cannot match a clause without one.
    for doc_index in np.unique(
        owners(n_tokens)[np.isin(symbols, [Symbol.INSULT, Symbol.VIOLENCE])[token_ids]]
    ):
        doc_token_ids = token_ids[
            offsets[doc_index] : offsets[doc_index] + n_tokens[doc_index]
        ]
        clauses[doc_index] = list(
            _match_clauses(
                grammar, symbols[doc_token_ids].tolist(), token_weights[doc_token_ids]
            )
        )
    non_toxic_probs = [
        (1 - model.base_rate) * math.prod(1 - weight for *_, weight in matches)
        for matches in clauses
    ]
    return {
        "score": 1 - np.array(non_toxic_probs),
        "clauses": pa.array(clauses, CLAUSES_TYPE),
    }


def _match_clauses(
    grammar: Transducer, symbols: list[int], token_weights: np.ndarray
) -> Iterator[tuple[str, int, float]]:
    """Yield the matching clauses in one text. An insult clause's weight is scaled by its highest token weight."""
    state = 0
    clause_start = 0
    terminators = (int(Symbol.CLAUSE_END), int(Symbol.LINE_END))
    for position, symbol in enumerate([*symbols, terminators[-1]]):
        state, output, weight = grammar.arcs[state][symbol]
        if symbol in terminators:
            if kind := CLAUSE_KINDS.get(output):
                yield kind, position - 1, weight * (
                    token_weights[clause_start:position].max()
                    if kind == "insult"
                    else 1
                )
            clause_start = position + 1
