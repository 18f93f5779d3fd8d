"""Candidate segment generation and span-level feature extraction for the PII detection model."""

import re
import zlib
from dataclasses import replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.semi_markov import Segments
from reelrank.llm.text_arrays import GOLDEN_GAMMA, mix64
from reelrank.plans.arrow import run_indices, values

MAX_SPAN_TOKENS = 14
CUE_WINDOW = 4
# A segment's body features come first. The rest describe its start position and do not depend on its length.
N_BODY_FEATURES = 9

# Context words that precede PII, and words that occur within it, in English, German, French and Spanish.
CUE_WORDS = {
    "title": "mr mrs ms dr prof herr frau monsieur madame mme señor señora sr sra",
    "name": "name named dear signed regards nom nombre",
    "call": "phone tel telephone call mobile fax telefon téléphone teléfono",
    "birth": "born birth birthday dob geboren né née nacido nacida",
    "key": "token key apikey secret password passwd passwort contraseña",
    "ssn": "ssn security",
    "bank": "iban account konto compte cuenta",
}
PART_WORDS = {
    "street": "street avenue road lane drive boulevard straße strasse weg rue calle avenida",
    "month": "january february march april may june july august september october november december",
    "at": "at @",
    "dot": "dot",
    "domain": "com org net edu",
}
WORD_CLASSES = {
    word: name
    for name, words in (CUE_WORDS | PART_WORDS).items()
    for word in words.split()
}

SPACED_TOKEN = re.compile(r"[ \t]*+(?:[^\W_]+|[^ \t])")
# Words whose case can be determined from their first byte. All other tokens are featurized individually.
PLAIN_WORD = "^[A-Z]?[a-zß-öø-ÿα-ωа-я]+$"


def _token_shape(token: str) -> tuple[str, str]:
    """Return a token's coarse and fine-grained word shapes."""
    if token.isdigit():
        return "9", f"9x{min(len(token), 20)}"
    if not token.isalnum():
        return WORD_CLASSES.get(token, token), token
    if not token.isalpha():
        letters = "A" if token.isupper() else "a" if token.islower() else "Aa"
        return (
            f"a9x{min(len(token) // 8, 2)}",
            f"{letters}{token[0].isdigit()}x{min(len(token) // 4, 8)}",
        )
    case = (
        "a"
        if not token[0].isupper()
        else "A" if len(token) == 1 else "AA" if token.isupper() else "Aa"
    )
    word_class = WORD_CLASSES.get(token.lower())
    return word_class or case, word_class or case


@lru_cache(maxsize=2**16)
def _featurize_token(spaced_token: str) -> tuple[int, ...]:
    """Extract the features of a single token.

    Returns its length with and without leading whitespace, hashes of its word and shapes, its digit count, and flags
    for whether it is a cue word, a PII component word or a line break.
    """
    token = spaced_token.lstrip(" \t")
    coarse, fine = _token_shape(token)
    word = token.lower() if token.isalpha() else fine
    hashes = (zlib.crc32(feature.encode()) for feature in (word, coarse, fine))
    flags = coarse in CUE_WORDS, coarse in PART_WORDS, token == "\n"
    return len(spaced_token), len(token), *hashes, sum(map(str.isdigit, token)), *flags


def _featurize_tokens(spaced_tokens: pa.Array) -> np.ndarray:
    """Return one row of ``_featurize_token`` features per token.

    Plain words with no word class take a vectorized fast path, since they differ only in length, hash and case.
    """
    tokens = pc.utf8_ltrim(spaced_tokens, " \t")
    words = pc.ascii_lower(tokens)
    has_class = pc.is_in(words, pa.array(list(WORD_CLASSES), words.type))
    is_plain = values(
        pc.and_not(pc.match_substring_regex(tokens, PLAIN_WORD), has_class)
    )
    features_by_case = np.array(
        [_featurize_token("word"), _featurize_token("Word")], np.uint64
    )
    features = features_by_case.take(
        values(pc.not_equal(tokens, words)).astype(np.intp), axis=0
    )
    features[:, 0], features[:, 1] = values(pc.utf8_length(spaced_tokens)), values(
        pc.utf8_length(tokens)
    )
    features[:, 2] = np.fromiter(
        map(zlib.crc32, values(words.cast(pa.large_binary()))), np.uint64, len(words)
    )
    fallback_features = list(
        map(_featurize_token, values(spaced_tokens.filter(~is_plain)))
    )
    features[~is_plain] = np.array(fallback_features, np.uint64).reshape(
        -1, features.shape[1]
    )
    return features


def _hash_features(
    templates: list[list[np.ndarray]], first_template_id: int
) -> np.ndarray:
    """Return one column of feature hashes per template, seeded with the template id so templates share no features."""
    features = np.empty((len(templates), len(templates[0][0])), np.uint64)
    for template_id, (feature, template) in enumerate(
        zip(features, templates), first_template_id
    ):
        feature[:] = template_id
        for column in template:
            feature *= GOLDEN_GAMMA
            feature += column
    return features.T


class Tokens:
    """The concatenated tokens of several passages, padded with line breaks so features never cross passage boundaries.

    Attributes:
        passage, starts, ends: each token's passage index, and its character offsets within that passage.
    """

    def __init__(self, passages: list[str]):
        sep = "\n" * 2
        tokens = pa.array(
            SPACED_TOKEN.findall(sep.join(["", *passages, ""])), pa.large_string()
        ).dictionary_encode()
        columns = _featurize_tokens(tokens.dictionary).T.take(
            tokens.indices.to_numpy(), axis=1
        )
        ends = np.cumsum(columns[0], dtype=np.int64)
        starts = ends - columns[1].astype(np.int64)
        self._word, self._rough, self._fine, n_digits, is_cue, is_part, is_break = (
            columns[2:]
        )
        self._spaced = (
            (starts > np.append(0, ends[:-1])).astype(np.uint64)
            | np.roll(is_break, 1)
            | is_break
        )
        self._digits_before = np.append(np.uint64(0), np.cumsum(n_digits))
        self._parts_before = np.append(np.uint64(0), np.cumsum(self._rough * is_part))
        self._looks = mix64(
            mix64(self._rough << np.uint64(32) | self._fine)
            + 2 * n_digits
            + self._spaced
        )

        positions = np.arange(len(starts))
        breaks = np.flatnonzero(is_break)
        self._room = np.minimum(
            breaks[breaks.searchsorted(positions)] - positions, MAX_SPAN_TOKENS
        )
        last_cue = np.append(
            0, np.maximum.accumulate(np.where(is_cue | is_break, positions, 0))[:-1]
        )
        self._cue = (
            self._rough[last_cue]
            * is_cue[last_cue]
            * (positions - last_cue <= CUE_WINDOW)
        )

        offsets = np.cumsum(
            [len(sep), *(len(passage) + len(sep) for passage in passages)]
        )
        self.passage = np.maximum(offsets.searchsorted(starts, "right") - 1, 0)
        self.starts, self.ends = (
            starts - offsets[self.passage],
            ends - offsets[self.passage],
        )

    def __len__(self) -> int:
        return len(self.starts)

    def openers(self, start: int, stop: int) -> np.ndarray:
        """Return the indices of the tokens in ``[start, stop)`` that can start a segment: all except line breaks."""
        return start + np.flatnonzero(self._room[start:stop])

    def segments(self, start_idx: np.ndarray) -> Segments:
        """Return all single-line segments of up to ``MAX_SPAN_TOKENS`` tokens that start at the given token indices."""
        bodies = self.bodies(start_idx)
        return replace(
            bodies, features=np.hstack([bodies.features, self.openings(bodies.starts)])
        )

    def openings(self, start_idx: np.ndarray) -> np.ndarray:
        """Return the features shared by all segments that start at each of the given token indices."""
        word = self._word
        coarse = self._rough
        cue = self._cue[start_idx]
        templates = [
            [coarse[start_idx - 1], self._spaced[start_idx], coarse[start_idx]],
            [coarse[start_idx - 2], coarse[start_idx - 1], cue],
            [word[start_idx - 1], cue],
            [word[start_idx]],
        ]
        return _hash_features(templates, N_BODY_FEATURES + 1)

    def body_keys(self, start_idx: np.ndarray) -> np.ndarray:
        """Hash all inputs to ``bodies`` per start token: its cue, and the shapes up to two tokens past its segments."""
        keys = mix64(self._cue[start_idx])
        max_offsets = self._room[start_idx] + 1
        for offset in range(MAX_SPAN_TOKENS + 2):
            keys *= GOLDEN_GAMMA
            keys += self._looks[start_idx + np.minimum(offset, max_offsets)]
        return keys

    def bodies(self, start_idx: np.ndarray) -> Segments:
        """Return the same candidates as ``segments``, without the start-position features from ``openings``."""
        max_len = self._room[start_idx]
        first = np.repeat(start_idx, max_len)
        lengths = run_indices(np.ones_like(max_len), max_len)
        last, end = first + lengths - 1, first + lengths
        coarse = self._rough
        fine = self._fine
        spaced = self._spaced
        cue = self._cue[first]
        coarse_hash = self._sequences(coarse, start_idx, max_len)
        fine_hash = self._sequences(fine, start_idx, max_len)
        n_digits = np.minimum(self._digits_before[end] - self._digits_before[first], 30)
        parts_hash = self._parts_before[end] - self._parts_before[first]
        templates = [
            [np.zeros(len(first), np.uint64)],
            [fine_hash],
            [coarse_hash],
            [coarse_hash, cue],
            [fine_hash, cue],
            [n_digits, parts_hash],
            [parts_hash, coarse[first], coarse[last]],
            [coarse[first], coarse[last], cue],
            [coarse[last], spaced[end], coarse[end], spaced[end + 1]],
        ]
        return Segments(len(self), first, lengths, _hash_features(templates, 1))

    def _sequences(
        self, shapes: np.ndarray, start_idx: np.ndarray, max_len: np.ndarray
    ) -> np.ndarray:
        """Hash each segment's sequence of token shapes and the spacing between its tokens."""
        offsets = np.arange(MAX_SPAN_TOKENS)
        idx = np.minimum(start_idx[:, None] + offsets, len(self) - 1)
        token_keys = (
            2 * shapes[idx] + self._spaced[idx] * (offsets > 0)
        ) * MAX_SPAN_TOKENS + offsets.view(np.uint64)
        return np.cumsum(mix64(token_keys), axis=1)[offsets < max_len[:, None]]
