"""Executor-side helpers to build shingle sets, sketch them and compute their exact intersection sizes.

The sketch follows Dahlgaard, Knudsen and Thorup, Fast Similarity Sketching, 2017.
"""

from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.text_arrays import (
    GOLDEN_GAMMA,
    ngram_hashes,
    pad_runs,
    run_sums,
    mix64,
    split_words,
    string_hashes,
)
from reelrank.plans.arrow import run_indices, run_starts

EMPTY_BIN = np.iinfo(np.uint64).max
# Number of low bits of a bin that hold the hash value. The high bits hold the round, so earlier rounds compare lower.
VALUE_BITS = np.uint64(40)
SHINGLES_PER_PRODUCT = 4096


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes, sorted and deduplicated within each text, and the size of each set."""
    words, n_words = split_words(pc.ascii_lower(texts))
    padded_lengths = np.where(n_words > 0, np.maximum(n_words, shingle_words), 0)
    counts = np.maximum(padded_lengths - shingle_words + 1, 0)
    ngrams = ngram_hashes(
        pad_runs(string_hashes(words), n_words, padded_lengths), shingle_words
    )
    shingles = ngrams[run_indices(run_starts(padded_lengths), counts)]
    starts = run_starts(counts)
    for text_shingles in np.split(shingles, starts[1:]):
        text_shingles.sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[starts[counts > 0]] = True
    return shingles[is_first], run_sums(is_first.astype(np.int64), counts)


def similarity_sketches(
    elements: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Sketch each set as ``n_bins`` 16-bit values. Two sets' bins match with probability equal to Jaccard similarity.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from the earliest round that
    hits it. Round ``n_bins + i`` assigns all elements to bin ``i``, so every bin of a non-empty set gets filled. A set
    is skipped once all its bins are filled, which takes one round for a large set. The number of matching bins is
    concentrated at least as tightly as with independent MinHash functions.
    """
    bins = np.full((len(sizes), n_bins), EMPTY_BIN)
    starts = run_starts(sizes)
    active_sets = np.flatnonzero(sizes)
    n_rounds = 0
    while len(active_sets):
        # Batch rounds to save calls. The result is the same because later rounds cannot change a filled bin.
        rounds = np.arange(
            n_rounds, min(n_rounds * 3 // 2 + 1, 2 * n_bins), dtype=np.uint64
        )[:, None]
        active_elements = elements[run_indices(starts[active_sets], sizes[active_sets])]
        hashes = mix64(active_elements + (rounds + 1) * GOLDEN_GAMMA)
        bin_idx = np.where(
            rounds < n_bins,
            (hashes >> VALUE_BITS) * n_bins >> (64 - VALUE_BITS),
            rounds - n_bins,
        )
        flat_idx = bin_idx.view(np.int64) + np.repeat(
            active_sets * n_bins, sizes[active_sets]
        )
        np.minimum.at(
            bins.ravel(),
            flat_idx.ravel(),
            (rounds << VALUE_BITS | hashes & (2**VALUE_BITS - 1)).ravel(),
        )
        active_sets = active_sets[(bins[active_sets] == EMPTY_BIN).any(axis=1)]
        n_rounds += len(rounds)
    return bins.astype("<u2")


def min_matching_bins(
    n_bins: int, similarity: float, max_false_negative_rate: float
) -> int:
    """Return the bin match threshold that sets of this similarity miss at no more than ``max_false_negative_rate``."""
    pmf = (
        comb(n_bins, k) * similarity**k * (1 - similarity) ** (n_bins - k)
        for k in range(n_bins + 1)
    )
    return sum(cdf <= max_false_negative_rate for cdf in accumulate(pmf))


def intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of every (left, right) pair of sets using blockwise incidence matrix products."""
    common = np.intersect1d(_union(left), _union(right), assume_unique=True)
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), SHINGLES_PER_PRODUCT):
        columns = common[start : start + SHINGLES_PER_PRODUCT]
        sizes += (
            _incidence_matrix(left, columns) @ _incidence_matrix(right, columns).T
        ).astype(np.int64)
    return sizes


def _union(sets: list[np.ndarray]) -> np.ndarray:
    elements = np.sort(np.concatenate(sets))
    return np.concatenate([elements[:1], elements[1:][elements[1:] != elements[:-1]]])


def _incidence_matrix(sets: list[np.ndarray], columns: np.ndarray) -> np.ndarray:
    """Build a 0/1 matrix of which ``columns`` each set contains. Each set and ``columns`` must be sorted."""
    matrix = np.zeros((len(sets), len(columns)), np.float32)
    for row, elements in zip(matrix, sets):
        in_range = elements[
            elements.searchsorted(columns[0]) : elements.searchsorted(
                columns[-1], "right"
            )
        ]
        indices = columns.searchsorted(in_range)
        row[indices[columns[indices] == in_range]] = 1
    return matrix
