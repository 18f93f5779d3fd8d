"""SimHash fingerprints of sliding windows, and a multi-index that finds all fingerprints within a Hamming radius.

See Charikar, Similarity Estimation Techniques from Rounding Algorithms, 2002, and Norouzi, Punjani and Fleet, Fast
Search in Hamming Space with Multi-Index Hashing, 2012.
"""

import numpy as np

from reelrank.plans.arrow import run_indices, run_starts

N_BLOCKS = 4
BLOCK_VALUES = 2**16


class SlidingFingerprints:
    """Per-bit prefix sums over a sequence of feature hashes, used to compute the SimHash of any window."""

    def __init__(self, features: np.ndarray, max_window_size: int):
        self._counter = np.min_scalar_type(max_window_size)
        bits = (
            np.unpackbits(features.view(np.uint8))
            .reshape(-1, 64)
            .astype(self._counter, copy=False)
        )
        # Pack several counters into each uint64. Carries between them cancel when two prefix sums are subtracted.
        packed = bits.view(np.uint64)
        self._totals = np.zeros((len(packed) + 1, packed.shape[1]), np.uint64)
        np.cumsum(packed, axis=0, out=self._totals[1:])

    def windows(self, size: int, stride: int = 1) -> np.ndarray:
        """Return the fingerprints of windows starting at 0, ``stride``, and so on. Each bit is set by majority vote."""
        counts = (self._totals[size::stride] - self._totals[:-size:stride]).view(
            self._counter
        )
        return np.packbits(counts > size // 2).view(np.uint64)

    def stretches(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the fingerprints of the variable-length windows given by ``starts`` and ``sizes``."""
        counts = (self._totals[starts + sizes] - self._totals[starts]).view(
            self._counter
        )
        return np.packbits(counts > sizes[:, None] // 2).view(np.uint64)


class HammingIndex:
    """A multi-index hash table for finding fingerprints within a Hamming radius.

    Two fingerprints within ``radius`` bits differ by at most ``radius // 4`` bits in at least one of their four blocks.
    Each fingerprint is indexed under all block values within that distance, so a search takes four lookups and has no
    false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(BLOCK_VALUES)) <= radius // N_BLOCKS
        ).astype(np.uint16)
        self._tables = []
        for block in _split_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=BLOCK_VALUES)
            entries = np.argsort(keys, kind="stable") // len(flip_masks)
            offsets = np.append(run_starts(counts), len(keys))
            self._tables.append((counts > 0, _downcast(offsets), _downcast(entries)))

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return ``(query index, stored index)`` for every pair of fingerprints within the Hamming radius."""
        pairs = set()
        for block, (has_entries, offsets, entries) in zip(
            _split_blocks(queries), self._tables
        ):
            query_idx = np.flatnonzero(has_entries.take(block))
            keys = block[query_idx].astype(np.intp)
            starts = offsets[keys].astype(np.intp)
            counts = offsets[keys + 1] - starts
            query_idx = np.repeat(query_idx, counts)
            stored_idx = entries[run_indices(starts, counts)]
            is_match = (
                np.bitwise_count(
                    queries[query_idx] ^ self._fingerprints.take(stored_idx)
                )
                <= self._radius
            )
            pairs.update(
                zip(query_idx[is_match].tolist(), stored_idx[is_match].tolist())
            )
        return pairs


def _split_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, N_BLOCKS).T


def _downcast(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))
