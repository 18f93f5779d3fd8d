"""Keeping each query's best items inside a task, in the order of ``functions.vectors.best_first``."""

import numpy as np

from reelrank.functions.vectors import SCORE_SCALE


def floor_below(scores: np.ndarray) -> np.ndarray:
    """Just under each score: by enough that whatever ties with it at six places, or by float error, lies above."""
    return scores - 2 / SCORE_SCALE - 1e-12 * np.abs(scores)


def leaders(
    queries: np.ndarray, items: np.ndarray, scores: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pick each query's ``wanted`` best among distinct scored pairs; ``queries`` holds indices into ``wanted``.

    Returns the positions of the picks, and for each query the floor that a further score must reach to displace
    one of them: minus infinity while its list is short.
    """
    order = np.lexsort((items, -np.rint(scores * SCORE_SCALE), queries))
    owners = queries[order]
    places_left = wanted[owners] - (
        np.arange(len(order)) - np.searchsorted(owners, owners)
    )
    floors = np.full(len(wanted), -np.inf)
    floors[owners[places_left == 1]] = floor_below(scores[order[places_left == 1]])
    return order[places_left > 0], floors


def rough_floors(
    cells: np.ndarray, scores: np.ndarray, item_bits: int, wanted: np.ndarray
) -> np.ndarray:
    """A floor for each query's k-th best score, without sorting: the k-th highest peak among stretches of items.

    The cell ``query << item_bits | item`` names a pair.
    """
    stretch_bits = max(0, item_bits - (4 * int(wanted.max())).bit_length())
    peaks = np.full((len(wanted), 1 << (item_bits - stretch_bits)), -np.inf)
    np.maximum.at(peaks.reshape(-1), cells >> stretch_bits, scores)
    peaks.sort(axis=1)
    return floor_below(
        peaks[np.arange(len(wanted)), -np.minimum(wanted, peaks.shape[1])]
    )


class Leaderboard:
    """Each query's best among distinct pairs that arrive in parts, as ``(queries, items, scores, *further columns)``.

    Attributes:
        floors: for each query, a score below which no further pair can be among its best.
    """

    def __init__(self, wanted: np.ndarray, floors: np.ndarray):
        self.floors = floors
        self._wanted = wanted
        self._parts = []
        self._n_kept = 0
        self._n_added = 0

    def add(self, *columns: np.ndarray) -> None:
        """Take a part. Sorting waits until enough pairs have come to pay for it."""
        self._parts.append(columns)
        self._n_added += len(columns[0])
        if 2 * self._n_added > self._n_kept:
            self.best()

    def best(self) -> list[np.ndarray]:
        """The columns of the best pairs so far; none before the first part."""
        if not self._parts:
            return []
        columns = [np.concatenate(column) for column in zip(*self._parts)]
        picks, reached = leaders(*columns[:3], self._wanted)
        self.floors = np.maximum(self.floors, reached)
        self._parts, self._n_kept, self._n_added = (
            [[column[picks] for column in columns]],
            len(picks),
            0,
        )
        return self._parts[0]
