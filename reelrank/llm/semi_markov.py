"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

The model scores a full segmentation of a token sequence as the sum of each entity's feature weights for its label,
plus a transition weight for each pair of adjacent entities. Tokens outside entities score zero. Features are defined
over whole segments, which a token-level tagger cannot express.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter

import numpy as np
import pandas as pd

from reelrank.llm.text_arrays import owners

# (start token index, length in tokens, label index)
Entity = tuple[int, int, int]

LOG_ZERO = -1e9
TOKENS_PER_UPDATE = 600


@dataclass(frozen=True)
class Segments:
    """The candidate entities of a sequence of ``n_tokens`` tokens, each with a row of feature hashes."""

    n_tokens: int
    starts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class SemiMarkovModel:
    """Parameters of a semi-Markov CRF.

    Attributes:
        features: sorted feature hashes.
        weights: one row per feature, plus a final zero row for unseen features.
        adjacency: transition weights between the labels of adjacent entities.
    """

    features: np.ndarray
    weights: np.ndarray
    adjacency: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)

    @property
    def floor(self) -> float:
        """Pruning threshold: an entity scoring at or below it cannot improve a path, even with the best transitions."""
        return -2 * self.adjacency.max(initial=0)

    def rows(self, features: np.ndarray) -> np.ndarray:
        """Return each feature's row index in ``weights``. Unseen features map to the zero row."""
        indices = self._index.get_indexer(features.ravel()).reshape(features.shape)
        return np.where(indices < 0, len(self.features), indices)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Sum the feature weights per label for each row of features."""
        return sum(self.weights.take(rows, axis=0) for rows in self.rows(features.T))

    def promising(self, segments: Segments) -> list[tuple[int, int, int, float]]:
        """Return ``(*entity, score)`` for the candidates that score above the pruning threshold."""
        scores = self.scores(segments.features)
        segment_idx, labels = np.nonzero(scores > self.floor)
        columns = (
            segments.starts[segment_idx],
            segments.lengths[segment_idx],
            labels,
            scores[segment_idx, labels],
        )
        return list(zip(*(column.tolist() for column in columns)))

    def best_path(
        self, candidates: Iterable[tuple[int, int, int, float]]
    ) -> list[Entity]:
        """Return the highest-scoring non-overlapping entities, decoding boundaries and labels jointly (Viterbi)."""
        best, by_end = (0.0, None), {}
        for start, length, label, score in sorted(candidates):
            for end in sorted(end for end in by_end if end < start):
                best = max(best, *by_end.pop(end), key=itemgetter(0))
            adjacent = [
                (total + self.adjacency[path[0][2], label], path)
                for total, path in by_end.get(start, [])
            ]
            total, path = max([best, *adjacent], key=itemgetter(0))
            by_end.setdefault(start + length, []).append(
                (total + score, ((start, length, label), path))
            )
        _, path = max(
            [best, *(entry for end in sorted(by_end) for entry in by_end[end])],
            key=itemgetter(0),
        )
        entities = []
        while path:
            entity, path = path
            entities.append(entity)
        return entities[::-1]


def fit_semi_markov(
    examples: Sequence[tuple[Segments, list[Entity]]],
    n_labels: int,
    epochs: int = 4,
    learning_rate: float = 0.5,
    seed: int = 42,
) -> SemiMarkovModel:
    """Fit the model by maximising conditional likelihood with AdaGrad. Every labelled entity must be a candidate."""
    hashes = [
        np.zeros(0, np.uint64),
        *(segments.features.ravel() for segments, _ in examples),
    ]
    vocab, _ = np.unique(np.concatenate(hashes), return_counts=True)
    model = SemiMarkovModel(
        vocab,
        np.zeros((len(vocab) + 1, n_labels), np.float32),
        np.zeros((n_labels, n_labels)),
    )
    by_length = sorted(
        (example for example in examples if len(example[0].starts)),
        key=lambda pair: pair[0].n_tokens,
    )
    batch_ids = (
        np.cumsum([segments.n_tokens for segments, _ in by_length]) // TOKENS_PER_UPDATE
    )
    batches = [
        _Batch(model, [by_length[i] for i in np.flatnonzero(batch_ids == n)])
        for n in np.unique(batch_ids)
    ]

    weight_sum_sq = np.ones_like(model.weights)
    transition_sum_sq = np.ones_like(model.adjacency)
    rng = np.random.default_rng(seed)
    for batch_idx in (
        batch_idx for _ in range(epochs) for batch_idx in rng.permutation(len(batches))
    ):
        rows, (weight_grad, transition_grad) = batches[batch_idx].rows, batches[
            batch_idx
        ].gradients(model)
        weight_sum_sq[rows] += weight_grad**2
        transition_sum_sq += transition_grad**2
        model.weights[rows] += (
            learning_rate * weight_grad / np.sqrt(weight_sum_sq[rows])
        )
        model.adjacency[:] += (
            learning_rate * transition_grad / np.sqrt(transition_sum_sq)
        )
    return model


class _Batch:
    """A mini-batch of similar-length sequences, with their concatenated segments and the weight rows they reference."""

    def __init__(
        self, model: SemiMarkovModel, examples: list[tuple[Segments, list[Entity]]]
    ):
        seqs = [segments for segments, _ in examples]
        starts = np.concatenate([s.starts for s in seqs])
        lengths = np.concatenate([s.lengths for s in seqs])
        self.cells = owners([len(seq.starts) for seq in seqs]), starts, lengths - 1
        self.shape = (
            len(seqs),
            max(seq.n_tokens for seq in seqs),
            lengths.max(),
            len(model.adjacency),
        )
        self.rows, self.uses = np.unique(
            model.rows(np.concatenate([s.features for s in seqs])), return_inverse=True
        )
        self.entities = [
            (seq_idx, *entity)
            for seq_idx, (_, entities) in enumerate(examples)
            for entity in entities
        ]

    def gradients(self, model: SemiMarkovModel) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients (observed minus expected counts) for this batch's weight rows and the transitions."""
        scores = np.full(self.shape, LOG_ZERO)
        batch_weights = model.weights[self.rows]
        scores[self.cells] = sum(
            batch_weights.take(indices, axis=0) for indices in self.uses.T
        )
        segment_grad, transition_grad = (
            -expected for expected in expected_counts(scores, model.adjacency)
        )
        label_by_end = {
            (seq_idx, start + length): label
            for seq_idx, start, length, label in self.entities
        }
        for seq_idx, start, length, label in self.entities:
            segment_grad[seq_idx, start, length - 1, label] += 1
            if (seq_idx, start) in label_by_end:
                transition_grad[label_by_end[seq_idx, start], label] += 1
        feature_grads = np.repeat(
            segment_grad[self.cells].T, self.uses.shape[1], axis=1
        )
        return (
            np.stack(
                [np.bincount(self.uses.ravel(), grad) for grad in feature_grads], axis=1
            ),
            transition_grad,
        )


def _logsumexp(terms: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    max_term = terms.max(axis=axis, keepdims=True)
    return np.log(
        np.exp(np.maximum(terms - max_term, -50)).sum(axis=axis)
    ) + max_term.squeeze(axis)


def expected_counts(
    scores: np.ndarray, transition_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm over ``scores[sequence, start, length - 1, label]``.

    Returns the marginal probability of each entity and the expected transition count for each pair of labels.
    """
    n_sequences, n_tokens, max_len, n_labels = scores.shape
    # Append an "outside" label for single tokens that are not part of any entity.
    transitions = np.pad(transition_weights, (0, 1))
    scores = np.pad(scores, [(0, 0)] * 3 + [(0, 1)], constant_values=LOG_ZERO)
    scores[:, :, 0, -1] = 0

    alpha, alpha_start, beta_start, beta = np.full(
        (4, n_sequences, n_tokens + max_len, n_labels + 1), LOG_ZERO
    )
    alpha[:, 0, -1] = beta[:, n_tokens] = 0
    for pos in range(n_tokens):
        alpha_start[:, pos] = _logsumexp(alpha[:, pos, :, None] + transitions, 1)
        offsets = np.arange(min(max_len, pos + 1))
        alpha[:, pos + 1] = _logsumexp(
            alpha_start[:, pos - offsets] + scores[:, pos - offsets, offsets], 1
        )
    log_z = _logsumexp(alpha[:, n_tokens], 1)[:, None, None, None]
    for pos in reversed(range(n_tokens)):
        scores[:, pos] += beta[:, pos + 1 : pos + 1 + max_len]
        beta_start[:, pos] = _logsumexp(scores[:, pos], 1)
        beta[:, pos] = _logsumexp(transitions + beta_start[:, pos, None], 2)
    marginals = np.exp(
        np.maximum(alpha_start[:, :n_tokens, None] + scores - log_z, -50)
    )
    counts = np.exp(
        np.maximum(alpha[..., None] + transitions + beta_start[:, :, None] - log_z, -50)
    ).sum(axis=(0, 1))
    return marginals[..., :-1], counts[:-1, :-1]
