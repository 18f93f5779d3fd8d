"""A fastText-style quality classifier (Joulin et al., Bag of Tricks for Efficient Text Classification, 2016).

A document is represented by the mean embedding of its hashed words, word bigrams and character n-grams, which a softmax
layer maps to class probabilities. Both layers are trained by stochastic gradient descent on a bounded sample.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelrank.llm.labelled import SampleLimits, labelled_sample
from reelrank.llm.text_arrays import (
    ngram_hashes,
    map_texts,
    owners,
    split_words,
    string_hashes,
    text_chunks,
)
from reelrank.plans.arrow import run_indices, run_starts, values

# Fixed embedding rows for two features: one that occurs once per text, and any bigram of a repeated word.
END_OF_TEXT, SAME_WORD_AGAIN = 0, 1


@dataclass(frozen=True)
class ClassifierSettings:
    """Model and training hyperparameters.

    Attributes:
        n_buckets, dimensions: the shape of the embedding table.
        char_grams: the lengths of the character n-grams, extracted from each word padded with boundary markers.
        epochs, min_steps: small samples are trained for extra epochs to reach at least ``min_steps`` updates.
        learning_rate: the initial step size, which decays linearly to zero.
        sample: the size limits for the labelled training sample.
    """

    n_buckets: int = 2**18
    dimensions: int = 8
    char_grams: tuple[int, ...] = (3, 4, 5)
    epochs: int = 5
    min_steps: int = 10_000
    learning_rate: float = 1.0
    seed: int = 42
    sample: SampleLimits = SampleLimits(rows=5_000, text_bytes=12 * 2**20)


class _Features:
    """Hashed features for a chunk of texts. Word and subword features are computed once per distinct word."""

    def __init__(self, texts: pa.Array, settings: ClassifierSettings):
        words, n_words = split_words(texts)
        encoded = words.dictionary_encode()
        vocabulary = encoded.dictionary
        hashes = string_hashes(encoded.dictionary)
        self.n_texts = len(texts)
        self.n_distinct = len(vocabulary)
        self.word = values(encoded.indices)
        self.text_of_word = owners(n_words)

        def to_rows(feature_hashes: np.ndarray) -> np.ndarray:
            return (
                (feature_hashes >> np.uint64(32)) * settings.n_buckets >> np.uint64(32)
            ).astype(np.int32)

        padded = pc.binary_join_element_wise("<", vocabulary, ">", "")
        code_points = np.frombuffer(
            "".join(padded.to_pylist()).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        word_of_char = owners(values(pc.utf8_length(padded)))
        self.within_words = [(np.arange(len(vocabulary)), to_rows(hashes))]
        for n in settings.char_grams:
            ngrams = ngram_hashes(code_points, n)
            within_word = np.flatnonzero(
                word_of_char[: len(ngrams)] == word_of_char[n - 1 :]
            )
            self.within_words.append(
                (word_of_char[within_word], to_rows(ngrams[within_word]))
            )

        bigrams = np.where(
            self.word[1:] == self.word[:-1],
            SAME_WORD_AGAIN,
            to_rows(ngram_hashes(hashes[self.word], 2)),
        )
        within_text = self.text_of_word[1:] == self.text_of_word[:-1]
        self.text_of_other = np.concatenate(
            [self.text_of_word[1:][within_text], np.arange(len(texts))]
        )
        self.other = np.concatenate(
            [bigrams[within_text], np.full(len(texts), END_OF_TEXT)]
        )

    def means(self, weights: np.ndarray) -> np.ndarray:
        """Return the mean feature weight of each text, given one weight per bucket."""
        word_sums = sum(
            np.bincount(word, weights[row], self.n_distinct)
            for word, row in self.within_words
        )
        word_counts = sum(
            np.bincount(word, minlength=self.n_distinct)
            for word, _ in self.within_words
        )
        return self._totals(word_sums, weights[self.other]) / self._totals(
            word_counts, None
        )

    def _totals(self, per_word: np.ndarray, per_other: np.ndarray | None) -> np.ndarray:
        word_totals = np.bincount(self.text_of_word, per_word[self.word], self.n_texts)
        return word_totals + np.bincount(self.text_of_other, per_other, self.n_texts)

    def bags(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's distinct feature buckets and their relative frequencies."""
        word, row = (np.concatenate(part) for part in zip(*self.within_words))
        per_word = np.bincount(word, minlength=self.n_distinct)
        row = row[np.argsort(word, kind="stable")][
            run_indices(run_starts(per_word)[self.word], per_word[self.word])
        ]
        text_idx = np.concatenate(
            [np.repeat(self.text_of_word, per_word[self.word]), self.text_of_other]
        )
        keys, counts = np.unique(
            text_idx << 32 | np.concatenate([row, self.other]), return_counts=True
        )
        buckets = keys.astype(np.int32)
        freqs = (counts / np.bincount(text_idx)[keys >> 32]).astype(np.float32)
        offsets = keys.searchsorted(np.arange(self.n_texts + 1) << 32)
        return [
            (buckets[start:end], freqs[start:end]) for start, end in pairwise(offsets)
        ]


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model with one embedding per bucket and one output weight vector per class."""

    embeddings: np.ndarray
    output: np.ndarray
    settings: ClassifierSettings

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)`` for each row of ``docs``: the probability of label 1, based only on the text.

        A null text is scored as an empty string, null ids are passed through, and duplicate rows are preserved. Texts
        are never truncated, other columns are ignored, and empty input returns no rows.
        """
        # Averaging and the output layer are both linear, so tasks need only each bucket's contribution to the log-odds.
        log_odds = self.embeddings @ (self.output[1] - self.output[0])
        settings = self.settings

        def score_texts(texts: pa.Array) -> dict:
            return {
                "score": np.exp(
                    -np.logaddexp(0, -_Features(texts, settings).means(log_odds))
                )
            }

        return map_texts(docs, score_texts, "score double")


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityClassifier:
    """Fit a classifier on a ``labelled_sample``. With no labelled rows, the model scores every text 0.5."""
    sample = (
        labelled_sample(docs, labels, settings.sample, settings.seed)
        .toArrow()
        .sort_by("doc_id")
    )
    bags = [
        bag
        for chunk in text_chunks(sample.to_batches())
        for bag in _Features(chunk["text"], settings).bags()
    ]
    return _run_gradient_descent(bags, sample["label"].to_pylist(), settings)


def _run_gradient_descent(
    bags: list[tuple[np.ndarray, np.ndarray]],
    labels: list[int],
    settings: ClassifierSettings,
) -> QualityClassifier:
    rng = np.random.default_rng(settings.seed)
    shape = (settings.n_buckets, settings.dimensions)
    embeddings = np.zeros(shape, np.float32)
    output = rng.normal(
        0, settings.dimensions**-0.5, (2, settings.dimensions)
    ).astype(np.float32)
    epochs = max(settings.epochs, -(-settings.min_steps // len(bags))) if bags else 0
    order = [example for _ in range(epochs) for example in rng.permutation(len(bags))]
    for step, example in enumerate(order):
        buckets, freqs = bags[example]
        vectors = embeddings.take(buckets, axis=0)
        hidden = freqs @ vectors
        logits = output @ hidden
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[labels[example]] -= 1
        error *= settings.learning_rate * (1 - step / len(order))
        # L2-normalize the frequencies so the mean embedding moves about as far for a long text as for a short one.
        embeddings[buckets] = vectors - np.outer(
            freqs / np.sqrt(freqs @ freqs), error @ output
        )
        output -= 0.1 * np.outer(error, hidden)
    return QualityClassifier(embeddings, output, settings)
