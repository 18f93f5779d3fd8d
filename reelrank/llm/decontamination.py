"""Benchmark contamination detection in training documents, using SimHash over sliding windows.

Each document window of roughly a benchmark item's length is fingerprinted from its word bigrams. A multi-index over the
items returns all fingerprints within a Hamming radius, and each candidate is verified by computing the exact weighted
fraction of the item's shingles contained in the window. Documents shorter than a window are fingerprinted whole.
The search only scans documents and never shuffles them.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, inline, lit

from reelrank.llm.corpus import document_key, anti_join_by_key
from reelrank.llm.simhash import HammingIndex, SlidingFingerprints
from reelrank.llm.text_arrays import (
    filter_texts,
    ngram_hashes,
    map_texts,
    pad_runs,
    split_words,
    string_hashes,
)
from reelrank.plans.arrow import to_list_column, list_lengths, run_starts, values
from reelrank.plans.joins import bucket
from reelrank.plans.limits import count_chunks
from reelrank.plans.staging import stage, stage_and_measure

MAX_STRIDE = 32
# Fingerprint windows in batches to bound memory usage regardless of text length.
WINDOWS_PER_BATCH = 2**15
LEAKS_ARROW_TYPE = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "similarity": pa.float64(), "first_word": pa.int64()}
    )
)


@dataclass(frozen=True)
class LeakSettings:
    """Settings for benchmark leak detection.

    Attributes:
        shingle_words: words per shingle, at least two. Shorter items have no shingles and never match.
        min_similarity: minimum fraction of an item's shingle weight that one window must contain. Shingles are weighted
            by ``ln(1 + total items / items containing the shingle)``, which downweights phrasing common to a benchmark.
        radius: maximum Hamming distance between 64-bit fingerprints for a candidate match. A verbatim copy has distance
            0 and is always found; changing one word in thirty flips about eight bits.
        shard_words: approximate words per benchmark shard, which each task holds in memory. Each shard requires one
            scan of the documents; sharding does not affect the result.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11
    shard_words: int = 500_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 2
            or self.radius < 0
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                f"Shingles need two words, the radius no sign, and the similarity a share: {self}"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return ``(doc_id, item_id, similarity, first_word)`` for each ``benchmark`` item found in a row of ``docs``.

    Words are runs of letters and digits, compared case-insensitively. ``first_word`` is the zero-based offset of the
    overlap in the best-matching window, with ties going to the earliest. Null and empty texts on either side never
    match. Null ids are passed through, duplicate documents each produce their own rows, and duplicate items count once.
    Texts are never truncated, other columns are ignored, and the result is empty if either input is empty.
    """
    _, shards = _build_shards(benchmark, settings)
    return _scan_shards(docs, shards).select("key.doc_id", inline("leaks"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a leak, preserving all columns.

    A single-shard benchmark filters rows during the scan. With multiple shards, the combined matches are anti-joined.
    """
    n_shards, shards = _build_shards(benchmark, settings)
    if n_shards == 1:
        return filter_texts(docs, next(shards).are_clean)
    return anti_join_by_key(docs, _scan_shards(docs, shards), document_key())


def _scan_shards(docs: DataFrame, shards: Iterator["_Shard"]) -> DataFrame:
    schema = (
        "leaks array<struct<item_id: bigint, similarity: double, first_word: bigint>>"
    )
    scans = (
        map_texts(docs, shard, schema, [document_key().alias("key")])
        for shard in shards
    )
    return reduce(
        DataFrame.union, (stage(scan.filter(F.size("leaks") > 0)) for scan in scans)
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    words, n_words = split_words(
        pc.replace_substring_regex(casefolded, r"[^\pL\pN\pM\s]+", " ")
    )
    return string_hashes(words), n_words


def _build_shards(
    benchmark: DataFrame, settings: LeakSettings
) -> tuple[int, Iterator["_Shard"]]:
    """Return the shard count and an iterator over shards of about ``shard_words``, with global shingle weights."""

    def parse_items(texts: pa.Array) -> dict:
        words, n_words = _hash_words(texts)
        shingles = (
            ngram_hashes(item, settings.shingle_words)
            for item in np.split(words, run_starts(n_words)[1:])
        )
        return {
            "words": to_list_column(words.view(np.int64), n_words),
            "shingles": [
                np.unique(item_shingles).view(np.int64) for item_shingles in shingles
            ],
        }

    distinct_items = benchmark.select(col("item_id").cast("long"), "text").distinct()
    parsed = map_texts(
        distinct_items,
        parse_items,
        "words array<bigint>, shingles array<bigint>",
        ["item_id"],
    )
    items, (n_items, n_words) = stage_and_measure(
        parsed.filter(F.size("shingles") > 0),
        count("*"),
        coalesce(F.sum(F.size("words")), lit(0)),
    )
    n_shards = count_chunks(n_words, settings.shard_words)
    items = items.withColumn("shard", bucket(n_shards, "item_id", "words"))
    occurrences = items.select("shard", explode("shingles").alias("shingle"))
    common_shingles = stage(
        occurrences.groupBy("shingle").count().filter(col("count") > 1)
    )

    def load_shard(shard_id: int) -> _Shard:
        in_shard = col("shard") == shard_id
        counts = common_shingles.join(
            occurrences.filter(in_shard), "shingle", "left_semi"
        ).collect()
        return _Shard(
            items.filter(in_shard).select("item_id", "words").toArrow(),
            dict(counts),
            n_items,
            settings,
        )

    return n_shards, map(load_shard, range(n_shards))


def _window_shape(n_bigrams: int) -> tuple[int, int]:
    """Return the window size and stride used to search for an item with ``n_bigrams`` word bigrams.

    The item is indexed at ``stride`` consecutive offsets, so some document window aligns exactly with one of them.
    Windows cover more than three quarters of the item, and sizes are rounded so items of similar length share a shape.
    This limits the search to about two dozen windows per word, regardless of the item lengths in the benchmark.
    """
    step = 2 ** max(n_bigrams.bit_length() - 4, 0)
    stride = min(step, MAX_STRIDE)
    return (n_bigrams - stride + 1) // step * step, stride


class _Shard:
    """A benchmark shard that tasks call on batches of texts. Its indexes are built lazily on the first call."""

    def __init__(
        self,
        items: pa.Table,
        common_shingles: dict[int, int],
        n_items: int,
        settings: LeakSettings,
    ):
        self.ids = items["item_id"].to_pylist()
        self.words = [values(words.values).view(np.uint64) for words in items["words"]]
        self.common_shingles = common_shingles
        self.n_items = n_items
        self.settings = settings
        self.indexes: dict[
            tuple[int, int], tuple[HammingIndex, list[tuple[int, int]]]
        ] = {}

    def __call__(self, texts: pa.Array) -> dict:
        words, n_words = _hash_words(texts)
        starts = run_starts(n_words)
        best_matches = [{} for _ in n_words]
        for row, offset, item in sorted(set(self._candidates(words, n_words))):
            similarity, first_word = self._verify(
                words[starts[row] : starts[row] + n_words[row]], offset, item
            )
            if (
                similarity >= self.settings.min_similarity
                and similarity > best_matches[row].get(item, (None, 0))[1]
            ):
                best_matches[row][item] = (self.ids[item], similarity, first_word)
        return {
            "leaks": pa.array(
                [list(matches.values()) for matches in best_matches], LEAKS_ARROW_TYPE
            )
        }

    def are_clean(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean mask of the texts that contain none of this shard's items."""
        return list_lengths(self(texts)["leaks"]) == 0

    def _build_indexes(self) -> None:
        fingerprints = defaultdict(list)
        entries = defaultdict(list)
        for item, words in enumerate(self.words):
            bigrams = ngram_hashes(words, 2)
            size, stride = shape = _window_shape(len(bigrams))
            fingerprints[shape].append(
                SlidingFingerprints(bigrams[: size + stride - 1], size).windows(size)
            )
            entries[shape] += [(item, offset) for offset in range(stride)]
        for shape, arrays in fingerprints.items():
            self.indexes[shape] = (
                HammingIndex(np.concatenate(arrays), self.settings.radius),
                entries[shape],
            )

    def _candidates(
        self, words: np.ndarray, n_words: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(row index, expected start word, item index)`` for each window within an item's Hamming radius."""
        if not self.indexes:
            self._build_indexes()
        # Pad each text to start at a multiple of every stride, so its windows do not depend on preceding texts.
        padded_lengths = -(-n_words // MAX_STRIDE) * MAX_STRIDE
        bigrams = ngram_hashes(pad_runs(words, n_words, padded_lengths), 2)
        starts = run_starts(padded_lengths)
        max_size = max((size for size, _ in self.indexes), default=0)
        is_short = (self.settings.shingle_words <= n_words) & (n_words <= max_size)
        for batch_start in range(0, len(bigrams) if max_size else 0, WINDOWS_PER_BATCH):
            sliding = SlidingFingerprints(
                bigrams[batch_start : batch_start + WINDOWS_PER_BATCH + max_size - 1],
                max_size,
            )
            short_rows = np.flatnonzero(
                is_short
                & (batch_start <= starts)
                & (starts < batch_start + WINDOWS_PER_BATCH)
            )
            short_fingerprints = sliding.stretches(
                starts[short_rows] - batch_start, n_words[short_rows] - 1
            )
            for (size, stride), (index, entries) in self.indexes.items():
                has_no_window = n_words[short_rows] <= size
                query_rows = short_rows[has_no_window].tolist()
                for query, entry in index.search(short_fingerprints[has_no_window]):
                    yield query_rows[query], 0, entries[entry][0]
                for window, entry in index.search(sliding.windows(size, stride)):
                    row = (
                        int(starts.searchsorted(batch_start + window * stride, "right"))
                        - 1
                    )
                    window_start, (item, offset) = (
                        batch_start + window * stride - int(starts[row]),
                        entries[entry],
                    )
                    if window_start + size < n_words[row]:
                        yield row, window_start - offset, item

    def _verify(
        self, words: np.ndarray, offset: int, item: int
    ) -> tuple[float, int | None]:
        """Return the fraction of the item's shingle weight in a window and the word offset of the first shared shingle.

        The window is extended by an eighth on each side to allow for inserted words.
        """
        length = len(self.words[item])
        start = max(offset - length // 8, 0)
        end = offset + length + length // 8
        expected = set(self._shingles(self.words[item]))
        observed = self._shingles(words[start:end])
        first_word = next(
            (i for i, shingle in enumerate(observed, start) if shingle in expected),
            None,
        )
        return (
            round(
                self._weight(expected.intersection(observed)) / self._weight(expected),
                12,
            ),
            first_word,
        )

    def _shingles(self, words: np.ndarray) -> list[int]:
        return ngram_hashes(words, self.settings.shingle_words).view(np.int64).tolist()

    def _weight(self, shingles: set[int]) -> float:
        return math.fsum(
            math.log1p(self.n_items / self.common_shingles.get(shingle, 1))
            for shingle in shingles
        )
