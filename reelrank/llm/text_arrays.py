"""Executor-side text processing: size-bounded Arrow chunks, and tokenization and hashing over flat arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import StructType

from reelrank.llm.corpus import text_or_empty
from reelrank.plans.arrow import run_indices, run_starts, values

CHUNK_BYTES = 2**20
# Per-row overhead added to the text size, so that a chunk of tiny texts has a bounded number of rows.
ROW_BYTES = 256
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * CHUNK_BYTES

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(text_or_empty()).alias("text")


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``CHUNK_BYTES`` of ``text``, or a single longer text."""
    for batch in batches:
        sizes = values(pc.binary_length(batch["text"])).astype(np.int64) + ROW_BYTES
        chunk_starts = np.flatnonzero(
            np.diff(run_starts(sizes) // CHUNK_BYTES, prepend=-1)
        )
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def _limit_arrow_batch_size(docs: DataFrame) -> None:
    """Set the session's Arrow batch size limit, unless one is already configured.

    A task holds several off-heap copies of each batch, and gains nothing from batches larger than a few chunks.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], dict],
    schema: str,
    passthrough: Iterable[Column | str] = ("doc_id",),
) -> DataFrame:
    """Apply ``func`` to chunks of texts, returning each row's ``passthrough`` columns followed by the computed ones."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            passthrough_arrays = dict(zip(chunk.schema.names[:-1], chunk.columns))
            yield pa.record_batch(passthrough_arrays | func(chunk["text"]))

    _limit_arrow_batch_size(docs)
    input_df = docs.select(*passthrough, sanitized_text())
    return input_df.mapInArrow(
        process_batches,
        StructType([*input_df.schema[:-1], *StructType.fromDDL(schema)]),
    )


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter ``docs`` by applying a vectorized ``predicate`` to chunks of texts. Other columns never leave the JVM."""

    @arrow_udf("boolean")
    def apply_predicate(texts: pa.Array) -> pa.Array:
        masks = (
            predicate(chunk["text"])
            for chunk in text_chunks(pa.table({"text": texts}).to_batches())
        )
        return pa.array(np.concatenate([np.zeros(0, bool), *masks]))

    _limit_arrow_batch_size(docs)
    return docs.filter(apply_predicate(sanitized_text()))


def split_words(
    texts: pa.Array, separator: str | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the word count of each text, splitting on ASCII whitespace by default."""
    word_lists = (
        pc.split_pattern(texts, separator)
        if separator
        else pc.ascii_split_whitespace(texts)
    )
    words = word_lists.flatten()
    is_word = values(pc.binary_length(words)) > 0
    cumulative_counts = np.concatenate([[0], np.cumsum(is_word)])
    return words.filter(is_word), np.diff(cumulative_counts[values(word_lists.offsets)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of the concatenated runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_sums(elements: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each run, preserving the dtype. Empty runs sum to zero."""
    sums = np.zeros((len(lengths), *elements.shape[1:]), elements.dtype)
    sums[lengths > 0] = np.add.reduceat(elements, run_starts(lengths)[lengths > 0])
    return sums


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    mixed = numbers ^ (numbers >> np.uint64(30))
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string, reading it in 8-byte blocks."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, byte_buffer = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    padded = np.concatenate(
        [np.frombuffer(byte_buffer or b"", np.uint8), np.zeros(8, np.uint8)]
    )
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def hash_blocks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        blocks = uint64_view[starts] & LOW_BYTES[np.minimum(bytes_left, 8)]
        return mix64(mix64(blocks) + bytes_left.view(np.uint64) * GOLDEN_GAMMA)

    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = hash_blocks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_idx] - 1) // 8
    str_idx = np.repeat(long_idx, n_extra)
    block_offset = 8 * run_indices(np.ones_like(long_idx), n_extra)
    hashes[long_idx] += run_sums(
        hash_blocks(starts[str_idx] + block_offset, lengths[str_idx] - block_offset),
        n_extra,
    )
    return hashes


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine each window of ``n`` consecutive hashes into an n-gram hash, ordered by start position."""
    n_grams = max(len(hashes) - n + 1, 0)
    combined = hashes[:n_grams].copy()
    for offset in range(1, n):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + n_grams]
    return mix64(combined)


def pad_runs(
    elements: np.ndarray, lengths: np.ndarray, padded_lengths: np.ndarray
) -> np.ndarray:
    """Right-pad each run with zeros to its length in ``padded_lengths``."""
    padded = np.zeros(padded_lengths.sum(), elements.dtype)
    padded[run_indices(run_starts(padded_lengths), lengths)] = elements
    return padded
