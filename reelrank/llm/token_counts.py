"""Count byte-level BPE tokens without materializing the encoded output.

Each pre-tokenized piece starts as a linked list of bytes. A min-heap yields the lowest-ranked adjacent pair to merge
until no merge rule applies. The token count is the byte count minus the merge count, computed in O(n log n) per piece.
"""

import json
import os
import sys
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Regex
from tokenizers.normalizers import Replace

from reelrank.llm.corpus import text_or_empty
from reelrank.llm.text_arrays import map_texts

# Byte-level pre-tokenization pattern. BPE merges are applied to each matched piece independently.
PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that map to their own code point in a tokenizer file. The rest map, in order, to code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
MAX_CACHED_PIECES = 600_000
MAX_CACHED_PIECE_LENGTH = 32


class TokenCounter(dict):
    """Token counter matching the ``tokenizers`` library with special token insertion, truncation and padding disabled.

    The dict itself is a bounded cache of token counts per piece, populated on lookup.
    """

    def __init__(
        self,
        merges: list[tuple[bytes, bytes]],
        whole_tokens: list[str],
        add_prefix_space: bool,
        too_new: str,
    ):
        self._too_new, self._as_symbols = frozenset(too_new), dict.fromkeys(
            map(ord, too_new), "#"
        )
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        longest_first = sorted(whole_tokens, key=len, reverse=True)
        self._whole_token = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )
        self._piece = regex.compile(PRETOKENIZER_PATTERN)
        self._add_prefix_space = add_prefix_space

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``. Each special or added token counts as one."""
        parts = self._whole_token.split(text)
        total = len(parts) - 1
        for part in filter(None, parts):
            if self._add_prefix_space and not part.startswith(" "):
                part = " " + part
            total += sum(map(self.__getitem__, self._pieces(part)))
        return total

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() or self._too_new.isdisjoint(text):
            return self._piece.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self._piece.finditer(text.translate(self._as_symbols))
        ]

    def __missing__(self, piece: str) -> int:
        data = piece.encode()
        count = len(data) - self._count_merges(data)
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            if len(self) >= MAX_CACHED_PIECES:
                self.clear()
            self[piece] = count
        return count

    def _count_merges(self, data: bytes) -> int:
        """Count BPE merges, breaking rank ties left to right. Symbols are indexed by their starting byte offset."""
        get_rank, n_bytes = self._ranks.get, len(data)
        symbols = [data[i : i + 1] for i in range(n_bytes + 1)]
        heap = [
            (rank, i)
            for i, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(heap)
        prev_offsets = list(range(-1, n_bytes + 1))
        next_offsets = list(range(1, n_bytes + 2))
        n_merges = 0
        while heap:
            rank, left = heappop(heap)
            right = next_offsets[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            merged = symbols[left] = symbols[left] + symbols[right]
            symbols[right] = None
            prev_offset = prev_offsets[left]
            next_offset = next_offsets[right]
            next_offsets[left], prev_offsets[next_offset] = next_offset, left
            n_merges += 1
            # The trailing empty symbol (also reached at index -1) is a sentinel that matches no merge rule.
            if (rank := get_rank((symbols[prev_offset], merged))) is not None:
                heappush(heap, (rank, prev_offset))
            if (rank := get_rank((merged, symbols[next_offset]))) is not None:
                heappush(heap, (rank, left))
        return n_merges


@cache
def _unsupported_unicode_characters() -> str:
    """Return letters and digits that ``tokenizers`` treats as symbols because its Unicode tables predate them."""
    alphanumerics = "".join(
        regex.findall(r"[\p{L}\p{N}]+", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    return Replace(Regex(r"[\p{L}\p{N}]+"), "").normalize_str(alphanumerics)


def read_tokenizer(path: str | os.PathLike) -> dict:
    """Load ``TokenCounter`` arguments from a local ``tokenizer.json``, rejecting anything but plain byte-level BPE."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (
            model.get("type", "BPE"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or config.get("normalizer")
        or any(map(model.get, unsupported_options))
        or any(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    non_printable_bytes = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    unicode_to_byte = dict(enumerate(non_printable_bytes, 0x100))
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return {
        "merges": [
            tuple(
                symbol.translate(unicode_to_byte).encode("latin-1") for symbol in pair
            )
            for pair in pairs
        ],
        "whole_tokens": [token["content"] for token in added_tokens],
        "add_prefix_space": pre_tokenizer.get("add_prefix_space", False),
        "too_new": _unsupported_unicode_characters(),
    }


def count_tokens(docs: DataFrame, tokenizer_file: str | os.PathLike) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for each row of ``docs``. Only the driver needs the tokenizer file.

    Null text is treated as empty. Null ids and duplicate rows are preserved. Text is never truncated, extra columns
    are ignored, and empty input produces an empty result.
    """
    # Workers reuse broadcast values across tasks, so storing the counter there preserves it and its cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"arguments": read_tokenizer(tokenizer_file)}
    )

    def count_batch_tokens(texts: pa.Array) -> dict:
        if "counter" not in broadcast_state.value:
            broadcast_state.value["counter"] = TokenCounter(
                **broadcast_state.value["arguments"]
            )
        return {
            "n_tokens": pa.array(
                map(broadcast_state.value["counter"].count, texts.to_pylist()),
                pa.int64(),
            )
        }

    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    return map_texts(docs, count_batch_tokens, "n_tokens bigint", ["doc_id", n_bytes])
