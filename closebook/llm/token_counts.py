"""Count byte-level BPE tokens without materializing them.

Text is pre-tokenized the same way as in the tokenizer. The bytes of a pre-token form a linked list, and a
min-heap yields the adjacent pair with the lowest merge rank until none remain. The token count is the number
of bytes minus the number of merges. This takes O(n log n) time, so even a million-byte pre-token is tractable.

A pre-token never extends from a visible character into a following space. Each batch is first split at those
boundaries, without copying, so that Python processes each distinct word only once per batch.
"""

import json
import os
import re
import unicodedata
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from closebook.llm.expressions import prevent_inlining, to_valid_utf8

# Byte-level pre-tokenization pattern: contractions, letters, digits, punctuation and symbols, whitespace.
PIECE = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Fast path for by far the most common kind of pre-token, which needs no further splitting.
PLAIN_WORD = re.compile(" ?[A-Za-z]+")

# Bytes that map to their own code point in a vocabulary file. The rest map to code points from 256 upwards.
PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))

# Limits of the per-task token count cache: maximum entries and maximum pre-token length.
REMEMBERED_PIECES = 600_000
REMEMBERED_LENGTH = 64

# Sentinel for both ends of a pre-token and for symbols consumed by a merge. It is never part of a merge.
NO_SYMBOL = -1


class BpeMerges:
    """Merge lookup tables built from ``left, right, merged`` symbols in rank order. Symbols below 256 are bytes.

    ``ranks[left][right]`` is a pair's 1-based rank, and ``results[rank]`` is the merged symbol.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self.results = [NO_SYMBOL, *(merged for _, _, merged in merges)]
        ranks_by_left: dict[int, dict[int, int]] = {}
        for rank, (left, right, _) in enumerate(merges, 1):
            ranks_by_left.setdefault(left, {})[right] = rank
        empty_ranks: dict[int, int] = {}
        self.ranks = [
            ranks_by_left.get(left, empty_ranks)
            for left in (*range(max(255, *self.results) + 1), NO_SYMBOL)
        ]


def read_tokenizer(path: str) -> tuple[BpeMerges, list[str]]:
    """Read the merges and special tokens from a ``tokenizers`` JSON file. Only plain byte-level BPE is supported."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    is_supported = (
        (model.get("type"), pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

    unprintable = sorted(set(range(256)).difference(PRINTABLE_BYTES))
    symbol_ids = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(unprintable)
    }

    def get_symbol_id(token: str) -> int:
        return symbol_ids.setdefault(token, len(symbol_ids))

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = BpeMerges(
        [
            (get_symbol_id(left), get_symbol_id(right), get_symbol_id(left + right))
            for left, right in pairs
        ]
    )
    return merges, [token["content"] for token in added_tokens]


def count_bpe_tokens(pre_token: bytes, merges: BpeMerges) -> int:
    """Count the symbols remaining after all merges are applied, lowest rank first and leftmost first on ties."""
    ranks = merges.ranks
    results = merges.results
    size = len(pre_token)
    symbols = [*pre_token, NO_SYMBOL]
    next_index = [*range(1, size + 2)]
    prev_index = [*range(-1, size)]
    # Each entry packs a pair's rank and position into one integer, which compares faster than a tuple.
    heap = [
        rank * size + left
        for left in range(size - 1)
        if (rank := ranks[symbols[left]].get(symbols[left + 1]))
    ]
    heapify(heap)
    merge_count = 0
    while heap:
        entry = heappop(heap)
        rank, left = entry // size, entry % size
        right = next_index[left]
        if ranks[symbols[left]].get(symbols[right]) != rank:
            continue
        merge_count += 1
        merged = symbols[left] = results[rank]
        symbols[right] = NO_SYMBOL
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        if rank := ranks[symbols[before]].get(merged):
            heappush(heap, rank * size + before)
        if rank := ranks[merged].get(symbols[after]):
            heappush(heap, rank * size + left)
    return size - merge_count


class _UnassignedCharacter(Exception):
    """Raised for an unassigned code point; whether it is a letter depends on the pre-tokenizer's Unicode version."""


class TokenCounter(dict[str, int]):
    """Token counter that also acts as a bounded cache of counts per pre-token."""

    def __init__(self, merges: BpeMerges, special_tokens: list[str]) -> None:
        self.merges = merges
        # Splitting into words could break a special token at a space, or miss one inside a plain word.
        self.needs_whole_texts = any(
            " " in token or token.isalpha() for token in special_tokens
        )
        self.special = regex.compile(
            "|".join(map(regex.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )

    def __missing__(self, pre_token: str) -> int:
        if not pre_token.isprintable() and "Cn" in map(unicodedata.category, pre_token):
            raise _UnassignedCharacter
        token_count = count_bpe_tokens(pre_token.encode(), self.merges)
        if len(pre_token) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[pre_token] = token_count
        return token_count

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. The array must not contain nulls."""
        if self.needs_whole_texts:
            return np.array([self.count(text.as_py()) for text in texts], np.int64)
        words, word_offsets = _split_into_words(texts)
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array(
            [self.get(word) or self._count_word(word) for word in distinct_words],
            np.int32,
        )
        prefix_sums = np.zeros(len(words) + 1, np.int64)
        np.cumsum(counts[encoded.indices.to_numpy()], out=prefix_sums[1:])
        return np.diff(prefix_sums[word_offsets])

    def count(self, text: str) -> int:
        segments = self.special.split(text)
        return sum(map(self._count_ordinary, segments)) + len(segments) - 1

    def _count_word(self, word: str) -> int:
        return self[word] if PLAIN_WORD.fullmatch(word) else self.count(word)

    def _count_ordinary(self, text: str) -> int:
        try:
            return sum(map(self.__getitem__, PIECE.findall(text)))
        except _UnassignedCharacter:
            pre_tokens = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
            return sum(
                count_bpe_tokens(text[start:end].encode(), self.merges)
                for _, (start, end) in pre_tokens
            )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space that follows a visible ASCII character; return the words and each text's word offset."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    text_offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    text_bytes = np.frombuffer(data, np.uint8)[text_offsets[0] : text_offsets[-1]]
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    # Non-ASCII bytes are negative when viewed as int8.
    is_boundary[1:-1] = (text_bytes[1:] == ord(" ")) & (
        text_bytes[:-1].view(np.int8) > ord(" ")
    )
    is_boundary[text_offsets - text_offsets[0]] = True
    boundaries = np.flatnonzero(is_boundary) + text_offsets[0]
    return pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    ), np.searchsorted(boundaries, text_offsets)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text without added BOS or EOS tokens.

    The tokenizer file is read from ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable) and
    its merges are broadcast. A special token in the text counts as one token. Null and empty texts have
    0 tokens, and every row is counted independently, including duplicates. No shuffle is required.
    """
    path = os.path.join(
        tokenizer_dir or os.environ.get("TOKENIZER_DIR", ""), tokenizer_file
    )
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(path))

    @arrow_udf("bigint")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(*tokenizer.value)
        for texts in batches:
            yield pa.array(counter.count_all(texts))

    return docs.withColumn(
        "n_tokens", prevent_inlining(token_count(to_valid_utf8("text")))
    )
