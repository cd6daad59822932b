"""Vectorized tokenization of text batches into flat arrays, and rolling hashes over them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from stationflow.llm.arrays import (
    from_binary_array,
    slice_by_text_size,
    to_binary_array,
)

# Arbitrary odd multipliers for two independent polynomial hashes.
BASE = 0xD6E8FEB86659FD93
OTHER_BASE = 0xA24BAED4963EE405

_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, where word `i` is `data[starts[i]:ends[i]]`.

    `bounds` holds the text boundaries as word offsets, and `text_bounds` as byte offsets.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def vocabulary(self) -> tuple[pa.BinaryArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = to_binary_array(self.data, offsets)
        encoded = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab, indices = self.vocabulary()
        digests = map(xxhash.xxh3_64_intdigest, vocab.to_numpy(zero_copy_only=False))
        return np.fromiter(digests, np.uint64, len(vocab))[indices]


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts on ASCII whitespace."""
    return _split(*from_binary_array(texts))


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase tokens of Unicode letters and digits."""
    lower = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION_PATTERN, " "
    )
    data, bounds = from_binary_array(lower)
    return _split(
        np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8), bounds
    )


def word_count(text: Column | str) -> Column:
    """Count the words in each value of a text column, which must not contain nulls."""

    def count(texts: pa.Array) -> pa.Array:
        slices = slice_by_text_size([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [pa.array(split_words(batch["text"]).counts) for batch in slices]
        )

    return arrow_udf(count, "bigint")(text)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def _split(data: np.ndarray, text_bounds: np.ndarray) -> Words:
    non_space = ~is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = non_space[1:] != non_space[:-1]
    is_boundary[text_bounds] = True
    starts = np.flatnonzero(non_space & is_boundary[:-1])
    ends = np.flatnonzero(non_space & is_boundary[1:]) + 1
    return Words(data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds))


def rolling_hashes(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, base: int = BASE
) -> np.ndarray:
    """Compute the Rabin-Karp hash of each span of `symbols`, modulo 2**64, in O(1) per span.

    A span's polynomial is the difference of two prefix polynomials, divided by the power of
    `base` at its start. `base` must be odd so that it has a modular inverse.
    """

    def compute_powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(symbols), factor, np.uint64))

    prefixes = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * compute_powers(base), out=prefixes[1:])
    return (prefixes[starts + lengths] - prefixes[starts]) * compute_powers(
        pow(base, -1, 2**64)
    )[starts]
