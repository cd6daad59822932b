"""Sparse bag-of-words features for texts and hashed character n-gram features for words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationflow.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    reduce_rows,
    splitmix64,
    split_by_weight,
)
from stationflow.llm.words import rolling_hashes, split_normalized_words

GRAM_LENGTHS = (3, 4, 5, 6)
_CHARS_PER_CHUNK = 2**18


@dataclass(frozen=True)
class SparseBags:
    """A CSR sparse matrix: `bounds[i:i + 2]` delimits row `i` in `columns` and `weights`."""

    columns: np.ndarray
    weights: np.ndarray | float
    bounds: np.ndarray
    width: int

    def times(self, values: np.ndarray) -> np.ndarray:
        return reduce_rows(
            np.add, values.take(self.columns) * self.weights, self.bounds
        )

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        result = np.zeros(self.width, values.dtype)
        np.add.at(
            result, self.columns, np.repeat(values, np.diff(self.bounds)) * self.weights
        )
        return result


def build_word_bags(texts: pa.Array, padding: int) -> tuple[pa.Array, SparseBags]:
    """Return the vocabulary and term frequencies, normalized by words per text plus `padding`."""
    words = split_normalized_words(texts)
    vocabulary, word_ids = words.vocabulary()
    width = max(len(vocabulary), 1)
    flat_indices, counts = np.unique(
        lengths_to_row_indices(words.counts) * width + word_ids, return_counts=True
    )
    rows, columns = np.divmod(flat_indices, width)
    frequencies = (counts / (words.counts[rows] + padding)).astype(np.float32)
    bounds = rows.searchsorted(np.arange(len(texts) + 1))
    return vocabulary, SparseBags(
        columns.astype(np.int32), frequencies, bounds, len(vocabulary)
    )


def stack_bags(parts: list[tuple[pa.Array, SparseBags]]) -> tuple[pa.Array, SparseBags]:
    """Stack several `build_word_bags` results row-wise over a merged vocabulary."""
    vocabularies, bags = zip(*parts)
    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    id_maps = np.split(
        merged.indices.to_numpy(), lengths_to_offsets([bag.width for bag in bags])[1:-1]
    )
    return merged.dictionary, SparseBags(
        np.concatenate([id_map[bag.columns] for id_map, bag in zip(id_maps, bags)]),
        np.concatenate([bag.weights for bag in bags]),
        lengths_to_offsets(np.concatenate([np.diff(bag.bounds) for bag in bags])),
        len(merged.dictionary),
    )


def build_subword_bags(vocabulary: pa.Array, n_buckets: int) -> SparseBags:
    """Map each word to hash buckets: one per n-gram of `<word>` and one for the whole word."""
    delimited_words = pc.binary_join_element_wise(
        "<", vocabulary.cast(pa.string()), ">", ""
    )
    all_lengths = pc.utf8_length(delimited_words).to_numpy().astype(np.int64)
    bounds = lengths_to_offsets(
        1 + sum(np.maximum(all_lengths - n + 1, 0) for n in GRAM_LENGTHS)
    )
    buckets = np.empty(bounds[-1], np.int32)
    for chunk in split_by_weight(all_lengths, _CHARS_PER_CHUNK):
        text = "".join(delimited_words[chunk].to_numpy(zero_copy_only=False))
        lengths = all_lengths[chunk]
        char_hashes = splitmix64(np.frombuffer(text.encode("utf-32-le"), np.uint32))
        starts = lengths_to_offsets(lengths)[:-1]
        write_offsets = bounds[chunk] + 1
        output_indices = [bounds[chunk]]
        ngram_starts = [starts]
        ngram_lengths = [lengths]
        for n in GRAM_LENGTHS:
            counts = np.maximum(lengths - n + 1, 0)
            output_indices.append(concat_ranges(write_offsets, counts))
            ngram_starts.append(concat_ranges(starts, counts))
            ngram_lengths.append(np.full(counts.sum(), n))
            write_offsets = write_offsets + counts
        hashes = rolling_hashes(
            char_hashes, np.concatenate(ngram_starts), np.concatenate(ngram_lengths)
        )
        buckets[np.concatenate(output_indices)] = (hashes >> 32) * n_buckets >> 32
    return SparseBags(buckets, 1.0, bounds, n_buckets)
