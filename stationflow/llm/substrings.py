"""Deduplicate repeated passages across the corpus using Rabin-Karp hashes of word windows."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stationflow.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    reduce_rows,
    to_binary_array,
    to_list_array,
)
from stationflow.llm.corpus import select_texts
from stationflow.llm.tally import Occurrences, map_with_key_totals
from stationflow.llm.words import OTHER_BASE, Words, rolling_hashes, split_words

_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint,"
    " removed array<struct<start: bigint, end: bigint>>"
)


def remove_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs earlier.

    An occurrence is earlier if it has a smaller `doc_id` or starts earlier in the same text, so the
    first occurrence of a passage is kept. Windows are compared on the original input, and matching
    is sensitive to case and punctuation.

    Returns one row per document with `doc_id`, the remaining `text` (original spacing preserved),
    `n_words` before removal, `n_removed`, and `removed`: the maximal removed spans as zero-based,
    end-exclusive word indices.

    Texts that are empty or shorter than the window are unchanged, and null texts become empty.
    Rows with a null id are dropped, duplicate ids are deduplicated by keeping the maximum text, and
    other columns are ignored. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    extract_keys = partial(_hash_windows, window)
    remove_repeats = partial(_remove_repeats, window)
    return map_with_key_totals(
        select_texts(documents),
        extract_keys,
        np.minimum,
        remove_repeats,
        _RESULT_SCHEMA,
    )


def _enumerate_windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document row index and starting word index of every window."""
    counts = np.maximum(words.counts - window + 1, 0)
    return lengths_to_row_indices(counts), concat_ranges(words.bounds[:-1], counts)


def _hash_windows(window: int, block: pa.Table) -> Occurrences:
    """Hash every window and pair it with its `doc_id`, to be reduced to a corpus-wide minimum."""
    words = split_words(block["text"])
    row_indices, starts = _enumerate_windows(words, window)
    word_hashes = words.hashes()
    keys = rolling_hashes(word_hashes, starts, window)
    bucket_hashes = rolling_hashes(word_hashes, starts, window, OTHER_BASE)
    return Occurrences(
        words, row_indices, keys, bucket_hashes, block["doc_id"].to_numpy()[row_indices]
    )


def _remove_repeats(
    window: int,
    block: pa.Table,
    found: Occurrences,
    earliest: np.ndarray,
    first: np.ndarray,
) -> pa.Table:
    words = found.words
    is_duplicate = (earliest < found.figures) | ~first
    row_indices, starts = (
        values[is_duplicate] for values in _enumerate_windows(words, window)
    )

    # Merge overlapping or adjacent windows within each document.
    is_span_start = (np.diff(row_indices, prepend=-1) > 0) | (
        np.diff(starts, prepend=0) > window
    )
    row_indices = row_indices[is_span_start]
    span_starts = starts[is_span_start]
    span_ends = starts[np.roll(is_span_start, -1)] + window
    bounds = np.searchsorted(row_indices, np.arange(len(block) + 1))
    doc_starts = words.bounds[row_indices]
    spans = pa.StructArray.from_arrays(
        [span_starts - doc_starts, span_ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text": _remove_word_spans(words, span_starts, span_ends, bounds),
            "n_words": words.counts,
            "n_removed": reduce_rows(np.add, span_ends - span_starts, bounds),
            "removed": to_list_array(spans, bounds),
        }
    )


def _remove_word_spans(
    words: Words, span_starts: np.ndarray, span_ends: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Return the texts with the given word spans and their trailing whitespace removed."""
    text_ends = np.repeat(words.text_bounds[1:], np.diff(bounds))
    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends], text_ends
    )
    edges = np.column_stack([byte_starts, byte_ends]).ravel()
    segment_lengths = np.diff(edges, prepend=0, append=len(words.data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    lengths = np.diff(words.text_bounds) - reduce_rows(
        np.add, byte_ends - byte_starts, bounds
    )
    return to_binary_array(words.data[keep_mask], lengths_to_offsets(lengths)).cast(
        pa.string()
    )
