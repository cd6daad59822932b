"""Find benchmark passages in training documents using spaced seeds, allowing word substitutions.

A seed is a hash of the words that a mask selects from a short span; zeros in the mask mark ignored
words (Ma, Tromp and Li, "PatternHunter", 2002). The masks are chosen so that, wherever the
substitutions fall in a matching window, at least one mask placement avoids them all. Joining both
sides on seed therefore has no false negatives, and each hit is then verified against its context.

Document seeds are prefiltered with a Bloom filter of the benchmark seeds, so that only likely hits
are shuffled. The filter's size is capped; a benchmark that saturates it only sends more false
positives to the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    col,
    collect_set,
    flatten,
    sequence,
    size,
    struct,
    transform,
    zeroifnull,
)

from stationflow.llm.arrays import (
    from_binary_array,
    lengths_to_row_indices,
    splitmix64,
    slice_by_text_size,
    to_binary_array,
)
from stationflow.llm.corpus import staged, select_texts, sanitize_text
from stationflow.llm.words import BASE, split_normalized_words
from stationflow.operators.joins import lookup_join

_FILTER_BITS_PER_SEED, _FILTER_PROBES = 32, 6
_MIN_FILTER_BITS, _MAX_FILTER_BITS = 2**22, 2**28
_HITS_PER_BATCH = 2**16

# Padding value for word positions beyond either end of a text.
_PAD = 0

_SEED_SCHEMA = "id bigint, position bigint, width int, seed bigint, context binary"
_OVERLAP_SCHEMA = "doc_id bigint, item_id bigint, start bigint, end bigint"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class MatchConfig:
    """Overlap criteria: `window` consecutive words with at most `substitutions` mismatches.

    An item shorter than the window must match exactly and in full. Items with fewer than `shortest`
    words are ignored, because they would match by chance.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110111", "1110110011", "11010010111")
    shortest: int = 8

    def __post_init__(self) -> None:
        if (
            not 0 <= self.substitutions < self.window
            or not 0 < self.shortest <= self.window
        ):
            raise ValueError(
                "substitutions and the shortest item must fit in the window"
            )
        if any(
            len(mask) > self.window or mask[:1] + mask[-1:] != "11"
            for mask in self.masks
        ):
            raise ValueError("a mask must fit in the window and begin and end with 1")
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks would miss substitutions at words {mismatches}"
                )

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Flag documents that overlap an item (`item_id`, `text`) in `benchmark`.

    Words are runs of letters and digits, compared case-insensitively. Returns one row per document
    with `doc_id`, `contaminated`, `n_overlap_words` (words inside a matching window) and `item_id`,
    the smallest matching item ID.

    Null or empty text is never flagged, and an empty benchmark flags nothing. Documents with a null
    ID are dropped, and duplicate IDs keep the row with the greatest text. All benchmark items are
    used, even with null or duplicate IDs. Other columns are ignored; empty input returns no rows.
    """
    texts_df = select_texts(documents)
    covered_positions = transform(
        collect_set(struct("start", "end")),
        lambda span: sequence(span.start, span.end - 1),
    )
    n_covered = size(array_distinct(flatten(covered_positions)))
    overlaps_by_doc = _overlaps(texts_df, benchmark, matching).groupBy("doc_id")
    contaminated_df = overlaps_by_doc.agg(
        n_covered.alias("n"), F.min("item_id").alias("item")
    )
    return texts_df.join(contaminated_df, "doc_id", "left").select(
        "doc_id",
        col("n").isNotNull().alias("contaminated"),
        zeroifnull("n").cast("bigint").alias("n_overlap_words"),
        col("item").alias("item_id"),
    )


def _overlaps(
    texts_df: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the word range [`start`, `end`) covered by the matching windows of each verified hit."""
    items_df = benchmark.select(
        col("item_id").cast("bigint").alias("id"), sanitize_text()
    )
    item_seeds_df = staged(
        items_df.mapInArrow(partial(_extract_seeds, matching, None), _SEED_SCHEMA)
        .groupBy("seed", "width", col("context").alias("item_context"))
        .agg(F.min("id").alias("item_id"))
    )
    bloom_filter = texts_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds_df.select("seed"))
    )
    doc_seeds_df = texts_df.toDF("id", "text").mapInArrow(
        partial(_extract_seeds, matching, bloom_filter), _SEED_SCHEMA
    )
    hits_df = lookup_join(doc_seeds_df.drop("width"), item_seeds_df, ["seed"])
    return hits_df.mapInArrow(partial(_verify_hits, matching), _OVERLAP_SCHEMA)


def _extract_seeds(
    matching: MatchConfig, screen: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield seeds with their context words.

    `screen` is the broadcast Bloom filter that prefilters document seeds, or None for benchmark items.
    """
    window = matching.window
    context_offsets = np.arange(-matching.lead, matching.window)
    for batch in slice_by_text_size(batches):
        words = split_normalized_words(batch["text"])
        row_indices = lengths_to_row_indices(words.counts)
        positions = np.arange(len(row_indices)) - words.bounds[row_indices]
        lengths = words.counts[row_indices]
        padded_indices = np.arange(len(row_indices)) + window * (row_indices + 1)
        padded_hashes = np.full(
            len(row_indices) + window * (len(batch) + 1), _PAD, np.uint64
        )
        padded_hashes[padded_indices] = words.hashes()

        # Items shorter than the window are matched by an extra contiguous seed at their start.
        for mask_index, mask in enumerate(("1" * matching.shortest, *matching.masks)):
            seeds = np.full(len(padded_hashes) - window, mask_index + 1, np.uint64)
            for offset in _mask_offsets(mask):
                seeds *= BASE
                seeds += padded_hashes[offset : offset + len(seeds)]
            seeds = seeds[padded_indices]
            if screen is not None:
                selected = _query_bloom_filter(seeds, screen.value)
            elif mask_index:
                selected = np.flatnonzero(lengths >= window)
            else:
                selected = np.flatnonzero((lengths < window) & (positions == 0))
            selected = selected[positions[selected] + len(mask) <= lengths[selected]]

            for start in range(0, len(selected), _HITS_PER_BATCH):
                chunk = selected[start : start + _HITS_PER_BATCH]
                contexts = padded_hashes[
                    padded_indices[chunk, None] + context_offsets
                ].ravel()
                yield pa.record_batch(
                    {
                        "id": batch["id"].take(row_indices[chunk]),
                        "position": positions[chunk],
                        "width": np.minimum(lengths[chunk], window).astype(np.int32),
                        "seed": seeds[chunk].view(np.int64),
                        "context": to_binary_array(
                            contexts, np.arange(len(chunk) + 1) * len(context_offsets)
                        ),
                    }
                )


def _verify_hits(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify each hit by counting mismatched words in a sliding window over its context."""
    shifts = np.arange(matching.lead + 1)
    for hits in batches:
        doc_context, item_context = (
            from_binary_array(hits[name], np.uint64)[0].reshape(
                -1, matching.lead + matching.window
            )
            for name in ("context", "item_context")
        )
        widths = hits["width"].to_numpy()
        max_mismatches = np.where(widths == matching.window, matching.substitutions, 0)
        costs = np.where(
            (doc_context == _PAD) | (item_context == _PAD),
            matching.window,
            doc_context != item_context,
        )
        prefix_sums = np.pad(costs.cumsum(axis=1), ((0, 0), (1, 0)))
        window_costs = (
            np.take_along_axis(prefix_sums, shifts + widths[:, None], 1)
            - prefix_sums[:, shifts]
        )
        matches = window_costs <= max_mismatches[:, None]
        positions = hits["position"].to_numpy()
        overlaps = {
            "doc_id": hits["id"],
            "item_id": hits["item_id"],
            "start": positions - matching.lead + matches.argmax(axis=1),
            "end": positions - matches[:, ::-1].argmax(axis=1) + widths,
        }
        yield pa.record_batch(overlaps).filter(matches.any(axis=1))


def _bloom_probe(
    seeds: np.ndarray, probe_index: int, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter cell index and bit mask for one probe of each seed."""
    hashes = splitmix64(seeds + probe_index) if probe_index else seeds
    return ((hashes >> 32) & (n_cells - 1)).view(np.int64), 1 << ((hashes >> 26) & 63)


def _query_bloom_filter(seeds: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    candidates = np.arange(len(seeds))
    for probe_index in range(_FILTER_PROBES):
        cell, bit = _bloom_probe(seeds, probe_index, len(cells))
        passed = np.flatnonzero((cells[cell] & bit) != 0)
        candidates = candidates[passed]
        seeds = seeds[passed]
    return candidates


def _build_bloom_filter(seeds_df: DataFrame) -> np.ndarray:
    """Build the Bloom filter on the executors, capped at 32 MiB regardless of benchmark size."""
    n_bits = min(
        max(seeds_df.count() * _FILTER_BITS_PER_SEED, _MIN_FILTER_BITS),
        _MAX_FILTER_BITS,
    )
    n_cells = 2 ** (n_bits - 1).bit_length() // 64

    def compute_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probe_index in range(_FILTER_PROBES):
                cell, bit = _bloom_probe(
                    batch["seed"].to_numpy().view(np.uint64), probe_index, n_cells
                )
                yield pa.record_batch({"cell": cell, "bits": bit.view(np.int64)})

    probes_by_cell = seeds_df.mapInArrow(
        compute_probes, "cell bigint, bits bigint"
    ).groupBy("cell")
    nonzero_cells = probes_by_cell.agg(bit_or("bits").alias("bits")).toArrow()
    cells = np.zeros(n_cells, np.uint64)
    cells[nonzero_cells["cell"].to_numpy()] = (
        nonzero_cells["bits"].to_numpy().view(np.uint64)
    )
    return cells
