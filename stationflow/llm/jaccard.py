"""Group near-duplicate documents by an exact Jaccard similarity join on their word n-grams.

Uses the filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008). Each set is sorted by ascending n-gram frequency. Two sets that meet the threshold must then
share an n-gram among the first few of each (the prefix), so only prefixes are joined.

1. Count n-grams across the corpus. A document whose prefix contains only n-grams unique to it
   cannot match any other and is pruned. This eliminates most documents.
2. Deduplicate identical sets, so exact duplicates are never paired.
3. Find cliques. In a large cluster of near duplicates, the sets close to the centre are pairwise
   similar by the triangle inequality, so their links are counted without generating pairs.
4. Pack similar sets into bundles of bounded size, which Spark joins on their prefix n-grams. This
   reduces the rest of a large cluster to a few rows and spreads the work over many tasks.
5. Join the sets of each bundle pair within a task. Each candidate pair that passes the length,
   positional and suffix filters is verified once. Only a label and link count per set are emitted.
6. Merge overlapping labels into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    max_by,
    pmod,
    posexplode,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from stationflow.llm.arrays import (
    lengths_to_offsets,
    factorize,
    from_list_array,
    lengths_to_row_indices,
    concat_ranges,
    reduce_rows,
    splitmix64,
    to_list_array,
)
from stationflow.llm.corpus import staged, select_texts
from stationflow.llm.tally import Occurrences, map_with_key_totals
from stationflow.llm.words import OTHER_BASE, rolling_hashes, split_words
from stationflow.operators.components import find_connected_components
from stationflow.operators.joins import lookup_join

# Approximate n-grams per bundle. Each set counts as its size plus `_SET_OVERHEAD`.
BUNDLE_LOAD = 2**16
_SET_OVERHEAD = 128

# Each n-gram is packed into one integer that sorts rarest first: floor(2 * log2(frequency)) in the
# high bits and its hash in the low bits.
_HASH_BITS = 56

_DIGEST_COLUMNS = ["digest", "other_digest"]
_LABEL_SCHEMA = "set_id bigint, label bigint, links bigint"
_SET_SCHEMA = (
    "doc_id bigint, size bigint, digest bigint, other_digest bigint, reach bigint, anchor bigint,"
    " shared array<bigint>"
)


def find_near_duplicate_groups(
    documents: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Link documents whose `n`-word shingle sets have a Jaccard similarity of at least `threshold`.

    ASCII letters are lowercased. Returns one row per document with `doc_id`, `n_shingles`,
    `component_id` (the smallest id in its connected component) and `n_links` (the number of
    documents it matches). The join is exact, so a cluster of texts that are all near the threshold
    takes quadratic time.

    A text with fewer than `n` words is a single shingle. A null text, or one without words, has no
    shingles and matches nothing. Rows with a null id are dropped, duplicate ids keep the greatest
    text, and other columns are ignored. Empty input returns no rows.
    """
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be positive and the threshold above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    extract_shingles = partial(_extract_shingles, n)
    sort_shingles = partial(_order_rare_first, min_similarity)
    sets = staged(
        map_with_key_totals(
            select_texts(documents),
            extract_shingles,
            np.add,
            sort_shingles,
            _SET_SCHEMA,
        )
    )
    distinct_sets = staged(
        sets.filter("reach > 1")
        .groupBy(*_DIGEST_COLUMNS)
        .agg(
            F.min("doc_id").alias("set_id"),
            count("*").alias("copies"),
            *(
                F.first(name).alias(name)
                for name in ("size", "reach", "anchor", "shared")
            ),
        )
    )
    candidates = distinct_sets.filter("reach > copies")
    cliques = staged(_find_cliques(candidates, min_similarity))
    members = staged(
        _assign_bundles(candidates.join(cliques.drop("copies"), "set_id", "left"))
    )
    verified = _bundle_pairs(members, min_similarity).mapInArrow(
        partial(_label_sets, min_similarity), _LABEL_SCHEMA
    )
    labels = staged(verified.union(_label_cliques(cliques)))
    link_counts = labels.groupBy("set_id").agg(F.sum("links").alias("links"))
    set_components = (
        distinct_sets.join(
            find_connected_components(labels, "set_id", ["label"]), "set_id", "left"
        )
        .join(link_counts, "set_id", "left")
        .select(*_DIGEST_COLUMNS, "set_id", "group_id", "copies", "links")
    )
    return lookup_join(sets, set_components, _DIGEST_COLUMNS, "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("group_id", "set_id", "doc_id").alias("component_id"),
        (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
    )


def _ceil_fraction(share: Fraction, values: np.ndarray) -> np.ndarray:
    return -(-values * share.numerator // share.denominator)


def _extract_shingles(n: int, block: pa.Table) -> Occurrences:
    """Return the distinct shingles of each document, each with a count of one."""
    words = split_words(pc.ascii_lower(block["text"]))
    shingle_counts = np.maximum(words.counts - n + 1, words.counts > 0)
    doc_indices = lengths_to_row_indices(shingle_counts)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    word_hashes = words.hashes()
    lengths = np.minimum(words.counts, n)[doc_indices]
    keys = rolling_hashes(word_hashes, starts, lengths)
    _, distinct = factorize(keys + splitmix64(np.arange(len(block)))[doc_indices])
    routing_hashes = rolling_hashes(
        word_hashes, starts[distinct], lengths[distinct], OTHER_BASE
    )
    return Occurrences(
        words,
        doc_indices[distinct],
        keys[distinct],
        routing_hashes,
        np.ones(len(routing_hashes), np.int64),
    )


def _order_rare_first(
    least: Fraction,
    block: pa.Table,
    found: Occurrences,
    frequencies: np.ndarray,
    _: np.ndarray,
) -> pa.Table:
    """Sort each document's n-grams rarest first and return one `_SET_SCHEMA` row per document.

    `shared` is the sorted list of n-grams that also occur in other documents. Unique n-grams would
    sort before them and are only counted in `size`. `reach` is the maximum frequency in the prefix.
    `anchor` is the first n-gram in the same frequency bucket as the last prefix n-gram; near
    duplicates tend to have the same anchor.
    """
    sizes = np.bincount(found.owners, minlength=len(block))
    offsets = lengths_to_offsets(sizes)
    min_overlap = _ceil_fraction(least, sizes)
    shared_lengths = np.bincount(found.owners[frequencies > 1], minlength=len(block))
    shared_lengths[shared_lengths < min_overlap] = 0
    shared_mask = (frequencies > 1) & (shared_lengths > 0)[found.owners]

    frequencies = frequencies[shared_mask]
    hashes = (found.keys[shared_mask] >> (64 - _HASH_BITS)).astype(np.int64)
    grams = (2 * np.log2(frequencies)).astype(np.int64) << _HASH_BITS | hashes
    order = np.lexsort((grams, found.owners[shared_mask]))

    prefix_lengths = np.where(shared_lengths > 0, shared_lengths - min_overlap + 1, 0)
    prefix_offsets = lengths_to_offsets(prefix_lengths)
    prefix_indices = order[
        concat_ranges(lengths_to_offsets(shared_lengths)[:-1], prefix_lengths)
    ]
    hash_mask = (1 << _HASH_BITS) - 1
    anchors = (
        reduce_rows(np.maximum, grams[prefix_indices] ^ hash_mask, prefix_offsets)
        ^ hash_mask
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "size": sizes,
            "digest": reduce_rows(np.add, splitmix64(found.keys), offsets).view(
                np.int64
            ),
            "other_digest": reduce_rows(np.add, splitmix64(found.routes), offsets).view(
                np.int64
            ),
            "reach": reduce_rows(
                np.maximum, frequencies[prefix_indices], prefix_offsets
            ),
            "anchor": anchors,
            "shared": to_list_array(grams[order], lengths_to_offsets(shared_lengths)),
        }
    )


def _required_bundle_count() -> Column:
    return ceil(F.sum(col("size") + _SET_OVERHEAD) / BUNDLE_LOAD).alias("parts")


def _find_cliques(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return `set_id`, `copies` and `clique` for the sets that are close to a cluster centre.

    A cluster is a group of sets that share an anchor and exceed one bundle. Its centre consists of
    the n-grams in the majority of those sets. Each set is compared with the largest cluster whose
    centre contains its anchor. Two sets match if their symmetric difference is at most
    `(1 - least) / (1 + least)` of their combined size, which holds if each differs from the centre
    by at most that fraction of its own size.
    """
    clusters = sets.groupBy("anchor").agg(
        count("*").alias("n"), _required_bundle_count()
    )
    centre_grams = staged(
        lookup_join(sets, clusters.filter("parts > 1"), ["anchor"])
        .select(col("anchor").alias("clique"), "n", explode("shared").alias("gram"))
        .groupBy("clique", "n", "gram")
        .count()
        .filter("2 * count > n")
    )
    largest_cluster = max_by("clique", struct("n", "clique")).alias("clique")
    cluster_by_anchor = centre_grams.groupBy(col("gram").alias("anchor")).agg(
        largest_cluster
    )
    centres = centre_grams.groupBy("clique").agg(collect_list("gram").alias("centre"))
    sets_with_centre = lookup_join(
        lookup_join(sets, cluster_by_anchor, ["anchor"]), centres, ["clique"]
    )
    numerator, denominator = least.as_integer_ratio()
    distance = (
        col("size") + size("centre") - 2 * size(array_intersect("shared", "centre"))
    )
    is_close = distance * (denominator + numerator) <= col("size") * (
        denominator - numerator
    )
    return sets_with_centre.filter(is_close).select("set_id", "copies", "clique")


def _label_cliques(cliques: DataFrame) -> DataFrame:
    aggregations = F.min("set_id").alias("label"), F.sum("copies").alias("total")
    labelled = lookup_join(
        cliques, cliques.groupBy("clique").agg(*aggregations), ["clique"]
    )
    return labelled.selectExpr("set_id", "label", "total - copies AS links")


def _assign_bundles(sets: DataFrame) -> DataFrame:
    """Group sets by clique, falling back to anchor, and hash-partition each group into bundles."""
    sets = sets.withColumn("family", coalesce(-col("clique"), "anchor"))
    bundle_counts = sets.groupBy("family").agg(_required_bundle_count())
    bundle = xxhash64("family", pmod(xxhash64("set_id"), col("parts")))
    return lookup_join(sets, bundle_counts, ["family"]).select(
        bundle.alias("bundle"), "clique", "set_id", "copies", "size", "shared"
    )


def _bundle_pairs(members: DataFrame, least: Fraction) -> DataFrame:
    """Return the `sets` of each bundle and of each bundle pair that shares a prefix n-gram.

    Pairs within a clique are excluded: a clique joins as a single `side` before it is expanded into
    bundles. `split` is the start index of the second bundle, or 0 for a single bundle. The length
    and positional filters are applied early here, using each bundle's best-case bounds.
    """
    numerator, denominator = least.as_integer_ratio()
    min_overlap = expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")
    prefix = F.slice("shared", 1, (size("shared") - min_overlap + 1).cast("int"))
    side = coalesce("clique", "bundle").alias("side")
    postings = staged(
        members.withColumn("length", size("shared"))
        .select(
            side, "bundle", "size", "length", posexplode(prefix).alias("place", "gram")
        )
        .groupBy("gram", "side", "bundle")
        .agg(
            F.min("size").alias("smallest"),
            F.max(col("length") - col("place")).alias("remaining"),
        )
    )
    other_postings = postings.withColumnRenamed("side", "other_side")
    side_pairs = lookup_join(
        postings, other_postings.select("gram", "other_side").distinct(), ["gram"]
    )
    max_overlap = F.least("a.remaining", "b.remaining")
    candidate_pairs = (
        side_pairs.filter("side < other_side")
        .alias("a")
        .join(other_postings.alias("b"), ["gram", "other_side"])
        .filter(
            max_overlap * (numerator + denominator)
            >= (col("a.smallest") + col("b.smallest")) * numerator
        )
        .select("a.bundle", col("b.bundle").alias("other"))
        .distinct()
    )
    bundles = members.groupBy("bundle", "clique").agg(
        collect_list(struct("set_id", "copies", "size", "shared")).alias("sets")
    )
    other_bundles = bundles.selectExpr("bundle AS other", "sets AS more")
    paired_bundles = lookup_join(
        lookup_join(candidate_pairs, bundles, ["bundle"]), other_bundles, ["other"]
    )
    single_bundles = bundles.filter("clique IS NULL AND size(sets) > 1").selectExpr(
        "sets", "0 AS split"
    )
    return single_bundles.union(
        paired_bundles.select(concat("sets", "more"), size("sets"))
    )


def _label_sets(
    least: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign a common label to linked sets in each row and count each set's matching documents."""
    for batch in batches:
        results = []
        for row, split in zip(batch["sets"], batch["split"].to_pylist()):
            *numeric_columns, shared = row.values.flatten()
            ids, copies, sizes = (column.to_numpy() for column in numeric_columns)
            labels = ids.copy()
            link_counts = np.zeros(len(ids), np.int64)
            index = PrefixIndex(*from_list_array(shared), sizes, least)
            for probe in range(split or len(ids) - 1):
                matches = index.similar_to(probe, max(probe + 1, split))
                if len(matches):
                    link_counts[probe] += copies[matches].sum()
                    link_counts[matches] += copies[probe]
                    labels[np.isin(labels, labels[matches])] = labels[probe]
            results.append(np.stack([ids, labels, link_counts])[:, link_counts > 0])
        if results:
            yield pa.record_batch(
                list(np.hstack(results)), ["set_id", "label", "links"]
            )


class PrefixIndex:
    """An inverted index over the prefix n-grams of a small collection of sorted sets."""

    # Number of segments that the suffix filter splits a suffix into.
    STRETCHES = 4

    def __init__(
        self, grams: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, least: Fraction
    ):
        vocabulary, self.ranks = np.unique(grams, return_inverse=True)
        self.starts = offsets[:-1]
        self.ends = offsets[1:]
        self.sizes = sizes
        self.least = least
        self.overlap_share = least / (1 + least)
        self.owners = lengths_to_row_indices(np.diff(offsets))
        self.prefix_lengths = np.diff(offsets) - _ceil_fraction(least, sizes) + 1
        prefix_indices = concat_ranges(self.starts, self.prefix_lengths)
        self.postings = prefix_indices[
            np.argsort(self.ranks[prefix_indices], kind="stable")
        ]
        self.by_gram = (
            self.ranks[self.postings] * len(sizes) + self.owners[self.postings]
        )
        self.n_grams = len(vocabulary)
        self.by_set = self.owners * self.n_grams + self.ranks

    def similar_to(self, probe: int, first: int) -> np.ndarray:
        """Return the indices, from `first` onwards, of sets that meet the threshold with `probe`."""
        probe_ranks = self.ranks[self.starts[probe] : self.ends[probe]]
        prefix_length = self.prefix_lengths[probe]
        candidates, probe_pos, candidate_pos = self._first_meetings(
            probe_ranks[:prefix_length], first
        )

        probe_size = self.sizes[probe]
        candidate_sizes = self.sizes[candidates]
        min_overlap = _ceil_fraction(self.overlap_share, probe_size + candidate_sizes)
        length_mask = np.minimum(probe_size, candidate_sizes) >= _ceil_fraction(
            self.least, np.maximum(probe_size, candidate_sizes)
        )
        position_mask = (
            np.minimum(
                len(probe_ranks) - probe_pos, self.ends[candidates] - candidate_pos
            )
            >= min_overlap
        )
        remaining = np.flatnonzero(length_mask & position_mask)
        if len(remaining):
            max_overlap = self._suffix_bound(
                probe_ranks,
                prefix_length,
                candidates[remaining],
                probe_pos[remaining],
                candidate_pos[remaining],
            )
            remaining = remaining[max_overlap >= min_overlap[remaining]]
            remaining = remaining[
                self._overlaps(probe_ranks, candidates[remaining])
                >= min_overlap[remaining]
            ]
        return candidates[remaining]

    def _first_meetings(self, prefix: np.ndarray, first: int) -> tuple[np.ndarray, ...]:
        """Return sets whose prefix overlaps `prefix`, and the first match position on each side."""
        posting_starts = self.by_gram.searchsorted(prefix * len(self.sizes) + first)
        counts = (
            self.by_gram.searchsorted((prefix + 1) * len(self.sizes)) - posting_starts
        )
        hits = self.postings[concat_ranges(posting_starts, counts)]
        candidates, first_hits = np.unique(self.owners[hits], return_index=True)
        return candidates, lengths_to_row_indices(counts)[first_hits], hits[first_hits]

    def _suffix_bound(
        self,
        probe_ranks: np.ndarray,
        start: int,
        candidates: np.ndarray,
        probe_pos: np.ndarray,
        candidate_pos: np.ndarray,
    ) -> np.ndarray:
        """Bound the overlap: split both sets at the same pivots and sum the shorter segments."""
        probe_pivots = (
            start
            - 1
            + np.arange(self.STRETCHES) * (len(probe_ranks) - start) // self.STRETCHES
        )
        candidate_pivots = self.by_set.searchsorted(
            candidates[:, None] * self.n_grams + probe_ranks[probe_pivots]
        )
        probe_offsets = np.column_stack(
            [
                probe_pos,
                np.tile(
                    np.append(probe_pivots, len(probe_ranks)), (len(candidates), 1)
                ),
            ]
        )
        candidate_offsets = np.column_stack(
            [candidate_pos, candidate_pivots, self.ends[candidates]]
        )
        return np.minimum(np.diff(probe_offsets), np.diff(candidate_offsets)).sum(
            axis=1
        )

    def _overlaps(self, probe_ranks: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        in_probe = np.zeros(self.n_grams, np.int32)
        in_probe[probe_ranks] = 1
        lengths = self.ends[candidates] - self.starts[candidates]
        hits = in_probe[self.ranks[concat_ranges(self.starts[candidates], lengths)]]
        return reduce_rows(np.add, hits, lengths_to_offsets(lengths))
