from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationflow.llm import jaccard, queries
from stationflow.llm.arrays import lengths_to_offsets
from stationflow.llm.jaccard import PrefixIndex, find_near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_words,
    read_texts,
    words_of,
)

COLUMNS = ("n_shingles", "component_id", "n_links")


def brute_force(texts: dict, n: int = 5, percent: int = 80) -> dict:
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in words_of(text)]
        starts = range(max(len(words) - n + 1, bool(words)))
        shingles[doc_id] = {b" ".join(words[start : start + n]) for start in starts}
    components = {doc_id: {doc_id} for doc_id in texts}
    degrees = dict.fromkeys(texts, 0)
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a] += 1
            degrees[b] += 1
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {
        key: (len(shingles[key]), min(components[key]), degrees[key]) for key in texts
    }


def generate_near_duplicates(rng: random.Random) -> dict:
    """Generate edge cases and clusters in which each text is a small edit of an earlier one."""
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "One two", "ONE\ntwo", "É", "é"]
    for cluster_size, n_words in [
        (90, 70),
        (25, 30),
        (25, 12),
        (20, 200),
        *[(2, 40)] * 10,
    ]:
        cluster = [generate_words(rng, n_words, 60)]
        for _ in range(cluster_size - 1):
            words = list(rng.choice(cluster))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
            cluster.append(words)
        texts += map(" ".join, cluster)
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("n", "percent", "load"), [(5, 80, 2**16), (5, 80, 900), (2, 55, 1)]
)
def test_groups_and_links_match_brute_force(spark, monkeypatch, n, percent, load):
    monkeypatch.setattr(jaccard, "BUNDLE_LOAD", load)
    texts = generate_near_duplicates(random.Random(load))
    result = find_near_duplicate_groups(
        make_documents_df(spark, texts), n, percent / 100
    )
    assert collect_by_id(result, *COLUMNS) == brute_force(texts, n, percent)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BUNDLE_LOAD", 2000)
    original_bundle_pairs = jaccard._bundle_pairs
    captured_pairs = []
    base_words = generate_words(random.Random(0), 120)

    def spy_bundle_pairs(*args):
        captured_pairs.append(original_bundle_pairs(*args))
        return captured_pairs[-1]

    def make_variant(doc_id: int, *positions: int) -> str:
        return " ".join(
            f"own{doc_id}" if pos in positions else word
            for pos, word in enumerate(base_words)
        )

    monkeypatch.setattr(jaccard, "_bundle_pairs", spy_bundle_pairs)
    texts = {doc_id: make_variant(doc_id, doc_id % 120) for doc_id in range(900)}
    texts |= {doc_id: make_variant(doc_id, 30, doc_id % 120) for doc_id in (900, 901)}
    result = find_near_duplicate_groups(make_documents_df(spark, texts))
    assert collect_by_id(result, *COLUMNS) == brute_force(texts)
    # The cluster spans over 100 bundles, so an all-pairs comparison would yield about 5,000 pairs.
    assert captured_pairs[0].count() < 300


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=2, max_size=8),
    st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]),
)
def test_prefix_index_filters_have_no_false_negatives(shingle_sets, threshold):
    sizes = np.array([len(s) for s in shingle_sets])
    shingles = np.concatenate([sorted(s) for s in shingle_sets])
    index = PrefixIndex(shingles, lengths_to_offsets(sizes), sizes, threshold)
    similar = [
        i
        for i, s in enumerate(shingle_sets)
        if len(s & shingle_sets[0]) >= threshold * len(s | shingle_sets[0])
    ]
    assert index.similar_to(0, 1).tolist() == similar[1:]


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_doc_words = generate_words(random.Random(0), 200_000, 10**6)
    rows = [
        (None, "a b c d e f g h"),
        (1, "a b c d e f g h"),
        (1, None),
        (1, "a b c d e f g h"),
    ]
    rows += [(2, "a b c d e f g h i"), (3, "a b c d e f g h y z"), (4, None), (5, None)]
    rows += [(6, " ".join(long_doc_words)), (7, " ".join(long_doc_words[9:]))]
    assert collect_by_id(
        find_near_duplicate_groups(make_documents_df(spark, rows)), *COLUMNS
    ) == {
        1: (4, 1, 1),
        2: (5, 1, 1),
        3: (6, 3, 0),
        4: (0, 4, 0),
        5: (0, 5, 0),
        6: (199_996, 6, 1),
        7: (199_987, 6, 1),
    }


def test_query_matches_brute_force(spark, sample):
    assert collect_by_id(
        queries.jaccard_groups(spark, sample), *COLUMNS
    ) == brute_force(read_texts(sample))
