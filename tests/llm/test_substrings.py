from __future__ import annotations

import random

import pytest

from stationflow.llm import queries, tally
from stationflow.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_sql,
    collect_by_id,
    make_documents_df,
    generate_words,
    words_of,
)
from tests.support import assert_same_rows


def brute_force(texts: dict, window: int) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id in sorted(texts):
        words, removed[doc_id] = words_of(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed[doc_id].update(range(start, start + window))
            seen.add(ngram)
    return removed


@pytest.mark.parametrize("window", [1, 4, 20])
def test_substring_dedup_matches_brute_force(spark, monkeypatch, window):
    monkeypatch.setattr(tally, "BLOCK_BYTES", 2000)
    rng = random.Random(window)
    common_words = generate_words(rng, 55)
    texts = dict(enumerate(EDGE_CASE_TEXTS * 2, -5))
    for doc_id in rng.sample(range(20, 2**62), 120):
        shared_passage = common_words[rng.randrange(40) :] if doc_id % 3 == 0 else []
        texts[doc_id] = " ".join(
            generate_words(rng, rng.randrange(30), 9)
            + shared_passage
            + generate_words(rng, doc_id % 7)
        )
    expected = brute_force(texts, window)

    result = remove_repeated_passages(make_documents_df(spark, texts), window).collect()
    assert len(result) == len(texts)
    for row in result:
        words, removed_positions = words_of(texts[row.doc_id]), expected[row.doc_id]
        assert words_of(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert [pos for span in row.removed for pos in range(*span)] == sorted(
            removed_positions
        )
        assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:]))


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "x y z"),
        (1, "a b c"),
        (1, "a b c"),
        (2, None),
        (2, "x  y\nz a b c\tend"),
    ]
    rows += [(3, None), (4, "again " * 300_000)]
    assert collect_by_id(
        remove_repeated_passages(make_documents_df(spark, rows), 3), "text", "n_removed"
    ) == {
        1: ("a b c", 0),
        2: ("x  y\nz end", 3),
        3: ("", 0),
        4: ("again ", 299_999),
    }


def test_query_matches_reference_sql(spark, sample):
    expected = run_sql(sample, queries.WITHOUT_REPEATED_PASSAGES_SQL)
    assert_same_rows(queries.substring_dedup(spark, sample), expected)
