"""Results must not change when lost shuffle output is recomputed."""

from __future__ import annotations

import random

import pytest

from stationflow.llm import queries
from tests.llm.support import generate_words, write_corpus
from tests.support import losing_shuffles, collect_sorted_rows


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    rng = random.Random(0)
    texts = [" ".join(generate_words(rng, 60)) for _ in range(200)]
    texts += [*texts[:20], *(f"{text} more" for text in texts[10:40])]
    rows = [
        (doc_id, text, None, "abc"[doc_id % 3], None)
        for doc_id, text in enumerate(texts)
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), documents=rows)


@pytest.mark.parametrize(
    "query", [queries.curriculum_mix, queries.jaccard_groups, queries.token_shards]
)
def test_result_is_unchanged_after_shuffle_loss(spark, corpus, query):
    expected = collect_sorted_rows(query(spark, corpus))
    with losing_shuffles(spark):
        assert collect_sorted_rows(query(spark, corpus)) == expected
