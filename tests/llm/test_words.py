from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stationflow.llm.arrays import factorize, splitmix64, split_by_weight
from stationflow.llm.corpus import deduplicate_by_key, select_texts
from stationflow.llm.words import rolling_hashes, split_normalized_words, split_words
from tests.llm.support import make_documents_df, words_of


def as_lists(words) -> list[list[str]]:
    vocabulary, indices = words.vocabulary()
    tokens = [word.decode() for word in vocabulary.take(indices).to_pylist()]
    return [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None)
@given(st.lists(st.text("ab é\t\n\x0b\x1c\x00 ", max_size=12), max_size=6))
def test_split_words_matches_regex_tokenizer(texts):
    sliced = pa.array(["skipped", *texts])[1:]
    assert as_lists(split_words(sliced)) == [words_of(text) for text in texts]


def test_normalization_lowercases_and_strips_punctuation_in_any_script():
    assert as_lists(split_normalized_words(pa.array(["«ÉTÉ», don’t—ДА 42!"]))) == [
        ["été", "don", "t", "да", "42"]
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=14))
def test_rolling_hashes_match_iff_spans_are_equal(symbols):
    spans = [(a, b - a) for b in range(len(symbols) + 1) for a in range(b)]
    hashes = rolling_hashes(splitmix64(np.array(symbols)), *np.array(spans).T)
    contents = [tuple(symbols[start : start + length]) for start, length in spans]
    assert len(set(hashes)) == len(set(contents)) == len(set(zip(hashes, contents)))


def test_factorize_assigns_codes_by_first_occurrence():
    codes, is_first = factorize(np.array([7, 3, 7, 9, 3]))
    assert codes.tolist() == [0, 1, 0, 2, 1]
    assert is_first.tolist() == [True, True, False, True, False]


def test_split_by_weight_covers_every_row_once():
    assert list(split_by_weight(np.array([4, 4, 99, 0, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert not list(split_by_weight(np.array([], int), 5))


def test_deduplicate_by_key_keeps_max_text_and_all_columns(spark):
    documents_df = make_documents_df(
        spark, [(1, "a"), (1, "b"), (1, None), (1, "b"), (None, "c"), (2, None)]
    )
    deduplicated_df = deduplicate_by_key(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [(1, "b"), (2, None)]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupt_df = spark.sql("SELECT 1 AS doc_id, cast(X'61FF62' AS string) AS text")
    assert select_texts(corrupt_df).first().text == "a�b"
