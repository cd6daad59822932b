from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stationflow.llm import tally
from stationflow.llm.arrays import lengths_to_row_indices, splitmix64, to_list_array
from stationflow.llm.corpus import select_texts
from stationflow.llm.tally import Occurrences, map_with_key_totals
from stationflow.llm.words import split_words
from tests.llm.support import collect_by_id, make_documents_df, generate_words, words_of
from tests.support import count_scanned_and_shuffled_rows

N_BLOCKS = 60


@pytest.mark.parametrize(("fan_out", "hops"), [(N_BLOCKS, 1), (8, 2), (4, 3)])
def test_totals_are_exact_and_shuffle_is_bounded_for_any_hop_count(
    spark, monkeypatch, fan_out, hops
):
    monkeypatch.setattr(tally, "share_count", lambda *_: N_BLOCKS)
    monkeypatch.setattr(tally, "FAN_OUT", fan_out)
    rng = random.Random(0)
    texts = {
        doc_id: " ".join(["common", *generate_words(rng, 80)]) for doc_id in range(400)
    } | {400: None}
    word_counts = Counter(word for text in texts.values() for word in words_of(text))
    actual = {}

    def extract_occurrences(block):
        words = split_words(block["text"])
        keys = words.hashes()
        row_indices = lengths_to_row_indices(words.counts)
        return Occurrences(
            words, row_indices, keys, splitmix64(keys), np.ones(len(keys), np.int64)
        )

    def build_output(block, occurrences, totals, _):
        totals_by_doc = to_list_array(totals, occurrences.words.bounds)
        return pa.table({"doc_id": block["doc_id"], "totals": totals_by_doc})

    def run():
        schema = "doc_id bigint, totals array<bigint>"
        result = map_with_key_totals(
            select_texts(make_documents_df(spark, texts)),
            extract_occurrences,
            np.add,
            build_output,
            schema,
        )
        actual.update(collect_by_id(result, "totals"))

    _, n_shuffled = count_scanned_and_shuffled_rows(spark, run)
    assert actual == {
        doc_id: ([word_counts[w] for w in words_of(text)],)
        for doc_id, text in texts.items()
    }
    # Documents are shuffled three times; key batches are shuffled once per hop in each direction.
    assert n_shuffled <= 3 * len(texts) + 2 * hops * fan_out ** (hops + 1)
