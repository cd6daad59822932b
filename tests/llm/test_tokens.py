from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc
from tokenizers import Tokenizer

from stationflow.llm import encoding, perfect_hash, queries
from stationflow.llm.arrays import splitmix64
from stationflow.llm.encoding import Encoder, tokenizer_file
from stationflow.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    tokens_in_prefix,
    truncate,
)
from stationflow.llm.token_store import TokenStore, stored_order, write_token_store
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_texts,
)
from tests.support import make_df

REFERENCE_TOKENIZER = Tokenizer.from_file(tokenizer_file())
ENCODER = Encoder(tokenizer_file())
COUNTER = PrefixCounter(tokenizer_file())

FRAGMENTS = [*" \n\t'.-<|1aelrsvÀ  \x85\x1c日🙂", "the", "ing", "'ll", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=4
)


def ids_of(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def prefix_costs(text: str | None) -> list[int]:
    return [len(ids_of((text or "")[:end])) for end in range(len(text or "") + 1)]


@settings(deadline=None, max_examples=1000)
@given(TEXTS)
def test_per_word_encoding_and_prefix_counts_match_reference_tokenizer(texts):
    column = pa.array(texts, pa.string())
    ids, offsets = ENCODER.encode(column)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
        map(ids_of, texts)
    )
    assert [counts.tolist() for counts in COUNTER.tables(column)] == list(
        map(prefix_costs, texts)
    )


def test_encoding_is_correct_after_full_cache_resets(monkeypatch):
    monkeypatch.setattr(encoding, "MEMO_BYTES", 1)
    for text in ("one two", "two three", "one two"):
        assert ENCODER.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_other_tokenizers_encode_whole_texts():
    text = "Hello  World,\nagain <s>"
    sentencepiece_path, word_bpe_path = map(
        tokenizer_file, ("piece_bpe_32k.model", "word_bpe_49k.json")
    )
    for path, expected in [
        (
            sentencepiece_path,
            sentencepiece.SentencePieceProcessor(model_file=sentencepiece_path).encode(
                text
            ),
        ),
        (
            word_bpe_path,
            Tokenizer.from_file(word_bpe_path)
            .encode(text, add_special_tokens=False)
            .ids,
        ),
    ]:
        assert Encoder(path).encode(pa.array([text]))[0].tolist() == expected
        with pytest.raises(ValueError, match="byte-level"):
            PrefixCounter(path)


def test_stored_prefix_counts_support_truncation_and_lookup(spark):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, "the responsibilities of internationalization"])
    )
    counts_df = count_tokens(
        make_documents_df(spark, texts), tokenizer_file(), 2, keep_prefixes=True
    )
    result = counts_df.join(
        make_documents_df(spark, texts).select("doc_id", "text"), "doc_id"
    ).withColumns(
        {
            "head": truncate("text", "prefix_tokens", 4),
            "cost": tokens_in_prefix("prefix_tokens", 9),
        }
    )
    for row in result.collect():
        prefix_counts = prefix_costs(row.text)
        max_chars = {
            limit: max(pos for pos, n in enumerate(prefix_counts) if n <= limit)
            for limit in (2, 4)
        }
        assert row.prefix_tokens == prefix_counts
        assert (row.fit_chars, row.fit_tokens) == (
            max_chars[2],
            prefix_counts[max_chars[2]],
        )
        assert (row.head, row.cost) == (
            row.text and row.text[: max_chars[4]],
            prefix_counts[:10][-1],
        )


def test_counts_tokens_for_all_edge_case_rows(spark):
    rows = [
        (None, "a b"),
        (1, "a"),
        (1, "a"),
        (2, None),
        (3, "xyz" * 50_000 + " é" * 900_000),
    ]
    counts = count_tokens(make_documents_df(spark, rows), tokenizer_file()).collect()
    assert [row[:3] for row in counts] == [
        (doc_id, len((text or "").encode()), len(ids_of(text))) for doc_id, text in rows
    ]


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 7, 5000])
def test_hash_is_minimal_and_perfect(n_keys):
    hashes = splitmix64(np.arange(n_keys) * 64)
    pilots = perfect_hash.find_pilots(hashes)[
        perfect_hash.assign_buckets(hashes, n_keys)
    ]
    assert sorted(perfect_hash.assign_slots(hashes, pilots, n_keys)) == list(
        range(n_keys)
    )


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_token_store_round_trip(spark, tmp_path, end_id, id_type):
    rows = [
        (None, "no id"),
        (-(2**63), "least"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "twice"),
        (50, "twice"),
    ]
    rows += [(60, "long text " * 600_000), (2**63 - 1, "greatest")]
    store_dir = tmp_path / "a store"
    corpus = make_documents_df(spark, rows[::-1])
    write_token_store(
        corpus, str(store_dir), tokenizer_file(), end_id, keys_per_index=2
    )
    records = [[*ids_of(text), end_id] for _, text in rows]
    stream = np.concatenate(
        [np.fromfile(path, id_type) for path in sorted(store_dir.glob("shard*"))]
    )
    assert np.array_equal(stream, np.concatenate(records))

    store, expected = TokenStore.open(store_dir), {}
    for (key, _), ids, start in zip(
        rows[1:], records[1:], accumulate(map(len, records))
    ):
        assert store[key].tolist() == ids
        expected.setdefault(key, (start, np.array(ids, "<u4").tobytes()))
    for missing_key in range(100, 150):
        with pytest.raises(KeyError):
            store[missing_key]
    del expected[3]
    keys_df = make_df(
        spark,
        "doc_id bigint",
        [(key,) for key in (*expected, *range(100, 150), None, 0)],
    )
    assert collect_by_id(store.fetch(keys_df), "start", "ids") == expected
    with pytest.raises(FileExistsError):
        write_token_store(corpus, str(store_dir), tokenizer_file(), end_id)


def test_stored_order_preserves_table_sort_order(spark, tmp_path):
    docs_df = make_documents_df(
        spark, {doc_id: "word " * (doc_id * 37 % 101) for doc_id in range(300)}
    )
    partitioned_df = docs_df.repartitionByRange(12, desc("doc_id"))
    partitioned_df.sortWithinPartitions(desc("doc_id")).write.parquet(
        f"{tmp_path}/table"
    )
    stored_df = spark.read.parquet(f"{tmp_path}/table")
    store = write_token_store(
        stored_df, f"{tmp_path}/store", tokenizer_file(), 2, stored_order()
    )
    written_ids = [
        row.doc_id for row in store.records(spark).orderBy("start").collect()
    ]
    assert written_ids == list(range(300))[::-1]


def test_queries_match_reference_tokenizer(spark, sample):
    counts, records, start = {}, {}, 0
    for doc_id, text in sorted(read_texts(sample).items()):
        ids = ids_of(text)
        counts[doc_id] = (len((text or "").encode()), len(ids), len(ids) > 512)
        records[doc_id] = (start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        start += len(ids) + 1
    assert (
        collect_by_id(
            queries.token_counts(spark, sample), "n_bytes", "n_tokens", "over_limit"
        )
        == counts
    )
    assert (
        collect_by_id(
            queries.token_shards(spark, sample), "start", "n_tokens", "ids_crc32"
        )
        == records
    )
