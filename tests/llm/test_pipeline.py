from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stationflow.llm import queries
from stationflow.llm.encoding import tokenizer_file
from stationflow.llm.token_store import TokenStore
from tests.llm.support import generate_words, with_conflicting_columns, write_corpus

QUERIES = [
    queries.benchmark_contamination,
    queries.line_dedup,
    queries.curriculum_mix,
    queries.token_counts,
    queries.jaccard_groups,
    queries.substring_dedup,
    queries.nearest_neighbours,
    queries.toxicity_scores,
    queries.chat_windows,
    queries.token_shards,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = {doc_id: " ".join(generate_words(rng, 80, 400)) for doc_id in range(200)}
    toxic_ids = set(range(0, 200, 5))
    benchmark_text = " ".join(generate_words(rng, 30, 400))
    for doc_id in toxic_ids:
        # An insult made up for this test.
        texts[doc_id] += " grobnitwit" * 3
    texts |= {
        200: texts[1],
        201: texts[2] + " more",
        202: f"{texts[3][:99]} {benchmark_text}",
        203: None,
    }
    texts |= {204: "", 205: " ".join(generate_words(rng, 100_000, 400))}
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], None)
        for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[*rows, rows[7], (None, "no id", "en", "a", 5)],
        labels=[(doc_id, int(doc_id in toxic_ids)) for doc_id in range(150)],
        benchmark=[(0, benchmark_text)],
    )

    docs_df = source_df = with_conflicting_columns(
        queries.read_table(spark, data_dir, "documents")
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == source_df.dtypes
        result = stage(spark, docs_df, data_dir)
        ordered_df = result.orderBy("start") if name == "token_ids" else result
        ids_by_stage[name] = [row.doc_id for row in ordered_df.collect()]
        result.write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")

    clean_ids = set(texts) - toxic_ids
    assert set(ids_by_stage["toxicity"]) == clean_ids | {None}
    assert sorted(ids_by_stage["near_duplicates"]) == sorted(clean_ids - {200, 201})
    assert sorted(ids_by_stage["decontamination"]) == sorted(
        clean_ids - {200, 201, 202}
    )
    assert set(ids_by_stage["mixing"]) <= clean_ids - {200, 201, 202, 203, 204}
    assert ids_by_stage["mixing"].count(3) == 3 and ids_by_stage["mixing"] != sorted(
        ids_by_stage["mixing"]
    )
    assert ids_by_stage["token_ids"] == ids_by_stage["mixing"]

    catalog_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/store")
    assert [
        row.doc_id for row in catalog_df.orderBy("start").collect()
    ] == ids_by_stage["mixing"]
    token_ids = TokenStore.open(f"{tmp_path}/store")[3].tolist()
    assert Tokenizer.from_file(tokenizer_file()).decode(token_ids[:-1]) == texts[3]
