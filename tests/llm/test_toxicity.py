from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from stationflow.llm import queries
from stationflow.llm.toxicity import (
    THRESHOLD,
    TrainingConfig,
    _sample_training_data,
    train_toxicity,
)
from tests.llm.support import (
    TABLES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df, get_sample_dir

# Insults made up for these tests.
INSULTS = ["grobnitwit", "snarkleface", "dunderplonk"]


def make_labelled_corpus(spark, extra_texts=(), extra_labels=()):
    rng, texts = random.Random(0), []
    for doc_id in range(400):
        insults = rng.choices(INSULTS, k=2) if doc_id % 5 == 0 else []
        texts.append(
            (doc_id, " ".join(generate_words(rng, rng.randint(10, 60), 300) + insults))
        )
    labels = [*((doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)), *extra_labels]
    corpus = make_documents_df(spark, [*texts, *extra_texts])
    return corpus, with_conflicting_columns(make_df(spark, TABLES["labels"], labels))


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity(*make_labelled_corpus(spark))


def test_model_detects_unseen_misspellings(model):
    filler = " ".join(generate_words(random.Random(1), 20, 300))
    suffixes = [
        "Grobnitwitz!! snarklefase",
        "dunderpl0nk, groobnitwit",
        "marmalade sandwiches",
    ]
    *misspelled_scores, benign_score = model.predict(
        pa.array([f"{filler} {suffix}" for suffix in suffixes])
    )
    assert min(misspelled_scores) >= THRESHOLD and benign_score < 0.1


def test_training_is_invariant_to_edge_case_rows_and_partitioning(spark, model):
    corpus, labels_df = make_labelled_corpus(
        spark,
        [(None, INSULTS[0]), (1, None), (500, "unlabelled"), (501, "badly labelled")],
        [(None, 1), (0, 0), (0, 1), (500, None), (501, 7), (999, 1)],
    )
    retrained_model = train_toxicity(corpus.repartition(5), labels_df)
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_scores_every_row_on_full_text(spark, model):
    text_with_toxic_suffix = "w1 " * 500_000 + f"{INSULTS[0]} " * 50_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "w1"),
        (20, "w2"),
        (20, "w2"),
        (21, text_with_toxic_suffix),
    ]
    corpus = make_documents_df(spark, rows)
    scores = [row.score for row in model.score(corpus).collect()]
    assert len(scores) == len(rows) and scores[0] == scores[1]
    assert 0 <= min(scores) <= max(scores[:-1]) < THRESHOLD <= scores[-1] <= 1
    assert model.keep_clean(corpus).collect() == corpus.collect()[:-1]


def test_training_sample_respects_byte_limit_per_label(spark):
    sample, counts = _sample_training_data(
        *make_labelled_corpus(spark), TrainingConfig(sample_bytes=4000, row_bytes=0)
    )
    assert counts.tolist() == [320, 80]
    for label in (0, 1):
        size = sum(
            len(row["text"]) for row in sample.to_pylist() if row["toxic"] == label
        )
        assert 3500 < size <= 4000


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(1, 0), (2, 0)], 0)])
def test_model_trained_without_toxic_examples_flags_nothing(spark, labels, expected):
    corpus = make_documents_df(spark, {1: None, 2: ""})
    trained_model = train_toxicity(corpus, make_df(spark, TABLES["labels"], labels))
    assert trained_model.predict(pa.array(["anything"])) == pytest.approx(
        [expected], abs=0.01
    )


def test_query_is_accurate_on_held_out_documents(spark):
    data_dir = get_sample_dir("sf0.1")
    labels_df = queries.read_table(spark, data_dir, "labels")
    predictions_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    flag_rate_by_label = dict(
        predictions_df.groupBy("toxic").avg("predicted").collect()
    )
    assert flag_rate_by_label[1] > 0.88 and flag_rate_by_label[0] < 0.01
