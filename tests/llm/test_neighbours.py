from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from stationflow.llm import neighbours, queries
from stationflow.llm.neighbours import build_index
from tests.llm.support import with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    )


def recall(result, vectors: np.ndarray, query_ids: range) -> float:
    """Return recall@5 against exact cosine search. IDs are row indices into vectors."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    rows = sorted(result.collect())
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert all(
        abs(row.score - cosines[row.query_id, row.vec_id]) < 1e-12 for row in rows
    )
    assert all(a.score >= b.score for a, b in zip(rows, rows[1:]) if b.rank > 1)
    return np.mean(
        [row.vec_id in np.argsort(-cosines[row.query_id])[:5] for row in rows]
    )


@pytest.mark.parametrize("shift", [0, 3])
def test_error_bounds_improve_recall(spark, monkeypatch, shift):
    monkeypatch.setattr(neighbours, "BLOCK_NUMBERS", 2**15)
    vectors = np.random.default_rng(shift).standard_normal((1500, 48)) + shift
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(embeddings_df, bits=64)
    query_df = embeddings_df.filter("vec_id % 2 = 0")
    assert recall(index.search(query_df), vectors, range(0, 1500, 2)) > 0.99
    assert (
        recall(index.search(query_df, confidence=0), vectors, range(0, 1500, 2)) < 0.99
    )


def test_estimates_are_unbiased_and_match_reported_error(spark):
    vectors = np.random.default_rng(1).standard_normal((2000, 100)) + 0.5
    index = build_index(embeddings(spark, list(enumerate(vectors.tolist()))))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    query = unit_vectors[0] - index.centre
    z_scores = []
    for row in index.rows.collect():
        signs = 2.0 * np.unpackbits(np.frombuffer(row.code, np.uint8)) - 1
        estimate = (
            unit_vectors[0] @ index.centre
            + row.offset
            + row.scale * query @ index.rotation @ signs
        )
        z_scores.append(
            (estimate - unit_vectors[0] @ unit_vectors[row.vec_id])
            / row.error
            / np.linalg.norm(query)
        )
    assert (
        len(z_scores) == 2000
        and abs(np.mean(z_scores)) < 0.1
        and 0.8 < np.std(z_scores) < 1.1
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    rows = [
        (0, [1.0, 0.0]),
        (2, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (3, [-1e300, 0.0]),
    ]
    embeddings_df = embeddings(
        spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    result = build_index(embeddings_df).search(
        embeddings_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(result.collect()) == [(0, 1, 1, 0.6), (0, 2, 2, 0.6), (0, 3, 3, -1.0)]


def test_search_finds_duplicate_vectors_and_excludes_self_matches(spark):
    embeddings_df = embeddings(spark, [(vec_id, [0.0, 2.0]) for vec_id in range(40)])
    query_df = embeddings_df.filter("vec_id = 1")
    nearest = sorted(build_index(embeddings_df).search(query_df, 3).collect())
    assert [row.vec_id for row in nearest] == [0, 2, 3]
    assert build_index(query_df).search(query_df).isEmpty()


def test_query_has_high_recall(spark, sample):
    table = pq.read_table(f"{sample}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    query_ids = range(0, len(vectors), 50)
    assert recall(queries.nearest_neighbours(spark, sample), vectors, query_ids) >= 0.98
