"""Nearest-neighbour search by cosine similarity, pruned with randomly rotated one-bit codes.

Uses the quantization from Gao and Long, "RaBitQ" (2024). Each vector's residual from the corpus
mean is randomly rotated, and only the signs are kept. The inner product of the signs with a query,
divided by their alignment with the residual, is an unbiased estimate of the true inner product with
a known error. A search scores the top candidates exactly, then reranks them with all other vectors
whose estimate plus error bound could still exceed their scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    desc,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stationflow.llm.arrays import from_binary_array, to_binary_array
from stationflow.llm.corpus import deduplicate_by_key, staged

# Approximate number of elements in a rotated block of vectors or queries, and of estimates produced
# by one matrix multiplication.
BLOCK_NUMBERS = 2**22

_MIN_BITS = 256
_INDEX_SCHEMA = "vec_id bigint, code binary, offset double, scale double, error double, vector binary"
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """An index of quantized vectors.

    For each `vec_id`, `rows` holds the packed `code`, three correction terms and the full `vector`.
    For a unit query `q`, the cosine similarity is approximately

        q @ centre + offset + scale * ((q - centre) @ rotation @ signs)

    with a standard error of at most `error * |q - centre|`.
    """

    rows: DataFrame
    centre: np.ndarray
    rotation: np.ndarray

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        confidence: float = 3.0,
        skip_own_id: bool = True,
    ) -> DataFrame:
        """Return up to `k` nearest indexed vectors for each query (`vec_id`, `embedding`).

        A vector is scored exactly unless its estimate is more than `confidence` standard errors
        below the cutoff. Query blocks are cogrouped with index shards in tasks of bounded size;
        nothing is broadcast.

        Returns `query_id`, a 1-based `rank`, `vec_id` and `score` (the exact cosine similarity).
        Ties go to the smaller id. Queries are validated and deduplicated as in `build_index`. An
        invalid query, or an empty table on either side, produces no rows.
        """
        if k < 1 or confidence < 0:
            raise ValueError("k must be positive and the confidence not negative")
        valid_queries = staged(
            _filter_valid_embeddings(queries).where(
                size("embedding") == len(self.centre)
            )
        )
        rows_per_block = BLOCK_NUMBERS / self.rotation.shape[1]
        n_shards, n_blocks = (
            max(math.ceil(table.count() / rows_per_block), 1)
            for table in (self.rows, valid_queries)
        )

        def group_by_tile(
            rows: DataFrame,
            partition_col: str,
            n_partitions: int,
            replica_col: str,
            n_replicas: int,
        ):
            partition_id = pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")
            replica_id = explode(sequence(lit(0), lit(n_replicas - 1)))
            return rows.withColumns(
                {partition_col: partition_id, replica_col: replica_id}
            ).groupBy("shard", "block")

        scan = partial(
            _scan_tile, self.centre, self.rotation, k, confidence, skip_own_id
        )
        matches = (
            group_by_tile(self.rows, "shard", n_shards, "block", n_blocks)
            .cogroup(group_by_tile(valid_queries, "block", n_blocks, "shard", n_shards))
            .applyInArrow(
                lambda rows, block: scan(rows, block), from_arrow_schema(_MATCH_SCHEMA)
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window).alias("rank")
        return matches.select("query_id", rank, "vec_id", "score").where(
            col("rank") <= k
        )


def build_index(
    embeddings: DataFrame, bits: int | None = None, seed: int = 0
) -> VectorIndex:
    """Build an index by quantizing each vector (`vec_id`, `embedding`) to `bits` bits.

    The default is one bit per dimension, with a minimum of 256. Error scales as `1 / sqrt(bits)`.

    A vector is dropped if it is null or zero, has a null or non-finite component, or does not have
    the most common dimension. Rows with a null id are dropped, duplicate ids keep the greatest
    vector, and other columns are ignored. Empty input returns an empty index.
    """
    valid_embeddings = _filter_valid_embeddings(embeddings)
    dimension_counts = valid_embeddings.groupBy(
        size("embedding").alias("length")
    ).count()
    dimensions, n_rows = dimension_counts.orderBy(desc("count"), "length").first() or (
        1,
        1,
    )
    valid_embeddings = valid_embeddings.where(size("embedding") == dimensions)
    bits = bits or max(_MIN_BITS, 64 * math.ceil(dimensions / 64))
    if bits < dimensions or bits % 8:
        raise ValueError(f"bits must be a multiple of 8, and at least {dimensions}")

    centre = _sum_unit_vectors(valid_embeddings, dimensions) / n_rows
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((bits, dimensions))
    )[0].T
    rows = staged(
        valid_embeddings.mapInArrow(
            partial(_quantize_vectors, centre, rotation), _INDEX_SCHEMA
        )
    )
    return VectorIndex(rows, centre, rotation)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    rows = embeddings.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    # Spark sorts NaN above infinity, so the upper bound also rejects NaN.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = forall("embedding", lambda component: component.isNotNull())
    valid_embeddings = rows.where((max_abs > 0) & (max_abs < math.inf) & has_no_nulls)
    return deduplicate_by_key(valid_embeddings, "vec_id", "embedding")


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Return the vectors as matrix rows, each scaled by a power of two.

    The scaling preserves cosine similarity exactly and prevents overflow when squaring.
    """
    rows = embeddings.flatten().to_numpy().reshape(len(embeddings), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _l2_norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows * rows).sum(axis=1))


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / _l2_norms(rows)[:, None]


def _sum_unit_vectors(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Sum the unit vectors in fixed point so the result is independent of row order."""
    scale = 2**16

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fixed_point = np.rint(
                _l2_normalize(_to_scaled_matrix(batch["embedding"])) * scale
            ).astype(np.int64)
            yield pa.record_batch(
                {"axis": np.arange(dimensions), "part": fixed_point.sum(axis=0)}
            )

    partial_sums = vectors.mapInArrow(sum_batches, "axis bigint, part bigint")
    sums = dict(partial_sums.groupBy("axis").sum("part").collect())
    return np.array([sums.get(axis, 0) / scale for axis in range(dimensions)])


def _quantize_vectors(
    centre: np.ndarray, rotation: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    dimensions, bits = rotation.shape
    for batch in batches:
        vectors = _to_scaled_matrix(batch["embedding"])
        row_offsets = np.arange(len(batch) + 1)
        residuals = _l2_normalize(vectors) - centre
        rotated = residuals @ rotation
        squared_norms = _l2_norms(residuals) ** 2
        scales = squared_norms / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "code": to_binary_array(
                    np.packbits(rotated > 0), row_offsets * (bits // 8)
                ),
                "offset": residuals @ centre,
                "scale": scales,
                "error": np.sqrt(
                    np.maximum(bits * scales**2 - squared_norms, 0) / (bits - 1)
                ),
                "vector": to_binary_array(vectors.ravel(), row_offsets * dimensions),
            }
        )


def _scan_tile(
    centre: np.ndarray,
    rotation: np.ndarray,
    k: int,
    confidence: float,
    skip_own_id: bool,
    rows: pa.Table,
    block: pa.Table,
) -> pa.Table:
    """Return the `k` nearest neighbours in the index shard `rows` for each query in `block`."""
    if not len(rows) or not len(block):
        return _MATCH_SCHEMA.empty_table()
    ids, offsets, scales, errors = (
        rows[name].to_numpy() for name in ("vec_id", "offset", "scale", "error")
    )
    vectors = from_binary_array(rows["vector"], np.float64)[0].reshape(len(rows), -1)
    bits = np.unpackbits(from_binary_array(rows["code"])[0]).reshape(len(rows), -1)
    scaled_signs = (2 * bits.view(np.int8) - 1) * scales.astype(np.float32)[:, None]
    norms = _l2_norms(vectors)

    query_ids = block["vec_id"].to_numpy()
    queries = _to_scaled_matrix(block["embedding"].combine_chunks())
    unit_queries = _l2_normalize(queries)
    query_norms = _l2_norms(queries)
    rotated = ((unit_queries - centre) @ rotation).astype(np.float32)
    margins = confidence * _l2_norms(unit_queries - centre)
    # Add a tolerance so the bound allows for single-precision rounding in the estimates.
    base_scores = unit_queries @ centre + 1e-5

    def rerank(
        query_index: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates = (
            candidates[ids[candidates] != query_ids[query_index]]
            if skip_own_id
            else candidates
        )
        dot_products = (vectors[candidates] * queries[query_index]).sum(axis=1)
        scores = dot_products / (norms[candidates] * query_norms[query_index])
        top_k = np.lexsort((ids[candidates], -scores))[:k]
        return candidates[top_k], scores[top_k]

    results = []
    batch_size = max(BLOCK_NUMBERS // len(rows), 1)
    for start in range(0, len(block), batch_size):
        for query_index, dot_products in enumerate(
            rotated[start : start + batch_size] @ scaled_signs.T, start
        ):
            estimates = base_scores[query_index] + offsets + dot_products
            initial_candidates = np.argpartition(-estimates, min(k, len(rows) - 1))[
                : k + 1
            ]
            nearest, scores = rerank(query_index, initial_candidates)
            candidate_mask = estimates + margins[query_index] * errors >= scores.min(
                initial=np.inf
            )
            candidate_mask[nearest] = True
            nearest, scores = rerank(query_index, np.flatnonzero(candidate_mask))
            results.append(
                (np.full(len(nearest), query_ids[query_index]), ids[nearest], scores)
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_MATCH_SCHEMA
    )
