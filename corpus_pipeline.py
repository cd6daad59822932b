"""Training corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve the input columns, regardless of their names. Null text is
treated as empty but remains null in the output, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.llm.corpus import deduplicate_by_key, staged
from stationflow.llm.curriculum import apply_training_order, compute_document_sizes
from stationflow.llm.decontamination import flag_contaminated
from stationflow.llm.encoding import tokenizer_file
from stationflow.llm.jaccard import find_near_duplicate_groups
from stationflow.llm.queries import (
    END_ID,
    read_table,
    build_standard_mix,
    toxicity_model,
)
from stationflow.llm.token_store import stored_order, write_token_store
from stationflow.session import create_scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows, regardless of ID, using a model trained on the labels in `sf_dir`."""
    return toxicity_model(spark, sf_dir).keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate group. Also drop null IDs and deduplicate by ID."""
    return _drop_rejected(
        docs, find_near_duplicate_groups(docs).filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. Also drop null IDs and deduplicate by ID."""
    flagged_df = flag_contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    return _drop_rejected(docs, flagged_df.filter("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the curriculum, in training order.

    Input is deduplicated by ID. Documents with a null ID or no words are excluded.
    """
    return apply_training_order(
        docs, build_standard_mix(compute_document_sizes(docs)).order
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write token IDs for all rows, including duplicates, in stored order and return the catalog.

    If `store_dir` is omitted, the files are temporary and last until the application exits.
    """
    store_dir = store_dir or f"{create_scratch_dir(spark)}/tokens"
    store = write_token_store(docs, store_dir, tokenizer_file(), END_ID, stored_order())
    return store.records(spark)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, staging intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *transform_stages, (_, write_stage) = STAGES
    for _, stage in transform_stages:
        docs = staged(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, store_dir)


def _drop_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Deduplicate documents by ID and anti-join them against the rejected IDs.

    Staging the IDs gives Spark their size, so it can choose between a broadcast and a shuffle join.
    """
    packed_df = deduplicate_by_key(docs).selectExpr("doc_id", "struct(*) AS row")
    return packed_df.join(
        staged(rejected_df.select("doc_id")), "doc_id", "left_anti"
    ).select("row.*")
