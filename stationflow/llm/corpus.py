"""Shared helpers for cleaning input rows and staging intermediate results."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    struct,
    to_json,
    zeroifnull,
)

from stationflow.session import materialize

# Regular expression for the ASCII whitespace that separates words.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already configures it.

    An executor holds several off-heap copies of each batch, and the default size is 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8000000")


def sanitize_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", by: str = "text"
) -> DataFrame:
    """Drop rows with a null `key`, and keep the row with the greatest `by` for each key.

    The key column is checked first, to avoid shuffling full rows when there are no duplicates.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    packed_df = df.select(key, by, struct("*").alias("row"))
    max_row = max_by("row", struct(by, to_json("row")))
    return packed_df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def select_texts(documents_df: DataFrame) -> DataFrame:
    """Select non-null `doc_id` and sanitized `text`, deduplicated by `doc_id`."""
    return deduplicate_by_key(
        documents_df.select(col("doc_id").cast("bigint"), sanitize_text())
    )


def share_count(texts_df: DataFrame, partition_bytes: int) -> int:
    """Return a partition count that targets at most `partition_bytes` of `text` each and uses every core."""
    total_bytes = texts_df.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    return max(
        math.ceil(total_bytes / partition_bytes),
        texts_df.sparkSession.sparkContext.defaultParallelism,
    )


def staged(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and immediately clean up its upstream shuffle files.

    Spark otherwise keeps them until garbage collection, so disk usage would accumulate across steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
