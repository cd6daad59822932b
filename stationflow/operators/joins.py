"""Skew-resistant joins and per-key deduplication.

The station and city tables grow with the network, so they are broadcast only when their measured
size allows it. Larger tables fall back to a shuffle join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from stationflow.functions.documents import collection_literal

BROADCAST_LIMIT_BYTES = 32 * 2**20

# A hot key gets this many salt buckets for each task's worth of rows.
_SALT_BUCKETS_PER_TASK = 4


def can_broadcast(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Measure whether a DataFrame of scalar columns fits within `limit` bytes.

    Spark estimates a join's output size as the product of its inputs, so it could otherwise shuffle
    or even broadcast the much larger side. Returns False if the session disables broadcast joins.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    varlen_cols = [name for name, dtype in df.dtypes if dtype in ("string", "binary")]
    fixed_bytes = lit(8 * (1 + len(df.columns) + len(varlen_cols)))
    row_bytes = sum(
        (zeroifnull(octet_length(name)) for name in varlen_cols), fixed_bytes
    )
    return df.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= limit


def guard_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join unless the table's uncompressed size allows a broadcast."""
    return df if can_broadcast(df) else df.hint("merge")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` many-to-one to `lookup_df` in a way that lets AQE split skewed partitions.

    AQE splits a skewed join partition only if both sides come directly from the join's own
    shuffle and no downstream step relies on that partitioning. A table just aggregated by the
    same keys violates the first condition, and a subsequent aggregation violates the second.
    Adding a hash of the keys to the join keys satisfies both without changing the result.
    """
    key_hash = _key_hash(df, keys)
    hashed = df.withColumn("_route", key_hash)
    return hashed.join(
        lookup_df.withColumn("_route", key_hash), ["_route", *keys], how
    ).drop("_route")


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_by: str = "id",
    counts: str | None = None,
) -> DataFrame:
    """Run a `lookup_join`, salting hot keys across partitions by the unique column `salt_by`.

    AQE detects skew by compressed partition size, so it misses highly compressible duplicate rows.
    Keys that fill at least an average partition are therefore identified up front, from the
    `counts` column of a materialized `lookup_df` if given, or else with an extra pass over the key
    columns. Only the `lookup_df` rows for those keys are replicated.
    """
    key_hash = _key_hash(df, keys)
    num_partitions = get_shuffle_partitions(df)
    if counts:
        total = lookup_df.agg(F.sum(counts)).first()[0] or 0
        top_keys = (
            lookup_df.filter(col(counts) >= total / num_partitions)
            .select(key_hash, counts)
            .collect()
        )
    else:
        total, top_keys = _get_frequent_keys(df, key_hash, num_partitions)
    hot_key_buckets = {
        value: math.ceil(_SALT_BUCKETS_PER_TASK * num_partitions * count / total)
        for value, count in top_keys or ()
        if count * num_partitions >= total
    }
    bucket_lookup = try_element_at(
        collection_literal(hot_key_buckets, "map<string, int>").cast("map<int, int>"),
        key_hash,
    )
    num_buckets = when(key_hash.isin(list(hot_key_buckets)), bucket_lookup).otherwise(1)
    return _join_salted(df, lookup_df, keys, how, F.hash(salt_by), num_buckets)


def has_hot_key(df: DataFrame, keys: Sequence[str], share: float = 1) -> Column:
    """Flag rows whose key is estimated to fill at least `share` of an average partition.

    Requires a pass over the key columns. The flag is never null and is the same for equal keys.
    """
    key_hash = _key_hash(df, keys)
    top_k = math.ceil(get_shuffle_partitions(df) / share)
    total, top_keys = _get_frequent_keys(df, key_hash, top_k)
    return key_hash.isin(
        [value for value, count in top_keys or () if count * top_k >= total]
    )


def _get_frequent_keys(df: DataFrame, key: Column, top_k: int) -> Row:
    """Return the row count and up to `top_k` most frequent keys with their approximate counts."""
    sketch = call_function("approx_top_k", key, lit(top_k), lit(8 * top_k))
    return df.agg(F.count("*"), sketch).first()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    seed: Column,
    num_buckets: Column,
) -> DataFrame:
    """Join on `keys` plus a salt of `seed` mod `num_buckets`, replicating `lookup_df` per salt."""
    salted = df.withColumn("_salt", pmod(seed, num_buckets))
    replicated = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return lookup_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys cast to their types in `df`, since a number's hash depends on its type."""
    return F.hash(*(col(key).try_cast(df.schema[key].dataType) for key in keys))


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `other_df`, tolerating key skew on either side."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_anti")


def flag_existing_ids(
    df: DataFrame, column: str, lookup_df: DataFrame, flag_col: str, salt: bool = False
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether `column` matches an `id` in `lookup_df`.

    Use `salt` when `df` is much larger than the id set and too expensive to scan for hot keys. If
    the ids cannot be broadcast, all of them are replicated to spread every key over several tasks.
    """
    ids = lookup_df.select(col("id").alias(column), lit(True).alias(flag_col))
    if not salt:
        joined = lookup_join(df, ids, [column], "left")
    elif can_broadcast(ids):
        joined = df.join(broadcast(ids), column, "left")
    else:
        # The square root balances hot-key task duration against the cost of replicating every id.
        num_buckets = lit(
            _SALT_BUCKETS_PER_TASK * math.isqrt(get_shuffle_partitions(df))
        )
        joined = _join_salted(
            df, ids, [column], "left", spark_partition_id(), num_buckets
        )
    return joined.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))


def filter_by_foreign_key(df: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return the rows whose `column` matches an `id` in `parent`.

    Apply this after aggregating. Catalyst pushes the join down if `parent` can be broadcast.
    """
    ids = parent.select(col("id").alias(column))
    return df.join(ids, column, "left_semi").select(df.columns)


def find_orphans(df: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return the rows whose `column` is non-null and has no matching `id` in `parent`."""
    ids = parent.select(col("id").alias(column))
    return df.dropna(subset=column).join(ids, column, "left_anti").select(df.columns)


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key with all its columns, sorting by `order` with nulls first.

    Uses an aggregation rather than a window, so each task shuffles only one row per key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest_df = df.groupBy(*keys).agg(F.max(struct(*order, *other_cols)).alias("_last"))
    return latest_df.select(*keys, "_last.*").select(df.columns)
