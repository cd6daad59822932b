"""Parallel operations that require a global ordering: sequential ids and running aggregates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    greatest,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from stationflow.functions.documents import collection_literal
from stationflow.session import checkpoint

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def ensure_parallelism(batch_df: DataFrame) -> DataFrame:
    """Repartition a micro-batch whose topic has too few partitions to keep the cores busy.

    A batch that already has enough partitions is returned unchanged, without a shuffle.
    """
    num_cores = batch_df.sparkSession.sparkContext.defaultParallelism
    if 2 * batch_df.rdd.getNumPartitions() > num_cores:
        return batch_df
    return batch_df.repartition(num_cores, *batch_df.columns)


def next_id(df: DataFrame, column: str = "id") -> int:
    """Return the maximum id in `df` plus one, or 1 if there are no ids."""
    max_id = df.agg(F.max(column)).first()[0]
    return 1 if max_id is None else max_id + 1


def assign_sequential_ids(
    rows: DataFrame, start: int, name: str = "id"
) -> tuple[DataFrame, int]:
    """Assign sequential ids without shuffling the rows; return the result and the next unused id.

    A lost partition must be recomputed in the same order, so `rows` must be checkpointed, or cached
    after sorting each partition by a unique key. Collects one count per partition to the driver.
    """
    sizes = dict(rows.groupBy(spark_partition_id()).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1))
    offsets = list(accumulate(ordered_sizes, initial=start))
    if offsets[-1] > 1 << 63:
        raise OverflowError(f"{name} values from {start} on do not fit in 64 bits")
    offset = get(
        collection_literal(offsets[:-1], "array<bigint>"), spark_partition_id()
    )
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return rows.withColumn(name, offset + row_index), offsets[-1]


def assign_ordered_ids(
    rows: DataFrame, order: Sequence[str], start: int, name: str = "id"
) -> DataFrame:
    """Assign sequential ids by a unique `order`, like a global `row_number` but in parallel."""
    numbered, _ = assign_sequential_ids(
        _range_partition_and_sort(rows, order), start, name
    )
    return numbered


def with_preceding_max(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the maximum of `value` over the preceding rows per key; null for the first row."""
    partials = _with_prefix_aggregates(rows, keys, order, value, F.max)
    return partials.select(*rows.columns, greatest("_within", "_carried").alias(name))


def with_preceding_sum(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the sum of `value` over the preceding rows per key; 0 for the first row."""
    partials = _with_prefix_aggregates(rows, keys, order, value, F.sum)
    total = zeroifnull("_within") + zeroifnull("_carried")
    return partials.select(*rows.columns, total.alias(name))


def _with_prefix_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Add two partial aggregates over each key's preceding rows.

    Keys must be non-null and `order` unique per key. Rows are range-partitioned evenly, so a hot
    key spans many partitions. `_within` covers the row's own partition and `_carried` earlier ones.
    """
    partitioned = _range_partition_and_sort(rows, [*keys, *order]).withColumn(
        "_range", spark_partition_id()
    )

    def aggregate_preceding(
        partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return agg_func(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    range_keys = [*keys, "_range"]
    range_prefixes = (
        partitioned.groupBy(*range_keys)
        .agg(agg_func(value).alias(value))
        .select(*range_keys, aggregate_preceding(keys, ["_range"]).alias("_carried"))
    )
    return partitioned.join(range_prefixes, range_keys).withColumn(
        "_within", aggregate_preceding(range_keys, order)
    )


def _range_partition_and_sort(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort rows globally. Range bounds are sampled, so checkpoint to keep them stable."""
    return checkpoint(rows.repartitionByRange(*order).sortWithinPartitions(*order))
