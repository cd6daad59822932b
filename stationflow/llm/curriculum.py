"""Mix sources into a single training order with weights that vary over training.

Training time runs from 0 to 1. A source's demand is the integral of its share up to a given time,
i.e. how much of it has been consumed by then. Each source's documents are shuffled and concatenated,
repeating once per epoch, and each is assigned the time at which demand reaches its midpoint. Sorting
all documents by that time gives an order in which every interval follows the scheduled weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    nanvl,
    sequence,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from stationflow.llm.corpus import deduplicate_by_key, staged, sanitize_text
from stationflow.llm.words import word_count
from stationflow.operators.joins import lookup_join
from stationflow.operators.partitions import assign_ordered_ids, with_preceding_sum


class SourceMix(NamedTuple):
    """Per-source targets and the resulting training order.

    `sources`: `source`, `source_size` and `target`, the number of words to sample from it.

    `order`: one row per document occurrence, sorted by zero-based `step`, with `doc_id`, `source`,
    `size`, zero-based `epoch` and `position`, the training time.
    """

    sources: DataFrame
    order: DataFrame


def compute_document_sizes(documents_df: DataFrame) -> DataFrame:
    """Materialize each document's `doc_id`, `source` and `size` in words, for `mix_sources`.

    Null text has size 0. Rows with a null ID are dropped, duplicate IDs keep the row with the
    greatest text, and other columns are ignored.
    """
    deduped_df = deduplicate_by_key(
        documents_df.select(col("doc_id").cast("bigint"), "source", sanitize_text())
    )
    return staged(
        deduped_df.select("doc_id", "source", word_count("text").alias("size"))
    )


def mix_sources(
    sizes_df: DataFrame,
    schedules_df: DataFrame,
    times: Sequence[float] = (0.0, 1.0),
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> SourceMix:
    """Order the documents in `sizes_df` (`doc_id`, `source`, `size` in any unit) for training.

    `schedules_df` maps each `source` to its `weights`, one per entry in `times`. Weights are
    normalized to shares at those times, and shares are linearly interpolated in between. The
    `budget`, by default the total size, is allocated by mean share. Each source is capped at
    `max_epochs` epochs, and any shortfall is redistributed to the others by share. Documents are
    never split, so a source misses its target by at most half a document. The result depends on
    `seed` but not on row order or partitioning.

    Null is a valid source. A source without a schedule is not sampled, and a schedule without
    documents is ignored. Null, missing and negative weights count as 0; for duplicate schedules the
    greatest is used. Documents with a null ID, or a null or zero size, are dropped; for duplicate
    IDs the largest document is kept. Ties in time are broken by ID. Other columns are ignored, and
    empty input returns an empty mix.
    """
    if (
        len(times) < 2
        or (times[0], times[-1]) != (0, 1)
        or any(a >= b for a, b in pairwise(times))
    ):
        raise ValueError("times must rise from 0 to 1")
    if max_epochs < 1 or (budget or 0) < 0:
        raise ValueError("max_epochs must be positive and the budget not negative")
    size = greatest(col("size").cast("bigint"), lit(0)).alias("size")
    sizes_df = deduplicate_by_key(
        sizes_df.select("doc_id", "source", size, _source_join_key()), by="size"
    )
    totals_df = sizes_df.groupBy("key", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources_df = _with_targets(
        _with_shares(totals_df, schedules_df, times), budget, max_epochs
    )

    shuffled_df = sizes_df.filter("size > 0").select(
        "doc_id", "size", "key", xxhash64(lit(seed), "doc_id").alias("draw")
    )
    offsets_df = with_preceding_sum(
        shuffled_df, ["key"], ["draw", "doc_id"], "size", "offset"
    )
    midpoint = col("epoch") * col("source_size") + col("offset") + col("size") / 2
    samples_df = (
        lookup_join(offsets_df, sources_df, ["key"])
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .filter(midpoint < col("target"))
        .withColumn("demanded", midpoint / col("target") * col("share"))
        .select(
            "doc_id", "source", "size", "epoch", _invert_demand(times).alias("position")
        )
    )
    order_df = assign_ordered_ids(
        samples_df, ["position", "doc_id", "epoch"], 0, "step"
    )
    return SourceMix(sources_df.select("source", "source_size", "target"), order_df)


def apply_training_order(documents_df: DataFrame, order_df: DataFrame) -> DataFrame:
    """Repeat and range-sort the rows of `documents_df` to match `order_df`, keeping all columns."""
    packed_df = deduplicate_by_key(documents_df).select(
        "doc_id", struct("*").alias("row")
    )
    steps_df = order_df.groupBy("doc_id").agg(collect_list("step").alias("steps"))
    exploded_df = packed_df.join(steps_df, "doc_id").select(
        "row", explode("steps").alias("step")
    )
    return exploded_df.orderBy("step").select("row.*")


def _source_join_key() -> Column:
    """Return a null-safe join key for `source`, since a plain null would never match."""
    return to_json(struct("source")).alias("key")


def _with_shares(
    sources_df: DataFrame, schedules_df: DataFrame, times: Sequence[float]
) -> DataFrame:
    """Add `shares` at each time, their cumulative integral `demand`, and its final value `share`."""
    weight_cols = [f"weight_{i}" for i in range(len(times))]
    weights_df = schedules_df.groupBy(_source_join_key()).agg(
        F.max("weights").alias("weights")
    )
    weight_exprs = {
        name: greatest(nanvl(get("weights", i).cast("double"), lit(0.0)), lit(0.0))
        for i, name in enumerate(weight_cols)
    }
    weighted_df = staged(
        sources_df.join(weights_df, "key", "left")
        .withColumns(weight_exprs)
        .drop("weights")
    )
    totals = weighted_df.agg(*(_exact_sum(col(name)) for name in weight_cols)).first()
    shares = [col(name) / (total or 1.0) for name, total in zip(weight_cols, totals)]
    areas = (
        (a + b) / 2 * (end - start)
        for (a, b), (start, end) in zip(pairwise(shares), pairwise(times))
    )
    demand = list(accumulate(areas, initial=lit(0.0)))
    share_exprs = {
        "shares": array(*shares),
        "demand": array(*demand),
        "share": demand[-1],
    }
    return weighted_df.withColumns(share_exprs).drop(*weight_cols)


def _exact_sum(values: Column) -> Column:
    """Sum as decimals, so that the result does not depend on row order as it would with doubles."""
    return zeroifnull(F.sum(values.cast("decimal(38, 20)"))).cast("double")


def _with_targets(
    sources_df: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Add `target` by water-filling: allocate the budget by share, capping sources at `max_epochs`."""
    if budget is None:
        budget = sources_df.agg(zeroifnull(F.sum("source_size"))).first()[0]
    capacity = col("source_size") * max_epochs
    size_per_share = 0.0
    while True:
        is_capped = capacity <= col("share") * size_per_share
        capped_size, uncapped_share = sources_df.agg(
            zeroifnull(F.sum(when(is_capped, capacity))),
            _exact_sum(when(~is_capped, col("share"))),
        ).first()
        if (
            not uncapped_share
            or (budget - capped_size) / uncapped_share <= size_per_share
        ):
            return sources_df.withColumn(
                "target", least(capacity, col("share") * size_per_share)
            )
        size_per_share = (budget - capped_size) / uncapped_share


def _invert_demand(times: Sequence[float]) -> Column:
    """Return the time when demand reaches `demanded`, by solving the quadratic on its segment."""
    demanded = col("demanded")
    n_knots_below = F.size(F.filter("demand", lambda x: x < demanded))
    segment = greatest(n_knots_below - 1, lit(0))
    start, end = (
        get(lit([float(time) for time in times]), segment + i) for i in (0, 1)
    )
    start_share, end_share = (get("shares", segment + i) for i in (0, 1))
    remaining = demanded - get("demand", segment)
    discriminant = start_share * start_share + 2 * remaining * (
        end_share - start_share
    ) / (end - start)
    return least(
        start + 2 * remaining / (start_share + sqrt(greatest(discriminant, lit(0.0)))),
        end,
    )
