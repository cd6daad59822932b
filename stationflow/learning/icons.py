"""Predict the weather icon from an observation's measures."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    floor,
    lit,
    min_by,
    sqrt,
    struct,
)

from stationflow.functions.clock import timestamp_literal
from stationflow.functions.numbers import clip, null_if_implausible
from stationflow.session import checkpoint

# Lookup keys for each fallback level, from the most specific to the global default (no keys).
_FALLBACK_LEVELS = (
    ("sunlit", "rain", "cloud", "freezing", "haze"),
    ("sunlit", "rain", "cloud"),
    ("sunlit", "rain"),
    (),
)


def _bin_features() -> dict[str, Column]:
    """Discretise each measure into bins, with -1 for unknown: under 20,000 combinations in all."""
    bins = {
        "sunlit": null_if_implausible("uv_index") > 0,
        "rain": ceil(4 * sqrt(clip(null_if_implausible("precipmm"), 0, 9))),
        "cloud": floor(null_if_implausible("cloud_cover") / 5),
        "freezing": null_if_implausible("temp_c") <= 0,
        "haze": floor(clip(null_if_implausible("visibility"), 0, 10) / 2),
    }
    return {name: coalesce(expr.cast("int"), lit(-1)) for name, expr in bins.items()}


def predict_icons(observations: DataFrame, split_at: datetime) -> DataFrame:
    """Train on the rows with an icon before `split_at` and predict the icon for all other rows.

    The model is a decision table of the most frequent icon per bin combination, falling back to
    fewer features for unseen combinations. It is counted in one pass, supports any number of
    distinct icons, and its size is bounded by the bins, so it is safe to broadcast.
    """
    binned = observations.withColumns(_bin_features())
    is_train = (col("record_time") < timestamp_literal(split_at)) & col(
        "icon_url"
    ).isNotNull()
    counts = checkpoint(
        binned.filter(is_train).groupBy(*_FALLBACK_LEVELS[0], "icon_url").count()
    )

    predictions = binned.filter(~is_train)
    candidates = []
    for level, keys in enumerate(_FALLBACK_LEVELS):
        candidate_col = f"guess_{level}"
        lookup_table = (
            counts.groupBy(*keys, "icon_url")
            .agg(F.sum("count").alias("n"))
            .groupBy(*keys)
            .agg(min_by("icon_url", struct(-col("n"), "icon_url")).alias(candidate_col))
        )
        if keys:
            predictions = predictions.join(broadcast(lookup_table), list(keys), "left")
        candidates.append(col(candidate_col) if keys else lookup_table.scalar())
    return predictions.select(
        "id", "icon_url", coalesce(*candidates).alias("predicted_icon_url")
    )
