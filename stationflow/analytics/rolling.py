"""Trailing 24-hour statistics for each observation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    explode_outer,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from stationflow.functions.clock import SECONDS_PER_DAY, epoch_day
from stationflow.model import OBSERVATION_KEY
from stationflow.operators.joins import has_hot_key, lookup_join, get_shuffle_partitions

# Each bucket also includes a one-day lookback. Larger buckets duplicate fewer rows, while smaller
# ones spread a high-volume station across more tasks.
_BUCKET_DAYS = 4
_STATION_BUCKET_KEYS = ("station_id", "slice")

# Maximum fraction of a partition per bucket, since several large buckets can hash to the same one.
_SKEW_THRESHOLD = 0.25

# (aggregate function, input column) specs for raw rows and for merging per-second aggregates.
_AggSpecs = dict[str, tuple[Callable[[Column | str], Column], str]]
_ROW_AGGS: _AggSpecs = {
    "rows": (count, "record_time"),
    "temps": (count, "temp_c"),
    "total": (F.sum, "temp_c"),
    "low": (F.min, "temp_c"),
    "high": (F.max, "temp_c"),
    "wind": (F.max, "windspeed_kmph"),
}
_MERGE_AGGS: _AggSpecs = {
    name: (F.sum if agg_func is count else agg_func, name)
    for name, (agg_func, _) in _ROW_AGGS.items()
}


def rolling_day_stats(observations: DataFrame) -> DataFrame:
    """Compute the station's trailing 24-hour temperature stats and peak wind per observation.

    Rows are shuffled once into multi-day buckets per station and windowed within each bucket.
    Skewed buckets are first pre-aggregated to one row per second, of which a task needs only two
    days' worth, and the results are then joined back to the original rows.
    """
    day = epoch_day("record_time")
    buckets = explode_outer(sequence(_day_bucket(day), _day_bucket(day + 1)))
    bucketed_df = observations.select(
        "id", *OBSERVATION_KEY, "temp_c", "windspeed_kmph", buckets.alias("slice")
    )
    is_skewed = has_hot_key(bucketed_df, _STATION_BUCKET_KEYS, _SKEW_THRESHOLD)

    unskewed_df = bucketed_df.filter(~is_skewed).repartition(
        get_shuffle_partitions(bucketed_df), *_STATION_BUCKET_KEYS
    )
    unskewed_stats_df = _compute_trailing_24h_stats(unskewed_df, _ROW_AGGS, "id")

    partial_aggs = (
        agg_func(column).alias(name) for name, (agg_func, column) in _ROW_AGGS.items()
    )
    per_second_df = (
        bucketed_df.filter(is_skewed)
        .groupBy(*OBSERVATION_KEY, "slice")
        .agg(*partial_aggs)
    )
    skewed_ids_df = bucketed_df.filter(
        is_skewed & col("slice").eqNullSafe(_day_bucket(day))
    ).select("id", *OBSERVATION_KEY)
    skewed_stats_df = lookup_join(
        skewed_ids_df,
        _compute_trailing_24h_stats(per_second_df, _MERGE_AGGS),
        OBSERVATION_KEY,
        "left",
    )
    return unskewed_stats_df.unionByName(skewed_stats_df)


def _day_bucket(day: Column) -> Column:
    return floor(day / _BUCKET_DAYS)


def _compute_trailing_24h_stats(
    df: DataFrame, agg_specs: _AggSpecs, *passthrough_cols: str
) -> DataFrame:
    """Return `passthrough_cols`, the observation key and 24-hour stats for each non-lookback row.

    Combines two running aggregates: a backward one over the previous day after the row's time of
    day, and a forward one over the current day up to it. Stats are null if any key column is null.
    """
    exploded_df = (
        df.withColumn("days_ago", explode(lit([0, 1])))
        .withColumn("day", epoch_day("record_time") + col("days_ago"))
        .filter(col("slice").eqNullSafe(_day_bucket(col("day"))))
        .withColumn("second", pmod(unix_seconds("record_time"), SECONDS_PER_DAY))
    )
    day_window = Window.partitionBy(*_STATION_BUCKET_KEYS, "day")
    backward_window = day_window.orderBy(desc("second"), "days_ago").rowsBetween(
        Window.unboundedPreceding, 0
    )
    forward_window = day_window.orderBy("record_time")
    previous_day_aggs = {
        f"earlier_{name}": agg_func(when(col("days_ago") == 1, col(column))).over(
            backward_window
        )
        for name, (agg_func, column) in agg_specs.items()
    }
    current_day_df = exploded_df.withColumns(previous_day_aggs).filter(
        col("days_ago") == 0
    )

    def get_partial_aggs(name: str) -> list[Column]:
        agg_func, column = agg_specs[name]
        return [agg_func(column).over(forward_window), col(f"earlier_{name}")]

    def sum_partial_aggs(name: str) -> Column:
        current_total, previous_total = map(zeroifnull, get_partial_aggs(name))
        return current_total + previous_total

    metrics = {
        "n_rows": sum_partial_aggs("rows"),
        "min_temp_c": least(*get_partial_aggs("low")),
        "max_temp_c": greatest(*get_partial_aggs("high")),
        "mean_temp_c": try_divide(sum_partial_aggs("total"), sum_partial_aggs("temps")),
        "max_wind_kmph": greatest(*get_partial_aggs("wind")),
    }
    has_complete_key = isnotnull("station_id") & isnotnull("record_time")
    return current_day_df.select(
        *passthrough_cols,
        *OBSERVATION_KEY,
        *(
            when(has_complete_key, metric).alias(name)
            for name, metric in metrics.items()
        ),
    )
