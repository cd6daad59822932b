"""Maintenance analytics that join the operation log with observations.

Both sides are pre-aggregated to one row per station and day. This reduces as-of and range joins
to a short scan over each station's days, regardless of the input row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    last,
    lead,
    lit,
    min_by,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from stationflow.functions.clock import epoch_hour_to_day, epoch_day
from stationflow.functions.text import fold
from stationflow.model import OBSERVATION_KEY
from stationflow.operators.joins import latest, salted_lookup_join
from stationflow.operators.neighbours import city_temperatures, with_city_offsets
from stationflow.operators.series import as_of_join_by_day
from stationflow.session import checkpoint, materialize


def is_operation_type(*types: str) -> Column:
    """Check whether the operation type is in the lower-case `types`, ignoring case and accents."""
    return fold("operation_type").isin(*types)


def _latest_operation_per_day(operations: DataFrame, *columns: str) -> DataFrame:
    entries_df = operations.select(
        "station_id",
        unix_date("operation_date").cast("bigint").alias("day"),
        col("id").alias("operation_id"),
        *columns,
    )
    return latest(entries_df, ["station_id", "day"], ["operation_id"])


def with_last_operation(observations: DataFrame, operations: DataFrame) -> DataFrame:
    """As-of join each observation to its station's latest operation on or before its UTC date."""
    operation_cols = ("operation_type", "operation_date", "provider_name")
    dated_df = observations.select(
        "id", *OBSERVATION_KEY, epoch_day("record_time").alias("day")
    )
    daily_counts_df = dated_df.groupBy("station_id", "day").count()
    last_operation_df = materialize(
        as_of_join_by_day(
            daily_counts_df, _latest_operation_per_day(operations, *operation_cols)
        )
    )
    days_since = (
        (col("day") - unix_date("operation_date")).cast("int").alias("days_since")
    )
    return salted_lookup_join(
        dated_df, last_operation_df, ["station_id", "day"], "left", counts="count"
    ).select("id", *OBSERVATION_KEY, "operation_id", *operation_cols, days_since)


def provider_tenures(operations: DataFrame, observations: DataFrame) -> DataFrame:
    """Build each station's provider history (SCD Type 2), with observation counts per tenure.

    Provider matching ignores case and accents. `valid_to` is exclusive, and null for the last tenure.
    """
    provider_operations_df = operations.filter(col("provider_name").isNotNull())
    daily_operations_df = _latest_operation_per_day(
        provider_operations_df, "operation_date", "provider_name"
    )
    daily_counts_df = observations.groupBy(
        "station_id", epoch_day("record_time").alias("day")
    ).count()

    station_window = Window.partitionBy("station_id").orderBy("day")
    preceding_window = station_window.rangeBetween(Window.unboundedPreceding, -1)
    previous_provider = last("firm", ignorenulls=True).over(preceding_window)
    is_provider_change = col("firm").isNotNull() & ~col("firm").eqNullSafe(
        previous_provider
    )
    tenures_df = (
        daily_operations_df.withColumn("firm", fold("provider_name"))
        .unionByName(daily_counts_df, allowMissingColumns=True)
        .withColumn("takes_over", is_provider_change)
        .withColumn("tenure", count_if("takes_over").over(station_window))
        .filter(col("tenure") > 0)
        .groupBy("station_id", "tenure")
        .agg(
            F.min("operation_date").alias("valid_from"),
            min_by("provider_name", "operation_date").alias("provider_name"),
            count("operation_date").alias("n_dates"),
            zeroifnull(F.sum("count")).alias("n_observations"),
        )
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("station_id").orderBy("tenure")
    )
    return tenures_df.select(
        "station_id",
        "valid_from",
        valid_to.alias("valid_to"),
        "provider_name",
        "n_dates",
        "n_observations",
    )


def calibration_effect(
    operations: DataFrame,
    observations: DataFrame,
    places: DataFrame,
    window_days: int = 3,
) -> DataFrame:
    """Compute a station's mean temperature offset before and after each calibration.

    Offsets are relative to the other stations in its city, over `window_days` days on each side.
    """
    day_shifts = [shift for shift in range(-window_days, window_days + 1) if shift]
    periods_df = (
        operations.filter(is_operation_type("calibration"))
        .select("station_id", "operation_date")
        .distinct()
        .withColumn("shift", explode(lit(day_shifts)))
        .withColumn("day", unix_date("operation_date").cast("bigint") + col("shift"))
    )
    readings_df = checkpoint(city_temperatures(observations, places))
    dated_df = readings_df.withColumn("day", epoch_hour_to_day(col("hour")))
    period_readings_df = dated_df.join(periods_df, ["station_id", "day"], "left_semi")
    daily_offsets_df = (
        with_city_offsets(period_readings_df, readings_df, "temp_c")
        .groupBy("station_id", "day")
        .agg(count("temp_c_offset").alias("n"), F.sum("temp_c_offset").alias("total"))
    )

    def build_offset_aggs(label: str, condition: Column) -> list[Column]:
        n_readings = zeroifnull(F.sum(when(condition, col("n"))))
        mean_offset = try_divide(F.sum(when(condition, col("total"))), n_readings)
        return [n_readings.alias(f"n_{label}"), mean_offset.alias(f"offset_{label}_c")]

    return (
        periods_df.join(daily_offsets_df, ["station_id", "day"], "left")
        .groupBy("station_id", "operation_date")
        .agg(
            *build_offset_aggs("before", col("shift") < 0),
            *build_offset_aggs("after", col("shift") > 0),
        )
    )
