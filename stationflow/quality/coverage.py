"""Station reporting coverage: gaps, completeness, outages and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from stationflow.analytics.maintenance import is_operation_type
from stationflow.functions.clock import (
    HOURS_PER_DAY,
    epoch_hour,
    epoch_hour_to_timestamp,
    utc_date,
)
from stationflow.operators.series import coverage_by_day, explode_coverage_hours


def reporting_gaps(observations: DataFrame) -> DataFrame:
    """Find each station's runs of missing clock hours between two reported hours."""
    # Repartition the daily bitmasks before exploding them to shuffle 24 times fewer rows.
    hours = explode_coverage_hours(
        coverage_by_day(observations).repartition("station_id")
    )
    next_reported_hour = lead("hour").over(
        Window.partitionBy("station_id").orderBy("hour")
    )
    gap_start = col("hour") + 1
    return (
        hours.withColumn("resumed", next_reported_hour)
        .filter(col("resumed") > gap_start)
        .select(
            "station_id",
            epoch_hour_to_timestamp(gap_start).alias("gap_start"),
            epoch_hour_to_timestamp(col("resumed")).alias("gap_end"),
            (col("resumed") - gap_start).alias("missed_hours"),
        )
    )


def station_completeness(
    stations: DataFrame, operations: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compare each station's reported hours with its in-service hours over the table's time range.

    The service period runs from the first installation to the last decommission in the log, both
    dates inclusive. A missing entry leaves that end unbounded.
    """
    day = unix_date("operation_date").cast("bigint")
    service_periods = operations.groupBy("station_id").agg(
        F.min(when(is_operation_type("installation"), day)).alias("first_day"),
        F.max(when(is_operation_type("decommission"), day)).alias("last_day"),
    )
    is_out_of_service = (col("day") < col("first_day")) | (col("day") > col("last_day"))
    reported_hours = zeroifnull(bit_count("hours"))
    totals = (
        stations.select(col("id").alias("station_id"))
        .join(service_periods, "station_id", "left")
        .join(coverage_by_day(observations), "station_id", "left")
        .groupBy("station_id", "first_day", "last_day")
        .agg(
            F.sum(when(is_out_of_service, 0).otherwise(reported_hours)).alias(
                "covered_hours"
            ),
            F.sum(when(is_out_of_service, reported_hours).otherwise(0)).alias(
                "off_service_hours"
            ),
        )
    )

    first_hour = epoch_hour(F.min("record_time"))
    last_hour = epoch_hour(F.max("record_time"))
    data_start, data_end = observations.agg(
        zeroifnull(first_hour), zeroifnull(last_hour + 1)
    ).first()
    service_start = greatest(lit(data_start), col("first_day") * HOURS_PER_DAY)
    service_end = least(lit(data_end), (col("last_day") + 1) * HOURS_PER_DAY)
    expected_hours = greatest(service_end - service_start, lit(0))
    return totals.select(
        "station_id",
        expected_hours.alias("expected_hours"),
        "covered_hours",
        "off_service_hours",
        try_divide("covered_hours", expected_hours).alias("completeness"),
    )


def network_outages(observations: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Find runs of hours in which less than `min_share` of the active stations reported.

    A station is active from its first reported hour to its last. The active and reporting counts
    are cumulative sums of hourly deltas. That final window runs in a single task, over at most
    8,760 rows per year.
    """
    hour = epoch_hour("record_time")
    active_periods = observations.groupBy("station_id").agg(
        F.min(hour).alias("begins"),
        (F.max(hour) + 1).alias("ends"),
        lit(1).alias("active"),
        lit(0).alias("reporting"),
    )
    reporting_counts = (
        explode_coverage_hours(coverage_by_day(observations))
        .groupBy(col("hour").alias("begins"), (col("hour") + 1).alias("ends"))
        .agg(lit(0).alias("active"), count("*").alias("reporting"))
    )
    boundaries = explode(create_map("begins", lit(1), "ends", lit(-1))).alias(
        "hour", "sign"
    )
    count_columns = ("active", "reporting")
    deltas = (
        active_periods.drop("station_id")
        .unionByName(reporting_counts)
        .select(*count_columns, boundaries)
        .groupBy("hour")
        .agg(*(F.sum(col(name) * col("sign")).alias(name) for name in count_columns))
    )

    window = Window.orderBy("hour")
    intervals = deltas.select(
        "hour",
        lead("hour").over(window).alias("until"),
        *(F.sum(name).over(window).alias(name) for name in count_columns),
    )
    is_outage = col("reporting") < min_share * col("active")
    duration = col("until") - col("hour")
    return (
        intervals.withColumn("run", count_if(~is_outage).over(window))
        .filter(is_outage)
        .groupBy("run")
        .agg(
            epoch_hour_to_timestamp(F.min("hour")).alias("outage_start"),
            epoch_hour_to_timestamp(F.max("until")).alias("outage_end"),
            F.sum(duration).alias("n_hours"),
            F.sum(duration * (col("active") - col("reporting"))).alias(
                "missed_station_hours"
            ),
        )
        .drop("run")
    )


def find_heavy_hitter_stations(
    observations: DataFrame, share: float = 0.05, tolerance: float = 0.01
) -> DataFrame:
    """Find the stations that account for at least `share` of the rows on each UTC date.

    Stations up to `tolerance` below that share may also appear. Counts come from a frequent-items
    sketch, so a task emits under a thousand counters per date regardless of the station count.
    """
    # The sketch's error bound is 3.5 / sketch_size of the row count, here half the tolerance.
    sketch_size = math.ceil(2 * 3.5 / tolerance)
    threshold = share - tolerance / 2
    max_heavy_hitters = math.ceil(1 / (share - tolerance))
    top_stations = call_function(
        "approx_top_k", col("station_id"), lit(max_heavy_hitters), lit(sketch_size)
    )
    return (
        observations.groupBy(utc_date("record_time").alias("record_date"))
        .agg(count("*").alias("date_rows"), top_stations.alias("heavy"))
        .select(
            "record_date",
            "date_rows",
            inline("heavy").alias("station_id", "approx_rows"),
        )
        .filter(col("approx_rows") >= threshold * col("date_rows"))
        .select("record_date", "station_id", "date_rows", "approx_rows")
    )
