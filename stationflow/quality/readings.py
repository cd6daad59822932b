"""Detect invalid stored readings: out-of-range values, stuck feeds, spikes and copied feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lead,
    max_by,
    pmod,
    sequence,
    split,
    unix_seconds,
    when,
)

from stationflow.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_hour_to_timestamp,
)
from stationflow.functions.compass import (
    DEGREES_PER_POINT,
    angle_between,
    point_bearing,
)
from stationflow.functions.numbers import is_plausible
from stationflow.model import KM_PER_MILE, PLAUSIBLE_RANGES, OBSERVATION_KEY
from stationflow.operators.components import find_connected_components
from stationflow.operators.constraints import Rules, reasons
from stationflow.operators.joins import has_hot_key, lookup_join, get_shuffle_partitions
from stationflow.operators.series import hourly_readings, station_series, with_run_id

# Metric and imperial columns are rounded separately, so they may differ by this much in their own units.
UNIT_TOLERANCE = 2.5

# Measures whose combined values rarely repeat by chance.
FINGERPRINT_COLUMNS = ("temp_c", "pressure", "windspeed_kmph", "winddir_degree")


def numeric_rules() -> Rules:
    """Return the rules for each measure's physical range and for metric/imperial consistency."""
    fahrenheit = 1.8 * col("temp_c") + 32
    kmph = KM_PER_MILE * col("windspeed_mile")
    return {name: ~is_plausible(name) for name in PLAUSIBLE_RANGES} | {
        "temp_units": F.abs(col("temp_f") - fahrenheit) > UNIT_TOLERANCE,
        "wind_units": F.abs(col("windspeed_kmph") - kmph) > UNIT_TOLERANCE,
    }


def implausible_readings(observations: DataFrame) -> DataFrame:
    """Return one row per observation and violated plausibility rule. Nulls violate no rules."""
    bearing = col("bearing")
    rules = numeric_rules() | {
        "compass": col("winddir16point").isNotNull() & bearing.isNull(),
        "direction": angle_between(bearing, col("winddir_degree")) > DEGREES_PER_POINT,
    }
    violated_rule = explode(split(reasons(rules), ",")).alias("rule_name")
    with_bearing = observations.withColumn(
        "bearing", point_bearing(col("winddir16point"))
    )
    return with_bearing.select("id", violated_rule, "station_id")


def stuck_feed_runs(observations: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of at least `min_hours` consecutive hourly readings with the same fingerprint."""
    readings = hourly_readings(observations, *FINGERPRINT_COLUMNS).dropna()
    run_keys = ["station_id", *FINGERPRINT_COLUMNS]
    return (
        with_run_id(readings, run_keys, "hour")
        .groupBy(*run_keys, "run")
        .agg(
            epoch_hour_to_timestamp(F.min("hour")).alias("first_hour"),
            epoch_hour_to_timestamp(F.max("hour")).alias("last_hour"),
            count("*").alias("n_hours"),
        )
        .filter(col("n_hours") >= min_hours)
        .select(
            "station_id", "first_hour", "last_hour", "n_hours", *FINGERPRINT_COLUMNS
        )
    )


def temperature_spikes(
    observations: DataFrame, jump_c: int = 8, max_gap_hours: int = 2
) -> DataFrame:
    """Find temperatures at least `jump_c` above both adjacent readings, or that far below both.

    Adjacent readings must be within `max_gap_hours`. Duplicate timestamps resolve to the highest
    ID. Each station's series is split into time slices, padded by `max_gap_hours` on both sides,
    so a high-volume station is spread across tasks. Only slices that are still hot keys are read
    separately and shuffled twice, to deduplicate them by timestamp before they reach one partition.
    """
    max_gap_s = max_gap_hours * SECONDS_PER_HOUR
    slice_seconds = max(2 * SECONDS_PER_DAY, 2 * max_gap_s)
    epoch_s = unix_seconds("record_time")

    def get_slice_id(offset: int) -> Column:
        return floor((epoch_s + offset) / slice_seconds)

    dedup_aggs = F.max("id").alias("id"), max_by("temp_c", "id").alias("temp_c")
    slices = explode(sequence(get_slice_id(-max_gap_s), get_slice_id(max_gap_s)))
    sliced = observations.select(
        *OBSERVATION_KEY, "id", "temp_c", slices.alias("slice")
    )
    is_hot_key = has_hot_key(sliced, ["station_id", "slice"], share=0.25)
    window = Window.partitionBy("station_id", "slice").orderBy("record_time", "id")
    series = (
        sliced.filter(~is_hot_key)
        .unionByName(
            sliced.filter(is_hot_key)
            .groupBy(*OBSERVATION_KEY, "slice")
            .agg(*dedup_aggs)
        )
        .repartition(get_shuffle_partitions(sliced), "station_id", "slice")
        .withColumn("next_time", lead("record_time").over(window))
        .filter(~col("next_time").eqNullSafe(col("record_time")))
        .dropna(subset=["id", "temp_c"])
    )

    def get_adjacent_temp(offset: int) -> Column:
        gap_s = F.abs(unix_seconds(lead("record_time", offset).over(window)) - epoch_s)
        return when(gap_s <= max_gap_s, lead("temp_c", offset).over(window))

    rise = col("temp_c").cast("int") - col("previous_temp_c")
    fall = col("temp_c").cast("int") - col("next_temp_c")
    return (
        series.withColumns(
            {
                "previous_temp_c": get_adjacent_temp(-1),
                "next_temp_c": get_adjacent_temp(1),
            }
        )
        .filter(col("slice") == get_slice_id(0))
        .filter(
            ((rise >= jump_c) & (fall >= jump_c))
            | ((rise <= -jump_c) & (fall <= -jump_c))
        )
        .select("id", *OBSERVATION_KEY, "temp_c", "previous_temp_c", "next_temp_c")
    )


def copied_feed_groups(observations: DataFrame, block_hours: int = 6) -> DataFrame:
    """Group stations whose fingerprints match for a full block of hours, including transitive matches."""
    hour = col("hour")
    pivot_columns = {
        f"{name}_{offset}": F.max(when(pmod(hour, block_hours) == offset, col(name)))
        for offset in range(block_hours)
        for name in FINGERPRINT_COLUMNS
    }
    blocks = (
        station_series(observations, *FINGERPRINT_COLUMNS)
        .groupBy("station_id", floor(hour / block_hours).alias("block"))
        .agg(*(value.alias(name) for name, value in pivot_columns.items()))
        .dropna()
    )
    members = find_connected_components(blocks, "station_id", ["block", *pivot_columns])
    sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup_join(members, sizes, ["group_id"]).select(
        "station_id", "group_id", "group_size"
    )
