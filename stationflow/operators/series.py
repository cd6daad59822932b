"""Per-station time series operators.

A station can be polled any number of times, but it has only 8,760 hours a year. Reducing rows to
one per hour, with partial aggregation before the shuffle, bounds the size of downstream window
partitions by station.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count_if,
    desc,
    explode,
    getbit,
    lag,
    last,
    lit,
    row_number,
    sequence,
    struct,
)

from stationflow.functions.clock import (
    HOURS_PER_DAY,
    epoch_day,
    epoch_hour,
    hour_of_day,
)
from stationflow.operators.joins import has_hot_key


def hourly_readings(observations: DataFrame, *measures: str) -> DataFrame:
    """Return the latest reading per station and hour: `station_id`, epoch `hour` and `measures`.

    Keeps the row with the latest `record_time` in each hour, breaking ties by the highest `id`.
    All measures come from that row, even if they are null.
    """
    keys = ["station_id", "hour"]
    df = observations.withColumn("hour", epoch_hour("record_time"))
    # Spark also applies the top-1 window filter before the shuffle.
    latest_first = Window.partitionBy(keys).orderBy(desc("record_time"), desc("id"))
    ranked = df.withColumn("_rank", row_number().over(latest_first))
    return ranked.filter(col("_rank") == 1).select(*keys, *measures)


def station_series(observations: DataFrame, *measures: str) -> DataFrame:
    """Return `hourly_readings` partitioned by station, so per-station steps need no shuffle.

    Rows are sorted only after a shuffle, where partitions are sized by row data rather than by
    compressed file size. To limit skew, hot-key stations are first reduced to hourly readings
    across many tasks.
    """
    columns = list(dict.fromkeys(["id", "record_time", *measures]))
    df = observations.select("station_id", *columns)
    is_hot_key = has_hot_key(df, ["station_id"])
    reduced = hourly_readings(df.filter(is_hot_key).repartition("id"), *columns).drop(
        "hour"
    )
    partitioned = df.filter(~is_hot_key).unionByName(reduced).repartition("station_id")
    return hourly_readings(partitioned, *measures)


def hourly_temperatures(observations: DataFrame) -> DataFrame:
    """Return hourly readings with a non-null temperature: `station_id`, `hour` and `temp_c`."""
    return hourly_readings(observations, "temp_c").filter(col("temp_c").isNotNull())


def coverage_by_day(observations: DataFrame) -> DataFrame:
    """Return `hours`, a bitmask of the hours with data, per `station_id` and epoch `day`."""
    bit = call_function(
        "shiftleft", lit(1), hour_of_day(epoch_hour("record_time")).cast("int")
    )
    by_day = observations.groupBy("station_id", epoch_day("record_time").alias("day"))
    return by_day.agg(bit_or(bit).alias("hours"))


def explode_coverage_hours(coverage: DataFrame) -> DataFrame:
    """Explode daily coverage bitmasks into one row per `station_id` and epoch `hour`."""
    slots = coverage.withColumn(
        "slot", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1)))
    )
    hour = col("day") * HOURS_PER_DAY + col("slot")
    return slots.filter(getbit("hours", "slot") == 1).select(
        "station_id", hour.alias("hour")
    )


def value_at_hour_offset(value: Column | str, offset: int) -> Column:
    """Return a station's `value` exactly `offset` hours later (or earlier), or null if missing."""
    window = Window.partitionBy("station_id").orderBy("hour")
    return F.max(value).over(window.rangeBetween(offset, offset))


def with_run_id(
    df: DataFrame, keys: Sequence[str], order_col: str, max_step: int = 1
) -> DataFrame:
    """Add a `run` ID that groups consecutive rows within each key (gaps and islands).

    A new run starts when `order_col` increases by more than `max_step`. Its values must be
    integers that are unique within a key.
    """
    window = Window.partitionBy(*keys).orderBy(order_col)
    if max_step == 1:
        return df.withColumn("run", col(order_col) - row_number().over(window))
    is_new_run = col(order_col) - lag(order_col).over(window) > max_step
    return df.withColumn("run", count_if(is_new_run).over(window))


def as_of_join_by_day(days: DataFrame, entries: DataFrame) -> DataFrame:
    """Left join each station day to the station's latest entry on or before that day.

    Both inputs must have one row per `station_id` and epoch `day`, and share no other columns.
    """
    value_cols = [name for name in entries.columns if name not in ("station_id", "day")]
    entry_structs = entries.select(
        "station_id", "day", struct(*value_cols).alias("_entry")
    )
    window = Window.partitionBy("station_id").orderBy("day")
    return (
        days.unionByName(entry_structs, allowMissingColumns=True)
        .withColumn("_in_force", last("_entry", ignorenulls=True).over(window))
        .filter(col("_entry").isNull())
        .select(*days.columns, "_in_force.*")
    )
