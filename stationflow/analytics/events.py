"""Detection of rain events, heat spells and frost spells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from stationflow.functions.clock import (
    epoch_day_to_date,
    epoch_day,
    epoch_hour_to_timestamp,
)
from stationflow.operators.series import hourly_readings, with_run_id


def rain_events(observations: DataFrame, dry_hours: int = 6) -> DataFrame:
    """Sessionize each station's wet hours into events separated by at least `dry_hours` hours."""
    wet_hours_df = hourly_readings(observations, "precipmm").filter(col("precipmm") > 0)
    peak_hour = max_by("hour", struct("precipmm", -col("hour")))
    return (
        with_run_id(wet_hours_df, ["station_id"], "hour", max_step=dry_hours)
        .groupBy("station_id", "run")
        .agg(
            epoch_hour_to_timestamp(F.min("hour")).alias("first_hour"),
            epoch_hour_to_timestamp(F.max("hour")).alias("last_hour"),
            count("*").alias("wet_hours"),
            F.sum("precipmm").alias("total_precipmm"),
            F.max("precipmm").alias("peak_precipmm"),
            epoch_hour_to_timestamp(peak_hour).alias("peak_hour"),
        )
        .drop("run")
    )


def heat_and_frost_spells(
    observations: DataFrame,
    heat_threshold_c: int = 30,
    frost_threshold_c: int = 0,
    min_days: int = 3,
) -> DataFrame:
    """Find runs of at least `min_days` consecutive hot days or frost days for each station."""
    daily_df = observations.groupBy(
        "station_id", epoch_day("record_time").alias("day")
    ).agg(
        when(F.max("temp_c") >= heat_threshold_c, F.max("temp_c")).alias("heat"),
        when(F.min("temp_c") < frost_threshold_c, F.min("temp_c")).alias("frost"),
    )
    extremes_df = daily_df.unpivot(
        ["station_id", "day"], ["heat", "frost"], "kind", "temp_c"
    ).dropna()
    extreme_temp = when(col("kind") == "heat", F.max("temp_c")).otherwise(
        F.min("temp_c")
    )
    return (
        with_run_id(extremes_df, ["station_id", "kind"], "day")
        .groupBy("station_id", "kind", "run")
        .agg(
            epoch_day_to_date(F.min("day")).alias("first_date"),
            epoch_day_to_date(F.max("day")).alias("last_date"),
            count("*").alias("n_days"),
            extreme_temp.alias("extreme_c"),
        )
        .filter(col("n_days") >= min_days)
        .drop("run")
    )
