"""Current, daily and hourly metrics for each station."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    mode,
    sequence,
    stddev_samp,
    unix_seconds,
    when,
)

from stationflow.functions.clock import (
    epoch_day_to_date,
    epoch_hour_to_day,
    epoch_hour,
    hour_of_day,
    epoch_hour_to_timestamp,
)
from stationflow.model import MEASURES, OBSERVATION_KEY
from stationflow.operators.joins import (
    latest,
    salted_lookup_join,
    get_shuffle_partitions,
)
from stationflow.operators.series import hourly_temperatures, station_series
from stationflow.operators.thinning import drop_superseded_in_partition
from stationflow.session import materialize

_BLOCK_HOURS = 10_000


def latest_conditions(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Return every station with its latest observation and its age relative to the latest overall."""
    order_cols = ["record_time", "id"]
    candidates_df = drop_superseded_in_partition(
        observations.select("id", *OBSERVATION_KEY, *MEASURES), "station_id", order_cols
    )
    latest_df = materialize(latest(candidates_df, ["station_id"], order_cols))
    max_epoch_seconds = latest_df.agg(unix_seconds(F.max("record_time"))).scalar()
    return (
        stations.select(col("id").alias("station_id"), "station_name")
        .join(latest_df, "station_id", "left")
        .select(
            "station_id",
            "station_name",
            col("id").alias("observation_id"),
            "record_time",
            *MEASURES,
            (max_epoch_seconds - unix_seconds("record_time")).alias("age_s"),
        )
    )


def daily_station_summary(observations: DataFrame) -> DataFrame:
    """Aggregate weather per station and UTC date, using hourly readings to weight hours equally."""
    readings_df = station_series(
        observations,
        "temp_c",
        "precipmm",
        "windspeed_kmph",
        "pressure",
        "cloud_cover",
        "visibility",
        "uv_index",
        "icon_url",
    )
    record_date = epoch_day_to_date(epoch_hour_to_day(col("hour"))).alias("record_date")
    return readings_df.groupBy("station_id", record_date).agg(
        count("*").alias("n_hours"),
        F.min("temp_c").alias("min_temp_c"),
        F.max("temp_c").alias("max_temp_c"),
        avg("temp_c").alias("mean_temp_c"),
        F.sum("precipmm").alias("total_precipmm"),
        F.max("windspeed_kmph").alias("max_wind_kmph"),
        avg("pressure").alias("mean_pressure"),
        avg("cloud_cover").alias("mean_cloud_cover"),
        F.min("visibility").alias("min_visibility"),
        F.max("uv_index").alias("max_uv_index"),
        mode("icon_url", deterministic=True).alias("main_icon_url"),
    )


def temperature_anomalies(observations: DataFrame) -> DataFrame:
    """Compute temperature anomalies and z-scores against the mean per station and UTC hour of day."""
    group_keys = ["station_id", "hour_of_day"]
    temperatures_df = observations.filter(col("temp_c").isNotNull()).withColumn(
        "hour_of_day", hour_of_day(epoch_hour("record_time"))
    )
    baseline_df = temperatures_df.groupBy(group_keys).agg(
        count("*").alias("n"),
        avg("temp_c").alias("normal_c"),
        when(F.min("temp_c") < F.max("temp_c"), stddev_samp("temp_c")).alias("spread"),
    )
    anomaly = col("temp_c") - col("normal_c")
    return salted_lookup_join(
        temperatures_df, materialize(baseline_df), group_keys, "left", counts="n"
    ).select(
        "id",
        *OBSERVATION_KEY,
        "temp_c",
        "normal_c",
        anomaly.alias("anomaly_c"),
        (anomaly / col("spread")).alias("z_score"),
    )


def hourly_series_filled(observations: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Gap-fill each station's hourly temperature series between its first and last readings.

    `status` is observed, interpolated (linearly, for gaps of at most `max_gap_hours`) or missing.
    Each reading is exploded into the hours up to the next one, avoiding a join to a time grid.
    Gaps are first split into blocks and repartitioned, as one bad date can leave a gap of millennia.
    """
    station_window = Window.partitionBy("station_id").orderBy("hour")
    observed_temp = col("temp_c").cast("double")
    span = col("span")
    step = col("step")
    intervals_df = hourly_temperatures(observations).withColumns(
        {
            "span": coalesce(lead("hour").over(station_window) - col("hour"), lit(1)),
            "rise": lead("temp_c").over(station_window) - observed_temp,
        }
    )
    is_observed = step == 0
    can_interpolate = span - 1 <= max_gap_hours
    interpolated_temp = observed_temp + col("rise") * step / span
    status = (
        when(is_observed, "observed")
        .when(can_interpolate, "interpolated")
        .otherwise("missing")
    )
    block_start = explode(sequence(lit(0), span - 1, lit(_BLOCK_HOURS)))
    blocks_df = intervals_df.withColumn("first", block_start).repartition(
        get_shuffle_partitions(observations), "station_id", "first"
    )
    steps = sequence("first", least(col("first") + _BLOCK_HOURS, span) - 1)
    return blocks_df.withColumn("step", explode(steps)).select(
        "station_id",
        epoch_hour_to_timestamp(col("hour") + step).alias("record_hour"),
        when(is_observed, observed_temp)
        .when(can_interpolate, interpolated_temp)
        .alias("temp_c"),
        status.alias("status"),
    )
