"""Wind direction and speed statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    col,
    cos,
    count,
    degrees,
    hypot,
    pmod,
    radians,
    sin,
    when,
)

from stationflow.functions.clock import epoch_day_to_date, epoch_hour_to_day
from stationflow.functions.compass import nearest_point
from stationflow.functions.numbers import is_plausible
from stationflow.operators.series import station_series

MODERATE_FROM_KMPH = 12
STRONG_FROM_KMPH = 29

# A mean vector with a magnitude below this threshold has no meaningful direction.
CALM_BELOW_KMPH = 0.001


def _hourly_winds(observations: DataFrame) -> DataFrame:
    readings_df = station_series(observations, "winddir_degree", "windspeed_kmph")
    return readings_df.filter(
        is_plausible("winddir_degree") & (col("windspeed_kmph") >= 0)
    )


def wind_rose(observations: DataFrame) -> DataFrame:
    """Compute hour count, frequency and mean speed per station, compass point and speed band."""
    speed = col("windspeed_kmph")
    speed_band = (
        when(speed < MODERATE_FROM_KMPH, "light")
        .when(speed < STRONG_FROM_KMPH, "moderate")
        .otherwise("strong")
    )
    sector = nearest_point(col("winddir_degree"))
    station_hours = F.sum("n_hours").over(Window.partitionBy("station_id"))
    return (
        _hourly_winds(observations)
        .groupBy("station_id", sector.alias("sector"), speed_band.alias("speed_band"))
        .agg(count("*").alias("n_hours"), avg(speed).alias("mean_kmph"))
        .withColumn("frequency", col("n_hours") / station_hours)
    )


def daily_mean_wind(observations: DataFrame) -> DataFrame:
    """Compute vector mean wind per station and UTC date, so 350 and 10 degrees average to north."""
    speed = col("windspeed_kmph")
    angle = radians("winddir_degree")
    east = avg(speed * sin(angle))
    north = avg(speed * cos(angle))
    magnitude = hypot(east, north)
    bearing = F.round(pmod(degrees(atan2(east, north)), 360), 6) % 360
    return (
        _hourly_winds(observations)
        .groupBy(
            "station_id",
            epoch_day_to_date(epoch_hour_to_day(col("hour"))).alias("record_date"),
        )
        .agg(
            count("*").alias("n_hours"),
            avg(speed).alias("mean_kmph"),
            magnitude.alias("vector_kmph"),
            when(magnitude >= CALM_BELOW_KMPH, bearing).alias("direction_degree"),
        )
    )
