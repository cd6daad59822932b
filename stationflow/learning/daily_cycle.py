"""Fit a sinusoid to each station's daily temperature cycle."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, cos, count, expr, hypot, sin, sqrt, var_pop

from stationflow.functions.clock import HOURS_PER_DAY, hour_of_day
from stationflow.functions.numbers import is_plausible
from stationflow.operators.series import station_series


def fit_daily_cycle(observations: DataFrame, min_hours_of_day: int = 12) -> DataFrame:
    """Fit `temp_c = level + a * cos(x) + b * sin(x)` by least squares, where x is the time of day.

    The model has one value per hour of the day, so readings are first aggregated to 24 rows per
    station. The two coefficients are then solved with Cramer's rule. RMSE is computed directly
    from the residuals, which is numerically stable when the fit is nearly perfect.
    """
    hourly_stats = (
        station_series(observations, "temp_c")
        .filter(is_plausible("temp_c"))
        .groupBy("station_id", hour_of_day(col("hour")).alias("slot"))
        .agg(
            count("*").alias("n"),
            avg("temp_c").alias("y"),
            var_pop("temp_c").alias("var"),
        )
    )
    station_window = Window.partitionBy("station_id")
    angle = 2 * math.pi * col("slot") / HOURS_PER_DAY
    c = col("c")
    s = col("s")
    y = col("y")
    n = col("n")

    def weighted_mean(value: Column) -> Column:
        return F.sum(n * value).over(station_window) / F.sum(n).over(station_window)

    def covariance(left: Column, right: Column) -> Column:
        return weighted_mean(left * right) - weighted_mean(left) * weighted_mean(right)

    moments = (
        hourly_stats.withColumns({"c": cos(angle), "s": sin(angle)})
        .withColumns(
            {
                "n_slots": count("*").over(station_window),
                "mean_c": weighted_mean(c),
                "mean_s": weighted_mean(s),
                "mean_y": weighted_mean(y),
                "cc": covariance(c, c),
                "ss": covariance(s, s),
                "cs": covariance(c, s),
                "cy": covariance(c, y),
                "sy": covariance(s, y),
            }
        )
        .filter(col("n_slots") >= min_hours_of_day)
    )
    fitted = (
        moments.withColumn("cos_c", expr("(cy * ss - sy * cs) / (cc * ss - cs * cs)"))
        .withColumn("sin_c", expr("(sy * cc - cy * cs) / (cc * ss - cs * cs)"))
        .withColumn("level_c", expr("mean_y - cos_c * mean_c - sin_c * mean_s"))
        .withColumn("error", expr("var + pow(y - level_c - cos_c * c - sin_c * s, 2)"))
    )
    return fitted.groupBy("station_id").agg(
        F.sum(n).alias("n_hours"),
        *(F.max(name).alias(name) for name in ("level_c", "cos_c", "sin_c")),
        F.max(hypot("cos_c", "sin_c")).alias("amplitude_c"),
        sqrt(F.sum(n * col("error")) / F.sum(n)).alias("rmse_c"),
    )
