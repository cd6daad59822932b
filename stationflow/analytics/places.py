"""Weather aggregates by city, country and continent.

Observations are either pre-aggregated per station or salted before the geography join, so a
high-volume station does not cause data skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    row_number,
    trunc,
    try_divide,
    when,
)

from stationflow.functions.clock import epoch_day_to_date, epoch_hour_to_day, utc_date
from stationflow.operators.geography import join_geography_columns
from stationflow.operators.joins import lookup_join
from stationflow.operators.medians import exact_medians
from stationflow.operators.partitions import with_preceding_sum
from stationflow.operators.series import hourly_readings, hourly_temperatures
from stationflow.session import checkpoint

PERCENTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def geography_rollup(observations: DataFrame, places: DataFrame) -> DataFrame:
    """Roll up hourly readings into monthly metrics at city, country, continent and world level."""
    month_start = trunc(
        epoch_day_to_date(epoch_hour_to_day(col("hour"))), "month"
    ).alias("month_start")
    station_monthly_df = (
        hourly_readings(observations, "temp_c", "precipmm")
        .groupBy("station_id", month_start)
        .agg(
            count("*").alias("readings"),
            F.min("temp_c").alias("low"),
            F.max("temp_c").alias("high"),
            F.sum("temp_c").alias("temp_sum"),
            count("temp_c").alias("temps"),
            F.sum("precipmm").alias("precip_sum"),
            count("precipmm").alias("precips"),
        )
    )
    geo_keys = ["city_id", "country_id", "continent_id"]
    grouping_sets = [["month_start", key] for key in geo_keys] + [["month_start"]]
    metrics = {
        "n_stations": count("*"),
        "n_readings": F.sum("readings"),
        "min_temp_c": F.min("low"),
        "max_temp_c": F.max("high"),
        "mean_temp_c": try_divide(F.sum("temp_sum"), F.sum("temps")),
        "mean_precipmm": try_divide(F.sum("precip_sum"), F.sum("precips")),
    }
    level_names = [
        when(col(key).isNotNull(), key.removesuffix("_id")) for key in geo_keys
    ]
    return (
        join_geography_columns(station_monthly_df, places, *geo_keys)
        .groupingSets(grouping_sets, "month_start", *geo_keys)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(
            "month_start",
            coalesce(*level_names, lit("world")).alias("place_level"),
            coalesce(*geo_keys, lit(0)).alias("place_id"),
            *metrics,
        )
    )


def warmest_cities(
    observations: DataFrame, places: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` cities per continent and UTC date, ranked by exact median temperature."""
    city_cols = ["city_id", "city_name", "continent_id"]
    enriched_df = join_geography_columns(observations, places, *city_cols, salt_by="id")
    dated_df = enriched_df.withColumn("record_date", utc_date("record_time"))
    medians_df = exact_medians(dated_df, [*city_cols, "record_date"], "temp_c")
    rank_window = Window.partitionBy("record_date", "continent_id").orderBy(
        desc("median"), "city_id"
    )
    return medians_df.select(
        "record_date",
        "continent_id",
        row_number().over(rank_window).alias("city_rank"),
        "city_id",
        "city_name",
        col("median").alias("median_temp_c"),
        col("n").alias("n_rows"),
    ).filter(col("city_rank") <= top_n)


def city_degree_days(
    observations: DataFrame,
    places: DataFrame,
    base_c: float = 18.0,
    min_hours: int = 18,
) -> DataFrame:
    """Compute heating and cooling degree days per city and UTC date, with running totals.

    A city's temperature is the unweighted mean of its stations' daily means. Station-days with
    fewer than `min_hours` hourly temperatures are excluded.
    """
    station_daily_df = (
        hourly_temperatures(observations)
        .groupBy(
            "station_id",
            epoch_day_to_date(epoch_hour_to_day(col("hour"))).alias("record_date"),
        )
        .agg(avg("temp_c").alias("daily_mean"), count("*").alias("n_hours"))
        .filter(col("n_hours") >= min_hours)
    )
    mean_temp = col("mean_temp_c")
    cumulative_window = Window.partitionBy("city_id").orderBy("record_date")
    return (
        join_geography_columns(station_daily_df, places, "city_id")
        .groupBy("city_id", "record_date")
        .agg(count("*").alias("n_stations"), avg("daily_mean").alias("mean_temp_c"))
        .withColumn("heating_dd", greatest(lit(0.0), base_c - mean_temp))
        .withColumn("cooling_dd", greatest(lit(0.0), mean_temp - base_c))
        .withColumns(
            {
                "heating_to_date": F.sum("heating_dd").over(cumulative_window),
                "cooling_to_date": F.sum("cooling_dd").over(cumulative_window),
            }
        )
    )


def weather_percentiles(
    observations: DataFrame,
    places: DataFrame,
    measures: tuple[str, ...] = ("temp_c", "windspeed_kmph", "pressure"),
) -> DataFrame:
    """Compute the discrete (nearest-rank) `PERCENTILES` of each measure per country.

    Sensor values have low cardinality, so a histogram is both exact and smaller than the combined
    per-task quantile sketches. The cumulative count is distributed in case the histogram is large.
    """
    group_keys = ["country_id", "measure"]
    enriched_df = join_geography_columns(
        observations, places, "country_id", salt_by="id"
    )
    unpivoted_df = enriched_df.unpivot(
        "country_id", list(measures), "measure", "value"
    ).dropna()
    histogram_df = checkpoint(unpivoted_df.groupBy(*group_keys, "value").count())
    totals_df = histogram_df.groupBy(group_keys).agg(F.sum("count").alias("n_values"))
    cumulative_df = with_preceding_sum(
        histogram_df, group_keys, ["value"], "count", "below"
    )

    def build_percentile_agg(quantile: float) -> Column:
        reaches_quantile = col("below") + col("count") >= quantile * col("n_values")
        return F.min(when(reaches_quantile, col("value"))).cast("double")

    return (
        lookup_join(cumulative_df, totals_df, group_keys)
        .groupBy(*group_keys, "n_values")
        .agg(
            *(
                build_percentile_agg(quantile).alias(name)
                for name, quantile in PERCENTILES.items()
            )
        )
    )
