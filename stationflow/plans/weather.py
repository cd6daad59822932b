"""Analytical queries over weather observations and the operation log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.analytics import events, maintenance, places, rolling, stations, wind
from stationflow.operators import geography, twins
from stationflow.sources.dataset import Dataset


def latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation for each station, including stations with no data."""
    dataset = Dataset(spark, data_dir)
    return stations.latest_conditions(dataset.observations, dataset.stations)


def daily_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize weather per station and day, weighting each hour equally."""
    return stations.daily_station_summary(Dataset(spark, data_dir).observations)


def rolling_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the station's rolling 24-hour temperature stats and peak wind to each observation."""
    return rolling.rolling_day_stats(Dataset(spark, data_dir).observations)


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each temperature with its station's baseline for that hour of the day."""
    return stations.temperature_anomalies(Dataset(spark, data_dir).observations)


def hourly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's temperature to a regular hourly grid, filling short gaps."""
    return stations.hourly_series_filled(Dataset(spark, data_dir).observations)


def twin_columns_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing temperature and wind values from their alternate-unit columns."""
    return twins.fill_from_alternate_units(Dataset(spark, data_dir).observations)


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly metrics at the city, country, continent and global levels."""
    dataset = Dataset(spark, data_dir)
    return places.geography_rollup(dataset.observations, dataset.places("countries"))


def warmest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three warmest cities per continent and date."""
    dataset = Dataset(spark, data_dir)
    return places.warmest_cities(dataset.observations, dataset.places("countries"))


def city_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative heating and cooling degree days per city."""
    dataset = Dataset(spark, data_dir)
    return places.city_degree_days(dataset.observations, dataset.places())


def approx_weather_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of temperature, wind and pressure per country."""
    dataset = Dataset(spark, data_dir)
    return places.weather_percentiles(dataset.observations, dataset.places("cities"))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and speed per station and compass point."""
    return wind.wind_rose(Dataset(spark, data_dir).observations)


def daily_mean_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevailing wind per station and day."""
    return wind.daily_mean_wind(Dataset(spark, data_dir).observations)


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each station's precipitation into events with a duration, total and peak."""
    return events.rain_events(Dataset(spark, data_dir).observations)


def heat_and_frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hot days or frost days at each station."""
    return events.heat_and_frost_spells(Dataset(spark, data_dir).observations)


def observations_with_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each observation with its station, city, country and continent."""
    dataset = Dataset(spark, data_dir)
    return geography.with_geography(dataset.observations, dataset.places("continents"))


def operations_with_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each operation log entry with its station and city."""
    dataset = Dataset(spark, data_dir)
    return geography.operations_with_station(
        dataset.operations, dataset.places("cities")
    )


def observations_with_last_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation to the most recent maintenance operation on its station."""
    dataset = Dataset(spark, data_dir)
    return maintenance.with_last_operation(dataset.observations, dataset.operations)


def provider_tenures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report maintenance provider tenures per station and the observations delivered in each."""
    dataset = Dataset(spark, data_dir)
    return maintenance.provider_tenures(dataset.operations, dataset.observations)


def calibration_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each calibration changed a station's temperature offset from its city."""
    dataset = Dataset(spark, data_dir)
    return maintenance.calibration_effect(
        dataset.operations, dataset.observations, dataset.places()
    )
