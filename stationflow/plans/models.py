"""Model queries. Predictive models train on data before `split_at` and score the rest."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stationflow.learning import bias, clusters, daily_cycle, faults, forecasts, icons
from stationflow.sources.dataset import Dataset

SPLIT_AT = datetime(2024, 3, 2)


def daily_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the mean level, amplitude and phase of each station's daily temperature cycle."""
    return daily_cycle.fit_daily_cycle(Dataset(spark, data_dir).observations)


def station_bias_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's constant temperature bias relative to the others in its city."""
    dataset = Dataset(spark, data_dir)
    return bias.estimate_station_bias(dataset.observations, dataset.places())


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into five climate types by their typical weather."""
    return clusters.climate_clusters(Dataset(spark, data_dir).observations)


def temperature_forecast(
    spark: SparkSession, data_dir: str, split_at: datetime = SPLIT_AT
) -> DataFrame:
    """Forecast each station's temperature three hours ahead, alongside actuals."""
    return forecasts.temperature_forecast(
        Dataset(spark, data_dir).observations, split_at
    )


def rain_nowcast(
    spark: SparkSession, data_dir: str, split_at: datetime = SPLIT_AT
) -> DataFrame:
    """Predict each station's precipitation probability three hours ahead, alongside actuals."""
    return forecasts.rain_nowcast(Dataset(spark, data_dir).observations, split_at)


def missing_icon_prediction(
    spark: SparkSession, data_dir: str, split_at: datetime = SPLIT_AT
) -> DataFrame:
    """Predict the weather icon from the measures, for imputing missing icons."""
    return icons.predict_icons(Dataset(spark, data_dir).observations, split_at)


def sensor_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank station days by the likelihood of a fault that requires a maintenance visit."""
    dataset = Dataset(spark, data_dir)
    return faults.sensor_fault_scores(
        dataset.observations, dataset.places(), dataset.operations
    )
