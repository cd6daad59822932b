"""Streaming jobs that start at the topic's earliest offset and run until the backlog is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.plans.workspace import Workspace
from stationflow.sources.dataset import Dataset
from stationflow.streaming.alerts import PressureDropAlerts
from stationflow.streaming.backups import BackupWatch
from stationflow.streaming.loader import DistinctLoader
from stationflow.streaming.stations import CurrentConditions, SilenceWatch
from stationflow.streaming.windows import CountryHourly, ReportingSessions, SlidingWind


def stream_deduplicate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stream's accepted records."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    job = DistinctLoader(
        spark, workspace.path("distinct_records"), lambda: dataset.stations
    )
    job.drain(dataset.topic, workspace.checkpoint("distinct_records"), "earliest")
    return job.read()


def stream_current_conditions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update each station's current conditions from the stream."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    job = CurrentConditions(
        spark, workspace.path("current_conditions"), lambda: dataset.stations
    )
    job.drain(dataset.topic, workspace.checkpoint("current_conditions"), "earliest")
    return job.read()


def stream_silent_stations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find registered stations that have been inactive for three hours or have never reported."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    job = SilenceWatch(spark, workspace.path("last_heard"), lambda: dataset.stations)
    job.drain(dataset.topic, workspace.checkpoint("last_heard"), "earliest")
    return job.read()


def stream_country_hourly(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute hourly aggregates per country from messages published within two hours."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    job = CountryHourly(
        spark, workspace.path("country_hourly"), lambda: dataset.places("countries")
    )
    job.drain(dataset.topic, workspace.checkpoint("country_hourly"), "earliest")
    return job.read()


def stream_sliding_wind(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each station's mean and peak wind speed over three-hour windows sliding hourly."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    job = SlidingWind(spark, workspace.path("sliding_wind"), lambda: dataset.stations)
    job.drain(dataset.topic, workspace.checkpoint("sliding_wind"), "earliest")
    return job.read()


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each station's messages into periods of continuous reporting."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    job = ReportingSessions(spark, workspace.path("sessions"), lambda: dataset.stations)
    job.drain(dataset.topic, workspace.checkpoint("sessions"), "earliest")
    return job.read()


def stream_pressure_drop_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit storm alerts for stations whose pressure fell by 3 hPa in three hours."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    job = PressureDropAlerts(
        spark, workspace.path("pressure_drops"), lambda: dataset.stations
    )
    job.drain(dataset.topic, workspace.checkpoint("pressure_drops"), "earliest")
    return job.read()


def stream_unarchived_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find messages whose record was not archived within an hour of being published."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    job = BackupWatch(spark, workspace.path("backups"), dataset.uploads())
    job.drain(dataset.topic, workspace.checkpoint("backups"), "earliest")
    return job.read()
