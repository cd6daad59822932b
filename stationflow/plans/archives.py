"""Replay, recovery, backfill and compaction queries for the raw archive."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stationflow.jobs import recovery
from stationflow.model import OBSERVATION_KEY, WEATHER_DATA
from stationflow.plans.workspace import Workspace
from stationflow.sources.archive import KEY_DATE_PARTITIONING, Archive
from stationflow.sources.dataset import Dataset
from stationflow.sources.tables import ObservationTable


def replay_archive(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    start_date: date = date(2024, 3, 8),
    end_date: date = date(2024, 3, 9),
) -> DataFrame:
    """Write the archive as JSON files and replay a date range into typed observations."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    recovery.add_new_uploads(dataset.archived, workspace.archive)
    return recovery.replay_archive(workspace.archive, start_date, end_date)


def recover_from_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert archived observations missing from the table and return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    table = workspace.copy_of(dataset, "weather_data")
    rejects = workspace.table("refused/raw_archive", recovery.REFUSED_OBJECT_SCHEMA)
    inserted = recovery.recover_from_archive(
        dataset.archived, dataset.stations, table, rejects
    )
    return inserted.select(WEATHER_DATA.columns)


def republish_unsent(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    reaches_back_to: datetime = datetime(2024, 3, 8, 18),
) -> DataFrame:
    """Publish archived records that never reached the topic and return the published rows."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    published = dataset.messages.unionByName(workspace.topic.read())
    return recovery.republish_unsent(
        dataset.archived, published, workspace.topic, reaches_back_to
    )


def backfill_dropped_fields(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill humidity, feels-like temperature and weather description from the archive."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    sink = ObservationTable(
        spark, workspace.path("widened_observations"), recovery.BACKFILL_SCHEMA
    )
    sink.replace(recovery.with_dropped_fields(dataset.observations, dataset.archived))
    return sink.read().select("id", *OBSERVATION_KEY, "archived", *recovery.BACKFILLED)


def compact_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Losslessly compact the archive into a few files per date and return the manifest."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    target = Archive(spark, workspace.path("compacted_archive"), KEY_DATE_PARTITIONING)
    return recovery.compact_archive(dataset.read("raw_archive"), target)
