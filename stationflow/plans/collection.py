"""Ingestion from the weather service into the archive and the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.functions.clock import current_hour
from stationflow.jobs import collection
from stationflow.jobs.drills import collect_through_outages
from stationflow.model import TYPED_COLUMNS
from stationflow.operators import responses
from stationflow.plans.workspace import Workspace
from stationflow.sources.dataset import Dataset
from stationflow.sources.service import (
    RUN_KEYS,
    HttpTransport,
    RecordedTransport,
    ReplayTransport,
    Transport,
)
from stationflow.streaming.loader import ObservationLoader


def station_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weather service request parameters for each station."""
    return responses.build_station_requests(
        Dataset(spark, data_dir).places("countries")
    )


def fetch_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each recorded run, retrying failed calls once."""
    transport = RecordedTransport(Dataset(spark, data_dir).read("api_responses"))
    results = collection.fetch_with_retry(transport.runs(), transport)
    return results.select(
        *RUN_KEYS, "n_calls", "fetch_id", "fetched_at", "http_status", "outcome"
    )


def collect_observations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Add metadata to the recorded responses, archive and publish them, and return the messages."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    return workspace.collector.catch_up(dataset.responses, dataset.places("countries"))


def collection_task_retries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay recorded runs with simulated archive and topic outages and report their progress."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    transport = RecordedTransport(dataset.responses)
    return collect_through_outages(
        transport, dataset.places("countries"), workspace.archive, workspace.topic
    )


def poll_live_stations(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    transport: Transport | None = None,
    retry_delay_s: float = collection.RETRY_DELAY_S,
) -> DataFrame:
    """Poll the live service for each station's current hour, then archive and publish responses.

    If `transport` is omitted, the service URL and API key are read from the environment.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    client = transport or HttpTransport.from_environment()
    return workspace.collector.poll(
        client, dataset.places("countries"), current_hour(), retry_delay_s
    )


def poll_recorded_stations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the current hour's poll offline, replaying each station's latest recorded responses."""
    transport = ReplayTransport(Dataset(spark, data_dir).responses)
    return poll_live_stations(spark, data_dir, work_dir, transport, retry_delay_s=0)


def collect_to_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run ingestion end to end: archive and publish responses, then stream them into the table."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    collect_observations(spark, data_dir, workspace.folder)
    job = ObservationLoader(
        lambda: dataset.stations, workspace.observations, workspace.quarantine
    )
    job.drain(workspace.topic, workspace.checkpoint("load"), "earliest")
    return workspace.observations.read().select(*TYPED_COLUMNS)
