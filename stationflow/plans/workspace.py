"""Working directory for a plan's output."""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import SparkSession

from stationflow.jobs.collection import Collector
from stationflow.jobs.ledger import BatchLedger
from stationflow.session import create_scratch_dir
from stationflow.sources.archive import Archive
from stationflow.sources.dataset import Dataset
from stationflow.sources.tables import ObservationTable, Table, model_table
from stationflow.sources.topics import FolderTopic
from stationflow.streaming.loader import QUARANTINE_SCHEMA


class Workspace:
    """Tables, archive and topic in one directory, with a layout readable as a `Dataset`.

    If `folder` is omitted, uses a new temporary directory that lasts until the application exits.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else create_scratch_dir(spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def checkpoint(self, job_name: str) -> str:
        return self.path(f"progress/{job_name}")

    def table(self, name: str, schema: str) -> Table:
        return Table(self.spark, self.path(name), schema)

    def ledger(self, job_name: str, key: str) -> BatchLedger:
        return BatchLedger(self.spark, self.checkpoint(job_name), key)

    def copy_of(self, dataset: Dataset, name: str) -> Table:
        """Return this workspace's copy of a model table, creating it on first use."""
        table = model_table(self.spark, self.folder, name)
        if table.is_new():
            table.append(dataset.read(name), "copy")
        return table

    @property
    def database(self) -> str:
        """Catalog database name unique to this workspace's directory."""
        return f"weather_{hashlib.sha256(self.folder.encode()).hexdigest()[:12]}"

    @cached_property
    def observations(self) -> ObservationTable:
        return ObservationTable(self.spark, self.path("weather_data"))

    @cached_property
    def quarantine(self) -> Table:
        return self.table("quarantine", QUARANTINE_SCHEMA)

    @cached_property
    def archive(self) -> Archive:
        return Archive(self.spark, self.path("raw_archive"))

    @cached_property
    def topic(self) -> FolderTopic:
        return FolderTopic(self.spark, self.path("weather_messages"))

    @cached_property
    def collector(self) -> Collector:
        return Collector(self.path("collector"), self.archive, self.topic)
