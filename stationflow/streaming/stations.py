"""Streaming jobs that keep one entry per station in Spark's state store."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnull, unix_micros, when

from stationflow.model import TYPED_COLUMNS, TYPED_SCHEMA
from stationflow.operators.constraints import get_accepted_messages, check_records
from stationflow.operators.joins import latest, filter_by_foreign_key
from stationflow.session import cached
from stationflow.sources.tables import KeyedTable
from stationflow.streaming.job import Dimension, StreamJob

# Stateful queries run without adaptive query execution (AQE), which normally sizes output files.
_STATIONS_PER_FILE = 1_000_000


class _StationState(StreamJob):
    """Upserts each batch's changed stations into a table keyed by `station_id`."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, path: str, stations: Dimension, schema: str
    ):
        self.stations = stations
        self.table = KeyedTable(spark, path, schema, ["station_id"])

    def _changes(self, df: DataFrame) -> DataFrame:
        return df

    def write_batch(self, df: DataFrame, batch: str) -> None:
        # Materialize the batch: Spark commits its state only once it is fully consumed, and the
        # write may be skipped or stop early.
        with cached(df):
            n_files = 1 + df.count() // _STATIONS_PER_FILE
            # Without a shuffle, the join for every partition would run in the write tasks.
            self.table.merge(self._changes(df).repartition(n_files), batch)


class CurrentConditions(_StationState):
    """Keeps the full accepted message with the latest `record_time` for each station."""

    def __init__(self, spark: SparkSession, path: str, stations: Dimension):
        super().__init__(spark, path, stations, f"msg_offset bigint, {TYPED_SCHEMA}")

    def prepare(self, messages: DataFrame) -> DataFrame:
        parsed = get_accepted_messages(messages, stations=None).select(
            "msg_offset", *TYPED_COLUMNS
        )
        return latest(parsed, ["station_id"], ["record_time", "msg_offset"])

    def _changes(self, df: DataFrame) -> DataFrame:
        return filter_by_foreign_key(df, "station_id", self.stations())

    def read(self) -> DataFrame:
        """Return one row per station that has reported."""
        return self.table.read()


class SilenceWatch(_StationState):
    """Tracks the publish time of each station's latest accepted message.

    Rejected messages are grouped under a null `station_id`, as they still advance stream time.
    """

    def __init__(self, spark: SparkSession, path: str, stations: Dimension):
        super().__init__(
            spark, path, stations, "station_id bigint, last_heard timestamp"
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        station_key = when(col("reasons").isNull(), col("station_id")).alias(
            "station_id"
        )
        validated = check_records(messages, stations=None)
        return validated.groupBy(station_key).agg(
            F.max("published_at").alias("last_heard")
        )

    def read(self, timeout: timedelta = timedelta(hours=3)) -> DataFrame:
        """Return registered stations that never reported or have been idle longer than `timeout`.

        Idle time is measured against the latest message in the stream, not the wall clock.
        """
        last_seen = self.table.read()
        stream_time_us = last_seen.agg(unix_micros(F.max("last_heard"))).scalar()
        idle_seconds = (stream_time_us - unix_micros("last_heard")) / 1e6
        return (
            self.stations()
            .select(col("id").alias("station_id"))
            .join(last_seen, "station_id", "left")
            .filter(isnull("last_heard") | (idle_seconds > timeout.total_seconds()))
            .withColumn("silent_minutes", floor(idle_seconds / 60))
        )
