"""Load messages from a topic into the observation table, with or without deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from stationflow.model import MESSAGE_SCHEMA, TYPED_COLUMNS, TYPED_SCHEMA
from stationflow.operators.constraints import (
    RejectedRowError,
    filter_accepted,
    get_accepted_messages,
    check_records,
    filter_rejected,
)
from stationflow.operators.joins import filter_by_foreign_key
from stationflow.session import cached, checkpoint
from stationflow.sources.tables import (
    ObservationStore,
    Table,
    partition_by_date,
    compacted_append_table,
)
from stationflow.streaming.job import Dimension, StreamJob, stored_like

QUARANTINE_SCHEMA = f"{MESSAGE_SCHEMA}, station_id bigint, reasons string"

# Declare these as an `ObservationTable`'s extra columns to record each row's source message.
PROVENANCE_SCHEMA = "msg_offset bigint, published_at timestamp"


class ObservationLoader(StreamJob):
    """Parses messages, appends those that satisfy the table's constraints and quarantines the rest.

    Duplicate, late and implausible observations are all kept. With `strict`, a parsed row that
    violates a constraint fails the stream before its batch is written, as a database would.
    Messages without a valid timestamp never reach the table and are quarantined in both modes.
    """

    def __init__(
        self,
        stations: Dimension,
        target: ObservationStore,
        quarantine: Table,
        strict: bool = False,
    ):
        self.stations = stations
        self.target = target
        self.quarantine = quarantine
        self.strict = strict

    def write_batch(self, df: DataFrame, batch: str) -> None:
        # The quarantine is written last, so it also tracks batches committed to a database target.
        if self.quarantine.has_batch(batch):
            return
        validated = check_records(df, self.stations())
        rejected_payload = when(col("reasons").isNotNull(), col("payload"))
        # IDs follow row order within a partition, which must be reproducible after executor loss.
        sorted_df = validated.withColumn(
            "payload", rejected_payload
        ).sortWithinPartitions("msg_offset")
        with cached(sorted_df) as validated:
            if self.strict:
                _raise_on_rejected_rows(validated)
            self.target.insert(filter_accepted(validated), batch)
            self.quarantine.append(filter_rejected(validated), batch)


def release_quarantined(
    quarantine: Table, stations: DataFrame, target: ObservationStore, batch: str
) -> DataFrame:
    """Load quarantined messages that are now valid, typically after their station is registered.

    Loaded messages are removed from the quarantine, and the rest get updated rejection reasons.
    Stop the loader first, as tables support only one writer. Rerunning with the same `batch` name
    completes an interrupted release.
    """
    quarantined = quarantine.read(before=batch).select(
        "msg_offset", "published_at", "payload"
    )
    validated = checkpoint(check_records(quarantined, stations))
    target.insert(filter_accepted(validated), batch)
    quarantine.replace(filter_rejected(validated), batch)
    return filter_accepted(validated).drop("payload")


def _raise_on_rejected_rows(validated: DataFrame) -> None:
    violations = filter_rejected(validated).filter(col("record_time").isNotNull())
    if (
        first := violations.select("msg_offset", "reasons")
        .orderBy("msg_offset")
        .first()
    ):
        raise RejectedRowError(
            f"message {first.msg_offset} is refused: {first.reasons}"
        )


class DistinctLoader(StreamJob):
    """Loads each distinct parsed record once, no matter how late its duplicates arrive.

    The target table serves as the deduplication state: each batch is anti-joined against the
    existing rows with the same observation keys.
    """

    def __init__(self, spark: SparkSession, path: str, stations: Dimension):
        self.stations = stations
        self.table = compacted_append_table(
            spark, path, TYPED_SCHEMA, partition_by_date("record_time")
        )

    def write_batch(self, df: DataFrame, batch: str) -> None:
        parsed = get_accepted_messages(df, stations=None).select(*TYPED_COLUMNS)
        with cached(
            filter_by_foreign_key(parsed.distinct(), "station_id", self.stations())
        ) as records:
            existing = stored_like(self.table, records).alias("seen")
            join_conditions = [
                expr(f"new.{name} <=> seen.{name}") for name in TYPED_COLUMNS
            ]
            self.table.merge(
                records.alias("new").join(existing, join_conditions, "left_anti"), batch
            )

    def read(self) -> DataFrame:
        """Return the records loaded so far."""
        return self.table.read().select(*TYPED_COLUMNS)
