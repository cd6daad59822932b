"""Reconcile topic messages against archive uploads to find those without a timely backup."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, unix_micros, when

from stationflow.model import OBSERVATION_KEY
from stationflow.operators.joins import lookup_join
from stationflow.operators.records import parse_keyed_records
from stationflow.session import cached
from stationflow.sources.tables import (
    KeyedTable,
    partition_by_date,
    compacted_append_table,
)
from stationflow.streaming.job import StreamJob, stored_like

_UPLOAD_SCHEMA = "station_id bigint, record_time timestamp, uploaded_at timestamp"
_MESSAGE_SCHEMA = "msg_offset bigint, station_id bigint, record_time timestamp, published_at timestamp"
_MESSAGE_COLUMNS = ("msg_offset", *OBSERVATION_KEY, "published_at")


class BackupWatch(StreamJob):
    """Tracks messages that have no upload with the same observation key within `tolerance`.

    Spark's stream-stream outer join emits an unmatched row only after both watermarks pass it,
    which never happens for the last messages and gives wrong results when one stream lags. This
    job records an unmatched message immediately and deletes it when its upload arrives.
    `uploads` is the stream of archive rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        uploads: DataFrame,
        tolerance: timedelta = timedelta(hours=1),
    ):
        self.uploads = uploads
        self.tolerance = tolerance
        partitioning = partition_by_date("record_time")
        self.seen_uploads = compacted_append_table(
            spark, f"{folder}/uploads", _UPLOAD_SCHEMA, partitioning
        )
        self.unarchived = KeyedTable(
            spark,
            f"{folder}/unarchived",
            _MESSAGE_SCHEMA,
            ["msg_offset", *OBSERVATION_KEY],
            partitioning,
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        uploads = self.uploads.select(
            "uploaded_at", col("body").cast("binary").alias("payload")
        )
        return messages.unionByName(uploads, allowMissingColumns=True)

    def write_batch(self, df: DataFrame, batch: str) -> None:
        with cached(
            parse_keyed_records(df, "payload").drop("payload", "record")
        ) as events:
            is_upload = col("msg_offset").isNull()
            self.seen_uploads.merge(events.filter(is_upload), batch)

            new_messages = events.filter(~is_upload).select(*_MESSAGE_COLUMNS)
            pending_messages = stored_like(self.unarchived, events).select(
                *_MESSAGE_COLUMNS
            )
            candidates = new_messages.withColumn("listed", lit(False)).union(
                pending_messages.withColumn("listed", lit(True))
            )
            uploads = stored_like(self.seen_uploads, events)
            flagged = with_backup_flag(candidates, uploads, self.tolerance)
            changes = flagged.filter(col("listed") == col("backed_up"))
            self.unarchived.merge(
                changes.withColumnRenamed("backed_up", "deleted"), batch
            )

    def read(self) -> DataFrame:
        """Return the messages that have no backup yet."""
        return self.unarchived.read().select(*_MESSAGE_COLUMNS)


def with_backup_flag(
    messages: DataFrame, uploads: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Add `backed_up`: whether a matching upload exists within `tolerance` of `published_at`.

    Joining directly on the observation key would be quadratic for keys duplicated on both sides.
    Instead, time is split into buckets of width `tolerance`. An upload covers its entire bucket,
    the start of the next and the end of the previous one, so two bounds per key and bucket suffice.
    """
    width = tolerance // timedelta(microseconds=1)
    uploaded_us = unix_micros("uploaded_at")
    published_us = unix_micros("published_at")
    step = col("step")
    coverage = (
        uploads.withColumn("step", explode(lit([-1, 0, 1])))
        .groupBy(
            *OBSERVATION_KEY,
            (_time_bucket(uploaded_us, width) + step * width).alias("slot"),
        )
        .agg(
            F.max(when(step >= 0, uploaded_us + width)).alias("covered_until"),
            F.min(when(step < 0, uploaded_us - width)).alias("covered_from"),
        )
    )
    bucketed = messages.withColumn("slot", _time_bucket(published_us, width))
    is_covered = (published_us <= col("covered_until")) | (
        published_us >= col("covered_from")
    )
    return lookup_join(bucketed, coverage, [*OBSERVATION_KEY, "slot"], "left").select(
        *messages.columns, coalesce(is_covered, lit(False)).alias("backed_up")
    )


def _time_bucket(micros: Column, width: int) -> Column:
    return micros - pmod(micros, width)
