"""Message topics backed by Kafka or by a directory of Parquet files.

Both return rows of `msg_offset`, `published_at` and `payload`. Delivery is at-least-once:
retrying a partially failed publish may produce duplicate messages.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Literal, Protocol, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    shiftleft,
)

from stationflow.model import MESSAGE_SCHEMA
from stationflow.operators.partitions import next_id
from stationflow.sources import filesystem
from stationflow.sources.tables import Commit, Table, has_commits, quoted

StartingOffsets = Literal["latest", "earliest"]

# Jobs cache each micro-batch, so by default a large backlog is split into cluster-sized batches.
_BATCH_BYTES_PER_CORE = 128 * 2**20
_BATCH_MESSAGES_PER_CORE = 2_000_000

_FILE_PATH_COLUMN = "_metadata.file_path"


class Topic(Protocol):
    """Interface for reading from and publishing to a topic."""

    def read(self) -> DataFrame:
        """Return all messages currently in the topic."""

    def stream(self, checkpoint: str, start: StartingOffsets = "latest") -> DataFrame:
        """Return the messages as a stream. `start` applies only to a query's first run."""

    def publish(self, messages: DataFrame, batch: str | None = None) -> None:
        """Publish the string column `message` as UTF-8 bytes with no message key."""


def _validate_start(start: str) -> None:
    if start not in get_args(StartingOffsets):
        raise ValueError(
            f"start must be one of {get_args(StartingOffsets)}, not {start!r}"
        )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Stream a single file, or a directory recursively. The path need not exist yet."""
    if "maxFilesPerTrigger" not in options:
        max_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        options.setdefault("maxBytesPerTrigger", max_bytes)
    # By default Spark ignores files that are a week older than the newest file it has seen.
    options.setdefault("maxFileAge", "1000000d")
    parent, _, name = filesystem.qualify_path(spark, path).rpartition("/")
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    # Spark expects a literal path to be an existing directory, whereas a glob may match anything.
    return reader.format(file_format).load(f"{parent}/{name[:-1]}[{name[-1]}]")


def _exclude_files(df: DataFrame, path_expr: str, values: Sequence[str]) -> DataFrame:
    """Exclude files whose `path_expr` is in `values`. Spark prunes them without opening them."""
    in_list = ", ".join(map(quoted, values))
    return df.filter(f"{path_expr} NOT IN ({in_list})") if values else df


class StreamedTable(Table):
    """A table that is also a streaming source, whose files are consumed as soon as they appear.

    Commits are therefore staged in a hidden directory and then renamed. Object stores have no
    atomic rename, so a running stream there may see files from a write that fails mid-commit.
    """

    def stream_rows(self, schema: str, **options: object) -> DataFrame:
        """Stream the existing rows and all later writes, including plain files in the directory."""
        options = {**self.file_options, **options}
        df = stream_files(self.spark, self.path, schema, self.file_format, **options)
        if not has_commits(self.spark, self.path):
            return df
        attempts = self._attempts()
        live_commits = set(self._live())
        # When commits are written in place, the latest attempt may still be in progress.
        finished = (
            attempts
            if filesystem.supports_atomic_rename(self.spark, self.path)
            else attempts[:-1]
        )
        commit_expr = f"regexp_extract({_FILE_PATH_COLUMN}, '/commit=([^/]+)/')"
        return _exclude_files(
            df, commit_expr, [c.name for c in finished if c not in live_commits]
        )

    @contextmanager
    def _new_folder(self, commit: Commit) -> Iterator[str]:
        if filesystem.supports_atomic_rename(self.spark, self.path):
            yield (staging_dir := f"{self.path}/_draft-{uuid.uuid4().hex}")
            filesystem.rename(self.spark, staging_dir, self._folder(commit))
        else:
            yield self._folder(commit)


class _MessageLog(StreamedTable):
    def next_offset(self) -> int:
        """Return the maximum offset plus one. The result is saved to a marker file in the latest
        commit, so the next call scans only newer commits."""
        markers = {
            commit: f"{self._folder(commit)}/_next_offset"
            for commit in self._live()[::-1]
        }
        commits_to_scan, offset = [], 1
        for commit, marker_path in markers.items():
            if filesystem.exists(self.spark, marker_path):
                offset = int(filesystem.read_text(self.spark, marker_path))
                break
            commits_to_scan.append(commit)
        if commits_to_scan:
            offset = max(offset, next_id(self._resolve(commits_to_scan), "msg_offset"))
            filesystem.write_text(self.spark, markers[commits_to_scan[0]], str(offset))
        return offset


class FolderTopic:
    """A Parquet-backed topic. `options`, such as `maxFilesPerTrigger`, configure the stream."""

    def __init__(self, spark: SparkSession, path: str, **options: object):
        self.spark = spark
        self.path = path
        self.options = options
        self._log = _MessageLog(spark, path, MESSAGE_SCHEMA)

    def read(self) -> DataFrame:
        if not filesystem.exists(self.spark, self.path) or has_commits(
            self.spark, self.path
        ):
            return self._log.read()
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self, checkpoint: str, start: StartingOffsets = "latest") -> DataFrame:
        _validate_start(start)
        # Track the backlog by file path, so files added later are read regardless of timestamp.
        skip_list_path = f"{checkpoint}/skipped_files.json"
        if not filesystem.exists(self.spark, skip_list_path):
            backlog = self._files() if start == "latest" else []
            filesystem.write_text(self.spark, skip_list_path, json.dumps(backlog))
        messages = self._log.stream_rows(MESSAGE_SCHEMA, **self.options)
        return _exclude_files(
            messages,
            _FILE_PATH_COLUMN,
            json.loads(filesystem.read_text(self.spark, skip_list_path)),
        )

    def publish(self, messages: DataFrame, batch: str | None = None) -> None:
        offset = self._log.next_offset() + monotonically_increasing_id()
        records = messages.select(
            offset.alias("msg_offset"),
            current_timestamp().alias("published_at"),
            col("message").cast("binary").alias("payload"),
        )
        self.mirror(records, batch)

    def mirror(self, messages: DataFrame, batch: str | None = None) -> None:
        """Append messages from another topic, preserving their offsets and publish timestamps."""
        self._log.append(messages, batch)

    def _files(self) -> list[str]:
        if not filesystem.exists(self.spark, self.path):
            return []
        files = self.spark.read.load(self.path, "binaryFile", recursiveFileLookup=True)
        return [path for (path,) in files.select(_FILE_PATH_COLUMN).collect()]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    `options` are passed to the connector: `kafka.*` security settings, `minPartitions`,
    `maxOffsetsPerTrigger` and so on.
    """

    spark: SparkSession
    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self, start: StartingOffsets) -> dict[str, str]:
        _validate_start(start)
        return {**self._connection(), "subscribe": self.name, "startingOffsets": start}

    def sink_options(self) -> dict[str, str]:
        return {**self._connection(), "topic": self.name}

    def read(self) -> DataFrame:
        options = self.source_options("earliest")
        return from_kafka_rows(
            self.spark.read.format("kafka").options(**options).load()
        )

    def stream(self, checkpoint: str, start: StartingOffsets = "latest") -> DataFrame:
        # The connector stores its own starting offsets in the query's checkpoint.
        max_offsets = (
            _BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        options = {"maxOffsetsPerTrigger": max_offsets, **self.source_options(start)}
        return from_kafka_rows(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame, batch: str | None = None) -> None:
        values = messages.select(col("message").cast("binary").alias("value"))
        values.write.format("kafka").options(**self.sink_options()).save()

    def _connection(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.brokers}


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka rows to messages. Pack the partition above the 48-bit offset for uniqueness."""
    partition_bits = shiftleft(col("partition").cast("bigint"), 48)
    return df.select(
        (partition_bits + col("offset")).alias("msg_offset"),
        col("timestamp").alias("published_at"),
        col("value").alias("payload"),
    )
