"""Raw archive that stores each record's unmodified text by object key.

One file per record would mean billions of files, so objects are packed into JSON Lines files
partitioned by date.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from copy import copy
from datetime import date
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, is_valid_utf8, lit, when

from stationflow.functions.clock import utc_date
from stationflow.functions.text import archive_key_time
from stationflow.model import ARCHIVE_SCHEMA
from stationflow.operators.records import with_typed_columns
from stationflow.session import materialize
from stationflow.sources import filesystem
from stationflow.sources.tables import Commit, PartitionSpec
from stationflow.sources.topics import StreamedTable

ARCHIVE_COLUMNS = ("object_key", "uploaded_at", "body")
UNDATED = "undated"

_LISTING_SCHEMA = "object_key string, changed_ns bigint, is_file boolean"


def _key_date() -> Column:
    return coalesce(
        utc_date(archive_key_time("object_key")).cast("string"), lit(UNDATED)
    )


# Partition by the record's timestamp, which enables partition pruning during replay.
RECORD_DATE_PARTITIONING = PartitionSpec(
    "record_date", "date", lambda: utc_date("record_time"), split_by="body"
)
# Partition by the key's timestamp, which avoids parsing the body but may differ from the record's.
KEY_DATE_PARTITIONING = PartitionSpec(
    "date_folder", "string", _key_date, split_by="body"
)


class Archive(StreamedTable):
    """A JSON Lines table with the columns `object_key`, `uploaded_at` and `body`.

    `layout` applies only to a new archive. An existing archive keeps its original partitioning.
    """

    file_format = "json"
    file_options = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
        "lineSep": "\n",
        "maxStringLen": str(2**31 - 1),
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: PartitionSpec = RECORD_DATE_PARTITIONING,
    ):
        for candidate in (RECORD_DATE_PARTITIONING, KEY_DATE_PARTITIONING):
            if candidate != layout and filesystem.matching_names(
                spark, path, f"*/{candidate.column}=*"
            ):
                layout = candidate
                break
        super().__init__(spark, path, f"{ARCHIVE_SCHEMA}, body_bytes binary", layout)

    def objects(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Return archived objects, pruned to an inclusive date range if partitioned by record date."""
        df = self.read()
        if self.layout == RECORD_DATE_PARTITIONING and start_date:
            df = df.filter(col("record_date") >= start_date)
        if self.layout == RECORD_DATE_PARTITIONING and end_date:
            df = df.filter(col("record_date") <= end_date)
        return df.select(*ARCHIVE_COLUMNS)

    def stream(self) -> DataFrame:
        """Return the uploaded objects as a streaming DataFrame."""
        return self.stream_rows(ARCHIVE_SCHEMA)

    def compressing(self) -> Archive:
        """Return a handle to this archive that writes gzip. Reads support both plain and gzip files."""
        archive = copy(self)
        archive.file_options = {**self.file_options, "compression": "gzip"}
        return archive

    def _write(self, df: DataFrame, commit: Commit) -> None:
        if self.layout == RECORD_DATE_PARTITIONING and not {
            "record_time",
            "record_date",
        } & set(df.columns):
            df = with_typed_columns(df, "body", ["record_time"])
        # JSON cannot represent invalid UTF-8, so such bodies are also stored as Base64.
        invalid_utf8_bytes = when(~is_valid_utf8("body"), col("body").cast("binary"))
        super()._write(df.withColumn("body_bytes", invalid_utf8_bytes), commit)

    def _resolve(self, commits: Sequence[Commit]) -> DataFrame:
        body = coalesce(col("body_bytes").cast("string"), "body")
        return super()._resolve(commits).withColumn("body", body).drop("body_bytes")


def read_record_files(spark: SparkSession, bucket: str) -> DataFrame:
    """Read a bucket or directory with one file per record as archive rows, keyed by relative path.

    Executors list the directories breadth-first and read the files. Spark's built-in readers would
    list them all in one process, and skip empty files and names that start with `_` or `.`.
    """
    fs, root = filesystem.resolve_arrow_path(
        filesystem.qualify_path(spark, bucket).rstrip("/")
    )
    num_partitions = spark.sparkContext.defaultParallelism

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for directory in batch["object_key"].to_pylist():
                if entries := fs.get_file_info(
                    FileSelector(f"{root}/{directory}".rstrip("/"))
                ):
                    columns = {
                        "object_key": [
                            entry.path[len(root) + 1 :] for entry in entries
                        ],
                        "changed_ns": [entry.mtime_ns or 0 for entry in entries],
                        "is_file": [entry.is_file for entry in entries],
                    }
                    yield pa.record_batch(columns)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = []
            for key in batch["object_key"].to_pylist():
                with fs.open_input_stream(f"{root}/{key}", compression=None) as file:
                    bodies.append(file.read())
            yield batch.append_column("body", pa.array(bodies, pa.binary()))

    listings = []
    dirs_df = spark.sql("SELECT '' AS object_key")
    while not dirs_df.isEmpty():
        listings.append(
            materialize(
                dirs_df.repartition(num_partitions).mapInArrow(
                    list_directories, _LISTING_SCHEMA
                )
            )
        )
        dirs_df = listings[-1].filter("NOT is_file")
    files_df = (
        reduce(DataFrame.union, listings)
        .filter("is_file")
        .repartition(num_partitions, "object_key")
    )
    return files_df.mapInArrow(
        read_files, f"{_LISTING_SCHEMA}, body binary"
    ).selectExpr(
        "object_key",
        "timestamp_micros(changed_ns div 1000) AS uploaded_at",
        "string(body) AS body",
    )
