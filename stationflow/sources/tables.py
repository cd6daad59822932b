"""File-based Parquet or JSON tables with atomic, idempotent writes.

Each write goes to a new directory `commit=<number>-<first>-<batch>` and becomes visible once Spark
writes its `_SUCCESS` marker. It supersedes earlier commits numbered `first` and above: none for
an append, all for a replacement. Files are never overwritten or deleted, so a failed write leaves
the table unchanged, even on an object store. A table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from datetime import date
from itertools import takewhile
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, pmod, unix_date
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from stationflow.functions.clock import utc_date
from stationflow.model import TABLES, WEATHER_DATA
from stationflow.operators.constraints import conform_to_schema
from stationflow.operators.joins import latest
from stationflow.operators.partitions import next_id, assign_sequential_ids
from stationflow.sources import filesystem

logger = logging.getLogger(__name__)

_BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")
_SPLITS_PER_PARTITION = 8

_commit_listing_cache: ContextVar[dict[str, list[Commit]]] = ContextVar("own_listings")


@contextmanager
def sole_writer(listings: dict[str, list[Commit]]) -> Iterator[None]:
    """Use `listings` to cache the commits of tables written within this context.

    A streaming query passes the same dict for every batch, so it lists its tables once per start.
    """
    token = _commit_listing_cache.set(listings)
    try:
        yield
    finally:
        _commit_listing_cache.reset(token)


@dataclass(frozen=True)
class Commit:
    """A single write to a table."""

    number: int
    first: int
    batch: str

    @classmethod
    def from_folder(cls, dir_name: str) -> Commit:
        number, first, batch_id = dir_name.removeprefix("commit=").split("-", 2)
        return cls(int(number), int(first), batch_id)

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{self.first}-{self.batch}"


@dataclass(frozen=True)
class PartitionSpec:
    """Partitioning by a derived `column`, with one directory per value.

    A full table rewrite also sorts each file by `order`; appends skip the sort to avoid its cost.
    `split_by` names a column hashed to salt each partition across several tasks up front.
    This helps with JSON, whose size on disk is many times the shuffle size that Spark sees.
    """

    column: str
    type: str
    value: Callable[[], Column]
    order: Sequence[str] = ()
    split_by: str | None = None


def partition_by_date(time_col: str) -> PartitionSpec:
    """Partition by the UTC date of `time_col`. The sort order lets station filters skip row groups."""
    return PartitionSpec(
        "record_date", "date", lambda: utc_date(time_col), ("station_id", time_col)
    )


class Table:
    """A table with an explicit schema that supports append and replace writes."""

    file_format = "parquet"
    file_options: dict[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        layout: PartitionSpec | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self.schema = StructType.fromDDL(schema)
        if layout and layout.column not in self.schema.names:
            self.schema = StructType.fromDDL(f"{schema}, {layout.column} {layout.type}")
        self._finished: set[Commit] = set()

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result.

        With `before`, read the snapshot preceding that batch, so a rerun of a job sees the same
        data as its first run.
        """
        return self._resolve(self._live(before))

    def read_days(self, epoch_days: Iterable[int]) -> DataFrame:
        """Read the given epoch days from a date-partitioned table, pruning other partitions."""
        return self.read().filter(unix_date("record_date").isin(list(epoch_days)))

    def read_batch(self, batch_id: str) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._resolve(self._written_as(batch_id))

    def has_batch(self, batch_id: str) -> bool:
        """Return whether the batch has been committed."""
        return bool(self._written_as(batch_id))

    def batches(self) -> list[str]:
        """Return the IDs of all committed batches, oldest first."""
        return [
            commit.batch for commit in self._attempts() if self._has_finished(commit)
        ]

    def is_new(self) -> bool:
        """Return whether the table has no completed commits."""
        return not self._live()

    def append(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Append rows, skipping the write if `batch_id` is already committed."""
        if commit := self._next_commit(batch_id):
            self._write(df, commit)

    def replace(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Replace the table's contents with `df`, which may be derived from this table."""
        if commit := self._next_commit(batch_id):
            self._write(df, Commit(commit.number, 0, commit.batch))

    def compact(self) -> None:
        """Compact many small appends into a single commit of well-sized files."""
        if len(self._live()) > 1:
            self.replace(self.read())

    def unused_folders(self) -> list[str]:
        """Return the directories of superseded and failed commits for a retention job to delete.

        Delete them only once no reader uses them and none of their batches can be retried.
        """
        active_commits = self._live()
        latest_number = active_commits[-1].number if active_commits else 0
        attempts = self._attempts()
        return [
            self._folder(c)
            for c in attempts
            if c.number < latest_number and c not in active_commits
        ]

    def register(self, name: str) -> None:
        """Register the current snapshot in the catalog as `name`.

        An external table covers all commits, and `name` is a view of the active ones. Registering
        again after a write replaces the view atomically.
        """
        filesystem.create_dir(self.spark, self.path)
        partition_cols = ["commit", *([self.layout.column] if self.layout else [])]
        location = filesystem.qualify_path(self.spark, self.path)
        external_table = f"{name}_files_{zlib.crc32(location.encode()):08x}"
        options = {**self.file_options, "path": location}
        options_sql = ", ".join(
            f"{quoted(key)} {quoted(value)}" for key, value in options.items()
        )
        active_commits_sql = (
            ", ".join(quoted(commit.name) for commit in self._live()) or "NULL"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {external_table} ({self.schema.toDDL()}, commit STRING) "
            f"USING {self.file_format} OPTIONS ({options_sql}) PARTITIONED BY ({', '.join(partition_cols)})"
        )
        if not self.is_new():
            self.spark.catalog.recoverPartitions(external_table)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS "
            f"SELECT {', '.join(self.schema.names)} FROM {external_table} WHERE commit IN ({active_commits_sql})"
        )

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/commit={commit.name}"

    def _attempts(self) -> list[Commit]:
        if (cached_commits := _commit_listing_cache.get({}).get(self.path)) is not None:
            return cached_commits
        entries = filesystem.matching_names(self.spark, self.path, "[!_.]*")
        if unexpected_entries := [
            name for name in entries if not name.startswith("commit=")
        ]:
            raise ValueError(
                f"{self.path} holds {unexpected_entries[0]}, which is no part of a table"
            )
        return [Commit.from_folder(dir_name) for dir_name in entries]

    def _has_finished(self, commit: Commit) -> bool:
        marker = f"{self._folder(commit)}/_SUCCESS"
        if commit not in self._finished and filesystem.exists(self.spark, marker):
            self._finished.add(commit)
        return commit in self._finished

    def _written_as(self, batch_id: str) -> list[Commit]:
        return [
            c for c in self._attempts() if c.batch == batch_id and self._has_finished(c)
        ]

    def _live(self, before: str | None = None) -> list[Commit]:
        """Return the completed commits that have not been superseded, oldest first."""
        prior_commits = takewhile(
            lambda c: c.batch != before or not self._has_finished(c), self._attempts()
        )
        active_commits: list[Commit] = []
        for commit in reversed(list(prior_commits)):
            if (
                not active_commits or commit.number < active_commits[-1].first
            ) and self._has_finished(commit):
                active_commits.append(commit)
        return active_commits[::-1]

    def _next_commit(self, batch_id: str | None) -> Commit | None:
        """Return the next append commit for `batch_id`, or None if it is already committed."""
        batch_id = batch_id or uuid.uuid4().hex
        if not _BATCH_NAME_PATTERN.fullmatch(batch_id):
            raise ValueError(
                f"a batch name takes letters, digits, '_', '.' and '-': {batch_id!r}"
            )
        attempts = self._attempts()
        if any(c.batch == batch_id and self._has_finished(c) for c in attempts):
            logger.info("%s already has batch %s", self.path, batch_id)
            return None
        commit_number = attempts[-1].number + 1 if attempts else 1
        return Commit(commit_number, commit_number, batch_id)

    def _resolve(self, commits: Sequence[Commit]) -> DataFrame:
        """Resolve the given commits into the rows visible to readers."""
        return self._scan(commits).drop("commit")

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        schema = StructType([*self.schema, StructField("commit", StringType())])
        if not commits:
            empty_rows = inline(lit(None).cast(ArrayType(schema)))
            return self.spark.range(0).select(empty_rows).limit(0)
        reader = self.spark.read.options(basePath=self.path, **self.file_options)
        df = reader.load([self._folder(c) for c in commits], self.file_format, schema)
        return df.select(schema.names)

    def _write(self, df: DataFrame, commit: Commit) -> None:
        options = {
            **self.file_options,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        output_df = self._arrange(self._shape(df), sort=commit.first == 0)
        writer = output_df.write.format(self.file_format).options(**options)
        partition_col = self.layout.column if self.layout else None
        if (listings := _commit_listing_cache.get(None)) is not None:
            listings.setdefault(self.path, self._attempts()).append(commit)
        with self._new_folder(commit) as output_dir:
            writer.save(output_dir, mode="errorifexists", partitionBy=partition_col)
        logger.info("wrote %s", self._folder(commit))

    @contextmanager
    def _new_folder(self, commit: Commit) -> Iterator[str]:
        """Yield the output directory for a commit."""
        yield self._folder(commit)

    def _shape(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the table schema, deriving the partition column if it is missing."""
        if self.layout and self.layout.column not in df.columns:
            df = df.withColumn(self.layout.column, self.layout.value())
        return conform_to_schema(df, self.schema)

    def _arrange(self, df: DataFrame, sort: bool) -> DataFrame:
        """Rebalance to produce well-sized files and split skewed partitions across tasks."""
        if not self.layout:
            return df.hint("rebalance")
        keys = [self.layout.column]
        if self.layout.split_by:
            df = df.withColumn(
                "_part", pmod(F.hash(self.layout.split_by), _SPLITS_PER_PARTITION)
            )
            keys.append("_part")
        rebalanced_df = df.hint("rebalance", *keys).drop("_part")
        sort_cols = self.layout.order if sort else ()
        return rebalanced_df.sortWithinPartitions(self.layout.column, *sort_cols)


class ObservationStore(Protocol):
    """Storage interface for observations, implemented by `ObservationTable` and database tables."""

    def read(self) -> DataFrame:
        """Read all observations."""

    def read_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read observations in an inclusive UTC date range."""

    def insert(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Append typed rows, assigning new IDs greater than all existing ones."""


class ObservationTable(Table):
    """The date-partitioned observation table. `extra_schema` adds columns to the model schema."""

    def __init__(self, spark: SparkSession, path: str, extra_schema: str | None = None):
        schema = (
            f"{WEATHER_DATA.schema}, {extra_schema}"
            if extra_schema
            else WEATHER_DATA.schema
        )
        super().__init__(spark, path, schema, partition_by_date("record_time"))
        self._free_id_at: dict[int, int] = {}

    def read_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read observations in an inclusive UTC date range, pruning other partitions."""
        return self.read().filter(col("record_date").between(start_date, end_date))

    def insert(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Append rows with new sequential IDs. `df` must be valid input for `assign_sequential_ids`.

        Existing IDs are rescanned only if another write occurred since this instance's last insert,
        so a running stream scans them once.
        """
        if commit := self._next_commit(batch_id):
            start_id = self._free_id_at.get(commit.number) or max(
                next_id(self.read()), 1
            )
            numbered_df, next_available_id = assign_sequential_ids(df, start_id)
            self._write(numbered_df, commit)
            self._free_id_at = {commit.number + 1: next_available_id}


class MergedTable(Table):
    """A merge-on-read table that stores batches of partial results.

    `combine` merges rows, must preserve the table schema and must not depend on how the rows were
    previously grouped. Write cost depends only on batch size. Every 8th, 64th and 512th commit also
    compacts the preceding commits, which keeps the number of directories to read small.
    """

    FOLD_SPANS = (512, 64, 8)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        layout: PartitionSpec | None = None,
    ):
        super().__init__(spark, path, schema, layout)
        self.combine = combine

    def merge(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Merge a batch of already combined rows into the table, once per `batch_id`."""
        commit = self._next_commit(batch_id)
        if commit is None:
            return
        if commits_to_compact := self._due_for_folding(commit.number):
            incoming_df = self._shape(df).withColumn("commit", lit(commit.name))
            df = self.combine(self._scan(commits_to_compact).unionByName(incoming_df))
            commit = Commit(commit.number, commits_to_compact[0].first, commit.batch)
        self._write(df, commit)

    def _due_for_folding(self, commit_number: int) -> list[Commit]:
        """Return the latest commits that reach a compaction span together but not individually."""
        active_commits = self._live()
        for span in self.FOLD_SPANS:
            last_compacted = max(
                (c.number for c in active_commits if c.number - c.first + 1 >= span),
                default=0,
            )
            if commit_number - last_compacted >= span:
                return [c for c in active_commits if c.number > last_compacted]
        return []

    def _resolve(self, commits: Sequence[Commit]) -> DataFrame:
        df = self._scan(commits)
        return conform_to_schema(
            self.combine(df) if len(commits) > 1 else df, self.schema
        )


def compacted_append_table(
    spark: SparkSession, path: str, schema: str, layout: PartitionSpec
) -> MergedTable:
    """Return a table whose `merge` appends rows, with automatic compaction to limit directory count."""
    return MergedTable(spark, path, schema, lambda df: df, layout)


class KeyedTable(MergedTable):
    """A table with one row per key, where `merge` is an upsert.

    A merged row whose `deleted` column is true is a tombstone that deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        layout: PartitionSpec | None = None,
    ):
        dedup_keys = [*keys, layout.column] if layout else keys

        def get_latest_records(df: DataFrame) -> DataFrame:
            return latest(df, dedup_keys, ["commit"])

        super().__init__(
            spark, path, f"{schema}, deleted boolean", get_latest_records, layout
        )

    def _resolve(self, commits: Sequence[Commit]) -> DataFrame:
        return (
            super()
            ._resolve(commits)
            .filter(~col("deleted").eqNullSafe(True))
            .drop("deleted")
        )


def has_commits(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains the commit directories of a `Table` rather than plain files."""
    return bool(filesystem.matching_names(spark, path, "commit=*"))


def model_table(spark: SparkSession, base_dir: str, name: str) -> Table:
    """Return one of the six model tables, stored at `<base_dir>/<name>`."""
    path = f"{base_dir}/{name}"
    if name == WEATHER_DATA.name:
        return ObservationTable(spark, path)
    return Table(spark, path, TABLES[name].schema)


def quoted(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
