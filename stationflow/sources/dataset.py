"""Read a directory of input tables with explicit schemas."""

from __future__ import annotations

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stationflow.model import RAW_INPUTS, TABLES
from stationflow.operators.geography import build_station_geography
from stationflow.session import configure
from stationflow.sources import filesystem
from stationflow.sources.archive import Archive
from stationflow.sources.database import Database, is_jdbc
from stationflow.sources.tables import Table, has_commits, model_table
from stationflow.sources.topics import FolderTopic, stream_files

_GEOGRAPHY_TABLES = ("weather_stations", "cities", "countries", "continents")


class Dataset:
    """Input tables stored at `<name>` or `<name>.parquet`, as plain Parquet or as a `Table`.

    If `folder` is a `jdbc:` URL, the model tables are read from that database. Timestamps stored
    without a time zone are read as UTC.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def read(self, name: str) -> DataFrame:
        """Read one of the six model tables or a raw input by name."""
        if is_jdbc(self.folder):
            return (
                Database.from_environment(self.spark, self.folder)
                .table(TABLES[name])
                .read()
            )
        schema = TABLES[name].schema if name in TABLES else RAW_INPUTS[name]
        path = self._path(name)
        if not has_commits(self.spark, path):
            df = self.spark.read.schema(schema).parquet(path)
        elif name in TABLES:
            df = model_table(self.spark, self.folder, name).read()
        elif name == "raw_archive":
            df = Archive(self.spark, path).objects()
        else:
            df = Table(self.spark, path, schema).read()
        return df.select([column.split()[0] for column in schema.split(", ")])

    @property
    def observations(self) -> DataFrame:
        return self.read("weather_data")

    @property
    def stations(self) -> DataFrame:
        return self.read("weather_stations")

    @property
    def operations(self) -> DataFrame:
        return self.read("station_operation")

    @property
    def messages(self) -> DataFrame:
        return self.read("weather_messages")

    @property
    def archived(self) -> DataFrame:
        return self.read("raw_archive")

    @property
    def responses(self) -> DataFrame:
        return self.read("api_responses")

    @property
    def topic(self) -> FolderTopic:
        """The weather messages as a topic for streaming reads."""
        return FolderTopic(self.spark, self._path("weather_messages"))

    def uploads(self) -> DataFrame:
        """Return the archived objects as a streaming DataFrame."""
        path = self._path("raw_archive")
        if has_commits(self.spark, path):
            return Archive(self.spark, path).stream()
        return stream_files(self.spark, path, RAW_INPUTS["raw_archive"])

    def places(self, up_to: str = "weather_stations") -> DataFrame:
        """Join stations to the geography hierarchy, up to and including the table `up_to`."""
        return build_station_geography(
            *map(self.read, _GEOGRAPHY_TABLES[: _GEOGRAPHY_TABLES.index(up_to) + 1])
        )

    def version(self, *table_names: str) -> str:
        """Return a batch ID from a content hash of the given tables, independent of file layout."""
        hash_dfs = (
            self.read(name).selectExpr(f"xxhash64('{name}', *) AS row")
            for name in table_names
        )
        checksum_df = reduce(DataFrame.union, hash_dfs).agg(
            F.sum(col("row").cast("decimal(20)"))
        )
        return f"input-{checksum_df.first()[0] or 0}"

    def create_views(self) -> None:
        """Register each existing table as a temporary view with the same name."""
        for name in TABLES if is_jdbc(self.folder) else (*TABLES, *RAW_INPUTS):
            with suppress(FileNotFoundError):
                self.read(name).createOrReplaceTempView(name)

    def _path(self, name: str) -> str:
        candidates = (f"{self.folder}/{name}", f"{self.folder}/{name}.parquet")
        existing_paths = [
            path for path in candidates if filesystem.exists(self.spark, path)
        ]
        if not existing_paths:
            raise FileNotFoundError(f"{self.folder} has no table {name}")
        if len(existing_paths) > 1:
            raise ValueError(f"{self.folder} has both {name} and {name}.parquet")
        return existing_paths[0]
