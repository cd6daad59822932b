"""JDBC access to relational databases, with DDL generation for MySQL and Apache Derby."""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stationflow.functions.clock import from_utc_ntz, to_utc_ntz
from stationflow.model import WEATHER_DATA, Field, TableSpec
from stationflow.operators.constraints import conform_to_schema

# The environment variables that hold the credentials.
CREDENTIAL_VARIABLES = {
    "user": "STATIONFLOW_DB_USER",
    "password": "STATIONFLOW_DB_PASSWORD",
}


def is_jdbc(location: str) -> bool:
    """Return whether a location is a JDBC URL rather than a directory."""
    return location.startswith("jdbc:")


@dataclass(frozen=True)
class Dialect:
    """Database-specific connection properties and DDL syntax."""

    properties: Mapping[str, str]
    types: Mapping[str, str]
    generated_id: str
    limited_text: str = "VARCHAR"
    units_per_character: int = 1
    table_options: str = ""

    def column(self, spec: Field) -> str:
        if spec.max_length:
            sql_type = (
                f"{self.limited_text}({spec.max_length * self.units_per_character})"
            )
        else:
            sql_type = self.types.get(spec.type, spec.type.upper())
        return f"{spec.name} {sql_type}" + (" NOT NULL" if spec.required else "")

    def create_table(
        self, spec: TableSpec, name: str, foreign_keys: bool = True
    ) -> str:
        definitions = [f"id BIGINT NOT NULL {self.generated_id} PRIMARY KEY"]
        definitions += [self.column(column) for column in spec.values]
        definitions += [
            f"FOREIGN KEY ({column.name}) REFERENCES {column.parent} (id)"
            for column in spec.values
            if column.parent and foreign_keys
        ]
        return f"CREATE TABLE {name} ({', '.join(definitions)}) {self.table_options}".rstrip()


DIALECTS = {
    # Without the last two properties, inserts run row by row and result sets are fetched all at once.
    "mysql": Dialect(
        properties={
            "driver": "com.mysql.cj.jdbc.Driver",
            "rewriteBatchedStatements": "true",
            "useCursorFetch": "true",
        },
        types={"string": "TEXT", "timestamp": "DATETIME"},
        generated_id="AUTO_INCREMENT",
        table_options="CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_ai_ci",
    ),
    # Spark binds null strings as CLOB for Derby, which VARCHAR columns reject. Derby measures
    # string length in UTF-16 code units, and one character can take two.
    "derby": Dialect(
        properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"},
        types={"string": "CLOB", "float": "REAL"},
        generated_id="GENERATED BY DEFAULT AS IDENTITY",
        limited_text="CLOB",
        units_per_character=2,
    ),
}


@dataclass(frozen=True)
class Database:
    """A JDBC database. `properties` holds the credentials and any Spark JDBC options.

    `connections` limits the number of tasks that access the database concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 5000

    @classmethod
    def from_environment(cls, spark: SparkSession, url: str) -> Database:
        """Return the database at `url`, using whichever `CREDENTIAL_VARIABLES` are set."""
        credentials = {
            key: os.environ.get(env_var)
            for key, env_var in CREDENTIAL_VARIABLES.items()
        }
        return cls(
            spark, url, {key: value for key, value in credentials.items() if value}
        )

    def table(
        self, spec: TableSpec = WEATHER_DATA, name: str | None = None
    ) -> DatabaseTable:
        """Return a handle to an existing table with the columns in `spec`."""
        return DatabaseTable(self, spec, name or spec.name)

    def create_table(
        self, spec: TableSpec, name: str | None = None, foreign_keys: bool = True
    ) -> DatabaseTable:
        """Create an empty table from `spec`. Referenced tables must exist under their default names."""
        if not self._dialect:
            raise ValueError(f"tables can be created only in {' and '.join(DIALECTS)}")
        table = self.table(spec, name)
        self.execute(self._dialect.create_table(spec, table.name, foreign_keys))
        return table

    def execute(self, statement: str) -> None:
        """Execute a single SQL statement that returns no rows."""
        jvm = self.spark.sparkContext._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(self.connection_properties)
        if driver_class := properties.get("driver"):
            # DriverManager cannot see a driver from --jars or --packages unless Spark registers it.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver_class
            )
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().execute(statement)

    @property
    def connection_properties(self) -> dict[str, str]:
        """The dialect's default connection properties, overridden by the caller's."""
        return {
            **(self._dialect.properties if self._dialect else {}),
            **self.properties,
        }

    @property
    def _dialect(self) -> Dialect | None:
        return DIALECTS.get(self.url.split(":")[1])


@dataclass(frozen=True)
class DatabaseTable:
    """A database table with auto-generated IDs. Timestamps are stored in UTC without a time zone."""

    database: Database
    spec: TableSpec
    name: str

    def insert(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Append rows, letting the database generate `id`.

        Each task commits independently, so delivery is at-least-once: retrying a task or batch
        after it has committed inserts duplicate rows.
        """
        self._append(conform_to_schema(df, self._schema).drop("id"))

    def insert_with_ids(self, df: DataFrame) -> None:
        """Append rows, preserving their existing `id` values."""
        self._append(conform_to_schema(df, self._schema))

    def _append(self, df: DataFrame) -> None:
        df = df.withColumns({name: to_utc_ntz(name) for name in self._times})
        options = self._options(batchsize=self.database.batch_size)
        # Without a shuffle, upstream parallelism would also drop to the number of connections.
        repartitioned_df = df.repartition(self.database.connections)
        repartitioned_df.write.format("jdbc").options(**options).mode("append").save()

    def read(self) -> DataFrame:
        """Read all rows in parallel, partitioned by `id` range."""
        return self._in_model_types(self._scan())

    def read_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read observations in an inclusive UTC date range, using predicate pushdown."""
        start, end = (
            lit(day).cast("timestamp_ntz")
            for day in (start_date, end_date + timedelta(days=1))
        )
        record_time = col("record_time")
        return self._in_model_types(
            self._scan().filter((record_time >= start) & (record_time < end))
        )

    def _scan(self) -> DataFrame:
        bounds_query = (
            f"(SELECT MIN(id) AS lowest, MAX(id) AS highest FROM {self.name}) span"
        )
        min_id, max_id = self._load(dbtable=bounds_query).first()
        partition_options = {
            "partitionColumn": "id",
            "lowerBound": min_id or 0,
            "upperBound": max_id or 0,
        }
        return self._load(
            fetchsize=self.database.batch_size,
            preferTimestampNTZ=True,
            **partition_options,
        )

    def _in_model_types(self, df: DataFrame) -> DataFrame:
        timestamp_columns = {name: from_utc_ntz(col(name)) for name in self._times}
        return conform_to_schema(
            df.select(self.spec.columns).withColumns(timestamp_columns), self._schema
        )

    @property
    def _schema(self) -> StructType:
        return StructType.fromDDL(self.spec.schema)

    @property
    def _times(self) -> list[str]:
        return [
            column.name for column in self.spec.values if column.type == "timestamp"
        ]

    def _options(self, **extra_options: object) -> dict[str, object]:
        database = self.database
        base_options = {
            "url": database.url,
            "dbtable": self.name,
            "numPartitions": database.connections,
        }
        return {**base_options, **extra_options, **database.connection_properties}

    def _load(self, **extra_options: object) -> DataFrame:
        return (
            self.database.spark.read.format("jdbc")
            .options(**self._options(**extra_options))
            .load()
        )


def in_process_database(spark: SparkSession, name: str | None = None) -> Database:
    """Return an in-memory Derby database for a local session. Pass the same `name` to reuse one.

    It opens no port, so executors in other processes cannot reach it; clusters need an external database.
    """
    java_system = spark.sparkContext._jvm.java.lang.System
    # Prevent Derby from writing a log file to the working directory.
    java_system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    # Concurrent inserts time out with Derby's default preallocation of 100 IDs.
    java_system.setProperty("derby.language.sequence.preallocator", "100000")
    return Database(spark, f"jdbc:derby:memory:{name or uuid.uuid4().hex};create=true")
