"""Create the six model tables, load them with constraint checks and register them in the catalog."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, lit, posexplode, zeroifnull
from pyspark.sql.types import StructType

from stationflow.functions.documents import collection_literal
from stationflow.model import TABLES, TableSpec
from stationflow.operators.constraints import (
    check_primary_key,
    check_values,
    conform_to_schema,
    filter_rejected,
)
from stationflow.operators.joins import anti_join
from stationflow.sources import filesystem
from stationflow.sources.tables import Table, model_table, quoted

_RULES_TYPE = (
    "array<struct<name: string, required: boolean, max_length: int, parent: string>>"
)


class Warehouse:
    """Tables stored under `folder` and registered in the Spark catalog as `<database>.<table>`."""

    def __init__(self, spark: SparkSession, folder: str, database: str):
        self.spark = spark
        self.folder = folder
        self.database = database
        self.tables = {name: model_table(spark, folder, name) for name in TABLES}

    def refusals(self, name: str) -> Table:
        """Return the table of rejected rows and rejection reasons for the named table."""
        schema = f"{TABLES[name].schema}, reasons string"
        return Table(self.spark, f"{self.folder}/refused/{name}", schema)

    def create(self) -> None:
        """Register all six tables in the catalog, preserving existing data. New tables are empty."""
        for name in self.tables:
            self._register(name)

    def read(self, name: str) -> DataFrame:
        """Read a table through the Spark catalog."""
        return self.spark.table(f"{self.database}.{name}")

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with rows that already satisfy its constraints, e.g. from a database."""
        self.tables[name].replace(df)
        self._register(name)

    def load(self, inputs: Mapping[str, DataFrame], batch: str) -> None:
        """Append rows with explicit ids to the named tables, loading parent tables first.

        Rows are rejected for a null required value, a string over its length limit, a non-finite
        float, a duplicate or existing id, or a foreign key with no matching parent row.
        """
        for name in sorted(inputs, key=list(TABLES).index):
            if not self.tables[name].has_batch(batch):
                self._load_table(TABLES[name], inputs[name], batch)
            self._register(name)

    def profile(self) -> DataFrame:
        """Return one row per column: constraints, null count, and its table's row count and next id."""
        return reduce(DataFrame.union, map(self._profile, TABLES.values()))

    def _register(self, name: str) -> None:
        location = quoted(filesystem.qualify_path(self.spark, self.folder))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}"
        )
        self.tables[name].register(f"{self.database}.{name}")

    def _load_table(self, spec: TableSpec, df: DataFrame, batch: str) -> None:
        table = self.tables[spec.name]
        rejects_table = self.refusals(spec.name)
        parents = {
            f.parent: self.tables[f.parent].read() for f in spec.values if f.parent
        }
        df = conform_to_schema(df, StructType.fromDDL(spec.schema))
        rejected = filter_rejected(
            check_primary_key(check_values(df, spec.fields, parents), table.read())
        )
        # The count shuffles only keys and validation results. Fully valid input is written without joins.
        if rejected.count():
            rejects_table.append(rejected, batch)
            df = anti_join(
                df.dropna(subset="id"), rejects_table.read_batch(batch), ["id"]
            )
        table.append(df, batch)

    def _profile(self, spec: TableSpec) -> DataFrame:
        table_stats = self.read(spec.name).agg(
            count("*").alias("n_rows"),
            array(*map(count, spec.columns)).alias("n_filled"),
            (zeroifnull(F.max("id")) + 1).alias("next_id"),
        )
        rules = collection_literal(
            [asdict(field) for field in spec.fields], _RULES_TYPE
        )
        return table_stats.select(
            "*", posexplode(rules).alias("position", "rule")
        ).select(
            lit(spec.name).alias("table_name"),
            col("rule.name").alias("column_name"),
            "rule.required",
            "rule.max_length",
            col("rule.parent").alias("parent_table"),
            "n_rows",
            (col("n_rows") - get("n_filled", "position")).alias("n_null"),
            "next_id",
        )
