"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
import os
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stationflow.model import RAW_INPUTS, TABLES
from stationflow.plans.statements import get_equivalent_sql, prepend_shared_ctes

SCHEMAS = {name: spec.schema for name, spec in TABLES.items()} | RAW_INPUTS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
}

START = datetime(2024, 3, 9)


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the UTC timestamp at the given offset from `START`."""
    return START + timedelta(hours=hours, **timedelta_kwargs)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples, or from dicts that may omit columns.

    `schema` is a DDL string or a table name.
    """
    columns = [part.split() for part in SCHEMAS.get(schema, schema).split(", ")]
    fields = pa.schema([(name, ARROW_TYPES[type_name]) for name, type_name in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(fields.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, fields)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame from the same schema and row formats as `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_dataset(folder: Path, **tables: list) -> str:
    """Write every table as Parquet; tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_record_json(station: object, time: object, **fields: object) -> str:
    """Serialize a record to JSON with its `station_id` and `record_time`."""
    formatted_time = f"{time:%Y-%m-%d %H:%M:%S}" if isinstance(time, datetime) else time
    return json.dumps({**fields, "station_id": station, "record_time": formatted_time})


def message(
    offset: int, station: object, time: datetime, published=None, **fields
) -> tuple:
    """Build a topic row. The publish time defaults to the record time."""
    return offset, published or time, make_record_json(station, time, **fields).encode()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `folder`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the shared CTEs available."""
    return connect_duckdb(folder).sql(prepend_shared_ctes(statement)).to_arrow_table()


def expected_result(folder: str, query_name: str) -> pa.Table:
    """Return the result of running the named query's equivalent SQL in DuckDB."""
    return connect_duckdb(folder).sql(get_equivalent_sql(query_name)).to_arrow_table()


def to_normalized_arrow(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, using computed doubles as the last sort keys."""
    table = to_normalized_arrow(result)
    sort_fields = sorted(table.schema, key=lambda field: field.type == pa.float64())
    table = table.sort_by(
        [(f.name, "ascending") for f in sort_fields], null_placement="at_start"
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that schemas and rows match, ignoring row order; doubles may differ by `tolerance`."""
    actual = to_normalized_arrow(actual)
    expected = to_normalized_arrow(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=1e-12, abs_tol=tolerance
            )
        return left == right

    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def count_scanned_and_shuffled_rows(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run `action` and return its total input and shuffle write record counts."""
    context = spark.sparkContext

    def get_stage_metrics() -> dict[int, tuple[int, int]]:
        context._jsc.sc().listenerBus().waitUntilEmpty()
        no_quantiles = context._gateway.new_array(context._jvm.double, 0)
        stages = (
            context._jsc.sc()
            .statusStore()
            .stageList(None, False, False, no_quantiles, None)
        )
        newest_first, metrics = stages.iterator(), {}
        while (
            newest_first.hasNext()
            and (stage := newest_first.next()).stageId() >= first_stage_id
        ):
            metrics[stage.stageId()] = stage.inputRecords(), stage.shuffleWriteRecords()
        return metrics

    first_stage_id = context._jsc.sc().dagScheduler().nextStageId()
    action()
    scanned, shuffled = zip(*get_stage_metrics().values())
    return sum(scanned), sum(shuffled)


@contextmanager
def losing_shuffles(spark: SparkSession, every: int = 3) -> Iterator[None]:
    """Simulate executor loss by dropping all shuffle output while jobs are running.

    Triggers at most once for each job whose ID is a multiple of `every`. On exit, asserts that
    at least one stage was retried.
    """
    context = spark.sparkContext
    stop_event = threading.Event()
    status = context.statusTracker()
    output_tracker = context._jsc.sc().env().mapOutputTracker()
    affected_jobs: set[int] = set()

    def drop_shuffle_outputs() -> None:
        while not stop_event.wait(0.002):
            if (
                target_jobs := {
                    job for job in status.getActiveJobsIds() if job % every == 0
                }
                - affected_jobs
            ):
                output_tracker.removeOutputsOnExecutor("driver")
                affected_jobs.update(target_jobs)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    stage_ids = (
        stage for job in affected_jobs for stage in status.getJobInfo(job).stageIds
    )
    assert any(
        stage and stage.currentAttemptId
        for stage in map(status.getStageInfo, stage_ids)
    )
