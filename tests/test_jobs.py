"""Tests for the output tables and idempotency of jobs that write data."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from stationflow import plans
from stationflow.jobs import intake
from stationflow.jobs.deduplication import deduplicate
from stationflow.jobs.summaries import CoverageSketches
from stationflow.jobs.warehouse import Warehouse
from stationflow.model import TABLES, WEATHER_DATA
from stationflow.plans.workspace import Workspace
from stationflow.sources.dataset import Dataset
from stationflow.sources.tables import Table
from tests.support import assert_same_rows, to_normalized_arrow, collect_sorted_rows


@pytest.fixture
def data(spark, awkward) -> Dataset:
    return Dataset(spark, awkward)


@pytest.fixture
def work(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path))


@pytest.fixture
def written(spark, work) -> Dataset:
    return Dataset(spark, work.folder)


@pytest.fixture
def twice(spark, data, work):
    """Return a function that runs a query twice in the same workspace and returns both results."""
    return lambda query: [
        to_normalized_arrow(query(spark, data.folder, work.folder)) for _ in range(2)
    ]


def test_register_cities(twice, data, work, written):
    inserted, rerun_result = twice(plans.register_cities)
    assert_same_rows(rerun_result, inserted)
    new_rows = collect_sorted_rows(inserted.select(TABLES["cities"].columns))
    assert (
        collect_sorted_rows(written.read("cities"))
        == collect_sorted_rows(data.read("cities")) + new_rows
    )

    rejects = work.table("refused/city_lines", intake.REJECTED_STATION_LINE_SCHEMA)
    assert rejects.read().count() == rejects.read().select("line_no").distinct().count()
    reasons = {
        reason for row in rejects.read().collect() for reason in row.reasons.split(",")
    }
    assert reasons == {"missing_city_name", "city_name_too_long", "unknown_country"}

    intake_df = data.read("station_intake")
    cities = work.copy_of(data, "cities")
    assert intake.register_cities(
        intake_df, data.read("countries"), cities, rejects, "anew"
    ).isEmpty()


def test_upsert_stations(twice, work, written):
    result, rerun_result = twice(plans.upsert_stations)
    assert_same_rows(rerun_result, result)
    assert_same_rows(written.stations, result.drop_columns(["action", "line_no"]))
    rejected_df = work.table(
        "refused/station_lines", intake.REJECTED_STATION_LINE_SCHEMA
    ).read()
    assert {
        reason for row in rejected_df.collect() for reason in row.reasons.split(",")
    } == {
        "missing_station_name",
        "station_name_too_long",
        "station_type_too_long",
        "unknown_station",
        "unknown_place",
    }


def test_failed_upsert_leaves_stations_unchanged(
    spark, data, work, written, monkeypatch
):
    original_replace = Table.replace

    def fail_midway(table, df, batch):
        failure = when(col("id") == 3, raise_error("disk full"))
        original_replace(table, df.filter(failure.isNull()), batch)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(Table, "replace", fail_midway)
        plans.upsert_stations(spark, data.folder, work.folder)
    assert_same_rows(written.stations, data.stations)
    resumed_df = plans.upsert_stations(spark, data.folder, work.folder)
    assert_same_rows(resumed_df, plans.upsert_stations(spark, data.folder))


def test_append_operations(twice, data, work, written):
    outcomes, rerun_result = twice(plans.append_operations)
    assert_same_rows(rerun_result, outcomes)
    accepted = sorted(
        (operation_id, day, None)
        for _, _, operation_id, day in collect_sorted_rows(outcomes)
        if day
    )
    appended_df = written.operations.exceptAll(data.operations)
    assert (
        collect_sorted_rows(appended_df.select("id", "operation_date", "note"))
        == accepted
    )
    assert written.operations.count() == data.operations.count() + len(accepted)
    rejects = work.table(
        "refused/operation_lines", intake.REJECTED_OPERATION_LINE_SCHEMA
    )
    assert rejects.read().count() == outcomes.num_rows - len(accepted)


def test_republish_sends_each_payload_once_and_unchanged(twice, work):
    published, rerun_result = twice(plans.republish_unsent)
    assert rerun_result.num_rows == 0
    payloads = sorted(
        payload for _, _, payload in collect_sorted_rows(work.topic.read())
    )
    assert payloads == sorted(
        text.encode() for text in published["message"].to_pylist()
    )


def test_deduplication_accounts_for_every_input_row(twice, data, work, written):
    assert_same_rows(*twice(plans.deduplicate_weather_data))
    duplicates = work.table("removed_copies", WEATHER_DATA.schema)
    in_place_df = deduplicate(
        written.observations, work.observations.path, duplicates, "in-place"
    )
    assert in_place_df.filter("n_copies > 1 OR conflicting").isEmpty()
    assert_same_rows(written.observations.union(duplicates.read()), data.observations)


@pytest.mark.parametrize("query", ["export_observations", "refresh_daily_summary"])
def test_job_is_idempotent(twice, query):
    assert_same_rows(*twice(getattr(plans, query)))


def test_warehouse_retains_rejected_rows_and_supports_sql(spark, twice, data, work):
    assert_same_rows(*twice(plans.create_weather_tables))
    warehouse = Warehouse(spark, work.folder, work.database)
    for name in TABLES:
        loaded_df = spark.sql(
            f"SELECT {', '.join(TABLES[name].columns)} FROM {work.database}.{name}"
        )
        rejected_df = warehouse.refusals(name).read()
        assert_same_rows(loaded_df.union(rejected_df.drop("reasons")), data.read(name))
    # Station 8's city was rejected for an unknown country; station 9 has no matching city at all.
    rejected_stations_df = (
        warehouse.refusals("weather_stations").read().select("id", "reasons")
    )
    assert collect_sorted_rows(rejected_stations_df) == [
        (8, "unknown_city"),
        (9, "unknown_city"),
    ]


def test_merged_sketches_match_full_dataset_estimates(spark, data, work):
    sketches = CoverageSketches(spark, work.path("sketches"))
    for predicate in ("id < 0", "id >= 0", "id < 0"):
        batch = "negative" if "<" in predicate else "others"
        sketches.add(
            data.observations.filter(predicate), data.places("countries"), batch
        )
    assert_same_rows(
        sketches.estimates(), plans.approx_distinct_coverage(spark, data.folder)
    )


@pytest.mark.parametrize(
    ("query", "source", "output"),
    [
        ("refresh_daily_summary", "weather_messages", "daily_summary"),
        ("collect_to_table", "api_responses", "weather_data"),
        ("upsert_stations", "station_intake", "weather_stations"),
        ("append_operations", "operation_intake", "refused/operation_lines"),
        ("replay_archive", "raw_archive", "raw_archive"),
    ],
)
def test_processes_only_new_rows_when_input_is_rewritten(
    spark, awkward, tmp_path, query, source, output
):
    folder = shutil.copytree(awkward, tmp_path / "input")
    full_input = pq.read_table(folder / f"{source}.parquet")

    def run_and_count(rows, work_dir: str) -> int:
        pq.write_table(rows, folder / f"{source}.parquet")
        result = getattr(plans, query)(spark, str(folder), f"{tmp_path}/{work_dir}")
        if query == "refresh_daily_summary":
            return result.agg(F.sum("n_rows")).first()[0]
        written = Dataset(spark, f"{tmp_path}/{work_dir}")
        if query == "append_operations":
            rejects = Table(spark, f"{written.folder}/{output}", "line_no bigint")
            return written.operations.count() + rejects.read().count()
        return written.read(output).count()

    partial_count, full_count, rerun_count = (
        run_and_count(rows, "steps")
        for rows in (full_input[:100], full_input, full_input)
    )
    assert (
        partial_count
        < full_count
        == rerun_count
        == run_and_count(full_input, "at once")
    )
