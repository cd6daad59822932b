"""Table creation, export and maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.jobs import intake
from stationflow.jobs.deduplication import deduplicate
from stationflow.jobs.summaries import CoverageSketches, DailySummary
from stationflow.jobs.warehouse import Warehouse
from stationflow.model import TABLES, WEATHER_DATA
from stationflow.operators.constraints import get_accepted_messages
from stationflow.plans.workspace import Workspace
from stationflow.quality.control import CHECKED_SCHEMA, apply_quality_checks
from stationflow.sources.dataset import Dataset
from stationflow.sources.tables import Table, partition_by_date


def create_weather_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Create the six model tables, load them with constraints enforced, and profile each one."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    warehouse = Warehouse(spark, workspace.folder, workspace.database)
    warehouse.create()
    warehouse.load(
        {name: dataset.read(name) for name in TABLES}, dataset.version(*TABLES)
    )
    return warehouse.profile()


def export_observations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export observations to a date-partitioned catalog table and read it back by name."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    warehouse = Warehouse(spark, workspace.folder, workspace.database)
    warehouse.replace(WEATHER_DATA.name, dataset.observations)
    return warehouse.read(WEATHER_DATA.name)


def deduplicate_weather_data(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rewrite observations with one row per station and time, and report conflicting duplicates."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    duplicates = workspace.table("removed_copies", WEATHER_DATA.schema)
    return deduplicate(dataset.observations, workspace.path("weather_data"), duplicates)


def refresh_daily_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a daily summary of the observations, then incrementally merge unprocessed messages."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    summary = DailySummary(spark, workspace.path("daily_summary"))
    summary.add(dataset.observations, "stored")

    def merge_batch(messages: DataFrame, batch_id: str) -> DataFrame:
        summary.add(get_accepted_messages(messages, dataset.stations), batch_id)
        return summary.changes_since(batch_id)

    return workspace.ledger("daily_summary", "msg_offset").apply(
        dataset.messages, merge_batch
    )


def quality_controlled_readings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write hourly readings, nulling values that fail a quality check and recording the reasons."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    table = Table(
        spark,
        workspace.path("checked_readings"),
        CHECKED_SCHEMA,
        partition_by_date("record_hour"),
    )
    table.replace(apply_quality_checks(dataset.observations, dataset.places()))
    return table.read().drop("record_date")


def approx_distinct_coverage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct station and observation counts per continent, by day and by month."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    sketches = CoverageSketches(spark, workspace.path("coverage_sketches"))
    sketches.rebuild(dataset.observations, dataset.places("countries"))
    return sketches.estimates()


def register_cities(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert missing cities referenced by station intake records and return the new rows."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    countries = dataset.read("countries")
    cities = workspace.copy_of(dataset, "cities")
    rejects = workspace.table("refused/city_lines", intake.REJECTED_STATION_LINE_SCHEMA)
    return workspace.ledger("city_lines", "line_no").apply(
        dataset.read("station_intake"),
        lambda df, batch_id: intake.register_cities(
            df, countries, cities, rejects, batch_id
        ),
    )


def upsert_stations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert stations from manually entered records and return the resulting table."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    geo_tables = dataset.read("cities"), dataset.read("countries")
    stations = workspace.copy_of(dataset, "weather_stations")
    rejects = workspace.table(
        "refused/station_lines", intake.REJECTED_STATION_LINE_SCHEMA
    )
    return workspace.ledger("station_lines", "line_no").apply(
        dataset.read("station_intake"),
        lambda df, batch_id: intake.upsert_stations(
            df, *geo_tables, stations, rejects, batch_id
        ),
    )


def append_operations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append manually entered records to the operation log and return each record's outcome."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    log = workspace.copy_of(dataset, "station_operation")
    rejects = workspace.table(
        "refused/operation_lines", intake.REJECTED_OPERATION_LINE_SCHEMA
    )
    return workspace.ledger("operation_lines", "line_no").apply(
        dataset.read("operation_intake"),
        lambda df, batch_id: intake.append_operations(
            df, dataset.stations, log, rejects, batch_id
        ),
    )
