"""Data quality audits of readings, coverage, messages, delivery and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators.records import with_typed_columns
from stationflow.quality import (
    coverage,
    delivery,
    keys,
    messages,
    neighbours,
    outlooks,
    readings,
)
from stationflow.sources.dataset import Dataset


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are physically implausible or contradict their alternate-unit column."""
    return readings.implausible_readings(Dataset(spark, data_dir).observations)


def stuck_feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a station repeatedly reported the same reading."""
    return readings.stuck_feed_runs(Dataset(spark, data_dir).observations)


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures that deviate sharply from both the previous and next readings."""
    return readings.temperature_spikes(Dataset(spark, data_dir).observations)


def copied_feed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of stations with duplicate feeds."""
    return readings.copied_feed_groups(Dataset(spark, data_dir).observations)


def city_neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature outliers relative to the city's median for the same hour."""
    dataset = Dataset(spark, data_dir)
    return neighbours.city_neighbour_check(dataset.observations, dataset.places())


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature correlation between pairs of stations in the same city."""
    dataset = Dataset(spark, data_dir)
    return neighbours.neighbour_correlation(dataset.observations, dataset.places())


def city_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely each station's temperatures track the other stations in its city."""
    dataset = Dataset(spark, data_dir)
    return neighbours.city_agreement(dataset.observations, dataset.places())


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive missing hours for each station."""
    return coverage.reporting_gaps(Dataset(spark, data_dir).observations)


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's reported hours with its hours in service."""
    dataset = Dataset(spark, data_dir)
    return coverage.station_completeness(
        dataset.stations, dataset.operations, dataset.observations
    )


def network_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when most stations have no data, which suggests a loader outage."""
    return coverage.network_outages(Dataset(spark, data_dir).observations)


def approx_flooding_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: stations that account for at least 5% of a date's rows."""
    return coverage.find_heavy_hitter_stations(Dataset(spark, data_dir).observations)


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types observed in message payloads."""
    return messages.schema_drift(Dataset(spark, data_dir).messages)


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values nulled or truncated by casting, per date and numeric column."""
    return messages.cast_loss_report(Dataset(spark, data_dir).messages)


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late and how far out of order each station's messages arrive."""
    return messages.late_message_report(Dataset(spark, data_dir).messages)


def observation_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of the service's observations at fetch time."""
    return messages.observation_staleness(Dataset(spark, data_dir).messages)


def refusal_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loader's message rejection rate per hour and reason."""
    dataset = Dataset(spark, data_dir)
    return messages.rejection_rates(dataset.messages, dataset.stations)


def fetch_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number and type of failed API calls per country and hour."""
    dataset = Dataset(spark, data_dir)
    return delivery.fetch_failure_report(dataset.responses, dataset.places("cities"))


def misdirected_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations for which the service returns data for a different location."""
    dataset = Dataset(spark, data_dir)
    return delivery.misdirected_stations(dataset.responses, dataset.places("countries"))


def reconcile_archive_topic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile observations across the archive, topic and table for each hour."""
    dataset = Dataset(spark, data_dir)
    return delivery.reconcile(dataset.archived, dataset.messages, dataset.observations)


def archive_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archive keys that collide, causing overwrites, or that do not match their record."""
    dataset = Dataset(spark, data_dir)
    return delivery.archive_key_audit(dataset.archived, dataset.places("countries"))


def unknown_station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report station IDs in the raw inputs that are missing from the station table."""
    dataset = Dataset(spark, data_dir)
    sources = {
        "weather_messages": with_typed_columns(
            dataset.messages, "payload", ["station_id"]
        ),
        "raw_archive": with_typed_columns(dataset.archived, "body", ["station_id"]),
        "api_responses": dataset.read("api_responses"),
        "operation_intake": dataset.read("operation_intake"),
    }
    return keys.unknown_stations(sources, dataset.stations)


def operation_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming IDs that would violate the operation log's primary key."""
    dataset = Dataset(spark, data_dir)
    return keys.operation_id_conflicts(
        dataset.read("operation_intake"), dataset.operations
    )


def equivalent_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city to the first entry for the same place, ignoring case and accents."""
    dataset = Dataset(spark, data_dir)
    return keys.equivalent_city_names(dataset.read("cities"), dataset.stations)


def service_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the service's forecasts, which the collector discards, with its later readings."""
    return outlooks.forecast_errors(Dataset(spark, data_dir).responses)
