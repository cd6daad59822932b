"""Joins across the station, city, country and continent hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from stationflow.model import STATION_OPERATION
from stationflow.operators.joins import can_broadcast, lookup_join, salted_lookup_join

GEOGRAPHY_COLUMNS = (
    "station_name",
    "station_type",
    "city_id",
    "city_name",
    "country_id",
    "country_name",
    "iso_code",
    "continent_id",
    "continent",
)


def build_station_geography(
    stations: DataFrame,
    cities: DataFrame | None = None,
    countries: DataFrame | None = None,
    continents: DataFrame | None = None,
) -> DataFrame:
    """Denormalize the given hierarchy levels into one row per `station_id`.

    A station is dropped unless it has a match at every given level. Flattening the hierarchy first
    lets a large table be enriched with a single join.
    """
    geography = stations.withColumnRenamed("id", "station_id")
    levels = {"city_id": cities, "country_id": countries, "continent_id": continents}
    for key, level in levels.items():
        if level is not None:
            geography = geography.join(level.withColumnRenamed("id", key), key)
    return geography


def join_geography_columns(
    df: DataFrame,
    geography: DataFrame,
    *columns: str,
    how: str = "inner",
    salt_by: str | None = None,
) -> DataFrame:
    """Join the given columns of a `build_station_geography` result to `df` on `station_id`.

    The columns are broadcast when small enough, which avoids shuffling `df`. Otherwise, set
    `salt_by` to a unique column to mitigate skew, unless `df` is already aggregated per station.
    """
    lookup_df = geography.select("station_id", *columns)
    if can_broadcast(lookup_df):
        joined = df.join(broadcast(lookup_df), "station_id", how)
    elif salt_by:
        joined = salted_lookup_join(df, lookup_df, ["station_id"], how, salt_by)
    else:
        joined = lookup_join(df, lookup_df, ["station_id"], how)
    return joined.select(*df.columns, *columns)


def with_geography(observations: DataFrame, geography: DataFrame) -> DataFrame:
    """Enrich observations with all geography columns."""
    return join_geography_columns(
        observations, geography, *GEOGRAPHY_COLUMNS, salt_by="id"
    )


def operations_with_station(operations: DataFrame, geography: DataFrame) -> DataFrame:
    """Enrich operation log entries with the station's name, type and city."""
    entries = operations.select(STATION_OPERATION.columns)
    return join_geography_columns(
        entries, geography, "station_name", "station_type", "city_name", salt_by="id"
    )
