"""Key integrity checks: orphaned references, ID conflicts and duplicate names."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, zeroifnull

from stationflow.functions.text import fold
from stationflow.operators.joins import flag_existing_ids, lookup_join, find_orphans


def unknown_stations(
    sources: Mapping[str, DataFrame], stations: DataFrame
) -> DataFrame:
    """Return each source's `station_id` values that are missing from `stations`, with row counts."""
    id_dfs = (
        df.select(lit(name).alias("source"), "station_id")
        for name, df in sources.items()
    )
    grouped = reduce(DataFrame.union, id_dfs).groupBy("source", "station_id")
    return find_orphans(grouped.agg(count("*").alias("n_rows")), "station_id", stations)


def operation_id_conflicts(lines: DataFrame, operations: DataFrame) -> DataFrame:
    """Find IDs in manually entered lines that are duplicated or already in the operation log."""
    content_columns = [name for name in lines.columns if name != "line_no"]
    id_counts = (
        lines.filter(col("id").isNotNull())
        .groupBy(content_columns)
        .agg(count("*").alias("n_lines"), F.min("line_no").alias("line_no"))
        .groupBy("id")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.min("line_no").alias("first_line_no"),
            count("*").alias("n_versions"),
        )
    )
    flagged = flag_existing_ids(id_counts, "id", operations, "already_stored")
    return flagged.filter((col("n_lines") > 1) | col("already_stored"))


def equivalent_city_names(cities: DataFrame, stations: DataFrame) -> DataFrame:
    """Map each city to the lowest-ID city with its country and name, ignoring case and accents."""
    match_keys = ["country_id", "name_key"]
    normalized = cities.withColumnRenamed("id", "city_id").withColumn(
        "name_key", fold("city_name")
    )
    canonical_cities = (
        normalized.join(stations.groupBy("city_id").count(), "city_id", "left")
        .groupBy(match_keys)
        .agg(
            F.min("city_id").alias("canonical_id"),
            min_by("city_name", "city_id").alias("canonical_name"),
            count("*").alias("n_entries"),
            zeroifnull(F.sum("count")).alias("n_stations"),
        )
    )
    return lookup_join(normalized, canonical_cities, match_keys).drop(*match_keys)
