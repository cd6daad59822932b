"""Ingest manually entered lines into the city, station and operation tables.

Each job writes its rejected lines first and then updates the target table in a single commit, so
a failed run leaves the target unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when

from stationflow.functions.clock import parse_date
from stationflow.functions.text import fold
from stationflow.model import (
    CITIES,
    OPERATION_LINE_SCHEMA,
    STATION_LINE_SCHEMA,
    STATION_OPERATION,
    WEATHER_STATIONS,
    TableSpec,
)
from stationflow.operators.constraints import (
    Rules,
    filter_accepted,
    any_of,
    not_null_rules,
    max_length_rules,
    reasons,
    filter_rejected,
)
from stationflow.operators.joins import (
    anti_join,
    flag_existing_ids,
    latest,
    lookup_join,
)
from stationflow.operators.partitions import next_id, assign_ordered_ids
from stationflow.session import checkpoint
from stationflow.sources.tables import Table

REJECTED_STATION_LINE_SCHEMA = f"{STATION_LINE_SCHEMA}, reasons string"
REJECTED_OPERATION_LINE_SCHEMA = f"{OPERATION_LINE_SCHEMA}, reasons string"


def _with_name_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"city_key": fold("city_name"), "country_key": fold("country_name")}
    )


def _text_rules(spec: TableSpec) -> Rules:
    """Build not-null and max-length rules, skipping foreign keys, which are resolved by name."""
    text_fields = [field for field in spec.values if not field.parent]
    return not_null_rules(text_fields) | max_length_rules(text_fields)


def register_cities(
    lines: DataFrame,
    countries: DataFrame,
    cities: Table,
    rejects_table: Table,
    batch: str,
) -> DataFrame:
    """Insert and return the cities referenced by station lines but missing from `cities`.

    Name matching is case- and accent-insensitive. Each new city uses the spelling from the first
    line that references it, and ids are assigned in the order of those lines.
    """
    existing = cities.read(before=batch)
    countries_by_key = countries.groupBy(fold("country_name").alias("country_key"))
    country_ids = countries_by_key.agg(F.min("id").alias("country_id"))
    rules = _text_rules(CITIES) | {"unknown_country": col("country_id").isNull()}
    resolved = lookup_join(_with_name_keys(lines), country_ids, ["country_key"], "left")
    validated = checkpoint(resolved.withColumn("reasons", reasons(rules)))

    join_keys = ["country_id", "city_key"]
    referenced_cities = (
        filter_accepted(validated)
        .groupBy(join_keys)
        .agg(
            min_by("city_name", "line_no").alias("city_name"),
            F.min("line_no").alias("first_line_no"),
            count("*").alias("n_lines"),
        )
    )
    new_cities = anti_join(
        referenced_cities, existing.withColumn("city_key", fold("city_name")), join_keys
    )
    inserts = assign_ordered_ids(new_cities, ["first_line_no"], next_id(existing))

    rejects_table.append(filter_rejected(validated), batch)
    cities.append(inserts, batch)
    return inserts.select(*CITIES.columns, "first_line_no", "n_lines")


def upsert_stations(
    lines: DataFrame,
    cities: DataFrame,
    countries: DataFrame,
    stations: Table,
    rejects_table: Table,
    batch: str,
) -> DataFrame:
    """Upsert station lines and return the updated table with each row's `action` and `line_no`.

    Lines with a `station_id` are updates, and the latest submission takes precedence. Lines
    without one are inserts. Cities and countries are matched by name, ignoring case and accents.
    """
    existing = stations.read(before=batch)
    join_keys = ["city_key", "country_key"]
    cities_with_country = cities.join(
        countries.withColumnRenamed("id", "country_id"), "country_id"
    )
    city_ids = (
        _with_name_keys(cities_with_country)
        .groupBy(join_keys)
        .agg(F.min("id").alias("city_id"))
    )
    resolved = lookup_join(_with_name_keys(lines), city_ids, join_keys, "left")
    rules = _text_rules(WEATHER_STATIONS) | {
        "unknown_station": col("station_id").isNotNull() & ~col("known"),
        "unknown_place": col("city_id").isNull(),
    }
    flagged = flag_existing_ids(resolved, "station_id", existing, "known")
    validated = checkpoint(flagged.withColumn("reasons", reasons(rules)))

    accepted = filter_accepted(validated).withColumnRenamed("station_id", "id")
    accepted = accepted.select(*WEATHER_STATIONS.columns, "submitted_at", "line_no")
    updates = latest(
        accepted.filter(col("id").isNotNull()), ["id"], ["submitted_at", "line_no"]
    )
    inserts = assign_ordered_ids(
        accepted.filter(col("id").isNull()), ["line_no"], next_id(existing)
    )
    changes = updates.withColumn("action", lit("updated")).unionByName(
        inserts.withColumn("action", lit("inserted"))
    )
    unchanged = existing.join(updates, "id", "left_anti")

    rejects_table.append(filter_rejected(validated), batch)
    stations.replace(unchanged.unionByName(changes.select(existing.columns)), batch)
    actions = changes.select("id", "action", "line_no")
    return (
        stations.read_batch(batch)
        .join(actions, "id", "left")
        .fillna({"action": "untouched"})
    )


def append_operations(
    lines: DataFrame,
    stations: DataFrame,
    operation_log: Table,
    rejects_table: Table,
    batch: str,
) -> DataFrame:
    """Append valid lines to the operation log and return the outcome of every line.

    An explicit id is assigned to the first valid line that specifies it, unless it already exists
    in the log. Lines without an id get sequential ids above all existing and accepted explicit ids.
    """
    existing = operation_log.read(before=batch)
    validated = checkpoint(_validate_operations(lines, stations, existing))
    entries = filter_accepted(validated).withColumn(
        "operation_date", col("parsed_date")
    )
    with_explicit_ids = entries.filter(col("id").isNotNull())
    start_id = next_id(existing.select("id").union(with_explicit_ids.select("id")))
    with_generated_ids = assign_ordered_ids(
        entries.filter(col("id").isNull()), ["line_no"], start_id
    )
    entries = with_explicit_ids.unionByName(with_generated_ids)

    rejects_table.append(filter_rejected(validated), batch)
    operation_log.append(entries, batch)
    accepted = entries.select(
        "line_no",
        lit("accepted").alias("outcome"),
        col("id").alias("stored_id"),
        col("operation_date").alias("stored_date"),
    )
    rejected = filter_rejected(validated).select(
        "line_no", col("reasons").alias("outcome")
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def _validate_operations(
    lines: DataFrame, stations: DataFrame, existing: DataFrame
) -> DataFrame:
    """Add `parsed_date` and a `reasons` column with each line's first rule violation."""
    flagged = flag_existing_ids(lines, "station_id", stations, "known")
    flagged = flag_existing_ids(flagged, "id", existing, "taken")
    first_violation = (
        when(any_of(not_null_rules(STATION_OPERATION.values).values()), "missing_value")
        .when(col("parsed_date").isNull(), "bad_date")
        .when(any_of(max_length_rules(STATION_OPERATION.values).values()), "too_long")
        .when(~col("known"), "unknown_station")
        .when(col("taken"), "duplicate_id")
    )
    parsed = flagged.withColumn("parsed_date", parse_date(col("operation_date")))
    validated = parsed.withColumn("reasons", first_violation)

    first_line_per_id = (
        filter_accepted(validated)
        .groupBy("id")
        .agg(F.min("line_no").alias("claimed_by"))
    )
    duplicate_reason = when(col("line_no") > col("claimed_by"), "duplicate_id")
    joined = lookup_join(validated, first_line_per_id, ["id"], "left")
    return joined.select(
        *lines.columns,
        "parsed_date",
        coalesce("reasons", duplicate_reason).alias("reasons"),
    )
