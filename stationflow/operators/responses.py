"""Build weather API requests and convert responses into records keyed by station and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    lit,
    map_concat,
    map_filter,
    size,
    timestamp_seconds,
    to_json,
    try_variant_get,
    unix_seconds,
    when,
)

from stationflow.functions.clock import format_time
from stationflow.functions.documents import (
    unmark_numbers,
    json_type,
    object_entries,
    parse_json_value,
)
from stationflow.functions.text import archive_key
from stationflow.model import OBSERVATION_KEY
from stationflow.operators.geography import join_geography_columns

# JSON paths to the current conditions and the echoed location query in a response.
CONDITIONS_PATH = "$.data.current_condition[0]"
ECHO_PATH = "$.data.request[0].query"

# Request parameters shared by all stations.
FIXED_PARAMETERS = {
    "response_format": "json",
    "num_of_days": 1,
    "tp": 3,
    "request_date": "today",
}

OK = "ok"


def build_station_requests(geography: DataFrame) -> DataFrame:
    """Build the request parameters for each station. The transport layer adds the API key."""
    return geography.select(
        "station_id",
        concat("city_name", lit(","), "country_name").alias("q"),
        *(lit(value).alias(name) for name, value in FIXED_PARAMETERS.items()),
    )


def with_parsed_body(responses: DataFrame, mark_numbers: bool = False) -> DataFrame:
    """Add `document`, the response body parsed with `parse_json_value`."""
    return responses.select(
        "*", parse_json_value(col("body"), mark_numbers).alias("document")
    )


def _classify_outcome(conditions: Column) -> Column:
    return (
        when(col("body").isNull(), "no_answer")
        .when(col("document").isNull(), "not_json")
        .when(conditions.isNull(), "no_conditions")
        .otherwise(OK)
    )


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add `outcome`: ok, no_answer, not_json or no_conditions.

    The outcome depends only on the body, because the service returns errors with HTTP 200 and
    valid conditions with other status codes.
    """
    outcome = _classify_outcome(object_entries(col("document"), CONDITIONS_PATH))
    return with_parsed_body(responses).withColumn("outcome", outcome).drop("document")


def with_echo(responses: DataFrame) -> DataFrame:
    """Add `echo`, the location query string echoed in the response, or null."""
    value = try_variant_get("document", ECHO_PATH, "variant")
    echo = when(json_type(value) == "string", value.cast("string"))
    return with_parsed_body(responses).withColumn("echo", echo).drop("document")


def responses_to_messages(responses: DataFrame, geography: DataFrame) -> DataFrame:
    """Convert each response to a message, or record why it was rejected in `reasons`.

    `message` is the first current condition, preserving unknown keys and the original number
    formatting. The collector's `station_id` and `record_time` overwrite any from the service.
    Also adds `record_time`, `archive_key` and `n_keys`, the number of keys in the message.
    """
    location_cols = ("city_name", "country_name")
    enriched = join_geography_columns(
        responses, geography, *location_cols, how="left", salt_by="fetch_id"
    )
    parsed = with_parsed_body(enriched, mark_numbers=True).withColumns(
        {
            "conditions": object_entries(col("document"), CONDITIONS_PATH),
            "record_time": timestamp_seconds(unix_seconds("fetched_at")),
        }
    )
    key_fields = create_map(
        lit("station_id"),
        col("station_id").cast("variant"),
        lit("record_time"),
        format_time("record_time").cast("variant"),
    )
    non_key_fields = map_filter(
        "conditions", lambda key, _: ~key.isin(*OBSERVATION_KEY)
    )
    reasons = when(
        col("conditions").isNull(), _classify_outcome(col("conditions"))
    ).when(col("city_name").isNull(), "unknown_station")
    is_valid = col("reasons").isNull()
    records = parsed.withColumn("reasons", reasons).withColumn(
        "record", when(is_valid, map_concat(non_key_fields, key_fields))
    )
    object_key = archive_key(*location_cols, "record_time")
    return records.select(
        *responses.columns,
        "record_time",
        when(is_valid, object_key).alias("archive_key"),
        unmark_numbers(to_json("record")).alias("message"),
        when(is_valid, size("record")).alias("n_keys"),
        "reasons",
    )
