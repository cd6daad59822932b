"""Delivery checks for records flowing from the service to the archive, topic and table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count_distinct,
    count_if,
    isnull,
    lit,
    max_by,
    sha2,
    struct,
    unhex,
    when,
)

from stationflow.functions.clock import epoch_hour, epoch_hour_to_timestamp
from stationflow.functions.text import archive_key, fold
from stationflow.model import OBSERVATION_KEY
from stationflow.operators.geography import join_geography_columns
from stationflow.operators.records import parse_keyed_records, with_typed_columns
from stationflow.operators.responses import OK, with_echo, with_outcome

UNKNOWN_COUNTRY = -1


def fetch_failure_report(responses: DataFrame, places: DataFrame) -> DataFrame:
    """Count service calls, retries and failures by type for each country and clock hour."""
    is_failed = col("outcome") != OK
    counts = {
        "n_calls": F.count("*"),
        "n_retries": count_if(col("attempt") > 1),
        "n_failed": count_if(is_failed),
        "n_no_answer": count_if(isnull("body")),
        "n_failed_with_200": count_if(is_failed & (col("http_status") == 200)),
    }
    station_hours = (
        with_outcome(responses)
        .groupBy(
            "station_id",
            epoch_hour_to_timestamp(epoch_hour("fetched_at")).alias("call_hour"),
        )
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    return (
        join_geography_columns(station_hours, places, "country_id", how="left")
        .fillna({"country_id": UNKNOWN_COUNTRY})
        .groupBy("country_id", "call_hour")
        .agg(*(F.sum(name).alias(name) for name in counts))
        .withColumn("failure_rate", col("n_failed") / col("n_calls"))
    )


def misdirected_stations(responses: DataFrame, places: DataFrame) -> DataFrame:
    """Find stations for which the service returned the wrong location, ignoring case and accents."""
    location_counts = (
        with_echo(responses)
        .groupBy("station_id", "echo")
        .agg(
            F.count("*").alias("n"),
            F.max(struct("fetched_at", "fetch_id")).alias("last"),
        )
        .filter(col("echo").isNotNull())
    )
    is_mismatch = col("wrong")
    return (
        join_geography_columns(location_counts, places, "city_name", "country_name")
        .withColumn(
            "wrong", fold("echo") != fold(concat_ws(", ", "city_name", "country_name"))
        )
        .groupBy("station_id")
        .agg(
            F.sum("n").alias("n_echoes"),
            F.sum(when(is_mismatch, col("n"))).alias("n_wrong"),
            max_by("echo", when(is_mismatch, col("last"))).alias("last_wrong_echo"),
        )
        .filter(col("n_wrong") > 0)
    )


def reconcile(
    objects: DataFrame, messages: DataFrame, observations: DataFrame
) -> DataFrame:
    """Count observations per clock hour by their presence in the archive, topic and table."""
    sources = {
        "in_archive": parse_keyed_records(objects, "body"),
        "in_topic": parse_keyed_records(messages, "payload"),
        "in_table": observations,
    }
    labelled = (
        df.select(*OBSERVATION_KEY, lit(name).alias("source"))
        for name, df in sources.items()
    )
    presence_flags = [bool_or(col("source") == name).alias(name) for name in sources]
    n_duplicates = col("n_rows") - sum(col(name).cast("int") for name in sources)
    return (
        reduce(DataFrame.union, labelled)
        .groupBy(*OBSERVATION_KEY)
        .agg(*presence_flags, F.count("*").alias("n_rows"))
        .groupBy(
            epoch_hour_to_timestamp(epoch_hour("record_time")).alias("record_hour"),
            *sources,
        )
        .agg(
            F.count("*").alias("n_observations"),
            F.sum(n_duplicates).alias("n_extra_copies"),
        )
    )


def archive_key_audit(objects: DataFrame, places: DataFrame) -> DataFrame:
    """Find archive keys with conflicting bodies, or a body whose expected key is unknown or differs.

    Bodies are deduplicated by SHA-256 digest to avoid shuffling their text.
    """
    bodies = (
        with_typed_columns(objects, "body", OBSERVATION_KEY)
        .select(
            "object_key", unhex(sha2("body", 256)).alias("digest"), *OBSERVATION_KEY
        )
        .distinct()
    )
    is_resolved = col("record_time").isNotNull() & col("city_name").isNotNull()
    expected_key = archive_key("city_name", "country_name", "record_time")
    return (
        join_geography_columns(bodies, places, "city_name", "country_name", how="left")
        .groupBy("object_key")
        .agg(
            F.count("*").alias("n_bodies"),
            count_distinct(when(is_resolved, col("station_id"))).alias("n_stations"),
            count_if(~is_resolved).alias("n_unplaced"),
            count_if(is_resolved & (col("object_key") != expected_key)).alias(
                "n_misfiled"
            ),
        )
        .filter((col("n_bodies") > 1) | (col("n_unplaced") + col("n_misfiled") > 0))
    )
