"""Quality reports for topic messages: schema drift, cast loss, latency, staleness and rejections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    inline,
    isnull,
    lit,
    pmod,
    posexplode_outer,
    split,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from stationflow.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_hour,
    epoch_hour_to_timestamp,
    utc_date,
)
from stationflow.functions.documents import json_type, object_entries, parse_json_value
from stationflow.functions.numbers import has_fraction, not_finite
from stationflow.model import (
    COLUMN_TYPES,
    NUMERIC_MEASURES,
    RECORD_FIELDS,
    RECORD_KEY_BY_COLUMN,
    OBSERVATION_KEY,
)
from stationflow.operators.constraints import check_records
from stationflow.operators.medians import exact_medians
from stationflow.operators.partitions import with_preceding_max
from stationflow.operators.records import parse_keyed_records, with_typed_columns
from stationflow.session import checkpoint

_CAST_OUTCOMES = ("absent", "unreadable", "cut", "not_finite", "intact")
_TIME_12H_PATTERN = r"\A(0[1-9]|1[0-2]):[0-5]\d [AP]M\z"


def schema_drift(messages: DataFrame) -> DataFrame:
    """List each top-level message key and JSON type, and whether the record schema declares the key."""
    document = parse_json_value(col("payload").cast("string")).alias("document")
    return (
        messages.select("published_at", document)
        .select(
            "published_at",
            explode(object_entries(col("document"))).alias("field_name", "value"),
        )
        .groupBy("field_name", json_type(col("value")).alias("json_type"))
        .agg(
            col("field_name").isin(*RECORD_FIELDS).alias("declared"),
            count("*").alias("n_messages"),
            F.min("published_at").alias("first_seen"),
            F.max("published_at").alias("last_seen"),
        )
    )


def cast_loss_report(messages: DataFrame) -> DataFrame:
    """Count cast outcomes per UTC date and numeric column."""
    outcomes = [
        struct(
            lit(name).alias("column_name"), _classify_cast_outcome(name).alias("fate")
        )
        for name in NUMERIC_MEASURES
    ]
    return (
        with_typed_columns(messages, "payload", ["record_time", *NUMERIC_MEASURES])
        .filter(col("record_time").isNotNull())
        .select(utc_date("record_time").alias("record_date"), inline(array(outcomes)))
        .groupBy("record_date", "column_name")
        .agg(
            *(
                count_if(col("fate") == outcome).alias(f"n_{outcome}")
                for outcome in _CAST_OUTCOMES
            )
        )
    )


def _classify_cast_outcome(measure: str) -> Column:
    raw_value = col("record")[RECORD_KEY_BY_COLUMN[measure]]
    cast_value = col(measure)
    outcome = when(raw_value.isNull(), "absent").when(cast_value.isNull(), "unreadable")
    if COLUMN_TYPES[measure] == "float":
        return outcome.when(not_finite(cast_value), "not_finite").otherwise("intact")
    return outcome.when(has_fraction(raw_value), "cut").otherwise("intact")


def late_message_report(
    messages: DataFrame, late_after_s: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Report each station's delay from record time to publication, and its out-of-order messages.

    A message is out of order if the same station previously published one with a later record time.
    """
    order_by = ["published_at", "msg_offset"]
    delay = unix_seconds("published_at") - unix_seconds("record_time")
    delays = checkpoint(
        parse_keyed_records(messages, "payload").select(
            *OBSERVATION_KEY, *order_by, delay.alias("delay")
        )
    )
    counts = (
        with_preceding_max(
            delays, ["station_id"], order_by, "record_time", "newest_before"
        )
        .groupBy("station_id")
        .agg(
            count("*").alias("n_messages"),
            count_if(col("delay") < 0).alias("n_ahead"),
            count_if(col("delay") > late_after_s).alias("n_late"),
            count_if(col("record_time") < col("newest_before")).alias("n_out_of_order"),
            F.max("delay").alias("max_delay_s"),
        )
    )
    return counts.join(
        exact_medians(delays, ["station_id"], "delay"), "station_id"
    ).select(
        "station_id",
        "n_messages",
        "n_ahead",
        "n_late",
        "n_out_of_order",
        col("median").alias("median_delay_s"),
        "max_delay_s",
    )


def observation_staleness(messages: DataFrame, stale_after_min: int = 120) -> DataFrame:
    """Report the age of each station's observations at the time the collector timestamped them.

    The service provides only a time of day, so ages wrap at midnight and are always under 24 hours.
    """
    time_text = col("record.observation_time")
    hour, minute = (time_text.substr(start, 2).try_cast("int") for start in (1, 4))
    hour = hour % 12 + when(time_text.endswith("PM"), 12).otherwise(0)
    observed_s = when(
        time_text.rlike(_TIME_12H_PATTERN), hour * SECONDS_PER_HOUR + minute * 60
    )
    age = floor(pmod(unix_seconds("record_time") - observed_s, SECONDS_PER_DAY) / 60)
    return (
        parse_keyed_records(messages, "payload", ["observation_time"])
        .select("station_id", age.cast("int").alias("age"))
        .groupBy("station_id")
        .agg(
            count("age").alias("n_valid"),
            count_if(isnull("age")).alias("n_invalid"),
            count_if(col("age") > stale_after_min).alias("n_stale"),
            avg("age").alias("mean_age_min"),
            F.max("age").alias("max_age_min"),
        )
    )


def rejection_rates(messages: DataFrame, stations: DataFrame) -> DataFrame:
    """Count messages rejected by the load, and the stations affected, per publish hour and reason.

    Many rejections from one station suggest it is misconfigured; rejections across many stations
    suggest a change in the service. A message with several reasons is counted under each.
    `share` is relative to all messages published in that hour.
    """
    reason_counts = (
        check_records(messages, stations)
        .groupBy(
            epoch_hour_to_timestamp(epoch_hour("published_at")).alias("hour"),
            "reasons",
            "station_id",
        )
        .count()
        .select(
            "*", posexplode_outer(split("reasons", ",")).alias("position", "reason")
        )
    )
    deduplicated_count = when(zeroifnull("position") == 0, col("count"))
    return (
        reason_counts.groupBy(col("hour").alias("publish_hour"), "reason")
        .agg(
            F.sum("count").alias("n_messages"),
            count_distinct("station_id").alias("n_stations"),
            F.sum(deduplicated_count).alias("n_first"),
        )
        .withColumn("total", F.sum("n_first").over(Window.partitionBy("publish_hour")))
        .withColumn("share", col("n_messages") / col("total"))
        .filter(col("reason").isNotNull())
        .drop("n_first", "total")
    )
