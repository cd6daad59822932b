"""Compare the forecast in each response with the temperature observed later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    flatten,
    lit,
    posexplode,
    struct,
    transform,
    try_variant_get,
    unix_date,
    when,
)

from stationflow.functions.clock import (
    HOURS_PER_DAY,
    epoch_hour,
    epoch_hour_to_timestamp,
    parse_date,
)
from stationflow.functions.documents import unmark_numbers, object_entries
from stationflow.functions.numbers import to_integer
from stationflow.operators.responses import CONDITIONS_PATH, with_parsed_body


def forecast_errors(responses: DataFrame) -> DataFrame:
    """Compare each station-hour's latest prior forecast with its first observed temperature.

    Each usable response is parsed once into its observation and forecast steps. A single
    aggregation then selects from both, which avoids a join.
    """
    document = col("document")
    fetched_at = col("fetched_at")

    def build_entry(hour: Column, temperature: Column, is_forecast: bool) -> Column:
        return struct(
            epoch_hour_to_timestamp(hour).alias("valid_hour"),
            to_integer(temperature, "smallint").alias("temp_c"),
            lit(is_forecast).alias("is_forecast"),
        )

    def parse_day(day: Column) -> Column:
        midnight = (
            unix_date(parse_date(_extract_text(day, "$.day"))).cast("bigint")
            * HOURS_PER_DAY
        )

        def parse_step(step: Column) -> Column:
            hour = to_integer(_extract_text(step, "$.hour"), "smallint")
            valid_hour = when(hour.between(0, HOURS_PER_DAY - 1), midnight + hour)
            return build_entry(valid_hour, _extract_text(step, "$.tempC"), True)

        return transform(_extract_array(day, "$.steps"), parse_step)

    observation = build_entry(
        epoch_hour(fetched_at),
        _extract_text(document, f"{CONDITIONS_PATH}.temp_C"),
        False,
    )
    forecasts = flatten(
        transform(_extract_array(document, "$.data.outlook"), parse_day)
    )
    entries = posexplode(array_append(forecasts, observation)).alias("place", "entry")
    sort_key = struct("fetched_at", "fetch_id", "place", "temp_c")
    is_prior_forecast = col("is_forecast") & (col("valid_hour") > fetched_at)
    return (
        with_parsed_body(responses, mark_numbers=True)
        .filter(object_entries(document, CONDITIONS_PATH).isNotNull())
        .select("station_id", "fetched_at", "fetch_id", entries)
        .select("*", "entry.*")
        .dropna(subset=["valid_hour", "temp_c"])
        .groupBy("station_id", "valid_hour")
        .agg(
            F.max(when(is_prior_forecast, sort_key)).alias("said"),
            F.min(when(~col("is_forecast"), sort_key)).alias("seen"),
        )
        .filter(col("said").isNotNull())
        .selectExpr(
            "station_id",
            "valid_hour",
            "said.fetched_at AS issued_at",
            "said.temp_c AS forecast_c",
            "seen.temp_c AS observed_c",
            "int(said.temp_c) - seen.temp_c AS error_c",
        )
    )


def _extract_text(value: Column, path: str) -> Column:
    return unmark_numbers(try_variant_get(value, path, "string"))


def _extract_array(value: Column, path: str) -> Column:
    return coalesce(try_variant_get(value, path, "array<variant>"), array())
