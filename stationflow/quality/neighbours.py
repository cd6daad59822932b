"""Validate a station's temperatures against the other stations in the same city."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    covar_pop,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

from stationflow.functions.clock import epoch_hour_to_timestamp
from stationflow.operators.joins import lookup_join
from stationflow.operators.medians import exact_medians
from stationflow.operators.neighbours import (
    CITY_HOUR_KEYS,
    city_temperatures,
    build_temperature_matrix,
    with_city_offsets,
    with_city_size,
)
from stationflow.session import checkpoint

# Sums over a station pair's overlapping hours, where `x` and `y` are the two temperatures.
_PAIR_SUM_COLUMNS = ("n_hours", "x", "y", "xx", "yy", "xy", "distance")
_PAIR_KEYS = ("first", "second", "city_id")

_TILE_HOURS = 4096


def city_neighbour_check(
    observations: DataFrame,
    places: DataFrame,
    max_departure_c: float = 5,
    min_stations: int = 3,
) -> DataFrame:
    """Find hourly temperatures more than `max_departure_c` from their exact city-hour median."""
    return find_city_outliers(
        city_temperatures(observations, places), max_departure_c, min_stations
    )


def find_city_outliers(
    readings: DataFrame, max_departure_c: float = 5, min_stations: int = 3
) -> DataFrame:
    """Run the city neighbour check on precomputed `city_temperatures` output."""
    medians = exact_medians(readings, CITY_HOUR_KEYS, "temp_c").filter(
        col("n") >= min_stations
    )
    return (
        lookup_join(readings, medians, CITY_HOUR_KEYS)
        .select(
            "station_id",
            epoch_hour_to_timestamp(col("hour")).alias("record_hour"),
            "city_id",
            "temp_c",
            col("median").alias("city_median_c"),
            (col("temp_c") - col("median")).alias("departure_c"),
            col("n").alias("n_stations"),
        )
        .filter(F.abs("departure_c") > max_departure_c)
    )


def filter_outlier_candidate_hours(
    readings: DataFrame,
    max_departure_c: float = 5,
    min_stations: int = 3,
    also: Column | bool = False,
) -> DataFrame:
    """Keep whole city-hours where `find_city_outliers` could find an outlier, plus rows matching `also`.

    A temperature's distance from the median cannot exceed the hour's range (max - min). This also
    holds for any subset of an hour, so rows kept for `also` introduce no outliers. Skew is limited:
    an hour has one reading per station regardless of polling rate, and a large city's hours are
    spread across many tasks.
    """
    window = Window.partitionBy(CITY_HOUR_KEYS)
    temp_range = F.max("temp_c").over(window).cast("double") - F.min("temp_c").over(
        window
    )
    is_candidate = (temp_range > max_departure_c) & (
        count("city_id").over(window) >= min_stations
    )
    flagged = readings.withColumn("_disputed", is_candidate)
    return flagged.filter(col("_disputed") | also).drop("_disputed")


def city_agreement(observations: DataFrame, places: DataFrame) -> DataFrame:
    """Compare each station's temperatures with the mean of the other stations in its city.

    This detects anomalous stations, returns one row per station and scales linearly with the
    number of readings. The correlation is null if either series is constant.
    """
    readings = checkpoint(city_temperatures(observations, places))
    offset = col("temp_c_offset")
    peer_mean = col("temp_c") - offset
    has_variance = (F.min("temp_c") < F.max("temp_c")) & (
        F.max(peer_mean) - F.min(peer_mean) > 1e-9
    )
    stddev_product = stddev_pop("temp_c") * stddev_pop(peer_mean)
    return (
        with_city_offsets(readings, readings, "temp_c")
        .filter(offset.isNotNull())
        .groupBy("station_id", "city_id")
        .agg(
            count("*").alias("n_hours"),
            when(has_variance, covar_pop("temp_c", peer_mean) / stddev_product).alias(
                "correlation"
            ),
            avg(offset).alias("mean_offset_c"),
            avg(F.abs(offset)).alias("mean_abs_offset_c"),
        )
    )


def neighbour_correlation(
    observations: DataFrame,
    places: DataFrame,
    min_hours: int = 48,
    block_size: int = 256,
) -> DataFrame:
    """Correlate the temperatures of each station pair in a city over their overlapping hours.

    A city's stations are hashed into blocks of at most about `block_size`, and each task compares
    two blocks over half a year using matrix products. No task holds an entire large city or a long
    history, and readings are never self-joined. The output is still quadratic in city size, so
    prefer `city_agreement` for very large cities.
    """
    # The square root also splits mid-sized cities, which would fit in one task but cause stragglers.
    n_blocks = ceil(
        greatest(col("city_size") / block_size, sqrt(col("city_size") / 16))
    )
    station_blocks = with_city_size(places).withColumns(
        {"n_blocks": n_blocks, "block": pmod(xxhash64("station_id"), n_blocks)}
    )
    tiles = (
        city_temperatures(observations, station_blocks, "n_blocks", "block")
        .withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
        .select(
            "city_id",
            least("block", "other").alias("left"),
            greatest("block", "other").alias("right"),
            floor(col("hour") / _TILE_HOURS).alias("period"),
            (col("block") <= col("other")).alias("on_left"),
            "station_id",
            "hour",
            "temp_c",
        )
    )

    def compute_tile_sums(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        city_id, left, right, _ = (part.as_py() for part in key)
        return _compare_blocks(tile, city_id, left == right)

    schema = ", ".join(f"{name} bigint" for name in (*_PAIR_KEYS, *_PAIR_SUM_COLUMNS))
    partial_sums = tiles.groupBy("city_id", "left", "right", "period").applyInArrow(
        compute_tile_sums, schema
    )
    # Integer arithmetic keeps these sums exact, so a constant series has a variance of exactly 0.
    sums = partial_sums.groupBy(*_PAIR_KEYS).agg(
        *(F.sum(n).cast("decimal(18)").alias(n) for n in _PAIR_SUM_COLUMNS)
    )
    scaled_cov, scaled_var_x, scaled_var_y = (
        expr(f"double(n_hours * {a}{b} - {a} * {b})") for a, b in ("xy", "xx", "yy")
    )
    return sums.filter(col("n_hours") >= min_hours).select(
        least("first", "second").alias("station_a"),
        greatest("first", "second").alias("station_b"),
        "city_id",
        col("n_hours").cast("bigint"),
        try_divide(scaled_cov, sqrt(scaled_var_x * scaled_var_y)).alias("correlation"),
        expr("double(distance) / double(n_hours)").alias("mean_abs_diff_c"),
    )


def _compare_blocks(tile: pa.Table, city_id: int, is_same_block: bool) -> pa.Table:
    """Compute the pairwise sums between the stations in a tile's left and right blocks."""
    stations, present, values = build_temperature_matrix(tile)
    left_mask = np.isin(
        stations, tile["station_id"].filter(tile["on_left"]).unique().to_numpy()
    )
    right_mask = left_mask if is_same_block else ~left_mask

    def pairwise_dot(left_matrix: np.ndarray, right_matrix: np.ndarray) -> np.ndarray:
        return left_matrix[left_mask] @ right_matrix[right_mask].T

    n_hours = pairwise_dot(present, present)
    distance = np.zeros_like(n_hours)
    right_values = values[right_mask]
    right_present = present[right_mask]
    for index, (left_values, left_present) in enumerate(
        zip(values[left_mask], present[left_mask])
    ):
        distance[index] = (
            np.abs(right_values - left_values) * right_present
        ) @ left_present

    first, second = np.meshgrid(
        stations[left_mask], stations[right_mask], indexing="ij"
    )
    pair_mask = (n_hours > 0) & ((first < second) | (not is_same_block))
    matrices = {
        "first": first,
        "second": second,
        "city_id": np.full_like(first, city_id),
        "n_hours": n_hours,
        "x": pairwise_dot(values, present),
        "y": pairwise_dot(present, values),
        "xx": pairwise_dot(values**2, present),
        "yy": pairwise_dot(present, values**2),
        "xy": pairwise_dot(values, values),
        "distance": distance,
    }
    return pa.table(
        {name: matrix[pair_mask].astype(np.int64) for name, matrix in matrices.items()}
    )
