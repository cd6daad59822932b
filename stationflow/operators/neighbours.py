"""Compare a station's readings with those of other stations in the same city."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from stationflow.operators.geography import join_geography_columns
from stationflow.operators.joins import lookup_join
from stationflow.operators.series import hourly_temperatures

CITY_HOUR_KEYS = ["city_id", "hour"]


def city_temperatures(
    observations: DataFrame, geography: DataFrame, *columns: str
) -> DataFrame:
    """Return hourly temperatures of known stations, with `city_id` and geography `columns`."""
    return join_geography_columns(
        hourly_temperatures(observations), geography, "city_id", *columns
    )


def with_city_size(geography: DataFrame) -> DataFrame:
    """Add `city_size`, the city's station count, dropping stations in single-station cities."""
    sizes = geography.groupBy("city_id").agg(count("*").alias("city_size"))
    return lookup_join(geography, sizes.filter(col("city_size") > 1), ["city_id"])


def with_city_offsets(
    readings: DataFrame, all_readings: DataFrame, *measures: str
) -> DataFrame:
    """Add `<measure>_offset`: the value minus the leave-one-out mean for its city and hour.

    `readings` must be a subset of `all_readings`. Deriving the mean from the hourly sum and count
    avoids a pairwise self-join. The offset is null if the value is null or there is no other value.
    """
    aggregates, offsets = [], []
    for name in measures:
        aggregates += [
            F.sum(name).alias(f"_{name}_sum"),
            count(name).alias(f"_{name}_count"),
        ]
        peer_mean = try_divide(
            col(f"_{name}_sum") - col(name), col(f"_{name}_count") - 1
        )
        offsets.append((col(name) - peer_mean).alias(f"{name}_offset"))
    totals = all_readings.groupBy(CITY_HOUR_KEYS).agg(*aggregates)
    return lookup_join(readings, totals, CITY_HOUR_KEYS, "left").select(
        *readings.columns, *offsets
    )


def build_temperature_matrix(
    readings: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pivot readings into matrices with one row per station and one column per hour.

    Returns the sorted station ids, a mask that is 1 where a reading exists, and a temperature
    matrix with missing readings filled with 0.
    """
    stations, row_idx = np.unique(
        readings["station_id"].to_numpy(), return_inverse=True
    )
    hours, col_idx = np.unique(readings["hour"].to_numpy(), return_inverse=True)
    present, values = np.zeros((2, len(stations), len(hours)))
    present[row_idx, col_idx] = 1
    values[row_idx, col_idx] = readings["temp_c"].to_numpy()
    return stations, present, values
