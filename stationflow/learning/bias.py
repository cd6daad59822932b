"""Estimate each station's constant temperature bias relative to the other stations in its city.

A reading is modelled as a city-hour fixed effect plus its station's bias. The least-squares fixed
effect is the mean of the hour's bias-corrected readings, leaving one linear equation per station:
summed over its hours, its bias minus the mean bias equals its reading minus the mean reading.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bit_or,
    call_function,
    col,
    count,
    explode,
    expr,
    getbit,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from stationflow.functions.clock import HOURS_PER_DAY, epoch_hour_to_day, hour_of_day
from stationflow.functions.numbers import is_plausible
from stationflow.operators.components import find_connected_components
from stationflow.operators.joins import lookup_join
from stationflow.operators.neighbours import CITY_HOUR_KEYS, city_temperatures
from stationflow.session import materialize

# A city has converged when no station's preconditioned residual exceeds this in magnitude.
_TOLERANCE_C = 1e-9

_CITY_DAY_KEYS = ["city_id", "day"]


def estimate_station_bias(observations: DataFrame, places: DataFrame) -> DataFrame:
    """Estimate least-squares biases that sum to 0 in each group of stations linked by shared hours.

    All cities are solved in parallel by conjugate gradients, with readings partitioned by city and
    day. Stations that mostly report in the same hours converge in a few iterations regardless of
    their number; a chain of overlaps takes about one iteration per station. Iterations only need
    to know when each station reported, so they use one bitmask of hours per station and day.
    """
    readings = city_temperatures(observations, places).filter(is_plausible("temp_c"))
    city_hour = Window.partitionBy(CITY_HOUR_KEYS)
    hourly_stats = {
        "n": count("*").over(city_hour),
        "mean": avg("temp_c").over(city_hour),
    }
    hour_bit = call_function("shiftleft", lit(1), hour_of_day(col("hour")).cast("int"))
    station_days = materialize(
        readings.withColumns(hourly_stats)
        .filter(col("n") > 1)
        .groupBy("station_id", "city_id", epoch_hour_to_day(col("hour")).alias("day"))
        .agg(
            bit_or(hour_bit).alias("hours"),
            count("hour").alias("n_hours"),
            F.sum(1 - 1 / col("n")).alias("diagonal"),
            F.sum(col("temp_c") - col("mean")).alias("residual"),
        )
    )
    totals = (F.sum(name).alias(name) for name in ("n_hours", "diagonal", "residual"))
    stations = materialize(station_days.groupBy("station_id", "city_id").agg(*totals))
    # A station duplicated in `places` counts once per row in the means above, so repeat its mask.
    repeated_masks = (
        "explode(array_repeat(hours, int(n_hours div bit_count(hours)))) AS hours"
    )
    hour_masks = station_days.selectExpr("station_id", "city_id", "day", repeated_masks)

    zeros = dict.fromkeys(("bias", "direction", "effect", "last_energy"), lit(0.0))
    state = stations.drop("n_hours").withColumns(zeros)
    while not state.filter(
        F.abs("residual") > _TOLERANCE_C * col("diagonal")
    ).isEmpty():
        state = materialize(_conjugate_gradient_step(state, hour_masks.drop("city_id")))

    grouped = state.join(_find_station_groups(hour_masks), "station_id")
    group_means = grouped.groupBy("group_id").agg(avg("bias").alias("centre"))
    return (
        lookup_join(grouped, group_means, ["group_id"])
        .join(stations.select("station_id", "n_hours"), "station_id")
        .select(
            "station_id", "city_id", "n_hours", expr("bias - centre").alias("bias_c")
        )
    )


def _find_station_groups(hour_masks: DataFrame) -> DataFrame:
    """Assign a `group_id` to each connected component of stations that share city hours.

    Each station is linked to the lowest `station_id` that reported in the same city and hour.
    """
    flags = (getbit("hours", lit(hour)) == 1 for hour in range(HOURS_PER_DAY))
    city_day = Window.partitionBy(_CITY_DAY_KEYS)
    min_ids = (when(f, F.min(when(f, col("station_id"))).over(city_day)) for f in flags)
    edges = (
        hour_masks.dropna(subset="city_id")
        .select("station_id", array(*min_ids).alias("anchors"))
        .select("station_id", explode(array_distinct("anchors")).alias("anchor"))
        .dropna(subset="anchor")
    )
    return find_connected_components(edges.distinct(), "station_id", ["anchor"])


def _sum_daily_deviations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the deviations of `correction` from its city-hour mean for each station and day.

    All rows for a given city and day must be in the same partition.
    """
    batch_list = list(batches)
    if not batch_list:
        return
    rows = pa.Table.from_batches(batch_list)
    city, day = (
        pc.index_in(rows[key], pc.unique(rows[key])).to_numpy()
        for key in _CITY_DAY_KEYS
    )
    _, group = np.unique(city.astype(np.int64) << 32 | day, return_inverse=True)
    hours = rows["hours"].to_numpy()
    correction = rows["correction"].to_numpy()
    deviation_sums = np.zeros(len(rows))
    for hour in range(HOURS_PER_DAY):
        mask = hours >> hour & 1
        means = np.bincount(group, mask * correction) / np.maximum(
            np.bincount(group, mask), 1
        )
        deviation_sums += mask * (correction - means[group])
    yield from pa.table(
        {"station_id": rows["station_id"], "pull": deviation_sums}
    ).to_batches()


def _conjugate_gradient_step(state: DataFrame, hour_masks: DataFrame) -> DataFrame:
    """Run one Jacobi-preconditioned conjugate gradient iteration for every unconverged city.

    With system matrix A, `effect` is `A @ direction` and `pull` is `A @ correction`.
    """
    state = state.withColumn("correction", expr("residual / diagonal"))
    matvec = (
        state.join(hour_masks, "station_id")
        .select("station_id", *_CITY_DAY_KEYS, "hours", "correction")
        .repartition(*_CITY_DAY_KEYS)
        .mapInArrow(_sum_daily_deviations, "station_id bigint, pull double")
        .groupBy("station_id")
        .agg(F.sum("pull").alias("pull"))
    )
    state_with_matvec = materialize(state.join(matvec, "station_id"))
    city_stats = state_with_matvec.groupBy("city_id").agg(
        (F.max(F.abs("correction")) > _TOLERANCE_C / 2).alias("unsolved"),
        expr("sum(residual * correction) AS energy"),
        expr("sum(correction * pull) AS new"),
        expr("sum(correction * effect) AS mixed"),
        expr("sum(direction * effect) AS old"),
    )
    beta = zeroifnull(try_divide("energy", "last_energy"))
    curvature = col("new") + beta * (2 * col("mixed") + beta * col("old"))
    alpha = when(col("unsolved"), col("energy") / curvature).otherwise(0.0)
    direction = col("correction") + beta * col("direction")
    direction_matvec = col("pull") + beta * col("effect")
    return lookup_join(state_with_matvec, city_stats, ["city_id"]).select(
        "station_id",
        "city_id",
        "diagonal",
        (col("residual") - alpha * direction_matvec).alias("residual"),
        (col("bias") + alpha * direction).alias("bias"),
        direction.alias("direction"),
        direction_matvec.alias("effect"),
        col("energy").alias("last_energy"),
    )
