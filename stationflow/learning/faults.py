"""Rank station days by how likely they are to have a sensor fault that needs a site visit.

There are no labelled faults, so this uses unsupervised anomaly detection. It first estimates a
baseline per station, since some always lack a sensor or read warm, and then the typical daily
deviation from those baselines across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    median,
    percentile_approx,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stationflow.analytics.maintenance import is_operation_type
from stationflow.functions.clock import (
    HOURS_PER_DAY,
    epoch_day_to_date,
    epoch_hour_to_day,
)
from stationflow.functions.numbers import null_if_implausible
from stationflow.model import NUMERIC_MEASURES
from stationflow.operators.constraints import any_of
from stationflow.operators.geography import join_geography_columns
from stationflow.operators.joins import lookup_join
from stationflow.operators.neighbours import with_city_offsets
from stationflow.operators.partitions import assign_ordered_ids
from stationflow.operators.series import hourly_readings, value_at_hour_offset
from stationflow.quality.readings import FINGERPRINT_COLUMNS, numeric_rules
from stationflow.session import checkpoint

# Minimum standard deviation used to scale each symptom. Most symptoms are exactly 0 on nearly
# all days, so without a floor any non-zero value would score as extreme.
SYMPTOM_FLOORS = {
    "implausible_values": 0.04,
    "blank_values": 0.02,
    "frozen_feed": 0.04,
    "temperature_jump": 2.0,
    "temperature_drift": 0.5,
    "pressure_drift": 1.0,
    "wind_drift": 2.0,
    "rain_drift": 0.5,
    "visibility_drift": 1.0,
    "cloud_drift": 10.0,
    "uv_drift": 0.5,
}

# Logged operation types that are assumed to resolve a fault.
CORRECTIVE_OPERATIONS = ("repair", "maintenance", "calibration", "decommission")

_DRIFT_MEASURES = {
    "temperature_drift": "temp_c",
    "pressure_drift": "pressure",
    "wind_drift": "windspeed_kmph",
    "rain_drift": "precipmm",
    "visibility_drift": "visibility",
    "cloud_drift": "cloud_cover",
    "uv_drift": "uv_index",
}
_ZERO_BASELINE_SYMPTOMS = ("implausible_values", "frozen_feed")

# Converts median absolute deviation (MAD) to standard deviation for normally distributed data.
_SIGMA_PER_MAD = 1.4826


def sensor_fault_scores(
    observations: DataFrame,
    places: DataFrame,
    operations: DataFrame,
    threshold: float = 5.0,
    visit_share: float = 0.05,
) -> DataFrame:
    """Return one row per station and UTC date with a reading, ranked by `fault_score`.

    The score is the Euclidean norm of the symptoms' robust z-scores, and `main_symptom` names the
    largest. `needs_visit` flags days that score at least `threshold`, rank in the top
    `visit_share` of all days, and have no later corrective operation in the log.
    """
    days = checkpoint(
        _subtract_station_baseline(_compute_daily_symptoms(observations, places))
    )
    deviations = checkpoint(_remove_shared_drift(days))
    mads = deviations.agg(
        *(percentile_approx(name, 0.5).alias(name) for name in SYMPTOM_FLOORS)
    )
    z_scores = {
        name: zeroifnull(name) / max(_SIGMA_PER_MAD * (mad or 0), SYMPTOM_FLOORS[name])
        for name, mad in mads.first().asDict().items()
    }
    score = F.round(sqrt(sum(z * z for z in z_scores.values())), 6)
    main_symptom = greatest(
        *(
            struct(z.alias("size"), lit(name).alias("name"))
            for name, z in z_scores.items()
        )
    )
    last_service_dates = (
        operations.filter(is_operation_type(*CORRECTIVE_OPERATIONS))
        .groupBy("station_id")
        .agg(F.max("operation_date").alias("last_remedy"))
    )
    record_date = epoch_day_to_date(col("day"))
    serviced_since = coalesce(col("last_remedy") > record_date, lit(False))
    scored = deviations.join(last_service_dates, "station_id", "left").select(
        "station_id",
        record_date.alias("record_date"),
        "n_hours",
        score.alias("fault_score"),
        when(score > 0, main_symptom["name"]).alias("main_symptom"),
        serviced_since.alias("serviced_since"),
    )
    with_sort_key = scored.withColumn("order", -col("fault_score"))
    sort_columns = ["order", "station_id", "record_date"]
    ranked = assign_ordered_ids(with_sort_key, sort_columns, 1, "fault_rank")
    is_top_ranked = col("fault_rank") - 1 < visit_share * deviations.count()
    needs_visit = (
        is_top_ranked & (col("fault_score") >= threshold) & ~col("serviced_since")
    )
    return ranked.select(
        *scored.columns, needs_visit.alias("needs_visit"), "fault_rank"
    )


def _compute_daily_symptoms(observations: DataFrame, places: DataFrame) -> DataFrame:
    null_rate = sum(isnull(name).cast("int") for name in NUMERIC_MEASURES) / len(
        NUMERIC_MEASURES
    )
    readings = hourly_readings(observations, *NUMERIC_MEASURES).select(
        "station_id",
        "hour",
        when(any_of(numeric_rules().values()), 1).otherwise(0).alias("implausible"),
        null_rate.alias("blank"),
        when(
            ~any_of(map(isnull, FINGERPRINT_COLUMNS)), xxhash64(*FINGERPRINT_COLUMNS)
        ).alias("fingerprint"),
        *(null_if_implausible(name).alias(name) for name in _DRIFT_MEASURES.values()),
    )
    city_readings = checkpoint(join_geography_columns(readings, places, "city_id"))
    with_offsets = with_city_offsets(
        city_readings, city_readings, *_DRIFT_MEASURES.values()
    )
    lag_features = {
        "frozen": col("fingerprint") == value_at_hour_offset("fingerprint", -1),
        "jump": F.abs(col("temp_c") - value_at_hour_offset("temp_c", -1)),
    }
    return (
        with_offsets.withColumns(lag_features)
        .groupBy("station_id", "city_id", epoch_hour_to_day(col("hour")).alias("day"))
        .agg(
            count("*").alias("n_hours"),
            (F.sum("implausible") / HOURS_PER_DAY).alias("implausible_values"),
            avg("blank").alias("blank_values"),
            (count_if("frozen") / HOURS_PER_DAY).alias("frozen_feed"),
            F.max("jump").cast("double").alias("temperature_jump"),
            *(
                avg(f"{measure}_offset").alias(name)
                for name, measure in _DRIFT_MEASURES.items()
            ),
        )
    )


def _subtract_station_baseline(days: DataFrame) -> DataFrame:
    """Subtract the station's median from each symptom that can have a non-zero baseline.

    Drift keeps its sign. Other symptoms are clipped at 0, as low values do not indicate a fault.
    """

    def subtract_median(name: str) -> Column:
        deviation = col(name) - median(name).over(Window.partitionBy("station_id"))
        return deviation if name in _DRIFT_MEASURES else greatest(deviation, lit(0.0))

    baseline_symptoms = [
        name for name in SYMPTOM_FLOORS if name not in _ZERO_BASELINE_SYMPTOMS
    ]
    return days.withColumns({name: subtract_median(name) for name in baseline_symptoms})


def _remove_shared_drift(days: DataFrame) -> DataFrame:
    """Replace each drift with its absolute deviation from the city's median drift that day.

    A drifting station shifts the mean that its neighbours are compared with, so they all appear to
    drift the other way. With only two stations the faulty one is ambiguous, so neither is adjusted.
    """
    join_keys = ["city_id", "day"]
    city_medians = days.groupBy(join_keys).agg(
        *(
            when(count(d) > 2, percentile_approx(d, 0.5)).alias(f"shared_{d}")
            for d in _DRIFT_MEASURES
        )
    )
    residuals = {
        name: F.abs(col(name) - zeroifnull(f"shared_{name}"))
        for name in _DRIFT_MEASURES
    }
    return (
        lookup_join(days, city_medians, join_keys)
        .withColumns(residuals)
        .select(days.columns)
    )
