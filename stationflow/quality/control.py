"""Quality control for hourly readings: null out values that fail a check and flag the reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from stationflow.functions.clock import epoch_hour, epoch_hour_to_timestamp
from stationflow.functions.numbers import is_plausible
from stationflow.model import COLUMN_TYPES, PLAUSIBLE_RANGES
from stationflow.operators.constraints import any_of, reasons
from stationflow.operators.geography import join_geography_columns
from stationflow.operators.joins import guard_broadcast
from stationflow.operators.series import hourly_readings, with_run_id
from stationflow.operators.sieve import flag_candidates
from stationflow.quality.neighbours import (
    find_city_outliers,
    filter_outlier_candidate_hours,
)
from stationflow.quality.readings import FINGERPRINT_COLUMNS, temperature_spikes
from stationflow.session import materialize

_MEASURES_SCHEMA = ", ".join(
    f"{name} {COLUMN_TYPES[name]}" for name in PLAUSIBLE_RANGES
)
CHECKED_SCHEMA = f"station_id bigint, record_hour timestamp, id bigint, {_MEASURES_SCHEMA}, flags string"

_STATION_HOUR_KEYS = ["station_id", "hour"]


def apply_quality_checks(
    observations: DataFrame, places: DataFrame, stuck_hours: int = 6
) -> DataFrame:
    """Return every hourly reading with a `flags` column listing the checks it fails.

    All checks run on the stored values. `range` nulls the implausible measure. `spike` and
    `neighbour` null the temperature. `stuck` nulls every measure, starting from the second hour
    of a run of at least `stuck_hours`.

    Each check shuffles only the columns it needs, and only candidate readings are joined to the
    check results. The stuck and neighbour checks share a single pass over the readings.
    """
    readings = materialize(hourly_readings(observations, "id", *PLAUSIBLE_RANGES))
    spikes = temperature_spikes(observations).select("id", lit(True).alias("spike"))
    spikes = materialize(spikes)
    with_city = join_geography_columns(
        _flag_stuck_readings(readings, stuck_hours), places, "city_id", how="left"
    )
    candidates = materialize(
        filter_outlier_candidate_hours(with_city, also=col("stuck"))
    )
    outliers = find_city_outliers(candidates).select(
        "station_id",
        epoch_hour("record_hour").alias("hour"),
        lit(True).alias("neighbour"),
    )
    outliers = materialize(outliers)
    stuck = materialize(
        candidates.filter("stuck").select(*_STATION_HOUR_KEYS, "stuck").distinct()
    )

    failed_keys = outliers.select(_STATION_HOUR_KEYS).union(
        stuck.select(_STATION_HOUR_KEYS)
    )
    flagged = flag_candidates(readings, spikes, ["id"], "_by_id")
    flagged = flag_candidates(flagged, failed_keys, _STATION_HOUR_KEYS, "_by_hour")
    is_candidate = col("_by_id") | col("_by_hour")
    # A struct key makes the join null-safe, matching how runs group null station IDs.
    join_key = struct(*_STATION_HOUR_KEYS).alias("_slot")
    checked = (
        flagged.filter(is_candidate)
        .join(guard_broadcast(spikes), "id", "left")
        .join(guard_broadcast(outliers), _STATION_HOUR_KEYS, "left")
        .select("*", join_key)
        .join(guard_broadcast(stuck).select(join_key, "stuck"), "_slot", "left")
        .unionByName(flagged.filter(~is_candidate), allowMissingColumns=True)
        .fillna({"spike": False, "neighbour": False, "stuck": False})
    )
    failed = {"range": any_of(~is_plausible(name) for name in PLAUSIBLE_RANGES)}
    failed |= {name: col(name) for name in ("spike", "neighbour", "stuck")}
    validity = {
        name: is_plausible(name) & ~failed["stuck"] for name in PLAUSIBLE_RANGES
    }
    validity["temp_c"] &= ~failed["spike"] & ~failed["neighbour"]
    return checked.select(
        "station_id",
        epoch_hour_to_timestamp(col("hour")).alias("record_hour"),
        "id",
        *(when(is_valid, col(name)).alias(name) for name, is_valid in validity.items()),
        coalesce(reasons(failed), lit("")).alias("flags"),
    )


def _flag_stuck_readings(readings: DataFrame, min_hours: int) -> DataFrame:
    """Return hourly temperatures, flagged `stuck` after the first hour of each long constant run."""
    run_keys = ["station_id", *FINGERPRINT_COLUMNS]
    runs = with_run_id(readings.dropna(subset="temp_c"), run_keys, "hour")
    # Reuse the window ordering that assigned the run IDs to avoid a second sort.
    window = Window.partitionBy(*run_keys).orderBy("hour")
    lookahead = max(min_hours - 1, 1)
    spans = runs.withColumn("lasts", lead("run", lookahead).over(window) == col("run"))
    in_long_run = bool_or("lasts").over(window.rowsBetween(-lookahead, -1))
    is_stuck = in_long_run & ~any_of(map(isnull, FINGERPRINT_COLUMNS))
    return spans.select(*_STATION_HOUR_KEYS, "temp_c", is_stuck.alias("stuck"))
