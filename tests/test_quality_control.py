"""Test the combined quality checks: scan and shuffle cost on mostly valid data, and edge cases."""

from __future__ import annotations

import pytest

from stationflow import plans
from stationflow.quality.control import apply_quality_checks
from stationflow.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    at,
    expected_result,
    count_scanned_and_shuffled_rows,
    collect_sorted_rows,
    write_dataset,
)


def test_valid_readings_are_excluded_from_joins(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    # Synthetic data: station 1 has one spike, and station 2 is stuck for eight hours.
    rows = [
        {
            "id": station * 100 + hour,
            "station_id": station,
            "record_time": at(hour),
            "temp_c": 30 if (station, hour) == (1, 50) else 10,
            "pressure": 1000.0 if station == 2 and hour < 8 else 950.0 + hour,
            "windspeed_kmph": 5.0,
            "winddir_degree": 90,
        }
        for station in range(20)
        for hour in range(100)
    ]
    stations = [(station, "name", station // 5) for station in range(20)]
    data_dir = write_dataset(tmp_path, weather_data=rows, weather_stations=stations)
    dataset, results = Dataset(spark, data_dir), []
    _, shuffled_rows = count_scanned_and_shuffled_rows(
        spark,
        lambda: results.append(
            apply_quality_checks(dataset.observations, dataset.places()).toArrow()
        ),
    )
    assert_same_rows(
        results[0], expected_result(data_dir, "quality_controlled_readings")
    )
    assert set(results[0]["flags"].to_pylist()) == {"", "spike,neighbour", "stuck"}
    assert shuffled_rows < 8 * len(rows)


def make_reading(
    station: int | None, hour: int, temp_c: int | None = 10, **overrides: object
) -> dict:
    """Build a synthetic reading whose measurements are constant unless overridden."""
    key_fields = {
        "id": (station or 0) * 100 + hour,
        "station_id": station,
        "record_time": at(hour),
    }
    measurements = {
        "temp_c": temp_c,
        "pressure": 1000.0,
        "windspeed_kmph": 5.0,
        "winddir_degree": 90,
    }
    return key_fields | measurements | overrides


def test_stuck_and_neighbour_checks_share_one_scan(spark, tmp_path):
    rows = [
        make_reading(n, hour, winddir_degree=hour)
        for n in range(40)
        for hour in range(100)
    ]
    stations = [(station, "name", station // 5) for station in range(40)]
    dataset = Dataset(
        spark, write_dataset(tmp_path, weather_data=rows, weather_stations=stations)
    )
    scanned_rows, _ = count_scanned_and_shuffled_rows(
        spark,
        lambda: apply_quality_checks(dataset.observations, dataset.places()).toArrow(),
    )
    assert round(scanned_rows / len(rows)) == 6


def test_checks_handle_nulls_duplicates_and_unknown_stations(spark, tmp_path):
    rows = [
        *(make_reading(station, hour) for station in (None, 1, 9) for hour in range(6)),
        *(make_reading(2, hour) for hour in (0, 1, 2, 3, 4, 6)),
        *(make_reading(3, hour, pressure=None) for hour in range(6)),
        *(make_reading(4, hour, None) for hour in range(6)),
        *(make_reading(5, hour, 20) for hour in range(5, 12)),
        make_reading(1, 2),
        make_reading(1, 50, record_time=None),
    ]
    stations = [(station, "name", 1) for station in (1, 1, 2, 3, 4, 5)]
    dataset = Dataset(
        spark, write_dataset(tmp_path, weather_data=rows, weather_stations=stations)
    )
    flags = collect_sorted_rows(
        apply_quality_checks(dataset.observations, dataset.places()).select(
            "id", "flags"
        )
    )
    stuck_ids = [*range(1, 6), *range(101, 106), *range(506, 512), *range(901, 906)]
    expected = (
        {row["id"]: "" for row in rows}
        | dict.fromkeys(stuck_ids, "stuck")
        | {505: "neighbour"}
    )
    assert flags == sorted(expected.items())


@pytest.mark.parametrize(("hours", "scans"), [(4000, 2), (90, 3)])
def test_spike_detection_rescans_hot_station_only_for_skewed_time_slices(
    spark, tmp_path, hours, scans
):
    rows = [
        make_reading(1, n % hours, 30 if n % 7 == 0 else 10, id=n) for n in range(4000)
    ]
    data_dir = write_dataset(tmp_path, weather_data=rows)
    results = []
    scanned_rows, _ = count_scanned_and_shuffled_rows(
        spark,
        lambda: results.append(plans.temperature_spikes(spark, data_dir).toArrow()),
    )
    assert_same_rows(results[0], expected_result(data_dir, "temperature_spikes"))
    assert results[0].num_rows and scanned_rows == scans * len(rows)
