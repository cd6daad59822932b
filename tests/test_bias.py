"""Tests for the shuffle cost of the bias solver's iterations."""

from __future__ import annotations

import pytest

from stationflow.learning.bias import estimate_station_bias
from tests.support import (
    at,
    make_df,
    count_scanned_and_shuffled_rows,
    collect_sorted_rows,
)


def test_solver_shuffles_daily_rows_instead_of_readings(spark):
    # Each station has a bias equal to its ID and is missing a different subset of hours.
    rows = [
        (station * 1000 + hour, station, at(hour), hour % 11 + station)
        for station in range(5)
        for hour in range(480)
        if hour % (station + 2)
    ]
    observations_df = make_df(spark, "weather_data", rows)
    places_df = make_df(
        spark, "station_id bigint, city_id bigint", [(n, 1) for n in range(5)]
    )
    biases = []
    _, shuffled = count_scanned_and_shuffled_rows(
        spark,
        lambda: biases.extend(
            collect_sorted_rows(estimate_station_bias(observations_df, places_df))
        ),
    )
    assert [bias for *_, bias in biases] == pytest.approx([-2, -1, 0, 1, 2], abs=1e-6)
    assert shuffled < 4 * len(rows)
