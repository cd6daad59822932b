"""Model tests on synthetic data with known results, plus checks for data leakage."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from stationflow.functions.clock import timestamp_literal
from stationflow.learning.bias import estimate_station_bias
from stationflow.learning.clusters import with_clusters
from stationflow.learning.daily_cycle import fit_daily_cycle
from stationflow.learning.faults import sensor_fault_scores
from stationflow.learning.forecasts import rain_nowcast, temperature_forecast
from stationflow.learning.icons import predict_icons
from stationflow.sources.dataset import Dataset
from tests import model_checks
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    to_normalized_arrow,
    collect_sorted_rows,
    get_sample_dir,
    write_dataset,
)

SPLIT_AT = datetime(2024, 3, 2)


@pytest.fixture
def observations(spark):
    return Dataset(spark, get_sample_dir("sf0.001")).observations


def test_station_bias_for_city_with_1000_stations(spark):
    rng = random.Random(3)
    readings = [
        (station * 100 + hour, station, at(hour), station % 5 + hour % 7)
        for station in range(1000)
        for hour in rng.sample(range(48), 30)
    ]
    places_df = spark.range(1000).selectExpr("id AS station_id", "1L AS city_id")
    biases_df = estimate_station_bias(
        make_df(spark, "weather_data", readings), places_df
    )
    expected = [(n, 1, 30, pytest.approx(n % 5 - 2, abs=1e-6)) for n in range(1000)]
    assert sorted(map(tuple, biases_df.collect())) == expected


def test_station_bias_for_chained_and_disconnected_stations(spark, tmp_path):
    rng = random.Random(5)
    chained_hours = {
        station: range(3 * station, 3 * station + 4) for station in range(1, 6)
    }
    disconnected_hours = {6: range(50, 60), 7: range(55, 58), 8: range(90, 95)}
    small_city_hours = {9: range(10), 10: range(5, 20)}
    readings = [
        (station, at(hour), station % 4 + hour % 7 + rng.choice([-1, 0, 1]))
        for station, hours in (
            chained_hours | disconnected_hours | small_city_hours
        ).items()
        for hour in hours
    ]
    data_dir = write_dataset(
        tmp_path,
        weather_data=[(row_id, *row) for row_id, row in enumerate(readings)],
        weather_stations=[
            (s, "Mast", 2 if s in small_city_hours else 1) for s in range(1, 11)
        ],
    )
    dataset = Dataset(spark, data_dir)
    biases = to_normalized_arrow(
        estimate_station_bias(dataset.observations, dataset.places())
    )
    assert biases.num_rows == 9
    model_checks.check_biases(biases, data_dir)


def test_daily_cycle_fits_constant_temperature_exactly(spark):
    hours = {1: range(48), 2: range(11)}
    rows = [
        (100 * station + h, station, at(h), 57)
        for station in hours
        for h in hours[station]
    ]
    [fit] = collect_sorted_rows(fit_daily_cycle(make_df(spark, "weather_data", rows)))
    assert fit == pytest.approx((1, 48, 57, 0, 0, 0, 0), abs=1e-9)


@pytest.mark.parametrize(
    "points",
    [
        [(1.0, 1.0)] * 3,
        [(0.0, 1.0)] * 9 + [(1.0, 1.0), (5.0, 1.0)],
        [(0.0, 0.0)] * 40 + [(float(n), n % 2.0) for n in range(1, 6)],
        [(math.sin(n * n), math.cos(n) ** 3) for n in range(7)],
        [(n % 5 * 10 + math.sin(n), n % 5 % 2 * 10 + math.cos(n)) for n in range(200)],
    ],
    ids=["one_point", "three_points", "one_crowd", "seven_points", "five_clouds"],
)
def test_clustering_handles_edge_cases(spark, points):
    result_df = with_clusters(
        make_df(spark, "x double, y double", points), ["x", "y"], 5
    )
    labelled_points = np.array(collect_sorted_rows(result_df))
    assert len(labelled_points) == len(points)
    model_checks.assert_good_clusters(
        labelled_points[:, :2], labelled_points[:, 2].astype(int), 5
    )


@pytest.mark.parametrize(
    ("forecast", "prediction"),
    [(temperature_forecast, "predicted_c"), (rain_nowcast, "probability")],
)
def test_forecasts_ignore_data_after_issue_hour(observations, forecast, prediction):
    is_future = col("record_time") >= timestamp_literal(SPLIT_AT + timedelta(hours=1))
    perturbed_df = observations.withColumns(
        {
            name: when(is_future, col(name) + lit(5).cast("tinyint")).otherwise(
                col(name)
            )
            for name in ("temp_c", "precipmm", "pressure", "cloud_cover")
        }
    )
    expected, actual = (
        to_normalized_arrow(
            forecast(df, SPLIT_AT)
            .filter(col("issue_hour") == timestamp_literal(SPLIT_AT))
            .select("station_id", prediction)
        )
        for df in (observations, perturbed_df)
    )
    assert expected.num_rows
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("first_hour", [0, -30], ids=["no_past", "constant_past"])
def test_forecasts_fall_back_to_persistence_baseline(spark, first_hour):
    rows = [
        {
            "id": hour,
            "station_id": 1,
            "record_time": at(hour),
            "temp_c": 5,
            "precipmm": 1.0,
        }
        for hour in range(first_hour, 4)
    ]
    constant_df = make_df(spark, "weather_data", rows)
    assert collect_sorted_rows(temperature_forecast(constant_df, at())) == [
        (1, at(), 5, 5, pytest.approx(5))
    ]
    assert collect_sorted_rows(rain_nowcast(constant_df, at())) == [
        (1, at(), True, True, pytest.approx(1))
    ]


def test_icon_prediction_avoids_label_leakage_and_handles_null_features(
    spark, observations
):
    null_features_df = make_df(spark, "weather_data", [(-1, 1, SPLIT_AT)])
    is_training = col("record_time") < timestamp_literal(SPLIT_AT)
    masked_df = observations.withColumn(
        "icon_url", when(is_training, col("icon_url")).otherwise("?")
    )
    expected, actual = (
        to_normalized_arrow(
            predict_icons(df.union(null_features_df), SPLIT_AT).drop("icon_url")
        )
        for df in (observations, masked_df)
    )
    assert_same_rows(actual, expected)
    assert expected["predicted_icon_url"].null_count == 0


@pytest.mark.parametrize("city_size", [3, 6])
def test_injected_faults_rank_first_without_flagging_neighbours(spark, city_size):
    rng = random.Random(6)
    faults = {
        1: ("frozen_feed", lambda row, hour: {"temp_c": 10, "winddir_degree": 90}),
        7: ("temperature_drift", lambda row, hour: {"temp_c": row["temp_c"] + 6}),
        13: ("implausible_values", lambda row, hour: {"visibility": 999.0}),
        19: (
            "blank_values",
            lambda row, hour: {"pressure": None, "windspeed_kmph": None},
        ),
        25: ("temperature_jump", lambda row, hour: {"temp_c": 45} if hour == 9 else {}),
    }
    rows = []
    for station in range(30):
        # Station 2 has a constant warm bias, which must not be flagged as a fault.
        bias = 5 if station == 2 else 0
        for hour in range(7 * 24):
            row = {
                "id": len(rows),
                "station_id": station,
                "record_time": at(hour),
                "temp_c": round(10 + 4 * math.sin(hour / 4) + rng.gauss(0, 0.6)) + bias,
                "pressure": 1010.0,
                "windspeed_kmph": 10.0,
                "winddir_degree": rng.randrange(360),
            }
            if station in faults and hour // 24 == 3:
                row |= faults[station][1](row, hour % 24)
            rows.append(row)
    station_cities = [(station, station // city_size) for station in range(30)]
    places_df = make_df(spark, "station_id bigint, city_id bigint", station_cities)
    operations = [(1, 1, "Repair", at(5 * 24).date()), (2, 7, "repair", at(24).date())]

    scores_df = sensor_fault_scores(
        make_df(spark, "weather_data", rows),
        places_df,
        make_df(spark, "station_operation", operations),
    )
    top_faults_df = scores_df.filter("fault_rank <= 5").select(
        "station_id", "record_date", "main_symptom"
    )
    assert collect_sorted_rows(top_faults_df) == [
        (s, at(72).date(), symptom) for s, (symptom, _) in faults.items()
    ]
    assert collect_sorted_rows(
        scores_df.filter("needs_visit").select("station_id")
    ) == [(7,), (13,), (19,), (25,)]
