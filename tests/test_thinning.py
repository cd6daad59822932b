"""Tests for dropping superseded rows within each partition before sorting."""

from __future__ import annotations

import random

import pytest

from stationflow.analytics import stations
from stationflow.operators.joins import latest
from stationflow.operators.thinning import drop_superseded_in_partition
from tests.support import assert_same_rows, at, make_df, collect_sorted_rows


def test_only_latest_observations_per_partition_are_sorted(spark, monkeypatch):
    sort_input_counts = []

    def latest_spy(df, keys, order):
        sort_input_counts.append(df.count())
        return latest(df, keys, order)

    monkeypatch.setattr(stations, "latest", latest_spy)
    rows = [(i, i % 3, at(i // 6)) for i in range(3000)]
    stations_df = make_df(
        spark, "weather_stations", [(station_id, "name", 1) for station_id in range(3)]
    )
    latest_df = stations.latest_conditions(
        make_df(spark, "weather_data", rows).coalesce(1), stations_df
    )
    assert collect_sorted_rows(latest_df.select("observation_id")) == [
        (2997,),
        (2998,),
        (2999,),
    ]
    assert sort_input_counts == [3]


@pytest.mark.parametrize("kept_bytes", [100, 10**6])
def test_drop_superseded_preserves_latest_with_nulls_and_ties(
    spark, settings, monkeypatch, kept_bytes
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 20})
    monkeypatch.setattr("stationflow.operators.thinning._STEP_BYTES", 1000)
    monkeypatch.setattr("stationflow.operators.thinning._KEPT_BYTES", kept_bytes)
    rng = random.Random(5)
    rows = [
        tuple(rng.choice([None, *range(n)]) for n in (200, 2, 2, 50))
        for _ in range(1000)
    ]
    df = make_df(spark, "k int, t int, u int, v int", rows).coalesce(2)
    filtered_df = drop_superseded_in_partition(df, "k", ["t", "u"])
    assert_same_rows(
        latest(filtered_df, ["k"], ["t", "u"]), latest(df, ["k"], ["t", "u"])
    )
    assert filtered_df.count() < len(rows)
