"""Test building an hourly time series for each station."""

from __future__ import annotations

from stationflow import plans
from stationflow.operators.series import hourly_readings, station_series
from tests.support import assert_same_rows, at, expected_result, make_df, write_dataset

BASELINE_ROWS = [(n, n % 20, at(n // 20), n % 7) for n in range(2000)]


def test_daily_summary_uses_single_shuffle_without_prior_sort(spark, tmp_path, capsys):
    data_dir = write_dataset(tmp_path, weather_data=BASELINE_ROWS)
    summary_df = plans.daily_station_summary(spark, data_dir)
    summary_df.explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan.rpartition("Exchange")[2]
    assert plan.count("Exchange") == 1
    assert_same_rows(summary_df, expected_result(data_dir, "daily_station_summary"))


def test_hot_station_is_deduplicated_by_hour_before_station_shuffle(spark, capsys):
    skewed_rows = [(2000 + n, 1, at(seconds=n // 2 * 9), n % 5) for n in range(2000)]
    df = make_df(
        spark,
        "weather_data",
        [*BASELINE_ROWS, *skewed_rows, (-1, None, at(), 1), (-2, 1, None, 2)],
    )
    series_df = station_series(df, "id", "temp_c")
    series_df.explain()
    exchanges = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert any("hour#" in line for line in exchanges)
    assert_same_rows(series_df, hourly_readings(df, "id", "temp_c"))
