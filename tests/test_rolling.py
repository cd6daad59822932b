"""Test rolling 24-hour statistics on uniform and skewed station data."""

from __future__ import annotations

import pytest

from stationflow import plans
from stationflow.analytics.rolling import rolling_day_stats
from tests.support import (
    assert_same_rows,
    at,
    expected_result,
    make_df,
    count_scanned_and_shuffled_rows,
    collect_sorted_rows,
    write_dataset,
)

# Synthetic data: 40 stations report every six hours for 20 days.
BASELINE_ROWS = [
    (n, n % 40, at(n // 40 * 6), n * n % 31, None, float(n % 17)) for n in range(3200)
]


def test_uniform_data_is_shuffled_once(spark, tmp_path):
    data_dir = write_dataset(tmp_path, weather_data=BASELINE_ROWS)
    results = []
    _, shuffled_rows = count_scanned_and_shuffled_rows(
        spark,
        lambda: results.append(plans.rolling_day_stats(spark, data_dir).toArrow()),
    )
    assert_same_rows(results[0], expected_result(data_dir, "rolling_day_stats"))
    assert shuffled_rows < 1.5 * len(BASELINE_ROWS)


def test_multi_day_burst_is_partially_aggregated_before_shuffle(
    spark, tmp_path, capsys
):
    skewed_rows = [
        (5000 + n, 1, at(96 + n % 72), n % 90 - 30, None, n % 53.0) for n in range(3000)
    ]
    data_dir = write_dataset(tmp_path, weather_data=[*BASELINE_ROWS, *skewed_rows])
    result_df = plans.rolling_day_stats(spark, data_dir)
    result_df.explain()
    assert "partial_count" in capsys.readouterr().out
    assert_same_rows(result_df, expected_result(data_dir, "rolling_day_stats"))


@pytest.mark.parametrize("copies", [2, 500])
def test_duplicates_are_counted_and_null_station_or_time_yields_null_stats(
    spark, copies
):
    edge_case_rows = [
        (-1, 99, at(), 3, None, 5.0),
        (-2, 99, at(24)),
        (-3, None, at(), 1),
        (-4, 99, None, 1),
    ]
    result_df = rolling_day_stats(
        make_df(spark, "weather_data", BASELINE_ROWS + edge_case_rows * copies)
    )
    expected = [
        (-4, 99, None, None, None, None, None, None),
        (-3, None, at(), None, None, None, None, None),
        (-2, 99, at(24), copies, None, None, None, None),
        (-1, 99, at(), copies, 3, 3, 3.0, 5.0),
    ]
    assert collect_sorted_rows(result_df.filter("id < 0")) == [
        row for row in expected for _ in range(copies)
    ]
