"""Tests for the shuffle cost of deduplicating observations when duplicates are rare."""

from __future__ import annotations

from stationflow import plans
from tests.support import (
    assert_same_rows,
    at,
    expected_result,
    count_scanned_and_shuffled_rows,
    write_dataset,
)


def test_unique_rows_bypass_join(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [(row_id, row_id % 20, at(row_id // 20), 5) for row_id in range(2000)]
    rows += [(2000, 0, at(), 5), (2001, 1, at(), 6)]
    folder = write_dataset(tmp_path, weather_data=rows)
    results = []
    _, shuffled = count_scanned_and_shuffled_rows(
        spark, lambda: results.append(plans.deduplicate_weather_data(spark, folder))
    )
    assert_same_rows(results[0], expected_result(folder, "deduplicate_weather_data"))
    # Each row is shuffled twice: once as just its key, and once in full into its date partition.
    assert shuffled < 2.1 * len(rows)
