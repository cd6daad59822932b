"""Validate fitted models against brute-force NumPy fits and check accuracy on held-out dates."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import run_sql, assert_same_rows, collect_sorted_rows

SPLIT_AT_SQL = "TIMESTAMP '2024-03-02 00:00:00'"

# Accuracy metrics are unreliable with fewer held-out rows than this.
MIN_EVALUATION_CASES = 5000


def check_daily_cycles(result: pa.Table, folder: str) -> None:
    readings = run_sql(
        folder,
        """SELECT station_id, hour(record_hour) AS slot, temp_c
           FROM hourly_readings WHERE temp_c BETWEEN -90 AND 60""",
    ).to_pandas()
    stations = [
        group
        for group in readings.groupby("station_id")
        if group[1].slot.nunique() >= 12
    ]
    for (station, rows), actual_row in zip(
        stations, collect_sorted_rows(result), strict=True
    ):
        angle = 2 * np.pi * rows.slot / 24
        design = np.column_stack([np.ones(len(rows)), np.cos(angle), np.sin(angle)])
        coefs = np.linalg.lstsq(design, rows.temp_c.astype(float))[0]
        rmse = np.sqrt(np.mean((design @ coefs - rows.temp_c) ** 2))
        assert actual_row[:2] == (station, len(rows))
        assert actual_row[2:] == pytest.approx(
            (*coefs, np.hypot(*coefs[1:]), rmse), abs=1e-6
        )


def check_biases(result: pa.Table, folder: str) -> None:
    """Compare station biases with a least-squares fit.

    With hourly fixed effects projected out, the minimum-norm solution sums to 0 in each group.
    """
    readings = run_sql(
        folder,
        """FROM city_temperatures WHERE temp_c BETWEEN -90 AND 60
           QUALIFY count(*) OVER (PARTITION BY city_id, record_hour) > 1""",
    ).to_pandas()
    expected = []
    for city, rows in readings.groupby("city_id"):
        design = pd.get_dummies(rows.station_id, dtype=float)
        hour_counts = design.sum()
        design -= design.groupby(rows.record_hour).transform("mean")
        target = rows.temp_c - rows.groupby("record_hour").temp_c.transform("mean")
        biases = np.linalg.lstsq(design, target, rcond=1e-10)[0]
        expected += [
            (s, city, hour_counts[s], bias) for s, bias in zip(design.columns, biases)
        ]
    for actual_row, expected_row in zip(
        collect_sorted_rows(result), sorted(expected), strict=True
    ):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3] == pytest.approx(expected_row[3], abs=1e-6)


def check_climate_clusters(result: pa.Table, folder: str) -> None:
    profiles = run_sql(
        folder,
        """SELECT station_id, avg(temp_c) AS mean_temp_c, avg(cloud_cover) AS mean_cloud_cover,
                  avg(windspeed_kmph) AS mean_wind_kmph, avg((precipmm > 0)::INTEGER) AS wet_share
           FROM weather_data WHERE precipmm + temp_c + cloud_cover + windspeed_kmph IS NOT NULL
           GROUP BY ALL HAVING count(*) >= 24""",
    )
    assert_same_rows(result.drop_columns("cluster_id"), profiles)
    if result.num_rows:
        table = result.to_pandas()
        assert_good_clusters(
            table.iloc[:, 1:5].to_numpy(), table.cluster_id.to_numpy(), 5
        )


def assert_good_clusters(features: np.ndarray, labels: np.ndarray, k: int) -> None:
    """Assert clusters are non-empty, converged, and no worse than quantile bins of any feature."""
    varies = np.ptp(features, axis=0) > 0
    points = (
        (features - features.mean(0)) * varies / np.where(varies, features.std(0), 1)
    )
    n_clusters = min(k, len(np.unique(points, axis=0)))
    assert set(labels) == set(range(n_clusters))

    def compute_inertia(groups: list[np.ndarray]) -> float:
        return sum(
            ((group - group.mean(0)) ** 2).sum() for group in groups if len(group)
        )

    clusters = [points[labels == label] for label in range(n_clusters)]
    distances = np.array(
        [((points - cluster.mean(0)) ** 2).sum(1) for cluster in clusters]
    )
    assigned_distances = distances[labels, np.arange(len(points))]
    assert np.mean(assigned_distances <= distances.min(0) + 1e-12) >= 0.98
    for feature in points.T:
        bins = np.array_split(points[np.argsort(feature, kind="stable")], k)
        assert compute_inertia(clusters) <= compute_inertia(bins) + 1e-9


def _query_evaluation_cases(folder: str, columns: str, predicate: str) -> pa.Table:
    return run_sql(
        folder,
        f"""WITH usable AS (FROM hourly_readings WHERE {predicate})
            SELECT a.station_id, a.record_hour AS issue_hour, {columns}
            FROM usable a JOIN usable b
              ON a.station_id = b.station_id AND b.record_hour = a.record_hour + INTERVAL 3 HOUR
            WHERE a.record_hour >= {SPLIT_AT_SQL}""",
    )


def check_temperature_forecast(result: pa.Table, folder: str) -> None:
    columns = "a.temp_c AS current_c, b.temp_c AS actual_c"
    expected = _query_evaluation_cases(folder, columns, "temp_c BETWEEN -90 AND 60")
    assert_same_rows(result.drop_columns("predicted_c"), expected)
    rows = result.to_pandas()
    assert np.isfinite(rows.predicted_c).all()
    if len(rows) >= MIN_EVALUATION_CASES:
        persistence_mae = (rows.current_c - rows.actual_c).abs().mean()
        assert (rows.predicted_c - rows.actual_c).abs().mean() <= 0.8 * persistence_mae


def check_rain_nowcast(result: pa.Table, folder: str) -> None:
    columns = "a.precipmm > 0 AS wet_now, b.precipmm > 0 AS wet_later"
    expected = _query_evaluation_cases(folder, columns, "precipmm IS NOT NULL")
    assert_same_rows(result.drop_columns("probability"), expected)
    rows = result.to_pandas()
    assert rows.probability.between(0, 1).all()
    if len(rows) >= MIN_EVALUATION_CASES:
        assert ((rows.probability - rows.wet_later) ** 2).mean() <= 0.8 * np.var(
            rows.wet_later
        )


def check_icons(result: pa.Table, folder: str) -> None:
    train_filter = f"(record_time < {SPLIT_AT_SQL} AND icon_url IS NOT NULL)"
    expected = run_sql(
        folder, f"SELECT id, icon_url FROM weather_data WHERE NOT {train_filter}"
    )
    assert_same_rows(result.drop_columns("predicted_icon_url"), expected)
    classes = run_sql(
        folder, f"SELECT DISTINCT icon_url FROM weather_data WHERE {train_filter}"
    )
    rows = result.to_pandas()
    assert set(rows.predicted_icon_url) <= set(classes["icon_url"].to_pylist())
    labeled = rows.dropna()
    if len(labeled) >= MIN_EVALUATION_CASES:
        assert (labeled.icon_url == labeled.predicted_icon_url).mean() >= 0.6


def check_fault_scores(result: pa.Table, folder: str) -> None:
    station_days = run_sql(
        folder,
        """SELECT station_id, record_date, count(*) AS n_hours FROM hourly_readings
           WHERE station_id IN (SELECT id FROM weather_stations) GROUP BY ALL""",
    )
    assert_same_rows(result.select(station_days.column_names), station_days)
    ranked = result.sort_by("fault_rank").to_pandas()
    assert list(ranked.fault_rank) == list(range(1, len(ranked) + 1))
    assert np.isfinite(ranked.fault_score).all()
    assert ranked.fault_score.is_monotonic_decreasing
