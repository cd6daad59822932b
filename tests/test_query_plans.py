"""Test the physical plan properties that the library relies on to scale."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id, when

from stationflow import plans
from stationflow.analytics.stations import hourly_series_filled
from stationflow.model import CONTINENTS
from stationflow.operators.joins import (
    can_broadcast,
    flag_existing_ids,
    lookup_join,
    salted_lookup_join,
)
from stationflow.sources.database import in_process_database
from stationflow.sources.dataset import Dataset
from tests.support import assert_same_rows, at, make_df, count_scanned_and_shuffled_rows


@pytest.fixture
def plan_of(capsys, settings):
    """Return a function that captures a DataFrame's plan as text (the final plan if executed)."""
    settings({"spark.sql.maxMetadataStringLength": 1000})

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def nothing_is_small(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})


def test_hourly_readings_prune_columns_and_deduplicate_before_shuffle(
    spark, sample, plan_of
):
    pre_shuffle_plan = plan_of(plans.rain_events(spark, sample)).rpartition("Exchange")[
        2
    ]
    assert "row_number(), 1, Partial" in pre_shuffle_plan
    assert (
        "<id:bigint,station_id:bigint,record_time:timestamp,precipmm:float>"
        in pre_shuffle_plan
    )


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        ("latest_conditions", 1),
        ("rolling_day_stats", 2),
        ("temperature_anomalies", 2),
        ("observations_with_last_operation", 2),
    ],
)
def test_queries_avoid_redundant_observation_scans(spark, sample, query, scans):
    scanned_rows, _ = count_scanned_and_shuffled_rows(
        spark, lambda: getattr(plans, query)(spark, sample).toArrow()
    )
    assert round(scanned_rows / Dataset(spark, sample).observations.count()) == scans


def test_database_write_preserves_upstream_parallelism(spark):
    database = replace(in_process_database(spark), connections=2)
    table = database.create_table(CONTINENTS)
    table.insert(
        spark.range(0, 12, 1, 12).select(spark_partition_id().alias("continent"))
    )
    assert table.read().select("continent").distinct().count() == 12
    _, shuffled_rows = count_scanned_and_shuffled_rows(
        spark, lambda: table.insert(spark.range(5).toDF("continent"))
    )
    assert shuffled_rows == 5


def test_large_gap_is_filled_in_parallel(spark):
    df = make_df(spark, "weather_data", [(1, 1, at(), 5), (2, 1, at(2_000_000), 7)])
    partition_counts_df = hourly_series_filled(df).groupBy(spark_partition_id()).count()
    counts = [count for _, count in partition_counts_df.collect()]
    assert sum(counts) == 2_000_001 and max(counts) < 500_000


def test_warmest_cities_applies_partial_top_n_before_shuffle(spark, sample, plan_of):
    assert "3, Partial" in plan_of(plans.warmest_cities(spark, sample))


def test_archive_replay_prunes_date_partitions(spark, awkward, plan_of):
    filters = plan_of(plans.replay_archive(spark, awkward)).partition(
        "PartitionFilters"
    )[2]
    assert ">= 2024-03-08" in filters and "<= 2024-03-09" in filters


@pytest.mark.parametrize(
    "query",
    [
        "observations_with_geography",
        "observations_with_last_operation",
        "latest_conditions",
        "provider_tenures",
        "calibration_effect",
        "station_completeness",
        "neighbour_correlation",
        "misdirected_stations",
    ],
)
@pytest.mark.usefixtures("nothing_is_small")
def test_no_forced_broadcast_of_unbounded_tables(spark, sample, plan_of, query):
    plan = plan_of(getattr(plans, query)(spark, sample))
    assert "Broadcast" not in plan
    assert "CartesianProduct" not in plan


def test_geography_is_broadcast_only_within_size_limit(spark, sample, plan_of):
    plan = plan_of(plans.observations_with_geography(spark, sample))
    assert plan.index("weather_data") < plan.index("BroadcastExchange")
    assert "hashpartitioning" not in plan
    places_df = Dataset(spark, sample).places("continents")
    assert can_broadcast(places_df) and not can_broadcast(places_df, limit=10_000)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.usefixtures("nothing_is_small")
def test_lookup_join_splits_skewed_partition_unlike_plain_join(
    spark, settings, plan_of, how
):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 64,
        }
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    df = spark.range(0, 90_000, 1, 8).withColumn("key", skewed_key)
    counts_df = df.groupBy("key").count()
    lookup_join_df = lookup_join(df, counts_df, ["key"], how)
    plain_join_df = df.join(counts_df, "key", how)
    assert sorted(lookup_join_df.collect()) == sorted(plain_join_df.collect())
    assert "skew=true" in plan_of(lookup_join_df)
    assert "skew=true" not in plan_of(plain_join_df)


@pytest.mark.usefixtures("nothing_is_small")
def test_salting_distributes_hot_key_without_aqe(spark, settings):
    settings({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 32})
    skewed_key = when(col("id") % 3 == 0, 0).when(col("id") % 7 > 0, col("id") % 1000)
    df = spark.range(0, 30_000, 1, 16).withColumn("key", skewed_key)
    lookup_df = spark.range(900).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = salted_lookup_join(df, lookup_df, ["key"], "left")
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    flagged_df = flag_existing_ids(df, "key", spark.range(900), "known", salt=True)
    assert_same_rows(flagged_df, df.withColumn("known", expr("(key < 900) IS TRUE")))
    for result_df in (joined_df, flagged_df):
        partition_ids = result_df.withColumn("task", spark_partition_id()).toArrow()[
            "task"
        ]
        assert max(Counter(partition_ids.to_pylist()).values()) < 3000
