"""Test distributed operators against plain Python references on multi-partition data."""

from __future__ import annotations

import random
from functools import partial
from statistics import median

import pytest
from pyspark.sql.functions import spark_partition_id

from stationflow.operators.components import find_connected_components
from stationflow.operators.joins import latest, lookup_join, find_orphans
from stationflow.operators.medians import exact_medians
from stationflow.operators.partitions import (
    assign_ordered_ids,
    ensure_parallelism,
    with_preceding_max,
    with_preceding_sum,
)
from stationflow.operators.series import hourly_readings
from stationflow.quality.neighbours import neighbour_correlation
from stationflow.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    at,
    expected_result,
    make_df,
    collect_sorted_rows,
)


@pytest.fixture(autouse=True)
def keep_partitions_apart(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})


def test_ordered_ids_follow_sort_order_across_partitions(spark):
    rng = random.Random(1)
    rows = [(rng.choice([0, 0, 1, 2]), key) for key in rng.sample(range(10_000), 500)]
    unsorted_df = make_df(spark, "major int, minor int", rows).repartition(5)
    numbered_df = assign_ordered_ids(unsorted_df, ["major", "minor"], 2**40)
    assert numbered_df.rdd.getNumPartitions() > 1
    expected = [(*row, row_id) for row_id, row in enumerate(sorted(rows), 2**40)]
    assert collect_sorted_rows(numbered_df) == expected
    assert collect_sorted_rows(numbered_df.filter("major = 2")) == [
        row for row in expected if row[0] == 2
    ]
    assert collect_sorted_rows(numbered_df.coalesce(1)) == expected
    assert collect_sorted_rows(numbered_df.union(numbered_df).distinct()) == expected


def test_ordered_ids_raise_on_overflow(spark):
    assert collect_sorted_rows(
        assign_ordered_ids(spark.range(1), ["id"], 2**63 - 1, "n")
    ) == [(0, 2**63 - 1)]
    with pytest.raises(OverflowError):
        assign_ordered_ids(spark.range(2), ["id"], 2**63 - 1, "n")


@pytest.mark.parametrize(
    ("operator", "by_hand"),
    [(with_preceding_max, partial(max, default=None)), (with_preceding_sum, sum)],
)
def test_running_aggregates_span_range_partitions_of_hot_key(spark, operator, by_hand):
    rng = random.Random(2)
    rows = [
        (rng.choice([1, 1, 1, 1, 2, 3]), step, rng.randrange(step + 9))
        for step in range(600)
    ]
    expected = [
        (key, step, value, by_hand(v for k, _, v in rows[:step] if k == key))
        for key, step, value in rows
    ]
    df = make_df(spark, "key int, step int, value int", rows).repartition(4)
    assert collect_sorted_rows(
        operator(df, ["key"], ["step"], "value", "so_far")
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("kind", "reach"), [("smallint", 3), ("bigint", 3), ("bigint", 2**37)]
)
def test_medians_are_exact(spark, kind, reach):
    rng = random.Random(3)
    groups = {
        size: [rng.randint(-reach, reach) for _ in range(size)] for size in range(1, 30)
    }
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    medians_df = exact_medians(
        make_df(spark, f"key int, v {kind}", [*rows, (0, None)]), ["key"], "v"
    )
    assert collect_sorted_rows(medians_df) == [
        (key, len(group), median(group)) for key, group in groups.items()
    ]


def test_connected_components_of_chain_and_star_graphs(spark):
    rng = random.Random(4)
    members = rng.sample(range(-500, 500), 300)
    chain = members[:150]
    star = members[150:290]
    isolated = members[290:]
    rows = [
        (member, link + step) for link, member in enumerate(chain) for step in (0, 1)
    ]
    rows += [(member, -1) for member in star]
    rows += [(member, 1000 + index) for index, member in enumerate(isolated)] * 2
    components_df = find_connected_components(
        make_df(spark, "member bigint, link int", rows), "member", ["link"]
    )
    assert collect_sorted_rows(components_df) == sorted(
        (m, min(component)) for component in (chain, star) for m in component
    )


@pytest.mark.parametrize(
    "ids", [(0, 1, 2**51 - 1), (-5, -4, 7), (1, 2, 2**51), (-(2**63), 0, 2**62)]
)
def test_hourly_readings_select_latest_row_for_any_id_range(spark, ids):
    low, middle, high = ids
    rows = [(high, 1, at(seconds=3598), 1), (low, 1, at(seconds=3599), 2)]
    rows += [(middle, 1, at(seconds=3599), None)]
    readings_df = hourly_readings(make_df(spark, "weather_data", rows), "temp_c")
    assert collect_sorted_rows(readings_df.drop("hour")) == [(1, None)]


def test_latest_keeps_whole_row_and_sorts_nulls_first(spark):
    df = make_df(
        spark, "k int, t int, v string", [(1, None, "z"), (1, 2, None), (1, 1, "y")]
    )
    assert collect_sorted_rows(latest(df, ["k"], ["t"])) == [(1, 2, None)]


def test_lookup_join_matches_int_and_bigint_keys(spark):
    int_df = make_df(spark, "k int", [(1,), (2,)])
    bigint_df = make_df(spark, "k bigint", [(2,), (2**40,)])
    assert (
        collect_sorted_rows(lookup_join(int_df, bigint_df, ["k"]))
        == collect_sorted_rows(lookup_join(bigint_df, int_df, ["k"]))
        == [(2,)]
    )


def test_find_orphans_ignores_null_keys(spark):
    child_df = make_df(spark, "parent bigint", [(1,), (2,), (2,), (None,)])
    assert collect_sorted_rows(find_orphans(child_df, "parent", spark.range(2))) == [
        (2,),
        (2,),
    ]


def test_ensure_parallelism_only_repartitions_underpartitioned_input(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 1000, 1, parallelism)
    assert ensure_parallelism(partitioned_df) is partitioned_df
    partition_ids_df = (
        ensure_parallelism(spark.range(0, 1000, 1, 1))
        .select(spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() == parallelism


@pytest.mark.parametrize("block_size", [1, 3])
def test_neighbour_correlation_is_independent_of_block_size(
    spark, sample, monkeypatch, block_size
):
    monkeypatch.setattr("stationflow.quality.neighbours._TILE_HOURS", 200)
    dataset = Dataset(spark, sample)
    result_df = neighbour_correlation(
        dataset.observations, dataset.places(), block_size=block_size
    )
    assert_same_rows(result_df, expected_result(sample, "neighbour_correlation"))
