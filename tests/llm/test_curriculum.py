from __future__ import annotations

import random
from collections import Counter

import pytest

from stationflow.llm import queries
from stationflow.llm.curriculum import (
    apply_training_order,
    compute_document_sizes,
    mix_sources,
)
from tests.llm.support import (
    run_sql,
    collect_by_id,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, make_df


def make_sizes_df(spark, rows: list):
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, source string, size bigint", rows)
    )


def make_schedules_df(spark, rows: list):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "source string, weights array<double>")
    )


def test_mix_follows_weight_schedule_throughout_training(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "web" if doc_id % 3 else "code", rng.randint(5, 15))
        for doc_id in range(3000)
    ]
    schedules_df = make_schedules_df(
        spark, [("web", [1.0, 1.0, 0.0]), ("code", [0.0, 0.0, 5.0])]
    )
    breakpoints = (0, 0.2, 1)
    order = mix_sources(
        make_sizes_df(spark, rows), schedules_df, breakpoints
    ).order.collect()

    assert [row.step for row in order] == list(range(len(order)))
    total_size = sum(row.size for row in order)
    consumed = Counter()
    for row in order:
        progress = consumed.total() / total_size
        assert row.position == pytest.approx(progress, abs=0.002)
        assert consumed["code"] / total_size == pytest.approx(
            max(progress - 0.2, 0) ** 2 / 1.6, abs=0.002
        )
        consumed[row.source] += row.size
    epochs = [row.epoch for row in order if row.source == "code"]
    assert epochs == sorted(epochs) and epochs[-1] == 1

    reordered_df = make_sizes_df(spark, rows[::-1]).repartition(3)
    assert mix_sources(reordered_df, schedules_df, breakpoints).order.collect() == order


def test_handles_edge_case_rows_and_schedules(spark):
    rows = [
        (1, None, 10),
        (1, None, 10),
        (1, None, 2),
        (None, "a", 9),
        (2, "a", None),
        (3, "a", 0),
    ]
    rows += [(4, "a", 100), (5, "unscheduled", 70), (6, "off", 20)]
    schedules = [
        (None, [9.0, 9.0]),
        ("a", [1.0]),
        ("a", [0.5, 7.0]),
        ("off", [None, -1.0]),
    ]
    sources_df, order_df = mix_sources(
        make_sizes_df(spark, rows),
        make_schedules_df(spark, [*schedules, ("absent", [5.0, 5.0])]),
    )
    assert collect_by_id(sources_df, "source_size", "target") == {
        None: (10, 30),
        "a": (100, pytest.approx(170)),
        "unscheduled": (70, 0),
        "off": (20, 0),
    }
    assert Counter(row.doc_id for row in order_df.collect()) == {1: 3, 4: 2}


def test_apply_training_order_sorts_documents_and_preserves_columns(spark):
    rows = [(doc_id, f"text {doc_id}", "ab"[doc_id > 5]) for doc_id in range(30)]
    rows += [(3, "text 3", "a"), (30, None, "a"), (31, "long " * 300_000, None)]
    corpus = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string, source string", rows)
    )
    sizes_df = compute_document_sizes(corpus)
    assert collect_by_id(sizes_df, "size") == {
        **dict.fromkeys(range(30), (2,)),
        30: (0,),
        31: (300_000,),
    }
    order_df = queries.build_standard_mix(sizes_df).order
    mixed_df = apply_training_order(corpus, order_df)
    assert mixed_df.columns == corpus.columns
    assert [row.doc_id for row in mixed_df.collect()] == [
        row.doc_id for row in order_df.collect()
    ]


@pytest.mark.parametrize("lopsided", [False, True])
def test_query_meets_reference_sql_targets(spark, sample, tmp_path, lopsided):
    source_names = (
        ["big"] * 300 + ["Z"] * 2 + ["é"] * 30 + [None] * 9 + [""] * 22 + ["mid"] * 45
    )
    rows = [
        (doc_id, "w " * (doc_id % 9) or None, "en", name, 0)
        for doc_id, name in enumerate(source_names)
    ]
    rows.append((-1, None, None, "wordless", None))
    data_dir = write_corpus(tmp_path, documents=rows) if lopsided else sample
    result = queries.curriculum_mix(spark, data_dir).toArrow()
    expected = run_sql(data_dir, queries.MIX_TARGETS_SQL)
    assert_same_rows(result.select(expected.column_names), expected)
    assert all(row["taken"] <= 3 * row["size"] for row in result.to_pylist())
    source_totals = result.group_by(["source_size", "target"]).aggregate(
        [("taken", "sum"), ("size", "max")]
    )
    for source in source_totals.to_pylist():
        assert abs(source["taken_sum"] - source["target"]) <= source["size_max"] / 2
