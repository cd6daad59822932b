"""Mergeable aggregates, whose partial results combine into the result for the full dataset."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_sketch_agg, hll_union_agg

# 2**15 registers give a standard error of 0.6 percent in 32 KB.
SKETCH_BITS = 15


@dataclass(frozen=True)
class Metric:
    """An aggregation of a `source` column and the function that merges its partial results."""

    source: str
    type: str
    aggregate: Callable[[str], Column]
    merge: Callable[[str], Column]


def count(source_col: str) -> Metric:
    return Metric(source_col, "bigint", F.count, F.sum)


def total(source_col: str, data_type: str) -> Metric:
    return Metric(source_col, data_type, F.sum, F.sum)


def min_metric(source_col: str, data_type: str) -> Metric:
    return Metric(source_col, data_type, F.min, F.min)


def max_metric(source_col: str, data_type: str) -> Metric:
    return Metric(source_col, data_type, F.max, F.max)


def hll_sketch_metric(source_col: str) -> Metric:
    """Build a HyperLogLog sketch metric for approximate distinct counts."""
    return Metric(
        source_col, "binary", lambda c: hll_sketch_agg(c, SKETCH_BITS), hll_union_agg
    )


@dataclass(frozen=True)
class Rollup:
    """Named metrics grouped by key. `keys` maps the grouping columns to their types."""

    keys: Mapping[str, str]
    figures: Mapping[str, Metric]

    @property
    def schema(self) -> str:
        types = {
            **self.keys,
            **{name: metric.type for name, metric in self.figures.items()},
        }
        return ", ".join(f"{name} {data_type}" for name, data_type in types.items())

    def summarise(self, df: DataFrame) -> DataFrame:
        """Aggregate `df` into one row of metrics per key."""
        columns = [
            m.aggregate(m.source).alias(name) for name, m in self.figures.items()
        ]
        return df.groupBy(*self.keys).agg(*columns)

    def combine(self, summaries: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row of metrics per key."""
        columns = [m.merge(name).alias(name) for name, m in self.figures.items()]
        return summaries.groupBy(*self.keys).agg(*columns)
