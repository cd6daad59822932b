"""Exact medians of integer columns, computed without collecting a group's rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, shiftright
from pyspark.sql.types import ShortType

# Wider integer types are first bucketed into bands of 2**20 values. The full timestamp range in
# seconds spans fewer bands than that, so neither pass sorts much more than a million bins.
_BAND_BITS = 20


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the count `n` and the `median` of the non-null values per key.

    For an even count, the median is the mean of the two middle values. It is computed from a
    histogram, whose size depends on the value range rather than the row count.
    """
    histogram = (
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_n"))
    )
    total = F.sum("_n").over(Window.partitionBy(*keys))

    if isinstance(df.schema[value_col].dataType, ShortType):
        median_bins = _find_median_bins(
            histogram.withColumn("n", total), keys, value_col, lit(0)
        )
    else:
        histogram = histogram.withColumn("_band", shiftright(value_col, _BAND_BITS))
        band_keys = [*keys, "_band"]
        bands = (
            histogram.groupBy(*band_keys)
            .agg(F.sum("_n").alias("_n"))
            .withColumn("n", total)
        )
        median_bands = _find_median_bins(bands, keys, "_band", lit(0)).select(
            *band_keys, "n", "_below"
        )
        median_bins = _find_median_bins(
            histogram.join(median_bands, band_keys), band_keys, value_col, col("_below")
        )

    return median_bins.groupBy(*keys).agg(
        F.max("n").alias("n"), avg(value_col).alias("median")
    )


def _find_median_bins(
    histogram: DataFrame, keys: Sequence[str], order_col: str, rank_offset: Column
) -> DataFrame:
    """Return the one or two bins containing the median ranks, with the count `_below` each."""
    running_count = F.sum("_n").over(Window.partitionBy(*keys).orderBy(order_col))
    ranked = histogram.withColumn("_below", rank_offset + running_count - col("_n"))
    count_below = col("_below")
    return ranked.filter(
        col("n").between(2 * count_below, 2 * (count_below + col("_n")))
    )
