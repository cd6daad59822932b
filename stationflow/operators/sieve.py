"""Bloom filter for finding join candidates in a large table without shuffling it.

The other side's keys are added to a bounded-size Bloom filter, which has no false negatives. As it
saturates, more false positives reach the exact join, which costs time but does not affect results.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from stationflow.session import materialize

# Filter size in 64-bit words. The false positive rate is about 10% at seven million keys.
_WORDS = 2**19


def flag_candidates(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean `flag` column that is true for keys in `other`, with possible false positives.

    Rows with equal keys get the same flag. Key comparison is null-safe.
    """
    key_hash = xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))
    word_idx = pmod(shiftright(key_hash, 18), _WORDS)
    bit_indices = (
        pmod(shiftright(key_hash, shift), 64).cast("int") for shift in (0, 6, 12)
    )
    one = lit(1).cast("bigint")
    mask = reduce(
        Column.bitwiseOR, (call_function("shiftleft", one, i) for i in bit_indices)
    )
    bloom = materialize(
        other.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    joined = df.withColumn("_word", word_idx).join(broadcast(bloom), "_word", "left")
    return joined.select(*df.columns, might_contain.alias(flag))
