"""Tests that a backfill keeps a large archive on the executors."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit, nullif
from stationflow.operators.sieve import flag_candidates
from tests.support import at, make_df


@pytest.mark.parametrize(("words", "most"), [(1, 5001), (2**19, 510)])
def test_candidate_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr("stationflow.operators.sieve._WORDS", words)
    keys = [None, *range(-2500, 2500, 10)]
    probe_df = spark.range(-2500, 2501).select(nullif("id", lit(2500)).alias("key"))
    keys_df = make_df(spark, "key int", [(key,) for key in keys * 2])
    flagged = flag_candidates(probe_df, keys_df, ["key"], "flag").collect()
    candidate_keys = {key for key, flag in flagged if flag}
    assert (
        len(flagged) == 5001
        and candidate_keys >= set(keys)
        and len(candidate_keys) <= most
    )
