"""Incremental processing that handles each row once, even when the full input is resubmitted."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stationflow.sources.tables import Table


class BatchLedger:
    """Tracks the batch each row was assigned to, identifying rows by a unique integer `key`."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.key = key
        self.taken = Table(spark, path, f"{key} bigint")

    def apply(
        self, df: DataFrame, job: Callable[[DataFrame, str], DataFrame]
    ) -> DataFrame:
        """Run `job` on unprocessed rows as a new batch and return the latest batch's result.

        Batches are recorded before they run, and the previous batch is always replayed first in
        case it was interrupted. `job` must therefore be idempotent per batch name, skipping any
        writes that have already completed.
        """
        if batches := self.taken.batches():
            last_batch_df = df.join(
                self.taken.read_batch(batches[-1]), self.key, "left_semi"
            )
            result = job(last_batch_df.select(df.columns), batches[-1])
            df = df.join(self.taken.read(), self.key, "left_anti").select(df.columns)
            if df.isEmpty():
                return result
        batch = uuid.uuid4().hex
        self.taken.append(df, batch)
        return job(df, batch)
