"""Test micro-batch writes for streams with per-station state."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql.functions import udf

from stationflow.streaming.stations import CurrentConditions


def test_batch_is_validated_in_parallel_and_written_as_one_file(spark, tmp_path):
    partition_id_udf = udf(lambda station_id: TaskContext.get().partitionId(), "bigint")

    class PartitionTrackingJob(CurrentConditions):
        def _changes(self, df):
            return (
                super()
                ._changes(df)
                .withColumn("msg_offset", partition_id_udf("station_id"))
            )

    job = PartitionTrackingJob(spark, str(tmp_path), lambda: spark.range(50))
    job.write_batch(spark.range(0, 60, 1, 6).toDF("station_id"), "first")
    stored_df = job.read()
    assert stored_df.count() == 50 and len(stored_df.inputFiles()) == 1
    assert stored_df.select("msg_offset").distinct().count() == 5
