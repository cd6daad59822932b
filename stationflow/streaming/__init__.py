"""Structured Streaming jobs.

Records can arrive days late and must be included in every result, so they cannot be dropped by a
watermark. Job state is therefore stored in one of two places. State with one entry per station
stays in Spark's state store. State that grows over time is stored in date-partitioned tables,
where old partitions are only processed when a late message affects them.

In both cases, results are independent of message order and micro-batch boundaries. Aggregating
jobs validate station IDs after aggregation, once a hot key has been reduced to a few rows.
"""
