"""Deduplicate the observation table to one row per station and timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, max_by, struct

from stationflow.model import MEASURES, OBSERVATION_KEY, WEATHER_DATA
from stationflow.operators.joins import guard_broadcast, salted_lookup_join
from stationflow.operators.sieve import flag_candidates
from stationflow.session import materialize
from stationflow.sources.tables import ObservationTable, Table

# Row count per observation key, and whether those rows differed in any measure.
_REPORT_SCHEMA = "n_copies bigint, conflicting boolean"


def deduplicate(
    observations: DataFrame,
    target_path: str,
    removed_table: Table,
    batch: str | None = None,
) -> DataFrame:
    """Overwrite the table at `target_path` with the highest-id row for each observation key.

    The other rows are first appended to `removed_table` if not already present, so `observations`
    can be read from the target itself. Returns the retained rows with `n_copies` and `conflicting`.

    Duplicates are detected by key alone. They are usually rare, and only their measures are
    compared. Non-candidate rows bypass the join and are shuffled once, into the table's partitions.
    """
    key_stats = observations.groupBy(*OBSERVATION_KEY).agg(
        F.max("id").alias("kept_id"), count("*").alias("n")
    )
    duplicate_keys = materialize(key_stats.filter(col("n") > 1))
    flagged = flag_candidates(
        observations.select(WEATHER_DATA.columns),
        duplicate_keys,
        OBSERVATION_KEY,
        "suspect",
    )
    candidates = flagged.filter("suspect").drop("suspect")
    joined = salted_lookup_join(
        candidates, guard_broadcast(duplicate_keys), OBSERVATION_KEY, "left", counts="n"
    )
    classified = materialize(
        joined.withColumn("single", isnull("kept_id")), split_by="single"
    )
    duplicates = classified.filter("NOT single")

    measures = struct(*MEASURES)
    deduplicated = (
        duplicates.groupBy(*OBSERVATION_KEY)
        .agg(
            F.max("id").alias("id"),
            max_by(measures, "id").alias("values"),
            count("*").alias("n_copies"),
            (F.min(measures) != F.max(measures)).alias("conflicting"),
        )
        .select("id", *OBSERVATION_KEY, "values.*", "n_copies", "conflicting")
    )
    unique_rows = (
        flagged.filter("NOT suspect")
        .select(WEATHER_DATA.columns)
        .union(classified.filter("single").select(WEATHER_DATA.columns))
        .withColumns({"n_copies": lit(1), "conflicting": lit(False)})
    )

    target_table = ObservationTable(
        observations.sparkSession, target_path, _REPORT_SCHEMA
    )
    superseded = duplicates.filter(col("id") < col("kept_id"))
    removed_table.append(
        superseded.join(removed_table.read(), "id", "left_anti"), batch
    )
    target_table.replace(unique_rows.unionByName(deduplicated), batch)
    return target_table.read().select(deduplicated.columns)
