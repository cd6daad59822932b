"""Summary tables that merge new and late-arriving observations without rescanning history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from stationflow.functions.clock import utc_date
from stationflow.model import OBSERVATION_KEY
from stationflow.operators.geography import join_geography_columns
from stationflow.operators.rollups import (
    Rollup,
    count,
    max_metric,
    min_metric,
    hll_sketch_metric,
    total,
)
from stationflow.sources.tables import MergedTable


class DailySummary:
    """Row count, min/max/mean temperature and max wind speed per station and UTC date.

    Input rows are not deduplicated.
    """

    ROLLUP = Rollup(
        keys={"station_id": "bigint", "record_date": "date"},
        figures={
            "n_rows": count("*"),
            "min_temp_c": min_metric("temp_c", "smallint"),
            "max_temp_c": max_metric("temp_c", "smallint"),
            "temp_sum": total("temp_c", "bigint"),
            "n_temps": count("temp_c"),
            "max_wind_kmph": max_metric("windspeed_kmph", "float"),
        },
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergedTable(spark, path, self.ROLLUP.schema, self.ROLLUP.combine)

    def add(self, observations: DataFrame, batch: str) -> None:
        """Merge observations from any date into the summary. Idempotent per `batch` name."""
        with_date = observations.withColumn("record_date", utc_date("record_time"))
        self.table.merge(self.ROLLUP.summarise(with_date), batch)

    def read(self, before: str | None = None) -> DataFrame:
        """Return the current summary, or its snapshot before the given batch."""
        return self.table.read(before).select(
            *self.ROLLUP.keys,
            "n_rows",
            "min_temp_c",
            "max_temp_c",
            try_divide("temp_sum", "n_temps").alias("mean_temp_c"),
            "max_wind_kmph",
        )

    def changes_since(self, batch: str) -> DataFrame:
        """Return the summary with an `action` column: inserted, updated or untouched from `batch` on."""
        keys = list(self.ROLLUP.keys)
        previous_counts = self.read(before=batch).select(
            *keys, col("n_rows").alias("n_before")
        )
        action = (
            when(col("n_before").isNull(), "inserted")
            .when(col("n_before") < col("n_rows"), "updated")
            .otherwise("untouched")
        )
        return (
            self.read()
            .join(previous_counts, keys, "left")
            .withColumn("action", action)
            .drop("n_before")
        )


class CoverageSketches:
    """HyperLogLog sketches of stations and observations per continent and UTC date.

    Daily sketches can be merged over any longer period without double-counting stations.
    """

    ROLLUP = Rollup(
        keys={"continent_id": "bigint", "record_date": "date"},
        figures={
            "n_rows": count("*"),
            "stations": hll_sketch_metric("station_id"),
            "observations": hll_sketch_metric("stamp_hash"),
        },
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergedTable(spark, path, self.ROLLUP.schema, self.ROLLUP.combine)

    def rebuild(self, observations: DataFrame, geography: DataFrame) -> None:
        """Overwrite the table with sketches computed from `observations`."""
        self.table.replace(self._sketch(observations, geography))

    def add(self, observations: DataFrame, geography: DataFrame, batch: str) -> None:
        """Merge observations from any date into the sketches. Idempotent per `batch` name."""
        self.table.merge(self._sketch(observations, geography), batch)

    def estimates(self, periods: tuple[str, ...] = ("day", "month")) -> DataFrame:
        """Estimate distinct counts per continent and day, week, month, quarter or year."""
        period_structs = []
        for period in periods:
            start = (
                col("record_date") if period == "day" else trunc("record_date", period)
            )
            period_structs.append(
                struct(lit(period).alias("period_kind"), start.alias("period_start"))
            )
        return (
            self.table.read()
            .select("*", inline(array(period_structs)))
            .groupBy("continent_id", "period_kind", "period_start")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                hll_sketch_estimate(hll_union_agg("stations")).alias("approx_stations"),
                hll_sketch_estimate(hll_union_agg("observations")).alias(
                    "approx_observations"
                ),
            )
        )

    def _sketch(self, observations: DataFrame, geography: DataFrame) -> DataFrame:
        enriched = join_geography_columns(
            observations, geography, "continent_id", salt_by="id"
        ).withColumns(
            {
                "record_date": utc_date("record_time"),
                "stamp_hash": xxhash64(*OBSERVATION_KEY),
            }
        )
        return self.ROLLUP.summarise(enriched)
