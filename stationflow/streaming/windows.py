"""Tumbling, sliding and session windows that stay open for late messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lit,
    try_divide,
    unix_micros,
    unix_seconds,
)

from stationflow.functions.clock import epoch_hour, epoch_hour_to_timestamp, utc_date
from stationflow.model import TYPED_SCHEMA
from stationflow.operators.constraints import (
    filter_accepted,
    get_accepted_messages,
    reasons,
    filter_rejected,
)
from stationflow.operators.geography import join_geography_columns
from stationflow.operators.joins import filter_by_foreign_key
from stationflow.operators.rollups import Rollup, count, max_metric, total
from stationflow.session import cached
from stationflow.sources.tables import (
    MergedTable,
    Table,
    partition_by_date,
    compacted_append_table,
)
from stationflow.streaming.job import Dimension, StreamJob, stored_like
from stationflow.streaming.loader import PROVENANCE_SCHEMA


def _window_table(spark: SparkSession, path: str, rollup: Rollup) -> MergedTable:
    return MergedTable(
        spark, path, rollup.schema, rollup.combine, partition_by_date("window_start")
    )


class CountryHourly(StreamJob):
    """Aggregates hourly metrics per country from messages that were published on time.

    A message published before its `record_time` or more than `max_delay` after it is routed to
    `untimely`. `table` stores the metrics. `heard` tracks the stations already counted in each
    hour, so a batch adds only new ones to the distinct count.
    """

    COUNTRY = {"country_id": "bigint", "country_name": "string"}
    ROLLUP = Rollup(
        keys={
            "station_id": "bigint",
            "window_start": "timestamp",
            "record_date": "date",
        },
        figures={
            "n_messages": count("*"),
            "temp_sum": total("temp_c", "bigint"),
            "n_temps": count("temp_c"),
            "max_wind_kmph": max_metric("windspeed_kmph", "float"),
        },
    )

    BY_COUNTRY = Rollup(
        keys={
            "country_id": "bigint",
            "window_start": "timestamp",
            "record_date": "date",
        },
        figures={
            **ROLLUP.figures,
            "country_name": max_metric("country_name", "string"),
            "n_stations": count("station_id"),
        },
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        places: Dimension,
        max_delay: timedelta = timedelta(hours=2),
    ):
        self.places = places
        self.max_delay = max_delay
        self.table = _window_table(spark, f"{folder}/country_hours", self.BY_COUNTRY)
        seen_schema = "station_id bigint, window_start timestamp, country_id bigint"
        self.heard = compacted_append_table(
            spark, f"{folder}/heard", seen_schema, partition_by_date("window_start")
        )
        untimely_schema = f"{PROVENANCE_SCHEMA}, {TYPED_SCHEMA}, reasons string"
        self.untimely = Table(spark, f"{folder}/untimely", untimely_schema)

    def write_batch(self, df: DataFrame, batch: str) -> None:
        delay_s = (unix_micros("published_at") - unix_micros("record_time")) / 1e6
        rules = {
            "ahead_of_time": delay_s < 0,
            "too_late": delay_s > self.max_delay.total_seconds(),
        }
        validated = get_accepted_messages(df, stations=None).withColumn(
            "reasons", reasons(rules)
        )
        with cached(validated), cached(
            self.places().select("station_id", *self.COUNTRY)
        ) as geography:
            self.untimely.append(
                join_geography_columns(filter_rejected(validated), geography), batch
            )
            on_time = filter_accepted(validated).withColumns(
                {
                    "window_start": epoch_hour_to_timestamp(epoch_hour("record_time")),
                    "record_date": utc_date("record_time"),
                }
            )
            metrics = join_geography_columns(
                self.ROLLUP.summarise(on_time), geography, *self.COUNTRY
            )
            with cached(metrics):
                self._add(metrics, batch)

    def _add(self, metrics: DataFrame, batch: str) -> None:
        """Merge station-hour metrics into country totals. Write `heard` last for safe retries."""
        join_keys = ["station_id", "window_start", "country_id"]
        seen_stations = stored_like(self.heard, metrics, "window_start")
        already_counted = seen_stations.select(*join_keys, lit(0).alias("n_stations"))
        metrics = metrics.join(already_counted, join_keys, "left").fillna(
            {"n_stations": 1}
        )
        self.table.merge(self.BY_COUNTRY.combine(metrics), batch)
        self.heard.merge(metrics.filter("n_stations = 1"), batch)

    def read(self) -> DataFrame:
        """Return one row per country and hour."""
        return self.table.read().select(
            "country_id",
            "window_start",
            "country_name",
            "n_messages",
            "n_stations",
            try_divide("temp_sum", "n_temps").alias("mean_temp_c"),
            "max_wind_kmph",
        )


class SlidingWind(StreamJob):
    """Computes mean and peak wind speed per station over windows of `hours` that slide hourly."""

    ROLLUP = Rollup(
        keys={
            "station_id": "bigint",
            "window_start": "timestamp",
            "window_end": "timestamp",
            "record_date": "date",
        },
        figures={
            "n_messages": count("*"),
            "speed_sum": total("windspeed_kmph", "double"),
            "max_kmph": max_metric("windspeed_kmph", "float"),
        },
    )

    def __init__(
        self, spark: SparkSession, path: str, stations: Dimension, hours: int = 3
    ):
        self.stations = stations
        self.hours = hours
        self.table = _window_table(spark, path, self.ROLLUP)

    def write_batch(self, df: DataFrame, batch: str) -> None:
        wind_readings = get_accepted_messages(df, stations=None).dropna(
            subset="windspeed_kmph"
        )
        window = F.window("record_time", f"{self.hours} hours", "1 hour")
        windowed = wind_readings.select(
            "station_id", "windspeed_kmph", window
        ).withColumns(
            {
                "window_start": col("window.start"),
                "window_end": col("window.end"),
                "record_date": utc_date("window.start"),
            }
        )
        metrics = self.ROLLUP.summarise(windowed)
        self.table.merge(
            filter_by_foreign_key(metrics, "station_id", self.stations()), batch
        )

    def read(self) -> DataFrame:
        """Return one row per station and window."""
        mean_speed = (col("speed_sum") / col("n_messages")).alias("mean_kmph")
        return self.table.read().select(
            "station_id",
            "window_start",
            "window_end",
            "n_messages",
            mean_speed,
            "max_kmph",
        )


class ReportingSessions(StreamJob):
    """Sessionizes each station's observations, splitting on gaps longer than `max_gap`.

    Each batch stores its own sessions. Sessions within `max_gap` of each other are merged on read,
    which lets a late message bridge two existing sessions.
    """

    SCHEMA = "station_id bigint, session_start timestamp, session_end timestamp, n_messages bigint"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stations: Dimension,
        max_gap: timedelta = timedelta(minutes=90),
    ):
        self.stations = stations
        self.max_gap_s = max_gap.total_seconds()
        self.table = MergedTable(spark, path, self.SCHEMA, self._join_touching)

    def write_batch(self, df: DataFrame, batch: str) -> None:
        # Rows in the same `max_gap`-wide time bucket always share a session. Pre-aggregating them
        # avoids skew, as a hot station then has no more rows to sort than any other.
        time_bucket = floor(unix_seconds("record_time") / self.max_gap_s)
        intervals = (
            get_accepted_messages(df, stations=None)
            .groupBy("station_id", time_bucket.alias("slot"))
            .agg(
                F.min("record_time").alias("session_start"),
                F.max("record_time").alias("session_end"),
                F.count("*").alias("n_messages"),
            )
        )
        sessions = self._join_touching(intervals)
        self.table.merge(
            filter_by_foreign_key(sessions, "station_id", self.stations()), batch
        )

    def read(self) -> DataFrame:
        """Return one row per session, including sessions that may still be open."""
        return self.table.read()

    def _join_touching(self, intervals: DataFrame) -> DataFrame:
        start_s = unix_seconds("session_start")
        station_window = Window.partitionBy("station_id").orderBy("start_s")
        preceding_window = station_window.rangeBetween(Window.unboundedPreceding, -1)
        prev_max_end_s = F.max(unix_seconds("session_end")).over(preceding_window)
        return (
            intervals.withColumn("start_s", start_s)
            .withColumn("opens", col("start_s") - prev_max_end_s > self.max_gap_s)
            .withColumn("session", count_if("opens").over(station_window))
            .groupBy("station_id", "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("n_messages").alias("n_messages"),
            )
            .drop("session")
        )
