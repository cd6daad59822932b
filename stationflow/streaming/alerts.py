"""Storm alerts triggered by rapid pressure drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from stationflow.functions.clock import epoch_hour, epoch_hour_to_timestamp
from stationflow.functions.numbers import is_plausible
from stationflow.operators.constraints import get_accepted_messages
from stationflow.operators.joins import latest, filter_by_foreign_key
from stationflow.operators.series import value_at_hour_offset
from stationflow.session import cached
from stationflow.sources.tables import KeyedTable, MergedTable, partition_by_date
from stationflow.streaming.job import Dimension, StreamJob, touched_days

SPAN_HOURS = 3

_STATION_HOUR_KEYS = ["station_id", "hour"]
_RECENCY_ORDER = ["record_time", "msg_offset"]
_ALERT_KEYS = ["station_id", "record_hour"]
_PRESSURE_SCHEMA = "station_id bigint, hour bigint, record_time timestamp, msg_offset bigint, pressure float"
_ALERT_SCHEMA = (
    "station_id bigint, record_hour timestamp, pressure float, earlier_pressure float, "
    "drop_hpa double"
)


class PressureDropAlerts(StreamJob):
    """Alerts on each station-hour whose pressure fell by at least `min_drop_hpa` in three hours.

    Each batch upserts the hourly pressures and re-evaluates its stations on the affected and
    adjacent dates. Only changes are written, so a late message can create, update or delete an
    alert, and a duplicate message has no effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stations: Dimension,
        min_drop_hpa: float = 3.0,
    ):
        self.stations = stations
        self.min_drop_hpa = min_drop_hpa
        self.pressures = MergedTable(
            spark,
            f"{folder}/pressures",
            _PRESSURE_SCHEMA,
            lambda df: latest(df, [*_STATION_HOUR_KEYS, "record_date"], _RECENCY_ORDER),
            partition_by_date("record_time"),
        )
        self.alerts = KeyedTable(
            spark,
            f"{folder}/alerts",
            _ALERT_SCHEMA,
            _ALERT_KEYS,
            partition_by_date("record_hour"),
        )

    def write_batch(self, df: DataFrame, batch: str) -> None:
        valid = get_accepted_messages(df, stations=None).filter(
            is_plausible("pressure")
        )
        hourly = valid.select(
            "station_id",
            epoch_hour("record_time").alias("hour"),
            *_RECENCY_ORDER,
            "pressure",
        )
        latest_hourly = latest(hourly, _STATION_HOUR_KEYS, _RECENCY_ORDER)
        with cached(
            filter_by_foreign_key(latest_hourly, "station_id", self.stations())
        ) as updates:
            self.pressures.merge(updates, batch)
            days = {
                day + offset for day in touched_days(updates) for offset in (-1, 0, 1)
            }
            affected_stations = updates.select("station_id").distinct()

            def read_affected(table: MergedTable) -> DataFrame:
                return table.read_days(days).join(
                    affected_stations, "station_id", "left_semi"
                )

            self.alerts.merge(
                self._differences(
                    read_affected(self.pressures), read_affected(self.alerts)
                ),
                batch,
            )

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return self.alerts.read().drop("record_date")

    def _differences(self, pressures: DataFrame, active_alerts: DataFrame) -> DataFrame:
        """Return new or changed alerts, plus tombstones for alerts that no longer apply."""
        candidates = pressures.select(
            "station_id",
            epoch_hour_to_timestamp(col("hour")).alias("record_hour"),
            "pressure",
            value_at_hour_offset("pressure", -SPAN_HOURS).alias("earlier_pressure"),
        ).dropna()
        values = struct("pressure", "earlier_pressure")
        drop_hpa = col("earlier_pressure").cast("double") - col("pressure")
        meets_threshold = drop_hpa >= self.min_drop_hpa
        return (
            candidates.join(
                active_alerts.select(*_ALERT_KEYS, values.alias("raised")),
                _ALERT_KEYS,
                "left",
            )
            .filter(~when(meets_threshold, values).eqNullSafe(col("raised")))
            .withColumns({"drop_hpa": drop_hpa, "deleted": ~meets_threshold})
        )
