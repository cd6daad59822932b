"""Simulate outages during collection to check which runs recover with a single retry."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, floor, lit, pmod, sha2, unix_seconds

from stationflow.functions.clock import SECONDS_PER_HOUR
from stationflow.jobs import collection
from stationflow.operators.geography import join_geography_columns
from stationflow.operators.joins import lookup_join
from stationflow.operators.responses import (
    responses_to_messages,
    build_station_requests,
)
from stationflow.session import materialize
from stationflow.sources.archive import Archive
from stationflow.sources.service import QUERY_PARAM_NAMES, RUN_KEYS, RecordedTransport
from stationflow.sources.topics import Topic


@dataclass(frozen=True)
class Outage:
    """An output is down for the first `seconds` of each UTC hour divisible by `every_hours`."""

    every_hours: int
    seconds: int = 90

    def around(
        self, sink: collection.Output, retry_delay_s: float
    ) -> collection.Output:
        """Wrap a sink so that it rejects messages sent during the outage.

        The simulated send time is `record_time` plus `retry_delay_s` for each retry.
        """
        send_time_s = unix_seconds("record_time") + (col("try_no") - 1) * retry_delay_s
        hour = pmod(floor(send_time_s / SECONDS_PER_HOUR), 24)
        is_down = (hour % self.every_hours == 0) & (
            pmod(send_time_s, SECONDS_PER_HOUR) < self.seconds
        )

        def send(messages: DataFrame, batch: str) -> DataFrame:
            sink(messages.filter(~is_down), batch)
            return messages.filter(is_down)

        return send


def collect_through_outages(
    transport: RecordedTransport,
    geography: DataFrame,
    archive: Archive,
    topic: Topic,
    archive_outage: Outage = Outage(every_hours=2),
    topic_outage: Outage = Outage(every_hours=3),
    retry_delay_s: float = collection.RETRY_DELAY_S,
    batch: str = "drill",
) -> DataFrame:
    """Fetch, archive and publish all recorded runs for known stations, with simulated retry delays.

    Returns one row per run with each task's attempt count and whether each sink has the message.
    """
    runs = join_geography_columns(
        transport.runs(), build_station_requests(geography), *QUERY_PARAM_NAMES
    )
    responses = collection.fetch_with_retry(runs, transport)
    fetch_results = materialize(
        responses_to_messages(responses, geography).drop("body", *QUERY_PARAM_NAMES)
    )
    messages = fetch_results.filter(col("message").isNotNull())

    def send_and_count_attempts(
        sink: collection.Output, outage: Outage, column_name: str
    ) -> DataFrame:
        attempts = collection.send_with_retry(
            messages, outage.around(sink, retry_delay_s), batch
        )
        return attempts.groupBy("fetch_id").agg(
            count("*").cast("int").alias(column_name)
        )

    uploads = send_and_count_attempts(
        partial(collection.upload, archive), archive_outage, "archive_tries"
    )
    publishes = send_and_count_attempts(topic.publish, topic_outage, "publish_tries")
    deliveries = messages.select(
        "fetch_id", "record_time", sha2("message", 256).alias("digest")
    )
    bodies = archive.objects().select("body")
    payloads = topic.read().select("payload")
    for column_name, contents in {"archived": bodies, "published": payloads}.items():
        digests = contents.select(
            sha2(contents[0], 256).alias("digest"), lit(True).alias(column_name)
        )
        deliveries = lookup_join(deliveries, digests.distinct(), ["digest"], "left")
    fetches = fetch_results.select(
        *RUN_KEYS, "fetch_id", col("n_calls").alias("fetch_tries")
    )
    defaults = {
        "archive_tries": 0,
        "archived": False,
        "publish_tries": 0,
        "published": False,
    }
    return (
        fetches.join(
            deliveries.join(uploads, "fetch_id").join(publishes, "fetch_id"),
            "fetch_id",
            "left",
        )
        .select(*RUN_KEYS, "fetch_tries", "record_time", *defaults)
        .fillna(defaults)
    )
