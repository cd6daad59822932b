"""Fetch weather conditions for each station, build messages, then archive and publish them."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, when

from stationflow.functions.clock import as_utc, timestamp_literal
from stationflow.jobs.ledger import BatchLedger
from stationflow.operators.responses import (
    OK,
    responses_to_messages,
    build_station_requests,
    with_outcome,
)
from stationflow.session import checkpoint
from stationflow.sources import filesystem
from stationflow.sources.archive import Archive
from stationflow.sources.service import RUN_KEYS, Transport
from stationflow.sources.tables import PartitionSpec, Table
from stationflow.sources.topics import Topic

logger = logging.getLogger(__name__)

RETRY_DELAY_S = 60.0

# A sink that writes messages under a batch name. Raises if unavailable; may return rejected messages.
Output = Callable[[DataFrame, str], DataFrame | None]

_MESSAGE_COLUMNS = (
    "fetch_id",
    "station_id",
    "record_time",
    "archive_key",
    "message",
    "n_keys",
)
_FAILURE_COLUMNS = (
    "fetch_id",
    "station_id",
    "fetched_at",
    "http_status",
    "body",
    "reasons",
)
_FETCH_SCHEMA = (
    "fetch_id bigint, station_id bigint, fetched_at timestamp, http_status int, "
    "record_time timestamp, archive_key string, message string, n_keys int, "
    "body string, reasons string"
)
_USABLE_LAYOUT = PartitionSpec(
    "usable", "boolean", lambda: col("reasons").isNull(), split_by="fetch_id"
)


def fetch_with_retry(
    runs: DataFrame, transport: Transport, retries: int = 1, retry_delay_s: float = 0.0
) -> DataFrame:
    """Call the service for each run, retrying failed requests.

    Returns each run's last attempt with `n_calls` and `outcome`. Failures are returned as rows,
    not raised. Responses are checkpointed so that reusing the DataFrame or losing an executor
    does not repeat completed requests.
    """

    def fetch(pending: DataFrame, attempt: int) -> DataFrame:
        responses = with_outcome(transport.call(pending, attempt))
        return checkpoint(responses.withColumn("n_calls", lit(attempt)))

    results = fetch(runs, 1)
    for attempt in range(2, retries + 2):
        failed = results.filter(col("outcome") != OK)
        if failed.isEmpty():
            break
        time.sleep(retry_delay_s)
        retried = fetch(failed.select(runs.columns), attempt)
        results = (
            results.filter(col("outcome") == OK)
            .unionByName(failed.join(retried, RUN_KEYS, "left_anti"))
            .unionByName(retried)
        )
    return results


def send_with_retry(
    messages: DataFrame,
    sink: Output,
    batch: str,
    retries: int = 1,
    retry_delay_s: float = 0.0,
) -> DataFrame:
    """Send messages to a sink, retrying undelivered ones. An error on the last attempt is re-raised.

    Returns one row per message and attempt, with `try_no` starting at 1.
    """
    attempts, attempt_batch = [], batch
    for attempt in range(1, retries + 2):
        if attempts:
            time.sleep(retry_delay_s)
        attempts.append(messages.withColumn("try_no", lit(attempt)))
        try:
            messages = sink(attempts[-1], attempt_batch)
        except Exception:
            if attempt > retries:
                raise
            logger.warning("try %d of batch %s failed", attempt, batch, exc_info=True)
            continue
        if messages is None or messages.isEmpty():
            break
        attempt_batch = f"{batch}.{attempt + 1}"
    return reduce(DataFrame.unionByName, attempts)


def upload(archive: Archive, messages: DataFrame, batch: str) -> None:
    """Store each `message` under its `archive_key`."""
    objects = messages.withColumnsRenamed(
        {"archive_key": "object_key", "message": "body"}
    )
    archive.append(objects.withColumn("uploaded_at", current_timestamp()), batch)


class Collector:
    """Writes the results of a single fetch to both an archive and a topic.

    Each batch's messages are built once and staged in `folder` before sending, so both sinks
    receive identical bytes. The sinks are written independently and each is retried once. If one
    remains unavailable the other is still written, and rerunning the batch completes only the
    missing deliveries without refetching.
    """

    def __init__(self, folder: str, archive: Archive, topic: Topic):
        self.spark = archive.spark
        self.folder = folder
        self.archive = archive
        self.topic = topic
        self.fetches = Table(
            self.spark, f"{folder}/fetches", _FETCH_SCHEMA, _USABLE_LAYOUT
        )

    def collect(
        self,
        responses: DataFrame,
        geography: DataFrame,
        batch: str,
        retry_delay_s: float = RETRY_DELAY_S,
    ) -> DataFrame:
        """Archive and publish the usable responses for known stations and return the messages."""
        return self._run(lambda: responses, geography, batch, retry_delay_s)

    def catch_up(self, responses: DataFrame, geography: DataFrame) -> DataFrame:
        """Run `collect` on responses with a new `fetch_id` and return all messages sent so far."""
        ledger = BatchLedger(self.spark, f"{self.folder}/taken", "fetch_id")
        ledger.apply(
            responses,
            lambda new_responses, batch: self.collect(new_responses, geography, batch),
        )
        return self.fetches.read().filter("usable").select(*_MESSAGE_COLUMNS)

    def poll(
        self,
        transport: Transport,
        geography: DataFrame,
        scheduled_at: datetime,
        retry_delay_s: float = RETRY_DELAY_S,
    ) -> DataFrame:
        """Run a scheduled poll: fetch each station with one retry, then deliver as in `collect`."""
        runs = build_station_requests(geography).withColumn(
            "scheduled_at", timestamp_literal(scheduled_at)
        )
        batch = f"poll-{as_utc(scheduled_at):%Y%m%dT%H%M%S}"
        fetch = partial(fetch_with_retry, runs, transport, retry_delay_s=retry_delay_s)
        return self._run(fetch, geography, batch, retry_delay_s)

    def set_aside(self) -> DataFrame:
        """Return the responses that produced no message, with their bodies and rejection reasons."""
        return self.fetches.read().filter(~col("usable")).select(*_FAILURE_COLUMNS)

    def _run(
        self,
        fetch: Callable[[], DataFrame],
        geography: DataFrame,
        batch: str,
        retry_delay_s: float,
    ) -> DataFrame:
        if not self.fetches.has_batch(batch):
            failed_body = when(col("reasons").isNotNull(), col("body"))
            fetch_results = responses_to_messages(fetch(), geography).withColumn(
                "body", failed_body
            )
            self.fetches.append(fetch_results, batch)
        messages = (
            self.fetches.read_batch(batch).filter("usable").select(*_MESSAGE_COLUMNS)
        )

        errors = []
        sinks = {"archive": partial(upload, self.archive), "topic": self.topic.publish}
        for sink_name, sink in sinks.items():
            receipt_path = f"{self.folder}/receipts/{batch}.{sink_name}"
            if filesystem.exists(self.spark, receipt_path):
                continue
            try:
                send_with_retry(messages, sink, batch, retry_delay_s=retry_delay_s)
            except Exception as error:
                error.add_note(f"while writing batch {batch} to the {sink_name}")
                errors.append(error)
            else:
                filesystem.write_text(self.spark, receipt_path, "delivered")
        if errors:
            raise ExceptionGroup(f"batch {batch} was not delivered everywhere", errors)
        return messages
