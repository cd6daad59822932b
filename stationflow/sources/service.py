"""Transports that call the weather service over HTTP or replay recorded responses."""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote_plus, urlencode, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    timestamp_micros,
    xxhash64,
)

# A run is one station's scheduled fetch: an initial request plus any retries.
RUN_KEYS = ["station_id", "scheduled_at"]

# Maps request columns to the service's query parameter names.
QUERY_PARAM_NAMES = {
    "q": "q",
    "response_format": "format",
    "num_of_days": "num_of_days",
    "tp": "tp",
    "request_date": "date",
}

URL_VARIABLE = "STATIONFLOW_SERVICE_URL"
KEY_VARIABLE = "STATIONFLOW_SERVICE_KEY"
REDACTED_KEY = "REDACTED"


class Transport(Protocol):
    """Interface for sending requests to the weather service."""

    def call(self, runs_df: DataFrame, attempt: int) -> DataFrame:
        """Send request number `attempt` (1-based) for each run that can make that attempt.

        Adds `fetch_id`, `fetched_at`, `http_status` and `body`. The last two are null when
        no response was received.
        """


@dataclass(frozen=True)
class RecordedTransport:
    """Replays each run's recorded responses, ordered by `attempt` and then `fetch_id`."""

    responses: DataFrame

    def runs(self) -> DataFrame:
        """Return the distinct runs that have recorded responses."""
        return self.responses.select(RUN_KEYS).distinct()

    def call(self, runs_df: DataFrame, attempt: int) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(RUN_KEYS).orderBy("attempt", "fetch_id")
        )
        responses_df = self.responses.withColumn("turn", row_number).filter(
            col("turn") == attempt
        )
        return runs_df.join(
            responses_df.select(
                *RUN_KEYS, "fetch_id", "fetched_at", "http_status", "body"
            ),
            RUN_KEYS,
        )


@dataclass(frozen=True)
class ReplayTransport:
    """Replays each station's latest recorded run, regardless of when the request is scheduled."""

    responses: DataFrame

    def call(self, runs_df: DataFrame, attempt: int) -> DataFrame:
        latest_runs_df = (
            self.responses.groupBy("station_id")
            .agg(F.max("scheduled_at"))
            .toDF(*RUN_KEYS)
        )
        recorded_df = RecordedTransport(self.responses).call(latest_runs_df, attempt)
        responses_df = recorded_df.select("station_id", "http_status", "body")
        fetch_metadata = {
            "fetched_at": current_timestamp(),
            "fetch_id": xxhash64(*RUN_KEYS, lit(attempt)),
        }
        return runs_df.join(responses_df, "station_id", "left").withColumns(
            fetch_metadata
        )


def http_get(url: str, timeout: float) -> tuple[int, bytes]:
    """Send a GET request and return the status code and body, even for HTTP error responses."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read()


@dataclass(frozen=True)
class HttpTransport:
    """Calls the live service from the executors, with at most `tasks * threads` concurrent requests.

    The access key is added to requests only inside the task. Network errors become null responses
    because their messages can contain the URL, and any key echoed by the service is redacted.
    """

    url: str
    access_key: str = field(repr=False)
    timeout: float = 30.0
    tasks: int = 8
    threads: int = 8
    get: Callable[[str, float], tuple[int, bytes]] = http_get

    def __post_init__(self) -> None:
        if urlsplit(self.url).scheme not in ("http", "https"):
            raise ValueError(f"not an HTTP address: {self.url!r}")
        if not self.access_key:
            raise ValueError("the access key is empty")

    @classmethod
    def from_environment(cls, **settings) -> HttpTransport:
        """Create a transport from `STATIONFLOW_SERVICE_URL` and `STATIONFLOW_SERVICE_KEY`."""
        if missing_vars := [
            name for name in (URL_VARIABLE, KEY_VARIABLE) if not os.environ.get(name)
        ]:
            raise LookupError(
                f"set {' and '.join(missing_vars)} to reach the weather service"
            )
        return cls(os.environ[URL_VARIABLE], os.environ[KEY_VARIABLE], **settings)

    def call(self, runs_df: DataFrame, attempt: int) -> DataFrame:
        schema = (
            f"{runs_df.schema.toDDL()}, fetched_at bigint, http_status int, body string"
        )
        responses_df = runs_df.repartition(self.tasks, *RUN_KEYS).mapInArrow(
            self._call_batches, schema
        )
        return responses_df.withColumns(
            {
                "fetched_at": timestamp_micros("fetched_at"),
                "fetch_id": xxhash64(*RUN_KEYS, lit(attempt)),
            }
        )

    def _call_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(self.threads) as pool:
            for batch in batches:
                requests = batch.select(list(QUERY_PARAM_NAMES)).to_pylist()
                responses = list(pool.map(self._call_one, requests))
                column_types = {
                    "fetched_at": pa.int64(),
                    "http_status": pa.int32(),
                    "body": pa.string(),
                }
                for index, (name, arrow_type) in enumerate(column_types.items()):
                    values = pa.array(
                        [response[index] for response in responses], arrow_type
                    )
                    batch = batch.append_column(name, values)
                yield batch

    def _call_one(
        self, request: dict[str, object]
    ) -> tuple[int, int | None, str | None]:
        query_params = {
            QUERY_PARAM_NAMES[column]: value for column, value in request.items()
        }
        separator = "&" if "?" in self.url else "?"
        url = self.url + separator + urlencode({"key": self.access_key, **query_params})
        try:
            status, content = self.get(url, self.timeout)
        except (OSError, HTTPException):
            status, body = None, None
        else:
            body = content.decode("utf-8", errors="replace")
            for key_variant in (self.access_key, quote_plus(self.access_key)):
                body = body.replace(key_variant, REDACTED_KEY)
        return time.time_ns() // 1000, status, body
