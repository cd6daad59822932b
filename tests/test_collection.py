"""The collector and the HTTP transport. The service, its answers and its key are made up."""

from __future__ import annotations

import io
import json
from datetime import datetime, timezone
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest

from stationflow import plans
from stationflow.jobs.collection import Collector, fetch_with_retry
from stationflow.plans.workspace import Workspace
from stationflow.sources import service
from stationflow.sources.archive import Archive
from stationflow.sources.service import HttpTransport, RecordedTransport
from stationflow.sources.topics import FolderTopic
from tests.support import at, make_df, collect_sorted_rows

URL = "https://weather.example.invalid/now"
KEY = "made up/key"


def body(**conditions: object) -> str:
    return json.dumps({"data": {"current_condition": [conditions]}})


@pytest.fixture
def places(spark):
    names = ["D'Ärve & Co, Old Town", "Flaky", "Down", "Refusing"]
    rows = [(number, name, "Süd") for number, name in enumerate(names, 1)]
    return make_df(
        spark, "station_id bigint, city_name string, country_name string", rows
    )


@pytest.fixture
def collector(spark, tmp_path) -> Collector:
    return Workspace(spark, str(tmp_path / "work")).collector


@pytest.fixture
def calls(tmp_path):
    return tmp_path / "calls.txt"


@pytest.fixture
def transport(calls) -> HttpTransport:
    def get(url: str, timeout: float) -> tuple[int, bytes]:
        parameters = dict(parse_qsl(urlsplit(url).query))
        city = parameters["q"].removesuffix(",Süd")
        with calls.open("a", encoding="utf-8") as log:
            log.write(f"{city}\n")
        first_try = calls.read_text(encoding="utf-8").count(city) == 1
        if city == "Down" or (city == "Flaky" and first_try):
            raise TimeoutError(url)
        if city == "Refusing":
            return 403, f"<p>{parameters['key']} may not get {url}</p>".encode()
        return 200, json.dumps({"data": {"current_condition": [parameters]}}).encode()

    return HttpTransport(URL, KEY, tasks=2, get=get)


def test_a_poll_asks_every_station_and_retries_once(
    collector, transport, places, calls
):
    began = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    messages = collector.poll(transport, places, at(), retry_delay_s=0)

    asked = ["D'Ärve & Co, Old Town", *["Down"] * 2, *["Flaky"] * 2, *["Refusing"] * 2]
    stamped = collect_sorted_rows(
        messages.select("station_id", "record_time", "message")
    )
    [(_, time, text), (second, *_)] = stamped
    assert second == 2
    assert time >= began
    assert json.loads(text) == {
        "key": "REDACTED",
        "q": "D'Ärve & Co, Old Town,Süd",
        "format": "json",
        "num_of_days": "1",
        "tp": "3",
        "date": "today",
        "station_id": 1,
        "record_time": str(time),
    }
    failures = collect_sorted_rows(
        collector.set_aside().select("station_id", "http_status", "reasons", "body")
    )
    assert [row[:3] for row in failures] == [
        (3, None, "no_answer"),
        (4, 403, "not_json"),
    ]
    assert "made" not in failures[1][3] + repr(transport)
    assert sorted(calls.read_text(encoding="utf-8").splitlines()) == asked


@pytest.mark.parametrize(
    ("broken", "method"), [(Archive, "append"), (FolderTopic, "publish")]
)
def test_one_output_can_fail_and_catch_up_alone(
    collector, transport, places, calls, monkeypatch, broken, method
):
    def fail(*arguments):
        raise ConnectionError("output is down")

    def held() -> tuple[list, list]:
        published = collector.topic.read().selectExpr("string(payload)")
        return collect_sorted_rows(
            collector.archive.objects().select("body")
        ), collect_sorted_rows(published)

    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup):
        patch.setattr(broken, method, fail)
        collector.poll(transport, places, at(), retry_delay_s=0)
    assert sorted(map(len, held())) == [0, 2]

    made = calls.read_bytes()
    messages = collect_sorted_rows(
        collector.poll(transport, places, at(), retry_delay_s=0).select("message")
    )
    assert held() == (messages, messages)
    assert calls.read_bytes() == made


def test_a_message_keeps_everything_but_the_stamps(spark, collector, places):
    conditions = {
        "nested": {"list": [1, None, {"deep": "é\n"}], "none": None},
        "null": None,
        "big": 12345678901234567890123,
        "": 0.25,
        "Station_ID": 5,
    }
    text = body(**conditions, station_id="theirs", record_time=None)
    responses = make_df(
        spark, "api_responses", [(1, 2, at(), 1, at(seconds=1.9), 503, text)]
    )
    messages = collector.collect(responses, places, "once")
    [(message, n_keys)] = collect_sorted_rows(messages.select("message", "n_keys"))
    assert json.loads(message) == conditions | {
        "station_id": 2,
        "record_time": str(at(seconds=1)),
    }
    assert n_keys == 7


def test_more_retries_use_more_recorded_answers(spark):
    answers = [None, "<html>", body(), None]
    rows = [
        (number, 1, at(), 1, at(), 200, text) for number, text in enumerate(answers, 1)
    ]
    recorded = RecordedTransport(make_df(spark, "api_responses", rows))
    for retries, expected in {
        0: (1, "no_answer"),
        1: (2, "not_json"),
        3: (3, "ok"),
    }.items():
        result = fetch_with_retry(recorded.runs(), recorded, retries)
        assert collect_sorted_rows(result.select("n_calls", "outcome")) == [expected]


def test_an_error_status_still_gives_its_body(monkeypatch):
    def refuse(url: str, timeout: float):
        raise HTTPError(url, 503, "busy", {}, io.BytesIO(b"still useful"))

    monkeypatch.setattr(service, "urlopen", refuse)
    assert service.http_get(URL, 1.0) == (503, b"still useful")


def test_the_live_poll_says_what_it_lacks(spark, awkward, monkeypatch):
    monkeypatch.setenv(service.URL_VARIABLE, URL)
    monkeypatch.delenv(service.KEY_VARIABLE, raising=False)
    with pytest.raises(LookupError, match=service.KEY_VARIABLE):
        plans.poll_live_stations(spark, awkward)
    with pytest.raises(ValueError, match="HTTP"):
        HttpTransport("file:///etc/hosts", KEY)


def test_an_output_that_fails_once_is_retried_alone(
    collector, transport, places, monkeypatch
):
    publish, tries = collector.topic.publish, []

    def flaky(messages, batch: str) -> None:
        tries.append(batch)
        if len(tries) == 1:
            raise ConnectionError("the topic is down")
        publish(messages, batch)

    monkeypatch.setattr(collector.topic, "publish", flaky)
    collector.poll(transport, places, at(), retry_delay_s=0)
    assert len(tries) == 2
    assert collector.topic.read().count() == collector.archive.objects().count() == 2


def test_a_message_spells_numbers_as_the_service_did(spark, collector, places):
    numbers = f"[1e400,{'123456789' * 5},1.50,-0,7]"
    text = body(x=None).replace("null", numbers)
    responses = make_df(spark, "api_responses", [(1, 2, at(), 1, at(), 200, text)])
    assert (
        f'"x":{numbers}' in collector.collect(responses, places, "once").first().message
    )
