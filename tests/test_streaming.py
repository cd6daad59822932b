"""Streaming tests for out-of-order input, multiple batches, failures and restarts (synthetic data)."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stationflow.model import WEATHER_DATA
from stationflow.plans.workspace import Workspace
from stationflow.sources import filesystem
from stationflow.sources.database import in_process_database
from stationflow.sources.topics import FolderTopic
from stationflow.streaming.alerts import PressureDropAlerts
from stationflow.streaming.backups import BackupWatch
from stationflow.streaming.loader import (
    DistinctLoader,
    ObservationLoader,
    release_quarantined,
)
from stationflow.streaming.stations import CurrentConditions, SilenceWatch
from stationflow.streaming.windows import CountryHourly, ReportingSessions, SlidingWind
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    make_df,
    message,
    make_record_json,
    count_scanned_and_shuffled_rows,
    collect_sorted_rows,
)

STATION_JOBS = {
    "stream_deduplicate": DistinctLoader,
    "stream_current_conditions": CurrentConditions,
    "stream_silent_stations": SilenceWatch,
    "stream_sliding_wind": SlidingWind,
    "stream_reporting_sessions": ReportingSessions,
    "stream_pressure_drop_alerts": PressureDropAlerts,
}


@pytest.fixture
def work(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path))


@pytest.fixture
def stations(spark):
    return lambda: spark.range(1, 3)


def split_into_random_files(
    source_dir: str, table_name: str, target_dir: Path, num_files: int
) -> str:
    """Randomly distribute a table's rows across `num_files` Parquet files."""
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(num_files).sample(
        range(table.num_rows), table.num_rows
    )
    target_dir.mkdir()
    for i in range(num_files):
        pq.write_table(
            table.take(shuffled_indices[i::num_files]), target_dir / f"{i}.parquet"
        )
    return str(target_dir)


def send(workspace: Workspace, *messages: tuple) -> None:
    workspace.topic.mirror(make_df(workspace.spark, "weather_messages", list(messages)))


def test_restart_after_failed_quarantine_write_creates_no_duplicates(
    work, stations, monkeypatch
):
    def failing_append(df, batch: str) -> None:
        raise RuntimeError("power cut")

    loader = ObservationLoader(stations, work.observations, work.quarantine)
    send(work, message(1, 1, at()), message(2, 99, at()))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(work.quarantine, "append", failing_append)
        loader.drain(work.topic, work.checkpoint("load"), "earliest")
    loader.drain(work.topic, work.checkpoint("load"))
    assert work.observations.read().count() == work.quarantine.read().count() == 1


def test_committed_batch_is_not_rewritten_to_database(spark, work, stations):
    target = in_process_database(spark).create_table(WEATHER_DATA, foreign_keys=False)
    batch_df = make_df(spark, "weather_messages", [message(1, 1, at())])
    for _ in range(2):
        ObservationLoader(stations, target, work.quarantine).write_batch(
            batch_df, "repeated"
        )
    assert target.read().count() == 1


@pytest.mark.parametrize("backlog", [True, False])
def test_starting_offsets_apply_only_on_first_run(work, stations, backlog):
    loader = ObservationLoader(stations, work.observations, work.quarantine)
    if backlog:
        send(work, message(9, 1, at(5), temp_C="1"))
    loader.drain(work.topic, work.checkpoint("load"))
    send(work, message(2, 1, at(-100), temp_C="2"))
    loader.drain(work.topic, work.checkpoint("load"), "latest")
    send(work, message(3, 1, at(), temp_C="3"))
    loader.drain(work.topic, work.checkpoint("load"), "earliest")
    assert collect_sorted_rows(work.observations.read().select("id", "temp_c")) == [
        (1, 2),
        (2, 3),
    ]


def test_batches_from_new_checkpoint_are_not_skipped_as_replays(work, stations):
    loader = ObservationLoader(stations, work.observations, work.quarantine)
    send(work, message(1, 1, at()))
    for name in ("first", "second"):
        loader.drain(work.topic, work.checkpoint(name), "earliest")
    assert work.observations.read().count() == 2


def test_running_loader_picks_up_new_messages_and_stations(spark, work):
    stations_table = work.table("stations", "id bigint")
    target = in_process_database(spark).create_table(WEATHER_DATA, foreign_keys=False)
    loader = ObservationLoader(stations_table.read, target, work.quarantine)
    query = loader.start(work.topic, work.checkpoint("load"))
    try:
        send(work, message(1, 7, at(0)))
        query.processAllAvailable()
        stations_table.append(spark.range(7, 8))
        send(work, message(2, 7, at(1)))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted_rows(target.read().select("station_id", "record_time")) == [
        (7, at(1))
    ]
    quarantined_df = work.quarantine.read().select("msg_offset", "reasons")
    assert collect_sorted_rows(quarantined_df) == [(1, "unknown_station")]


def test_ids_are_independent_of_row_order_within_partition(spark, tmp_path, stations):
    messages = [message(offset, 1, at(offset * 9)) for offset in range(6)]
    result_dfs = []
    for name, rows in {"forward": messages, "backward": messages[::-1]}.items():
        workspace = Workspace(spark, str(tmp_path / name))
        loader = ObservationLoader(
            stations, workspace.observations, workspace.quarantine
        )
        loader.write_batch(
            make_df(spark, "weather_messages", rows).coalesce(1), "batch"
        )
        result_dfs.append(workspace.observations.read())
    assert_same_rows(*result_dfs)


def test_quarantined_messages_are_released_once(spark, work, stations):
    loader = ObservationLoader(stations, work.observations, work.quarantine)
    send(
        work,
        message(1, 1, at()),
        message(2, 7, at()),
        message(3, 7, at(), pressure="NaN"),
    )
    loader.drain(work.topic, work.checkpoint("load"), "earliest")
    for batch_id in ("first", "first", "second"):
        release_quarantined(
            work.quarantine, spark.range(9), work.observations, batch_id
        )
    assert collect_sorted_rows(work.observations.read().select("id", "station_id")) == [
        (1, 1),
        (2, 7),
    ]
    assert collect_sorted_rows(
        work.quarantine.read().select("msg_offset", "reasons")
    ) == [(3, "not_finite")]


def test_calendar_boundary_timestamps_are_stored_and_deduplicated(
    spark, work, stations
):
    timestamps = ["0001-01-01 00:00:00", "1582-10-10 12:00:00", "9999-12-31 23:59:59"]
    job = DistinctLoader(spark, work.path("distinct"), stations)
    for _ in range(2):
        send(
            work,
            *(message(offset, 1, ts, at()) for offset, ts in enumerate(timestamps)),
        )
        job.drain(work.topic, work.checkpoint("distinct"), "earliest")
    assert [str(row[1]) for row in collect_sorted_rows(job.read())] == timestamps


def test_strict_mode_fails_on_rejected_row_but_not_on_missing_timestamp(work, stations):
    loader = ObservationLoader(
        stations, work.observations, work.quarantine, strict=True
    )
    send(work, message(1, 1, at()), (2, at(), b"not json"))
    loader.drain(work.topic, work.checkpoint("load"), "earliest")
    send(work, message(3, 1, at()), message(4, 99, at()))
    with pytest.raises(
        StreamingQueryException, match="message 4 is refused: unknown_station"
    ):
        loader.drain(work.topic, work.checkpoint("load"))
    assert work.observations.read().count() == work.quarantine.read().count() == 1


def test_late_messages_raise_update_and_retract_alert(spark, work, stations):
    job = PressureDropAlerts(spark, work.path("alerts"), stations)
    steps = [
        (at(1), "1000", []),
        (at(-2), "1003", [3.0]),
        (at(-2), "1003", [3.0]),
        (at(-2, minutes=5), "1005", [5.0]),
        (at(-2, minutes=9), "1002.5", []),
    ]
    for offset, (record_time, pressure, expected_drops) in enumerate(steps):
        send(work, message(offset, 1, record_time, pressure=pressure))
        job.drain(work.topic, work.checkpoint("alerts"), "earliest")
        assert [row.drop_hpa for row in job.read().collect()] == expected_drops
    assert spark.read.parquet(job.alerts.path).count() == 3


def test_late_message_merges_two_sessions(spark, work, stations):
    job = ReportingSessions(spark, work.path("sessions"), stations)
    send(work, message(1, 1, at(0)), message(2, 1, at(3)))
    job.drain(work.topic, work.checkpoint("sessions"), "earliest")
    assert job.read().count() == 2
    send(work, message(3, 1, at(1.5)))
    job.drain(work.topic, work.checkpoint("sessions"))
    assert collect_sorted_rows(job.read()) == [(1, at(0), at(3), 3)]


def test_future_dated_and_late_messages_go_to_side_output(spark, work):
    schema = "station_id bigint, country_id bigint, country_name string"
    station_countries_df = make_df(spark, schema, [(1, 5, "Süd")])
    job = CountryHourly(spark, work.path("hourly"), lambda: station_countries_df)
    publish_times = [at(microseconds=-1), at(0), at(2), at(2, microseconds=1)]
    send(
        work, *(message(offset, 1, at(), ts) for offset, ts in enumerate(publish_times))
    )
    job.drain(work.topic, work.checkpoint("hourly"), "earliest")
    assert collect_sorted_rows(job.read()) == [(5, at(), "Süd", 2, 1, None, None)]
    side_output_df = job.untimely.read().select("msg_offset", "reasons")
    assert collect_sorted_rows(side_output_df) == [
        (0, "ahead_of_time"),
        (3, "too_late"),
    ]


def test_file_added_after_first_run_is_loaded_regardless_of_mtime(
    work, stations, tmp_path
):
    def add_file_and_drain(offset: int, mtime: int) -> None:
        path = tmp_path / "topic" / f"file {offset}.parquet"
        path.parent.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table("weather_messages", [message(offset, 1, at(offset))]), path
        )
        os.utime(path, (mtime, mtime))
        loader.drain(FolderTopic(work.spark, str(path.parent)), work.checkpoint("load"))

    loader = ObservationLoader(stations, work.observations, work.quarantine)
    for offset, mtime in enumerate([10**9, 10**9, 10**6]):
        add_file_and_drain(offset, mtime)
    assert collect_sorted_rows(work.observations.read().select("record_time")) == [
        (at(1),),
        (at(2),),
    ]


def test_uncommitted_publish_is_not_visible_to_readers(spark, work, stations):
    messages_df = make_df(spark, "message string", [(make_record_json(1, at()),)])
    work.topic.publish(messages_df, "batch")
    next(Path(work.topic.path).glob("*/_SUCCESS")).unlink()
    topic = FolderTopic(spark, work.topic.path)
    topic.publish(messages_df, "batch")
    loader = ObservationLoader(stations, work.observations, work.quarantine)
    loader.drain(topic, work.checkpoint("load"), "earliest")
    assert topic.read().count() == work.observations.read().count() == 1


def test_publish_does_not_scan_entire_topic(spark, work):
    def publish(num_messages: int) -> None:
        work.topic.publish(make_df(spark, "message string", [("{}",)] * num_messages))

    publish(500)
    publish(1)
    scanned_count, _ = count_scanned_and_shuffled_rows(spark, lambda: publish(1))
    assert scanned_count < 10
    assert work.topic.read().select("msg_offset").distinct().count() == 502


def test_stream_lists_table_directories_only_in_first_batch(
    spark, work, stations, monkeypatch
):
    for offset in range(3):
        send(work, message(offset, 1, at()))
    listings_by_batch = Counter()
    original_matching_names = filesystem.matching_names

    def matching_names_spy(session, folder: str, pattern: str) -> list[str]:
        listings_by_batch[
            spark.sparkContext.getLocalProperty("streaming.sql.batchId")
        ] += 1
        return original_matching_names(session, folder, pattern)

    monkeypatch.setattr(filesystem, "matching_names", matching_names_spy)
    loader = ObservationLoader(stations, work.observations, work.quarantine)
    topic = FolderTopic(spark, work.topic.path, maxFilesPerTrigger=1)
    loader.drain(topic, work.checkpoint("load"), "earliest")
    assert len(work.observations.batches()) == 3
    assert (
        listings_by_batch["0"] and not listings_by_batch["1"] + listings_by_batch["2"]
    )


@pytest.mark.parametrize("kind", [DistinctLoader, BackupWatch])
def test_small_batch_does_not_shuffle_full_day_of_history(spark, work, settings, kind):
    settings({"spark.sql.autoBroadcastJoinThreshold": 1000})

    def make_batch(seconds: range):
        messages_df = make_df(
            spark, "weather_messages", [message(n, 1, at(seconds=n)) for n in seconds]
        )
        archived_df = messages_df.filter("msg_offset % 2 = 0")
        uploads_df = archived_df.selectExpr("published_at AS uploaded_at", "payload")
        return messages_df.unionByName(uploads_df, allowMissingColumns=True)

    job = kind(spark, work.path("store"), lambda: spark.range(2))
    job.write_batch(make_batch(range(5000)), "history")
    _, shuffled_count = count_scanned_and_shuffled_rows(
        spark, lambda: job.write_batch(make_batch(range(0, 6000, 500)), "small")
    )
    assert shuffled_count < 300
