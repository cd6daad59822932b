"""Test tables, the archive, topics, databases and the shared directory."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, raise_error, when

from stationflow import plans
from stationflow.model import CITIES, TABLES, TYPED_SCHEMA, WEATHER_DATA
from stationflow.session import checkpoint, create_scratch_dir, get_shared_dir
from stationflow.sources.archive import (
    KEY_DATE_PARTITIONING,
    RECORD_DATE_PARTITIONING,
    Archive,
    read_record_files,
)
from stationflow.sources.database import DIALECTS, Database, in_process_database
from stationflow.sources.dataset import Dataset
from stationflow.sources.tables import KeyedTable, MergedTable, ObservationTable, Table
from stationflow.sources.topics import FolderTopic, KafkaTopic, from_kafka_rows
from tests.support import at, make_df, make_record_json, collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "it's a table"), "id bigint")


def ids(table: Table, **read_options: str) -> list[int]:
    return [row[0] for row in collect_sorted_rows(table.read(**read_options))]


def test_append_is_idempotent_and_replace_does_not_duplicate_rows(spark, table):
    assert table.is_new() and ids(table) == []
    table.append(spark.range(2), "first")
    table.append(spark.range(9), "first")
    table.append(spark.range(1), "second")
    assert ids(table) == [0, 0, 1]
    snapshot_df = table.read()
    table.replace(table.read().distinct(), "cleaned")
    table.append(spark.range(9), "first")
    assert ids(table) == [0, 1]
    assert ids(table, before="cleaned") == [0, 0, 1]
    assert snapshot_df.count() == 3


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(spark.range(2))
    failing_df = spark.range(9).filter(
        when(col("id") == 7, raise_error("lost")).isNull()
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        write(table, failing_df, "retried")
    assert ids(table) == [0, 1]
    write(table, spark.range(5, 6), "retried")
    assert 5 in ids(table)


def test_files_without_success_marker_are_ignored(spark, table):
    table.append(spark.range(3), "cut-off")
    [marker] = Path(table.path).glob("*/_SUCCESS")
    marker.unlink()
    reopened = Table(spark, table.path, "id bigint")
    assert ids(reopened) == []
    reopened.append(spark.range(3), "cut-off")
    assert ids(reopened) == [0, 1, 2]
    assert reopened.unused_folders() == [str(marker.parent)]


def test_compaction_preserves_rows_and_supersedes_old_commits(spark, table):
    for start in range(3):
        table.append(spark.range(start, start + 1))
    table.compact()
    assert ids(table) == [0, 1, 2]
    assert len(table.read().inputFiles()) == 1
    assert len(table.unused_folders()) == 3


def test_append_rejects_directory_with_unmanaged_files(spark, table):
    spark.range(3).write.parquet(table.path)
    with pytest.raises(ValueError, match="no part of a table"):
        table.append(spark.range(1))


def test_append_rejects_path_traversal_in_batch_name(spark, table):
    with pytest.raises(ValueError, match="batch name"):
        table.append(spark.range(1), "../elsewhere")


def test_registered_table_exposes_only_active_commits(spark, table):
    table.register("registered_ids")
    assert spark.table("registered_ids").count() == 0
    table.append(spark.range(5))
    table.replace(spark.range(2))
    table.register("registered_ids")
    assert collect_sorted_rows(spark.sql("SELECT * FROM registered_ids")) == [
        (0,),
        (1,),
    ]


def test_merged_table_compacts_old_commits_without_changing_result(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    totals_table = MergedTable(spark, str(tmp_path), "id bigint, n bigint", sum_by_id)
    totals_table.FOLD_SPANS = (4, 2)
    for step, expected_file_count in enumerate([1, 1, 2, 1, 2, 2, 3, 2], 1):
        if step == 4:
            (tmp_path / "commit=0000000004-1-failed").mkdir()
        totals_table.merge(spark.range(2).withColumn("n", lit(step)), f"step-{step}")
        assert collect_sorted_rows(totals_table.read()) == [
            (key, step * (step + 1) // 2) for key in (0, 1)
        ]
        assert len(totals_table.read().inputFiles()) == expected_file_count


def test_keyed_table_applies_upserts_and_deletes(spark, tmp_path):
    names_table = KeyedTable(spark, str(tmp_path), "id bigint, name string", ["id"])
    names_table.FOLD_SPANS = (2,)
    changes = [
        (1, "z", None),
        (2, "y", False),
        (1, None, False),
        (2, "y", True),
        (3, "x", True),
    ]
    for change in changes:
        names_table.merge(
            make_df(spark, "id bigint, name string, deleted boolean", [change])
        )
    assert collect_sorted_rows(names_table.read()) == [(1, None)]


def test_generated_ids_continue_from_max_id_after_any_write(spark, tmp_path):
    observations = ObservationTable(spark, str(tmp_path))
    batch_df = checkpoint(
        make_df(spark, TYPED_SCHEMA, [(1, at(0)), (1, at(30))]).repartition(3)
    )
    observations.insert(batch_df, "a")
    observations.insert(batch_df, "a")
    observations.insert(batch_df, "b")
    ObservationTable(spark, str(tmp_path)).append(
        make_df(spark, "weather_data", [(40, 1, at())])
    )
    observations.insert(batch_df, "c")
    assert ids(observations) == [1, 2, 3, 4, 40, 41, 42]
    assert observations.read_days([(at(30) - datetime(1970, 1, 1)).days]).count() == 3


@pytest.mark.parametrize(
    "layout",
    [RECORD_DATE_PARTITIONING, KEY_DATE_PARTITIONING],
    ids=["by_record", "by_key"],
)
def test_archive_round_trip_preserves_bytes(spark, tmp_path, layout):
    # Synthetic bodies, including non-JSON text and invalid UTF-8.
    bodies = [
        make_record_json(1, at()).encode(),
        b"",
        b' "a"\r\n\\\x00\t',
        "é🌬 ".encode(),
        b"\xff\xc3(",
    ]
    key = "weather_raw/weather_a_b_2001-01-01 00:00:00.json"
    rows = [(key, at(microseconds=index), body) for index, body in enumerate(bodies)]
    objects_df = make_df(
        spark, "object_key string, uploaded_at timestamp, body binary", rows
    )
    Archive(spark, str(tmp_path), layout).append(
        objects_df.withColumn("body", expr("string(body)"))
    )

    reopened = Archive(spark, str(tmp_path))
    assert reopened.layout == layout
    assert (
        collect_sorted_rows(reopened.objects().withColumn("body", expr("binary(body)")))
        == rows
    )
    single_day_df = reopened.objects(at().date(), at().date())
    assert single_day_df.count() == (
        1 if layout == RECORD_DATE_PARTITIONING else len(rows)
    )


def test_record_files_use_relative_path_as_object_key(spark, tmp_path):
    key = "weather_raw/weather_D'Um, 100%_Sud_2024-03-09 10:00:00.json"
    (tmp_path / "weather_raw").mkdir()
    (tmp_path / key).write_text("{\n}")
    (tmp_path / "_empty.gz").touch()
    objects_df = read_record_files(spark, str(tmp_path)).drop("uploaded_at")
    assert collect_sorted_rows(objects_df) == [("_empty.gz", ""), (key, "{\n}")]


def test_folder_topic_returns_unique_offsets_and_utf8_payloads(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    assert topic.read().count() == 0
    messages_df = make_df(spark, "message string", [("é",), ("é",), ("b",)])
    for batch in ("one", "one", "two"):
        topic.publish(messages_df, batch)
    offsets, _, payloads = zip(*collect_sorted_rows(topic.read()))
    assert len(set(offsets)) == 6
    assert sorted(payloads) == [b"b"] * 2 + ["é".encode()] * 4


def test_kafka_options_and_row_conversion(spark):
    # The password is a dummy value.
    topic = KafkaTopic(
        spark, "a:9092,b:9092", "readings", {"kafka.ssl.key.password": "made-up"}
    )
    common_options = {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "kafka.ssl.key.password": "made-up",
    }
    read_options = {"subscribe": "readings", "startingOffsets": "latest"}
    assert topic.source_options("latest") == common_options | read_options
    assert topic.sink_options() == common_options | {"topic": "readings"}
    assert "made-up" not in repr(topic)
    with pytest.raises(ValueError, match="start must be"):
        topic.source_options("newest")

    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    kafka_df = make_df(spark, schema, [(0, 5, at(), b"x"), (1, 5, at(), None)])
    assert collect_sorted_rows(from_kafka_rows(kafka_df)) == [
        (5, at(), b"x"),
        (2**48 + 5, at(), None),
    ]


def test_database_round_trip_preserves_values_in_non_utc_session(spark, settings):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    boundary_values = (
        -32768,
        32767,
        0.1,
        3.4e38,
        0,
        "🌬" * 5,
        1e-40,
        1013.2,
        0.0,
        -(2**31),
        7,
        " É ",
    )
    rows = [
        (2**60, dst_gap_time, *boundary_values),
        (1, datetime(1969, 12, 31, 23, 59, 59), *[None] * 5, "", *[None] * 6),
    ]
    typed_df = checkpoint(make_df(spark, TYPED_SCHEMA, rows))
    expected = collect_sorted_rows(typed_df.union(typed_df))
    settings({"spark.sql.session.timeZone": "America/New_York"})
    table = in_process_database(spark).create_table(
        WEATHER_DATA, "readings", foreign_keys=False
    )
    table.insert(typed_df)
    table.insert(typed_df)
    assert collect_sorted_rows(table.read().drop("id")) == expected
    assert table.read().filter("id > 0").select("id").distinct().count() == 4


def test_database_enforces_foreign_keys_and_supports_queries(spark):
    database = in_process_database(spark)
    rows = {
        "continents": (0, "North"),
        "countries": (0, 1, "Süd", "SU"),
        "cities": (0, 1, "Arve"),
        "weather_stations": (0, "Mast", 1, None),
        "station_operation": (0, 1, "repair", date(2024, 2, 29), None, "two\nlines"),
        "weather_data": (0, 1, at()),
    }
    for name, spec in TABLES.items():
        database.create_table(spec).insert(make_df(spark, name, [rows[name]]))
    with pytest.raises(Py4JJavaError, match="foreign key"):
        database.table(CITIES).insert(make_df(spark, "cities", [(0, 44, "Stateless")]))
    joined_df = plans.operations_with_station(spark, database.url)
    assert collect_sorted_rows(joined_df) == [
        (1, *rows["station_operation"][1:], "Mast", None, "Arve")
    ]


def test_mysql_table_definition():
    assert DIALECTS["mysql"].create_table(CITIES, "cities") == (
        "CREATE TABLE cities (id BIGINT NOT NULL AUTO_INCREMENT PRIMARY KEY, "
        "country_id BIGINT NOT NULL, city_name VARCHAR(255) NOT NULL, "
        "FOREIGN KEY (country_id) REFERENCES countries (id)) "
        "CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_ai_ci"
    )


def test_credentials_are_read_from_environment_and_omitted_from_repr(
    spark, monkeypatch
):
    # These are dummy credentials.
    monkeypatch.setenv("STATIONFLOW_DB_USER", "made-up-user")
    monkeypatch.setenv("STATIONFLOW_DB_PASSWORD", "made-up-password")
    database = Database.from_environment(
        spark, "jdbc:mysql://db.example.invalid/weather"
    )
    assert database.properties == {
        "user": "made-up-user",
        "password": "made-up-password",
    }
    assert "made-up" not in repr(database.table())


def test_dataset_reads_plain_parquet_directories(spark, tmp_path):
    make_df(spark, "cities", [(1, 2, "Arve")]).write.partitionBy("id").parquet(
        f"{tmp_path}/cities"
    )
    assert collect_sorted_rows(Dataset(spark, str(tmp_path)).read("cities")) == [
        (1, 2, "Arve")
    ]


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="cities"):
        Dataset(spark, str(tmp_path)).read("cities")


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first = create_scratch_dir(spark)
    second = create_scratch_dir(spark)
    assert first != second
    assert first.startswith(get_shared_dir(spark))


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
