"""End-to-end CLI tests, from recorded responses to SQL queries on the loaded table."""

from __future__ import annotations

import shlex

import pytest

from stationflow import cli, plans
from stationflow.model import TABLES, TYPED_COLUMNS, WEATHER_DATA
from stationflow.sources.database import in_process_database
from stationflow.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_record_json,
    collect_sorted_rows,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, replacing `@` with `tmp_path`."""
    return lambda cmd: cli.main(
        [arg.replace("@", str(tmp_path)) for arg in shlex.split(cmd)]
    )


@pytest.fixture
def output(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == plans.__all__


def test_query_accepts_typed_parameters(run, output, awkward):
    date_args = "--set first=2024-03-09 --set last=2024-03-09"
    run(f"query replay_archive --data {awkward} {date_args} --output @/day")
    assert collect_sorted_rows(
        output("day").selectExpr("date(record_time)").distinct()
    ) == [(at().date(),)]


def test_collect_load_watch_and_sql(spark, run, output, awkward):
    topic_args = "--topic @/weather_messages"
    run(
        f"collect --data {awkward} --state @/state --archive @/raw_archive {topic_args}"
    )
    stream_args = (
        f"{topic_args} --topic-option maxFilesPerTrigger=2 --start earliest --drain"
    )
    run(
        f"load --data {awkward} --target @ --quarantine @/bad --checkpoint @/load {stream_args}"
    )
    run("sql 'SELECT * FROM weather_data' --data @ --output @/rows")
    assert_same_rows(
        output("rows").select(*TYPED_COLUMNS), plans.collect_to_table(spark, awkward)
    )

    run(
        f"watch backups --data @ --store @/backups --checkpoint @/watch {stream_args} --output @/lost"
    )
    assert output("lost").isEmpty()
    assert not output("backups/uploads").isEmpty()


def test_import_replay_recover_and_republish(spark, run, output, tmp_path, capsys):
    bucket = tmp_path / "bucket" / "weather_raw"
    bucket.mkdir(parents=True)
    for hour in (1, 2, 30):
        (bucket / f"weather_Arve_Sud_{at(hour)}.json").write_text(
            make_record_json(1, at(hour), temp_C=hour)
        )
    stations_df = make_df(spark, "weather_stations", [(1, "Mast", 1)])
    stations_df.write.parquet(f"{tmp_path}/tables/weather_stations")
    for _ in range(2):
        run("import-archive --bucket @/bucket --archive @/archive")

    one_day_args = "--archive @/archive --first 2024-03-09 --last 2024-03-09"
    run(f"replay {one_day_args} --output @/replayed")
    assert collect_sorted_rows(output("replayed").select("temp_c")) == [(1,), (2,)]
    database = in_process_database(spark)
    database.create_table(WEATHER_DATA, foreign_keys=False)
    for name, target in {"folder": "@/tables", "database": database.url}.items():
        recover_cmd = f"recover {one_day_args} --data @/tables --target '{target}' --quarantine @/bad"
        run(f"{recover_cmd} --output @/{name}")
        assert collect_sorted_rows(output(name).select("temp_c")) == [(1,), (2,)]
        run(f"{recover_cmd} --output @/{name}-again")
        assert output(f"{name}-again").isEmpty()
    capsys.readouterr()
    run("compact --warehouse @/tables")
    assert len(capsys.readouterr().out.split()) == 2
    run(
        "republish --archive @/archive --topic @/topic --since 2024-03-09T02:00 --output @/sent"
    )
    assert collect_sorted_rows(output("sent").select("record_time")) == [
        (at(2),),
        (at(30),),
    ]


def test_collect_fails_without_usable_responses(run, empty):
    with pytest.raises(SystemExit, match="no response was usable"):
        run(
            f"collect --data {empty} --state @/state --archive @/archive --topic @/topic"
        )


def test_replay_fails_when_archive_is_missing(run):
    with pytest.raises(FileNotFoundError, match="holds no archive"):
        run("replay --archive @/mistyped --first 2024-03-09 --last 2024-03-09")


def test_create_tables_supports_folder_and_database_targets(spark, run, tmp_path):
    for target in (str(tmp_path), in_process_database(spark).url):
        run(f"create-tables --target '{target}' --database created_by_hand")
        for name, spec in TABLES.items():
            table_df = Dataset(spark, target).read(name)
            assert (table_df.columns, table_df.count()) == (spec.columns, 0)
