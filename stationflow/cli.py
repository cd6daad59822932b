"""Command-line interface. Paths and URLs are arguments; secrets come only from the environment."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from stationflow import plans
from stationflow.functions.clock import current_hour
from stationflow.jobs import recovery
from stationflow.jobs.collection import Collector
from stationflow.jobs.warehouse import Warehouse
from stationflow.model import TABLES
from stationflow.session import build_session
from stationflow.sources.archive import Archive, read_record_files
from stationflow.sources.database import Database, is_jdbc
from stationflow.sources.dataset import Dataset
from stationflow.sources.service import HttpTransport
from stationflow.sources.tables import ObservationStore, ObservationTable, Table
from stationflow.sources.topics import FolderTopic, KafkaTopic, StartingOffsets, Topic
from stationflow.streaming.alerts import PressureDropAlerts
from stationflow.streaming.backups import BackupWatch
from stationflow.streaming.job import StreamJob
from stationflow.streaming.loader import (
    QUARANTINE_SCHEMA,
    DistinctLoader,
    ObservationLoader,
    release_quarantined,
)
from stationflow.streaming.stations import CurrentConditions, SilenceWatch
from stationflow.streaming.windows import CountryHourly, ReportingSessions, SlidingWind

Arguments = argparse.Namespace

_STATION_STREAM_JOBS = {
    "deduplicate": DistinctLoader,
    "current-conditions": CurrentConditions,
    "silent-stations": SilenceWatch,
    "sliding-wind": SlidingWind,
    "reporting-sessions": ReportingSessions,
    "pressure-drops": PressureDropAlerts,
}
_PARAMETER_TYPES = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    float: float,
}


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _required_option(description: str, **kwargs: object) -> dict[str, object]:
    return {"required": True, "help": description, **kwargs}


def _key_value_option(description: str) -> dict[str, object]:
    return {
        "action": "append",
        "default": [],
        "type": _pair,
        "metavar": "K=V",
        "help": description,
    }


_ARGUMENTS = {
    "name": {
        "choices": plans.__all__,
        "metavar": "NAME",
        "help": "a query shown by `list`",
    },
    "job": {"choices": [*_STATION_STREAM_JOBS, "country-hourly", "backups"]},
    "statement": {"help": "Spark SQL over the tables, by their names"},
    "--data": _required_option(
        "folder of input tables, or a jdbc: address of the model tables"
    ),
    "--topic": _required_option("kafka://host:port[,host:port]/name, or a folder"),
    "--topic-option": _key_value_option(
        "an option for the Kafka connector or the file stream"
    ),
    "--archive": _required_option("folder of the raw archive"),
    "--bucket": _required_option("folder or bucket with one file per record"),
    "--state": _required_option(
        "folder for fetched batches and their delivery receipts"
    ),
    "--target": _required_option("folder of the model tables, or a jdbc: address"),
    "--warehouse": _required_option("folder of the model tables"),
    "--table": {"default": "weather_data", "help": "name of the observation table"},
    "--database": {"default": "weather", "help": "catalog name for the tables"},
    "--quarantine": _required_option("folder for refused rows and their reasons"),
    "--batch": _required_option(
        "a name for this run; repeat it to finish an interrupted one"
    ),
    "--store": _required_option("folder for the job's tables"),
    "--checkpoint": _required_option("lasting folder for the stream's progress"),
    "--start": {
        "choices": get_args(StartingOffsets),
        "default": "latest",
        "help": "for the first start",
    },
    "--drain": {"action": "store_true", "help": "stop when the backlog is done"},
    "--interval": {"default": "0 seconds", "help": "least time between micro-batches"},
    "--strict": {"action": "store_true", "help": "stop at a refused row"},
    "--scheduled-at": {
        "type": datetime.fromisoformat,
        "help": "UTC; by default this hour",
    },
    "--retry-delay": {
        "type": float,
        "default": 60.0,
        "help": "seconds before the retry",
    },
    "--tasks": {
        "type": int,
        "default": 8,
        "help": "tasks that call the service at once",
    },
    "--first": _required_option("first UTC date", type=date.fromisoformat),
    "--last": _required_option("last UTC date, included", type=date.fromisoformat),
    "--since": _required_option(
        "UTC time that the topic reaches back to", type=datetime.fromisoformat
    ),
    "--set": _key_value_option(
        "a parameter of the query, such as work_dir or split_at"
    ),
    "--output": {
        "help": "new folder for the whole result as Parquet; else its top is shown"
    },
}


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query."""
    query_func = getattr(plans, args.name)
    type_hints = get_type_hints(query_func)
    params = {
        name: _PARAMETER_TYPES.get(type_hints.get(name), str)(raw_value)
        for name, raw_value in args.set
    }
    return query_func(spark, args.data, **params)


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL statement against the input tables."""
    Dataset(spark, args.data).create_views()
    return spark.sql(args.statement)


def create_tables(spark: SparkSession, args: Arguments) -> None:
    """Create the six empty model tables in a directory or database."""
    if is_jdbc(args.target):
        for spec in TABLES.values():
            Database.from_environment(spark, args.target).create_table(spec)
    else:
        Warehouse(spark, args.target, args.database).create()


def poll(spark: SparkSession, args: Arguments) -> None:
    """Poll the live API for all stations, then archive and publish the results. Run hourly."""
    places = Dataset(spark, args.data).places("countries")
    transport = HttpTransport.from_environment(tasks=args.tasks)
    scheduled_at = args.scheduled_at or current_hour()
    _report_collection_result(
        _build_collector(spark, args).poll(
            transport, places, scheduled_at, args.retry_delay
        ),
        args,
    )


def collect(spark: SparkSession, args: Arguments) -> None:
    """Archive and publish new responses from the api_responses table."""
    dataset = Dataset(spark, args.data)
    _report_collection_result(
        _build_collector(spark, args).catch_up(
            dataset.responses, dataset.places("countries")
        ),
        args,
    )


def load(spark: SparkSession, args: Arguments) -> None:
    """Stream the topic into the observation table."""
    dataset = Dataset(spark, args.data)
    target = _build_target_store(spark, args)
    quarantine = Table(spark, args.quarantine, QUARANTINE_SCHEMA)
    _run(
        ObservationLoader(lambda: dataset.stations, target, quarantine, args.strict),
        spark,
        args,
    )


def release(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load quarantined messages that now pass validation. Stop the load job first."""
    quarantine = Table(spark, args.quarantine, QUARANTINE_SCHEMA)
    stations = Dataset(spark, args.data).stations
    return release_quarantined(
        quarantine, stations, _build_target_store(spark, args), args.batch
    )


def watch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job that keeps a table up to date from the topic."""
    dataset = Dataset(spark, args.data)
    if args.job == "backups":
        job = BackupWatch(spark, args.store, dataset.uploads())
    elif args.job == "country-hourly":
        job = CountryHourly(spark, args.store, lambda: dataset.places("countries"))
    else:
        job = _STATION_STREAM_JOBS[args.job](
            spark, args.store, lambda: dataset.stations
        )
    _run(job, spark, args)
    return job.read()


def replay(spark: SparkSession, args: Arguments) -> DataFrame:
    """Parse archived records in a date range into typed rows."""
    return recovery.replay_archive(
        _open_existing_archive(spark, args), args.first, args.last
    )


def recover(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill missing observations from the archive for a date range."""
    return recovery.recover_from_archive(
        _open_existing_archive(spark, args).objects(args.first, args.last),
        Dataset(spark, args.data).stations,
        _build_target_store(spark, args),
        Table(spark, args.quarantine, recovery.REFUSED_OBJECT_SCHEMA),
        (args.first, args.last),
    )


def republish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish archived records that are missing from the topic."""
    archived_df = _open_existing_archive(spark, args).objects(args.since.date())
    topic = _build_topic(spark, args)
    return recovery.republish_unsent(archived_df, topic.read(), topic, args.since)


def import_archive(spark: SparkSession, args: Arguments) -> DataFrame:
    """Import a bucket of single-record files into the archive, preserving existing records."""
    archive = Archive(spark, args.archive)
    recovery.import_objects(read_record_files(spark, args.bucket), archive)
    return recovery.archive_manifest(archive)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the observation table into large files and print the directories no longer in use."""
    table = ObservationTable(spark, f"{args.warehouse}/{args.table}")
    table.compact()
    print(*table.unused_folders(), sep="\n")


def _open_existing_archive(spark: SparkSession, args: Arguments) -> Archive:
    archive = Archive(spark, args.archive)
    if archive.is_new():
        raise FileNotFoundError(f"{args.archive} holds no archive; see import-archive")
    return archive


def _build_target_store(spark: SparkSession, args: Arguments) -> ObservationStore:
    if is_jdbc(args.target):
        return Database.from_environment(spark, args.target).table(name=args.table)
    return ObservationTable(spark, f"{args.target}/{args.table}")


def _build_topic(spark: SparkSession, args: Arguments) -> Topic:
    options = dict(args.topic_option)
    if args.topic.startswith("kafka://"):
        brokers, _, topic_name = args.topic.removeprefix("kafka://").partition("/")
        return KafkaTopic(spark, brokers, topic_name, options)
    return FolderTopic(spark, args.topic, **options)


def _build_collector(spark: SparkSession, args: Arguments) -> Collector:
    return Collector(
        args.state, Archive(spark, args.archive), _build_topic(spark, args)
    )


def _report_collection_result(messages: DataFrame, args: Arguments) -> None:
    """Print the message count, or exit with an error if it is zero.

    Individual station failures are tolerated, but a scheduler should see an empty run as failed.
    """
    if not (n_messages := messages.count()):
        raise SystemExit(
            f"no response was usable; the reasons are in {args.state}/fetches"
        )
    print(f"{n_messages} messages archived and published")


def _run(job: StreamJob, spark: SparkSession, args: Arguments) -> None:
    trigger = (
        {"availableNow": True} if args.drain else {"processingTime": args.interval}
    )
    job.start(
        _build_topic(spark, args), args.checkpoint, args.start, **trigger
    ).awaitTermination()


_TOPIC_ARGS = "--topic --topic-option"
_STREAM_ARGS = f"{_TOPIC_ARGS} --checkpoint --start --drain --interval"

_COMMANDS: dict[Callable[[SparkSession, Arguments], DataFrame | None], str] = {
    query: "name --data --set --output",
    sql: "statement --data --output",
    create_tables: "--target --database",
    poll: f"--data --state --archive {_TOPIC_ARGS} --scheduled-at --retry-delay --tasks",
    collect: f"--data --state --archive {_TOPIC_ARGS}",
    load: f"--data --target --table --quarantine --strict {_STREAM_ARGS}",
    release: "--data --target --table --quarantine --batch --output",
    watch: f"job --data --store {_STREAM_ARGS} --output",
    replay: "--archive --first --last --output",
    recover: "--archive --first --last --data --target --table --quarantine --output",
    republish: f"--archive --since {_TOPIC_ARGS} --output",
    import_archive: "--bucket --archive --output",
    compact: "--warehouse --table",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per handler, using its docstring as the help text."""
    parser = argparse.ArgumentParser(prog="stationflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for handler, arg_names in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        summaries = {
            name: getattr(plans, name).__doc__.splitlines()[0] for name in plans.__all__
        }
        print(
            "".join(f"{name:33} {summary}\n" for name, summary in summaries.items()),
            end="",
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stationflow").setLevel(logging.INFO)
    result = args.run(build_session(f"stationflow {args.command}"), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
