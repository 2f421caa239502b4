"""Command-line interface: ``python -m cinemetry COMMAND --source ... --output ...``."""

import argparse
import logging
import re
import sys
from collections.abc import Callable, Sequence
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cinemetry.jobs import (
    analysis,
    cleaning,
    curation,
    merging,
    predictions,
    rollups,
    sensor_log,
    timing,
    word_count,
)
from cinemetry.jobs.reading_cleaning import run_reading_cleaning
from cinemetry.outputs import open_table
from cinemetry.plans.catalogue.deliveries import CsvMode
from cinemetry.plans.telemetry.history import RETENTION, state_at
from cinemetry.plans.telemetry.messages import SUBSCRIPTION
from cinemetry.queries import get_named_queries
from cinemetry.session import start_session
from cinemetry.sources.broker import MESSAGES_PER_BATCH, is_kafka, read_kafka_stream
from cinemetry.sources.datasets import read_dataset, read_dataset_stream
from cinemetry.sources.files import stream_file_paths
from cinemetry.sources.scratch import release_scratch
from cinemetry.sources.tables import StoredTable
from cinemetry.streaming import (
    alerts,
    catalogue,
    counters,
    gateway,
    readings,
    temperatures,
)
from cinemetry.streaming.word_count import run_running_word_count

Action = Callable[[SparkSession, argparse.Namespace], object]

_OPTIONS = {
    "source": {
        "required": True,
        "help": "input file or folder as a Hadoop URI; for messages also kafka://host/topic",
    },
    "output": {
        "required": True,
        "help": "folder for the tables, reports and checkpoints; any Hadoop URI",
    },
    "every": {
        "help": 'keep running and take a batch at this interval, such as "30 seconds"'
    },
    "files-per-batch": {
        "type": int,
        "help": "take at most this many files into one micro-batch",
    },
    "messages-per-batch": {
        "type": int,
        "default": MESSAGES_PER_BATCH,
        "help": "from Kafka (default: %(default)s)",
    },
    "topic-filter": {
        "default": SUBSCRIPTION,
        "help": "MQTT topic filter (default: %(default)s)",
    },
    "devices": {"required": True, "help": "the Parquet table of registered devices"},
    "line-mode": {
        "action": "store_true",
        "help": "take every line for a record, even inside quotes",
    },
    "infer-types": {
        "action": "store_true",
        "help": "find the column types in an extra pass",
    },
    "hours": {
        "type": float,
        "default": RETENTION / timedelta(hours=1),
        "help": "retention (default: %(default)s)",
    },
    "moment": {
        "required": True,
        "help": 'a time in UTC, such as "2025-04-01 12:00:00"',
    },
    "data": {
        "required": True,
        "help": "folder that holds the datasets as <name>.parquet",
    },
    "save": {"help": "write the whole result as a table here"},
    "table": {
        "required": True,
        "help": "a job's output location followed by the table's name",
    },
    "statement": {"required": True, "help": "Spark SQL on the view movies"},
}

# Jobs that read the catalogue CSV files.
_CSV_JOBS = {
    "clean": cleaning.run_cleaning,
    "analyze": analysis.run_analysis,
    "top-movies": timing.run_top_movies,
    "scaling-trial": timing.run_scaling_trial,
}

# Jobs that always read their input line by line.
_LINE_JOBS = {
    "line-load": timing.run_line_load,
    "word-count": word_count.run_word_count,
}

# Batch and streaming jobs that read Parquet, each paired with its expected input dataset.
_TABLE_JOBS = {
    "strict-load": (curation.run_strict_load, "movie_csv"),
    "normalize": (curation.run_normalizing, "movies"),
    "deduplicate": (curation.run_deduplication, "movies"),
    "start-catalogue": (merging.start_catalogue, "movies"),
    "merge-deliveries": (merging.merge_deliveries, "movie_csv"),
    "clean-and-report": (cleaning.run_cleaning_with_report, "movies"),
    "predict-scores": (predictions.run_score_prediction, "movies"),
    "predict-genres": (predictions.run_genre_prediction, "movies"),
    "clean-readings": (run_reading_cleaning, "sensor_readings"),
    "rollups": (rollups.load_rollups, "sensor_readings"),
}
_STREAM_JOBS = {
    "unique-readings": (readings.run_reading_deduplication, "sensor_readings"),
    "sessions": (readings.run_sessions, "sensor_readings"),
    "voltage-alerts": (alerts.run_voltage_alerts, "sensor_readings"),
    "visit-counters": (counters.run_visit_counters, "api_requests"),
    "running-word-count": (run_running_word_count, "documents"),
}

# Streaming jobs that consume broker messages.
_MESSAGE_JOBS = {
    "gateway": gateway.run_gateway,
    "message-log": gateway.run_log,
    "latest-state": gateway.run_latest_state,
    "quarantine": gateway.run_quarantine,
    "device-hours": temperatures.run_device_hours,
}

# Jobs that read the log in a gateway's output location and write to the same location.
_LOG_JOBS = {
    "parse-readings": sensor_log.run_reading_parser,
    "state-history": sensor_log.run_state_history,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. On failure, print the error and return exit status 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s", stream=sys.stdout)
    logging.getLogger("cinemetry").setLevel(logging.INFO)
    spark = start_session(f"cinemetry {args.command}")
    try:
        _show_result(args.action(spark, args), args.rows)
    except (PySparkException, Py4JJavaError, OSError, ValueError) as error:
        print(f"{args.command} failed: {error}", file=sys.stderr)
        return 1
    finally:
        release_scratch(spark)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cinemetry")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, doc_source: Callable, options: Sequence[str], action: Action
    ) -> argparse.ArgumentParser:
        summary = _docstring_summary(doc_source)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="rows of the result to print (default: 20)",
        )
        subparser.set_defaults(action=action)
        return subparser

    io_options = ["source", "output"]
    stream_options = [*io_options, "every", "files-per-batch"]
    csv_options = ["line-mode", "infer-types"]
    for name, job in _CSV_JOBS.items():
        add_command(name, job, [*io_options, *csv_options], _run_csv_job)
    for name, job in _LINE_JOBS.items():
        add_command(name, job, io_options, _run_line_job)
    for name, (job, _) in _TABLE_JOBS.items():
        add_command(name, job, io_options, _run_table_job)
    for name, (job, dataset) in _STREAM_JOBS.items():
        add_command(name, job, stream_options, _run_stream_job)
    for name, job in _MESSAGE_JOBS.items():
        add_command(
            name,
            job,
            [*stream_options, "messages-per-batch", "topic-filter"],
            _run_message_job,
        )
    for name, job in _LOG_JOBS.items():
        add_command(name, job, ["output"], _run_log_job)
    add_command(
        "site-windows",
        temperatures.run_site_windows,
        [*stream_options, "devices"],
        _run_site_windows,
    )
    add_command(
        "catalogue-ingest",
        catalogue.run_catalogue_ingest,
        stream_options,
        _run_catalogue_ingest,
    )
    add_command(
        "replay-dead-letters",
        sensor_log.replay_dead_letters,
        ["output"],
        _replay_dead_letters,
    )
    add_command("trim-log", sensor_log.trim_log, ["output", "hours"], _trim_log)
    add_command("state-at", _query_state_at, ["output", "moment"], _query_state_at)
    add_command("scaling-report", timing.scaling_report, ["output"], _scaling_report)
    add_command("query", _run_query, ["data", "save"], _run_query).add_argument(
        "name", choices=get_named_queries(), metavar="NAME"
    )
    add_command("sql", _run_sql, ["source", "statement", *csv_options], _run_sql)
    add_command("show", _read_table, ["table"], _read_table)
    add_command("compact", _compact_table, ["table"], _compact_table)
    add_command("obsolete", _list_obsolete_folders, ["table"], _list_obsolete_folders)
    return parser


def _docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring, without the return value description."""
    first_line = function.__doc__.splitlines()[0].replace("``", "")
    return re.sub(r", and return \w+(?=\.)| and return| Returns .*", "", first_line)


def _run_csv_job(spark: SparkSession, given: argparse.Namespace) -> object:
    return _CSV_JOBS[given.command](
        spark, given.source, given.output, CsvMode(given.line_mode, given.infer_types)
    )


def _run_line_job(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    return _LINE_JOBS[given.command](spark, given.source, given.output)


def _run_table_job(spark: SparkSession, given: argparse.Namespace) -> object:
    job, dataset = _TABLE_JOBS[given.command]
    return job(read_dataset(spark, given.source, dataset), given.output)


def _run_stream_job(spark: SparkSession, given: argparse.Namespace) -> None:
    job, dataset = _STREAM_JOBS[given.command]
    job(
        read_dataset_stream(spark, given.source, dataset, given.files_per_batch),
        given.output,
        given.every,
    )


def _run_message_job(spark: SparkSession, given: argparse.Namespace) -> None:
    if is_kafka(given.source):
        messages = read_kafka_stream(spark, given.source, given.messages_per_batch)
    else:
        messages = read_dataset_stream(
            spark, given.source, "sensor_messages", given.files_per_batch
        )
    _MESSAGE_JOBS[given.command](
        messages, given.output, given.topic_filter, given.every
    )


def _run_log_job(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    return _LOG_JOBS[given.command](
        gateway.GatewayTables(spark, given.output).log.read(), given.output
    )


def _run_site_windows(spark: SparkSession, given: argparse.Namespace) -> None:
    stream = read_dataset_stream(
        spark, given.source, "sensor_readings", given.files_per_batch
    )
    temperatures.run_site_windows(
        stream, read_dataset(spark, given.devices, "devices"), given.output, given.every
    )


def _run_catalogue_ingest(spark: SparkSession, given: argparse.Namespace) -> None:
    file_paths = stream_file_paths(spark, given.source, given.files_per_batch)
    catalogue.run_catalogue_ingest(file_paths, given.output, given.every)


def _replay_dead_letters(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    return sensor_log.replay_dead_letters(gateway.GatewayTables(spark, given.output))


def _trim_log(spark: SparkSession, given: argparse.Namespace) -> None:
    tables = gateway.GatewayTables(spark, given.output)
    sensor_log.trim_log(tables, timedelta(hours=given.hours))
    for folder in tables.log.obsolete():
        print(f"obsolete: {folder}")


def _query_state_at(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Look up each device's state at a past moment, in the table that state-history wrote."""
    history = StoredTable(spark, f"{given.output}/state_history").read()
    return state_at(history, lit(given.moment).cast("timestamp_ntz"))


def _scaling_report(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    return timing.scaling_report(spark, given.output)


def _run_query(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run a named query on a data folder."""
    result = get_named_queries()[given.name](spark, given.data)
    return StoredTable(spark, given.save).replace(result) if given.save else result


def _run_sql(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run SQL against the catalogue CSV files, registered as the temporary view movies."""
    CsvMode(given.line_mode, given.infer_types).read(
        spark, given.source
    ).createOrReplaceTempView("movies")
    return spark.sql(given.statement)


def _read_table(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Print the first rows of a table that a job has written."""
    return open_table(spark, given.table).read()


def _compact_table(spark: SparkSession, given: argparse.Namespace) -> None:
    """Compact a table into one folder of plain Parquet files. Its job must be stopped first."""
    open_table(spark, given.table).compact()


def _list_obsolete_folders(spark: SparkSession, given: argparse.Namespace) -> None:
    """List a table's obsolete folders, which can be deleted to reclaim storage."""
    for folder in open_table(spark, given.table).obsolete():
        print(folder)


def _show_result(result: object, rows: int) -> None:
    if isinstance(result, DataFrame) and rows:
        result.show(rows, truncate=40)
    elif isinstance(result, dict) and rows:
        for name, table in result.items():
            print(name)
            _show_result(table, rows)
