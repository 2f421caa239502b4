"""Streaming deduplication and per-device sessionization of sensor readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nanvl

from cinemetry.operators.sessions import Sessions
from cinemetry.plans.telemetry.readings import NORMAL_RANGES
from cinemetry.sources.datasets import load_stream
from cinemetry.sources.scratch import new_scratch_path
from cinemetry.sources.tables import DailyTableSpec, KeyedTableSpec, StoredTable
from cinemetry.streaming.ledger import DeduplicatedTable
from cinemetry.streaming.runner import run_stream

_DEVICE_SESSIONIZER = Sessions(
    ["device_id"], gap=timedelta(minutes=30), count="reading_count"
)
SESSIONS = KeyedTableSpec("sessions", _DEVICE_SESSIONIZER.join)
UNIQUE_READINGS = DailyTableSpec("unique_readings", "measured_at")


def run_reading_deduplication(
    readings: DataFrame, output: str, every: str | None = None
) -> DeduplicatedTable:
    """Maintain the ``unique_readings`` table, deduplicating readings by value and treating NaN as null."""
    dedup_table = DeduplicatedTable(readings.sparkSession, output, UNIQUE_READINGS)
    measure_cols = [nanvl(name, lit(None)).alias(name) for name in NORMAL_RANGES]
    normalized_df = readings.select("device_id", "seq", "measured_at", *measure_cols)
    run_stream(normalized_df, output, "unique_readings", dedup_table.admit, every)
    return dedup_table


def run_sessions(
    readings: DataFrame, output: str, every: str | None = None
) -> StoredTable:
    """Maintain the ``sessions`` table. A device's session ends after more than 30 minutes of inactivity."""
    sessions_table = SESSIONS.open(readings.sparkSession, output)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        sessions_table.upsert(_DEVICE_SESSIONIZER.find(batch_df, "received_at"), tag)

    run_stream(
        readings.select("device_id", "received_at"),
        output,
        "sessions",
        write_batch,
        every,
    )
    return sessions_table


def stream_reading_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with duplicate deliveries removed."""
    readings = load_stream(spark, data_dir, "sensor_readings")
    return run_reading_deduplication(
        readings, new_scratch_path(spark, "unique-readings")
    ).read()


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions during which each device was online."""
    return run_sessions(
        load_stream(spark, data_dir, "sensor_readings"),
        new_scratch_path(spark, "sessions"),
    ).read()
