"""Temperature aggregates by device and by site, updated whenever late readings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, sha2, unhex, window

from cinemetry.functions.clock import MICROS_PER_SECOND, from_epoch_micros
from cinemetry.functions.numbers import bucket, is_finite
from cinemetry.operators.totals import Totals
from cinemetry.plans.telemetry.messages import SUBSCRIPTION, accepted
from cinemetry.plans.telemetry.payloads import (
    validate_epoch_seconds,
    with_numeric_fields,
)
from cinemetry.plans.telemetry.readings import is_normal, has_event_time
from cinemetry.sources.datasets import load, load_stream
from cinemetry.sources.scratch import new_scratch_path
from cinemetry.sources.tables import DailyTableSpec, KeyedTableSpec, StoredTable
from cinemetry.streaming.ledger import DeduplicatedTable
from cinemetry.streaming.runner import run_stream

UNKNOWN_SITE = "unknown"

_TEMPERATURE_AGGREGATES = {
    "minima": ["min_temperature"],
    "maxima": ["max_temperature"],
    "means": ["mean_temperature"],
}
DEVICE_HOURS = KeyedTableSpec(
    "device_hours",
    Totals(["device_id", "hour_start"], "reading_count", **_TEMPERATURE_AGGREGATES),
)
COUNTED_MESSAGES = DailyTableSpec("counted_messages", "hour_start")
SITE_WINDOWS = KeyedTableSpec(
    "site_windows",
    Totals(["site", "window_start"], "reading_count", **_TEMPERATURE_AGGREGATES),
)
_SLICE_TOTALS = Totals(
    ["device_id", "slice"], "reading_count", **_TEMPERATURE_AGGREGATES
)

_WINDOW, _SLIDE = "1 hour", "15 minutes"


def run_device_hours(
    messages: DataFrame,
    output: str,
    topic_filter: str = SUBSCRIPTION,
    every: str | None = None,
) -> StoredTable:
    """Maintain the ``device_hours`` table directly from broker messages, bucketed hourly by device event time.

    Payloads resent by a device are deduplicated by their SHA-256 digest and counted once.
    """
    spark = messages.sparkSession
    dedup_table = DeduplicatedTable(spark, output, COUNTED_MESSAGES)
    hourly_table = DEVICE_HOURS.open(spark, output)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        hourly_table.append(
            _to_single_reading_summaries(dedup_table.admit(batch_df, tag)), tag
        )

    run_stream(
        _extract_temperatures(accepted(messages, topic_filter)),
        output,
        "device_hours",
        write_batch,
        every,
    )
    return hourly_table


def run_site_windows(
    readings: DataFrame, devices: DataFrame, output: str, every: str | None = None
) -> StoredTable:
    """Maintain the ``site_windows`` table of one-hour windows per site, sliding every 15 minutes."""
    windows_table = SITE_WINDOWS.open(readings.sparkSession, output)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        windows_table.append(_compute_partial_window_aggregates(batch_df, devices), tag)

    valid_df = readings.where(has_event_time() & is_normal("temperature")).select(
        "device_id", "measured_at", "temperature"
    )
    run_stream(valid_df, output, "site_windows", write_batch, every)
    return windows_table


def stream_messages_to_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly temperature aggregates per device from the raw message stream."""
    messages = load_stream(spark, data_dir, "sensor_messages", spread=True)
    return (
        run_device_hours(messages, new_scratch_path(spark, "device-hours"))
        .read()
        .drop("min_temperature")
    )


def stream_site_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature aggregates per site over one-hour sliding windows."""
    readings = load_stream(spark, data_dir, "sensor_readings")
    devices = load(spark, data_dir, "devices")
    return run_site_windows(
        readings, devices, new_scratch_path(spark, "site-windows")
    ).read()


def _extract_temperatures(log_df: DataFrame) -> DataFrame:
    event_seconds = floor(validate_epoch_seconds(col("timestamp")))
    return (
        with_numeric_fields(log_df, "temperature", "timestamp")
        .where(is_finite(col("temperature")) & event_seconds.isNotNull())
        .select(
            "device_id",
            from_epoch_micros(bucket(event_seconds, 3600) * MICROS_PER_SECOND).alias(
                "hour_start"
            ),
            "temperature",
            unhex(sha2("payload", 256)).alias("payload_digest"),
        )
    )


def _compute_partial_window_aggregates(
    readings: DataFrame, devices: DataFrame
) -> DataFrame:
    """Pre-aggregate readings by device and slide interval so high-volume devices add few rows to the site join."""
    bucketed_df = readings.withColumn("slice", window("measured_at", _SLIDE).start)
    return (
        _SLICE_TOTALS(_to_single_reading_summaries(bucketed_df))
        .join(devices.select("device_id", "site"), "device_id", "left")
        .fillna({"site": UNKNOWN_SITE})
        .withColumn("window_start", window("slice", _WINDOW, _SLIDE).start)
    )


def _to_single_reading_summaries(readings: DataFrame) -> DataFrame:
    """Convert each reading to a partial aggregate with a count of 1."""
    stat_cols = {
        f"{stat}_temperature": col("temperature") for stat in ("min", "max", "mean")
    }
    return readings.withColumns({"reading_count": lit(1), **stat_cols})
