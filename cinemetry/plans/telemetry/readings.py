"""Shared column definitions, predicates and deduplication for sensor readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cinemetry.operators.ranking import keep_first
from cinemetry.operators.sequences import Sequences

# The inclusive range that a healthy sensor reports for each measure.
NORMAL_RANGES = {
    "temperature": (15.0, 35.0),
    "humidity": (40.0, 80.0),
    "voltage": (4.5, 5.5),
}

ARRIVAL_ORDER = ("received_at", "reading_id")
MEASURED_ORDER = ("measured_at", "reading_id")

# Deduplication key: rows that share it are deliveries of the same reading. Event time comes first because
# readings are stored roughly in that order, which makes sorting by this key cheap.
READING_KEY = ("measured_at", "device_id", "seq")


def is_normal(measure: str) -> Column:
    """Return whether ``measure`` is within its normal range."""
    return col(measure).between(*NORMAL_RANGES[measure])


def has_event_time() -> Column:
    """Return whether the reading has a device-reported event time."""
    return col("measured_at").isNotNull()


def deduplicate_readings(readings: DataFrame, *measures: str) -> DataFrame:
    """Keep the first delivery of each reading, with its key, arrival columns and the given ``measures``."""
    return keep_first(
        readings.select(*READING_KEY, *ARRIVAL_ORDER, *measures),
        READING_KEY,
        ARRIVAL_ORDER,
    )


def sequence_by_event_time(readings: DataFrame, *measures: str) -> Sequences:
    """Deduplicate each device's readings and order them by event time, dropping those without one."""
    timestamped = readings.where(has_event_time()).select(
        *READING_KEY, *ARRIVAL_ORDER, *measures
    )
    return Sequences.without_copies(
        timestamped,
        ["device_id"],
        MEASURED_ORDER,
        ["measured_at", "seq"],
        ARRIVAL_ORDER,
    )
