"""Access to job output tables."""

from pyspark.sql import SparkSession

from cinemetry.jobs.merging import CATALOGUE
from cinemetry.jobs.reading_cleaning import CLEAN_READINGS
from cinemetry.jobs.rollups import COUNTED_READINGS, ROLLUPS
from cinemetry.sources.tables import StoredTable
from cinemetry.streaming.alerts import ALERTS, VOLTAGES, VOLTAGE_STATE
from cinemetry.streaming.catalogue import GENRE_STATS
from cinemetry.streaming.counters import COUNTED_REQUESTS, COUNTERS
from cinemetry.streaming.gateway import LOG, STATE
from cinemetry.streaming.readings import SESSIONS, UNIQUE_READINGS
from cinemetry.streaming.temperatures import (
    COUNTED_MESSAGES,
    DEVICE_HOURS,
    SITE_WINDOWS,
)
from cinemetry.streaming.word_count import RUNNING_WORD_COUNTS

DECLARED_TABLES = (
    ALERTS,
    CATALOGUE,
    CLEAN_READINGS,
    COUNTED_MESSAGES,
    COUNTED_READINGS,
    COUNTED_REQUESTS,
    COUNTERS,
    DEVICE_HOURS,
    GENRE_STATS,
    LOG,
    ROLLUPS,
    RUNNING_WORD_COUNTS,
    SESSIONS,
    SITE_WINDOWS,
    STATE,
    UNIQUE_READINGS,
    VOLTAGES,
    VOLTAGE_STATE,
)


def open_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the table at ``path``, given as ``<job output directory>/<table name>``."""
    output_dir, _, table_name = path.rstrip("/").rpartition("/")
    for table_spec in DECLARED_TABLES:
        if table_spec.name == table_name:
            return table_spec.open(spark, output_dir or ".")
    return StoredTable(spark, path)
