"""Job that deduplicates sensor readings and corrects their timestamps for device clock skew."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cinemetry.functions.clock import interval, micros_between
from cinemetry.functions.numbers import finite_or_null
from cinemetry.operators.distributions import percentiles
from cinemetry.operators.joins import lookup_join
from cinemetry.plans.telemetry.readings import NORMAL_RANGES, deduplicate_readings
from cinemetry.sources.datasets import load
from cinemetry.sources.scratch import materialize, new_scratch_path
from cinemetry.sources.tables import DailyTableSpec

CLEAN_READINGS = DailyTableSpec("clean_readings", "event_at")

_MICROSECOND = timedelta(microseconds=1)


def clean_readings(
    readings: DataFrame, max_delay: timedelta = timedelta(days=7)
) -> DataFrame:
    """Keep the first delivery of each reading, add a corrected ``event_at`` and set non-finite measures to null.

    Delivery latency can only make a reading look older, so a device's clock offset is estimated as the 95th
    percentile of its lead over the gateway clock. If the timestamp is missing, or the corrected time is more than
    ``max_delay`` from the arrival time, the arrival time is used instead. ``time_source`` is "device" or "gateway".
    """
    received_at = col("received_at")
    deduplicated = deduplicate_readings(readings, *NORMAL_RANGES)
    with_lead = materialize(
        deduplicated.withColumn("lead", micros_between(received_at, col("measured_at")))
    )
    clock_offsets = percentiles(with_lead, ["device_id"], "lead", {"offset": 95})
    shift_micros = col("lead") - col("offset")
    is_plausible = F.abs(shift_micros) <= max_delay // _MICROSECOND
    return lookup_join(with_lead, clock_offsets, ["device_id"], "left").select(
        "reading_id",
        "device_id",
        "seq",
        when(is_plausible, received_at + interval(_MICROSECOND) * shift_micros)
        .otherwise(received_at)
        .alias("event_at"),
        when(is_plausible, "device").otherwise("gateway").alias("time_source"),
        *[finite_or_null(col(measure)).alias(measure) for measure in NORMAL_RANGES],
    )


def run_reading_cleaning(readings: DataFrame, output: str) -> DataFrame:
    """Overwrite and return the ``clean_readings`` table, partitioned by corrected event date."""
    return CLEAN_READINGS.open(readings.sparkSession, output).replace(
        clean_readings(readings)
    )


def reading_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated readings with timestamps corrected for device clock skew."""
    return run_reading_cleaning(
        load(spark, data_dir, "sensor_readings"),
        new_scratch_path(spark, "clean-readings"),
    )
