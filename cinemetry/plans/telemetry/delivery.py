"""Device-to-gateway delivery reliability: message loss, out-of-order arrival and latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    max_by,
    struct,
    try_sum,
    when,
)

from cinemetry.functions.clock import MICROS_PER_SECOND, hour_start, micros_between
from cinemetry.operators.distributions import percentiles
from cinemetry.operators.joins import lookup_join
from cinemetry.operators.sequences import Sequences, max_before, previous
from cinemetry.plans.telemetry.readings import (
    ARRIVAL_ORDER,
    READING_KEY,
    has_event_time,
)
from cinemetry.sources.datasets import load
from cinemetry.sources.scratch import materialize


def summarize_sequence_gaps(readings: DataFrame) -> DataFrame:
    """Count readings, restarts, sequence gaps and lost readings per device.

    Sequence numbers reset to 1 after each restart, so a number that does not increase indicates a restart.
    """
    numbered = readings.where(has_event_time() & (col("seq") > 0)).select(*READING_KEY)
    order_cols = ["measured_at", "seq"]
    sequences = Sequences.without_copies(
        numbered, ["device_id"], order_cols, same=order_cols
    )
    seq_delta = col("seq") - col("previous_seq")
    return (
        sequences.with_columns(previous_seq=previous(col("seq")))
        .rows.groupBy("device_id")
        .agg(
            count("*").alias("reading_count"),
            count_if(seq_delta <= 0).alias("restart_count"),
            count_if(seq_delta > 1).alias("gap_count"),
            try_sum(greatest(seq_delta - 1, lit(0))).alias("lost_count"),
        )
    )


def count_out_of_order_readings(readings: DataFrame) -> DataFrame:
    """Count each device's out-of-order readings and flag whether its last arrival is stale."""
    arrivals = Sequences.of(
        readings.where(has_event_time()), ["device_id"], ARRIVAL_ORDER
    )
    return (
        arrivals.with_columns(newest_so_far=max_before(col("measured_at")))
        .rows.groupBy("device_id")
        .agg(
            count("*").alias("reading_count"),
            count_if(col("newest_so_far") > col("measured_at")).alias(
                "out_of_order_count"
            ),
            max_by("reading_id", struct(*ARRIVAL_ORDER)).alias("last_arrived_id"),
            max_by("reading_id", struct("measured_at", *ARRIVAL_ORDER)).alias(
                "newest_id"
            ),
        )
        .withColumn("is_stale", col("last_arrived_id") != col("newest_id"))
    )


def compute_hourly_delay_percentiles(readings: DataFrame) -> DataFrame:
    """Compute exact delay percentiles in microseconds per arrival hour. Clock skew can make delays negative."""
    delays = readings.where(has_event_time()).select(
        hour_start(col("received_at")).alias("hour_start"),
        micros_between(col("measured_at"), col("received_at")).alias("delay"),
    )
    return percentiles(
        delays,
        ["hour_start"],
        "delay",
        {"p50_us": 50, "p95_us": 95, "p99_us": 99},
        reading_count=F.sum("copies"),
        negative_count=F.sum(when(col("delay") < 0, col("copies")).otherwise(0)),
    )


def estimate_clock_offsets(
    readings: DataFrame, tolerance_seconds: int = 30
) -> DataFrame:
    """Estimate each device's clock offset from the gateway in whole seconds, positive when it is ahead.

    Delivery latency can only reduce ``measured_at - received_at``, so the offset is estimated from the
    90th percentile of that difference. The ``verdict`` is "ahead", "behind" or "in_step".
    """
    skew = floor(
        micros_between(col("received_at"), col("measured_at")) / MICROS_PER_SECOND + 0.5
    )
    skew_samples = readings.select("device_id", skew.alias("lead"))
    offset = col("offset_s")
    status = when(offset > tolerance_seconds, "ahead").when(
        offset < -tolerance_seconds, "behind"
    )
    offsets = percentiles(
        skew_samples,
        ["device_id"],
        "lead",
        {"offset_s": 90},
        reading_count=F.sum("copies"),
    )
    return offsets.withColumn("verdict", status.otherwise("in_step"))


def summarize_redeliveries(devices: DataFrame, readings: DataFrame) -> DataFrame:
    """Summarize reading counts, redelivery counts and redelivery delay in microseconds per QoS level.

    Only the readings that were delivered more than once are joined back to their deliveries.
    """
    deliveries = readings.where(has_event_time() & col("seq").isNotNull()).select(
        *READING_KEY, *ARRIVAL_ORDER
    )
    arrival = struct(*ARRIVAL_ORDER)
    counts = deliveries.groupBy(*READING_KEY).agg(
        F.min(arrival).alias("first"), (count("*") - 1).alias("repeats")
    )
    first_deliveries = materialize(
        lookup_join(counts, devices.select("device_id", "qos"), ["device_id"], "left")
    )
    delay = micros_between(col("first.received_at"), col("received_at"))
    delays = (
        lookup_join(deliveries, first_deliveries.where(col("repeats") > 0), READING_KEY)
        .where(arrival != col("first"))
        .select(col("qos").alias("level"), delay.alias("wait"))
    )
    delay_stats = percentiles(
        delays, ["level"], "wait", {"p99_wait_us": 99}, max_wait_us=F.max("wait")
    )
    totals = first_deliveries.groupBy("qos").agg(
        count("*").alias("reading_count"), F.sum("repeats").alias("redelivery_count")
    )
    joined = totals.join(delay_stats, col("qos").eqNullSafe(col("level")), "left")
    return joined.select(*totals.columns, "p99_wait_us", "max_wait_us")


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lost readings and restarts per device, inferred from sequence numbers."""
    return summarize_sequence_gaps(load(spark, data_dir, "sensor_readings"))


def stale_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where last-write-wins by arrival order lets a stale reading overwrite a newer one."""
    return count_out_of_order_readings(load(spark, data_dir, "sensor_readings"))


def delivery_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly percentiles of device-to-gateway latency."""
    return compute_hourly_delay_percentiles(load(spark, data_dir, "sensor_readings"))


def qos_redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivery counts and delays per QoS level."""
    return summarize_redeliveries(
        load(spark, data_dir, "devices"), load(spark, data_dir, "sensor_readings")
    )


def device_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's clock offset, since skewed clocks put readings in the wrong hourly buckets."""
    return estimate_clock_offsets(load(spark, data_dir, "sensor_readings"))
