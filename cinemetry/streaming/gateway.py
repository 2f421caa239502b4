"""Telemetry gateway that logs valid messages, tracks the latest per device and quarantines invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from cinemetry.functions.clock import epoch_seconds
from cinemetry.functions.topics import extract_device_id
from cinemetry.plans.telemetry.messages import (
    SUBSCRIPTION,
    accepted,
    to_dead_letters,
    latest_state,
    to_log_records,
    validate_messages,
)
from cinemetry.session import run_concurrently
from cinemetry.sources.datasets import load_stream
from cinemetry.sources.scratch import new_scratch_path
from cinemetry.sources.tables import DailyTableSpec, KeyedTableSpec, StoredTable
from cinemetry.streaming.runner import run_stream

LOG = DailyTableSpec("log", "received_at")
STATE = KeyedTableSpec("state", latest_state)


class GatewayTables:
    """The ``log``, ``state`` and ``quarantine`` tables under an output location."""

    def __init__(self, spark: SparkSession, output: str):
        self.log = LOG.open(spark, output)
        self.state = STATE.open(spark, output)
        self.quarantine = StoredTable(spark, f"{output}/quarantine")

    def take(
        self,
        messages: DataFrame,
        tag: str | None = None,
        topic_filter: str = SUBSCRIPTION,
    ) -> None:
        """Validate a batch of messages and write it to all three tables.

        The state is updated from the rows written to the log, so it never contains an unlogged message.
        The batch is read and validated once, then cached until the quarantine write completes. Cached
        partitions on a lost executor are recomputed from the source.
        """
        validated_df = validate_messages(messages, topic_filter).persist()
        try:
            logged_df = self.log.append(to_log_records(validated_df), tag)
            run_concurrently(
                messages.sparkSession,
                lambda: self.state.append(logged_df, tag),
                lambda: self.quarantine.append(to_dead_letters(validated_df), tag),
            )
        finally:
            validated_df.unpersist()

    def summary(self) -> DataFrame:
        """Return the ``logged`` and ``rejected`` message counts and the latest payload for each device."""
        logged_df = self.log.read().select("device_id", lit(True).alias("is_logged"))
        rejected_df = self.quarantine.read().select(
            extract_device_id(col("topic")), lit(False)
        )
        latest_df = self.state.read().select(
            "device_id",
            col("payload").alias("latest_payload"),
            col("received_at").alias("latest_received_at"),
        )
        return (
            logged_df.union(rejected_df)
            .groupBy("device_id")
            .agg(
                count_if("is_logged").alias("logged"),
                count_if(~col("is_logged")).alias("rejected"),
            )
            .join(latest_df, "device_id", "left")
        )


def run_gateway(
    messages: DataFrame,
    output: str,
    topic_filter: str = SUBSCRIPTION,
    every: str | None = None,
) -> GatewayTables:
    """Maintain all three gateway tables from a stream of broker messages."""
    tables = GatewayTables(messages.sparkSession, output)
    run_stream(
        messages,
        output,
        "gateway",
        lambda batch_df, tag: tables.take(batch_df, tag, topic_filter),
        every,
    )
    return tables


def run_log(
    messages: DataFrame,
    output: str,
    topic_filter: str = SUBSCRIPTION,
    every: str | None = None,
) -> StoredTable:
    """Maintain only the ``log`` table."""
    log_table = GatewayTables(messages.sparkSession, output).log
    run_stream(accepted(messages, topic_filter), output, "log", log_table.append, every)
    return log_table


def run_latest_state(
    messages: DataFrame,
    output: str,
    topic_filter: str = SUBSCRIPTION,
    every: str | None = None,
) -> StoredTable:
    """Maintain only the ``state`` table, upserting the latest message per device from each micro-batch."""
    state_table = STATE.open(messages.sparkSession, output)
    run_stream(
        accepted(messages, topic_filter),
        output,
        "latest_state",
        state_table.append,
        every,
    )
    return state_table


def run_quarantine(
    messages: DataFrame,
    output: str,
    topic_filter: str = SUBSCRIPTION,
    every: str | None = None,
) -> StoredTable:
    """Maintain only the ``quarantine`` table."""
    quarantine_table = GatewayTables(messages.sparkSession, output).quarantine
    run_stream(
        to_dead_letters(validate_messages(messages, topic_filter)),
        output,
        "quarantine",
        quarantine_table.append,
        every,
    )
    return quarantine_table


def telemetry_gateway_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all messages and return each device's logged count, rejected count and latest payload."""
    return run_gateway(
        _load_message_stream(spark, data_dir), new_scratch_path(spark, "gateway")
    ).summary()


def stream_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of all accepted messages, with ``received_at`` in epoch seconds."""
    log_df = run_log(
        _load_message_stream(spark, data_dir), new_scratch_path(spark, "log")
    ).read()
    return log_df.withColumn("received_at", epoch_seconds(col("received_at")))


def stream_latest_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently received payload for each device."""
    return run_latest_state(
        _load_message_stream(spark, data_dir), new_scratch_path(spark, "state")
    ).read()


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected messages on subscribed topics, with the rejection reason and hex-encoded payload."""
    dead_letters_df = run_quarantine(
        _load_message_stream(spark, data_dir), new_scratch_path(spark, "quarantine")
    ).read()
    return dead_letters_df.select(
        "message_id",
        "topic",
        "reason",
        F.hex("payload").alias("payload_hex"),
        "received_at",
    )


def _load_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_stream(spark, data_dir, "sensor_messages", spread=True)
