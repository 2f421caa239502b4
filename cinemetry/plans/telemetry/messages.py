"""Gateway validation rules for broker messages, shared by batch and streaming jobs.

A message is subscribed if its topic matches the gateway's filter, and accepted if its payload is also
valid UTF-8 containing a single JSON value. The device ID always comes from the topic, never the payload.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    decode,
    floor,
    lit,
    substr,
    substring,
    try_validate_utf8,
    when,
)

from cinemetry.functions.binding import evaluate_once
from cinemetry.functions.clock import from_epoch_micros
from cinemetry.functions.json_text import json_keys
from cinemetry.functions.numbers import finite_or_null
from cinemetry.functions.text import BYTE_ORDER_MARK
from cinemetry.functions.topics import extract_device_id, topic_matches
from cinemetry.operators.ranking import keep_last
from cinemetry.plans.telemetry.payloads import (
    READING_NUMERIC_FIELDS,
    validate_epoch_seconds,
    rejection_reason,
    with_numeric_fields,
)
from cinemetry.plans.telemetry.readings import NORMAL_RANGES

# The gateway's default topic filter, and the prefix for device keys in the state table.
SUBSCRIPTION = "edge/sensors/#"
STATE_KEY_PREFIX = "device:latest:"

ARRIVAL_ORDER = ("received_at", "message_id")


def validate_messages(
    messages: DataFrame, topic_filter: str = SUBSCRIPTION
) -> DataFrame:
    """Filter to subscribed messages and add a rejection ``reason``, which is null for valid messages."""
    subscribed = messages.where(topic_matches(col("topic"), topic_filter))
    return subscribed.withColumn(
        "reason", evaluate_once(rejection_reason(col("payload")))
    )


def to_log_records(validated: DataFrame) -> DataFrame:
    """Convert accepted messages to log records, adding the device ID and casting the payload to a string."""
    return validated.where(col("reason").isNull()).select(
        "message_id",
        "topic",
        extract_device_id(col("topic")).alias("device_id"),
        col("payload").cast("string"),
        "received_at",
        "qos",
    )


def to_dead_letters(validated: DataFrame) -> DataFrame:
    """Convert rejected messages to dead-letter records with the raw payload and the rejection reason."""
    rejected = validated.where(col("reason").isNotNull())
    return rejected.select(
        "message_id", "topic", "payload", "qos", "received_at", "reason"
    )


def accepted(messages: DataFrame, topic_filter: str = SUBSCRIPTION) -> DataFrame:
    """Validate ``messages`` and return the accepted ones as log records."""
    return to_log_records(validate_messages(messages, topic_filter))


def latest_state(records: DataFrame) -> DataFrame:
    """Return the latest log record per device by arrival order, ignoring any timestamp in the payload."""
    latest = keep_last(
        records.select("device_id", "payload", *ARRIVAL_ORDER),
        ["device_id"],
        ARRIVAL_ORDER,
    )
    state_key = concat(lit(STATE_KEY_PREFIX), "device_id").alias("state_key")
    return latest.select("device_id", state_key, "message_id", "payload", "received_at")


def reencode_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Revalidate dead letters after stripping a leading BOM and decoding non-UTF-8 payloads as Latin-1."""
    bom = BYTE_ORDER_MARK.encode()
    payload = col("payload")
    has_bom = substring(payload, 1, len(bom)) == lit(bom)
    without_bom = when(has_bom, substr(payload, lit(len(bom) + 1))).otherwise(payload)
    text = coalesce(
        try_validate_utf8(without_bom.cast("string")), decode(without_bom, "ISO-8859-1")
    )
    return dead_letters.withColumn("payload", text.cast("binary")).withColumn(
        "reason", evaluate_once(rejection_reason(payload))
    )


def typed_readings(records: DataFrame) -> DataFrame:
    """Parse log records that have a measure field into typed readings. An invalid value nulls only its own column."""
    has_numeric_measure = coalesce(*NORMAL_RANGES).isNotNull()
    has_measure_key = arrays_overlap(
        json_keys(col("payload")), lit(list(NORMAL_RANGES))
    )
    epoch_millis = floor(validate_epoch_seconds(col("timestamp")) * 1000 + 0.5)
    return (
        with_numeric_fields(records, *READING_NUMERIC_FIELDS)
        .where(has_numeric_measure | has_measure_key)
        .select(
            "message_id",
            "device_id",
            "seq",
            *[finite_or_null(col(measure)).alias(measure) for measure in NORMAL_RANGES],
            from_epoch_micros(epoch_millis * 1000).alias("measured_at"),
        )
    )
