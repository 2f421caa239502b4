"""Kafka source for sensor messages bridged from an MQTT broker.

Spark has no MQTT source, and MQTT cannot replay messages consumed by a failed batch. The bridge is expected
to write the MQTT topic as the record key, the payload as the value, and the QoS level as a
digit in the "qos" header. The job requires the ``spark-sql-kafka-0-10`` package on its classpath.
"""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    make_valid_utf8,
    shiftleft,
    unix_micros,
)

from cinemetry.functions.clock import from_epoch_micros

KAFKA_SCHEME = "kafka"

# Without a limit, a new job would read the entire topic in its first micro-batch.
MESSAGES_PER_BATCH = 10_000_000

# A message ID encodes the Kafka partition in its low bits and the offset in the remaining bits.
_PARTITION_BITS = 16


def is_kafka(uri: str) -> bool:
    """Return whether ``uri`` refers to a Kafka topic rather than files."""
    return urlsplit(uri).scheme == KAFKA_SCHEME


def read_kafka_stream(
    spark: SparkSession, uri: str, messages_per_batch: int = MESSAGES_PER_BATCH
) -> DataFrame:
    """Read a stream of sensor messages from ``kafka://host:port[,host:port]/topic``."""
    return to_sensor_messages(
        spark.readStream.format("kafka")
        .options(**build_kafka_options(uri, messages_per_batch))
        .load()
    )


def build_kafka_options(
    uri: str, messages_per_batch: int = MESSAGES_PER_BATCH
) -> dict[str, str]:
    """Build the Kafka source options for ``uri``. A new job starts from the earliest offset."""
    parsed_uri = urlsplit(uri)
    topic = parsed_uri.path.removeprefix("/")
    if not (parsed_uri.netloc and topic):
        raise ValueError(f"expected {KAFKA_SCHEME}://host:port/topic, not {uri!r}")
    return {
        "kafka.bootstrap.servers": parsed_uri.netloc,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(messages_per_batch),
        "includeHeaders": "true",
    }


def to_sensor_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``sensor_messages`` schema."""
    qos_header = get(F.filter("headers", lambda header: header.key == "qos"), 0).value
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        coalesce(make_valid_utf8(col("key").cast("string")), lit("")).alias("topic"),
        coalesce("value", lit(b"")).alias("payload"),
        coalesce(qos_header.cast("string").try_cast("int"), lit(0)).alias("qos"),
        from_epoch_micros(unix_micros("timestamp")).alias("received_at"),
    )
