"""Reports on message ingestion at the gateway."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    when,
)

from cinemetry.functions.binding import evaluate_once
from cinemetry.functions.clock import hour_start
from cinemetry.functions.topics import (
    extract_device_id,
    filter_shape,
    is_valid_filter,
    matching_filter,
    topic_matches,
)
from cinemetry.operators.joins import lookup_join
from cinemetry.plans.telemetry.messages import SUBSCRIPTION, accepted, latest_state
from cinemetry.plans.telemetry.payloads import (
    claimed_device,
    extract_field_names,
    rejection_reason,
)
from cinemetry.session import get_shuffle_partitions
from cinemetry.sources.datasets import load


def count_subscription_matches(messages: DataFrame, filters: DataFrame) -> DataFrame:
    """Validate each subscription's filter and count the messages and distinct topics it matches.

    Avoids a cross join of topics and filters. A topic matches at most one filter of a given wildcard
    shape, so that candidate filter is generated for each shape in use and serves as an equi-join key.
    """
    validated = filters.withColumn("is_valid", is_valid_filter(col("topic_filter")))
    filter_shapes = validated.where("is_valid").select(
        "topic_filter", filter_shape(col("topic_filter")).alias("shape")
    )
    candidates = (
        messages.groupBy("topic")
        .count()
        .repartition(get_shuffle_partitions(messages.sparkSession))
        .withColumn("shapes", filter_shapes.agg(collect_set("shape")).scalar())
        .withColumn("shape", explode("shapes"))
        .select(
            "topic",
            "count",
            "shape",
            evaluate_once(matching_filter(col("topic"), col("shape"))).alias(
                "topic_filter"
            ),
        )
    )
    match_counts = (
        lookup_join(
            candidates, filter_shapes.distinct(), ["topic_filter", "shape"], "semi"
        )
        .groupBy("topic_filter")
        .agg(F.sum("count").alias("message_count"), count("*").alias("topic_count"))
    )
    joined = validated.join(match_counts, "topic_filter", "left")
    return joined.select(
        "filter_id", "is_valid", "message_count", "topic_count"
    ).fillna(0)


def find_device_id_mismatches(records: DataFrame) -> DataFrame:
    """Return the message count and first and last arrival times per device and mismatched ``claimed_id``."""
    return (
        records.withColumn("claimed_id", evaluate_once(claimed_device(col("payload"))))
        .where(col("claimed_id") != col("device_id"))
        .groupBy("device_id", "claimed_id")
        .agg(
            count("*").alias("message_count"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
    )


def summarize_hourly_ingestion(
    messages: DataFrame, topic_filter: str = SUBSCRIPTION
) -> DataFrame:
    """Count received, ignored, rejected and accepted messages per hour, plus accepted bytes and devices."""
    outcome = (
        when(~topic_matches(col("topic"), topic_filter), "ignored")
        .when(rejection_reason(col("payload")).isNotNull(), "rejected")
        .otherwise("accepted")
    )
    per_device = messages.groupBy(
        hour_start(col("received_at")).alias("hour_start"),
        outcome.alias("outcome"),
        extract_device_id(col("topic")),
    ).agg(count("*").alias("messages"), F.sum(length("payload")).alias("bytes"))

    def sum_for_outcome(column: str, outcome_name: str) -> Column:
        return F.sum(when(col("outcome") == outcome_name, col(column)).otherwise(0))

    return per_device.groupBy("hour_start").agg(
        F.sum("messages").alias("received"),
        *[
            sum_for_outcome("messages", name).alias(name)
            for name in ("ignored", "rejected", "accepted")
        ],
        sum_for_outcome("bytes", "accepted").alias("accepted_bytes"),
        count_if(col("outcome") == "accepted").alias("device_count"),
    )


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Return message and device counts and first and last arrival times per top-level payload ``field``."""
    return (
        records.select(
            "device_id",
            "received_at",
            explode(extract_field_names(col("payload"))).alias("field"),
        )
        .groupBy("field")
        .agg(
            count("*").alias("message_count"),
            count_distinct("device_id").alias("device_count"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
    )


def topic_filter_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages and topics that match each subscription."""
    return count_subscription_matches(
        load(spark, data_dir, "sensor_messages"), load(spark, data_dir, "topic_filters")
    )


def device_id_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report senders whose payload and topic device IDs differ, causing them to overwrite the wrong state."""
    return find_device_id_mismatches(
        accepted(load(spark, data_dir, "sensor_messages", spread=True))
    )


def ingest_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly counts of the messages the gateway ignored, rejected and accepted."""
    return summarize_hourly_ingestion(
        load(spark, data_dir, "sensor_messages", spread=True)
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields to detect schema drift from new firmware or misspelt keys that the parser would miss."""
    return profile_payload_fields(
        accepted(load(spark, data_dir, "sensor_messages", spread=True))
    )


def latest_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gateway's state table from the stored messages in one batch run."""
    return latest_state(accepted(load(spark, data_dir, "sensor_messages", spread=True)))
