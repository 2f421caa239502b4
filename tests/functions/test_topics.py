"""Tests for MQTT topics and topic filters."""

import pytest
from pyspark.sql.functions import col

from cinemetry.functions import topics
from tests.support import evaluate


@pytest.mark.parametrize(
    ("topic_filter", "matched"),
    [
        ("a/#", ["a", "a/", "a/b", "a/b/c", "a//c"]),
        ("a/+", ["a/", "a/b"]),
        ("+/+/c", ["a/b/c", "a//c"]),
        ("a/b", ["a/b"]),
        ("$SYS/#", ["$SYS/b/c"]),
        ("#", ["a", "a/", "a/b", "a/b/c", "a//c", "ab", "A/b"]),
    ],
)
def test_topic_filter_matching(spark, topic_filter, matched):
    topic_names = ["a", "a/", "a/b", "a/b/c", "a//c", "ab", "A/b", "$SYS/b/c"]
    actual = evaluate(
        spark, "string", topic_names, topics.topic_matches(col("value"), topic_filter)
    )
    assert actual == [name in matched for name in topic_names]


@pytest.mark.parametrize("topic_filter", ["", "a/#/b", "a+", "a#"])
def test_rejects_malformed_topic_filters(spark, topic_filter):
    with pytest.raises(ValueError, match="not a valid topic filter"):
        topics.topic_matches(col("value"), topic_filter)


def test_extracts_device_id_from_topic(spark):
    value = col("value")
    assert evaluate(
        spark,
        "string",
        ["edge/sensors", "edge/sensors/"],
        topics.extract_device_id(value),
    ) == ["unknown", ""]
    assert evaluate(
        spark, "string", ["d1"], topics.extract_device_id(topics.telemetry_topic(value))
    ) == ["d1"]
