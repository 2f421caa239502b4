"""MQTT topics and topic filters.

In a filter, "+" matches exactly one level and a trailing "#" matches zero or more levels. A filter
that starts with a wildcard does not match reserved broker topics, which start with "$".
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    element_at,
    get,
    lit,
    size,
    split,
    transform,
    when,
)

from cinemetry.functions.binding import let

UNKNOWN_DEVICE = "unknown"

_WILDCARDS = ("+", "#")
_LITERAL = "="
_LEVEL = r"(?:\+|[^/+#]*+)"
_VALID_FILTER = rf"(?s)(?=.)(?:{_LEVEL}/)*+(?:#|{_LEVEL})"


def split_topic_levels(topic: Column) -> Column:
    """Split a topic or filter into levels, keeping empty ones."""
    return split(topic, "/")


def extract_device_id(topic: Column) -> Column:
    """Return the third topic level, even if empty, or "unknown" if there are fewer than three."""
    return coalesce(get(split_topic_levels(topic), 2), lit(UNKNOWN_DEVICE))


def telemetry_topic(device_id: Column) -> Column:
    """Build the topic on which a device publishes its readings."""
    return concat(lit("edge/sensors/"), device_id, lit("/telemetry"))


def is_valid_filter(topic_filter: Column) -> Column:
    """Return whether a filter is non-empty, with wildcards only as whole levels and "#" only as the last."""
    return topic_filter.rlike(rf"\A{_VALID_FILTER}\z")


def filter_shape(topic_filter: Column) -> Column:
    """Return a filter's wildcard layout: "a/+/b/#" and "c/+/d/#" both have the shape [=, +, =, #]."""
    return transform(
        split_topic_levels(topic_filter),
        lambda level: when(level.isin(*_WILDCARDS), level).otherwise(_LITERAL),
    )


def matching_filter(topic: Column, shape: Column) -> Column:
    """Return the unique filter with ``shape`` that matches ``topic``, or null if there is none."""

    def build_filter(levels: Column) -> Column:
        is_multi_level = element_at(shape, -1) == "#"
        extra_levels = size(levels) - size(shape)
        depth_matches = when(is_multi_level, extra_levels >= -1).otherwise(
            extra_levels == 0
        )
        is_reserved = topic.startswith("$") & (shape[0] != _LITERAL)
        filter_levels = transform(
            shape,
            lambda marker, i: when(marker == _LITERAL, levels[i]).otherwise(marker),
        )
        return when(depth_matches & ~is_reserved, array_join(filter_levels, "/"))

    return let(split_topic_levels(topic), build_filter)


def topic_matches(topic: Column, topic_filter: str) -> Column:
    """Return whether ``topic`` matches ``topic_filter``.

    Filters without "+", other than a bare "#", become equality and prefix predicates that Spark pushes down.
    """
    if not re.fullmatch(_VALID_FILTER, topic_filter):
        raise ValueError(f"not a valid topic filter: {topic_filter!r}")
    if "+" in topic_filter or topic_filter == "#":
        shape = [
            level if level in _WILDCARDS else _LITERAL
            for level in topic_filter.split("/")
        ]
        return matching_filter(topic, lit(shape)).eqNullSafe(topic_filter)
    if topic_filter.endswith("/#"):
        parent = topic_filter.removesuffix("/#")
        return (topic == parent) | topic.startswith(f"{parent}/")
    return topic == topic_filter
