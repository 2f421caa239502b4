"""Validation and field extraction for message payloads.

Nearly all payloads are readings in the fixed format written by the standard firmware. These take a fast
path: one regex match validates the payload, and values are extracted by position. This is several times
cheaper than JSON parsing, which is the fallback for all other payloads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    is_valid_utf8,
    left,
    lit,
    octet_length,
    regexp_extract_all,
    split,
    substring_index,
    when,
)

from cinemetry.functions.binding import evaluate_once
from cinemetry.functions.json_text import is_json, json_keys, json_numbers, json_string

# A reading's numeric fields and their types. The standard firmware writes them in this order, after "device_id".
READING_NUMERIC_FIELDS = {
    "seq": "bigint",
    "temperature": "double",
    "humidity": "double",
    "voltage": "double",
    "timestamp": "double",
}

_STANDARD_READING_PATTERN = (
    r'\A\{"device_id": "([^"\\\x00-\x1f]*)", "seq": [1-9]\d*, "temperature": [1-9]\d*\.\d+, '
    r'"humidity": [1-9]\d*\.\d+, "voltage": [1-9]\d*\.\d+, "timestamp": [1-9]\d*\.\d+\}\z'
)

# 2100-01-01. A larger "timestamp" means the device is reporting milliseconds.
_MAX_EPOCH_SECONDS = 4_102_444_800


def rejection_reason(payload: Column) -> Column:
    """Return the reason the gateway rejects a binary payload, or null if it is valid."""
    text = payload.cast("string")
    return (
        when(~is_valid_utf8(text), "invalid_utf8")
        .when(_is_standard_reading(text), None)
        .when(~is_json(text), "invalid_json")
    )


def claimed_device(text: Column) -> Column:
    """Return the "device_id" string from an accepted payload, or null if there is none."""
    return coalesce(
        get(regexp_extract_all(text, lit(_STANDARD_READING_PATTERN), 1), 0),
        json_string(text, "device_id"),
    )


def extract_field_names(text: Column) -> Column:
    """Return the distinct top-level keys of an accepted payload, or null if it is not a JSON object."""
    return when(
        _is_standard_reading(text), lit(["device_id", *READING_NUMERIC_FIELDS])
    ).otherwise(json_keys(text))


def with_numeric_fields(records: DataFrame, *field_names: str) -> DataFrame:
    """Add the given ``READING_NUMERIC_FIELDS`` from each accepted ``payload``, with null if missing or invalid."""
    text = col("payload")
    tokens = col("_words")
    parsed = col("_parsed")
    field_types = {name: READING_NUMERIC_FIELDS[name] for name in field_names}
    # A standard reading ends with five key/value token pairs, such as ``"seq":`` and ``7,``.
    trailing_tokens = split(
        substring_index(text, " ", -2 * len(READING_NUMERIC_FIELDS)), " "
    )

    def extract_field(name: str) -> Column:
        token = get(tokens, 2 * list(READING_NUMERIC_FIELDS).index(name) + 1)
        return coalesce(
            left(token, octet_length(token) - 1).try_cast(field_types[name]),
            parsed[name],
        ).alias(name)

    return (
        records.withColumn(
            "_words", evaluate_once(when(_is_standard_reading(text), trailing_tokens))
        )
        .withColumn(
            "_parsed",
            evaluate_once(when(tokens.isNull(), json_numbers(text, field_types))),
        )
        .select(*records.columns, *map(extract_field, field_names))
    )


def validate_epoch_seconds(seconds: Column) -> Column:
    """Return a payload's epoch seconds, or null if they fall outside 1970-01-01 to 2100-01-01."""
    return when(seconds.between(0, _MAX_EPOCH_SECONDS), seconds)


def _is_standard_reading(text: Column) -> Column:
    return text.rlike(_STANDARD_READING_PATTERN)
