"""Test parsing of standard and near-standard payloads against Python's JSON parser. All corruption is synthetic."""

import json
import math

from pyspark.sql.functions import col

from cinemetry.functions.numbers import finite_or_null
from cinemetry.plans.telemetry import payloads
from tests.odd_data import EDGE_CASE_PAYLOADS
from tests.support import evaluate, create_df, collect_rows

READING = {
    "device_id": "温室 1",
    "seq": 10,
    "temperature": 20.5,
    "humidity": 50.0,
    "voltage": 5.1,
    "timestamp": 1.5,
}
VALID_PAYLOAD = json.dumps(READING, ensure_ascii=False).encode()
NOISE_BYTES = [
    b"",
    b"\xff",
    b"9" * 20,
    *(character.encode() for character in '"\\,.0-e} \n\x00٧\N{REPLACEMENT CHARACTER}'),
]
CORRUPTED_PAYLOADS = [
    VALID_PAYLOAD[:pos] + noise + VALID_PAYLOAD[pos + skip :]
    for pos in range(len(VALID_PAYLOAD) + 1)
    for noise in NOISE_BYTES
    for skip in (0, 1)
]
PAYLOADS = [
    *CORRUPTED_PAYLOADS,
    *EDGE_CASE_PAYLOADS,
    b'"\xc0\x80"',
    b'"\xf4\x90\x80\x80"',
    b'"\xe2\x82"',
    b'"\xf0\x9f\x98\x80"',
]


def reason(payload: bytes) -> str | None:
    try:
        json.loads(payload.decode())
    except UnicodeDecodeError:
        return "invalid_utf8"
    except ValueError:
        return "invalid_json"
    return None


def test_rejection_reasons_match_python_parser(spark):
    assert evaluate(
        spark, "binary", PAYLOADS, payloads.rejection_reason(col("value"))
    ) == list(map(reason, PAYLOADS))


def test_device_id_field_names_and_numeric_values_match_python_parser(spark):
    json_strings = [payload.decode() for payload in PAYLOADS if reason(payload) is None]
    seq_col, *measure_cols = payloads.READING_NUMERIC_FIELDS
    result_df = payloads.with_numeric_fields(
        create_df(spark, "payload string", zip(json_strings)), seq_col, *measure_cols
    ).select(
        payloads.claimed_device(col("payload")),
        payloads.extract_field_names(col("payload")),
        seq_col,
        *[finite_or_null(col(name)) for name in measure_cols],
    )
    for json_string, row in zip(json_strings, collect_rows(result_df), strict=True):
        parsed = json.loads(json_string)
        fields = parsed if isinstance(parsed, dict) else {}
        device_id, seq, *measures = map(fields.get, READING)
        assert row == (
            device_id if type(device_id) is str else None,
            list(parsed) if isinstance(parsed, dict) else None,
            seq if type(seq) is int and abs(seq) < 2**63 else None,
            *[
                (
                    float(value)
                    if type(value) in (int, float) and math.isfinite(value)
                    else None
                )
                for value in measures
            ],
        ), json_string
