"""Tests for word, list, number and CSV parsing against plain Python. The malformed CSV is synthetic."""

import csv
import io
import random
import sys

import pytest
from pyspark.sql.functions import col

from cinemetry.functions import csv_text, numbers, text
from tests.support import evaluate


def test_word_splitting_matches_python_str_split(spark):
    all_characters = "x".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    lines = [all_characters, "", "  a  b ", "a\tb\nc", "plain ascii words"]
    assert evaluate(spark, "string", [*lines, None], text.words(col("value"))) == [
        *map(str.split, lines),
        None,
    ]


def test_splits_delimited_lists(spark):
    inputs = [None, "", "/ /", "a/ b /a//B", "\u3000a\t/a b", "x.y"]
    value = col("value")
    assert evaluate(spark, "string", inputs, text.pieces(value), text.tags(value)) == [
        (None, []),
        ([], []),
        ([" "], []),
        (["a", " b ", "a", "B"], ["a", "b", "B"]),
        (["\u3000a\t", "a b"], ["\u3000a\t", "a b"]),
        (["x.y"], ["x.y"]),
    ]
    assert evaluate(
        spark, "string", inputs[4:5], text.tags(value, padding=text.WHITE_SPACE)
    ) == [["a", "a b"]]
    assert evaluate(
        spark, "string", ["x.y"], text.pieces(value, "."), text.tags(value, ".")
    ) == [(["x", "y"],) * 2]


@pytest.mark.parametrize(
    ("cell", "as_int", "as_double", "coerced", "inferred"),
    [
        ("+007", 7, 7.0, 7.0, "int"),
        ("2147483648", None, 2147483648.0, 2147483648.0, "bigint"),
        ("9223372036854775808", None, 2.0**63, 2.0**63, "double"),
        ("-7.50", None, -7.5, -7.5, "double"),
        ("1e3", None, None, 1000.0, "double"),
        ("1e999", None, None, None, "double"),
        ("NaN", None, None, None, "double"),
        (" 7 ", None, None, 7.0, "string"),
        *[
            (cell, None, None, None, "string")
            for cell in ("7\n", "7d", "7,5", "٧", "Infinity", "-", ".")
        ],
    ],
)
def test_numeric_parsing_and_type_inference(
    spark, cell, as_int, as_double, coerced, inferred
):
    value = col("value")
    parsed = [
        numbers.parse_plain(value, "int"),
        numbers.parse_plain(value, "double"),
        numbers.coerce_number(value),
    ]
    expected = (as_int, as_double, coerced, numbers.INFERRED_TYPES.index(inferred))
    assert evaluate(
        spark, "string", [cell], *parsed, numbers.narrowest_type(value)
    ) == [expected]


def test_bucket_rounds_down_or_toward_zero(spark):
    floored = numbers.bucket(col("value"), 10)
    truncated = numbers.bucket(col("value"), 10, toward_zero=True)
    actual = evaluate(spark, "int", [1994, 0, -5, -(2**31)], floored, truncated)
    assert actual == [(1990, 1990), (0, 0), (-10, 0), (None, -2147483640)]


def test_csv_records_round_trip(spark):
    rng = random.Random(3)
    records, expected = [], []
    for _ in range(3000):
        fields = [
            "".join(rng.choices('ab ,,""\\\r\n\t#\ufeff字', k=rng.randint(0, 5)))
            for _ in range(3)
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        records.append(buffer.getvalue().removesuffix("\r\n"))
        expected.append((*[field or None for field in fields], True, False))
    value = col("value")
    parsed = csv_text.parse_csv_record(value, ["a", "b", "c"])
    field_count_checks = csv_text.is_valid_record(value, 3), csv_text.is_valid_record(
        value, 2
    )
    assert (
        evaluate(
            spark, "string", records, parsed.a, parsed.b, parsed.c, *field_count_checks
        )
        == expected
    )


def test_detects_invalid_csv_quoting(spark):
    malformed_records = ['"open', 'a"b', '"a"b', ' "a"', "a\nb", "a,b\r", '"a","b']
    assert not any(
        evaluate(
            spark, "string", malformed_records, csv_text.is_valid_record(col("value"))
        )
    )
