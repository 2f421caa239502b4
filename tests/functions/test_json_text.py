"""Tests for JSON validation and field extraction against Python's parser. The malformed JSON is synthetic."""

import json
import math
import random

from pyspark.sql.functions import col

from cinemetry.functions import json_text, numbers
from tests.support import evaluate


def is_valid_json(candidate: str) -> bool:
    try:
        json.loads(candidate)
    except ValueError:
        return False
    return True


def random_json(rng: random.Random, depth: int = 0) -> str:
    scalars = [
        "1",
        "-0",
        "2.50",
        "-1e3",
        "1E+400",
        "9" * 19,
        "NaN",
        "-Infinity",
        "null",
        "true",
        '"7"',
        '" "',
    ]
    scalars += [
        r'"a\"b"',
        r'"\\"',
        r'"\u0022 \n"',
        '"{[,"',
        r'"\"a\": 5"',
        '"NaN"',
        '"温"',
    ]
    keys = [
        '"a"',
        '"a"',
        '"b"',
        '"n"',
        '"A"',
        r'"\u0061"',
        '" a"',
        '""',
        r'"x\"a"',
        '":"',
    ]

    def random_space() -> str:
        return rng.choice(["", " ", " ", "\n\t"])

    type_selector = rng.random()
    if depth and (type_selector < 0.8 or depth > 2):
        return rng.choice(scalars)
    values = [random_json(rng, depth + 1) for _ in range(rng.randint(0, 4))]
    if type_selector > 0.9:
        return f"[{','.join(values)}]"
    members = [
        f"{random_space()}{rng.choice(keys)}{random_space()}:{random_space()}{value}{random_space()}"
        for value in values
    ]
    return random_space() + "{" + ",".join(members) + "}"


def test_json_validation_matches_python(spark):
    rng = random.Random(1)
    candidates = [random_json(rng) for _ in range(1000)]
    for original in candidates[:] * 4:
        position = rng.randrange(len(original))
        mutation = rng.choice(
            ["", *"{}[]\",:\\'0.e-+ \x00\x0c\u00a0\ufeff", "nan", "/**/"]
        )
        candidates.append(
            original[:position] + mutation + original[position + rng.randint(0, 1) :]
        )
    candidates += [
        "0,0] ",
        "0] [0",
        "+Infinity",
        "INF",
        "-NaN",
        "1.",
        ".1",
        "truetrue",
        "1" * 2000,
    ]
    candidates += [candidate + " " * 1000 for candidate in candidates[::5]]
    actual = evaluate(spark, "string", candidates, json_text.is_json(col("value")))
    assert [
        candidate
        for candidate, valid in zip(candidates, actual, strict=True)
        if valid != is_valid_json(candidate)
    ] == []


def test_validates_json_nested_beyond_spark_parser_limit(spark):
    rng = random.Random(3)
    inner_values = [random_json(rng) for _ in range(20)] + [
        "[1,]",
        '{"a"}',
        "[}",
        "1 2",
        '{"a":1,}',
        "{1:2}",
        "[",
        ":",
    ]
    nested = ['[{"a":' * 600 + inner_value + "}]" * 600 for inner_value in inner_values]
    assert (
        evaluate(spark, "string", nested, json_text.is_json(col("value")))
        == [True] * 20 + [False] * 8
    )


def test_large_payloads_do_not_cause_stack_overflow(spark):
    wide_object = json.dumps({f"k{i}": i for i in range(50_000)})
    payloads = [
        wide_object,
        json.dumps(list(range(100_000))),
        json.dumps({"a": '\\"' * 100_000}),
    ]
    actual = evaluate(
        spark,
        "string",
        payloads + [payload[:-1] for payload in payloads],
        json_text.is_json(col("value")),
    )
    assert actual == [True] * 3 + [False] * 3
    last_field = json_text.json_numbers(col("value"), {"k49999": "bigint"})
    assert evaluate(spark, "string", payloads, last_field) == [
        {"k49999": 49_999},
        {"k49999": None},
        {"k49999": None},
    ]


def test_json_field_extraction_matches_python(spark):
    rng = random.Random(2)
    documents = [random_json(rng) for _ in range(3000)]
    members_over_parser_limits = [
        '"z": 0.' + "1" * 1500,
        f'"{"k" * 60_000}": 1',
        '"z": ' + "[" * 1200 + "]" * 1200,
    ]
    objects = [
        document
        for document in documents
        if document.strip().startswith("{") and json.loads(document)
    ]
    documents += [
        obj.replace("{", f"{{{rng.choice(members_over_parser_limits)},", 1)
        for obj in objects[:60]
    ]
    value = col("value")
    numeric_fields = json_text.json_numbers(value, {"a": "double", "n": "bigint"})
    string_field = json_text.json_string(value, "b")
    keys = json_text.json_keys(value)
    actual = evaluate(
        spark,
        "string",
        documents,
        numbers.finite_or_null(numeric_fields.a),
        numeric_fields.n,
        string_field,
        keys,
    )
    for document, row in zip(documents, actual, strict=True):
        parsed = json.loads(document)
        is_object = isinstance(parsed, dict)
        a, n, b = map((parsed if is_object else {}).get, "anb")
        assert row == (
            float(a) if type(a) in (int, float) and math.isfinite(a) else None,
            n if type(n) is int and n < 2**63 else None,
            b if type(b) is str else None,
            list(parsed) if is_object else None,
        ), document
