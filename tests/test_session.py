"""Tests for SparkSession configuration and helpers."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

import cinemetry
from cinemetry.session import create_iteration_session, run_concurrently, get_conf_bytes
from tests.support import settings

SHOW_SETTINGS_SCRIPT = """
import json
from cinemetry.session import start_session

spark = start_session("settings")
hadoop = spark.sparkContext._jsc.hadoopConfiguration()
store = [hadoop.get(f"fs.s3a.{key}") for key in ("access.key", "secret.key", "endpoint")]
print(json.dumps([*store, spark.conf.get("spark.sql.session.timeZone")]))
"""


def test_s3_conf_is_read_from_env_and_submit_conf_takes_precedence():
    # The credentials and endpoint are dummy values; no connection is made.
    s3_env = {
        "AWS_ACCESS_KEY_ID": "an-id",
        "AWS_SECRET_ACCESS_KEY": "a-secret",
        "AWS_ENDPOINT_URL": "store.example",
    }
    submit_args = "--master local --conf spark.ui.enabled=false --conf spark.sql.session.timeZone=CET pyspark-shell"
    stdout = subprocess.check_output(
        [sys.executable, "-c", SHOW_SETTINGS_SCRIPT],
        env=os.environ | s3_env | {"PYSPARK_SUBMIT_ARGS": submit_args},
        cwd=Path(cinemetry.__file__).parent.parent,
        timeout=120,
    )
    assert json.loads(stdout) == [*s3_env.values(), "CET"]


def test_iteration_session_inherits_conf_without_modifying_parent(spark):
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "500", "spark.cinemetry.minHotKeyRows": "7"},
    ):
        small = create_iteration_session(spark, 0)
        large = create_iteration_session(spark, 10**12)
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (small, large, spark)
    ] == ["1", "500", "8"]
    assert small.conf.get("spark.cinemetry.minHotKeyRows") == "7"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


@pytest.mark.parametrize(
    ("text", "size"), [("-1", -1), ("300b", 300), ("10MB", 10 << 20), ("2g", 2 << 30)]
)
def test_get_conf_bytes_parses_size_strings(spark, text, size):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": text}):
        assert get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold") == size


def test_run_concurrently_preserves_result_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
