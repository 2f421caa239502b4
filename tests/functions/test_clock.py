"""Tests for timestamp arithmetic, using Python's datetime as the reference."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from cinemetry.functions import clock
from tests.support import evaluate, settings


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "Asia/Kathmandu"])
def test_timestamp_functions_ignore_session_time_zone(spark, zone):
    timestamps = [
        datetime(2025, 3, 30, 2, 44, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 5),
        datetime.max,
    ]
    value = col("value")
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        period_starts = (
            clock.day_start(value),
            clock.hour_start(value),
            clock.period_start(value, 15),
        )
        micros = clock.epoch_micros(value)
        actual = evaluate(
            spark,
            "timestamp_ntz",
            timestamps,
            *period_starts,
            micros,
            clock.from_epoch_micros(micros),
        )
    assert actual == [
        (
            ts.replace(hour=0, minute=0, second=0, microsecond=0),
            ts.replace(minute=0, second=0, microsecond=0),
            ts.replace(minute=ts.minute // 15 * 15, second=0, microsecond=0),
            (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1),
            ts,
        )
        for ts in timestamps
    ]
