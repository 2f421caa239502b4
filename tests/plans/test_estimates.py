"""Test that approximate queries stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from cinemetry.functions.sketches import estimate_distinct_count, distinct_count_sketch
from cinemetry.plans.catalogue.quality import approx_column_cardinality
from cinemetry.plans.telemetry.fleet import (
    approx_active_devices,
    approx_reading_quantiles,
)
from cinemetry.plans.traffic import approx_weekly_visitors
from cinemetry.plans.words import approx_frequent_words
from tests.support import read_dataset_rows, collect_rows


@pytest.fixture(params=["sample_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_large_distinct_count_is_accurate_and_ignores_order_and_duplicates(spark):
    def estimate(df):
        return df.agg(
            estimate_distinct_count(distinct_count_sketch(col("id")))
        ).first()[0]

    single_partition_estimate = estimate(spark.range(0, 300_000, numPartitions=1))
    assert single_partition_estimate == approx_count(300_000)
    assert (
        estimate(spark.range(299_999, -1, -1, numPartitions=1))
        == single_partition_estimate
    )
    assert (
        estimate(spark.range(300_000).union(spark.range(200_000)))
        == single_partition_estimate
    )


def test_active_devices(spark, data_dir):
    periods = defaultdict(list)
    for reading in read_dataset_rows(data_dir, "sensor_readings"):
        hour = reading["received_at"].replace(minute=0, second=0, microsecond=0)
        periods["hour", hour].append(reading["device_id"])
        periods["day", hour.replace(hour=0)].append(reading["device_id"])
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(approx_active_devices(spark, str(data_dir)))
    }
    assert actual == {
        period: (len(devices), approx_count(len(set(devices))))
        for period, devices in periods.items()
    }


def test_weekly_visitors(spark, data_dir):
    daily = defaultdict(set)
    for request in read_dataset_rows(data_dir, "api_requests"):
        is_successful_visit = (
            request["endpoint"] == "/api/visits" and request["error_text"] is None
        )
        if is_successful_visit and request["client_addr"] is not None:
            daily[request["requested_at"].date()].add(request["client_addr"])
    weekly = {
        day: set().union(*[daily.get(day - timedelta(lag), ()) for lag in range(7)])
        for day in daily
    }
    actual = {
        row[0]: row[1:]
        for row in collect_rows(approx_weekly_visitors(spark, str(data_dir)))
    }
    assert actual == {
        day: (approx_count(len(daily[day])), approx_count(len(weekly[day])))
        for day in daily
    }


def test_column_cardinality(spark, data_dir):
    movies = read_dataset_rows(data_dir, "movies")
    values = {
        name: [repr(movie[name]) for movie in movies if movie[name] is not None]
        for name in movies[0]
    }
    actual = {
        row[0]: row[1:]
        for row in collect_rows(approx_column_cardinality(spark, str(data_dir)))
    }
    assert actual == {
        name: (len(values[name]), approx_count(len(set(values[name]))))
        for name in values
    }


def test_reading_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for reading in read_dataset_rows(data_dir, "sensor_readings"):
        for measure in ("temperature", "humidity", "voltage"):
            if reading[measure] is not None and math.isfinite(reading[measure]):
                groups[reading["received_at"].date(), measure].append(reading[measure])
    actual = collect_rows(approx_reading_quantiles(spark, str(data_dir)))
    assert sorted(row[:3] for row in actual) == sorted(
        (*group, pct) for group in groups for pct in (1, 25, 50, 75, 99)
    )
    for day, measure, pct, count, estimate in actual:
        values = sorted(groups[day, measure])
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = count / 1000 + 1
        assert count == len(values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_frequent_words(spark, data_dir):
    lines = [line["line_text"] for line in read_dataset_rows(data_dir, "text_lines")]
    counts = Counter(word for line in lines for word in line.lstrip("\ufeff").split())
    total = counts.total()
    expected = [
        (word, count, total) for word, count in counts.items() if count * 1000 >= total
    ]
    assert sorted(collect_rows(approx_frequent_words(spark, str(data_dir)))) == sorted(
        expected
    )
