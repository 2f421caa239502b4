"""Test that splitting shared device IDs into senders is independent of partitioning and keeps shuffle size low.

All readings are synthetic.
"""

import math
import random
from collections import defaultdict
from contextlib import suppress
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from cinemetry.operators.skew import MIN_HOT_ROWS_SETTING
from cinemetry.plans.telemetry.senders import INTERVALS, split_senders
from tests.support import assert_same_rows, create_df, collect_rows, settings

EPOCH = datetime(1970, 1, 1)

# Epoch seconds in late 2024. A multiple of a large power of two, so it falls on a band boundary.
BOUNDARY_S = 413 * 2**22


@pytest.fixture
def shuffle_files(spark, monkeypatch):
    """Track the test's shuffle file sizes, recording them after each write before Spark cleans up the files."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    original_write = DataFrameWriter.parquet
    existing_files = list_shuffle_files()
    sizes = {}

    def write_and_record_sizes(writer, path):
        original_write(writer, path)
        for file in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_sizes)
    return sizes


def generate_readings(rng, device, start_s, interval_s, count, digits=3):
    times = {
        seq: round(start_s + seq * interval_s + rng.uniform(-0.1, 0.1), digits)
        for seq in range(1, count + 1)
    }
    return [
        (device, seq, EPOCH + timedelta(seconds=seconds))
        for seq, seconds in times.items()
    ]


def create_readings_df(spark, readings):
    schema = "reading_id bigint, device_id string, seq bigint, measured_at timestamp_ntz, received_at timestamp_ntz"
    return create_df(
        spark,
        schema,
        [
            (reading_id, *reading, reading[2])
            for reading_id, reading in enumerate(readings)
        ],
    )


def assign_senders_brute_force(readings):
    """Return the sender number and interval for each assignable reading of a single device ID."""
    candidates = defaultdict(list)
    for reading in set(readings):
        seconds = (reading[2] - EPOCH).total_seconds()
        for interval in INTERVALS:
            for bin_offset in (0, 1) if seconds % 1 else (0, 1, 4):
                candidates[
                    interval,
                    math.floor((seconds - reading[1] * interval) / 0.25) + bin_offset,
                ].append(reading)
    seqs_by_series = {
        series: [reading[1] for reading in members]
        for series, members in candidates.items()
    }
    ranked = sorted(
        (min(len(seqs), max(seqs) - min(seqs) + 1), series)
        for series, seqs in seqs_by_series.items()
    )
    assigned = {
        reading: series
        for support, series in ranked
        if support >= 5
        for reading in candidates[series]
    }
    ordered_series = dict.fromkeys(
        series
        for _, series in sorted(
            (reading[2], series) for reading, series in assigned.items()
        )
    )
    sender_numbers = {
        series: sender_no for sender_no, series in enumerate(ordered_series, 1)
    }
    return {
        reading: (sender_numbers[series], series[0])
        for reading, series in assigned.items()
    }


def test_split_senders_matches_brute_force_at_band_boundaries_and_in_dense_bands(
    spark, either_scale
):
    rng, shared = random.Random(0), []
    for i, offset_s in enumerate([-1.5, -1.0, -0.5, -0.25, 0.0, 0.25] * 2):
        start_s = BOUNDARY_S + 4096 * i + offset_s
        shared += generate_readings(
            rng, "shared", start_s, rng.choice(INTERVALS), 8, digits=3 * (i < 6)
        )
    for _ in range(60):
        shared += generate_readings(
            rng,
            "shared",
            BOUNDARY_S + rng.uniform(-2, 9),
            10.0,
            12,
            digits=rng.choice([0, 3]),
        )
    shared += generate_readings(
        rng, "shared", BOUNDARY_S + 10**6, 60.0, 4
    ) + rng.sample(shared, 20)
    senders = assign_senders_brute_force(shared)
    shared += [("shared", seq - 2**62, EPOCH) for seq in range(4)]
    unshared = [
        reading
        for device in ("own", None)
        for reading in generate_readings(rng, device, BOUNDARY_S, 10.0, 12)
    ]

    result_df = split_senders(create_readings_df(spark, shared + unshared)).select(
        "reading_id", "sender_no", "interval_s"
    )
    assert_same_rows(
        result_df,
        [(i, *senders.get(reading, (None, None))) for i, reading in enumerate(shared)],
    )


def test_split_senders_shuffles_readings_not_exploded_candidates(
    spark, shuffle_files, tmp_path
):
    rng, readings = random.Random(0), []
    for device in [*["shared"] * 20, *[f"node-{i}" for i in range(180)]]:
        readings += generate_readings(
            rng, device, BOUNDARY_S + rng.uniform(0, 10**4), rng.choice(INTERVALS), 100
        )
    with settings(spark, {MIN_HOT_ROWS_SETTING: "1000"}):
        split_senders(create_readings_df(spark, readings)).write.parquet(
            str(tmp_path / "split")
        )

    counts_df = (
        spark.read.parquet(str(tmp_path / "split"))
        .groupBy("device_id", "sender_no")
        .count()
    )
    assert sorted(collect_rows(counts_df)) == [
        ("shared", sender_no, 100) for sender_no in range(1, 21)
    ]
    assert 0 < sum(shuffle_files.values()) / len(readings) < 100
