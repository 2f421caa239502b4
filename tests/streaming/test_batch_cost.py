"""Tests that the number of stored rows scanned per micro-batch or load does not grow with table history."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from cinemetry.jobs.rollups import load_rollups
from cinemetry.sources.datasets import read_dataset, read_dataset_stream
from cinemetry.sources.scratch import new_scratch_path
from cinemetry.sources.tables import DailyTableSpec, StoredTable
from cinemetry.streaming.alerts import run_voltage_alerts
from cinemetry.streaming.counters import run_visit_counters
from cinemetry.streaming.gateway import GatewayTables
from cinemetry.streaming.ledger import DeduplicatedTable
from tests.support import create_df, collect_rows, write_parquet

DAYS = [datetime(2025, 1, day) for day in range(1, 6)]


@pytest.fixture
def rows_opened(monkeypatch):
    """Return a function that runs an action and reports the row count of the largest scan of each table."""
    original_scan = StoredTable._scan
    max_rows_scanned = Counter()

    def counting_scan(table, writes, days=None):
        df = original_scan(table, writes, days)
        table_name = Path(str(writes[0].folder)).parent.name
        max_rows_scanned[table_name] = max(max_rows_scanned[table_name], df.count())
        return df

    def measure_scans(action):
        max_rows_scanned.clear()
        with monkeypatch.context() as patch:
            patch.setattr(StoredTable, "_scan", counting_scan)
            action()
        return dict(max_rows_scanned)

    return measure_scans


def make_daily_readings(day):
    """Build a day of readings for two devices: one whose alert stays open and one whose alert closes daily."""
    voltages = {"flat": [4.0, 4.1, 4.2], "flapping": [4.4, 5.0, 5.0]}
    return [
        (
            100 * day.day + 10 * index + hour,
            device,
            hour,
            20.0,
            50.0,
            voltage,
            *[day + timedelta(hours=hour)] * 2,
        )
        for index, device in enumerate(voltages)
        for hour, voltage in enumerate(voltages[device])
    ]


def test_alerts_scan_history_only_from_day_of_late_reading(
    spark, tmp_path, rows_opened
):
    def ingest(name, rows):
        write_parquet(tmp_path / "landing" / f"{name}.parquet", "sensor_readings", rows)
        return run_voltage_alerts(
            read_dataset_stream(spark, str(tmp_path / "landing"), "sensor_readings"),
            f"{tmp_path}/out",
        )

    scratch_dir = Path(new_scratch_path(spark, "probe")).parent
    initial_scratch_paths = set(scratch_dir.iterdir())
    rows_scanned = [
        rows_opened(lambda day=day: ingest(day.day, make_daily_readings(day)))
        for day in DAYS
    ]
    assert [(batch["voltages"], batch["alerts"]) for batch in rows_scanned] == [
        (6, 2)
    ] * len(DAYS)
    assert set(scratch_dir.iterdir()) == initial_scratch_paths

    late_row = {
        "reading_id": 999,
        "device_id": "flapping",
        "voltage": 3.0,
        "received_at": DAYS[3] + timedelta(hours=9),
    }
    assert rows_opened(lambda: ingest("late", [late_row]))["voltages"] == 13
    alerts_df = ingest("none", []).read()
    actual_df = alerts_df.where("opened_by IN (100, 510, 999)").select(
        "opened_by", "reading_count", "closed_at"
    )
    assert sorted(collect_rows(actual_df)) == [
        (100, 15, None),
        (999, 2, DAYS[4] + timedelta(hours=1)),
    ]


def test_counters_scan_only_date_partitions_in_batch(spark, tmp_path, rows_opened):
    def ingest(name, days):
        requests = [
            (10 * day.day + hit, day, "/api/visits", None, None, None)
            for day in days
            for hit in range(4)
        ]
        write_parquet(
            tmp_path / "landing" / f"{name}.parquet", "api_requests", requests
        )
        return run_visit_counters(
            read_dataset_stream(spark, str(tmp_path / "landing"), "api_requests"),
            f"{tmp_path}/out",
        )

    rows_scanned = [
        rows_opened(lambda day=day: ingest(day.day, [DAYS[0], day]))["counted_requests"]
        for day in DAYS
    ]
    assert rows_scanned == [4] * len(DAYS)
    assert collect_rows(ingest("again", DAYS).read()) == [("visits", 20)]


def test_deduplicated_table_files_are_sorted_by_hour(spark, tmp_path):
    rows = [
        (DAYS[index % 2] + timedelta(hours=index * 7 % 24, seconds=index),)
        for index in range(200)
    ]
    DeduplicatedTable(spark, str(tmp_path), DailyTableSpec("seen", "at")).admit(
        create_df(spark, "at timestamp_ntz", rows), "first"
    )
    hours_per_file = [
        pq.read_table(path)["epoch_hour"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, hours_per_file)) == 200 and hours_per_file == list(
        map(sorted, hours_per_file)
    )


def test_rollup_load_scans_only_date_partitions_in_input(spark, tmp_path, rows_opened):
    def load_day(day):
        load_rollups(
            create_df(spark, "sensor_readings", make_daily_readings(day)), str(tmp_path)
        )

    assert [
        rows_opened(lambda day=day: load_day(day))["counted_readings"]
        for day in DAYS[:3]
    ] == [6, 6, 6]


def test_gateway_reads_each_message_once(spark, tmp_path):
    messages = [
        (index, "edge/sensors/a", payload, 0, DAYS[0])
        for index, payload in enumerate([b"{}", b"{", b"1"])
    ]
    write_parquet(tmp_path / "messages.parquet", "sensor_messages", messages)
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(
        lambda payload: read_count.add(1) or payload, "binary"
    ).asNondeterministic()
    source_df = read_dataset(
        spark, str(tmp_path / "messages.parquet"), "sensor_messages"
    )
    tables = GatewayTables(spark, str(tmp_path / "out"))
    tables.take(source_df.withColumn("payload", count_reads_udf("payload")))
    assert (
        read_count.value,
        tables.log.read().count(),
        tables.quarantine.read().count(),
    ) == (3, 2, 1)
