"""Tests that streaming jobs produce the same tables regardless of input order, batching and restarts."""

import random
import threading
import time
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cinemetry.crosscheck import duckdb_sql
from cinemetry.functions.clock import epoch_seconds
from cinemetry.outputs import open_table
from cinemetry.sources.datasets import load, read_dataset_stream
from cinemetry.sources.files import stream_file_paths
from cinemetry.sources.filesystem import Location
from cinemetry.streaming import (
    alerts,
    catalogue,
    counters,
    gateway,
    readings,
    temperatures,
    word_count,
)
from tests.support import (
    assert_same_rows,
    read_dataset_rows,
    collect_rows,
    run_sql,
    read_stored_table,
    write_parquet,
)

# Query name -> (job function, input dataset, result table).
JOBS = {
    "telemetry_gateway_job": (gateway.run_gateway, "sensor_messages", None),
    "stream_message_log": (gateway.run_log, "sensor_messages", "log"),
    "stream_latest_by_device": (gateway.run_latest_state, "sensor_messages", "state"),
    "stream_dead_letters": (gateway.run_quarantine, "sensor_messages", "quarantine"),
    "stream_messages_to_hourly": (
        temperatures.run_device_hours,
        "sensor_messages",
        "device_hours",
    ),
    "stream_site_windows": (
        temperatures.run_site_windows,
        "sensor_readings",
        "site_windows",
    ),
    "stream_reading_dedup": (
        readings.run_reading_deduplication,
        "sensor_readings",
        "unique_readings",
    ),
    "stream_device_sessions": (readings.run_sessions, "sensor_readings", "sessions"),
    "stream_low_voltage_alerts": (
        alerts.run_voltage_alerts,
        "sensor_readings",
        "alerts",
    ),
    "visit_counter_job": (counters.run_visit_counters, "api_requests", "counters"),
    "stream_word_count": (
        word_count.run_running_word_count,
        "documents",
        "running_word_counts",
    ),
}


def run_with_crashes(monkeypatch, run_job):
    """Inject failures just before and after each write commits, restarting ``run_job`` until it succeeds."""
    original_create_text = Location.create_text
    attempts = count()

    def failing_create_text(location, text):
        if next(attempts) % 2:
            original_create_text(location, text)
        raise OSError("planned crash")

    with monkeypatch.context() as patch:
        patch.setattr(Location, "create_text", failing_create_text)
        while True:
            try:
                run_job()
                break
            except StreamingQueryException as error:
                assert "planned crash" in str(error)
    assert next(attempts) >= 2


def read_stored_result(spark, output_dir, table_name):
    if table_name is None:
        return gateway.GatewayTables(spark, output_dir).summary()
    derived_columns = {
        "log": {"received_at": epoch_seconds(col("received_at"))},
        "quarantine": {"payload_hex": F.hex("payload")},
    }
    return read_stored_table(spark, output_dir, table_name).withColumns(
        derived_columns.get(table_name, {})
    )


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unaffected_by_late_data_batching_and_crashes(
    spark, odd_data, tmp_path, monkeypatch, name
):
    job, dataset, table_name = JOBS[name]
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    static_dfs = (
        [load(spark, odd_data, "devices")]
        if job is temperatures.run_site_windows
        else []
    )

    def run_job():
        job(
            read_dataset_stream(spark, str(landing_dir), dataset, files_per_batch=1),
            *static_dfs,
            output_dir,
        )

    # Split rows into files by arrival time, assigning about 10% at random to simulate out-of-order data.
    rows = sorted(
        read_dataset_rows(odd_data, dataset), key=lambda row: row.get("received_at", 0)
    )
    rng, batches = random.Random(0), [[], [], []]
    for index, row in enumerate(rows):
        batches[
            rng.randrange(3) if rng.random() < 0.1 else index * 3 // len(rows)
        ].append(row)

    write_parquet(landing_dir / "0.parquet", dataset, batches[0])
    write_parquet(landing_dir / "1.parquet", dataset, batches[1])
    run_job()
    write_parquet(landing_dir / "2.parquet", dataset, batches[2])
    run_with_crashes(monkeypatch, run_job)
    write_parquet(landing_dir / "3.parquet", dataset, [])
    run_job()

    columns, expected = run_sql(odd_data, duckdb_sql(name))
    assert_same_rows(
        read_stored_result(spark, output_dir, table_name).select(columns), expected
    )


def test_catalogue_files_are_ingested_exactly_once(
    spark, odd_data, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    records = sorted(
        read_dataset_rows(odd_data, "movie_csv"), key=lambda record: record["record_id"]
    )
    for file_name in sorted({record["file_name"] for record in records}):
        content = "\n".join(
            record["record_text"]
            for record in records
            if record["file_name"] == file_name
        )
        (landing_dir / file_name).write_bytes(content.encode())
        stream_df = stream_file_paths(spark, str(landing_dir))
        run_with_crashes(
            monkeypatch,
            lambda stream_df=stream_df: catalogue.run_catalogue_ingest(
                stream_df, output_dir
            ),
        )

    columns, expected = run_sql(odd_data, duckdb_sql("stream_catalogue_ingest"))
    assert_same_rows(
        read_stored_result(spark, output_dir, "genre_figures").select(columns), expected
    )
    expected_count = sum(
        1 for record in records if record["record_no"] and record["record_text"]
    )
    assert read_stored_result(spark, output_dir, "records").count() == expected_count


def test_late_readings_backdate_split_and_close_alerts(spark, tmp_path):
    def ingest_and_get_alerts(*samples):
        rows = [
            {
                "reading_id": minute,
                "device_id": "d",
                "voltage": voltage,
                "received_at": minute * 60_000_000,
            }
            for minute, voltage in samples
        ]
        write_parquet(
            tmp_path / "landing" / f"{samples[0][0]}.parquet", "sensor_readings", rows
        )
        stream_df = read_dataset_stream(
            spark, str(tmp_path / "landing"), "sensor_readings"
        )
        alerts_df = alerts.run_voltage_alerts(stream_df, str(tmp_path / "out")).read()
        return sorted(
            collect_rows(
                alerts_df.select(
                    "opened_by", F.minute("closed_at"), "reading_count", "min_voltage"
                )
            )
        )

    assert ingest_and_get_alerts((1, 4.0), (2, 4.6), (3, 4.5), (20, 4.4)) == [
        (1, 2, 1, 4.0),
        (20, None, 1, 4.4),
    ]
    assert ingest_and_get_alerts((30, 4.59), (40, 4.3)) == [
        (1, 2, 1, 4.0),
        (20, None, 3, 4.3),
    ]
    assert ingest_and_get_alerts((10, 4.2)) == [(1, 2, 1, 4.0), (10, None, 4, 4.2)]
    assert ingest_and_get_alerts((25, 5.0), (50, 4.6)) == [
        (1, 2, 1, 4.0),
        (10, 25, 2, 4.2),
        (40, 50, 1, 4.3),
    ]


def test_running_job_processes_new_files_until_stopped(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    stream_df = read_dataset_stream(spark, str(landing_dir), "documents")
    thread = threading.Thread(
        target=word_count.run_running_word_count,
        args=(stream_df, output_dir, "100 milliseconds"),
    )
    thread.start()
    table = open_table(spark, f"{output_dir}/running_word_counts")
    deadline = time.monotonic() + 120
    try:
        for doc_id in (1, 2):
            write_parquet(
                tmp_path / "next.parquet", "documents", [(doc_id, "again again", "en")]
            )
            (tmp_path / "next.parquet").rename(landing_dir / f"{doc_id}.parquet")
            while not table.exists() or collect_rows(table.read()) != [
                ("again", 2 * doc_id, doc_id)
            ]:
                assert time.monotonic() < deadline
                time.sleep(0.2)
    finally:
        for query in spark.streams.active:
            query.stop()
        thread.join()
