"""Tests for dead-letter replay, log trimming and state history on the gateway log."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr

from cinemetry.jobs import sensor_log
from cinemetry.plans.telemetry.history import state_at, build_state_history
from cinemetry.plans.telemetry.messages import latest_state
from cinemetry.sources.datasets import load
from cinemetry.sources.scratch import stash
from cinemetry.streaming.gateway import GatewayTables
from tests.support import (
    assert_same_rows,
    read_dataset_rows,
    create_df,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture
def tables(spark, odd_data, tmp_path):
    tables = GatewayTables(spark, str(tmp_path))
    tables.take(load(spark, odd_data, "sensor_messages"))
    return tables


def compute_expected_repairs(data_dir):
    def decode_json_payload(payload, encoding):
        try:
            json.loads(payload.decode(encoding))
        except UnicodeDecodeError:
            return None
        except ValueError:
            return ""
        return payload.decode(encoding)

    latest_id_by_device, repaired = {}, []
    for message in sorted(
        read_dataset_rows(data_dir, "sensor_messages"),
        key=lambda m: (m["received_at"], m["message_id"]),
    ):
        topic_levels = [*message["topic"].split("/"), "unknown"]
        payload_without_bom = message["payload"].removeprefix(b"\xef\xbb\xbf")
        text = decode_json_payload(payload_without_bom, "utf-8")
        text = (
            decode_json_payload(payload_without_bom, "latin-1")
            if text is None
            else text
        )
        if topic_levels[:2] == ["edge", "sensors"] and text:
            latest_id_by_device[topic_levels[2]] = message["message_id"]
            if not decode_json_payload(message["payload"], "utf-8"):
                repaired.append((message["message_id"], topic_levels[2], text))
    return [
        (*message, latest_id_by_device[message[1]] == message[0])
        for message in repaired
    ]


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_dead_letter_replay_matches_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(
        sensor_log.dead_letter_replay(spark, str(data_dir)),
        compute_expected_repairs(data_dir),
    )


def test_interrupted_or_repeated_replay_moves_each_message_exactly_once(
    tables, odd_data, monkeypatch
):
    def simulate_crash(_):
        raise OSError("planned crash")

    log_count = tables.log.read().count()
    quarantine_count = tables.quarantine.read().count()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="planned crash"):
        patch.setattr(tables.quarantine, "replace", simulate_crash)
        sensor_log.replay_dead_letters(tables)
    sensor_log.replay_dead_letters(tables)
    assert sensor_log.replay_dead_letters(tables).isEmpty()

    replayed_count = len(compute_expected_repairs(odd_data))
    assert (tables.log.read().count(), tables.quarantine.read().count()) == (
        log_count + replayed_count,
        quarantine_count - replayed_count,
    )
    assert_same_rows(tables.state.read(), latest_state(tables.log.read()))


def test_trim_log_preserves_latest_state_and_is_idempotent(tables):
    original_df = tables.log.read()
    original_count = original_df.count()
    trimmed_df = sensor_log.trim_log(tables)
    assert trimmed_df.columns == original_df.columns
    assert trimmed_df.count() < original_count
    assert_same_rows(latest_state(trimmed_df), tables.state.read())
    assert_same_rows(sensor_log.trim_log(tables), trimmed_df)


def test_trim_log_rewrites_only_cutoff_day_and_latest_messages_of_inactive_devices(
    spark, tmp_path
):
    def ingest_messages(output_dir, arrivals):
        tables = GatewayTables(spark, str(output_dir))
        rows = [
            (
                100 * day + hour,
                f"edge/sensors/{device}",
                b"1",
                0,
                datetime(2025, 1, day, hour),
            )
            for device, day, hour in arrivals
        ]
        tables.take(create_df(spark, "sensor_messages", rows))
        return tables

    def collect_message_ids(df):
        return sorted(row[0] for row in collect_rows(df.select("message_id")))

    arrivals = [
        ("silent", 1, 0),
        ("silent", 1, 1),
        ("a", 2, 0),
        ("a", 3, 11),
        ("a", 3, 12),
        ("a", 4, 12),
    ]
    assert collect_message_ids(
        sensor_log.trim_log(ingest_messages(tmp_path, arrivals))
    ) == [101, 312, 412]
    assert collect_message_ids(
        spark.read.parquet(str(tmp_path / "log" / "00000002-trimmed-2025-01-03"))
    ) == [101, 312]
    obsolete_folders = GatewayTables(spark, str(tmp_path)).log.obsolete()
    assert [folder[-2:] for folder in obsolete_folders] == ["01", "02", "03"]

    updated_tables = ingest_messages(tmp_path, [("late", 2, 5), ("a", 6, 0)])
    assert collect_message_ids(updated_tables.log.read()) == [101, 205, 312, 412, 600]
    assert collect_message_ids(sensor_log.trim_log(updated_tables)) == [101, 205, 600]
    assert [folder[-2:] for folder in updated_tables.log.obsolete()] == [
        "01",
        "02",
        "03",
        "04",
        "01",
        "03",
        "02",
    ]


def test_state_history_with_device_skew_scans_log_twice(
    tables, as_if_large, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        "cinemetry.plans.telemetry.history.stash",
        lambda df: captured_dfs.append(df) or stash(df),
    )
    captured_dfs.append(build_state_history(tables.log.read()))
    assert [get_physical_plan(df).count(") Scan parquet") for df in captured_dfs] == [
        2,
        2,
    ]
    assert not any("/log/" in path for path in captured_dfs[1].inputFiles())


def test_point_in_time_state_matches_log_replay(tables, tmp_path):
    log_df = tables.log.read()
    history_df = sensor_log.run_state_history(log_df, str(tmp_path))
    as_of = expr("TIMESTAMP_NTZ '2025-03-30 10:20:00.000001'")
    replayed_df = latest_state(log_df.where(col("received_at") <= as_of))
    assert_same_rows(
        state_at(history_df, as_of).select("device_id", "payload"),
        replayed_df.select("device_id", "payload"),
    )
