"""Tests for incrementally loading readings into the rollups."""

from datetime import timedelta

from cinemetry.crosscheck import duckdb_sql
from cinemetry.jobs import rollups
from cinemetry.sources.datasets import load
from tests.odd_data import START
from tests.support import assert_same_rows, create_df, run_sql, read_stored_table


def test_rollups_handle_overlapping_repeated_and_out_of_order_loads(
    spark, odd_data, tmp_path
):
    readings = load(spark, odd_data, "sensor_readings")
    for predicate in (
        "reading_id % 2 = 0",
        "day(received_at) = 30",
        "day(received_at) = 30",
        "day(received_at) <> 30",
    ):
        rollups.load_rollups(readings.where(predicate), str(tmp_path))
    columns, expected = run_sql(odd_data, duckdb_sql("reading_rollups"))
    assert_same_rows(
        read_stored_table(spark, tmp_path, "rollups").select(columns), expected
    )


def test_backfilling_earlier_delivery_removes_stale_rollup_rows(spark, tmp_path):
    later_reading = (2, "d", 1, 20.0, None, None, START, START + timedelta(hours=1))
    earlier_reading = (1, "d", 1, None, 50.0, None, START, START)
    for reading, measure in [
        (later_reading, "temperature"),
        (earlier_reading, "humidity"),
    ]:
        rollups_df = rollups.load_rollups(
            create_df(spark, "sensor_readings", [reading]), str(tmp_path)
        )
        assert_same_rows(
            rollups_df.select("grain", "measure"), [("hour", measure), ("day", measure)]
        )
