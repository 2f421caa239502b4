"""Test reading CSV files, Parquet datasets and Kafka records."""

import gzip
import os
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cinemetry.sources.broker import to_sensor_messages, is_kafka, build_kafka_options
from cinemetry.sources.datasets import read_dataset
from cinemetry.sources.files import read_csv, stream_file_paths
from cinemetry.sources.schemas import CATALOGUE_FIELDS
from cinemetry.streaming.catalogue import run_catalogue_ingest
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
    settings,
)


def test_read_csv_with_and_without_schema_and_multiline(spark, catalogue_csv):
    typed_df = read_csv(spark, catalogue_csv, CATALOGUE_FIELDS)
    assert typed_df.dtypes == list(CATALOGUE_FIELDS.items())
    assert ("H\ntwo", 2010, 5.0, 3, "anim", "CN", "Q") in collect_rows(typed_df)
    assert_same_rows(read_csv(spark, catalogue_csv), typed_df)
    assert (
        typed_df.count(),
        read_csv(spark, catalogue_csv, CATALOGUE_FIELDS, multiline=False).count(),
    ) == (11, 12)


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (
            '\ufeff"year",id.old,title\n1994,7,A',
            {"year": 1994, "id.old": "7", "title": "A"},
        ),
        ("Titel,Jahr,Nummer\nA,1994,7", {"title": "A", "year": 1994}),
    ],
)
def test_columns_resolve_by_name_with_positional_fallback(
    spark, tmp_path, multiline, content, expected
):
    (tmp_path / "films.csv").write_text(content, encoding="utf-8")
    result_df = read_csv(
        spark, str(tmp_path), {"title": "string", "year": "int"}, multiline
    )
    assert result_df.toArrow().to_pylist() == [expected]


@pytest.mark.parametrize("multiline", [True, False])
def test_headers_are_resolved_per_file(spark, tmp_path, multiline):
    (tmp_path / "a.csv").write_text("title,year\nA,1994\n")
    (tmp_path / "b [copy] 100%.csv").write_text("year,note,title\r\n1995,x,B\r\n")
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"year,title\n1996,C\n"))
    (tmp_path / "empty.csv").write_text("\n")
    result_df = read_csv(
        spark, str(tmp_path), {"title": "string", "year": "int"}, multiline
    )
    assert_same_rows(
        result_df.select("title", "year", "note"),
        [("A", 1994, None), ("B", 1995, "x"), ("C", 1996, None)],
    )


def test_stream_ingests_file_with_much_older_modification_time(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, mtime in [
        ("new.csv", 1_700_000_000),
        ("restored [1] 100%.csv", 1_000_000_000),
    ]:
        (landing_dir / name).write_text("header\nA,1994,9.0,1,drama")
        os.utime(landing_dir / name, (mtime, mtime))
        genre_stats = run_catalogue_ingest(
            stream_file_paths(spark, str(landing_dir)), str(tmp_path / "out")
        )
    assert collect_rows(genre_stats.read().select("genre", "movie_count")) == [
        ("drama", 2)
    ]


@pytest.mark.parametrize(("row_groups", "is_shuffled"), [(1, True), (40, False)])
def test_only_unsplittable_input_is_repartitioned(
    spark, tmp_path, monkeypatch, row_groups, is_shuffled
):
    monkeypatch.setattr("cinemetry.sources.datasets.task_slots", lambda _: 8)
    lines = pa.table(
        {"line_id": range(40_000), "line_text": [f"{i:100}" for i in range(40_000)]}
    )
    pq.write_table(
        lines,
        tmp_path / "lines.parquet",
        row_group_size=40_000 // row_groups,
        compression="none",
    )
    with settings(spark, {"spark.sql.files.openCostInBytes": "64KB"}):
        for path in (tmp_path, tmp_path / "lines.parquet"):
            df = read_dataset(spark, str(path), "text_lines", spread=True)
            assert ("Exchange" in get_physical_plan(df)) == is_shuffled
            assert df.count() == 40_000


def test_converts_kafka_records_to_sensor_messages(spark, as_if_large):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp, "
        "headers array<struct<key: string, value: binary>>"
    )
    timestamp = datetime(2025, 3, 30, 2, 30)
    records = [
        (
            b"edge/sensors/a",
            b"\xff",
            0,
            1,
            timestamp.replace(tzinfo=UTC),
            [("trace", b"7"), ("qos", b"2")],
        ),
        (b"edge/\xff", b"{}", 1, 1, timestamp.replace(tzinfo=UTC), [("qos", b"high")]),
        (None, None, 1, 2**40, timestamp.replace(tzinfo=UTC), None),
    ]
    messages_df = to_sensor_messages(spark.createDataFrame(records, schema))
    assert messages_df.dtypes == create_df(spark, "sensor_messages", []).dtypes
    assert collect_rows(messages_df) == [
        (65536, "edge/sensors/a", b"\xff", 2, timestamp),
        (65537, "edge/\ufffd", b"{}", 0, timestamp),
        (2**56 + 1, "", b"", 0, timestamp),
    ]


def test_parses_bootstrap_servers_and_topic_from_kafka_uri():
    uri = "kafka://one.example:9092,two.example:9092/sensors"
    assert is_kafka(uri)
    assert not is_kafka("/data/kafka")
    expected = {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "sensors",
    }
    assert build_kafka_options(uri).items() >= expected.items()
    assert (
        build_kafka_options(uri, messages_per_batch=500)["maxOffsetsPerTrigger"]
        == "500"
    )
    with pytest.raises(ValueError, match="host:port/topic"):
        build_kafka_options("kafka://one.example:9092")
