"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from cinemetry import cli
from cinemetry.outputs import open_table
from tests.support import assert_same_rows, read_stored_table


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda _: spark)
    return lambda *args: cli.main(list(map(str, args)))


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("clean", "cleaned"),
        ("analyze", "above_decade"),
        ("top-movies", "top_movies"),
        ("scaling-trial", "top_movies"),
        ("line-load", "loaded"),
        ("word-count", "word_counts"),
        ("catalogue-ingest", "genre_figures"),
    ],
)
def test_file_jobs_write_output_tables(
    spark, run, catalogue_csv, tmp_path, command, table
):
    assert run(command, "--source", catalogue_csv, "--output", tmp_path) == 0
    assert not open_table(spark, f"{tmp_path}/{table}").read().isEmpty()


@pytest.mark.parametrize(
    ("command", "dataset", "table"),
    [
        ("strict-load", "movie_csv", "quarantine"),
        ("clean-readings", "sensor_readings", "clean_readings"),
        ("rollups", "sensor_readings", "rollups"),
        ("visit-counters", "api_requests", "counters"),
        ("site-windows", "sensor_readings", "site_windows"),
    ],
)
def test_dataset_jobs_write_output_tables(
    spark, run, odd_data, tmp_path, command, dataset, table
):
    device_args = (
        ["--devices", odd_data / "devices.parquet"] if command == "site-windows" else []
    )
    assert (
        run(
            command,
            "--source",
            odd_data / f"{dataset}.parquet",
            "--output",
            tmp_path,
            *device_args,
        )
        == 0
    )
    assert not open_table(spark, f"{tmp_path}/{table}").read().isEmpty()


def test_gateway_and_log_maintenance_commands(run, odd_data, tmp_path, capsys):
    source_path = odd_data / "sensor_messages.parquet"
    assert (
        run(
            "gateway",
            "--source",
            source_path,
            "--output",
            tmp_path,
            "--topic-filter",
            "edge/+/hot/#",
        )
        == 0
    )
    for command in (
        "replay-dead-letters",
        "parse-readings",
        "state-history",
        "trim-log",
    ):
        assert run(command, "--output", tmp_path, "--rows", 0) == 0
    assert run("show", "--table", tmp_path / "state") == 0
    assert capsys.readouterr().out.count("device:latest:") == 1
    assert run("state-at", "--output", tmp_path, "--moment", "2025-03-30 12:00:00") == 0
    assert capsys.readouterr().out.count(" hot|") == 1
    assert run("compact", "--table", tmp_path / "state") == 0
    assert run("obsolete", "--table", tmp_path / "state") == 0
    assert len(capsys.readouterr().out.splitlines()) == 2
    assert run("obsolete", "--table", tmp_path / "log") == 0
    assert {Path(line).name for line in capsys.readouterr().out.splitlines()} == {
        "utc_day=2025-03-30"
    }


def test_runs_named_and_sql_queries(
    spark, run, odd_data, catalogue_csv, tmp_path, capsys
):
    assert (
        run("query", "above_decade_average", "--data", odd_data, "--save", tmp_path)
        == 0
    )
    assert open_table(spark, str(tmp_path)).read().count() == 15
    assert (
        run(
            "sql",
            "--source",
            catalogue_csv,
            "--statement",
            "SELECT sum(year) FROM movies",
        )
        == 0
    )
    assert "15971" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("options", "films"),
    [
        ([], [("two\nlines", 1994, 7.0)]),
        (["--line-mode"], [('lines"', 1994, 7.0)]),
        (["--infer-types"], [("B", 3_000_000_000, 10.0), ("two\nlines", 1994, 7.0)]),
        (
            ["--line-mode", "--infer-types"],
            [("B", 3_000_000_000, 10.0), ('lines"', 1994, 7.0)],
        ),
    ],
)
def test_line_mode_and_schema_inference(spark, run, tmp_path, options, films):
    (tmp_path / "films.csv").write_text(
        'header\n"two\nlines",1994,7\nB,3000000000,1e1\nC,1,N/A\n'
    )
    jobs = {"clean": "cleaned", "top-movies": "top_movies"} | (
        {"analyze": "top_rated"} if len(options) == 2 else {}
    )
    for command, table in jobs.items():
        assert (
            run(
                command,
                "--source",
                tmp_path / "films.csv",
                "--output",
                tmp_path,
                "--rows",
                0,
                *options,
            )
            == 0
        )
        assert_same_rows(
            read_stored_table(spark, tmp_path, table).select(
                "title", "year", "rating_score"
            ),
            films,
        )


def test_failed_load_prints_error_and_returns_exit_code_1(run, tmp_path, capsys):
    assert run("analyze", "--source", tmp_path / "absent", "--output", tmp_path) == 1
    assert "Path does not exist" in capsys.readouterr().err
