"""Tests for the benchmark jobs and the scaling report."""

import pytest

from cinemetry.jobs import timing
from cinemetry.jobs.reporting import publish_report
from tests.support import (
    assert_same_rows,
    read_latest_report,
    collect_rows,
    read_stored_table,
)


def test_timed_runs_produce_same_rows_and_report_cluster_resources(
    spark, catalogue_csv, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    first_run_rows = collect_rows(
        timing.run_top_movies(spark, catalogue_csv, str(tmp_path))
    )
    run_report = read_latest_report(tmp_path, "top_movies")
    assert (run_report["executors"], run_report["cores"]) == (1, cores)
    assert (
        0
        < run_report["read_seconds"]
        == pytest.approx(run_report["seconds"] - run_report["query_seconds"])
    )
    scaling_df = timing.run_scaling_trial(spark, catalogue_csv, str(tmp_path))
    assert collect_rows(scaling_df.select("executors", "cores", "runs")) == [
        (1, cores, 2)
    ]
    assert_same_rows(read_stored_table(spark, tmp_path, "top_movies"), first_run_rows)


def test_speedup_is_relative_to_smallest_cluster(spark, tmp_path):
    for executors, seconds in [(1, 12.0), (1, 10.0), (2, 8.0), (4, 2.5)]:
        timings = {
            "seconds": seconds,
            "read_seconds": seconds - 1,
            "query_seconds": 1.0,
        }
        publish_report(
            spark,
            str(tmp_path),
            "top_movies",
            executors=executors,
            cores=2 * executors,
            **timings
        )
    assert collect_rows(timing.scaling_report(spark, str(tmp_path))) == [
        (1, 2, 2, 10.0, 9.0, 1.0, 1.0, 1.0),
        (2, 4, 1, 8.0, 7.0, 1.0, 1.25, 0.625),
        (4, 8, 1, 2.5, 1.5, 1.0, 4.0, 1.0),
    ]


def test_line_load_ranks_numerically_when_scores_are_inferred_as_strings(
    spark, tmp_path
):
    (tmp_path / "films.csv").write_text("header\nA,1994,9.5\nB,1995,10\nC,1996,N/A\n")
    timing.run_line_load(spark, str(tmp_path / "films.csv"), str(tmp_path))
    assert sorted(
        collect_rows(
            read_stored_table(spark, tmp_path, "top_movies").select("place", "title")
        )
    ) == [(1, "B"), (2, "A")]
    run_report = read_latest_report(tmp_path, "line_load")
    assert (run_report["record_count"], run_report["field_count"]) == (3, 7)
    assert (run_report["schema"]["year"], run_report["schema"]["rating_score"]) == (
        "int",
        "string",
    )
    assert min(run_report["read_seconds"], run_report["query_seconds"]) > 0
