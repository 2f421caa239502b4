"""End-to-end tests for the catalogue jobs, covering output tables, reports and idempotency."""

import math

import pytest
from pyspark.sql.functions import col, lit

from cinemetry.crosscheck import duckdb_sql
from cinemetry.jobs import analysis, cleaning, curation, merging
from cinemetry.operators.cleaning import CleaningRules
from cinemetry.operators.profiling import profile_missing
from cinemetry.plans.catalogue.reports import find_decade_outperformers
from cinemetry.sources.datasets import load
from cinemetry.sources.schemas import CATALOGUE_FIELDS
from tests.support import (
    assert_same_rows,
    create_df,
    read_latest_report,
    collect_rows,
    run_sql,
    read_stored_table,
)


def test_cleaning_writes_table_and_report(spark, catalogue_csv, tmp_path):
    first_run_rows = collect_rows(
        cleaning.run_cleaning(spark, catalogue_csv, str(tmp_path))
    )
    assert ("C", 0, 8.0, 10, "comedy", "未知地区", "Z") in first_run_rows
    assert ("E", 0, 7.0, 0, "未知类型", "CN", "未知导演") in first_run_rows
    assert ("J", 1981, 8.8, 44, "crime", " ", "W") in first_run_rows

    report = read_latest_report(tmp_path, "cleaning")
    assert [column["count"] for column in report["missing"].values()] == [
        0,
        1,
        1,
        1,
        1,
        3,
        1,
    ]
    assert report["missing"]["countries"]["percent"] == pytest.approx(300 / 11)
    assert [
        report["rows"][name] for name in ("rows_before", "rows_after", "rows_removed")
    ] == [11, 10, 1]
    assert list(report["numbers"].values()) == pytest.approx(
        [0, 2012, 1397, 0, 9.7, 6.85, 0, 100, 29.1]
    )
    assert report["before"]["schema"] == report["after"]["schema"] == CATALOGUE_FIELDS
    assert len(report["before"]["preview"]) == len(report["after"]["preview"]) == 5

    cleaning.run_cleaning(spark, catalogue_csv, str(tmp_path))
    assert_same_rows(read_stored_table(spark, tmp_path, "cleaned"), first_run_rows)


def test_extra_columns_are_profiled_and_preserved_without_affecting_reports(
    spark, tmp_path
):
    header = "film.id,directors,countries,genres,genre,mean,rating_count,rating_score,year,title"
    (tmp_path / "films.csv").write_text(
        f"{header}\n1,X,US,drama,,x,5,9.0,1994,A\n,Y,US,drama,,x,,7.0,1995,B\n"
    )
    source = str(tmp_path / "films.csv")
    output = tmp_path / "out"
    assert cleaning.run_cleaning(spark, source, str(output)).columns == header.split(
        ","
    )
    assert read_latest_report(output, "cleaning")["missing"]["film.id"] == {
        "count": 1,
        "percent": 50,
    }
    reports = analysis.run_analysis(spark, source, str(output))
    assert collect_rows(reports["genre_stats"]) == [(1, "drama", 2, 8.0)]
    assert collect_rows(reports["above_decade"]) == [(1, "A", 1994, 9.0, 8.0, 1.0)]


def test_cleaning_and_profiling_support_arbitrary_columns(spark):
    df = create_df(
        spark,
        "a.b string, `c` double",
        [(" ", 1.0), ("\t", math.nan), (None, 2.0), ("x", None)],
    )
    assert_same_rows(profile_missing(df), [("a.b", 4, 2, 50.0), ("`c`", 4, 1, 25.0)])
    assert_same_rows(
        CleaningRules(["`c`"], {"a.b": "?"}).apply(df), [(" ", 1.0), ("?", 2.0)]
    )
    assert_same_rows(
        CleaningRules(["`c`"], {"a.b": "?"}, blank_is_absent=True).apply(df),
        [("?", 1.0), ("?", 2.0)],
    )


def test_analysis_writes_five_reports_and_registers_view(
    spark, catalogue_csv, tmp_path
):
    analysis.run_analysis(spark, catalogue_csv, str(tmp_path))

    def read_report_rows(name, *columns):
        return collect_rows(
            read_stored_table(spark, tmp_path, name).orderBy("place").select(*columns)
        )

    assert read_report_rows("genre_stats", "genre", "movie_count", "avg_score") == [
        *[("drama", 3, 8.27), ("anim", 2, 6.7), ("comedy", 2, 8.2), ("crime", 2, 9.25)],
        *[(" drama ", 1, 6.5), (" romance", 1, 6.5), ("romance", 1, 9.1)],
    ]
    assert read_report_rows("top_rated", "title", "rating_score")[:3] == [
        ("A", 9.7),
        ("B", 9.1),
        ("J", 8.8),
    ]
    expected_trend = [(0, 1, 6.0), (1980, 2, 7.65), (1990, 2, 9.4), (2010, 2, 6.7)]
    assert (
        read_report_rows("decade_trend", "decade", "movie_count", "avg_score")
        == expected_trend
    )
    assert read_report_rows("genre_best", "genre", "rating_score")[:3] == [
        ("crime", 9.7),
        ("drama", 9.7),
        ("romance", 9.1),
    ]
    assert read_report_rows("above_decade", "title", "diff") == [
        ("I", 1.7),
        ("J", 1.15),
        ("E", 1.0),
        ("A", 0.3),
    ]

    outperformers_df = find_decade_outperformers(
        spark.table("movies"), ["title"], dated_only=True
    )
    assert_same_rows(outperformers_df.select("title"), [("I",), ("J",), ("A",)])
    summary = read_latest_report(tmp_path, "analysis")
    assert (
        summary["record_count"],
        summary["field_count"],
        len(summary["seconds"]),
    ) == (11, 7, 5)


def test_strict_load_quarantines_records_with_first_failure_reason(spark, tmp_path):
    # Synthetic records, each intentionally malformed.
    expected_reasons = {
        'A "film",x,1,1,,,': "bad_quoting",
        '"open,1994,1,1,,,': "bad_quoting",
        "A,x,1,1,,": "bad_field_count",
        "": "bad_field_count",
        "A,3000000000,x,1,,,": "bad_year",
        "A,1994,NaN,x,,,": "bad_rating_score",
        "A,1994,7.5,1.0,,,": "bad_rating_count",
    }
    lines = ["header", '"A, ""B""",-5,+7,"",, x ,', *expected_reasons]
    records_df = create_df(
        spark, "movie_csv", [(10 + i, "a.csv", i, line) for i, line in enumerate(lines)]
    )
    curation.run_strict_load(records_df, str(tmp_path))
    assert_same_rows(
        read_stored_table(spark, tmp_path, "accepted"),
        [(11, 'A, "B"', -5, 7.0, None, None, " x ", None)],
    )
    expected = [
        (12 + i, "a.csv", 2 + i, *entry)
        for i, entry in enumerate(expected_reasons.items())
    ]
    assert_same_rows(read_stored_table(spark, tmp_path, "quarantine"), expected)


def test_normalization_rerun_overwrites_table_partitioned_by_decade(
    spark, odd_data, tmp_path
):
    movies = load(spark, odd_data, "movies")
    for _ in range(2):
        curation.run_normalizing(movies, str(tmp_path))
    assert read_stored_table(spark, tmp_path, "normalized").count() == movies.count()
    assert {"decade=0", "decade=1990"} <= {
        path.name for path in tmp_path.glob("normalized/00000002-full/*")
    }


def test_rerunning_deduplication_on_its_output_removes_no_rows(
    spark, odd_data, tmp_path
):
    movies = load(spark, odd_data, "movies")
    deduped_df = curation.run_deduplication(movies, str(tmp_path))
    assert deduped_df.columns == [*movies.columns, "listings"]
    assert_same_rows(
        curation.run_deduplication(deduped_df, str(tmp_path)),
        deduped_df.withColumn("listings", lit(1)),
    )


def test_merge_deliveries_is_order_independent_and_idempotent(
    spark, odd_data, tmp_path
):
    records_df = load(spark, odd_data, "movie_csv")
    merging.start_catalogue(load(spark, odd_data, "movies"), str(tmp_path))
    for file_name in ("dirty.csv", "clean.csv", "clean.csv"):
        merged_df = merging.merge_deliveries(
            records_df.where(col("file_name") == file_name), str(tmp_path)
        )
    assert_same_rows(merged_df, run_sql(odd_data, duckdb_sql("catalogue_upsert"))[1])
