"""Analysis job that builds five reports on genres, top films and decades from the catalogue CSV files."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, lit, row_number

from cinemetry.jobs.reporting import describe_table, publish_report, timed
from cinemetry.plans.catalogue.deliveries import CsvMode, export_deliveries_to_scratch
from cinemetry.plans.catalogue.reports import (
    FILM_COLUMNS,
    get_top_rated_movies,
    best_scoring_genres,
    commonest_genres,
    aggregate_scores_by_decade,
    find_decade_outperformers,
)
from cinemetry.session import run_concurrently
from cinemetry.sources.scratch import new_scratch_path, stash
from cinemetry.sources.tables import StoredTable

# Columns of each report that map to the overview's label, amount and score.
_OVERVIEW_COLUMNS = {
    "genre_stats": ("genre", "movie_count", "avg_score"),
    "top_rated": ("title", "rating_count", "rating_score"),
    "decade_trend": ("decade", "movie_count", "avg_score"),
    "genre_best": ("genre", None, "rating_score"),
    "above_decade": ("title", "year", "diff"),
}


def run_analysis(
    spark: SparkSession, source: str, output: str, mode: CsvMode = CsvMode()
) -> dict[str, DataFrame]:
    """Write the five report tables from the CSV files at ``source``, and return them.

    Each table is named after its report. The files are parsed once and materialized as Parquet, which
    remains available as the temporary view ``movies``.
    """
    catalogue = stash(mode.read(spark, source))
    catalogue.rows.createOrReplaceTempView("movies")
    movies = catalogue.rows.select(*FILM_COLUMNS)

    def write_report(name: str) -> tuple[DataFrame, float]:
        return timed(
            lambda: StoredTable(spark, f"{output}/{name}").replace(
                _REPORTS[name](movies)
            )
        )

    results = dict(
        zip(
            _REPORTS,
            run_concurrently(
                spark, *[partial(write_report, name) for name in _REPORTS]
            ),
            strict=True,
        )
    )
    durations = {name: elapsed for name, (_, elapsed) in results.items()}
    input_stats = {
        "record_count": catalogue.row_count,
        **describe_table(catalogue.rows),
    }
    publish_report(spark, output, "analysis", **input_stats, seconds=durations)
    return {name: report for name, (report, _) in results.items()}


def build_overview(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the five reports into one table of ``report``, ``place``, ``label``, ``amount`` and ``score``."""
    sections = [
        reports[name].select(
            lit(name).alias("report"),
            "place",
            col(label_col).cast("string").alias("label"),
            (col(amount_col) if amount_col else lit(None))
            .cast("bigint")
            .alias("amount"),
            col(score_col).alias("score"),
        )
        for name, (label_col, amount_col, score_col) in _OVERVIEW_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, sections)


def movie_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis job on the archived CSV deliveries and return its five reports as one table."""
    deliveries_path = export_deliveries_to_scratch(spark, data_dir)
    return build_overview(
        run_analysis(spark, deliveries_path, new_scratch_path(spark, "analysis"))
    )


def _top_rated(movies: DataFrame) -> DataFrame:
    tie_breakers = map(asc_nulls_last, ("title", "rating_count", "year", "genres"))
    return get_top_rated_movies(movies, list(tie_breakers))


def _decade_trend(movies: DataFrame) -> DataFrame:
    return aggregate_scores_by_decade(movies).select(
        row_number().over(Window.orderBy("decade")).alias("place"), "*"
    )


def _above_decade_average(movies: DataFrame) -> DataFrame:
    columns = ("title", "year", "rating_score")
    return find_decade_outperformers(movies, list(map(asc_nulls_last, columns))).select(
        "place", *columns, "decade_avg", "diff"
    )


_REPORTS = {
    "genre_stats": commonest_genres,
    "top_rated": _top_rated,
    "decade_trend": _decade_trend,
    "genre_best": best_scoring_genres,
    "above_decade": _above_decade_average,
}
