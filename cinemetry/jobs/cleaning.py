"""Catalogue cleaning jobs: drop records without a score and fill other missing values with defaults."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from cinemetry.jobs.reporting import describe_table, publish_report
from cinemetry.operators.profiling import is_missing, range_aggregates
from cinemetry.plans.catalogue.combinations import leading_tags
from cinemetry.plans.catalogue.deliveries import CsvMode, export_deliveries_to_scratch
from cinemetry.plans.catalogue.rules import CLEANING, NUMBER_COLUMNS
from cinemetry.sources.datasets import load
from cinemetry.sources.scratch import new_scratch_path
from cinemetry.sources.tables import StoredTable


def run_cleaning(
    spark: SparkSession, source: str, output: str, mode: CsvMode = CsvMode()
) -> DataFrame:
    """Clean the CSV files at ``source`` into the ``cleaned`` table and report data quality. Returns the table.

    Metrics are collected with ``observe`` during the write, so the files are parsed only once.
    """
    records = mode.read(spark, source)
    change_metrics = Observation()
    missing_metrics = Observation()
    range_metrics = Observation()
    observed = records.observe(
        change_metrics, *CLEANING.change_counts(records)
    ).observe(
        missing_metrics,
        *[count_if(is_missing(field)).alias(field.name) for field in records.schema],
    )
    cleaned = StoredTable(spark, f"{output}/cleaned").replace(
        CLEANING.apply(observed).observe(
            range_metrics, *range_aggregates(NUMBER_COLUMNS)
        )
    )
    total_rows = change_metrics.get["rows_before"]
    publish_report(
        spark,
        output,
        "cleaning",
        before=describe_table(records),
        missing={
            name: {
                "count": count,
                "percent": 100 * count / total_rows if total_rows else None,
            }
            for name, count in missing_metrics.get.items()
        },
        rows=change_metrics.get,
        numbers=range_metrics.get,
        after=describe_table(cleaned),
    )
    return cleaned


def run_cleaning_with_report(movies: DataFrame, output: str) -> DataFrame:
    """Write the ``cleaned`` table and the ``leading_tags`` report derived from it. Returns the report.

    Both writes are idempotent overwrites, so a run that fails between them can be safely retried.
    """
    spark = movies.sparkSession
    cleaned = StoredTable(spark, f"{output}/cleaned").replace(CLEANING.apply(movies))
    return StoredTable(spark, f"{output}/leading_tags").replace(leading_tags(cleaned))


def movie_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the archived CSV deliveries and return the cleaned table."""
    deliveries_path = export_deliveries_to_scratch(spark, data_dir)
    return run_cleaning(spark, deliveries_path, new_scratch_path(spark, "cleaning"))


def clean_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and store the catalogue, then return its top ten genres, countries and directors."""
    return run_cleaning_with_report(
        load(spark, data_dir, "movies"), new_scratch_path(spark, "leading-tags")
    )
