"""Data quality reports on the completeness of the stored catalogue and the effect of cleaning."""

from pyspark.sql import DataFrame, SparkSession

from cinemetry.operators.profiling import (
    profile_cardinality,
    profile_missing,
    profile_schema,
    range_aggregates,
)
from cinemetry.plans.catalogue.rules import CLEANING, NUMBER_COLUMNS
from cinemetry.sources.datasets import dataset_path, load


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalogue's stored columns in order, with their types, the row count and null counts."""
    return profile_schema(
        spark.read.parquet(dataset_path(data_dir, "movies"), mergeSchema=True)
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null or blank values in each catalogue column."""
    return profile_missing(load(spark, data_dir, "movies"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each catalogue column."""
    return profile_cardinality(load(spark, data_dir, "movies"))


def cleaned_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue, drop rows with no score and fill other missing values with defaults."""
    return CLEANING.apply(load(spark, data_dir, "movies"))


def clean_row_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row counting the rows dropped and the values filled by cleaning."""
    movies = load(spark, data_dir, "movies")
    return movies.agg(*CLEANING.change_counts(movies))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the minimum, maximum and mean of year, score and votes after cleaning."""
    return cleaned_movies(spark, data_dir).agg(*range_aggregates(NUMBER_COLUMNS))
