"""Catalogue curation jobs: strict loading, normalization and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cinemetry.plans.catalogue.deliveries import STATUS_OK, validate_records
from cinemetry.plans.catalogue.listings import normalize, deduplicate_listings
from cinemetry.session import run_concurrently
from cinemetry.sources.datasets import load
from cinemetry.sources.schemas import CATALOGUE_FIELDS
from cinemetry.sources.scratch import new_scratch_path
from cinemetry.sources.tables import StoredTable


def run_strict_load(records: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write valid delivery records to the typed ``accepted`` table and invalid ones to ``quarantine``.

    Quarantined records include their file, position, raw text and rejection reason. Returns both tables.
    """
    spark = records.sparkSession
    validated = validate_records(records)
    is_valid = col("status") == STATUS_OK
    valid_records = validated.where(is_valid).select("record_id", *CATALOGUE_FIELDS)
    invalid_records = validated.where(~is_valid).select(
        *records.columns, col("status").alias("reason")
    )
    accepted, quarantine = run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{output}/accepted").replace(valid_records),
        lambda: StoredTable(spark, f"{output}/quarantine").replace(invalid_records),
    )
    return {"accepted": accepted, "quarantine": quarantine}


def run_normalizing(movies: DataFrame, output: str) -> DataFrame:
    """Write the ``normalized`` table partitioned by decade, and return it.

    Rebalancing produces a few well-sized files per decade and splits skewed partitions across tasks.
    """
    table = StoredTable(movies.sparkSession, f"{output}/normalized")
    return table.replace(
        normalize(movies).hint("rebalance", "decade"), partition_by=["decade"]
    )


def run_deduplication(movies: DataFrame, output: str) -> DataFrame:
    """Write the ``films`` table deduplicated to one listing per film, and return it."""
    return StoredTable(movies.sparkSession, f"{output}/films").replace(
        deduplicate_listings(movies)
    )


def csv_validated_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict load and return every delivery record, with typed fields if valid or a rejection reason if not."""
    records = load(spark, data_dir, "movie_csv", spread=True)
    tables = run_strict_load(records, new_scratch_path(spark, "strict-load"))
    accepted = tables["accepted"].select(
        "record_id", lit(STATUS_OK).alias("status"), *CATALOGUE_FIELDS
    )
    rejected = tables["quarantine"].select("record_id", col("reason").alias("status"))
    return accepted.unionByName(rejected, allowMissingColumns=True)


def catalogue_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue with missing values as nulls and lists as arrays, stored partitioned by decade."""
    return run_normalizing(
        load(spark, data_dir, "movies", spread=True),
        new_scratch_path(spark, "normalizing"),
    )


def catalogue_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's retained listing and its listing count before deduplication."""
    films = run_deduplication(
        load(spark, data_dir, "movies"), new_scratch_path(spark, "deduplication")
    )
    return films.select("row_id", "title", "year", "rating_count", "listings")
