"""Upsert new deliveries into the stored catalogue. The merge key is an exact match on title and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, when

from cinemetry.operators.ranking import keep_last
from cinemetry.plans.catalogue.deliveries import parse_typed_records
from cinemetry.sources.datasets import load
from cinemetry.sources.schemas import CATALOGUE_FIELDS
from cinemetry.sources.scratch import new_scratch_path
from cinemetry.sources.tables import KeyedTableSpec


def last_listings(listings: DataFrame) -> DataFrame:
    """Return each film's latest listing. A null ``record_id`` sorts first, so deliveries override the initial load."""
    latest = keep_last(
        listings, ["title", "year"], ["record_id", "row_id"], row_id=F.max("row_id")
    )
    return latest.select(*CATALOGUE_FIELDS, "row_id", "record_id")


CATALOGUE = KeyedTableSpec("catalogue", last_listings)


def start_catalogue(movies: DataFrame, output: str) -> DataFrame:
    """Initialize the merge target table ``catalogue`` from ``movies``, with one row per film."""
    listings = _normalize_valid_listings(movies).withColumn(
        "record_id", lit(None).cast("bigint")
    )
    return CATALOGUE.open(movies.sparkSession, output).replace(last_listings(listings))


def merge_deliveries(records: DataFrame, output: str) -> DataFrame:
    """Upsert delivery records into the table ``catalogue``.

    The latest delivered listing for each film is retained. Its record ID is stored in the table, making
    merges idempotent and order-independent. Returns the table with each film's ``outcome``.
    """
    catalogue = CATALOGUE.open(records.sparkSession, output)
    catalogue.append(
        _normalize_valid_listings(parse_typed_records(records)).withColumn(
            "row_id", lit(None).cast("bigint")
        )
    )
    outcome = when(col("record_id").isNull(), "kept").when(
        col("row_id").isNull(), "inserted"
    )
    return catalogue.read().select(
        *CATALOGUE_FIELDS, outcome.otherwise("replaced").alias("outcome")
    )


def catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored catalogue after upserting the archived deliveries."""
    output = new_scratch_path(spark, "catalogue")
    start_catalogue(load(spark, data_dir, "movies"), output)
    return merge_deliveries(load(spark, data_dir, "movie_csv", spread=True), output)


def _normalize_valid_listings(listings: DataFrame) -> DataFrame:
    """Drop listings with a null title, default null years to 0, and replace NaN scores with null."""
    return listings.where(col("title").isNotNull()).withColumns(
        {
            "year": coalesce("year", lit(0)),
            "rating_score": nanvl("rating_score", lit(None)),
        }
    )
