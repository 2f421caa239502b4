"""Normalization, deduplication and near-duplicate detection for catalogue listings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    posexplode,
    trim,
    when,
)

from cinemetry.functions.text import (
    WHITE_SPACE,
    empty_to_null,
    split_list,
    tags,
    trim_white_space,
)
from cinemetry.operators.edits import one_edit_pairs
from cinemetry.operators.ranking import keep_last
from cinemetry.plans.catalogue.rules import (
    LIST_COLUMNS,
    unpivot_list_columns,
    decade,
    is_dated,
    is_rated,
)
from cinemetry.sources.datasets import load
from cinemetry.sources.scratch import materialize


def normalize(movies: DataFrame) -> DataFrame:
    """Replace blanks and invalid numbers with nulls, add a decade and parse lists into arrays, keeping all rows."""
    return movies.select(
        "row_id",
        empty_to_null(trim_white_space(col("title"))).alias("title"),
        when(is_dated(), col("year")).alias("year"),
        when(is_dated(), decade()).alias("decade"),
        when(is_rated(), col("rating_score")).alias("rating_score"),
        when(col("rating_count") >= 0, col("rating_count")).alias("rating_count"),
        *[tags(col(name), padding=WHITE_SPACE).alias(name) for name in LIST_COLUMNS],
    )


def deduplicate_listings(movies: DataFrame) -> DataFrame:
    """Keep each movie's listing with the most votes (the earliest on ties) and add a ``listings`` count.

    The deduplication key is the trimmed, lowercased title and the year. Untitled rows are never merged.
    """
    title = empty_to_null(_normalize_title())
    dedup_keys = {
        "_title": title,
        "_year": coalesce("year", lit(0)),
        "_untitled": when(title.isNull(), col("row_id")),
    }
    order_by = ["rating_count", bitwise_not("row_id")]
    return keep_last(
        movies.withColumns(dedup_keys), list(dedup_keys), order_by, listings=count("*")
    ).drop(*dedup_keys)


def explode_list_entries(movies: DataFrame) -> DataFrame:
    """Explode the three list columns into one row per non-empty entry, with its raw value and 1-based position."""
    return (
        unpivot_list_columns(movies, "row_id")
        .select(
            "row_id",
            "list_name",
            posexplode(split_list(col("entries"))).alias("index", "tag"),
        )
        .where(col("tag") != "")
        .select("row_id", "list_name", (col("index") + 1).alias("piece_no"), "tag")
    )


def find_near_duplicate_titles(movies: DataFrame, min_length: int = 8) -> DataFrame:
    """Find all pairs of titles from the same year with an edit distance of 1, along with their listing counts.

    Titles shorter than ``min_length`` are excluded, since distinct short titles often differ by one character.
    """
    titles = (
        movies.where(is_dated())
        .groupBy("year", _normalize_title().alias("title"))
        .agg(F.min("row_id").alias("first_row_id"), count("*").alias("listings"))
        .where(length("title") >= min_length)
    )
    return one_edit_pairs(
        materialize(titles), ["year"], "title", "first_row_id"
    ).select(
        "a.year",
        col("a.title").alias("title_a"),
        col("b.title").alias("title_b"),
        col("a.listings").alias("listings_a"),
        col("b.listings").alias("listings_b"),
    )


def movie_tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the genre, country and director lists into one row per movie and entry."""
    return explode_list_entries(load(spark, data_dir, "movies"))


def near_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates: titles from the same year with an edit distance of 1."""
    return find_near_duplicate_titles(load(spark, data_dir, "movies"))


def _normalize_title() -> Column:
    return lower(trim("title"))
