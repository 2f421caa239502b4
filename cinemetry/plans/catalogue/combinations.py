"""Frequency and co-occurrence analyses of the catalogue's genres, countries and directors."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    try_divide,
    try_sum,
    when,
)

from cinemetry.functions.text import pieces, tags
from cinemetry.operators.ranking import top_per_group
from cinemetry.plans.catalogue.rules import unpivot_list_columns, is_rated
from cinemetry.sources.datasets import load
from cinemetry.sources.scratch import materialize, stash


def leading_tags(movies: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent tags per list column among rated movies, with mean score and total votes."""
    totals = (
        unpivot_list_columns(movies.where(is_rated()), "rating_score", "rating_count")
        .withColumn("tag", explode(pieces(col("entries"))))
        .groupBy("list_name", "tag")
        .agg(
            count("*").alias("movie_count"),
            avg("rating_score").alias("mean_score"),
            try_sum("rating_count").alias("votes"),
        )
    )
    top_tags = top_per_group(totals, ["list_name"], [desc("movie_count"), "tag"], n)
    return top_tags.select(
        "list_name", "place", "tag", "movie_count", "mean_score", "votes"
    )


def summarize_coproductions(movies: DataFrame) -> DataFrame:
    """Return the movie count, mean score and ``overlap`` for each pair of co-producing countries.

    ``overlap`` is the Jaccard similarity of the two countries' movies. Movies are pre-aggregated by
    country set, so pairs are generated once per distinct set rather than once per movie.
    """
    score = when(is_rated(), col("rating_score"))
    country_sets = materialize(
        movies.groupBy(sort_array(tags(col("countries"))).alias("countries")).agg(
            count("*").alias("films"),
            count(score).alias("rated"),
            F.sum(score).alias("scores"),
        )
    )
    exploded = country_sets.select(
        "*", posexplode("countries").alias("index", "country_a")
    )
    remaining_countries = F.slice("countries", col("index") + 2, size("countries"))
    pairs = (
        exploded.withColumn("country_b", explode(remaining_countries))
        .groupBy("country_a", "country_b")
        .agg(
            F.sum("films").alias("movie_count"),
            try_divide(F.sum("scores"), F.sum("rated")).alias("mean_score"),
        )
    )
    country_totals = exploded.groupBy("country_a").agg(F.sum("films").alias("films_a"))
    jaccard = col("movie_count") / (
        col("films_a") + col("films_b") - col("movie_count")
    )
    return (
        pairs.join(country_totals, "country_a")
        .join(country_totals.toDF("country_b", "films_b"), "country_b")
        .select(
            "country_a",
            "country_b",
            "movie_count",
            jaccard.alias("overlap"),
            "mean_score",
        )
    )


def find_frequent_itemsets(
    movies: DataFrame, min_support: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Find itemsets of two or more genres and countries that meet ``min_support`` and occur in at least two movies.

    Parallel FP-growth finds itemsets of every size in two passes, without enumerating each movie's subsets.
    """

    def prefix_tags(column: str, prefix: str) -> Column:
        return transform(tags(col(column)), lambda tag: concat(lit(prefix), tag))

    items = concat(
        prefix_tags("genres", "genre:"), prefix_tags("countries", "country:")
    )
    baskets = stash(movies.select(items.alias("items")))
    min_count = max(2, math.ceil(baskets.row_count * min_support))
    # FP-growth takes a fraction and rounds the count up, so subtract 0.5 to guard against floating-point error.
    adjusted_support = min(1.0, (min_count - 0.5) / max(baskets.row_count, 1))
    return (
        FPGrowth(minSupport=adjusted_support)
        .fit(baskets.rows)
        .freqItemsets.where((size("items") > 1) & (col("freq") >= min_count))
        .select(
            array_join(sort_array("items"), "/").alias("tag_set"),
            size("items").alias("set_size"),
            col("freq").alias("movie_count"),
        )
    )


def country_coproductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of co-producing countries with their movie counts and mean scores."""
    return summarize_coproductions(load(spark, data_dir, "movies"))


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre and country combinations that occur in at least 0.2% of movies."""
    return find_frequent_itemsets(load(spark, data_dir, "movies"))
