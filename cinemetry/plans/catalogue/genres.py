"""Genre analyses: aggregates by decade and year, top-rated movies and rankings within each genre."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    try_sum,
    when,
)

from cinemetry.functions.text import tags, words
from cinemetry.operators.distributions import value_distribution
from cinemetry.operators.joins import lookup_join
from cinemetry.operators.ranking import top_per_group
from cinemetry.plans.catalogue.rules import (
    explode_genres,
    decade,
    is_dated,
    is_rated,
    votes,
)
from cinemetry.sources.datasets import load


def aggregate_by_genre_and_decade(movies: DataFrame) -> DataFrame:
    """Aggregate movie count, votes and mean score at the "genre_decade", "genre", "decade" and "all" grains.

    A plain cube would count a movie with three genres three times in its decade. To avoid this, each
    movie gets one extra row with a null genre, and cross-genre subtotals are computed from those rows.
    """
    totals = (
        _explode_genres_with_overall(movies)
        .groupBy("genre", decade().alias("decade"))
        .agg(
            count("*").alias("films"),
            try_sum(votes()).alias("votes"),
            F.sum("rating_score").alias("scores"),
        )
    )
    dimension_names = [
        when(col(name).isNotNull(), name) for name in ("genre", "decade")
    ]
    grain = when(coalesce(*dimension_names).isNull(), "all").otherwise(
        concat_ws("_", *dimension_names)
    )
    return (
        totals.groupingSets([["genre", "decade"], ["genre"]], "genre", "decade")
        .agg(
            F.sum("films").alias("movie_count"),
            when(count("votes") == count("*"), try_sum("votes")).alias("votes"),
            (F.sum("scores") / F.sum("films")).alias("mean_score"),
        )
        .select(grain.alias("grain"), "*")
    )


def get_top_movies_per_genre_and_decade(movies: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` top-rated movies per genre and decade, breaking ties by file order."""
    movie_genres = explode_genres(movies.where(is_rated() & is_dated())).withColumn(
        "decade", decade()
    )
    top_movies = top_per_group(
        movie_genres, ["genre", "decade"], [desc("rating_score"), "row_id"], n
    )
    return top_movies.select(
        "genre", "decade", "place", "row_id", "title", "rating_score"
    )


def rank_within_genres(movies: DataFrame) -> DataFrame:
    """Compute ``genre_rank``, ``share_below`` and ``genre_mean`` for each rated movie and genre.

    Rank within a genre depends only on the score, so it is computed once per distinct score and joined back.
    """
    movie_genres = explode_genres(movies.where(is_rated())).select(
        "row_id", "genre", "rating_score"
    )
    count_below = col("below")
    frequency = col("copies")
    total = col("total")
    score_stats = value_distribution(
        movie_genres,
        ["genre"],
        "rating_score",
        score_sum=col("rating_score") * frequency,
    ).select(
        "genre",
        "rating_score",
        (total - count_below - frequency + 1).alias("genre_rank"),
        (count_below / total).alias("share_below"),
        (col("score_sum") / total).alias("genre_mean"),
    )
    ranked = lookup_join(movie_genres, score_stats, ["genre", "rating_score"])
    return ranked.select("row_id", "genre", "genre_rank", "share_below", "genre_mean")


def compute_yearly_trend(movies: DataFrame, window_years: int = 5) -> DataFrame:
    """Compute each genre's yearly movie count, share of movies and rolling mean score over ``window_years``."""
    totals = (
        _explode_genres_with_overall(movies)
        .groupBy("genre", "year")
        .agg(count("*").alias("movie_count"), F.sum("rating_score").alias("scores"))
    )
    year_total = F.max(when(col("genre").isNull(), col("movie_count"))).over(
        Window.partitionBy("year")
    )
    trailing_window = (
        Window.partitionBy("genre").orderBy("year").rangeBetween(1 - window_years, 0)
    )
    return (
        totals.withColumn("year_share", col("movie_count") / year_total)
        .where(col("genre").isNotNull())
        .withColumn(
            "trailing_mean",
            F.sum("scores").over(trailing_window)
            / F.sum("movie_count").over(trailing_window),
        )
        .drop("scores")
    )


def get_top_title_words(movies: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent title words for each genre."""
    counts = (
        explode_genres(movies.withColumn("words", words(col("title"))))
        .select("genre", explode("words").alias("word"))
        .groupBy("genre", "word")
        .agg(count("*").alias("occurrences"))
    )
    top_words = top_per_group(counts, ["genre"], [desc("occurrences"), "word"], n)
    return top_words.select("genre", "place", "word", "occurrences")


def genre_decade_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie count, votes and mean score by genre and decade, with subtotals that count each movie once."""
    return aggregate_by_genre_and_decade(load(spark, data_dir, "movies"))


def top_movies_per_genre_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three top-rated movies per genre and decade."""
    return get_top_movies_per_genre_and_decade(load(spark, data_dir, "movies"))


def genre_score_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each rated movie by score within each of its genres."""
    return rank_within_genres(load(spark, data_dir, "movies"))


def genre_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's yearly movie count, share of movies and five-year rolling mean score."""
    return compute_yearly_trend(load(spark, data_dir, "movies"))


def genre_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent title words for each genre."""
    return get_top_title_words(load(spark, data_dir, "movies"))


def _explode_genres_with_overall(movies: DataFrame) -> DataFrame:
    """Explode each rated, dated movie into one row per ``genre``, plus a null-genre row for overall totals."""
    genres = array_append(tags(col("genres")), lit(None).cast("string"))
    return movies.where(is_rated() & is_dated()).withColumn("genre", explode(genres))
