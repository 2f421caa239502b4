"""The five standard catalogue reports. They use rated movies only and do not deduplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc

from cinemetry.operators.means import above_group_mean, rounded_means
from cinemetry.operators.ranking import Order, top_n
from cinemetry.plans.catalogue.rules import (
    explode_raw_genres,
    decade,
    is_dated,
    is_rated,
    votes,
)
from cinemetry.sources.datasets import load

TOP_GENRES = 10
TOP_FILMS = 15
FILM_COLUMNS = ("title", "year", "rating_score", "rating_count", "genres")

# SQL version of the decade outperformers report, on a view named movies. Exact, like cinemetry.operators.means:
# integer and fractional parts are summed separately; adding half the divisor before integer division rounds half up.
DECADE_OUTPERFORMERS_SPARK_SQL = """
WITH rated AS (
    SELECT row_id, title, year, rating_score, year DIV 10 AS tens
    FROM movies
    WHERE year >= 0 AND rating_score > 0 AND rating_score < double('Infinity')
),
scores AS (
    SELECT tens, rating_score, dated,
           try_cast(rating_score AS DECIMAL(38, 23)) AS fine,
           try_cast(rating_score AS DECIMAL(24, 2)) AS coarse,
           coalesce(floor(fine), floor(coarse)) AS whole,
           coalesce(cast(fine % 1 AS DECIMAL(23, 23)), cast(coarse % 1 AS DECIMAL(23, 23))) AS fraction
    FROM (SELECT tens, rating_score, cast(count_if(year > 0) AS DECIMAL(13, 0)) AS dated FROM rated GROUP BY ALL)
),
sums AS (
    SELECT tens,
           cast(sum(dated) AS DECIMAL(13, 0)) AS n,
           if(count(whole) = count(*), sum(whole * dated), NULL) AS wholes,
           cast(sum(fraction * dated) AS DECIMAL(36, 23)) AS fractions,
           least(greatest(sum(rating_score * dated) / sum(dated), min(rating_score)), max(rating_score)) AS rough_mean
    FROM scores
    WHERE dated > 0
    GROUP BY tens
),
compared AS (
    SELECT tens, rating_score, n, rough_mean,
           cast((wholes - wholes % n) / n AS DECIMAL(23, 0)) AS mean_whole,
           wholes % n + fractions AS mean_rest,
           whole - mean_whole AS lead_whole,
           cast(fraction * n AS DECIMAL(36, 23)) - mean_rest AS lead_rest
    FROM scores JOIN sums USING (tens)
),
winning AS (
    SELECT tens, rating_score,
           coalesce(
               double(mean_whole + (200 * floor(mean_rest, 3) + n) DIV (2 * n) * 0.01), round(rough_mean, 2)
           ) AS decade_avg,
           coalesce(
               double(lead_whole - 2 + (200 * floor(lead_rest, 3) + 401 * n) DIV (2 * n) * 0.01),
               round(rating_score - rough_mean, 2)
           ) AS diff
    FROM compared
    WHERE coalesce(
        lead_rest > -n * cast(least(greatest(lead_whole, -2), 2) AS DECIMAL(1, 0)), rating_score > rough_mean
    )
),
standouts AS (
    SELECT row_id, title, year, round(rating_score, 2) AS rating_score, decade_avg, diff
    FROM rated JOIN winning USING (tens, rating_score)
    ORDER BY diff DESC, row_id
    LIMIT 15
)
SELECT row_number() OVER (ORDER BY diff DESC, row_id) AS place, * FROM standouts
"""


def commonest_genres(movies: DataFrame, n: int = TOP_GENRES) -> DataFrame:
    """Return the most frequent genres as ``place``, ``genre``, ``movie_count`` and ``avg_score``."""
    means = rounded_means(
        explode_raw_genres(movies.where(is_rated())), ["genre"], "rating_score"
    )
    return top_n(
        means.toDF("genre", "movie_count", "avg_score"),
        [desc("movie_count"), "genre"],
        n,
    )


def get_top_rated_movies(
    movies: DataFrame, ties: Order, n: int = TOP_FILMS
) -> DataFrame:
    """Return the top-rated movies with their rank in a leading ``place`` column. ``ties`` orders equal scores."""
    return top_n(movies.where(is_rated()), [desc("rating_score"), *ties], n)


def aggregate_scores_by_decade(movies: DataFrame) -> DataFrame:
    """Return ``movie_count`` and ``avg_score`` per ``decade``, oldest first, for movies with a known year."""
    dated = movies.where(is_rated() & is_dated()).withColumn("decade", decade())
    means = rounded_means(dated, ["decade"], "rating_score")
    return means.toDF("decade", "movie_count", "avg_score").orderBy("decade")


def best_scoring_genres(movies: DataFrame, n: int = TOP_GENRES) -> DataFrame:
    """Return the top genres by maximum score as ``place``, ``genre`` and ``rating_score``."""
    max_scores = (
        explode_raw_genres(movies.where(is_rated()))
        .groupBy("genre")
        .agg(F.max("rating_score").alias("rating_score"))
    )
    return top_n(max_scores, [desc("rating_score"), "genre"], n)


def find_decade_outperformers(
    movies: DataFrame, ties: Order, n: int = TOP_FILMS, dated_only: bool = False
) -> DataFrame:
    """Return the movies furthest above their decade's mean score, with ``decade_avg`` and the ``diff`` from it.

    Movies with year 0 are excluded from the means, but are compared with years 1 to 9 unless ``dated_only`` is set.
    """
    eligible = movies.where(
        is_rated() & (is_dated() if dated_only else col("year") >= 0)
    )
    above_mean = above_group_mean(
        eligible.withColumn("decade", decade()),
        ["decade"],
        "rating_score",
        among=is_dated(),
    )
    return top_n(
        above_mean.withColumnsRenamed({"mean": "decade_avg", "excess": "diff"}),
        [desc("diff"), *ties],
        n,
    )


def rank_by_weighted_rating(
    movies: DataFrame, n: int = 100, prior_votes: int = 1000
) -> DataFrame:
    """Return the top movies by Bayesian average, adding ``prior_votes`` votes at the catalogue's mean score.

    This prevents a 10 from three voters from outranking a 9.5 from a million.
    """
    rated = movies.where(is_rated())
    mean = rated.agg(avg("rating_score")).scalar()
    weight = votes().cast("double")
    weighted = (weight * col("rating_score") + prior_votes * mean) / (
        weight + prior_votes
    )
    scored = rated.select(
        "row_id",
        "title",
        "rating_score",
        votes().alias("votes"),
        weighted.alias("weighted_score"),
    )
    return top_n(scored, [desc("weighted_score"), "row_id"], n)


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent genres, with their movie count and mean score."""
    return commonest_genres(load(spark, data_dir, "movies"))


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen top-rated movies, breaking ties by file order."""
    return get_top_rated_movies(
        load(spark, data_dir, "movies").select("row_id", *FILM_COLUMNS), ties=["row_id"]
    )


def decade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean score of rated movies per decade."""
    return aggregate_scores_by_decade(load(spark, data_dir, "movies"))


def genre_best_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten genres by maximum score."""
    return best_scoring_genres(load(spark, data_dir, "movies"))


def above_decade_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen movies furthest above their decade's mean score."""
    score = F.round("rating_score", 2).alias("rating_score")
    outperformers = find_decade_outperformers(
        load(spark, data_dir, "movies"), ties=["row_id"]
    )
    return outperformers.select(
        "place", "row_id", "title", "year", score, "decade_avg", "diff"
    )


def above_decade_average_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the decade outperformers report in Spark SQL against the ``movies`` temp view."""
    load(spark, data_dir, "movies").createOrReplaceTempView("movies")
    return spark.sql(DECADE_OUTPERFORMERS_SPARK_SQL)


def weighted_rating_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hundred movies, shrinking scores with few votes toward the mean."""
    return rank_by_weighted_rating(load(spark, data_dir, "movies"))
