"""Director analyses: career summaries, the co-director graph and adjusted scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    get,
    min_by,
    sort_array,
    struct,
    when,
)

from cinemetry.functions.text import tags
from cinemetry.operators.components import connected_components
from cinemetry.operators.effects import two_way_effects
from cinemetry.operators.joins import lookup_join
from cinemetry.operators.page_rank import page_rank
from cinemetry.operators.ranking import keep_first, top_per_group
from cinemetry.plans.catalogue.rules import explode_genres, decade, is_dated, is_rated
from cinemetry.sources.datasets import load
from cinemetry.sources.scratch import materialize


def summarize_careers(movies: DataFrame) -> DataFrame:
    """Return each director's movie count, first and last year, mean score, top movie and most frequent genre."""
    credits = _explode_directors(movies)
    year = when(is_dated(), col("year"))
    score = when(is_rated(), col("rating_score"))
    career_stats = credits.groupBy("director").agg(
        count("*").alias("movie_count"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        avg(score).alias("mean_score"),
        min_by("row_id", when(is_rated(), struct(-score, "row_id"))).alias(
            "best_row_id"
        ),
    )
    genre_counts = (
        explode_genres(credits)
        .groupBy("director", col("genre").alias("main_genre"))
        .count()
    )
    main_genres = keep_first(
        genre_counts, ["director"], [-col("count"), "main_genre"]
    ).drop("count")
    return career_stats.join(main_genres, "director", "left")


def recommend_movies(movies: DataFrame, n: int = 3) -> DataFrame:
    """For each movie, return the ``n`` top-rated movies with a shared director and genre but a different title.

    To avoid a pairwise self-join, each director and genre keeps its top ``2n`` candidates, with at most
    ``n`` per title. After excluding any one title, the top ``n`` remaining movies are still among them.
    """
    group_keys = ["director", "genre"]
    exploded = explode_genres(_explode_directors(movies)).select(
        *group_keys, "row_id", "title", "rating_score"
    )
    score_order = [desc("rating_score"), "row_id"]
    top_per_title = top_per_group(
        exploded.where(is_rated()), [*group_keys, "title"], score_order, n
    ).drop("place")
    candidate = struct("place", "row_id", "rating_score", "title")
    candidate_lists = (
        top_per_group(top_per_title, group_keys, score_order, 2 * n)
        .groupBy(*group_keys)
        .agg(sort_array(collect_list(candidate)).alias("best"))
    )
    eligible_candidates = F.slice(
        F.filter("best", lambda other: ~other.title.eqNullSafe(col("title"))), 1, n
    )
    recommendations = (
        lookup_join(exploded.drop("rating_score"), candidate_lists, group_keys)
        .select("row_id", explode(eligible_candidates).alias("other"))
        .selectExpr(
            "row_id",
            "other.row_id AS similar_row_id",
            "other.rating_score AS similar_score",
        )
    )
    rank = dense_rank().over(
        Window.partitionBy("row_id").orderBy(desc("similar_score"), "similar_row_id")
    )
    ranked = recommendations.select(
        "row_id", rank.alias("place"), "similar_row_id", "similar_score"
    )
    return ranked.where(col("place") <= n).distinct()


def find_collaboration_groups(movies: DataFrame) -> DataFrame:
    """Return each director's connected component in the co-director graph, and its size.

    Each component is labelled with the director name that sorts first.
    """
    members = materialize(connected_components(_select_director_teams(movies), "team"))
    sizes = members.groupBy("component").agg(count("*").alias("group_size"))
    return lookup_join(members, sizes, ["component"]).select(
        col("node").alias("director"),
        col("component").alias("group_name"),
        "group_size",
    )


def influence(movies: DataFrame) -> DataFrame:
    """Return the co-director count and PageRank of each director who has co-directed a movie."""
    return page_rank(_select_director_teams(movies), "team").toDF(
        "director", "partner_count", "influence"
    )


def fit_director_and_decade_effects(
    movies: DataFrame, penalty: float = 5.0
) -> DataFrame:
    """Estimate director scores controlling for decade, and decade scores controlling for director.

    Each movie is attributed to its first listed director. ``penalty`` regularizes each estimate as if it
    included that many additional average movies, so a single outlier cannot inflate a director's score.
    """
    observations = (
        movies.where(is_rated() & is_dated())
        .select(
            get(tags(col("directors")), 0).alias("director"),
            decade().alias("decade"),
            "rating_score",
        )
        .where(col("director").isNotNull())
    )
    effects = two_way_effects(
        observations, "director", "decade", "rating_score", penalty
    )
    return effects.toDF("factor", "member", "movie_count", "adjusted_score")


def director_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's movie count, active years, mean score, top-rated movie and main genre."""
    return summarize_careers(load(spark, data_dir, "movies"))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three top-rated movies with the same director and genre for each movie."""
    return recommend_movies(load(spark, data_dir, "movies", spread=True))


def director_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the co-director graph."""
    return find_collaboration_groups(load(spark, data_dir, "movies"))


def director_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's PageRank centrality in the co-director graph."""
    return influence(load(spark, data_dir, "movies"))


def adjusted_score_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return director scores adjusted for decade, and decade scores adjusted for director."""
    return fit_director_and_decade_effects(load(spark, data_dir, "movies"))


def _explode_directors(movies: DataFrame) -> DataFrame:
    return movies.withColumn("director", explode(tags(col("directors"))))


def _select_director_teams(movies: DataFrame) -> DataFrame:
    return movies.select(tags(col("directors")).alias("team"))
