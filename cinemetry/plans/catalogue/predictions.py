"""Models that impute missing scores and genres.

Director and title-word cardinality grows with the catalogue, so the models are tables with one row per
feature, fitted by aggregation and applied by a join. Movies whose ``row_id`` is divisible by five are
held out of training and also predicted, to measure the error.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    lower,
    max_by,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from cinemetry.functions.text import tags, words
from cinemetry.operators.joins import lookup_join
from cinemetry.operators.ranking import keep_last
from cinemetry.operators.regression import fit_linear
from cinemetry.plans.catalogue.rules import decade, is_dated, is_rated
from cinemetry.sources.scratch import materialize, stash

TEST = "test"

_HOLDOUT_MODULUS = 5
# Smoothing pseudo-count added to every feature, which shrinks rare features toward the prior.
_PRIOR_FILMS = 3
# A feature votes for a genre only if their co-occurrence exceeds chance by this many standard deviations.
_MIN_DEVIATIONS = 2
_MIDPOINT_SCORE = 5.0


def predict_scores(movies: DataFrame) -> DataFrame:
    """Return ``predicted_score`` for the "unrated" and held-out "test" movies, labelled in ``subset``.

    Each genre, country, director and decade is target-encoded as its training movies' deviation from
    the mean score. Training rows use leave-one-out encoding to avoid target leakage in the regression
    that weights the four feature groups. ``rating_score`` and ``training_mean`` are included for
    evaluation.
    """
    has_rating = coalesce(is_rated(), lit(False))
    split_movies = movies.withColumn("subset", _assign_split(has_rating, "unrated"))
    is_training = col("subset").isNull()
    score = col("rating_score")
    score_stats = (
        split_movies.where(is_training)
        .agg(F.min(score), avg(score), F.max(score))
        .first()
    )
    min_score, mean, max_score = (
        _MIDPOINT_SCORE if stat is None else stat for stat in score_stats
    )

    groups = {
        name: tags(col(name)) for name in ("genres", "countries", "directors")
    } | {"decade": _build_decade_feature()}
    features = _explode_features(
        split_movies, groups, "row_id", "subset", "rating_score"
    )
    feature_stats = (
        features.where(is_training)
        .groupBy("trait")
        .agg(count("*").alias("films"), F.sum(score - mean).alias("surplus"))
    )
    loo_residual_sum = coalesce("surplus", lit(0.0)) - when(
        is_training, score - mean
    ).otherwise(0.0)
    loo_count = coalesce("films", lit(0)) - is_training.cast("int")
    effect = loo_residual_sum / (loo_count + _PRIOR_FILMS)
    encoded = materialize(
        lookup_join(features, feature_stats, ["trait"], "left")
        .groupBy("row_id", "subset", "rating_score")
        .agg(
            *[
                coalesce(avg(when(col("kind") == group, effect)), lit(0.0)).alias(group)
                for group in groups
            ]
        )
    )
    predicted = mean + fit_linear(
        encoded.where(is_training), list(groups), score - mean
    )
    return encoded.where(~is_training).select(
        "row_id",
        "subset",
        least(greatest(predicted, lit(min_score)), lit(max_score)).alias(
            "predicted_score"
        ),
        "rating_score",
        lit(mean).alias("training_mean"),
    )


def predict_genres(movies: DataFrame) -> DataFrame:
    """Return ``predicted_genre`` for movies with "missing" genres and the held-out "test" movies.

    Each feature (title word, country, director or decade) votes for its most associated genre, weighted
    by its lift over that genre's prior. The genre with the highest prior plus total lift is predicted.
    The actual ``genres`` and the ``commonest_genre`` baseline are included for evaluation.
    """
    split_movies = movies.withColumn("genres", tags(col("genres")))
    split_movies = split_movies.withColumn(
        "subset", _assign_split(size("genres") > 0, "missing")
    )
    is_training = col("subset").isNull()
    groups = {
        "word": array_distinct(words(lower("title"))),
        "country": tags(col("countries")),
        "director": tags(col("directors")),
        "decade": _build_decade_feature(),
    }
    # Split each movie evenly across its genres, so that summing ``part`` counts it once.
    training = split_movies.where(is_training).withColumns(
        {"part": 1 / size("genres"), "weight": lit(1)}
    )
    priors, most_common_genre, max_prior = _compute_genre_priors(training)
    # Weight duplicates logarithmically: a movie's weight increases by one each time its row count doubles.
    by_movie = training.groupBy(
        "title", "year", "countries", "directors", "genres", "part"
    )
    examples = by_movie.agg(length(F.bin(count("*"))).alias("weight"))
    lifts = _compute_genre_lift(
        _explode_features(examples, groups, "genres", "part", "weight"), priors
    )

    movie_cols = ["row_id", "subset", "genres"]
    scores = (
        lookup_join(
            _explode_features(
                split_movies.where(~is_training), groups, *movie_cols
            ).drop("kind"),
            lifts,
            ["trait"],
            "left",
        )
        .groupBy(*movie_cols, "genre")
        .agg((F.max("share") + F.sum("lift")).alias("score"))
    )
    fallback = lit(most_common_genre).cast("string")
    predicted = when(col("score") > max_prior, col("genre")).otherwise(fallback)
    top_genres = keep_last(scores, ["row_id"], ["score", "genre"])
    return top_genres.select(
        *movie_cols,
        predicted.alias("predicted_genre"),
        fallback.alias("commonest_genre")
    )


def _compute_genre_priors(training: DataFrame) -> tuple[DataFrame, str | None, float]:
    """Return each genre's prior (its ``share`` of training movies), the most common genre and its prior."""
    counts = stash(
        _count_genres(training),
        films=greatest(F.round(F.sum("parts")), lit(1.0)),
        commonest=max_by("genre", struct("hits", "genre")),
        most_hits=coalesce(F.max("hits"), lit(0)),
    )
    metrics = counts.observed
    priors = counts.rows.select(
        "genre", (col("hits") / metrics["films"]).alias("share")
    )
    return priors, metrics["commonest"], metrics["most_hits"] / metrics["films"]


def _compute_genre_lift(features: DataFrame, priors: DataFrame) -> DataFrame:
    """Return features significantly associated with a ``genre``, with its prior ``share`` and their ``lift``."""
    # Weight counts by inverse genre frequency, since a rare genre is more informative than a common one.
    counts = lookup_join(_count_genres(features, "trait"), priors, ["genre"])
    tf_idf = -col("hits") * log("share")
    top_genres = keep_last(
        counts, ["trait"], [tf_idf, "genre"], films=F.round(F.sum("parts"))
    )
    expected = col("films") * col("share")
    residual = col("hits") - expected
    # Decimal sums do not depend on row order, so ties between genres break deterministically.
    lift = (residual / (col("films") + _PRIOR_FILMS)).cast("decimal(7,6)")
    is_significant = residual > _MIN_DEVIATIONS * sqrt(expected * (1 - col("share")))
    return top_genres.where(is_significant).select(
        "trait", "genre", "share", lift.alias("lift")
    )


def _count_genres(training: DataFrame, *keys: str) -> DataFrame:
    by_genre = training.withColumn("genre", explode("genres")).groupBy(*keys, "genre")
    return by_genre.agg(
        F.sum("weight").alias("hits"), F.sum(col("part") * col("weight")).alias("parts")
    )


def _assign_split(is_labelled: Column, unlabelled_subset: str) -> Column:
    """Return each row's subset name, or null for training rows."""
    return when(~is_labelled, unlabelled_subset).when(
        col("row_id") % _HOLDOUT_MODULUS == 0, TEST
    )


def _build_decade_feature() -> Column:
    """Return the decade as a single-element array, so that every movie has at least one feature."""
    return array(when(is_dated(), decade().cast("string")).otherwise("unknown"))


def _explode_features(
    movies: DataFrame, groups: dict[str, Column], *keep_cols: str
) -> DataFrame:
    """Explode the feature arrays to one row per movie, group (``kind``) and 64-bit feature hash (``trait``)."""
    structs = [
        struct(lit(group).alias("kind"), features.alias("traits"))
        for group, features in groups.items()
    ]
    return (
        movies.select(*keep_cols, inline(array(*structs)))
        .select(*keep_cols, "kind", explode("traits").alias("name"))
        .select(*keep_cols, "kind", xxhash64("kind", "name").alias("trait"))
    )
