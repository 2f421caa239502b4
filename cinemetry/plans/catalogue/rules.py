"""Business rules for the catalogue's columns. Unknown years and unrated movies are both encoded as 0."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, lit

from cinemetry.functions.numbers import bucket, is_positive
from cinemetry.functions.text import pieces, tags
from cinemetry.operators.cleaning import CleaningRules

LIST_COLUMNS = ("genres", "countries", "directors")

# The placeholders translate to "unknown genre", "unknown region" and "unknown director".
CLEANING = CleaningRules(
    required=["rating_score"],
    defaults={
        "year": 0,
        "rating_count": 0,
        "genres": "未知类型",
        "countries": "未知地区",
        "directors": "未知导演",
    },
)

# Maps each numeric column to the prefix of its summary statistics.
NUMBER_COLUMNS = {"year": "year", "rating_score": "score", "rating_count": "count"}


def is_rated() -> Column:
    """Return whether the score is finite and above 0."""
    return is_positive(col("rating_score"))


def is_dated() -> Column:
    """Return whether the year is known."""
    return col("year") > 0


def decade() -> Column:
    """Round the year down to a multiple of ten."""
    return bucket(col("year"), 10)


def votes() -> Column:
    """Return the vote count, treating null and negative counts as 0."""
    return greatest(col("rating_count"), lit(0))


def explode_genres(movies: DataFrame) -> DataFrame:
    """Explode to one row per movie and ``genre``, trimming and deduplicating each movie's genres."""
    return movies.withColumn("genre", explode(tags(col("genres"))))


def explode_raw_genres(movies: DataFrame) -> DataFrame:
    """Explode to one row per movie and ``genre`` without normalizing, so " drama" and "drama" differ."""
    return movies.withColumn("genre", explode(pieces(col("genres"))))


def unpivot_list_columns(movies: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot to three rows per movie, with ``id_cols``, the ``list_name`` and its delimited ``entries``."""
    return movies.unpivot(list(id_cols), list(LIST_COLUMNS), "list_name", "entries")
