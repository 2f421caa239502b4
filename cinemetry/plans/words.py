"""Word counts. Matching is exact and sensitive to case, punctuation and accents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    posexplode_outer,
    sort_array,
)

from cinemetry.functions.text import drop_byte_order_marks, words
from cinemetry.operators.ranking import top_per_group
from cinemetry.sources.datasets import load

UNKNOWN_LANGUAGE = "unknown"


def count_words(lines: DataFrame, column: str = "line_text") -> DataFrame:
    """Count the ``occurrences`` of each ``word`` in lines read from text files."""
    exploded_words = explode(words(drop_byte_order_marks(col(column)))).alias("word")
    return (
        lines.select(exploded_words)
        .groupBy("word")
        .agg(count("*").alias("occurrences"))
    )


def count_words_and_documents(documents: DataFrame, column: str = "text") -> DataFrame:
    """Return each ``word`` with its total ``occurrences`` and the ``document_count`` of rows containing it."""
    index, word = col("index"), col("word")
    is_first_in_document = ~get("words", index - 1).eqNullSafe(word)
    return (
        documents.select(sort_array(words(col(column))).alias("words"))
        .select("words", posexplode_outer("words").alias("index", "word"))
        .where(word.isNotNull())
        .groupBy("word")
        .agg(
            count("*").alias("occurrences"),
            count_if(is_first_in_document).alias("document_count"),
        )
    )


def frequent_words(lines: DataFrame, support_denominator: int = 1000) -> DataFrame:
    """Return words with a frequency of at least ``1 / support_denominator``, with their count and ``total_words``.

    Map-side aggregation keeps the shuffle small enough that ``estimate`` can be the exact count.
    """
    counts = count_words(lines)
    total = counts.agg(F.sum("occurrences")).scalar()
    return counts.select(
        "word", col("occurrences").alias("estimate"), total.alias("total_words")
    ).where(col("estimate") * support_denominator >= col("total_words"))


def get_top_words_by_language(documents: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` most frequent words per ``lang``, with their ``share`` of that language's word count."""
    counts = (
        documents.select(
            coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"),
            explode(words(col("text"))).alias("word"),
        )
        .groupBy("lang", "word")
        .agg(count("*").alias("occurrences"))
    )
    totals = counts.groupBy("lang").agg(F.sum("occurrences").alias("total"))
    return (
        top_per_group(counts, ["lang"], [desc("occurrences"), "word"], n)
        .join(totals, "lang")
        .select(
            "lang",
            "place",
            "word",
            "occurrences",
            (col("occurrences") / col("total")).alias("share"),
        )
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that account for at least 0.1% of all words in the text lines."""
    return frequent_words(load(spark, data_dir, "text_lines", spread=True))


def top_words_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words in each language's documents, with their share."""
    return get_top_words_by_language(load(spark, data_dir, "documents", spread=True))
