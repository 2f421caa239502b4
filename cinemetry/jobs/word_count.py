"""The word count job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from cinemetry.plans.words import count_words
from cinemetry.sources.datasets import load
from cinemetry.sources.files import read_lines
from cinemetry.sources.scratch import new_scratch_path
from cinemetry.sources.tables import StoredTable


def run_word_count(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Count the words in the text files at ``source``, then write and return the ``word_counts`` table.

    The output is sorted by descending frequency when its files are read in file name order.
    """
    counts = count_words(read_lines(spark, source)).orderBy(desc("occurrences"), "word")
    return StoredTable(spark, f"{output}/word_counts").replace(counts)


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the archived text lines."""
    text_dir = new_scratch_path(spark, "text")
    load(spark, data_dir, "text_lines", spread=True).select("line_text").write.text(
        text_dir
    )
    return run_word_count(spark, text_dir, new_scratch_path(spark, "word-count"))
