"""Running word counts over a stream of documents."""

from pyspark.sql import DataFrame, SparkSession

from cinemetry.operators.totals import Totals
from cinemetry.plans.words import count_words_and_documents
from cinemetry.sources.datasets import load_stream
from cinemetry.sources.scratch import new_scratch_path
from cinemetry.sources.tables import KeyedTableSpec, StoredTable
from cinemetry.streaming.runner import run_stream

RUNNING_WORD_COUNTS = KeyedTableSpec(
    "running_word_counts", Totals(["word"], "occurrences", sums=["document_count"])
)


def run_running_word_count(
    documents: DataFrame, output: str, every: str | None = None
) -> StoredTable:
    """Keep the table ``running_word_counts`` from a stream of rows with a ``text``."""
    counts_table = RUNNING_WORD_COUNTS.open(documents.sparkSession, output)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        counts_table.upsert(count_words_and_documents(batch_df), tag)

    run_stream(
        documents.select("text"), output, "running_word_counts", write_batch, every
    )
    return counts_table


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence count and document frequency of each word in the document stream."""
    documents = load_stream(spark, data_dir, "documents", spread=True)
    return run_running_word_count(
        documents, new_scratch_path(spark, "running-word-count")
    ).read()
