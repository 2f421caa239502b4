"""Convert raw documents to training tokens in five stages: filter, deduplicate, anonymize, mix and tokenize.

Each stage consumes the full output of the previous one, and all but the last preserve their input
columns. Each stage's output is materialized as Parquet, so losing an executor requires recomputing at most
part of one stage. Every stage returns an empty output for an empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from cinemetry.llm import bpe
from cinemetry.llm.columns import temp_column_names, sanitize_text, word_count
from cinemetry.llm.curriculum import add_stored_row_numbers, training_order
from cinemetry.llm.quality import filter_by_quality
from cinemetry.llm.queries import (
    read_corpus_table,
    standard_curriculum,
    get_surrogate_secret,
)
from cinemetry.llm.simhash import drop_near_duplicates
from cinemetry.llm.surrogates import replace_entities
from cinemetry.sources.scratch import stash


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have null or empty text or fail the quality thresholds for their language and source.

    A null language or source forms its own group. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each SimHash group.

    Exact duplicates fall into the same group. All null and empty texts form a single group.
    """
    return drop_near_duplicates(docs)


def anonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for the affected rows.

    No rows are dropped. Rows without PII, including those with null or empty text, are unchanged.
    """
    (count_col,) = temp_column_names(docs, "count")
    anonymized_df = replace_entities(
        docs, get_surrogate_secret(spark), count_col=count_col
    )
    n_chars = when(col(count_col) > 0, length("text")).otherwise(col("n_chars"))
    return anonymized_df.withColumn("n_chars", n_chars).drop(count_col)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to the curriculum, and return them in training order.

    A null source is treated as its own source, duplicate rows count separately, and texts with no words are dropped.
    """
    return training_order(docs, standard_curriculum(docs), word_count("text"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, whether they decode back to its text, and its ``sequence_no`` in the stored mix.

    Null and empty texts produce no tokens. Duplicate rows are encoded separately.
    """
    return bpe.encode_and_decode(
        add_stored_row_numbers(docs), bpe.Tokenizer.load()
    ).select(
        "sequence_no",
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (col("decoded") == sanitize_text("text").cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii_surrogates", anonymize),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ``STAGES`` to the documents in the data directory ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir)
    checkpoint = None
    for _, stage in STAGES:
        previous_checkpoint = checkpoint
        checkpoint = stash(stage(spark, docs, sf_dir))
        docs = checkpoint.rows
        if previous_checkpoint is not None:
            previous_checkpoint.folder.remove()
    return docs
