"""Queries that run each corpus operator with production settings over a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    get,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
    zeroifnull,
)

from cinemetry.llm import bpe, language_model, quality
from cinemetry.llm.columns import word_count
from cinemetry.llm.curriculum import Curriculum, assign_positions, rotating_schedule
from cinemetry.llm.embeddings import near_duplicate_vectors
from cinemetry.llm.lengths import length_histogram
from cinemetry.llm.simhash import near_duplicate_groups
from cinemetry.llm.substrings import remove_duplicate_spans
from cinemetry.llm.surrogates import replace_entities
from cinemetry.llm.urls import UrlRule, classify_urls
from cinemetry.sources.datasets import dataset_path
from cinemetry.sources.scratch import materialize

# Mixture weights at the start, middle and end of a run. They average 5, 2 and 1: bulk sources decay, the
# second tier stays constant, and scarce sources are upweighted at the end.
CURRICULUM_KNOTS = (0.0, 0.5, 1.0)
CURRICULUM_WEIGHTS = ((7, 5, 3), (2, 2, 2), (0.5, 0.5, 2.5))

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# Spark redacts settings with "secret" in their name from its logs. The fallback key is public and for demos only.
SURROGATE_KEY_SETTING = "spark.cinemetry.surrogateSecret"
_DEMO_SURROGATE_KEY = "trial"

_HOLDOUT_MODULUS = 10


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table from ``data_dir`` with its stored schema."""
    return spark.read.parquet(dataset_path(data_dir, name))


def standard_curriculum(docs: DataFrame) -> Curriculum:
    """Build a curriculum the size of ``docs``, assigning ``CURRICULUM_WEIGHTS`` to sources round-robin."""
    return Curriculum(rotating_schedule(docs, CURRICULUM_WEIGHTS), CURRICULUM_KNOTS)


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the secret key that this session uses to generate surrogates."""
    return spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_SURROGATE_KEY)


def adaptive_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and its verdict under the thresholds for its language and source."""
    measured_df = materialize(
        quality.measure(read_corpus_table(spark, data_dir)).select(
            "doc_id", *quality.GROUP_COLUMNS, "counts"
        )
    )
    verdicts_df = quality.apply_thresholds(
        measured_df, quality.fit_thresholds(quality.sketch_signals(measured_df))
    )
    count_cols = [
        f"counts.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    return verdicts_df.select("doc_id", *count_cols, "verdict.*")


def markov_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a corpus model. Null ids and one id in ten are held out."""
    fold = crc32(col("doc_id").cast("string")) % _HOLDOUT_MODULUS
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", (zeroifnull(fold) == 0).alias("held_out")
    )
    model = language_model.train(docs.where(~col("held_out")))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    scored_df = language_model.score(model, docs)
    return scored_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with totals, quantiles and retention at each context length."""
    return length_histogram(read_corpus_table(spark, data_dir), bpe.Tokenizer.load())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word spans and return each document's removed word count and a digest of the remaining text."""
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated_df = remove_duplicate_spans(read_corpus_table(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the standard curriculum, ordered by first use."""
    docs = read_corpus_table(spark, data_dir)
    sizes_df = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    positions_df = assign_positions(
        sizes_df, standard_curriculum(sizes_df), col("size")
    )
    report_df = positions_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )
    return report_df.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the number of replacements."""
    return replace_entities(
        read_corpus_table(spark, data_dir).select("doc_id", "text"),
        get_surrogate_secret(spark),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    return bpe.encode_and_decode(
        read_corpus_table(spark, data_dir), bpe.Tokenizer.load()
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, with the matching rule and the terms found in its URL."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"),
        rules=URL_RULES,
    ).drop("url")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links, its group, and whether it is the group's representative."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def _sha256(value: Column) -> Column:
    return sha2(value, 256)
