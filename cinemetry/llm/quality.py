"""Quality rules whose thresholds adapt to each language and source.

A fixed cutoff on word length or symbol density suits one kind of text but rejects all of another. Instead,
``measure`` computes per-document counts, ``sketch_signals`` aggregates each group's ratios into mergeable
quantile sketches, ``fit_thresholds`` derives interquartile range (IQR) fences, and ``apply_thresholds`` joins
them to the documents. Unlike percentile cutoffs, IQR fences reject nothing from an entirely clean source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    greatest,
    lit,
    map_from_entries,
    max_by,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from cinemetry.functions.names import quoted_col
from cinemetry.llm import sketches
from cinemetry.llm.columns import temp_column_names, sanitize_text
from cinemetry.llm.tasks import apply_text_udf, struct_array
from cinemetry.llm.words import Words
from cinemetry.operators.joins import lookup_join
from cinemetry.sources.scratch import materialize

GROUP_COLUMNS = ("lang", "source")

# Base checks for every group: reject documents with too few words to evaluate, or too many in repeated phrases.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_NGRAM_SIZE = 8
_SYMBOL_PATTERN = "[#*$%&|<>]"
_COUNTS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_letterless_words long, n_upper_words long, n_stutters long"
)


@dataclass(frozen=True)
class QualityRule:
    """A ratio of two counts that must not be a high outlier in its group, or a low one if ``two_sided``.

    ``least_spread`` is a floor on the IQR, which is needed when, for example, most documents have a
    ratio of 0.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    def ratio(self, counts: Column) -> Column:
        """Return the rule's ratio for a document, or null if it has no words."""
        return try_divide(counts[self.numerator], counts[self.denominator])


QUALITY_RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.4, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.03),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.12),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", 0.09),
    QualityRule("letterless_words", "n_letterless_words", "n_words", 0.08),
    QualityRule("shouting", "n_upper_words", "n_words", 0.1),
    QualityRule("stuttering", "n_stutters", "n_words", 0.06),
)


def filter_by_quality(
    docs: DataFrame, group_cols: Sequence[str] = GROUP_COLUMNS, text_col: str = "text"
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that pass the thresholds fitted on ``docs`` itself.

    Texts are scanned twice, to fit and to filter, and are never copied. See ``apply_thresholds`` for edge cases.
    """
    counts_col, verdict_col = temp_column_names(docs, "counts", "verdict")
    measured_df = measure(docs, text_col, counts_col)
    thresholds_df = fit_thresholds(
        sketch_signals(measured_df, group_cols, counts_col=counts_col)
    )
    verdicts_df = apply_thresholds(
        measured_df,
        thresholds_df,
        group_cols,
        counts_col=counts_col,
        verdict_col=verdict_col,
    )
    return verdicts_df.where(col(verdict_col)["kept"]).drop(counts_col, verdict_col)


def measure(
    docs: DataFrame, text_col: str = "text", counts_col: str = "counts"
) -> DataFrame:
    """Add or replace ``counts_col``, a struct of counts over each full text. A null text gets all zeros.

    - ``n_words``, ``word_chars``: words and their code points;
    - ``n_symbols``: the characters ``#*$%&|<>``;
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line;
    - ``n_repeat_words``: words in 8-grams that occur more than once in the text;
    - ``n_letterless_words``, ``n_upper_words``: words without a letter, and uppercase words;
    - ``n_stutters``: words immediately followed by the same word.
    """
    return docs.withColumn(
        counts_col,
        apply_text_udf(_compute_text_counts, _COUNTS_SCHEMA, sanitize_text(text_col)),
    )


def sketch_signals(
    measured_df: DataFrame,
    group_cols: Sequence[str] = GROUP_COLUMNS,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    counts_col: str = "counts",
) -> DataFrame:
    """Build one quantile sketch per ``group`` and ``rule`` from the documents that pass the base checks.

    Sketches of separate batches can be unioned to get the sketch of the combined data. Null is treated as
    an ordinary group value.
    """
    counts = col(counts_col)
    ratios = create_map(
        *[part for rule in rules for part in (lit(rule.name), rule.ratio(counts))]
    )
    signals_df = measured_df.where(~_fails_base_checks(counts)).select(
        _group_key(group_cols).alias("group"), explode(ratios).alias("rule", "ratio")
    )
    return sketches.build_quantile_sketches(signals_df, ["group", "rule"], "ratio")


def fit_thresholds(
    sketches_df: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    iqr_multiplier: float = 3.0,
    min_docs: int = 30,
) -> DataFrame:
    """Compute each rule's ``fences`` per ``group``, at ``iqr_multiplier`` times the IQR beyond the quartiles.

    A group with fewer than ``min_docs`` documents falls back to the merged sketch of the next wider ``scope``
    that has enough: with the default grouping, its language and then the whole corpus.
    """
    sketches_df = materialize(sketches_df)
    scopes = transform(
        sequence(lit(0), size("group")), lambda depth: F.slice("group", 1, depth)
    )
    scoped_df = sketches_df.withColumn("scope", explode(scopes))
    keys = ["scope", "rule"]
    quartiles_df = sketches.estimate_quantiles(
        sketches.merge(scoped_df, keys), keys, lower=0.25, upper=0.75
    )
    fence = coalesce(
        *[
            when(col("rule") == rule.name, _iqr_fences(rule, iqr_multiplier))
            for rule in rules
        ]
    )
    fences_df = (
        quartiles_df.where((col("n") >= min_docs) | (size("scope") == 0))
        .groupBy("scope")
        .agg(collect_list(struct("rule", fence.alias("fence"))).alias("fences"))
    )
    return (
        lookup_join(scoped_df.select("group", "scope").distinct(), fences_df, ["scope"])
        .groupBy("group")
        .agg(max_by(struct("scope", "fences"), size("scope")).alias("narrowest"))
        .select(
            "group",
            "narrowest.scope",
            map_from_entries("narrowest.fences").alias("fences"),
        )
    )


def apply_thresholds(
    measured_df: DataFrame,
    thresholds_df: DataFrame,
    group_cols: Sequence[str] = GROUP_COLUMNS,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    counts_col: str = "counts",
    verdict_col: str = "verdict",
) -> DataFrame:
    """Add or replace ``verdict_col``, a struct of ``base_failed``, ``kept`` and ``broken_rules``.

    Rows are evaluated independently, and identical rows get the same verdict. Null and empty texts fail the
    base checks. Fences are inclusive, and only the base checks apply to a group without thresholds.
    """
    group_key_col, fences_col = temp_column_names(measured_df, "group", "fences")
    lookup_df = thresholds_df.select(
        col("group").alias(group_key_col), col("fences").alias(fences_col)
    )
    joined_df = lookup_join(
        measured_df.withColumn(group_key_col, _group_key(group_cols)),
        lookup_df,
        [group_key_col],
        "left",
    )

    def name_if_violated(rule: QualityRule) -> Column:
        fence = col(fences_col)[rule.name]
        return when(
            ~rule.ratio(col(counts_col)).between(fence["low"], fence["high"]), rule.name
        )

    violations = array_compact(array(*map(name_if_violated, rules)))
    base_failed = _fails_base_checks(col(counts_col))
    passed = ~base_failed & (size(violations) == 0)
    verdict = struct(
        base_failed.alias("base_failed"),
        passed.alias("kept"),
        violations.alias("broken_rules"),
    )
    return joined_df.withColumn(verdict_col, verdict).drop(group_key_col, fences_col)


def _group_key(group_cols: Sequence[str]) -> Column:
    return array(*[quoted_col(name).cast("string") for name in group_cols]).cast(
        "array<string>"
    )


def _fails_base_checks(counts: Column) -> Column:
    num_words = counts["n_words"]
    return (num_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * num_words
    )


def _iqr_fences(rule: QualityRule, iqr_multiplier: float) -> Column:
    margin = iqr_multiplier * greatest(
        col("upper") - col("lower"), lit(rule.least_spread)
    )
    low = col("lower") - margin if rule.two_sided else lit(0.0)
    return struct(low.alias("low"), (col("upper") + margin).alias("high"))


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = Words(texts)

    def sum_per_text(per_distinct_word: pa.Array) -> np.ndarray:
        return words.sum_per_text(
            per_distinct_word.to_numpy(zero_copy_only=False)[words.codes]
        )

    starts = words.window_starts(_NGRAM_SIZE)
    ngram_keys = words.window_hashes(_NGRAM_SIZE)[starts] + words.owners[starts].astype(
        np.uint64
    )
    duplicate_starts = starts[pd.Index(ngram_keys).duplicated(keep=False)]
    bigram_starts = words.window_starts(2)
    adjacent_repeats = bigram_starts[
        words.codes[bigram_starts] == words.codes[bigram_starts + 1]
    ]
    lines_per_text = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return struct_array(
        n_words=words.counts,
        word_chars=sum_per_text(pc.utf8_length(words.distinct)),
        n_symbols=sum_per_text(
            pc.count_substring_regex(words.distinct, _SYMBOL_PATTERN)
        ),
        n_dup_lines=np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text], np.int64
        ),
        n_repeat_words=words.sum_per_text(words.covered(duplicate_starts, _NGRAM_SIZE)),
        n_lines=np.array([len(lines) for lines in lines_per_text], np.int64),
        n_letterless_words=sum_per_text(
            pc.invert(pc.match_substring_regex(words.distinct, r"\pL"))
        ),
        n_upper_words=sum_per_text(pc.utf8_is_upper(words.distinct)),
        n_stutters=np.bincount(words.owners[adjacent_repeats], minlength=len(texts)),
    )
