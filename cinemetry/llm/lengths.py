"""Token statistics from an exact histogram of tokenized document lengths.

A corpus of T tokens has at most about sqrt(2T) distinct lengths, so the histogram stays small at any scale.
Its suffix sums give totals, quantiles and the effect of any context limit without rescanning the corpus.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

from cinemetry.functions.names import quoted_col
from cinemetry.llm.bpe import Tokenizer, count_tokens
from cinemetry.sources.scratch import materialize

_BAND_BITS = 10


def length_histogram(
    docs: DataFrame,
    tokenizer: Tokenizer,
    by: Sequence[str] = (),
    text_col: str = "text",
) -> DataFrame:
    """Return one row per ``by`` group and ``length`` in tokens, with ``n_docs`` and the ``suffix_sums`` columns.

    All rows are counted, including duplicates. Null and empty texts have length 0, null keys form their own
    group, columns outside ``by`` are ignored, and empty input produces an empty histogram.
    """
    texts = docs.select(
        _group_key(by).alias("group"), quoted_col(text_col).alias("text")
    )
    counts = (
        count_tokens(texts, tokenizer)
        .groupBy("group", col("n_tokens").alias("length"))
        .count()
    )
    return suffix_sums(
        counts.select(*_unpack_group_key(by), "length", col("count").alias("n_docs")),
        by,
    )


def suffix_sums(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge (``length``, ``n_docs``) rows, e.g. from several histograms, into one histogram per group, adding:

    - ``docs_at_least``, ``tokens_at_least``: document and token counts for documents of at least this length;
    - ``truncated_tokens``: the token count after truncating all documents to this length;
    - ``share_up_to``: the fraction of documents of at most this length;
    - ``total_docs``, ``total_tokens``: the group totals.

    Cumulative sums run within length bands and then across bands, so no task holds a whole histogram.
    """
    merged = counts.groupBy(_group_key(by).alias("group"), "length").agg(
        F.sum("n_docs").alias("docs")
    )
    bins = materialize(merged).withColumns(
        {
            "tokens": col("docs") * col("length"),
            "band": shiftright("length", _BAND_BITS),
        }
    )
    group_window = Window.partitionBy("group")
    band_window = Window.partitionBy("group", "band").orderBy(desc("length"))
    band_cols, length_cols = {}, {}
    for unit in ("docs", "tokens"):
        band_cols[f"{unit}_above"] = F.sum(unit).over(
            group_window.orderBy(desc("band"))
        ) - col(unit)
        band_cols[f"total_{unit}"] = F.sum(unit).over(group_window)
        length_cols[f"{unit}_at_least"] = col(f"{unit}_above") + F.sum(unit).over(
            band_window
        )
    bands = bins.groupBy("group", "band").agg(
        F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")
    )
    cumulative = bins.join(
        bands.withColumns(band_cols).drop("docs", "tokens"), ["group", "band"]
    ).withColumns(length_cols)
    tokens_lost = col("tokens_at_least") - col("length") * col("docs_at_least")
    return cumulative.select(
        *_unpack_group_key(by),
        "length",
        col("docs").alias("n_docs"),
        "docs_at_least",
        "tokens_at_least",
        (col("total_tokens") - tokens_lost).alias("truncated_tokens"),
        (
            (col("total_docs") - col("docs_at_least") + col("docs")) / col("total_docs")
        ).alias("share_up_to"),
        "total_docs",
        "total_tokens",
    )


def truncated_totals(
    histogram: DataFrame, limits: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``docs_cut``, ``tokens_kept`` and ``tokens_lost`` for each group and ``context_limit``."""

    def compute_truncation_stats(limit: int) -> Column:
        n_docs, n_tokens = (
            F.max(when(col("length") > limit, col(name)).otherwise(0))
            for name in ("docs_at_least", "tokens_at_least")
        )
        tokens_lost = n_tokens - limit * n_docs
        return struct(
            lit(limit).cast("long").alias("context_limit"),
            n_docs.alias("docs_cut"),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )

    return _query_histogram(histogram, by, list(map(compute_truncation_stats, limits)))


def length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """For each group and ``share``, return the smallest ``length`` that covers that fraction of documents."""

    def compute_quantile(probability: float) -> Column:
        length = F.min(when(col("share_up_to") >= probability, col("length")))
        return struct(lit(float(probability)).alias("share"), length.alias("length"))

    return _query_histogram(histogram, by, list(map(compute_quantile, probabilities)))


def _query_histogram(
    histogram: DataFrame, by: Sequence[str], agg_exprs: Sequence[Column]
) -> DataFrame:
    aggregated = histogram.groupBy(_group_key(by).alias("group")).agg(
        array(*agg_exprs).alias("answers")
    )
    return aggregated.select(*_unpack_group_key(by), inline("answers"))


def _group_key(by: Sequence[str]) -> Column:
    """Pack the ``by`` columns into a struct key that is never null, even when ``by`` is empty."""
    return struct(
        lit(0).alias("all"),
        *[quoted_col(name).alias(f"key{i}") for i, name in enumerate(by)],
    )


def _unpack_group_key(by: Sequence[str]) -> list[Column]:
    return [col("group")[f"key{i}"].alias(name) for i, name in enumerate(by)]
