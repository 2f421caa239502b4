"""Exact ranks, percentiles and medians per group.

Spark's built-in ``percentile`` and ``median`` hold all values of a group in one task's memory. These
functions count each distinct value first, then take a blockwise cumulative sum over the sorted values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from cinemetry.operators.sequences import Sequences, sum_before, total
from cinemetry.sources.scratch import stash


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per key and value, with its frequency in ``copies``."""
    return df.groupBy(*keys, value_col).agg(count("*").alias("copies"))


def value_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, **sum_exprs: Column
) -> DataFrame:
    """Return the cumulative distribution of non-null values per key.

    Each value has its frequency (``copies``), the count of rows ``below`` it, and the key's ``total``.
    ``sum_exprs`` are expressions over the value and ``copies`` that are also summed per key.
    """
    counts = stash(value_counts(df.where(col(value_col).isNotNull()), keys, value_col))
    totals = {
        name: total(expr)
        for name, expr in {"total": col("copies"), **sum_exprs}.items()
    }
    sequences = Sequences.of(counts.rows, keys, [value_col], row_count=counts.row_count)
    return sequences.with_columns(below=sum_before(col("copies")), **totals).rows


def percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    **aggregates: Column
) -> DataFrame:
    """Compute nearest-rank percentiles per key, with one column for each entry in ``percents``.

    ``aggregates`` are computed in the same aggregation, over the output of ``value_distribution``.
    """
    scaled_rank = (col("below") + col("copies")) * 100
    percentile_exprs = {
        name: F.min(when(scaled_rank >= col("total") * pct, col(value_col)))
        for name, pct in percents.items()
    }
    agg_exprs = [
        expr.alias(name) for name, expr in {**aggregates, **percentile_exprs}.items()
    ]
    return value_distribution(df, keys, value_col).groupBy(*keys).agg(*agg_exprs)


def medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``value_count`` and ``median`` per key, averaging the two middle values for even counts."""
    doubled_rank = (col("below") + col("copies")) * 2
    lower = F.min(when(doubled_rank >= col("total"), col(value_col)))
    upper = F.min(when(doubled_rank > col("total"), col(value_col)))
    return (
        value_distribution(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("value_count"), ((lower + upper) / 2).alias("median")
        )
    )
