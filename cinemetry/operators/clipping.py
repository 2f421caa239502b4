"""Sigma clipping: iteratively remove outliers far from their group's mean until convergence."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count_if,
    greatest,
    least,
    lit,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from cinemetry.functions.binding import let, evaluate_once
from cinemetry.operators.distributions import value_counts
from cinemetry.operators.joins import lookup_join
from cinemetry.sources.scratch import materialize, stash

MAX_VALUES_PER_ROW = 4096

# Keep values exactly at the threshold, regardless of floating-point rounding error.
_TOLERANCE_FACTOR = 1 + 1e-12


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    n_sigma: float = 3.0,
    most_values_in_a_row: int = MAX_VALUES_PER_ROW,
) -> DataFrame:
    """Return ``kept_count``, ``removed_count``, and the inliers' ``mean`` and ``spread`` (sample stddev) per key.

    Values must be finite. Sensor readings have low cardinality regardless of volume, so nearly every
    group fits in a single row as a histogram and is clipped without another shuffle. Groups with
    more than ``most_values_in_a_row`` distinct values fall back to iterative aggregation.
    """
    threshold = n_sigma * _TOLERANCE_FACTOR
    counts = materialize(value_counts(df, keys, value_col))
    high_cardinality_keys = stash(
        counts.groupBy(*keys)
        .count()
        .where(col("count") > most_values_in_a_row)
        .drop("count")
    )
    if not high_cardinality_keys.row_count:
        return _clip_histograms(counts, keys, value_col, threshold)
    low_cardinality_counts = lookup_join(
        counts, high_cardinality_keys.rows, keys, "anti"
    )
    high_cardinality_df = materialize(
        lookup_join(
            df.select(*keys, value_col), high_cardinality_keys.rows, keys, "semi"
        )
    )
    return _clip_histograms(
        low_cardinality_counts, keys, value_col, threshold
    ).unionByName(_clip_by_aggregation(high_cardinality_df, keys, value_col, threshold))


def _clip_histograms(
    counts: DataFrame, keys: Sequence[str], value_col: str, threshold: float
) -> DataFrame:
    def clip_once(state: Column, _: Column) -> Column:
        inliers = F.filter(
            state.kept,
            lambda bin_: F.abs(bin_.value - state.mean) <= threshold * state.spread,
        )
        next_state = let(
            inliers,
            lambda bins: _build_clipping_state(
                bins, settled=size(bins) == size(state.kept)
            ),
        )
        return when(state.settled | (size(state.kept) == 1), state).otherwise(
            next_state
        )

    histograms = counts.groupBy(*keys).agg(
        sort_array(collect_list(struct(col(value_col).alias("value"), "copies"))).alias(
            "bins"
        ),
        F.sum("copies").alias("value_count"),
    )
    # Every iteration but the last removes a bin, so the bin count bounds the number of iterations.
    final_state = aggregate(
        "bins", _build_clipping_state(col("bins"), settled=lit(False)), clip_once
    )
    return _select_summary(
        histograms.select("*", evaluate_once(final_state).alias("final")).select(
            *keys, "value_count", "final.*"
        ),
        keys,
    )


def _build_clipping_state(bins: Column, settled: Column) -> Column:
    """Build a histogram's clipping state: its bins and their moments, computed with Welford's algorithm."""

    def update_moments(moments: Column, bin_: Column) -> Column:
        count = moments.n + bin_.copies
        delta = bin_.value - moments.mean
        return struct(
            count.alias("n"),
            (moments.mean + delta * (bin_.copies / count)).alias("mean"),
            (moments.squares + delta * delta * (bin_.copies / count) * moments.n).alias(
                "squares"
            ),
        )

    def finalize_state(moments: Column) -> Column:
        return struct(
            bins.alias("kept"),
            settled.alias("settled"),
            moments.n.alias("kept_count"),
            moments.mean.alias("mean"),
            sqrt(try_divide(moments.squares, moments.n - 1)).alias("spread"),
        )

    initial_moments = struct(
        lit(0).cast("bigint").alias("n"),
        lit(0.0).alias("mean"),
        lit(0.0).alias("squares"),
    )
    return aggregate(bins, initial_moments, update_moments, finalize_state)


def _clip_by_aggregation(
    df: DataFrame, keys: Sequence[str], value_col: str, threshold: float
) -> DataFrame:
    """Clip by iteratively narrowing bounds. Inliers always form an interval, so one row per group is enough."""
    inlier_value = when(col(value_col).between(col("low"), col("high")), col(value_col))
    lower_bound = greatest(col("least"), col("mean") - threshold * col("spread"))
    upper_bound = least(col("greatest"), col("mean") + threshold * col("spread"))
    has_outliers = (col("least") < col("greatest")) & (
        (lower_bound > col("least")) | (upper_bound < col("greatest"))
    )
    has_outliers = has_outliers & (col("spread") < math.inf)

    bounded_df = df.withColumns({"low": lit(-math.inf), "high": lit(math.inf)})
    while True:
        stats = stash(
            bounded_df.groupBy(*keys).agg(
                F.count("*").alias("value_count"),
                F.count(inlier_value).alias("kept_count"),
                avg(inlier_value).alias("mean"),
                stddev_samp(inlier_value).alias("spread"),
                F.min(inlier_value).alias("least"),
                F.max(inlier_value).alias("greatest"),
            ),
            narrowing=count_if(has_outliers),
        )
        if not stats.observed["narrowing"]:
            return _select_summary(stats.rows, keys)
        bounds = stats.rows.select(
            *keys,
            when(has_outliers, lower_bound).otherwise(col("least")).alias("low"),
            when(has_outliers, upper_bound).otherwise(col("greatest")).alias("high"),
        )
        bounded_df = lookup_join(df, bounds, keys)


def _select_summary(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    removed_count = col("value_count") - col("kept_count")
    return stats.select(
        *keys, "kept_count", removed_count.alias("removed_count"), "mean", "spread"
    )
