"""Deterministic group means, rounded from the exact decimal result.

A mean of doubles depends on task completion order, so an exact mean of 7.125 could be published as
7.12 on one run and 7.13 on the next. Values are pre-aggregated into counts, which limits the slow
decimal arithmetic to a few rows.

Spark decimals are limited to 38 digits, so integer and fractional parts are summed separately. This preserves
every digit of any double from 1e-7 to 1e22. Groups with a larger value fall back to doubles, which at that
magnitude have no decimal places to round.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from cinemetry.functions.names import quoted
from cinemetry.operators.distributions import value_counts
from cinemetry.operators.joins import lookup_join


def rounded_means(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``row_count`` and the ``mean`` of finite ``value_col`` per key, rounded half up to two decimals."""
    means = _aggregate_means(
        _split_whole_and_fraction(value_counts(df, keys, value_col), value_col), keys
    )
    return means.select(*keys, col("n").cast("long").alias("row_count"), "mean")


def above_group_mean(
    df: DataFrame, keys: Sequence[str], value_col: str, among: Column | None = None
) -> DataFrame:
    """Return rows whose finite ``value_col`` exceeds the group mean, with ``mean`` and ``excess`` added.

    The mean covers rows matching ``among``, or all rows by default. Both columns are rounded half up to two decimals.
    """
    counts = df.groupBy(*keys, value_col).agg(
        count_if(lit(True) if among is None else among).alias("copies")
    )
    split_df = _split_whole_and_fraction(counts, value_col)
    excess_sql = f"coalesce({_round_half_up_sql('lead_whole', 'lead_rest')}, round(number - rough_mean, 2))"
    # Referencing ``copies`` on this side too keeps both aggregations identical, so they share one scan.
    above_mean_df = (
        split_df.where("copies >= 0")
        .join(_aggregate_means(split_df, keys), list(keys))
        .selectExpr(
            "*",
            "whole - mean_whole AS lead_whole",
            "cast(fraction * n AS DECIMAL(36, 23)) - mean_rest AS lead_rest",
        )
        .where(
            f"coalesce({_is_positive_sql('lead_whole', 'lead_rest')}, number > rough_mean)"
        )
        .select(*keys, value_col, "mean", expr(excess_sql).alias("excess"))
    )
    return lookup_join(df, above_mean_df, [*keys, value_col])


def _split_whole_and_fraction(counts: DataFrame, value_col: str) -> DataFrame:
    """Split each ``number`` into its floor and fractional part.

    Values that overflow the high-scale decimal type have few decimal places, so they use the low-scale one.
    The types here and below are sized so that no step exceeds the precision Spark keeps without rounding.
    """
    high_scale, low_scale = (
        f"try_cast({quoted(value_col)} AS {dtype})"
        for dtype in ("DECIMAL(38, 23)", "DECIMAL(24, 2)")
    )
    return counts.selectExpr(
        "*",
        f"{quoted(value_col)} AS number",
        f"coalesce(floor({high_scale}), floor({low_scale})) AS whole",
        f"coalesce(cast(pmod({high_scale}, 1) AS DECIMAL(23, 23)), cast(pmod({low_scale}, 1) AS DECIMAL(23, 23))) AS fraction",
    )


def _aggregate_means(split_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each key's row count ``n``, exact mean ``mean_whole + mean_rest / n``, and rounded ``mean``."""
    agg_exprs = (
        "cast(nullif(sum(copies), 0) AS DECIMAL(13, 0)) AS n",
        "if(bool_and(whole IS NOT NULL OR copies = 0), sum(whole * cast(copies AS DECIMAL(13, 0))), NULL) AS wholes",
        "cast(sum(fraction * cast(copies AS DECIMAL(13, 0))) AS DECIMAL(36, 23)) AS fractions",
        "least(greatest(try_divide(sum(number * copies), sum(copies)), min(number)), max(number)) AS rough_mean",
    )
    exact = ("mean_whole", "mean_rest")
    negated = ("-mean_whole", "-mean_rest")
    mean_sql = f"if({_is_positive_sql(*negated)}, -{_round_half_up_sql(*negated)}, {_round_half_up_sql(*exact)})"
    return (
        split_df.groupBy(*keys)
        .agg(*map(expr, agg_exprs))
        .where("n IS NOT NULL")
        .selectExpr(
            "*",
            "cast((wholes - pmod(wholes, n)) / n AS DECIMAL(23, 0)) AS mean_whole",
            "pmod(wholes, n) + fractions AS mean_rest",
        )
        .selectExpr("*", f"coalesce({mean_sql}, round(rough_mean, 2)) AS mean")
    )


def _is_positive_sql(whole: str, remainder: str) -> str:
    """Build a SQL predicate for ``whole + remainder / n > 0``. Assumes the second term is between -2 and 2."""
    return f"{remainder} > -n * cast(least(greatest({whole}, -2), 2) AS DECIMAL(1, 0))"


def _round_half_up_sql(whole: str, remainder: str) -> str:
    """Build SQL that rounds ``whole + remainder / n`` half up to two decimals.

    Uses ``DIV`` because only integer division is exact in Spark. The result changes only at multiples of 0.005
    in ``remainder``, so further decimal places can be dropped. Adding 2 before dividing keeps the dividend positive.
    """
    return f"double({whole} - 2 + (200 * floor({remainder}, 3) + 401 * n) DIV (2 * n) * 0.01)"
