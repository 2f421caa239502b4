"""Top-N selection, globally or per group. Rows are pruned map-side before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct

Order = Sequence[Column | str]


def top_n(rows: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order``, with a leading 1-based ``place`` column. Avoids a full sort."""
    return (
        rows.orderBy(*order)
        .limit(n)
        .select(row_number().over(Window.orderBy(*order)).alias("place"), "*")
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, n: int, place: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows per group by ``order``, with their 1-based rank in the ``place`` column.

    Spark pushes down this ``row_number`` filter and keeps ``n`` rows per group in each map task,
    so a skewed group does not overload a single reducer.
    """
    ranked_df = rows.withColumn(
        place, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.where(col(place) <= n)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Order, **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order``, plus ``aggregates`` over all rows of the key."""
    return _select_row_per_key(min_by, rows, keys, order, aggregates)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Order, **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order``, plus ``aggregates`` over all rows of the key."""
    return _select_row_per_key(max_by, rows, keys, order, aggregates)


def _select_row_per_key(
    select_fn: Callable,
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    selected_row = select_fn(struct(*value_cols), struct(*order)).alias("_kept")
    grouped_df = rows.groupBy(*keys).agg(
        selected_row, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return grouped_df.select(*keys, "_kept.*", *aggregates)
