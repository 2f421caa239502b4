"""Skew-tolerant joins of a large table to a lookup with few rows per key.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A table
joined to its own aggregate does not qualify, so these joins handle skew explicitly.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    explode,
    lit,
    map_entries,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from cinemetry.operators.skew import HotKeys, find_hot_keys
from cinemetry.session import get_conf_bytes
from cinemetry.sources.scratch import stash

_SLOT_BYTES = 8
_MAX_PUSHDOWN_VALUES = 512


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``; ``how`` is "inner", "left", "semi" or "anti".

    The lookup is materialized first, and its in-memory size is estimated in the same pass. If it fits
    the session's broadcast threshold, it is broadcast and ``df`` is not shuffled. Otherwise both sides
    are shuffled, with hot keys salted.
    """
    staged = stash(
        lookup_df, byte_count=F.sum(_estimate_size_bytes(struct("*"), lookup_df.schema))
    )
    if (staged.observed["byte_count"] or 0) <= get_conf_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    ):
        return df.join(broadcast(staged.rows), list(keys), how)
    # Without the hint Spark would pick the join strategy by file size, and gigabytes can compress to kilobytes.
    return salted_join(
        df, staged.rows.hint("merge"), keys, find_hot_keys(df, keys), how
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None,
    how: str = "inner",
) -> DataFrame:
    """Join with hot keys salted across several tasks, replicating their lookup rows for each salt value."""
    if hot_keys is None:
        return df.join(lookup_df, list(keys), how)
    salt_col = "salt".rjust(max(map(len, df.columns + lookup_df.columns)) + 1, "_")
    num_salts = when(hot_keys.is_hot, hot_keys.most_blocks).otherwise(1).cast("long")
    salted_df = df.withColumn(salt_col, pmod(row_hash(df), num_salts))
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row. Maps and variants, which Spark cannot hash, are cast to strings first."""
    columns = [
        (F.col("`" + name.replace("`", "``") + "`"), dtype) for name, dtype in df.dtypes
    ]
    return xxhash64(
        *[
            col.cast("string") if re.search("map<|variant", dtype) else col
            for col, dtype in columns
        ]
    )


def restrict_scan(
    stored_df: DataFrame, new_df: DataFrame, filter_col: str
) -> DataFrame:
    """Filter ``stored_df`` to rows that could join ``new_df`` on a low-cardinality ``filter_col``, such as a day.

    If ``new_df`` has few distinct values, they are pushed down as a predicate so that the Parquet scan
    skips most of the table. Otherwise ``stored_df`` is returned unfiltered.
    """
    values = [
        row[0]
        for row in new_df.select(filter_col).distinct().take(_MAX_PUSHDOWN_VALUES + 1)
    ]
    if len(values) > _MAX_PUSHDOWN_VALUES:
        return stored_df
    predicate = F.col(filter_col).isin([value for value in values if value is not None])
    return stored_df.where(
        predicate | F.col(filter_col).isNull() if None in values else predicate
    )


def _estimate_size_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the size of ``value`` in a Spark row: a fixed-width slot plus any variable-length data."""
    zero = lit(0).cast("long")
    match dtype:
        case StringType() | BinaryType():
            payload_bytes = octet_length(value)
        case StructType():
            payload_bytes = sum(
                (
                    _estimate_size_bytes(value[field.name], field.dataType)
                    for field in dtype
                ),
                zero,
            )
        case ArrayType():
            payload_bytes = aggregate(
                value,
                zero,
                lambda acc, x: acc + _estimate_size_bytes(x, dtype.elementType),
            )
        case MapType():
            entry_type = (
                StructType().add("key", dtype.keyType).add("value", dtype.valueType)
            )
            payload_bytes = _estimate_size_bytes(
                map_entries(value), ArrayType(entry_type)
            )
        case _:
            payload_bytes = zero
    return _SLOT_BYTES + coalesce(payload_bytes, zero)
