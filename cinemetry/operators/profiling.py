"""Column profiling for any table. Each profile takes a single pass, regardless of the number of columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnan,
    least,
    lit,
    struct,
    trim,
    try_divide,
    when,
)
from pyspark.sql.types import StringType, StructField

from cinemetry.functions.names import quoted_col
from cinemetry.functions.sketches import estimate_distinct_count, distinct_count_sketch


def is_missing(field: StructField) -> Column:
    """Match nulls and strings that are empty or contain only U+0020 spaces. NaN and zero are not missing."""
    value = quoted_col(field.name)
    return (
        value.isNull() | (trim(value) == "")
        if isinstance(field.dataType, StringType)
        else value.isNull()
    )


def profile_missing(df: DataFrame) -> DataFrame:
    """Return ``total_rows``, ``missing_count`` and ``missing_percent`` (null for empty input) per column."""
    profile = _aggregate_per_column(
        df,
        total_rows=lambda _: count("*"),
        missing_count=lambda f: count_if(is_missing(f)),
    )
    return profile.withColumn(
        "missing_percent", try_divide(col("missing_count") * 100, "total_rows")
    )


def profile_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact ``value_count`` and approximate ``distinct_estimate`` of non-null values per column."""
    return _aggregate_per_column(
        df,
        value_count=lambda field: count(quoted_col(field.name)),
        distinct_estimate=lambda field: estimate_distinct_count(
            distinct_count_sketch(quoted_col(field.name))
        ),
    )


def profile_schema(df: DataFrame) -> DataFrame:
    """Return the 1-based ``position``, ``data_type``, ``total_rows`` and ``null_count`` per column."""
    return _aggregate_per_column(
        df,
        position=lambda field: lit(df.columns.index(field.name) + 1),
        data_type=lambda field: lit(field.dataType.simpleString()),
        total_rows=lambda _: count("*"),
        null_count=lambda field: count_if(quoted_col(field.name).isNull()),
    )


def range_aggregates(column_prefixes: Mapping[str, str]) -> list[Column]:
    """Build ``<prefix>_min``, ``<prefix>_max`` and ``<prefix>_avg`` aggregates for each column and its prefix."""
    aggregates = []
    for name, prefix in column_prefixes.items():
        min_value, max_value = F.min(name), F.max(name)
        # Floating-point error can push the mean of identical doubles slightly outside [min, max].
        clamped = least(
            greatest(avg(name), min_value.cast("double")), max_value.cast("double")
        )
        mean = when(isnan(avg(name)), avg(name)).otherwise(clamped)
        aggregates += [
            min_value.alias(f"{prefix}_min"),
            max_value.alias(f"{prefix}_max"),
            mean.alias(f"{prefix}_avg"),
        ]
    return aggregates


def _aggregate_per_column(
    df: DataFrame, **metrics: Callable[[StructField], Column]
) -> DataFrame:
    profiles = [
        struct(
            lit(field.name).alias("column_name"),
            *[metric(field).alias(name) for name, metric in metrics.items()],
        )
        for field in df.schema
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
