"""Mergeable quantile sketches of non-negative values, stored as rows ``(keys, bucket, n)``.

Implements DDSketch (Masson, Rim and Lee, 2019): counts in buckets whose bounds grow by a constant
factor. Merging adds counts, so results are independent of row order and partitioning, and a sketch's
size is logarithmic in the range of its values.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, log, when

RELATIVE_ERROR = 0.005
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(2**31)


def build_quantile_sketches(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Build one sketch of ``value_col`` per key, ignoring null values."""
    bucket = when(
        col(value_col) > 0, ceil(log(value_col) / math.log(_BUCKET_GROWTH_FACTOR))
    ).otherwise(_ZERO_BUCKET)
    return (
        df.where(col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(count("*").alias("n"))
    )


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the sketches that share the same ``keys``."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return each key's value count ``n`` and one column per quantile, accurate to within ``RELATIVE_ERROR``."""
    key_window = Window.partitionBy(*keys)
    cdf_df = sketches_df.withColumns(
        {
            "value": 2
            * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket")
            / (_BUCKET_GROWTH_FACTOR + 1),
            "share": F.sum("n").over(key_window.orderBy("bucket"))
            / F.sum("n").over(key_window),
        }
    )
    estimates = [
        F.min(when(col("share") >= quantile, col("value"))).alias(name)
        for name, quantile in quantiles.items()
    ]
    return cdf_df.groupBy(*keys).agg(F.sum("n").alias("n"), *estimates)
